"""Collocations and spelling groups against plain Python versions, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from realgains.llm.collocations import collocations, count_hashes
from realgains.llm.spelling import count_words, group_spellings, near_words

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, word string, hash string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows():
    draw = random.Random(3)
    words = ["new", "York", "city", "hall", "of", "the", "café", "über", "x y", "a-b", "river", "rivver", "riverr", "rive", "hallo", "hello", "hxllo"]
    texts = [" ".join(draw.choice(words) + draw.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(60)) for _ in range(120)]
    texts += ["new York city hall"] * 9 + [None, "", " \t", "...", "the " * 4000, "é" * 3000 + " " + "é" * 2999]
    return [(i, t, [None, "en", ""][i % 3], 1, "x", "x", "x") for i, t in enumerate(texts)] + [(7, texts[7], "en", 1, "x", "x", "x")] * 2


def best_phrases(rows, least, best):
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    long = {key: a for key, a in count.items() if a >= least and len(key[1]) > 1}
    inner = {
        (lang, p[i:j]) for (lang, p), a in long.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if p[i:j] != p and a >= long[lang, p[i:j]]
    }
    out = defaultdict(list)
    for (lang, p), a in long.items():
        if (lang, p) not in inner:
            cuts = [(1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return {
        (lang, rank, p.decode(), -a, left, right, total[lang], -score)
        for lang, found in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)
    }


def test_collocations(spark):
    rows = made_up_rows()
    got = {tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), least=5, best=40).collect()}
    assert got == best_phrases(rows, 5, 40) and len(got) == 120


def test_tasks_that_read_texts_keep_no_table_of_hashes(spark):
    counted = count_hashes(spark.createDataFrame([("en", "a b a b"), ("en", "a b")], "lang string, text string"))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange") < plan.index("MapInArrow")
    assert sorted(r.n for r in counted.collect()) == [1, 3, 3, 3]


def test_spelling_groups(spark):
    rows = made_up_rows()
    count = Counter(w for _, text, *_ in rows for w in re.findall("[a-zÀ-ÿ]+", lower(text)))
    count = {w: n for w, n in count.items() if len(w) >= 4 and n >= 1}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])

    around = {w: sorted((x for x in count if near(w, x)), key=lambda x: (-count[x], x)) for w in count}
    form = {w: x[0] for w, x in around.items() if x and count[x[0]] >= 1.05 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = group_spellings(count_words(spark.createDataFrame(rows, SCHEMA), least_letters=4, least_count=1), times=1.05)
    want = {(w, form.get(w), root(w), n, len(around[w]), count.get(form.get(w))) for w, n in count.items()}
    assert {tuple(r) for r in found.collect()} == want and form


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations(none).isEmpty() and group_spellings(count_words(none)).isEmpty()


def test_neighbourhoods_are_not_broadcast(spark):
    words = spark.createDataFrame([(w, 1) for w in ("river", "rivver", "hallo", "hello")], "word string, n long")
    pairs = near_words(words)
    assert {(r.word, r.near) for r in pairs.collect()} == {("river", "rivver"), ("rivver", "river"), ("hallo", "hello"), ("hello", "hallo")}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
