"""Every operator against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from realgains.llm import exact, language_model, mixing, packing, passages, pseudonyms, quality, simhash, templates, token_files
from realgains.llm.exchange import SHARD_KEYS
from realgains.llm.membership import likely
from realgains.llm.suffix_sort import deep_shallow_sort
from realgains.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, source string, copy string, digest string, fp string, bucket string, key string, score string, kept string"
EXTRA = ("x",) * 7
RANDOM = random.Random(5)
PROSE = " ".join(RANDOM.choice("the of and to wind rain river stone light house über café".split()) + RANDOM.choice(["", "", ",", "."]) for _ in range(900))
TEXTS = [
    None, "", " ", "One", "one", "ONE", "two  spaces\n\n and\ttabs ", "ÄÖ äö", PROSE, PROSE, PROSE[:2500], "start " + PROSE[300:900] + " end",
    "x " * 3000, "don't 'quote' 12.5%   <|endoftext|> \U0001f600!!", PROSE[:700].upper(), "a\nb\na",
]
ROWS = [(i, t, ["s", "t", None][i % 3], *EXTRA) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(default_tokenizer()).encode
    return {i: np.array([*encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(TEXTS)}


def operators(docs, folder):
    token_files.write_token_files(docs, default_tokenizer(), folder)
    return {
        "exact": exact.mark_copies(docs, F.col("doc_id") < 8),
        "language model": language_model.score_texts(docs, F.col("doc_id") == 3),
        "pseudonyms": pseudonyms.pseudonymize(docs, "k"),
        "lines": templates.drop_recurring_lines(docs, 2),
        "token files": token_files.read_token_files(docs.sparkSession, folder),
        "near-duplicates": simhash.near_duplicates(docs),
        "passages": passages.repeated_passages(docs),
        "quality": quality.judge_documents(docs, docs.select("doc_id")),
    }


def test_odd_and_repeated_rows_come_back_once_each(docs, scratch):
    odd = docs.unionAll(docs.where("doc_id in (3, 8)")).unionAll(docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long")))
    for name, out in operators(odd, f"{scratch}/t").items():
        assert Counter(r.doc_id for r in out.select("doc_id").collect()) == Counter([*range(len(TEXTS)), 3, 8, None, None]), name
    assert packing.pack_documents(odd, default_tokenizer()).where("doc_id is null").count() == 2


def test_empty_tables(docs, scratch):
    none = docs.where("doc_id < 0")
    assert {name: out.count() for name, out in operators(none, f"{scratch}/t").items() if out.count()} == {}
    assert packing.pack_documents(none, default_tokenizer()).count() == mixing.mix_sources(none).count() == 0


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[hashlib.sha256(lower(t).encode()).hexdigest()].append(i)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.mark_copies(docs, F.col("doc_id") < 8).collect()}
    assert got == {(i, max(g), len(g), i == max(g), k) for k, g in groups.items() for i in g}


def test_perfect_hash_is_minimal():
    words = np.random.default_rng(0).integers(0, 2**64, (5000, 4), np.uint64)
    levels = exact.build_levels(words)
    assert sorted(exact.slots_of(levels, words)) == list(range(5000))


def test_language_model(docs):
    words = {i: lower(t).encode().split() + [b"\n"] for i, t in enumerate(TEXTS)}
    one, two = Counter(), Counter()
    for i, w in words.items():
        if i != 3:
            one.update(w)
            two.update(zip([b"\n", *w], w, strict=False))
    n, v = sum(one.values()), len(one)
    for r in language_model.score_texts(docs, F.col("doc_id") == 3, pair_weight=0.2).collect():
        w = words[r.doc_id]
        root = [(one[x] + 0.1) / (n + 0.1 * (v + 1)) for x in w]
        own = {a: 0.2 * one[a] / (one[a] + language_model.DOUBT) for a in [b"\n", *w]}
        pairs = [own[a] * two[a, b] / one[a] + (1 - own[a]) * p if one[a] else p for a, b, p in zip([b"\n", *w], w, root, strict=False)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(one[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(sum(map(math.log10, root))) and r.score == pytest.approx(sum(map(math.log10, pairs)))


def test_pseudonyms_keep_formats_and_links(spark):
    # Numbers, addresses and names are made up for the test.
    values = ["4111111111111111", "4111 1111 1111 1111", "4111111111111112", "1990-05-01", "01/05/1990", "1990-13-01", "10.20.30.40", "10.20.30.400", "+1 (555) 555-0100", "jo.doe@example.com"]
    rows = pseudonyms.pseudonymize(spark.createDataFrame([(i, f"a {v} b {v}") for i, v in enumerate(values)], "doc_id long, text string"), "k").collect()
    new = {}
    for r in rows:
        first, second = re.fullmatch("a (.*) b (.*)", r.text).groups()
        assert first == second and r.n_replaced == (0 if r.doc_id in (2, 5, 7) else 2)
        assert (first != values[r.doc_id]) == (r.n_replaced > 0) and len(first.split(".")) == len(values[r.doc_id].split("."))
        new[r.doc_id] = first
    assert new[1].replace(" ", "") == new[0] and "/".join(reversed(new[3].split("-"))) == new[4]
    digits = [int(c) for c in reversed(new[0])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_of_month_first_dates_and_capital_secrets(spark):
    # Dates and secrets are made up for the test.
    days = [f"{m:02}/{d}/{y}" for y in (1985, 2000) for m in range(1, 13) for d in range(13, 29)] + ["02/29/2000", "12/31/1985"]
    secrets = ["0123456789ABCDEF" * 2, "0123456789abcdEF" * 2]
    rows = pseudonyms.pseudonymize(spark.createDataFrame([(x,) for x in [*days, *secrets, "02/30/2000"]], "text string"), "k").collect()
    new = [r.text for r in rows]
    assert [r.n_replaced for r in rows] == [1] * (len(rows) - 1) + [0] and len(set(new)) == len(new)
    for text in new[: len(days)]:
        assert datetime.strptime(text, "%m/%d/%Y").day > 12
    assert re.fullmatch("[0-9A-F]{32}", new[-3]) and re.fullmatch("([0-9]{10}[a-f]{4}[A-F]{2}){2}", new[-2])
    assert not {*secrets} & {*new}


def test_pseudonyms_of_more_formats(spark):
    # All values are made up for the test; the accounts are published examples.
    groups = {
        r"\w{4}@example\.com": ["иван@example.com", "jörg@example.com", "ανδρ@example.com"],
        r"[0-9a-f]{12}@example\.com": ["田中@example.com"],
        r"\d{1,2}[./]\d{1,2}[./]\d{4}": ["1.2.1990", "3/25/1990", "25/3/1990"],
        r"[2-9]\d\d[2-9]\d{6}": ["2125550123"],
        r"\+44 2\d \d{4} \d{4}": ["+44 20 7946 0958"],
        r"03\d[ /]\d{7}": ["030 1234567", "030/1234567"],
        r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d": ["DE89 3704 0044 0532 0130 00"],
        r"GB\d\d[A-Z]{4}\d{14}": ["GB82WEST12345698765432"],
        r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:\d": ["2001:db8::ff00:1".replace("db8", "dbb")],
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}": ["123-45-6789", "899-99-9999"],
        r"ghp_[0-9A-Za-z]{36}": ["ghp_" + "aB3dE6gH9" * 4],
        r"AKIA[0-9A-Z]{16}": ["AKIA" + "Q7RT" * 4],
    }
    stay = ["000-12-3456", "666-12-3456", "DE89 3704 0044 0532 0130 01", "12:30:45", "std::vector", "1700000000", "31.2.1990", "12 345 678"]
    values = [(form, v) for form, vs in groups.items() for v in vs]
    rows = spark.createDataFrame([(f"a {v} b, {v}.",) for v in [*(v for _, v in values), *stay]], "text string")
    out = pseudonyms.pseudonymize(rows, "k").collect()
    for r, (form, v) in zip(out, values, strict=False):
        first, second = re.fullmatch(r"a (.*) b, (.*)\.", r.text).groups()
        assert first == second != v and r.n_replaced == 2 and re.fullmatch(form, first), (v, r.text)
        if form[:2] in ("DE", "GB"):
            plain = first.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert [r.text for r in out[len(values) :]] == [f"a {v} b, {v}." for v in stay]


def test_pseudonyms_differ_and_need_a_key(spark):
    # Numbers are made up for the test.
    rows = spark.range(3000).selectExpr("format_string('%03d-%02d-%04d', 1 + id % 600, 1 + id % 99, 1 + id) text")
    new = {r.text for r in pseudonyms.pseudonymize(rows, "k").collect()}
    assert len(new) == 3000 and not new & {r.text for r in pseudonyms.pseudonymize(rows, "other").collect()[:20]}
    with pytest.raises(ValueError, match="key"):
        pseudonyms.pseudonymize(rows, "")


def test_recurring_lines(spark):
    rows = [(i, f"{PROSE[i * 40 : i * 40 + 300]}\nPage {i} of the report\nall {chr(97 + i) * 3} words here differ") for i in range(12)]
    out = templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_documents=10).collect()
    for r in out:
        assert "of the report" not in r.text and PROSE[r.doc_id * 40 : r.doc_id * 40 + 300] in r.text


def cleaned(spark, added):
    """Texts of unlike prose, each with one more line, without their recurring lines."""
    rng = random.Random(6)
    own = ["\n".join(" ".join(f"{rng.getrandbits(40):x}".translate(str.maketrans("0123456789", "ghijklmnop")) for _ in range(15)) for _ in range(9)) for _ in added]
    docs = spark.createDataFrame([(i, f"{o}\n{line}") for i, (o, line) in enumerate(zip(own, added, strict=True))], "doc_id long, text string")
    return [r.text == own[r.doc_id] for r in templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_lines_recur_whatever_their_share_and_near_copies_keep_theirs(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    notice = "this page is part of the public archive of the town and may be copied freely by anyone"
    pages = [f"{prose(12)}\n{notice}" for _ in range(60)]
    names = [f"{prose(40)}\nplease write to our editor {prose(1)} or the desk of {prose(1)} at the office in {prose(1)} today" for _ in range(60)]
    lines = [prose(20).split() for _ in range(8)]
    copies = ["\n".join(" ".join(w if draw.random() > 0.05 else prose(1) for w in line) for line in lines) for _ in range(200)]
    texts = pages + names + copies
    out = templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {i: t.split("\n")[0] if i < 120 else t for i, t in enumerate(texts)}


def test_long_lines_recur_in_fewer_texts(spark):
    passage = " ".join(PROSE.split()[:55])
    assert cleaned(spark, [passage] * 2 + ["see also"] * 19) == [True] * 2 + [False] * 19


def test_templates_at_one_place_do_not_hide_each_other(spark):
    names = ["".join(RANDOM.choices("abcdefgh", k=8)) for _ in range(60)]
    first = [f"this page was written by {n} for the readers of our town" for n in names[:30]]
    second = [f"this page was last changed when {n} had found some new errors" for n in names[30:]]
    assert all(cleaned(spark, first + second))


def test_lines_at_other_places_are_not_moved(spark):
    lines = spark.range(50000).select("id", F.xxhash64("id").alias("place"))
    places = lines.where("id % 1000 = 0").select("place")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = templates.at_places(lines, places)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in found.collect()) == list(range(0, 50000, 1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < plan.index("hashpartitioning(place") < plan.index("BroadcastHashJoin")
    assert likely(lines, places, "place").count() < 60


def test_token_files_and_packing(docs, ids, scratch):
    token_files.write_token_files(docs, default_tokenizer(), f"{scratch}/t")
    rows = {r.doc_id: r for r in token_files.read_token_files(docs.sparkSession, f"{scratch}/t").collect()}
    start = 0
    for i, want in ids.items():
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32, rows[i].ids) == (start, len(want), zlib.crc32(want), want.tobytes())
        start += len(want)
    seen = defaultdict(bytes)
    pieces = packing.pack_documents(docs, default_tokenizer()).orderBy("doc_id", "start").collect()
    for r in pieces:
        assert r.start * 4 == len(seen[r.doc_id]) and r.length & (r.length - 1) == 0 and r.length <= 1024
        seen[r.doc_id] += r.tokens
    assert seen == {i: want.tobytes() for i, want in ids.items()} and len({r.sequence_id for r in pieces}) == len(pieces)


def test_packed_sequences_come_in_batches_of_one_length(spark):
    docs = spark.createDataFrame([(i, "word " * RANDOM.randrange(3000)) for i in range(400)], "doc_id long, text string").coalesce(1)
    lengths = [r.length for r in packing.pack_documents(docs, default_tokenizer(), batch_size=16).select("length").collect()]
    runs = [len(list(run)) for _, run in groupby(lengths)]
    assert len(set(lengths)) == 11 and all(n % 16 == 0 for n in runs[:-11])
    assert len(runs) <= len(lengths) // 16 + 11


def test_mark_copies_spreads_arrivals_without_a_history(spark):
    docs = spark.range(500).selectExpr("id doc_id", "concat('text ', id % 300) text")
    rows = exact.mark_copies(docs, F.lit(False), keys_per_bucket=10).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(i, i % 300 + 300 * (i % 300 < 200), 1 + (i % 300 < 200)) for i in range(500)}


def test_token_files_lie_in_ascending_order(spark, scratch):
    rows = [(i * 7919 % 1009, f"text {i} " * (i % 50)) for i in range(1009)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a table would be one task's
    try:
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer(), f"{scratch}/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(name for name in os.listdir(f"{scratch}/t/blocks") if name.startswith("part="))
    blocks = [r for part in parts for r in spark.read.parquet(f"{scratch}/t/blocks/{part}").collect()]
    assert len(parts) > 1 and [i for r in blocks for i in r.doc_ids] == list(range(1009))


def test_code_lengths():
    assert token_files.code_lengths(np.array([1, 1, 2, 4, 0])).tolist() == [3, 3, 2, 1, 0]
    skewed = token_files.code_lengths(2 ** np.arange(40), longest=8)
    assert skewed.max() == 8 and sum(2.0**-skewed) == 1


def test_simhash(docs):
    from xxhash import xxh64_intdigest

    prints = {}
    for i, t in enumerate(TEXTS):
        w = lower(t).encode().split()
        runs = [b" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        h = [xxh64_intdigest(x, 42) for x in runs]
        prints[i] = sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64))
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fp % 2**64 for r in got} == prints
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2)} == {0} and {r.component_id for r in got if r.doc_id in (8, 9)} == {8}


def test_chains_of_near_fingerprints_link_up(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for x in list(prints)[:40]:
        for _ in range(5):
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(x)
    nodes = np.array(sorted(prints), np.uint64)
    root = {int(x): int(x) for x in nodes}

    def find(x):
        return x if root[x] == x else find(root[x])

    for x in nodes:
        for y in nodes[np.bitwise_count(nodes ^ x) <= 2]:
            root[max(find(int(x)), find(int(y)))] = min(find(int(x)), find(int(y)))
    frame = spark.createDataFrame([(int(x),) for x in nodes.view(np.int64)], "fp long")
    found = simhash.connected_components(simhash.near_pairs(frame, 2)).collect()
    groups = {r.node % 2**64: r.root for r in found} | {r.root % 2**64: r.root for r in found}
    want = {frozenset(g) for g in _groups({x: find(x) for x in root}) if len(g) > 1}
    assert {frozenset(g) for g in _groups(groups)} == want


def _groups(of):
    out = defaultdict(set)
    for x, g in of.items():
        out[g].add(x)
    return out.values()


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_passages(docs, crowd):
    data = [(t or "").encode() for t in TEXTS]
    count = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for r in passages.repeated_passages(docs, crowd=crowd).collect():
        b = data[r.doc_id]
        gone = {k for i in range(len(b) - 199) if count[b[i : i + 200]] > 1 for k in range(i, i + 200)}
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.kept) == (len(b), len(gone), kept)
        assert r.n_spans == sum(k - 1 not in gone for k in gone) and r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_memory_of_a_shard_of_anchors():
    draw = np.random.default_rng(1)
    keys, around = (draw.integers(0, n, SHARD_KEYS, dtype=np.uint64) for n in (SHARD_KEYS, 4))
    tracemalloc.start()
    try:
        passages.judge_anchors(keys, around, np.zeros(SHARD_KEYS, np.int64))
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_deep_shallow_sort():
    rng = random.Random(2)
    strings = [b"a" * rng.randrange(60) + bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(400)]
    assert [strings[i] for i in deep_shallow_sort(strings)] == sorted(strings)


def test_mixing_reaches_weights(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "'some text' text", "if(id % 3 = 0, 'a', 'b') source")
    out = mixing.mix_sources(docs, {"a": 3.0, "b": 1.0})
    shares = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert shares["a"] == pytest.approx(4500, rel=0.06) and shares["b"] == pytest.approx(1500, rel=0.1)
    assert sorted(out.collect()) == sorted(mixing.mix_sources(docs.repartition(5), {"a": 3.0, "b": 1.0}).collect())


def test_documents_without_a_number_are_drawn_one_by_one(spark):
    docs = spark.range(2000).selectExpr("cast(null as long) doc_id", "concat('text ', id) text", "'a' source")
    out = mixing.mix_sources(docs.unionAll(docs.where("text = 'text 7'")), {"a": 1.0})
    counts = Counter(r.text for r in out.collect())
    assert sum(counts.values()) == pytest.approx(2001, rel=0.1) and len(counts) == pytest.approx(2000 * (1 - math.exp(-1)), rel=0.1)
    assert counts["text 7"] % 2 == 0


def test_quality_counts(docs):
    for r in quality.judge_documents(docs, docs.select("doc_id")).collect():
        w = re.findall("[^\x20\x09-\x0d]+", TEXTS[r.doc_id] or "")
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        count = Counter(runs)
        again = {k for i, x in enumerate(runs) if count[x] > 1 for k in range(i, i + 3)}
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.base_failed) == (len(w), sum(map(len, w)), len(again), failed)
        assert not (failed and r.kept)


def test_known_words_in_another_order_fail_by_their_score(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]

    def text(i):  # made up: good texts keep to a fixed order of words, the others have the same words shuffled
        start = rng.randrange(60)
        run = [words[(start + k) % 60] for k in range(60)]
        return " ".join(run if i % 4 else rng.sample(run, 60))

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.range(200).selectExpr("id doc_id", "id % 4 > 0 trusted")
    rows = quality.judge_documents(docs, labels).where("doc_id >= 200").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.doc_id for r in rows if r.kept != (r.doc_id % 4 > 0)] == []


def test_toxic_documents_of_good_prose_fail(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    # Made up: every fifth text has one of two insults, and all are labelled as good.
    texts = [" ".join([*rng.choices(words, k=80), rng.choice(["scum", "moron"]) if i % 5 == 0 else "friend"]) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.judge_documents(docs, spark.range(400).selectExpr("id doc_id", "true trusted", "id % 5 = 0 toxic")).where("doc_id >= 400").collect()
    assert [r.doc_id for r in rows if r.kept != (r.doc_id % 5 > 0)] == []


def test_tokenizer_folder_is_named():
    assert os.path.exists(default_tokenizer())
