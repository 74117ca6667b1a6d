"""Spelling variants: words one edit apart, found in a reduced alphabet.

Letters are hashed to a few symbols, so many words share one reduced word and
its neighbours are few. Each word looks up all reduced words within one edit of
its own; the words behind them are compared letter by letter. A variant's form
is its most frequent near word if that is clearly more frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realgains.llm.membership import bit_map, passes
from realgains.llm.tables import save, slices

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Symbols of the reduced alphabet.
SYMBOLS = 8
#: Reduced words are compared as polynomials of their symbols at this odd number, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Distinct words that a task counts before it passes their counts on.
MOST_COUNTED = 1_000_000
#: Letters whose neighbourhoods are made at once.
LOT_LETTERS = 1 << 18


def count_words(
    docs: DataFrame, least_letters: int = 5, least_count: int = 3, rewrite: Callable[[list[bytes], object], list[bytes]] | None = None
) -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``n``; short and rare words are left out.

    ``docs`` has ``doc_id`` and ``text`` (null: no words); other columns are
    ignored, and repeated rows count each. Words are runs of the letters A-Z
    (lower-cased), a-z and U+00C0 to U+00FF. ``rewrite(words, doc_id)`` may
    change a document's words (in UTF-8) before they are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(list(seen), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = LETTERS.findall((text or "").encode().lower().decode())
                if found:
                    words = "\n".join(found).encode().split(b"\n")
                    seen.update(rewrite(words, doc_id) if rewrite else words)
            if len(seen) > MOST_COUNTED:
                yield flush()
                seen.clear()
        yield flush()

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, BASE))])


def neighbourhoods(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of each reduced word, and the codes of all reduced words within one edit with the word each belongs to.

    The neighbourhood holds the reduced word itself, as letters with one symbol may replace each other.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    symbol = (letters * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
    of = np.repeat(np.arange(len(words)), size)
    start = np.cumsum(size) - size
    at = np.arange(len(letters)) - start[of]
    power = _powers(int(size.max(initial=0)) + 1)
    # A word's code is the sum of symbol * BASE**(letters before it); so the rest moves by one power with an edit.
    term = symbol * power[at]
    before = np.cumsum(term, dtype=np.uint64) - term
    code = np.zeros(len(words), np.uint64)
    np.add.at(code, of, term)
    before -= (before[start[size > 0]] if len(letters) else before)[np.cumsum(size > 0)[of] - 1]
    after = code[of] - before - term
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    codes = [code, before + after * inverse]
    owners = [np.arange(len(words)), of]
    put = every[:, None] * power[at]
    codes += [(before + after + put).ravel(), (before + put + (term + after) * BASE).ravel()]
    owners += [np.tile(of, SYMBOLS)] * 2
    codes.append((code + every[:, None] * power[size]).ravel())  # a symbol after the last
    owners.append(np.tile(np.arange(len(words)), SYMBOLS))
    return code, np.concatenate(codes), np.concatenate(owners)


def _lots(words: list[str]) -> Iterator[list[str]]:
    """The words in lots of about LOT_LETTERS letters, one word at least."""
    lot, letters = [], 0
    for word in words:
        lot.append(word)
        letters += len(word)
        if letters >= LOT_LETTERS:
            yield lot
            lot, letters = [], 0
    if lot:
        yield lot


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that differ by one letter inserted, deleted or replaced.

    Returns ``word``, ``near`` and the near word's count ``near_n``; each pair appears from both sides.
    The neighbourhoods have many times the rows of the stored words they are made from, by whose size
    Spark would judge them; so they are merged with the words, never gathered and broadcast.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [neighbourhoods(lot)[0] for lot in _lots(batch.column(0).to_pylist())]
            code = np.concatenate([np.zeros(0, np.uint64), *codes]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code)], names=["near", "near_n", "code"])

    reduced = save(words.select("word", "n").mapInArrow(reduce, "near string, near_n long, code long"), "reduced-words")
    known = bit_map(reduced, "code")

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in _lots(batch.column(0).to_pylist()):
                _, code, owner = neighbourhoods(lot)
                some = passes(known.value, code)
                code, owner = code[some], owner[some]
                order = np.lexsort((code, owner))
                code, owner = code[order], owner[order]
                new = np.ones(len(code), bool)
                new[1:] = (np.diff(owner) != 0) | (code[1:] != code[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lot).take(pa.array(owner[new])), pa.array(code[new].view(np.int64))], names=["word", "code"]
                )

    around = reduced.select("near").mapInArrow(look_around, "word string, code long")
    return around.join(reduced.hint("merge"), "code").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """Follow each ``word``'s ``form`` to the last one (``root``); a step leads to a more frequent word, so paths end."""
    path = save(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:  # each round doubles the steps taken
        further = path.select(F.col("word").alias("root"), F.col("root").alias("__further"))
        joined = save(path.join(further.hint("merge"), "root", "left"), "spelling-steps")
        if joined.where(F.col("__further").isNotNull()).isEmpty():
            return path
        path = joined.select("word", F.coalesce("__further", "root").alias("root"))


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """Give every word its more frequent spelling.

    ``words`` has distinct, non-null ``word`` and its count ``n``; other
    columns are ignored. A word's ``form`` is its near word of largest count
    (ties: the smallest word) if that is at least ``times`` its own count, else
    null. Adds ``root`` (the last word on the way from form to form, or the
    word itself), ``n_near`` (number of near words) and ``form_n``.
    """
    words = save(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    more = -F.col("best.less") >= times * F.col("n")
    found = save(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(more, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(more, -F.col("best.less")).alias("form_n"),
    ), "word-forms")
    last = roots(found.where("form is not null"))
    return found.join(last.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
