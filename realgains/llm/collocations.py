"""Collocations: phrases whose words occur together far more often than apart.

Each shard of texts gets an index over word numbers. Its rows are the places of
the text, ordered by the words that follow, so the places of a phrase form an
interval. Sorting the rows stably by the word before them extends all intervals
to the left at once, as a step back through a Burrows-Wheeler transform does;
the intervals of length k are the shard's phrases of k words with their counts.
Counts are added up over shards, and every phrase is then both a left and a
right extension of the two phrases that are one word shorter.

A first pass counts hashes of words and word pairs. Phrases only extend over
pairs that are frequent in the whole corpus, so rare ones are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realgains.llm.membership import bit_map, passes
from realgains.llm.tables import documents, save, slices

#: Text of one shard. A task takes up to 17 times as much memory to index it.
SHARD_BYTES = 3 << 20
#: Letters A-Z are lower-cased, tabs count as spaces, and each sign that ends a piece becomes a full stop.
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)
NO_LANGUAGE = "und"
#: Parts of a language that are ranked on their own first.
RANKED_PARTS = 64


class _Numbers(dict):
    """Numbers the words of one language; all languages share ``words``, and 0 is the end of a piece."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]]):
        super().__init__({b".": 0})
        self.lang, self.words = lang, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append((self.lang, word))
        return number


def read_shard(langs: list[str | None], texts: list[str | None]) -> tuple[np.ndarray, list[tuple[str, bytes]], np.ndarray]:
    """The texts as word numbers with a 0 around each piece, the language and word of each number, and their hashes."""
    from xxhash import xxh64_intdigest

    words: list[tuple[str, bytes]] = [("", b"")]
    numbers: dict[str, _Numbers] = {}
    found = [np.zeros(1, np.int64)]
    for lang, text in zip(langs, texts, strict=True):
        lang = NO_LANGUAGE if lang is None else lang
        if lang not in numbers:
            numbers[lang] = _Numbers(lang, words)
        tokens = (text or "").encode().translate(PIECES).replace(b".", b" . ").split()
        tokens.append(b".")
        found.append(np.fromiter(map(numbers[lang].__getitem__, tokens), np.int64, len(tokens)))
    seeds = {lang: xxh64_intdigest(lang) for lang in ("", *numbers)}
    hashes = np.fromiter((xxh64_intdigest(word, seeds[lang]) for lang, word in words), np.uint64, len(words))
    return np.concatenate(found), words, hashes


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ mixed >> np.uint64(32)


def count_hashes(docs: DataFrame) -> DataFrame:
    """How often each word and each pair of neighbours occurs, by hash: ``hash``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=SHARD_BYTES):
            ids, _, hashes = read_shard(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            pair = ids[:-1] * len(hashes) + ids[1:]
            pair, n = np.unique(pair[(ids[:-1] > 0) & (ids[1:] > 0)], return_counts=True)
            keys = np.concatenate([hashes[1:], pair_hashes(hashes[pair // len(hashes)], hashes[pair % len(hashes)])])
            counts = np.concatenate([np.bincount(ids, minlength=len(hashes))[1:], n])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    # Few hashes of a task come from two of its shards, so they are only added up once they are with their key.
    return docs.mapInArrow(count, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))


def shard_phrases(ids: np.ndarray, wanted: np.ndarray, linked: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where each phrase of 1, 2, ... ``longest`` words first stands, and how often it occurs.

    ``wanted`` tells the places where a phrase may start, ``linked`` those whose word may go on with the next.
    """
    at = np.flatnonzero(wanted)
    interval = np.zeros(len(at), np.int64)
    for _ in range(longest):
        order = np.argsort(ids[at], kind="stable")
        at, interval = at[order], interval[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(ids[at]) != 0) | (np.diff(interval) != 0)
        first = np.flatnonzero(new)
        yield at[first], np.diff(np.append(first, len(at)))
        interval = np.cumsum(new)
        before = linked[at - 1]  # the text starts with a 0, which links to nothing
        at, interval = at[before] - 1, interval[before]


def count_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Phrases that occur ``least`` times or more in a language: ``lang``, ``phrase``, ``words``, ``n``.

    The empty phrase, of 0 words, counts all words of the language.
    """
    frequent = bit_map(count_hashes(docs).where(F.col("n") >= least), "hash")

    def enumerate_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "words", "n"]
        for batch in slices(batches, most_bytes=SHARD_BYTES):
            ids, words, hashes = read_shard(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            langs = pa.array([lang for lang, _ in words])
            texts = pa.array([word for _, word in words], pa.binary()).cast(pa.string())
            total = pa.table({"lang": langs.take(pa.array(ids[ids > 0]))}).group_by("lang").aggregate([([], "count_all")])
            rows = total.num_rows
            yield pa.RecordBatch.from_arrays(
                [total["lang"].combine_chunks(), pa.array([""] * rows), pa.array([0] * rows, pa.int32()), total["count_all"].combine_chunks()], names=names
            )
            known = passes(frequent.value, hashes)
            known[0] = False
            wanted = known[ids]
            linked = np.append(wanted[:-1] & wanted[1:], False)
            some = np.flatnonzero(linked)
            linked[some] = passes(frequent.value, pair_hashes(hashes[ids[some]], hashes[ids[some + 1]]))
            for k, (at, n) in enumerate(shard_phrases(ids, wanted, linked, longest)):
                for a in range(0, len(at), 1 << 16):
                    start = at[a : a + (1 << 16)]
                    parts = [texts.take(pa.array(ids[start + i])) for i in range(k + 1)]
                    phrase = pc.binary_join_element_wise(*parts, " ") if k else parts[0]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(ids[start])), phrase, pa.array(np.full(len(start), k + 1, np.int32)), pa.array(n[a : a + (1 << 16)])], names=names
                    )

    counted = docs.mapInArrow(enumerate_, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``longest`` words that occur ``least`` times or more.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); other
    columns are ignored, and repeated rows count each. A-Z are lower-cased;
    phrases do not cross ``. , ; : ! ?`` or line ends. A phrase's score is how
    much more often it occurs than if its two parts were independent, in
    thousandths, at the cut where that is least. Phrases that only occur
    within one longer phrase are left out. Returns ``lang``, ``rank`` (by
    score, then count, then phrase), ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (the parts' counts), ``n`` (all words) and ``score``.
    """
    counts = save(count_phrases(docs.select("lang", "text"), least, longest), "phrases")
    phrases = counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    size = F.col("words")
    shorter = F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase")
    extended = phrases.where("words >= 3").select("lang", shorter, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(extended, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = own.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, size - F.col("cut")).alias("right")
    )
    count_of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    exact = lambda name: f"cast({name} as decimal(20, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    scored = (
        cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
        .join(counts.where("words = 0").select("lang", "n"), "lang").withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part_of).orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return collocations(documents(spark, data_dir))
