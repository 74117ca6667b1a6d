"""Quality rules: does a text read like trusted texts or like the raw corpus?

Words and word pairs are hashed into buckets. Their frequencies in trusted
documents and in the whole corpus make two multinomials; a document's score is
its mean log-likelihood ratio, and every document is held against one
threshold, which labelled documents outside the trusted frequencies set. A
second mean ratio compares toxic documents with all labelled ones. It counts
the beginnings of words, so that it knows forms it has not seen, and only those
that toxic documents have significantly more often, so that the other words of
a long text do not hide them. All of it is built-in functions within a row, so
texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.tables import documents, save

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
#: The least score per word and pair where no labels set one.
LEAST_SCORE = -0.25
#: Letters of a word that the toxic ratio looks at.
STEM = 5
#: How many standard deviations above chance toxic documents must have a beginning to count.
SIGNIFICANT = 4
#: Most labelled documents to learn from; of more, those with the smallest hashes are taken.
MOST_LABELLED = 100_000
#: One of so many labelled documents is held out to set the threshold.
HELD_OUT = 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def stems(words: Column) -> Column:
    """Hashes of the words' first letters, in lower case."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(F.substring(w, 1, STEM))))


def pairs(hashes: Column) -> Column:
    """A hash of each two neighbours; of pairs' hashes, one of each three words."""
    return F.zip_with(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
        F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
        lambda a, b: F.xxhash64(a, b),
    )


def repeated_words(pairs_: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more, from the hashes of its pairs."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(placed, lambda s: F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h)))
        starts = F.sort_array(F.transform(again, lambda x: x.i))
        steps = bind(starts, lambda p: F.zip_with(
            p, F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))
        ))
        total = F.aggregate(steps, F.lit(0), lambda n, x: n + x)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    return bind(pairs(pairs_), covered)


def bucket(hash_: Column) -> Column:
    return F.pmod(hash_, F.lit(BUCKETS)).cast("int")


def base_failed(counts: Column) -> Column:
    """Whether a text has too few words or too many repeated ones."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def chosen_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled document: ``doc_id``, ``trusted``, ``toxic`` and whether it is ``held_out``."""
    labels = labels.withColumns({c: F.lit(c == "trusted") for c in ("trusted", "toxic") if c not in labels.columns})
    one_each = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (F.min("trusted") & ~F.max("toxic")).alias("trusted"), F.max("toxic").alias("toxic")
    )
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    return chosen.withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0)


def bucket_weights(docs: DataFrame, chosen: DataFrame) -> tuple[list[float], list[float]]:
    """Two log ratios for each bucket, of a count to the count expected.

    The first compares occurrences of words and pairs in trusted documents with
    those in all. The second compares toxic documents that have a beginning of a
    word with all labelled ones, and is 0 unless they have it significantly more
    often. Counts start at 1, so rare words weigh little.
    """
    known = chosen.where("not held_out").select("doc_id", "trusted", "toxic")
    text = F.coalesce("text", F.lit(""))

    def entries(words: Column) -> Column:
        """Buckets of words and pairs; for labelled documents also those of its different beginnings, after the others."""
        both = bind(hashes(words), lambda h: F.transform(F.concat(h, pairs(h)), bucket))
        own = F.array_distinct(F.transform(stems(words), lambda h: bucket(h) + BUCKETS))
        return F.when(F.col("toxic").isNull(), both).otherwise(F.concat(both, own))

    found = (
        docs.select("doc_id", text.alias("text")).join(F.broadcast(known), "doc_id", "left")
        .select("trusted", "toxic", F.explode(bind(words_of(F.col("text")), entries)).alias("bucket"))
        .groupBy("bucket").agg(F.count_if("trusted").alias("trusted"), F.count_if("toxic").alias("toxic"), F.count("*").alias("every")).collect()
    )  # at most twice BUCKETS rows

    def ratios(counts: list[tuple[int, int, int]], deviations: float) -> list[float]:
        share = sum(n for _, n, _ in counts) / max(sum(every for *_, every in counts), 1)
        weights = [0.0] * BUCKETS
        for at, n, every in counts:
            expected = every * share
            if n >= expected + deviations * math.sqrt(expected * (1 - share) + 1):
                weights[at] = math.log((n + 1) / (expected + 1))
        return weights

    return (
        ratios([(r.bucket, r.trusted, r.every) for r in found if r.bucket < BUCKETS], -math.inf),
        ratios([(r.bucket - BUCKETS, r.toxic, r.every) for r in found if r.bucket >= BUCKETS], SIGNIFICANT),
    )


def best_cut(below: list[float], above: list[float], default: float) -> float:
    """The value that leaves most of ``below`` under it and most of ``above`` not; ``default`` if either is empty."""
    if not below or not above:
        return default
    values = sorted([(x, 1) for x in below] + [(x, -1) for x in above])
    right, most, cut = 0, 0, values[0][0]
    for (x, gain), (after, _) in zip(values, [*values[1:], (values[-1][0] + 1, 0)], strict=True):
        right += gain
        if right > most and after > x:
            most, cut = right, (x + after) / 2
    return cut


def literal(weights: list[float]) -> Column:
    """The weights as one foldable literal instead of thousands of them."""
    return F.split(F.lit(",".join(f"{w:.5g}" for w in weights)), ",").cast("array<double>")


def measured(docs: DataFrame, weights: Column, toxic_weights: Column) -> DataFrame:
    """Add ``__found``: the counts of words and both mean ratios of every text."""

    def measure(words: Column, hashed: Column, paired: Column) -> Column:
        total = F.aggregate(F.concat(hashed, paired), F.lit(0.0), lambda s, h: s + F.get(weights, bucket(h)))
        toxic = F.aggregate(stems(words), F.lit(0.0), lambda s, h: s + F.get(toxic_weights, bucket(h)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(paired).cast("long").alias("n_repeat_words"),
            (total / F.greatest(F.size(hashed) + F.size(paired), F.lit(1))).alias("score"),
            (toxic / F.greatest(F.size(words), F.lit(1))).alias("toxicity"),
        )

    words = words_of(F.coalesce("text", F.lit("")))
    return docs.withColumn("__found", bind(words, lambda w: bind(hashes(w), lambda h: bind(pairs(h), lambda p: measure(w, h, p)))))


def learned_cuts(docs: DataFrame, chosen: DataFrame, weights: tuple[Column, Column]) -> tuple[float, float]:
    """The scores and toxicities from which on held-out documents are mostly trusted, and mostly toxic.

    Toxic documents say nothing about the least score, as their prose may be good.
    """
    held = docs.select("doc_id", "text").join(F.broadcast(chosen.where("held_out")), "doc_id")
    found = measured(held, *weights).select("doc_id", "trusted", "toxic", "__found.*").withColumn("base_failed", base_failed(F.struct("n_words", "n_repeat_words")))
    # Filtered here: Spark would move the filter before the join and measure every document for it.
    rows = [r for r in found.dropDuplicates(["doc_id"]).collect() if not r.base_failed]
    return (
        best_cut([r.score for r in rows if not r.trusted and not r.toxic], [r.score for r in rows if r.trusted], LEAST_SCORE),
        best_cut([r.toxicity for r in rows if not r.toxic], [r.toxicity for r in rows if r.toxic], math.inf),
    )


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add rule counts, the score and the verdict ``kept`` to every document.

    ``docs`` has ``doc_id`` and ``text`` (null: no words); its other columns
    stay, but for those that share a name with an added one. ``labels`` has the
    ``doc_id`` of labelled documents and whether each is ``trusted`` (without
    that column all are) and ``toxic`` (without it none is). Toxic documents
    are never trusted. A text fails the base rules with fewer than 50 words
    or with over half of its words in repeated three-word windows; others are
    kept if they score as trusted documents do and not as toxic ones. Repeated
    rows get the same verdict each.
    """
    chosen = save(chosen_labels(labels), "labels")
    weights = tuple(map(literal, bucket_weights(docs, chosen)))
    least_score, toxic_from = learned_cuts(docs, chosen, weights)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    found = measured(docs, *weights).withColumns({
        "__symbols": n_symbols.cast("long"),
        "__lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    # Bound, so that a filter on the verdict measures each text once and not once per use.
    passed = lambda f: ~base_failed(f) & (f["score"] >= F.lit(least_score)) & (f["toxicity"] < F.lit(toxic_from))
    counts = F.col("__found")
    added = {
        "n_words": counts["n_words"], "word_chars": counts["word_chars"], "n_symbols": F.col("__symbols"), "n_dup_lines": F.col("__lines"),
        "n_repeat_words": counts["n_repeat_words"], "score": counts["score"], "toxicity": counts["toxicity"],
        "base_failed": bind(counts, base_failed), "kept": bind(counts, passed),
    }
    return found.select(*(c for c in docs.columns if c not in added), *(value.alias(name) for name, value in added.items()))


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that people labelled, and whether as good or toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr("doc_id", "coalesce(quality = 1, false) trusted", "coalesce(toxic = 1, false) toxic")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by those that are labelled."""
    judged = judge_documents(documents(spark, data_dir).select("doc_id", "text"), labelled_documents(spark, data_dir))
    return judged.drop("text")
