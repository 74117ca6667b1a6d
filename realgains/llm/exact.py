"""Exact deduplication against an index of digests seen before.

The digests of a history are spread over buckets, and each bucket gets a
minimal perfect hash: a function that gives every digest its own slot with no
slot empty. A slot holds the full digest, the row that stays and the group's
size. A lookup computes the slot and compares all 32 bytes, so a digest that
is not in the history is never taken for one that is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.tables import documents, save

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for a null doc_id, so that ids stay integers in pandas; smaller than any other.
NO_ID = -(2**63)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _mix(words: np.ndarray, level: int) -> np.ndarray:
    """A hash of all four words of each digest, another one at each level."""
    x = np.full(len(words), level + 1, np.uint64)
    for k in range(4):
        x = (x ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
    return x


def build_levels(words: np.ndarray) -> list[np.ndarray]:
    """Bit maps of a minimal perfect hash: a key rests at the first level where it is alone at its place."""
    levels = []
    while len(words):
        size = 2 * len(words)
        at = (_mix(words, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[at]]
    return levels


def slots_of(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot of each key, numbered over all levels; -1 where no level holds the key."""
    slot, open_, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, alone in enumerate(levels):
        at = (_mix(words[open_], level) % np.uint64(len(alone))).astype(np.int64)
        here = alone[at]
        slot[open_[here]] = before + np.cumsum(alone)[at[here]] - 1
        open_, before = open_[~here], before + int(alone.sum())
    return slot


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row per digest of (doc_id, digest): the largest doc_id (NO_ID if all are null) and the number of rows."""
    largest = F.coalesce(F.max("doc_id"), F.lit(NO_ID))
    return rows.groupBy("digest").agg(largest.alias("keep_id"), F.count("*").alias("group_size"))


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """Index digest groups: a row per bucket with its bit maps and slots."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        words = _words(list(pdf.digest))
        levels = build_levels(words)
        slots = pdf.iloc[np.argsort(slots_of(levels, words))]
        return pd.DataFrame({
            "bucket": [pdf.bucket.iloc[0]],
            "sizes": [[len(x) for x in levels]],
            "bits": [np.packbits(np.concatenate(levels)).tobytes()],
            "digests": [b"".join(slots.digest)],
            "keep_ids": [slots.keep_id.tolist()],
            "group_sizes": [slots.group_size.tolist()],
        })

    schema = "bucket long, sizes array<long>, bits binary, digests binary, keep_ids array<long>, group_sizes array<long>"
    return history.withColumn("bucket", bucket_of(buckets)).groupBy("bucket").applyInPandas(build, schema)


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def look_up(index: DataFrame, arrivals: DataFrame, buckets: int) -> DataFrame:
    """Groups of the index with the arrivals that repeat them, and the groups of all other arrivals.

    Both sides hold a row per digest, so a text with many copies is one row.
    ``seen_before`` tells whether the index holds the digest.
    """

    def merge(held: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        new = new[["digest", "keep_id", "group_size"]]
        if held.empty:
            return new.assign(seen_before=False)
        row = held.iloc[0]
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), count=int(sum(row.sizes))).astype(bool)
        levels = np.split(bits, np.cumsum(row.sizes)[:-1])
        stored = [row.digests[i : i + 32] for i in range(0, len(row.digests), 32)]
        keep, size = np.array(row.keep_ids, np.int64), np.array(row.group_sizes, np.int64)
        slot = slots_of(levels, _words(list(new.digest)))
        same = np.array([s >= 0 and stored[s] == d for s, d in zip(slot, new.digest, strict=True)], bool)
        keep[slot[same]] = np.maximum(keep[slot[same]], new.keep_id[same])
        size[slot[same]] += new.group_size[same]
        known = pd.DataFrame({"digest": stored, "keep_id": keep, "group_size": size, "seen_before": True})
        return known if same.all() else pd.concat([known, new[~same].assign(seen_before=False)])

    with_bucket = arrivals.withColumn("bucket", bucket_of(buckets))
    return index.groupBy("bucket").cogroup(with_bucket.groupBy("bucket")).applyInPandas(
        merge, "digest binary, keep_id long, group_size long, seen_before boolean"
    )


def mark_copies(docs: DataFrame, is_history: Column, keys_per_bucket: int = 2048) -> DataFrame:
    """Mark every document as kept or as a copy, looking arrivals up in an index of the history.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored. ``is_history`` tells the rows to index; the others (null
    included) arrive later. Texts are equal when identical after lower-casing
    A-Z; null counts as empty. Of equal texts the largest doc_id stays, a null
    one last; rows that repeat a doc_id and its text stay or go together.
    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``, ``seen_before`` (the history has the text).
    """
    old = F.coalesce(is_history, F.lit(False)).alias("old")
    rows = save(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"), old), "digests")
    larger_side = max((row["count"] for row in rows.groupBy("old").count().collect()), default=0)
    buckets = max(1, larger_side // keys_per_bucket)
    index = build_index(digest_groups(rows.where("old")), buckets)
    groups = look_up(index, digest_groups(rows.where("not old")), buckets)
    keep_id = F.nullif(F.col("keep_id"), F.lit(NO_ID))
    return rows.join(groups, "digest").select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "seen_before",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the copies among all documents, the half with smaller numbers being the history."""
    docs = documents(spark, data_dir)
    ends = docs.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).first()
    return mark_copies(docs, F.col("doc_id") <= ((ends.a or 0) + (ends.b or 0)) // 2)
