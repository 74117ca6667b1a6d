"""Near-duplicates by SimHash: fingerprints that differ in few bits, found by tiled exact comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realgains.llm.tables import documents, save, slices
from realgains.operators.components import connected_components

#: Fingerprints compared at once: a tile's side.
TILE = 512
#: Most fingerprints expected with the same population counts.
GROUP = 1 << 15
#: The share of random fingerprints with the most frequent counts, by the number of parts that are counted.
FULLEST = {2: 0.02, 4: 1.5e-3, 8: 3.1e-5}
#: Rows that one call compares, group by group.
LOT = 1 << 19


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``size`` words, or of all words if there are fewer; A-Z lower-cased."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # bytes.lower and split know ASCII letters and white space only
    if len(words) <= size:
        runs: Iterator[bytes] = iter([b" ".join(words)] if words else [])
    else:
        runs = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    return np.fromiter(map(xxh64_intdigest, runs, repeat(42)), np.uint64)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each document's hashes, the bits set in over half of them."""
    n = np.fromiter(map(len, hashes), np.int64, len(hashes))
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if not len(some):
        return out
    h, n = np.concatenate(hashes), n[some]
    # Eight bits are counted at once in the bytes of a word, over at most 255 hashes.
    runs = -(-n // 255)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(n) - n - 255 * first_run, runs) + 255 * np.arange(runs.sum())
    for k in range(8):
        counts = np.add.reduceat(h >> np.uint64(k) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(counts.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_run)
        for byte in range(8):
            out[some] |= (2 * counts[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + k)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """SimHash of every text: ``doc_id`` and ``fp``, the 64 bits as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            fp = majority_bits([shingle_hashes(t or "", shingle_words) for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp.view(np.int64))], names=["doc_id", "fp"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fp", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(of, schema)


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows the same, smallest label; ``label`` points from each row to its group's first."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


def link_tiles(left: np.ndarray, right: np.ndarray | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link unsigned fingerprints within ``bits`` of each other; pairs that span the groups, not all pairs.

    Compares ``left`` with ``right``, or with itself if that is None. Both are
    ordered by population count, and tiles whose counts differ by more than
    ``bits`` are skipped, since such fingerprints differ in more bits.
    """
    parts = [x[np.argsort(np.bitwise_count(x), kind="stable")] for x in ([left] if right is None else [left, right])]
    every = np.concatenate(parts)
    counts = np.bitwise_count(every).astype(np.int64)
    label = np.arange(len(every))
    split = 0 if right is None else len(left)
    for a in range(0, len(left), TILE):
        a_end = min(a + TILE, len(left))
        for b in range(a if right is None else split, len(every), TILE):
            b_end = min(b + TILE, len(every))
            if counts[b] - counts[a_end - 1] > bits:
                break
            if counts[a] - counts[b_end - 1] > bits:
                continue
            i, j = np.nonzero(np.bitwise_count(every[a:a_end, None] ^ every[None, b:b_end]) <= bits)
            join_labels(label, i + a, j + b)
    linked = np.flatnonzero(label != np.arange(len(every)))
    return every[linked], every[label[linked]]


def near_pairs(prints: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints ``fp`` within ``bits`` of each other.

    Fingerprints are grouped by the population counts of equal parts of their
    64 bits, since two that are near have near counts in every part. Each
    group meets the groups whose counts differ by ``bits`` in all; more
    fingerprints are cut into more parts, and full groups are salted.
    """
    n = prints.count()
    parts = next((p for p, share in FULLEST.items() if n * share <= GROUP), 8)
    salts = max(1, round(n * FULLEST[parts] / GROUP))
    width, radix = 64 // parts, 64 + 2 * bits + 1
    steps = [d for d in product(range(-bits, bits + 1), repeat=parts) if sum(map(abs, d)) <= bits]
    steps = [sum(x * radix**k for k, x in enumerate(d)) for d in steps]
    count = [F.bit_count(F.shiftrightunsigned("fp", width * k).bitwiseAND(F.lit((1 << width) - 1))) for k in range(parts)]
    tile = sum((c.cast("long") + bits) * radix**k for k, c in enumerate(count))
    spread = (
        prints.select("fp", tile.alias("tile"), F.pmod(F.xxhash64("fp"), F.lit(salts)).alias("salt"))
        .select("fp", (F.col("tile") * salts + F.col("salt")).alias("own"), "tile", F.explode(F.array(*map(F.lit, steps))).alias("step"))
        .select("fp", "own", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("other"), "tile", "step")
        .select("fp", "own", ((F.col("tile") + F.col("step")) * salts + F.col("other")).alias("met"))
        .select("fp", (F.col("own") <= F.col("met")).alias("is_left"), F.least("own", "met").alias("x"), F.greatest("own", "met").alias("y"))
    )

    lots = 1 + n * len(steps) * salts // LOT

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf.x.to_numpy(), pdf.y.to_numpy()
        order = np.lexsort((~pdf.is_left.to_numpy(), y, x))
        x, y, is_left, fp = x[order], y[order], pdf.is_left.to_numpy()[order], pdf.fp.to_numpy().view(np.uint64)[order]
        starts = np.flatnonzero((np.diff(x, prepend=x[0] - 1) != 0) | (np.diff(y, prepend=y[0] - 1) != 0))
        found = []
        for a, b, n_left in zip(starts, [*starts[1:], len(x)], np.add.reduceat(is_left, starts, dtype=np.int64), strict=True):
            if x[a] == y[a]:
                found.append(link_tiles(fp[a:b], None, bits))
            elif 0 < n_left < b - a:
                found.append(link_tiles(fp[a : a + n_left], fp[a + n_left : b], bits))
        return pd.DataFrame({k: np.concatenate([f[i] for f in found] or [fp[:0]]).view(np.int64) for i, k in enumerate("ab")})

    lot = F.pmod(F.xxhash64("x", "y"), F.lit(lots))
    return spread.groupBy(lot.alias("lot")).applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link up at ``bits`` or fewer differing bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text
    without words (null, empty) has fingerprint 0 and links like any other.
    Returns a row per input row: ``doc_id``, ``fp``, ``component_id`` (the
    smallest doc_id it reaches; null if all are null).
    """
    prints = save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = save(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(near_pairs(distinct, bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    rooted = save(rooted, "rooted-fingerprints")
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates among all documents: three-word shingles, at most two bits apart."""
    found = near_duplicates(documents(spark, data_dir), shingle_words=3, bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
