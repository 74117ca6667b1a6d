"""Repeated passages: bytes covered by a long string that also starts elsewhere in the corpus.

Sorting every suffix of a corpus is out of reach, and not needed. Of the
64-byte strings in a window of ``LENGTH`` bytes, the one with the smallest hash
is the window's anchor; equal windows have equal anchors at the same place. So
only suffixes that start at anchors are sorted, forwards and backwards, among
the anchors that hold the same 64 bytes. Two windows are equal when their
anchors' suffixes agree as far as the window reaches on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.exchange import SHARD_KEYS, exchange, packets, received
from realgains.llm.suffix_sort import common_prefix, deep_shallow_sort
from realgains.llm.tables import documents, save, slices

#: Bytes of a window, and of its anchor.
LENGTH, ANCHOR = 200, 64
#: Anchors with more different surroundings than this have their windows counted one by one.
CROWD = 50_000
#: Anchors whose surroundings a task sorts at once, if all have more than one.
LOT_ANCHORS = 20_000
#: What is known of an anchor: all its windows are repeated; it is to be sorted; it is crowded.
REPEATED, SORTED, CROWDED = 1, 2, 4
#: Odd multipliers for joining hashes.
ODD = [np.uint64((0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1C * k) % 2**64 | 1) for k in range(16)]


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, joined from hashes of powers of two."""
    letters = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
    part, size, done, out = letters[data], 1, 0, None
    for k in range(length.bit_length()):
        if length >> k & 1:
            n = len(data) - done - size + 1
            out = part[:n].copy() if out is None else out[:n] * ODD[k] + part[done : done + n]
            done += size
        part = part[:-size] * ODD[k + 8] + part[size:] if len(part) > size else part[:0]
        size *= 2
    out ^= out >> np.uint64(31)
    out *= ODD[3]
    return out ^ out >> np.uint64(29)


def anchors(data: bytes, sizes: list[int]) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: their key, place, and the first and last window that each has."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    hashes = string_hashes(np.frombuffer(data, np.uint8), ANCHOR)
    places = np.uint64((1 << len(data).bit_length()) - 1)
    least = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    width, have = LENGTH - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes)[: len(least)] - np.arange(len(least))
    window = np.flatnonzero(room >= LENGTH)
    at = (least[window] & places).astype(np.int64)
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(window, prepend=-1) != 1))
    last = np.append(first[1:], len(window)) - 1
    return (hashes[at[first]], at[first], window[first], window[last]) if len(window) else (none.astype(np.uint64), none, none, none)


def anchor_keys(data: bytes, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a block's anchors, and a hash of all bytes in each one's windows."""
    from xxhash import xxh3_64_intdigest

    keys, at, lo, hi = anchors(data, sizes)
    around = (xxh3_64_intdigest(data[a : b + LENGTH], p - a) for p, a, b in zip(at.tolist(), lo.tolist(), hi.tolist(), strict=True))
    return keys, np.fromiter(around, np.uint64, len(keys))


def judge_anchors(keys: np.ndarray, around: np.ndarray, block: np.ndarray, crowd: int = CROWD) -> np.ndarray:
    """What is known of each anchor once all with its key are together."""
    order = np.lexsort((around, keys))
    k, a = keys[order], around[order]
    new_key = np.diff(k, prepend=k[:1] + np.uint64(1)) != 0
    new = new_key | (np.diff(a, prepend=a[:1]) != 0)
    copies = np.diff(np.append(np.flatnonzero(new), len(k)))[np.cumsum(new) - 1]
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1] if len(k) else copies
    out = np.zeros(len(k), np.uint64)
    out[order] = (copies > 1) * REPEATED + (new & (kinds > 1)) * np.where(kinds > crowd, CROWDED, SORTED)
    return out


def _sorted_classes(strings: list[bytes], groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Place of each string in its group's order, over all groups, and what it shares with the one before."""
    place, shared = np.zeros(len(strings), np.int64), np.empty(len(strings), np.int64)
    n = 0
    for group in groups:
        order = [group[i] for i in deep_shallow_sort([strings[g] for g in group])]
        place[order] = np.arange(n, n + len(order))
        shared[n] = -1
        shared[n + 1 : n + len(order)] = [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:], strict=False)]
        n += len(order)
    return place, shared


def match_anchors(pdf: pd.DataFrame) -> pd.DataFrame:
    """Windows of the given anchors that another of them has too, as runs for each block."""
    pdf = pdf.sort_values("key", ignore_index=True)
    groups = [list(g) for g in pdf.groupby("key").indices.values()]
    back = pdf.offset.to_numpy()
    right, right_shared = _sorted_classes([c[o:] for c, o in zip(pdf.around, back, strict=True)], groups)
    left, left_shared = _sorted_classes([c[:o][::-1] for c, o in zip(pdf.around, back, strict=True)], groups)
    again = np.zeros((len(pdf), LENGTH - ANCHOR + 3), bool)  # by anchor and place in the window, with a margin on both sides
    for j in range(LENGTH - ANCHOR + 1):  # windows that start j bytes before their anchor
        some = np.flatnonzero((j <= back) & (j > back - pdf.windows.to_numpy()))
        same = np.cumsum(right_shared < LENGTH - j)[right[some]] * len(pdf) + np.cumsum(left_shared < j)[left[some]]
        _, at, count = np.unique(same, return_inverse=True, return_counts=True)
        again[some, j + 1] = count[at] > 1
    anchor, least = np.nonzero(again[:, 1:-1] & ~again[:, :-2])
    most = np.nonzero(again[:, 1:-1] & ~again[:, 2:])[1]
    place, block = (pdf["first"].to_numpy() + back)[anchor], pdf.block.to_numpy()[anchor]
    order = np.argsort(block, kind="stable")
    blocks, start = np.unique(block[order], return_index=True)
    runs = np.stack([place - most, place - least], axis=1)[order]
    return pd.DataFrame({"block": blocks, "runs": [r.ravel() for r in np.split(runs, start[1:])][: len(blocks)]})


def repeated_passages(docs: DataFrame, crowd: int = CROWD, with_text: bool = True) -> DataFrame:
    """Remove each byte covered by a 200-byte string that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text`` (null: empty), taken as UTF-8; other
    columns are ignored. Strings do not cross documents, may overlap, and are
    judged on the input; so of copies nothing stays. Repeated rows are copies.
    Returns a row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans``, ``kept_sha256`` and, if asked for, ``kept`` (the other bytes).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, most_bytes=2 << 20):
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column(0))
            row = [pa.array([block]), ids, pa.array([list(map(len, texts))]), pa.array([b"".join(texts)], pa.binary())]
            yield pa.RecordBatch.from_arrays(row, names=["block", "doc_ids", "sizes", "data"])
            block += 1

    blocks = save(docs.select("doc_id", "text").mapInArrow(read, f"block long, doc_ids array<{kind}>, sizes array<long>, data binary"), "text-blocks")
    n_bytes = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    n_anchors = 1 + n_bytes * 2 // (LENGTH - ANCHOR)
    shards = 1 + n_anchors // SHARD_KEYS
    judged = save(exchange(blocks, ["data", "sizes"], anchor_keys, shards, lambda k, a, b: judge_anchors(k, a, b, crowd)), "anchors")
    lots = 1 + n_anchors // LOT_ANCHORS

    def send(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        keys, at, lo, hi = anchors(row["data"], row["sizes"])
        known = received(answers, packets(0, keys, keys, shards)[1], np.uint64).astype(np.int64) if len(keys) else at
        done = np.flatnonzero(known & REPEATED)
        rows = [(None, row.block, None, None, None, None, None, np.stack([lo[done], hi[done]], axis=1).ravel().tolist())]
        for i in np.flatnonzero(known & SORTED).tolist():
            around = row["data"][lo[i] : hi[i] + LENGTH]
            rows.append((int(keys[i]) % lots, row.block, int(lo[i]), int(at[i] - lo[i]), int(hi[i] - lo[i] + 1), int(keys[i]) - 2**63, around, None))
        crowded = np.flatnonzero(known & CROWDED)
        if len(crowded):
            hashes = string_hashes(np.frombuffer(row["data"], np.uint8), LENGTH).view(np.int64)
            rows += [(-1, row.block, p, None, None, int(hashes[p]), None, None) for i in crowded for p in range(lo[i], hi[i] + 1)]
        return pd.DataFrame(rows, columns=["lot", "block", "first", "offset", "windows", "key", "around", "runs"], dtype=object)

    schema = "lot long, block long, first long, offset long, windows long, key long, around binary, runs array<long>"
    sent = save(blocks.groupBy("block").cogroup(judged.groupBy("block")).applyInPandas(send, schema), "anchor-surroundings")
    matched = sent.where("lot >= 0").groupBy("lot").applyInPandas(match_anchors, "block long, runs array<long>")
    windows = sent.where("lot = -1")
    again = windows.groupBy("key").count().where("count > 1")
    counted = windows.join(again, "key", "left_semi").groupBy("block").agg(F.flatten(F.collect_list(F.array("first", "first"))).alias("runs"))
    found = sent.where("runs is not null").select("block", "runs").unionAll(matched).unionAll(counted)

    def cut(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        data, sizes = np.frombuffer(row["data"], np.uint8), np.array(row["sizes"], np.int64)
        runs = np.concatenate([np.zeros(0, np.int64), *map(np.asarray, found.runs)]).astype(np.int64).reshape(-1, 2)
        change = np.bincount(runs[:, 0], minlength=len(data) + 1) - np.bincount(runs[:, 1] + LENGTH, minlength=len(data) + 1)
        removed = np.cumsum(change[:-1]) > 0
        ends = np.cumsum(sizes)
        parts = [(removed[a:b], data[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
        kept = [d[~r].tobytes() for r, d in parts]
        out = {
            "doc_id": row.doc_ids, "n_bytes": sizes, "n_removed": [int(r.sum()) for r, _ in parts],
            "n_spans": [int((np.diff(r.astype(np.int8), prepend=0) == 1).sum()) for r, _ in parts],
            "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
        }
        return pd.DataFrame(out | ({"kept": kept} if with_text else {}))

    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(cut, schema)


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the bytes of 200-byte strings that the corpus has twice or more."""
    return repeated_passages(documents(spark, data_dir), with_text=False)
