"""Token files: Huffman-coded ids in independent blocks that many readers can decode.

A folder holds two Parquet tables. ``code`` has the code length of every id;
the canonical code follows from the lengths. ``blocks`` has whole documents in
ascending order of their number, about ``BLOCK_IDS`` ids a row: the document
numbers and lengths, the coded bits, and the bit offset of every
``STRIDE``-th id, from which a reader decodes many places at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.tables import documents, save, slices
from realgains.llm.tokens import default_tokenizer, encoder
from realgains.sources.sinks import new_work_dir

LONGEST_CODE = 18
STRIDE = 256
BLOCK_IDS = 1 << 18


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge; 0 for a count of 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of over {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    # A round merges the ids with pairs of the round before; is_id tells them apart, cheapest first.
    rounds, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        by = np.argsort(both, kind="stable")
        rounds.append(by < len(weights))
        both = both[by]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    for is_id in reversed(rounds):
        ids = int(is_id[:take].sum())
        lengths[order[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: numbered in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    room = (1 << (LONGEST_CODE - lengths[order])).astype(np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (LONGEST_CODE - lengths[order]).astype(np.uint64)
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each LONGEST_CODE bits that can follow: the id they begin with, and its code length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = 1 << (LONGEST_CODE - lengths[order])
    ids, sizes = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.int64)
    ids[: room.sum()], sizes[: room.sum()] = np.repeat(order, room), np.repeat(lengths[order], room)
    return ids, sizes


def encode_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` in a row, and the bit offset of every STRIDE-th id."""
    size = lengths[ids]
    start = np.cumsum(size) - size
    word = start >> 5
    shifted = codes[ids] << (64 - size - (start & 31)).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))  # every word has the start of a code, as none has over 32 bits
    bits = np.zeros(len(first) + 1, np.uint64)
    bits[:-1] += np.add.reduceat(shifted >> np.uint64(32), first)
    bits[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return bits.astype(">u4").tobytes(), start[::STRIDE]


def decode_bits(bits: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """``n`` ids, decoded from all offsets side by side."""
    data = np.frombuffer(bits + bytes(4 + STRIDE * LONGEST_CODE // 8), np.uint8).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    ids, sizes = table
    at, out = np.array(offsets, np.int64), np.empty((STRIDE, len(offsets)), np.uint32)
    for k in range(min(STRIDE, n)):
        ahead = window[at >> 3] >> (32 - LONGEST_CODE - (at & 7)).astype(np.uint32) & (1 << LONGEST_CODE) - 1
        out[k] = ids[ahead]
        at += sizes[ahead]
    return out.T.ravel()[:n]


def _blocks(counts: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of whole documents with about BLOCK_IDS ids each."""
    cuts = np.flatnonzero(np.diff((np.cumsum(counts) - 1) // BLOCK_IDS)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(counts)], strict=True))


def add_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two arrays of counts, as long as the longer one."""
    total = np.zeros(max(len(a), len(b)), np.int64)
    total[: len(a)] += a
    total[: len(b)] += b
    return total


def sum_counts(tasks: DataFrame, groups: int = 8) -> np.ndarray:
    """The sum of all rows' ``counts``: each of ``groups`` tasks adds its rows up, and the driver adds those sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total = add_counts(total, counts.values.to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    total = np.zeros(1, np.int64)
    for row in tasks.select("counts").repartition(groups).mapInArrow(add, "total binary").collect():
        total = add_counts(total, np.frombuffer(row.total, np.int64))
    return total


def tokenize_in_order(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Blocks of ids in ascending order of doc_id, and a row with the task's counts of each id."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, seen = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        for batch in slices(batches):
            ids, counts = encoder(tokenizer_path).encode(batch.column(1).to_pylist())
            seen = add_counts(seen, np.bincount(ids))
            narrow = ids.astype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4")
            ends = np.cumsum(counts)
            for a, b in _blocks(counts):
                lo = int(ends[a] - counts[a])
                yield row(part, before + lo, batch.column(0).slice(a, b - a), counts[a:b], narrow[lo : ends[b - 1]].tobytes())
            before += len(ids)
        yield row(part, before, batches_end, seen, None)

    id_array = F.array().cast(f"array<{kind}>")
    schema = docs.sparkSession.range(0).select(
        F.lit(0).cast("int").alias("part"), F.lit(0).cast("long").alias("start"), id_array.alias("doc_ids"),
        F.array().cast("array<long>").alias("counts"), F.lit(None).cast("binary").alias("ids"),
    ).schema
    arrow = {"int": pa.int32(), "bigint": pa.int64()}[kind]
    batches_end = pa.array([], arrow)

    def row(part: int, start: int, doc_ids: pa.Array, counts: np.ndarray, ids: bytes | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()), pa.array([start], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([ids], pa.binary()),
            ],
            names=schema.names,
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, schema)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the ids of all documents to token files in the folder ``path``.

    ``docs`` has ``doc_id`` (an integer) and ``text`` (null: empty); other
    columns are ignored. A document is its ids and an end id 0. Repeated rows
    are written each, null numbers first. Documents lie in ascending order: over
    the folders of ``blocks`` by name, and within each by ``start``.
    """
    tokens = save(tokenize_in_order(docs, tokenizer_path), "ids")
    totals = tokens.where("ids is null").select("part", "start").collect()  # one row per task
    sizes = np.zeros(max([0, *(r.part for r in totals)]) + 2, np.int64)
    for r in totals:
        sizes[r.part + 1] += r.start
    before = np.cumsum(sizes)
    lengths = code_lengths(sum_counts(tokens.where("ids is null")))
    spark = docs.sparkSession
    ids_type = tokens.schema["doc_ids"].dataType.simpleString()
    spark.createDataFrame([(lengths.tolist(), [])], f"lengths array<int>, doc_ids {ids_type}").write.parquet(f"{path}/code")
    codes = canonical_codes(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            coded = []
            for part, start, n, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True):
                width = "<u2" if len(ids) == 2 * sum(n) else "<u4"
                bits, offsets = encode_bits(np.frombuffer(ids, width), codes, lengths)
                coded.append((int(before[part]) + start, bits, offsets.tolist(), f"{part:08d}"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x[0] for x in coded], pa.int64()), batch.column(2), batch.column(3),
                    pa.array([x[1] for x in coded], pa.binary()), pa.array([x[2] for x in coded], pa.list_(pa.int64())),
                    pa.array([x[3] for x in coded], pa.string()),
                ],
                names=["start", "doc_ids", "counts", "bits", "offsets", "part"],
            )

    (
        tokens.where("ids is not null")
        .mapInArrow(encode, f"start long, doc_ids {ids_type}, counts array<long>, bits binary, offsets array<long>, part string")
        .sortWithinPartitions("part", "start").write.partitionBy("part").option("compression", "none").parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode token files: per document ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``."""
    code = spark.read.parquet(f"{path}/code")
    lengths = np.array(code.first().lengths, np.int64)
    schema = f"start long, doc_ids {code.schema['doc_ids'].dataType.simpleString()}, counts array<long>, bits binary, offsets array<long>"
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks").drop("part")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in slices(batches, "bits"):
            for start, doc_ids, counts, bits, offsets in zip(*(batch.column(i) for i in range(5)), strict=True):
                n = np.array(counts.as_py(), np.int64)
                ids = decode_bits(bits.as_py(), offsets.values.to_numpy(), int(n.sum()), table).astype("<u4")
                ends = np.cumsum(n)
                each = [ids[a:b] for a, b in zip((ends - n).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values, pa.array(start.as_py() + ends - n), pa.array(n),
                        pa.array([zlib.crc32(x) for x in each], pa.int64()),
                    ]
                    + [pa.array([x.tobytes() for x in each], pa.binary())] * with_ids,
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: 4 + with_ids],
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(
        decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read every document back from them."""
    path = f"{new_work_dir(spark, 'token-files')}"
    write_token_files(documents(spark, data_dir), default_tokenizer(), path)
    return read_token_files(spark, path, with_ids=False)
