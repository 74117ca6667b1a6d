"""Packing by power-of-two decomposition: no sequence crosses documents, and none is padded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realgains.llm.tables import documents, slices
from realgains.llm.tokens import default_tokenizer, encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """Split ``n`` tokens into pieces of ``longest`` and then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class _Buckets:
    """Gathers rows by bucket and releases them ``size`` at a time, so that each batch is of one bucket."""

    def __init__(self, size: int):
        self.size, self.waiting = size, {}

    def add(self, rows: pa.RecordBatch, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
        for b in np.unique(bucket).tolist():
            # Taking copies the rows, so the ones that wait do not hold on to the whole batch.
            self.waiting.setdefault(b, []).append(rows.take(pa.array(np.flatnonzero(bucket == b))))
            if (full := sum(part.num_rows for part in self.waiting[b]) // self.size * self.size):
                gathered = pa.concat_batches(self.waiting[b])
                yield gathered.slice(0, full)
                self.waiting[b] = [gathered.take(pa.array(np.arange(full, gathered.num_rows)))]

    def rest(self) -> Iterator[pa.RecordBatch]:
        yield from (pa.concat_batches(parts) for _, parts in sorted(self.waiting.items()))


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 1024, batch_size: int = 256) -> DataFrame:
    """Cut each document's tokens into sequences whose lengths are powers of two.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are
    ignored, and repeated rows are packed each. A document is its ids and an
    end id 0. Returns a row per sequence: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (always 0: a piece fills its sequence) and ``tokens`` (little-endian
    unsigned 32-bit ids).

    Each task gathers sequences of one length and puts them out ``batch_size``
    at a time, so a reader gets batches of equal length as the rows come; only
    a task's last batch of each length is smaller. ``sequence_id >> 33`` is the
    same for a task's sequences of one length, modulo 64 it is the length's
    exponent, and the lower bits number them. The documents are not shuffled.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [T.StructField("doc_id", id_type)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("tokens", T.BinaryType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        filled = np.zeros(64, np.int64)
        buckets = _Buckets(batch_size)
        for batch in slices(batches):
            ids, counts = encoder(tokenizer_path).encode(batch.column(1).to_pylist())
            cut = [piece_lengths(n, longest) for n in counts.tolist()]
            pieces = np.fromiter(map(len, cut), np.int64, len(cut))
            length = np.fromiter((x for c in cut for x in c), np.int64, int(pieces.sum()))
            end = np.cumsum(length)
            of = np.repeat(np.arange(len(cut)), pieces)
            bucket = np.log2(length).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first = np.searchsorted(bucket[order], np.arange(64))
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - first[bucket[order]]
            number += filled[bucket]
            filled += np.bincount(bucket, minlength=64)
            offsets = pa.py_buffer(np.append(0, end * 4).astype(np.int32).tobytes())
            tokens = pa.Array.from_buffers(pa.binary(), len(length), [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])
            rows = pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(of)),
                    pa.array(end - length - np.repeat(np.cumsum(counts) - counts, pieces)),
                    pa.array(length),
                    pa.array(counts[of]),
                    pa.array((task * 64 + bucket << 33) + number),
                    pa.array(np.zeros(len(length), np.int64)),
                    tokens,
                ],
                names=schema.names,
            )
            yield from buckets.add(rows, bucket)
        yield from buckets.rest()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; ids appear as a checksum."""
    pieces = pack_documents(documents(spark, data_dir), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
