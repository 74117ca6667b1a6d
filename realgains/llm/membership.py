"""Bit maps of hashed keys: a small filter that never misses a key, sent to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a map: 16 MB, however many keys there are. More keys only let more others pass.
BITS = 1 << 27
#: Bits that one task fills at a time.
SLICE = 1 << 20


def bit_map(keys: DataFrame, column: str) -> Broadcast:
    """A map of the hashes in ``column`` (long), to ask with ``passes``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch.column(0).to_numpy(zero_copy_only=False)
            number = place // SLICE
            for k in np.unique(number).tolist():
                at.setdefault(k, np.zeros(SLICE, bool))[place[number == k] % SLICE] = True
        for k, bits in at.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([np.packbits(bits).tobytes()])], names=["slice", "bits"])

    place = F.col(column).bitwiseAND(F.lit(BITS - 1)).alias("place")
    slices = keys.select(place).repartition(F.floor(F.col("place") / SLICE)).mapInArrow(fill, "slice long, bits binary")
    full = np.zeros(BITS // 8, np.uint8)
    for row in slices.toLocalIterator():  # at most BITS / SLICE rows, as each slice lies in one partition
        full[row.slice * SLICE // 8 : (row.slice + 1) * SLICE // 8] |= np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(full)


def likely(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose hash in ``column`` (long) may be one of ``keys``: all that are, and few others.

    Only built-in functions: the map is a small table that goes to every task, so
    rows are set aside where they are read. No row comes twice.
    """
    place = F.col(column).bitwiseAND(F.lit(BITS - 1)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    placed = keys.select(part.alias("__part"), bit.alias("__bit")).repartition("__part")
    maps = placed.groupBy("__part").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(maps), part == F.col("__part")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(*rows.columns)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned 64-bit) may be a key of the map; never false for one that is."""
    place = hashes & np.uint64(BITS - 1)
    return (bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1)).astype(bool)
