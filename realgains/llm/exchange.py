"""Sums by key over blocks of text, exchanged as packed arrays.

A block holds hundreds of thousands of keys, which as rows would outweigh the
text. So a block sends each shard one packet with its sorted keys, the shard
adds them up over all blocks and answers each packet with the totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys that a shard expects. Its task holds them in memory with some ten arrays as long, and all cores work on shards at once.
SHARD_KEYS = 1_000_000


def packets(block: int, keys: np.ndarray, values: np.ndarray, shards: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """A block's packets, one per shard, and the order in which they hold its keys."""
    shard = (keys >> np.uint64(20)) % np.uint64(shards)
    order = np.lexsort((keys, shard))
    cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    some = np.flatnonzero(np.diff(cuts))
    cut = lambda array: pa.array([array[order[cuts[s] : cuts[s + 1]]].tobytes() for s in some], pa.binary())
    columns = [pa.array(some), pa.array(np.full(len(some), block)), cut(keys), cut(values)]
    return pa.RecordBatch.from_arrays(columns, names=["shard", "block", "keys", "values"]), order


def exchange(
    blocks: DataFrame, columns: list[str], keys_of: Callable[..., tuple[np.ndarray, np.ndarray]], shards: int,
    answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Each block's packets with ``answer``'s array for their keys: ``block``, ``shard``, ``totals``.

    ``keys_of(*columns)`` gives a block's keys (unsigned 64-bit) and values
    (any 64-bit type); ``answer(keys, values, block)`` gets all that a shard
    received and returns an array as long.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                block, *rest = (x.as_py() for x in row)
                keys, values = keys_of(*rest)
                yield packets(block, keys, values, shards)[0]

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, values = (np.frombuffer(b"".join(pdf[c]), np.uint64) for c in ("keys", "values"))
        sizes = pdf["keys"].map(len).to_numpy() // 8
        totals = answer(keys, values, np.repeat(pdf.block.to_numpy(), sizes))
        ends = np.cumsum(sizes)
        return pd.DataFrame({
            "block": pdf.block, "shard": pdf.shard,
            "totals": [totals[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)],
        })

    sent = blocks.select("block", *columns).mapInArrow(send, "shard long, block long, keys binary, values binary")
    return sent.groupBy("shard").applyInPandas(add_up, "block long, shard long, totals binary")


def received(answers: pd.DataFrame, order: np.ndarray, kind: type) -> np.ndarray:
    """A block's answers in the order of its keys."""
    out = np.empty(len(order), kind)
    out[order] = np.frombuffer(b"".join(answers.sort_values("shard").totals), kind)
    return out
