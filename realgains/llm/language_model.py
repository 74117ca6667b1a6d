"""Scores under a smoothed word-pair model, learned from the corpus itself.

The model is a weighted backoff automaton. Its states are words and a root;
an arc from a state to the next word carries the smoothed log-probability of
the pair, and where a state has no such arc, its failure arc adds a backoff
weight and goes on from the root, whose arcs carry single words. A state
trusts its own arcs the more, the more often training saw it: the failure arc
of word a weighs F(a) = 1 - W * c(a) / (c(a) + DOUBT), which is 1 for a word
that training never saw. An arc's probability is (1 - F(a)) * c(ab) / c(a) +
F(a) * p(b), so each state's probabilities sum to 1.

No machine holds the whole automaton: a block of documents gets the counts of
its own words and pairs, and builds the part of the automaton that it walks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.exchange import SHARD_KEYS, exchange, packets, received
from realgains.llm.tables import documents, save, slices

#: Weight W of pair frequencies in the states that training saw most.
PAIR_WEIGHT = 0.5
#: A word seen this often gives its pairs half of that weight.
DOUBT = 5
#: The end of a text as a word; it is also the state in which a text starts.
END = b"\n"


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def read_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbered words, with a hash of each distinct word (the end is word 0)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            numbers = _Numbers({END: 0})
            texts = [(t or "").encode().lower().split() for t in batch.column(1).to_pylist()]
            words = [np.fromiter(map(numbers.__getitem__, [*t, END]), np.uint32, len(t) + 1) for t in texts]
            hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
            ids = batch.column(0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([batch.column(2).to_pylist()]), pa.array([[len(w) for w in words]]),
                    pa.array([np.concatenate(words).tobytes()], pa.binary()), pa.array([hashes.tobytes()], pa.binary()),
                ],
                names=["block", "doc_ids", "held_out", "sizes", "words", "hashes"],
            )
            block += 1

    schema = f"block long, doc_ids array<{kind}>, held_out array<boolean>, sizes array<long>, words binary, hashes binary"
    return docs.select("doc_id", "text", "held_out").mapInArrow(read, schema)


def count_block(held_out: list[bool], sizes: list[int], words: bytes, hashes: bytes) -> tuple[np.ndarray, ...]:
    """Keys of a block's words and pairs, their counts in training texts, and the pair of each place."""
    word, key = np.frombuffer(words, np.uint32).astype(np.int64), np.frombuffer(hashes, np.uint64)
    learn = np.repeat(~np.array(held_out, bool), sizes)
    before = np.concatenate([[0], word[:-1]])  # a text starts where the one before it ended
    pair, at = np.unique(before * len(key) + word, return_inverse=True)
    mixed = (key[pair // len(key)] * np.uint64(0x9E3779B97F4A7C15) + key[pair % len(key)]) * np.uint64(0xC2B2AE3D27D4EB4F)
    counts = [np.bincount(x[learn], minlength=n).astype(np.uint64) for x, n in ((word, len(key)), (at, len(pair)))]
    # The lowest bit tells words from pairs.
    keys = np.concatenate([key | np.uint64(1), (mixed ^ mixed >> np.uint64(32)) & ~np.uint64(1)])
    return keys, np.concatenate(counts), word, before, at


def _totals(keys: np.ndarray, counts: np.ndarray, block: np.ndarray) -> np.ndarray:
    distinct, at = np.unique(keys, return_inverse=True)
    total = np.zeros(len(distinct), np.uint64)
    np.add.at(total, at, counts)
    return total[at]


def score_texts(docs: DataFrame, held_out: Column, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not ``held_out``.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are
    ignored, and repeated rows count each. A-Z are lower-cased; words are runs
    of anything but ASCII white space, and a text's end counts as one. A null
    ``held_out`` counts as false. Returns a row per document: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (single words with 0.1 added to each count) and ``score``.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = save(read_blocks(docs), "word-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    shards = 1 + int(size) // SHARD_KEYS
    keys_of = lambda *block: count_block(*block)[:2]
    answers = save(exchange(blocks, ["held_out", "sizes", "words", "hashes"], keys_of, shards, _totals), "word-totals")

    trained = F.aggregate(F.zip_with("sizes", "held_out", lambda n, out: F.when(out, 0).otherwise(n)), F.lit(0).cast("long"), lambda a, b: a + b)
    n = int(blocks.agg(F.sum(trained)).first()[0] or 0)
    v = blocks.mapInArrow(_training_words, "word long").distinct().count()

    def score(block: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        keys, counts, word, before, pair = count_block(row.held_out, row.sizes, row.words, row.hashes)
        count = received(totals, packets(0, keys, counts, shards)[1], np.uint64).astype(np.float64)
        of_word, of_pair = count[: len(row.hashes) // 8], count[len(row.hashes) // 8 :]
        root = (of_word + 0.1) / (n + 0.1 * (v + 1))
        # A step takes the pair's arc if the state has it, else the failure arc and the root's arc.
        own = pair_weight / (of_word + DOUBT)
        failure = 1 - own * of_word
        arc = np.log10(own[before] * of_pair[pair] + failure[before] * root[word])
        step = np.where(of_pair[pair] > 0, arc, np.log10(failure)[before] + np.log10(root)[word])
        starts = np.cumsum(row.sizes) - row.sizes
        add = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({
            "doc_id": row.doc_ids, "held_out": row.held_out, "n_tokens": row.sizes,
            "n_known": add((of_word[word] > 0).astype(np.int64)), "train_tokens": n,
            "base_score": add(np.log10(root)[word]), "score": add(step),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the distinct words in each block's training texts."""
    names = ("held_out", "sizes", "words", "hashes")
    for batch in batches:
        for row in zip(*(batch.column(batch.schema.get_field_index(c)) for c in names), strict=True):
            held_out, sizes, words, hashes = (x.as_py() for x in row)
            learn = np.repeat(~np.array(held_out, bool), sizes)
            used = np.unique(np.frombuffer(words, np.uint32)[learn])
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(hashes, np.int64)[used])], names=["word"])


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents under a model of nine tenths of them, chosen by a checksum of their number."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(documents(spark, data_dir), held_out)
