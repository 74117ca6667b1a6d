"""Near-duplicate vectors: an exact similarity join by subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. Rotated and cut into blocks of a few dimensions, two such vectors must
be within a block's share of that distance in at least one block. So each block
is joined on its own: vectors are dealt to cells along the block's two widest
directions, visit the cells that their radius reaches, and are compared there.
What a block finds is verified by the full cosine, and a link counts only in
the first block that finds it, so links are counted without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realgains.llm.simhash import join_labels
from realgains.llm.tables import save
from realgains.operators.components import connected_components

#: Dimensions of a block; the last one may have fewer.
BLOCK = 8
#: Vectors of a cell that are compared in one task; fuller cells are dealt to several.
CELL = 4096
#: Vectors compared at once.
TILE = 256
#: Allowance for rounding in a block's squared distance.
SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def as_matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), np.float64)


def rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal directions of all vectors, dealt in turn so that each block gets wide and narrow ones."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = unit(as_matrix(batch.column(0)))
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(size), size)), pa.array(np.tile(np.arange(size), size)), pa.array(total.ravel())], names=["i", "j", "x"])

    sums = vectors.select("vector").mapInArrow(spread, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    total = np.zeros((size, size))
    for row in sums.collect():  # one row per pair of dimensions
        total[row.i, row.j] = row.x
    widest_first = np.linalg.eigh(total + total.T)[1][:, ::-1]
    blocks = -(-size // BLOCK)
    return widest_first[:, np.argsort(np.arange(size) % blocks, kind="stable")]


class Blocks:
    """The blocks of rotated vectors and each one's share of the squared distance."""

    def __init__(self, turn: np.ndarray, least_cosine: float):
        size = len(turn)
        self.turn, self.least_cosine = turn, least_cosine
        self.starts = np.arange(0, size, BLOCK)
        self.budgets = (2 - 2 * least_cosine) * np.diff(np.append(self.starts, size)) / size + SLACK

    def cells(self, rotated: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of each vector, then the earlier cells that its radius reaches: row, cell, whether it is its own."""
        radius = np.sqrt(self.budgets[block])
        start = self.starts[block]
        place = rotated[:, start : min(start + 2, rotated.shape[1])] + 2.0
        own = np.floor(place / (2 * radius)).astype(np.int64)
        side = np.where(place / (2 * radius) - own < 0.5, -1, 1)  # a cell is two radii wide, so one side is in reach
        code = lambda at: at @ np.array([1 << 20, 1])[: at.shape[1]]
        rows, cells, is_own = [np.arange(len(own))], [code(own)], [np.ones(len(own), bool)]
        for step in ([1, 0], [0, 1], [1, 1])[: 1 if own.shape[1] == 1 else 3]:
            near = code(own + side * np.array(step)[: own.shape[1]])
            earlier = np.flatnonzero(near < cells[0])
            rows.append(earlier)
            cells.append(near[earlier])
            is_own.append(np.zeros(len(earlier), bool))
        return np.concatenate(rows), np.concatenate(cells), np.concatenate(is_own)

    def links(self, x: np.ndarray, turned: np.ndarray, left: np.ndarray, right: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the rows ``left`` and ``right`` that are similar and that ``block`` is the first to find."""
        start, end = self.starts[block], self.starts[block] + BLOCK
        a, b = turned[left, start:end].astype(np.float32), turned[right, start:end].astype(np.float32)
        apart = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        i, j = np.nonzero(apart <= self.budgets[block] + 10 * SLACK)
        if not len(i):
            return i, j
        u, v = np.unique(i), np.unique(j)
        cosine = x[left[u]] @ x[right[v]].T
        similar = cosine[np.searchsorted(u, i), np.searchsorted(v, j)] >= self.least_cosine
        i, j = left[i[similar]], right[j[similar]]
        found = np.add.reduceat((turned[i] - turned[j]) ** 2, self.starts, axis=1) <= self.budgets
        first = np.argmax(found, axis=1) == block
        return i[first], j[first]


def cell_links(pdf: pd.DataFrame, blocks: Blocks) -> pd.DataFrame:
    """Links among the vectors of one cell: for each linked one the sum of its partners' copies, and one that it reaches."""
    pdf = pdf.sort_values(["is_own", "id"], ascending=[False, True], kind="stable")
    x = unit(as_matrix(pdf["vector"]))
    turned = x @ blocks.turn
    block, copies = int(pdf.block.iloc[0]), pdf.copies.to_numpy()
    own, salt = int(pdf.is_own.sum()), pdf.salt.to_numpy()
    one_part = pdf.low.iloc[0] == pdf.high.iloc[0]
    label, partners = np.arange(len(x)), np.zeros(len(x), np.int64)
    for a in range(0, own, TILE):
        left = np.arange(a, min(a + TILE, own))
        for b in range(a, len(x), TILE):
            right = np.arange(b, min(b + TILE, len(x)))
            i, j = blocks.links(x, turned, left, right, block)
            # Each pair once; between two parts of a cell only pairs that span them.
            good = (i < j) & (one_part | (salt[i] != salt[j]))
            i, j = i[good], j[good]
            np.add.at(partners, i, copies[j])
            np.add.at(partners, j, copies[i])
            join_labels(label, i, j)
    linked = np.flatnonzero(partners)
    ids = pdf.id.to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]], "links": partners[linked]})


def similar_links(vectors: DataFrame, size: int, least_cosine: float) -> DataFrame:
    """Links among distinct vectors (``id``, ``label``, ``vector``, ``copies``): ``a``, its ``links``, and ``b`` which it reaches."""
    blocks = Blocks(rotation(vectors, size), least_cosine)
    columns = vectors.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TILE * 4):
                batch = whole.slice(at, TILE * 4)
                turned = unit(as_matrix(batch.column(columns.index("vector")))) @ blocks.turn
                for block in range(len(blocks.starts)):
                    rows, cells, is_own = blocks.cells(turned, block)
                    taken = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array(np.full(len(rows), block)), pa.array(cells), pa.array(is_own)], names=[*columns, "block", "cell", "is_own"]
                    )

    added = [T.StructField("block", T.LongType()), T.StructField("cell", T.LongType()), T.StructField("is_own", T.BooleanType())]
    dealt = vectors.mapInArrow(deal, T.StructType([*vectors.schema.fields, *added]))
    cell = ["label", "block", "cell"]
    full = save(dealt.groupBy(*cell).count().where(F.col("count") > CELL).withColumn("parts", F.ceil(F.col("count") / CELL)).drop("count"), "full-cells")
    salt = F.pmod(F.xxhash64("id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = (
        dealt.join(full, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
        .withColumn("salt", salt).withColumn("other", other)
        .withColumns({"low": F.least("salt", "other"), "high": F.greatest("salt", "other")}).drop("parts", "other")
    )
    return met.groupBy(*cell, "low", "high").applyInPandas(lambda pdf: cell_links(pdf, blocks), "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Link all vectors of one label whose cosine is at least ``least_cosine``, and group those that links join.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` and ``label``; other
    columns are ignored. Rows without a number or label link with nothing, and
    so do vectors that are null, zero, hold null or non-finite components, or
    are of another length than most. Equal vectors are compared once and count
    each. Returns a row per input row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest vec_id that links reach,
    or its own) and ``kept`` (whether that is its own number).
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = save(vectors.select(F.col("vec_id").cast("long"), "label", vector.alias("vector")), "vectors")
    sound = rows.where(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    sound = sound.where(F.size("vector") == sizes.size)
    distinct = save(sound.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    links = save(similar_links(distinct, sizes.size, least_cosine), "vector-links")
    counted = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    grouped = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = distinct.join(counted, "id", "left").join(grouped, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
    numbered = F.col("vec_id").isNotNull()
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.when(numbered, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(numbered, F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all embeddings with the same label."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
