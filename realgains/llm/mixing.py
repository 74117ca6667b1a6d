"""Mixing sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson draw says whose mean is its
source's repetition rate. The draw inverts the distribution at a hash of the
document's number and a seed, so it needs no state and a rerun repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.tables import documents, save

#: Sources whose rates may be broadcast: at most this many rows of a name and a number.
MOST_BROADCAST_SOURCES = 100_000
#: Means above this are drawn as a sum, since exp(-mean) must stay well above the smallest double.
LARGEST_MEAN = 200


def uniform(*keys: Column | int) -> Column:
    """A number in [0, 1) that the keys determine."""
    return F.shiftrightunsigned(F.xxhash64(*[F.lit(k) for k in keys]), 11) / F.lit(float(2**53))


def poisson_count(mean: Column, key: Column, seed: int) -> Column:
    """Poisson draw: the smallest k whose cumulative probability exceeds a uniform number."""
    parts = F.greatest(F.lit(1), F.ceil(mean / LARGEST_MEAN).cast("int"))
    each = mean / parts

    def draw(total: Column, part: Column) -> Column:
        u = uniform(key, part, F.lit(seed))
        last = F.ceil(each + 12 * F.sqrt(each) + 40).cast("int")  # beyond it less than 2^-53 is left

        def step(state: Column, k: Column) -> Column:
            more = state.reached <= u
            chance = state.chance * each / k
            return F.struct(
                F.when(more, state.reached + chance).otherwise(state.reached).alias("reached"),
                chance.alias("chance"),
                (state.k + more.cast("int")).alias("k"),
            )

        start = F.struct(F.exp(-each).alias("reached"), F.exp(-each).alias("chance"), F.lit(0).alias("k"))
        return total + F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state.k)

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), draw)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, evenness: float) -> DataFrame:
    """How often a document of each source is to appear on average (``source``, ``rate``).

    A source's share of the output's bytes is its weight; without ``weights``
    it is the source's size to the power ``1 - evenness``. The output is as
    large as the input. Sources that ``weights`` does not name get 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(1.0 - evenness))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "named string, weight double")
        sizes = sizes.join(named, sizes.source.eqNullSafe(named.named), "left")
        weight = F.coalesce("weight", F.lit(0.0))
    sizes = save(sizes.select("source", "size", weight.alias("weight")), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not total.weight:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    return sizes.select("source", (F.col("weight") / total.weight * total.size / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.3, seed: int = 7
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, and shuffle them all.

    ``docs`` has ``doc_id``, ``text`` and ``source``; every column is kept. A
    null source is a source of its own; null texts count as empty. Rows that
    repeat a doc_id get the same count, and so do documents without a doc_id
    that have the same text. Adds ``copy``, from 1 to the
    document's count (an input column of that name is replaced).
    """
    docs = docs.drop("copy")
    rates = repetition_rates(docs, weights, evenness)
    few = rates.count() <= MOST_BROADCAST_SOURCES
    rates = rates.select(F.col("source").alias("__source"), F.col("rate").alias("__rate"))
    joined = docs.join(F.broadcast(rates) if few else rates, docs.source.eqNullSafe(F.col("__source")))
    number = F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    count = poisson_count(F.col("__rate"), number, seed)
    copies = joined.withColumn("__count", count).where("__count > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "__count")))
    place = F.xxhash64(number, "copy", F.lit(seed + 1))
    mixed = copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
    return mixed.select(*docs.columns, "copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with small sources raised: shares follow size to the power 0.7."""
    return mix_sources(documents(spark, data_dir))
