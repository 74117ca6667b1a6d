"""Prepare a corpus for training: filter, clean, remove near-duplicates, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.mixing import mix_sources
from realgains.llm.packing import pack_documents
from realgains.llm.quality import judge_documents, labelled_documents
from realgains.llm.simhash import near_duplicates
from realgains.llm.tables import documents, save
from realgains.llm.templates import drop_recurring_lines
from realgains.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs, labelled_documents(spark, sf_dir)).where("kept").select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across them; ``n_chars`` follows the text."""
    cleaned = drop_recurring_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest number, of each group of near-duplicates.

    Documents without a number, and different texts under one number, are documents of their own.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words=3, bits=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return docs.withColumn("__row", row).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", clean_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder, each written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
