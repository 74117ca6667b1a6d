"""Intermediate tables and text batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from realgains.sources.sinks import save


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of ``column``, one row at least."""
    for batch in batches:
        sizes = batch.column(batch.schema.get_field_index(column)).nbytes
        rows = max(1, int(batch.num_rows * most_bytes / max(sizes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


__all__ = ["documents", "save", "slices"]
