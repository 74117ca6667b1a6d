"""Session settings for running the jobs at scale.

The jobs set no configuration themselves. ``scale_settings`` gives the
settings they are designed for: adaptive execution (runtime broadcast only
below the measured-size threshold, coalescing of small shuffle partitions,
splitting of skewed join partitions), UTC session time, and a shuffle
partition count sized from the input so each partition fits in executor
memory. ``input_bytes`` reads only file-system metadata.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total stored size of the files under ``paths`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += int(p.getFileSystem(conf).getContentSummary(p).getLength())
    return total


def shuffle_partitions_for(total_bytes: int, partition_bytes: int = 256 * MIB, minimum: int = 8) -> int:
    """Partitions so that each holds about ``partition_bytes`` of input."""
    return max(minimum, math.ceil(total_bytes / partition_bytes))


BROADCAST_LIMIT = "32m"


def scale_settings(shuffle_partitions: int, partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Settings the jobs are designed for, as configuration key and value.

    The jobs name no broadcast themselves: a join side is broadcast only when
    its measured size (at planning, and again at run time under adaptive
    execution) is below ``BROADCAST_LIMIT``; larger sides are shuffled.
    """
    size = f"{partition_bytes // MIB}m"
    return {
        "spark.sql.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
    }


def stream_settings() -> dict[str, str]:
    """Settings for the streams: aggregation state in RocksDB, off the JVM heap."""
    return {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, data_paths: Iterable[str], partition_bytes: int = 256 * MIB) -> dict:
    """Size shuffle partitions from the inputs and set the runtime settings on ``spark``."""
    settings = scale_settings(shuffle_partitions_for(input_bytes(spark, data_paths), partition_bytes), partition_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


__all__ = ["apply_scale_settings", "input_bytes", "scale_settings", "shuffle_partitions_for", "stream_settings"]
