"""Scale settings are derived from the stored input size."""

from __future__ import annotations

import os

from realgains import session


def test_partitions_follow_input_size():
    assert session.shuffle_partitions_for(0) == 8
    assert session.shuffle_partitions_for(100 * 1024**4) == 409_600


def test_input_bytes_reads_metadata(spark, sf01):
    path = os.path.join(sf01, "tradebook.parquet")
    assert session.input_bytes(spark, [path]) == os.path.getsize(path)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        settings = session.apply_scale_settings(spark, [path])
        assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")


def test_stream_and_broadcast_settings():
    streams = session.stream_settings()
    assert streams["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
    batch = session.scale_settings(64)
    assert batch["spark.sql.autoBroadcastJoinThreshold"] == batch["spark.sql.adaptive.autoBroadcastJoinThreshold"]
    assert batch["spark.sql.shuffle.partitions"] == "64"
