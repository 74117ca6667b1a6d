"""Writers and storage helpers.

Working tables (ingestion logs, merged ledgers, stream state) live under the
shared folder the session names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see them. A session that names none gets a
temporary folder if it runs on this machine alone, and an error otherwise.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RESULT_HEADER = {
    "symbol": "Symbol",
    "quantity": "Quantity",
    "buy_value": "Buy Value",
    "sell_value": "Sell Value",
    "realized_pnl": "Realized P&L",
}

#: Options that bring every text back from CSV as it was: white space, quotes, backslashes, empty text.
RESULT_CSV = {
    "header": True, "quote": '"', "escape": '"', "quoteAll": False, "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one only if unset."""
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="realgains-")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared root (created on first write)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return it as read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def write_result_csv(dated: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write dated lines as CSV with the statement headers, replacing earlier output.

    Output is written in parallel; ``single_file`` funnels it through one task.
    """
    out = dated.select(*[dated[c].alias(RESULT_HEADER.get(c, c)) for c in dated.columns])
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).options(**RESULT_CSV).csv(path)


__all__ = ["RESULT_CSV", "RESULT_HEADER", "new_work_dir", "path_exists", "save", "shared_root", "write_result_csv", "write_table"]
