"""Ledger exports: comma-separated files of any size, read by many tasks at once.

Every file has a header line, and columns are found by their names, so files
may order them differently. A record is one line: Spark splits a file at line
ends, so texts must not contain any. An unquoted empty field is missing, a
quoted one is an empty text, and a quote inside a text is doubled. Times carry
their zone.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.sources.sinks import fs_path, write_table
from realgains.sources.tables import TRADEBOOK_COLUMNS

UNREADABLE = "_unreadable"
#: Text that no file holds, so that only unquoted empty fields count as missing.
MISSING = "\u0000missing\u0000"
EXPORT_CSV = {
    "header": True, "enforceSchema": True, "quote": '"', "escape": '"', "nullValue": MISSING, "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE, "columnPruning": False, "maxCharsPerColumn": -1,
}


def files_by_header(spark: SparkSession, path: str, separator: str = ",") -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by their header's column names. Reads one line of each."""
    fs, folder = fs_path(spark, path)
    reader = spark.sparkContext._jvm.java.io
    found: dict[tuple[str, ...], list[str]] = {}
    listing = fs.listFiles(folder, True)
    while listing.hasNext():
        status = listing.next()
        file = status.getPath()
        if file.getName().startswith(("_", ".")) or not status.getLen():
            continue
        lines = reader.BufferedReader(reader.InputStreamReader(fs.open(file), "UTF-8"))
        header = lines.readLine()
        lines.close()
        names = tuple(name.strip().lower() for name in next(csv.reader([header.removeprefix("\ufeff")], delimiter=separator)))
        found.setdefault(names, []).append(file.toString())
    return found


def read_strings(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Every record of the files under ``path`` with all its fields as text, no types applied.

    Columns have the trimmed, lower-cased header names. A column that a file
    or a short line lacks is null there; fields beyond the header are ignored.
    """
    tables = [
        spark.read.options(**EXPORT_CSV, sep=separator).schema(", ".join(f"`{name}` string" for name in names)).csv(files)
        for names, files in files_by_header(spark, path, separator).items()
    ]
    if not tables:
        raise ValueError(f"no files under {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_ledger_export(spark: SparkSession, path: str) -> DataFrame:
    """Every record as trade columns and ``record``: the line's fields as text where one can't be read, else null."""
    columns = dict(TRADEBOOK_COLUMNS)
    tables = []
    for names, files in files_by_header(spark, path).items():
        if absent := columns.keys() - set(names):
            raise ValueError(f"{files[0]} lacks the columns {sorted(absent)}")
        schema = ", ".join(f"`{name}` string" for name in (*names, UNREADABLE))
        raw = spark.read.options(**EXPORT_CSV).schema(schema).csv(files)
        typed = {name: F.col(name).try_cast(typ) for name, typ in columns.items()}
        bad = F.col(UNREADABLE).isNotNull()
        for name, value in typed.items():
            if columns[name] != "string":
                # A number with more decimals than the column holds would be rounded silently.
                exact = value.cast("decimal(38,18)") == F.col(name).try_cast("decimal(38,18)") if "decimal" in columns[name] else F.lit(True)
                bad = bad | (F.col(name).isNotNull() & ~F.coalesce(value.isNotNull() & exact, F.lit(False)))
        record = F.coalesce(UNREADABLE, F.to_json(F.struct(*names)))
        tables.append(raw.select(*[typed[name].alias(name) for name in columns], F.when(bad, record).alias("record")))
    if not tables:
        raise ValueError(f"no export files under {path}")
    result, *others = tables
    for other in others:
        result = result.unionByName(other)
    return result


def load_ledger_export(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Typed trades of all readable records; the others are written to the table ``quarantine`` as text."""
    records = read_ledger_export(spark, path)
    write_table(records.where(F.col("record").isNotNull()).select("record"), quarantine)
    return records.where(F.col("record").isNull()).drop("record")
