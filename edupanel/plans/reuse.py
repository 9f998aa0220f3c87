"""Shared intermediate tables: built once per Spark application, then read back.

Most named queries start from the same harmonised panel, and many also from its
indicators and enriched form. Rebuilding the panel re-scans the whole feed and re-runs
the crosswalk checks for every query. Instead, the first query in an application writes
the table as Parquet under the shared checkpoint folder and every later query reads it.

An entry is keyed by the tables folder, the table's parameters and a signature of its
input tables (bytes, file count and modification time of each, read from the file
system's metadata), so changed inputs build a fresh table. Reading the written table
also cuts the lineage: a lost executor recomputes from it, not from the raw feed.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edupanel.session import delete_at_exit, path_exists, run_folder
from edupanel.sources.tables import table_path

# (application id, table kind, tables folder, parameters, input signature) -> written path, schema and rows.
_WRITTEN: dict[tuple, tuple[str, StructType, int]] = {}
# Held while an entry is looked up or built, so that concurrent callers build it once.
_LOCK = threading.RLock()


def input_signature(spark: SparkSession, tables_dir: str, tables: list[str]) -> str:
    """A digest of the size, file count and newest file of each named input table.

    Only file-system metadata is read, never the data, so the cost grows with the files, not the rows.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in sorted(tables):
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{name}:absent")
            continue
        summary = fs.getContentSummary(path)
        changed, files = 0, fs.listFiles(path, True)
        while files.hasNext():
            changed = max(changed, files.next().getModificationTime())
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:{changed}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


@dataclass(frozen=True)
class Written:
    """A written table: its rows as a frame, their number, and where they lie."""

    frame: DataFrame
    rows: int
    path: str


def written_table(spark: SparkSession, kind: str, tables_dir: str, tables: list[str],
                  build: Callable[[], DataFrame], params: tuple = (), partition_by: tuple = (),
                  csv: bool = False, scratch: bool = False) -> Written:
    """The table ``build()`` computes, written once per application and input state.

    The first call writes ``build()`` as Parquet to a new folder under the shared
    checkpoint root; later calls with the same inputs read that folder. If the folder
    has gone (the checkpoint root was cleared), the table is built again. ``partition_by``
    names columns to partition the written table by; ``csv`` writes CSV with a header row
    instead. A ``scratch`` table only serves other tables, so its folder goes when the application ends.
    """
    key = (spark.sparkContext.applicationId, kind, tables_dir.rstrip("/"), params,
           input_signature(spark, tables_dir, tables))
    with _LOCK:
        path, schema, count = _WRITTEN.get(key, (None, None, 0))
        if path is None or not path_exists(spark, path):
            df = build()
            path = run_folder(spark, f"shared/{kind}")
            seen = Observation()
            rows = df.observe(seen, F.count(F.lit(1)).alias("rows"))
            rows = rows.hint("rebalance", *partition_by) if partition_by else rows  # few files per folder
            writer = rows.write.mode("errorifexists").partitionBy(*partition_by).option("header", True)
            writer.format("csv" if csv else "parquet").save(path)
            if scratch:
                delete_at_exit(spark, path)
            schema, count = df.schema, int(seen.get["rows"])
            _WRITTEN[key] = path, schema, count
    reader = spark.read.schema(schema).option("header", True).format("csv" if csv else "parquet")
    return Written(reader.load(path).select(*schema.names), count, path)  # partition columns in their place


def written_once(*args, **options) -> DataFrame:
    """The rows of ``written_table`` with the same arguments."""
    return written_table(*args, **options).frame


def forget() -> None:
    """Drop every entry, so that the next call builds and writes its table again."""
    _WRITTEN.clear()
