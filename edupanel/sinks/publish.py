"""Publishing tables: Parquet and CSV datasets and a bundle with a manifest.

Nothing is overwritten. Each run publishes into a folder of its own, a new version, and writes its manifest last.
Readers ask for the newest version that has a complete manifest, so a job that stops while it writes
leaves the version before it in place. Old versions are the owner's to remove.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edupanel.session import newest_path

log = logging.getLogger("edupanel.publish")

MANIFEST_SCHEMA = "table_name string, rows bigint, description string, path string"


@dataclass
class Table:
    name: str
    frame: DataFrame
    description: str
    partition_by: tuple[str, ...] = ()
    # Where a table is already written, and its rows: it is listed, not written or counted again.
    written_at: str | None = None
    rows: int | None = None


def new_version(folder: str) -> str:
    """A folder below ``folder`` for one run's tables; later versions have greater names."""
    return f"{folder.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def current_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the newest version below ``folder`` that was published completely."""
    done = newest_path(spark, f"{folder.rstrip('/')}/*/_manifest/_SUCCESS")
    if done is None:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(done.rsplit("/", 1)[0])


def write_parquet(df: DataFrame, path: str, partition_by=()) -> int:
    """Write ``df`` to the new folder ``path`` as Parquet; return the rows written (counted in the same pass)."""
    obs = Observation()
    rows = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)  # few files per folder
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` to the new folder ``path`` as CSV files with a header row; return the rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("header", True).csv(path)
    return int(obs.get["rows"])


# Independent table writes of one bundle run as concurrent Spark jobs, at most this many.
PUBLISH_PARALLELISM = 4


def run_concurrently(tasks: list, parallelism: int = PUBLISH_PARALLELISM) -> list:
    """Run independent zero-argument callables (each starting Spark jobs) from a thread pool.

    Spark accepts jobs from several threads at once and schedules their tasks side by
    side, so small independent writes fill cores that one job alone would leave idle.
    Results come back in the order of ``tasks``; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def publish_bundle(spark: SparkSession, tables: list[Table], out_dir: str,
                   parallelism: int = PUBLISH_PARALLELISM) -> DataFrame:
    """Write each table as its own dataset under ``out_dir``, a new version's folder, and then the manifest.

    The tables are independent, so their writes run as concurrent Spark jobs. Row counts
    come from the writes themselves; the manifest lists the tables in the given order.
    Returns the manifest as written.
    """

    def publish(t: Table) -> tuple[str, int, str, str]:
        path = t.written_at or f"{out_dir}/{t.name}"
        rows = t.rows if t.written_at else write_parquet(t.frame, path, t.partition_by)
        log.info("published %s: %d rows at %s", t.name, rows, path)
        return t.name, rows, t.description, path

    entries = run_concurrently([lambda t=t: publish(t) for t in tables], parallelism)
    manifest_path = f"{out_dir}/_manifest"
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(manifest_path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
