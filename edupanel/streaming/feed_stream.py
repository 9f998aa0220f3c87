"""Continuously maintain the current observations table from landed feed lines.

Landed lines arrive as files in a folder. Each micro-batch is merged into a table
partitioned by query fingerprint: for every fingerprint in the batch, the newest
snapshot among the table and the batch wins and replaces the older one whole, lines
of the same snapshot are unioned and de-duplicated, and an older snapshot landing
late changes nothing. The merge is idempotent, so a batch replayed after a failure
(the stream's checkpoint makes Spark replay the last uncommitted batch) gives the
same rows: nothing is lost or doubled across restarts.

Each batch writes the queries it touches as a new version beside the older ones and reads
only versions of earlier batches; readers take each query's latest version. A stop at any point
therefore leaves all earlier rows in place, and a replay writes its own version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from edupanel.session import path_exists, run_folder
from edupanel.sources import feed

# Landed line columns as a DDL schema string (the file source needs a declared schema).
LINE_SCHEMA = ", ".join(f"{c} {t}" for c, t in feed.FEED_LINE_COLUMNS.items())

TABLE_COLUMNS = [*feed.OBSERVATION_COLUMNS, "landed_at", "file_id"]
TABLE_SCHEMA = T.StructType([
    T.StructField("geo", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("isced_level", T.StringType()), T.StructField("iscedf13", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("graduates", T.DoubleType()),
    T.StructField("flag", T.StringType()), T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("file_id", T.LongType()),
    T.StructField("fingerprint", T.StringType()),
])


def merge_snapshots(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per fingerprint keep only the newest snapshot's rows, from the landing with the smallest file id.

    The landing that counts is found among a few rows per query and joined back, so a query with very many lines
    is neither sorted nor gathered in one task.
    """
    both = current.select(*TABLE_COLUMNS).unionByName(incoming.select(*TABLE_COLUMNS))
    landings = both.groupBy("fingerprint", "snapshot_at").agg(F.min("file_id").alias("file_id"))
    newest = landings.groupBy("fingerprint").agg(F.max("snapshot_at").alias("snapshot_at"))
    chosen = landings.join(newest, ["fingerprint", "snapshot_at"], "left_semi")
    return both.join(chosen, ["fingerprint", "snapshot_at", "file_id"], "left_semi").select(*TABLE_COLUMNS).distinct()


def not_outdated(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of ``incoming`` whose snapshot is no older than the one that ``current`` holds of their query."""
    held = current.groupBy("fingerprint").agg(F.max("snapshot_at").alias("held_at"))
    return incoming.join(held, "fingerprint", "left").where(F.col("held_at").isNull() | (F.col("snapshot_at") >= F.col("held_at"))) \
        .select(*TABLE_COLUMNS)


def read_table(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The current observations table (empty if nothing has landed yet): the latest version of each
    query, or the latest one written before batch ``before``."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], TABLE_SCHEMA).select(*TABLE_COLUMNS)
    rows = spark.read.schema(T.StructType([*TABLE_SCHEMA, T.StructField("version", T.LongType())])).parquet(table_path)
    if before is not None:
        rows = rows.where(F.col("version") < before)
    latest = rows.groupBy("fingerprint").agg(F.max("version").alias("version"))
    return rows.join(latest, ["fingerprint", "version"], "left_semi").select(*TABLE_COLUMNS)


def _batch_merger(table_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        earlier = read_table(batch.sparkSession, table_path, before=batch_id)
        incoming = not_outdated(feed.parsed(feed.current_lines(batch), keep_landing=True).select(*TABLE_COLUMNS), earlier)
        touched = incoming.select("fingerprint").distinct()
        merged = merge_snapshots(earlier.join(touched, "fingerprint", "left_semi"), incoming)
        # Rebalancing by fingerprint writes few files per partition folder; adaptive
        # execution splits a fingerprint that holds much of the batch over several tasks.
        (merged.hint("rebalance", "fingerprint")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("fingerprint").parquet(f"{table_path}/version={batch_id}"))

    return merge


def start(spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str,
          available_now: bool = True, max_files_per_trigger: int | None = None,
          processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion stream from ``landing_path`` into ``table_path``.

    ``available_now`` processes what has landed and stops; otherwise the stream runs
    with ``processing_time`` triggers until stopped.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(landing_path)
    writer = lines.writeStream.foreachBatch(_batch_merger(table_path)) \
        .option("checkpointLocation", f"{checkpoint_path}/stream")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_observations(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table in the observation layout."""
    return read_table(spark, table_path).select(*feed.OBSERVATION_COLUMNS)


def ingest(spark: SparkSession, landing_path: str, work_dir: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything landed so far and return the current observations."""
    work = work_dir or run_folder(spark, "feed_stream")
    q = start(spark, landing_path, f"{work}/observations", f"{work}/checkpoint",
              available_now=True, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_observations(spark, f"{work}/observations")
