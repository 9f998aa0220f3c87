"""The graduates feed: landed SDMX-CSV extract lines and their current snapshots.

Each feed query (identified by a 10-hex fingerprint in the file name) lands many dated
snapshots. Only the newest snapshot of a query is current, and it replaces the older
ones whole. A file may land twice under new file ids, and lines may repeat inside a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.functions.checks import DataCheckError
from edupanel.functions.expr import plain_number, strict_year
from edupanel.session import run_folder

# File names look like `grad_field__<fingerprint>__<YYYYMMDDTHH00>.csv`.
STAMP_FORMAT = "yyyyMMdd'T'HHmm"

# Columns of a line inside one file that identify it (apart from exact repeats).
CELL_COLUMNS = ["isced11", "iscedf13", "sex", "geo", "time_period"]

# Header names of an SDMX-CSV extract and the line columns they feed.
SDMX_HEADER = {
    "DATAFLOW": "dataflow", "freq": "freq", "unit": "unit", "isced11": "isced11",
    "iscedf13": "iscedf13", "sex": "sex", "geo": "geo", "TIME_PERIOD": "time_period",
    "OBS_VALUE": "obs_value", "OBS_FLAG": "obs_flag",
}

OBSERVATION_COLUMNS = [
    "geo", "year", "isced_level", "iscedf13", "sex", "graduates", "flag", "fingerprint", "snapshot_at",
]


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add ``fingerprint``, the snapshot ``stamp`` text and ``snapshot_at`` from ``file_name``.

    The name splits on its ``__`` separators with plain string functions, which cost far
    less per row than a regular expression.
    """
    fingerprint = F.substring_index(F.substring_index("file_name", "__", -2), "__", 1)
    stamp = F.substring_index(F.substring_index("file_name", "__", -1), ".", 1)
    return lines.withColumns({"fingerprint": fingerprint, "stamp": stamp}).withColumn(
        "snapshot_at", F.to_timestamp_ntz(F.col("stamp"), F.lit(STAMP_FORMAT))
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file name with its fingerprint, stamp and snapshot time, and the landing that
    counts: of a file that landed more than once, the one with the smallest file id.

    Only the file columns are scanned, and partial aggregation leaves a few rows per task.
    """
    return with_file_parts(lines.groupBy("file_name").agg(F.min("file_id").alias("file_id")))


def current_files(lines: DataFrame) -> DataFrame:
    """The files of the newest snapshot of each query, with their parts.

    The newest stamp is found beside the files, in a window over one row per file, so the lines are scanned once.
    """
    newest = F.max("stamp").over(Window.partitionBy("fingerprint"))
    return landed_files(lines).withColumn("newest", newest).where(F.col("stamp") == F.col("newest")).drop("newest")


def current_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Lines of the newest snapshot of each query, from one landing per file (repeats still present).

    The current files, about one per query, go to every task, so the lines are filtered where they are read and the
    outdated ones never move.
    """
    return lines.join(F.broadcast(current_files(lines)), ["file_name", "file_id"])


def current_lines(lines: DataFrame) -> DataFrame:
    """Distinct current lines: one row per fingerprint and cell of its newest snapshot.

    Lines that repeat a cell inside one file are copies, so whole rows are hashed and nothing is sorted.
    """
    return distinct_lines(current_snapshot_lines(lines))


def distinct_lines(snapshot_lines: DataFrame) -> DataFrame:
    """The lines of ``current_snapshot_lines`` without repeats."""
    values = ["dataflow", "freq", "unit", "obs_value", "obs_flag", "landed_at", "file_id"]
    return snapshot_lines.select("fingerprint", "stamp", "snapshot_at", *CELL_COLUMNS, *values).distinct()


def parsed(cur: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Observation columns from distinct current lines; optionally keep the landing columns."""
    extra = ["landed_at", "file_id"] if keep_landing else []
    return cur.select(
        "geo",
        strict_year("time_period").alias("year"),
        F.col("isced11").alias("isced_level"),
        "iscedf13",
        "sex",
        plain_number("obs_value").alias("graduates"),
        F.col("obs_flag").alias("flag"),
        "fingerprint",
        "snapshot_at",
        *extra,
    )


def observations(lines: DataFrame) -> DataFrame:
    """Current observations, parsed and renamed (one row per current line)."""
    return parsed(current_lines(lines))


def snapshot_summary(lines: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Per fingerprint: the snapshot in force, its landings and lines, and older snapshots.

    ``current`` may give the distinct current lines of ``lines`` when they are already
    computed; otherwise they are derived here.
    """
    landings = lines.groupBy("file_name", "file_id").agg(F.min("landed_at").alias("landed_at"))
    files = with_file_parts(landings)
    per_stamp = files.groupBy("fingerprint", "stamp", "snapshot_at").agg(
        F.count_distinct("file_id").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
    )
    per_query = per_stamp.groupBy("fingerprint").agg(
        F.max_by(F.struct("snapshot_at", "landings", "first_landed_at"), F.col("stamp")).alias("s"),
        (F.count("*") - 1).alias("older_snapshots"),
    )
    if current is None:
        current = current_lines(lines.select("file_id", "file_name", "landed_at", "dataflow", "freq", "unit",
                                             "obs_value", "obs_flag", *CELL_COLUMNS))
    line_counts = current.groupBy("fingerprint").agg(F.count("*").alias("lines"))
    return per_query.join(line_counts, "fingerprint", "left").select(
        "fingerprint",
        F.col("s.snapshot_at").alias("snapshot_at"),
        F.col("s.landings").cast("bigint").alias("landings"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("older_snapshots").cast("bigint").alias("older_snapshots"),
        F.col("s.first_landed_at").alias("first_landed_at"),
    )


SLICE_DIMENSIONS = ("isced_level", "iscedf13", "sex", "geo")
CANONICAL_SLICE = {"isced_level": ["ED6", "ED7", "ED8"], "sex": "T"}


def slice_observations(obs: DataFrame, start_year: int | None = 2014, end_year: int | None = None,
                       **dims) -> DataFrame:
    """Keep observations where every given dimension matches exactly.

    Each dimension takes a value, a list of values, or nothing (None or an empty list
    mean all values). The year bounds are inclusive. An unknown dimension fails.
    """
    unknown = sorted(set(dims) - set(SLICE_DIMENSIONS))
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; known: {list(SLICE_DIMENSIONS)}")
    cond = F.lit(True)
    for name, value in dims.items():
        if value is None:
            continue
        values = [value] if isinstance(value, str) else list(value)
        if values:
            cond = cond & F.col(name).isin(values)
    if start_year is not None:
        cond = cond & (F.col("year") >= F.lit(int(start_year)))
    if end_year is not None:
        cond = cond & (F.col("year") <= F.lit(int(end_year)))
    return obs.where(cond)


# Header names that a file may lack.
OPTIONAL_HEADER = ("DATAFLOW", "OBS_FLAG")


def read_sdmx_csv(spark: SparkSession, path: str, current_only: bool = False) -> DataFrame:
    """Read landed SDMX-CSV extract files as feed lines, binding columns by each file's own header.

    ``path`` is a folder (with any sub-folders) or glob of files named
    ``<prefix>__<fingerprint>__<stamp>.csv``, which may order their columns differently. The file name
    comes from the scan's ``_metadata`` column, the landing time from the file's modification time, and a
    stable ``file_id`` from a hash of path and time. Columns beyond the SDMX header (such as
    ``LAST UPDATE``) are ignored. A file without a needed column fails: at once if its first line is
    recognisable as a header, else when its rows are read. With ``current_only`` the lines are those of
    ``current_snapshot_lines``: every file is still checked, but outdated lines are not split into columns.
    """
    names = F.transform(F.split(F.regexp_replace("value", '[\\uFEFF"\\r]', ""), ","), lambda name: F.trim(name))
    known = F.array(*[F.lit(h) for h in SDMX_HEADER])
    needed = F.array(*[F.lit(h) for h in SDMX_HEADER if h not in OPTIONAL_HEADER])
    # A header line holds column names as cells; no observation does.
    is_header = F.col("value").contains("TIME_PERIOD") & F.arrays_overlap(names, known)
    text = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"))
    found = text.where(is_header).select("_path", names.alias("_header")).distinct()
    headers_path = run_folder(spark, "csv_headers")
    found.write.parquet(headers_path)  # one small row per file, read again below
    headers = spark.read.schema("_path string, _header array<string>").parquet(headers_path)
    width, missing = headers.agg(
        F.max(F.size("_header")), F.array_distinct(F.flatten(F.collect_set(F.array_except(needed, "_header"))))).first()
    if width is None or missing:
        raise DataCheckError(f"SDMX-CSV header lacks {sorted(missing) or 'every column'}")

    no_header = F.raise_error(F.concat(F.lit("no SDMX-CSV header in "), "_path")).cast("array<string>")
    file_id = F.xxhash64("_path", "_mtime").alias("file_id")
    rows = text.where(F.col("value").rlike(r"[^\x00-\x20]") & ~is_header)
    if current_only:
        files = rows.select("file_name", "_path", "_mtime").distinct().join(headers, "_path", "left")
        checked = files.where(F.size(F.coalesce("_header", no_header)) > 0).select("file_name", file_id)
        rows = rows.withColumn("file_id", file_id).join(F.broadcast(current_files(checked)), ["file_name", "file_id"])
    else:
        rows = rows.withColumn("file_id", file_id)
    cells = F.from_csv("value", F.lit(", ".join(f"_c{i} string" for i in range(width))), {"escape": '"'})
    split = rows.withColumn("_cells", cells).withColumn("_values", F.array(*[F.col(f"_cells._c{i}") for i in range(width)]))
    bound = split.join(F.broadcast(headers), "_path", "left").withColumn("_header", F.coalesce("_header", no_header))
    cols = [F.get("_values", F.array_position("_header", h).cast("int") - 1).alias(c) for h, c in SDMX_HEADER.items()]
    parts = ["fingerprint", "stamp", "snapshot_at"] if current_only else []
    return bound.select("file_id", "file_name", F.col("_mtime").cast("timestamp_ntz").alias("landed_at"), *cols, *parts)


FEED_LINE_COLUMNS = {
    "file_id": "bigint", "file_name": "string", "landed_at": "timestamp_ntz", "dataflow": "string",
    "freq": "string", "unit": "string", "isced11": "string", "iscedf13": "string", "sex": "string",
    "geo": "string", "time_period": "string", "obs_value": "string", "obs_flag": "string",
}
