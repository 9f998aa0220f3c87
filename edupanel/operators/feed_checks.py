"""Comparisons inside the graduates feed: between sexes, code levels and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.functions.expr import broad_of, is_narrow, plain_number, safe_div
from edupanel.operators.panel import feed_scope, reported_cells
from edupanel.sources.feed import CELL_COLUMNS, landed_files, with_file_parts

BROAD_OR_NARROW_CODE = r"\AF[0-9]{2,3}\z"


def gender_gap(snapshot_lines: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Women and men among the graduates of each panel cell, and women's percentage.

    A sex without a usable value is NULL, unlike a reported 0, and leaves the percentage NULL.
    """
    cells = reported_cells(feed_scope(snapshot_lines, geo_codes, sexes=("F", "M")))
    count = F.greatest(F.col("reported"), F.lit(0.0))
    both = cells.groupBy("iso3", "year", "isced_level", F.col("code").alias("iscedf_narrow")).agg(
        F.max(F.when(F.col("sex") == "F", count)).alias("women"),
        F.max(F.when(F.col("sex") == "M", count)).alias("men"),
    )
    return both.withColumn("women_share", safe_div("women", F.col("women") + F.col("men")) * F.lit(100.0))


def field_reconciliation(snapshot_lines: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Each broad field's reported graduates beside the sum of its narrow fields.

    Negative counts stay as reported. A side without any usable value is NULL, and so is the gap.
    """
    cells = reported_cells(feed_scope(snapshot_lines, geo_codes), BROAD_OR_NARROW_CODE)
    narrow = is_narrow("code")
    return cells.groupBy("iso3", "year", "isced_level", broad_of("code").alias("broad")).agg(
        F.max(F.when(~narrow, F.col("reported"))).alias("broad_total"),
        F.sum(F.when(narrow, F.col("reported"))).alias("narrow_sum"),
        F.count_if(narrow).alias("narrow_fields"),
    ).withColumn("gap", F.col("broad_total") - F.col("narrow_sum"))


def revisions(lines: DataFrame) -> DataFrame:
    """What each snapshot of a feed query changed against the query's snapshot before it.

    Every landed snapshot counts. Of a file name, which stands for one query and stamp, that landed more
    than once the smallest file id is read. All lines of one cell meet in one partition, ordered by snapshot,
    where each is compared with the snapshot before it that has the cell; no group grows with the size of a
    snapshot. Which landings count, and which snapshots follow each other, is looked up in the sums of each
    pair of landings, so the lines themselves are shuffled once and joined with nothing.
    """
    by_time = Window.partitionBy("fingerprint").orderBy("snapshot_at")
    snapshots = landed_files(lines).groupBy("fingerprint", "stamp", "snapshot_at").agg(
        F.collect_set("file_id").alias("landings")
    ).withColumn("previous", F.lag(F.struct("stamp", "landings")).over(by_time))

    in_order = Window.partitionBy("fingerprint", *CELL_COLUMNS).orderBy("stamp", "file_id")
    values = with_file_parts(lines.dropna(subset=["file_name", "file_id"])).select(
        "fingerprint", *CELL_COLUMNS, "stamp", "file_id", plain_number("obs_value").alias("graduates"))
    # One line per cell and snapshot: repeats and later landings of the same file follow the first.
    first = values.withColumn("above", F.lag("stamp").over(in_order)).where(~F.col("stamp").eqNullSafe(F.col("above")))
    compared = first.withColumn("old", F.lag(F.struct("stamp", "file_id", "graduates")).over(in_order))
    per_pair = compared.groupBy(
        "fingerprint", "stamp", "file_id", F.col("old.stamp").alias("old_stamp"), F.col("old.file_id").alias("old_file_id")
    ).agg(
        F.count("*").alias("cells"),
        F.count_if(~F.col("graduates").eqNullSafe(F.col("old.graduates"))).alias("differing"),
        F.max(F.abs(F.col("graduates") - F.col("old.graduates"))).alias("change"),
    )

    known = (F.col("old_stamp") == F.col("previous.stamp")) & F.array_contains("previous.landings", F.col("old_file_id"))
    counted = per_pair.join(snapshots, ["fingerprint", "stamp"]).where(F.array_contains("landings", F.col("file_id")))
    per_snapshot = counted.withColumn("known", known).groupBy("fingerprint", "snapshot_at").agg(
        F.sum("cells").alias("cells"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("cells"))).alias("added"),
        F.sum(F.when(F.col("known"), F.col("differing")).otherwise(0)).alias("revised"),
        F.max(F.when(F.col("known"), F.col("change"))).alias("largest_change"),
    )
    cells_before = F.lag("cells", 1, 0).over(by_time)
    return per_snapshot.select(
        "fingerprint", "snapshot_at", F.lag("snapshot_at").over(by_time).alias("previous_at"), "cells", "added",
        (cells_before + F.col("added") - F.col("cells")).alias("dropped"), "revised", "largest_change",
    )
