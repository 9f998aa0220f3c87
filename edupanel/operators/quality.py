"""Audits that return findings frames instead of raising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


EXPECTED_LEVELS = ("ED6", "ED7", "ED8")


def panel_invariants(panel: DataFrame, key=("iso3", "year", "isced_level", "iscedf_narrow")) -> DataFrame:
    """Findings: negative counts, NULLs per column, and keys occurring more than once.

    Counts come from one aggregation; duplicate keys from one grouped count.
    """
    counts = panel.agg(
        F.count_if(F.col("graduates") < 0).alias("negative"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in panel.columns],
    )
    stacked = counts.select(F.inline(F.array(
        F.struct(F.lit("negative").alias("check"), F.lit("graduates").alias("detail"),
                 F.col("negative").cast("bigint").alias("rows")),
        *[F.struct(F.lit("null").alias("check"), F.lit(c).alias("detail"),
                   F.col(f"null_{c}").cast("bigint").alias("rows")) for c in panel.columns],
    ))).where(F.col("rows") > 0)
    dups = panel.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1).select(
        F.lit("duplicate_key").alias("check"),
        F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key]).alias("detail"),
        F.col("rows").cast("bigint").alias("rows"),
    )
    return stacked.unionByName(dups)


def orphan_keys(panel: DataFrame, field_codes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Panel fields without a label, and panel country-years without an indicator row."""
    labels = field_codes.select("iscedf_narrow").distinct()
    fields = panel.select("iscedf_narrow").distinct().join(labels, "iscedf_narrow", "left_anti").select(
        F.lit("field").alias("kind"), "iscedf_narrow",
        F.lit(None).cast("string").alias("iso3"), F.lit(None).cast("int").alias("year"),
    )
    ind_keys = indicators.select("iso3", "year").distinct()
    cells = panel.select("iso3", "year").distinct().join(ind_keys, ["iso3", "year"], "left_anti").select(
        F.lit("country_year").alias("kind"), F.lit(None).cast("string").alias("iscedf_narrow"),
        "iso3", F.col("year").cast("int").alias("year"),
    )
    return fields.unionByName(cells)


def entity_completeness(spark: SparkSession, panel: DataFrame, country: str,
                        expected=EXPECTED_LEVELS) -> DataFrame:
    """Levels the country lacks (status 'missing') and levels it has beyond ``expected``."""
    present = panel.where(F.col("iso3") == F.lit(country)).select("isced_level").distinct()
    wanted = spark.createDataFrame([(lvl,) for lvl in expected], "isced_level string")
    missing = wanted.join(present, "isced_level", "left_anti").select("isced_level", F.lit("missing").alias("status"))
    unexpected = present.join(F.broadcast(wanted), "isced_level", "left_anti").select(
        "isced_level", F.lit("unexpected").alias("status")
    )
    return missing.unionByName(unexpected)
