"""Building the harmonised panel from current feed lines and the register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.functions.expr import NARROW_CODE, code_level, plain_number, strict_year

PANEL_COLUMNS = ["iso3", "year", "isced_level", "iscedf_narrow", "graduates", "source"]
PANEL_KEY = ["iso3", "year", "isced_level", "iscedf_narrow", "source"]
PANEL_LEVELS = ("ED6", "ED7", "ED8")
FEED_START_YEAR = 2014


def feed_scope(snapshot_lines: DataFrame, geo_codes: DataFrame, start_year: int = FEED_START_YEAR,
               sexes=("T",), **dimensions) -> DataFrame:
    """Current snapshot lines in the panel's scope, with parsed year and value and iso3.

    Scope: annual head counts (freq A, unit NR) of ED6 to ED8, both sexes together, from
    ``start_year``, for geographies in ``geo_codes`` (aggregates have no entry). ``dimensions``
    may give exact values for ``isced11``, ``iscedf13`` or ``geo``; an empty list or None
    means all. The simple predicates reach the Parquet scan.
    """
    scoped = snapshot_lines.where((F.col("freq") == "A") & (F.col("unit") == "NR") & F.col("sex").isin(list(sexes)))
    for name, values in {"isced11": PANEL_LEVELS, **dimensions}.items():
        if values:
            scoped = scoped.where(F.col(name).isin(list(values)))
    dated = scoped.withColumns({
        "year": strict_year("time_period"),
        "graduates": plain_number("obs_value"),
    }).where(F.col("year") >= F.lit(start_year))
    return dated.join(geo_codes.select("geo", "iso3"), "geo", "inner")


def reported_cells(scope: DataFrame, code_pattern: str = NARROW_CODE) -> DataFrame:
    """One reported value per country, year, level, field code and sex of ``feed_scope``.

    Keeps lines that have a value and a code of the given pattern. Repeated lines collapse, and of
    several current queries reporting the same cell the newest snapshot wins, at equal stamps the larger
    value. Both steps hash the full cell key, so a hot geography does not skew them.

    Cells without a value are dropped after the first step: as a condition on the lines it would be tested
    where they are read, on every outdated line too.
    """
    kept = scope.where(F.coalesce(F.col("iscedf13").rlike(code_pattern), F.lit(False)))
    cell = ["iso3", "year", "isced_level", "code", "sex"]
    named = kept.withColumnsRenamed({"isced11": "isced_level", "iscedf13": "code"})
    per_snapshot = named.groupBy(*cell, "snapshot_at").agg(F.max("graduates").alias("graduates"))
    return per_snapshot.where(F.col("graduates").isNotNull()) \
        .groupBy(*cell).agg(F.max_by("graduates", "snapshot_at").alias("reported"))


def feed_cells(snapshot_lines: DataFrame, geo_codes: DataFrame, start_year: int = FEED_START_YEAR,
               **dimensions) -> DataFrame:
    """One reported value per panel cell from the feed, before clamping: narrow codes, both sexes."""
    cells = reported_cells(feed_scope(snapshot_lines, geo_codes, start_year, **dimensions))
    return cells.select("iso3", "year", "isced_level", F.col("code").alias("iscedf_narrow"), "reported")


def clamp_cells(cells: DataFrame) -> DataFrame:
    """The feed part of the panel from ``feed_cells``: negative counts clamped to 0, source 'feed'."""
    return cells.select(
        "iso3", "year", "isced_level", "iscedf_narrow",
        F.when(F.col("reported") < 0, F.lit(0.0)).otherwise(F.col("reported")).alias("graduates"),
        F.lit("feed").alias("source"),
    )


def negative_cells(cells: DataFrame) -> DataFrame:
    """Cells of ``feed_cells`` whose reported count was negative, with that value."""
    return cells.where(F.col("reported") < 0).select("iso3", "year", "isced_level", "iscedf_narrow", "reported")


def register_panel(fields: DataFrame, iso3: str) -> DataFrame:
    """The register part of the panel: graduates by field under one country code."""
    return fields.select(
        F.lit(iso3).alias("iso3"),
        F.col("year").cast("int").alias("year"),
        "isced_level",
        "iscedf_narrow",
        F.col("graduates").cast("double").alias("graduates"),
        F.lit("register").alias("source"),
    )


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells that differ between two panels of the feed: added, removed or revised, with both counts."""
    key = ["iso3", "year", "isced_level", "iscedf_narrow"]
    both = old.select(*key, F.col("graduates").alias("before")).join(
        new.select(*key, F.col("graduates").alias("after")), key, "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed") \
        .when(F.col("before") != F.col("after"), "revised")
    return both.select(*key, change.alias("change"), "before", "after").where(F.col("change").isNotNull())


def removed_graduates(panel: DataFrame, strict: DataFrame, level: str = "ED7") -> DataFrame:
    """What a stricter panel takes from each of the register's fields of one level."""
    cells = lambda df, name: df.where((F.col("source") == "register") & (F.col("isced_level") == F.lit(level))).select(
        "iso3", "year", "iscedf_narrow", F.col("graduates").alias(name))
    return cells(panel, "graduates").join(cells(strict, "strict_graduates"), ["iso3", "year", "iscedf_narrow"], "left") \
        .withColumn("removed", F.col("graduates") - F.coalesce("strict_graduates", F.lit(0.0)))


def union_sources(*parts: DataFrame) -> DataFrame:
    """Append panel parts without deduplication or precedence."""
    out = parts[0].select(*PANEL_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*PANEL_COLUMNS))
    return out


def coverage(current: DataFrame, geo_codes: DataFrame, start_year: int = FEED_START_YEAR) -> DataFrame:
    """Per country: valued cells and years at broad, narrow and other code level, and status.

    ``current`` holds the distinct current feed lines (``feed.current_lines``), so each
    line counts once per query. First aggregated to (iso3, level, year), which partial
    aggregation shrinks to a handful of rows per task, then per country.
    """
    scoped = feed_scope(current, geo_codes, start_year).withColumn("code_level", code_level("iscedf13"))
    per_year = scoped.groupBy("iso3", "code_level", "year").agg(
        F.count("graduates").alias("cells")
    )
    aggs = []
    for lvl in ("broad", "narrow", "otro"):
        aggs.append(F.coalesce(F.sum(F.when(F.col("code_level") == lvl, F.col("cells"))), F.lit(0))
                    .cast("bigint").alias(f"celdas_{lvl}"))
    for lvl in ("broad", "narrow", "otro"):
        aggs.append(F.count(F.when((F.col("code_level") == lvl) & (F.col("cells") > 0), F.lit(1)))
                    .cast("bigint").alias(f"anios_{lvl}"))
    per_country = per_year.groupBy("iso3").agg(*aggs)
    return per_country.withColumn(
        "cobertura",
        F.when(F.col("celdas_narrow") > 0, F.lit("narrow"))
        .when(F.col("celdas_broad") > 0, F.lit("solo_broad"))
        .otherwise(F.lit("sin_datos")),
    )


def coverage_status_summary(cov: DataFrame) -> DataFrame:
    """Countries per coverage status with their sorted codes joined by ','."""
    return cov.groupBy("cobertura").agg(
        F.count("*").cast("bigint").alias("countries"),
        F.array_join(F.sort_array(F.collect_list("iso3")), ",").alias("iso3_list"),
    )


def unmapped_geos(obs: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Two-letter feed geographies in the panel's scope with no ISO3 mapping."""
    scoped = obs.where(
        F.col("isced_level").isin(list(PANEL_LEVELS)) & (F.col("sex") == "T")
        & (F.col("year") >= F.lit(FEED_START_YEAR)) & (F.length("geo") == 2)
    )
    geos = geo_codes.select("geo").distinct()
    return scoped.join(geos, "geo", "left_anti").groupBy("geo").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.count("graduates").cast("bigint").alias("valued_lines"),
    )


def field_code_levels(obs: DataFrame) -> DataFrame:
    """Each field code of the current feed with its code level and line count."""
    return obs.groupBy("iscedf13").agg(F.count("*").cast("bigint").alias("lines")).select(
        "iscedf13", code_level("iscedf13").alias("code_level"), "lines"
    )
