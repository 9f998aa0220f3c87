"""The shared inputs of the named queries, built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.operators import crosswalk, enrich, panel as panel_ops, register
from edupanel.plans.reuse import Written, written_once, written_table
from edupanel.sources import feed, hdi, indicators
from edupanel.sources.register import lower_register, register_source
from edupanel.sources.tables import read_table, table_path

# The register's country: it has indicator rows but no feed rows.
REGISTER_ISO3 = "MIW"
FOCUS_ISO3 = "MIW"


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_rows")


def geo_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_codes")


def register_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lower_register(read_table(spark, tables_dir, "register_rows"))


def discipline_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "discipline_map")


def field_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "field_codes")


def column_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_notes")


def indicator_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "indicator_pages")


def current_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current feed lines (newest snapshot per query), written once per application."""
    return written_once(spark, "current_feed_lines", tables_dir, ["feed_rows"],
                        lambda: feed.current_lines(feed_lines(spark, tables_dir)), scratch=True)


def current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each query's newest snapshot as landed, repeats included."""
    return feed.current_snapshot_lines(feed_lines(spark, tables_dir))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feed observations, parsed from the shared current lines."""
    return feed.parsed(current_feed_lines(spark, tables_dir))


def graduates(spark: SparkSession, tables_dir: str, kind: str = register.GRADUATES) -> DataFrame:
    return register.select_kind(register_rows(spark, tables_dir), kind)


def branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_rows(spark, tables_dir).select(F.col("discip_ocde").alias("branch"))


def condensed_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register's branches and its graduates that count in a level, added up, written once per application."""
    return written_once(spark, "condensed_register", tables_dir, ["register_rows"],
                        lambda: register.condensed(register_rows(spark, tables_dir)), scratch=True)


def register_fields_frame(spark: SparkSession, tables_dir: str, min_confidence: str | None = None,
                          include_especialidad: bool = True) -> DataFrame:
    """Register graduates by year, level and narrow field, planned from the raw register if it has
    landed, else from the tidy one; without either there are no rows. Specialisations may be left out of the
    master's degrees; a tidy register does not tell them apart."""
    kind, found = register_source(spark, table_path(tables_dir, "register_rows"), table_path(tables_dir, "register_tidy"))
    if kind == "none":
        return spark.createDataFrame([], "year int, isced_level string, iscedf_narrow string, graduates bigint")
    mapping = discipline_map(spark, tables_dir)
    if kind == "tidy":  # it names no branches, so the mapping's own are taken as known
        counted = found.withColumn("graduates", F.coalesce("graduates", F.lit(0)))
        return crosswalk.apply(counted, mapping, min_confidence=min_confidence,
                               branches=mapping.select(F.col("spu_rama").alias("branch")))
    rows = condensed_register(spark, tables_dir)
    return crosswalk.apply(register.by_level(rows, include_especialidad), mapping, min_confidence=min_confidence,
                           branches=rows.select(F.col("discip_ocde").alias("branch")),
                           disciplines=register.mapped_disciplines(rows))


def register_fields(spark: SparkSession, tables_dir: str, min_confidence: str | None = None,
                    include_especialidad: bool = True) -> DataFrame:
    """Register graduates by narrow field through the validated crosswalk, written once per
    application and choice."""
    return written_once(spark, "register_fields", tables_dir, ["register_rows", "register_tidy", "discipline_map"],
                        lambda: register_fields_frame(spark, tables_dir, min_confidence, include_especialidad),
                        params=(min_confidence, include_especialidad))


# Landed tables each shared table is computed from.
PANEL_INPUTS = ["feed_rows", "geo_codes", "register_rows", "register_tidy", "discipline_map"]
INDICATOR_INPUTS = PANEL_INPUTS + ["indicator_pages", "hdi_wide"]


def feed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reported value per feed panel cell, before clamping, written once per application."""
    return written_once(spark, "feed_cells", tables_dir, ["feed_rows", "geo_codes"], lambda: panel_ops.feed_cells(
        current_snapshot(spark, tables_dir), geo_codes(spark, tables_dir)), scratch=True)


def build_panel_frame(spark: SparkSession, tables_dir: str, include_especialidad: bool = True) -> DataFrame:
    """The harmonised panel planned from the feed cells and the register."""
    feed_part = panel_ops.clamp_cells(feed_cells(spark, tables_dir))
    register_part = panel_ops.register_panel(
        register_fields(spark, tables_dir, include_especialidad=include_especialidad), REGISTER_ISO3)
    return panel_ops.union_sources(feed_part, register_part)


def panel_table(spark: SparkSession, tables_dir: str, include_especialidad: bool = True) -> Written:
    """The harmonised panel, built and written once per application, with or without specialisations."""
    return written_table(spark, "panel", tables_dir, PANEL_INPUTS,
                         lambda: build_panel_frame(spark, tables_dir, include_especialidad).select(*panel_ops.PANEL_COLUMNS),
                         params=(include_especialidad,), partition_by=("year",))


def panel(spark: SparkSession, tables_dir: str, include_especialidad: bool = True) -> DataFrame:
    return panel_table(spark, tables_dir, include_especialidad).frame


def indicator_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.indicator_values(indicator_pages(spark, tables_dir))


def hdi_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hdi.hdi_long(read_table(spark, tables_dir, "hdi_wide"))


def indicators_for(spark: SparkSession, tables_dir: str, panel_df: DataFrame) -> DataFrame:
    """Indicators on the grid of the countries and year range of ``panel_df``."""
    grid = enrich.entity_year_grid(panel_df.select("iso3", "year"))
    long = enrich.long_indicators(indicator_values(spark, tables_dir), hdi_values(spark, tables_dir))
    return enrich.assemble(grid, enrich.wide_indicators(long))


def indicators_table(spark: SparkSession, tables_dir: str) -> Written:
    """Indicators on the grid of the shared panel, written once per application."""
    return written_table(spark, "indicators", tables_dir, INDICATOR_INPUTS,
                         lambda: indicators_for(spark, tables_dir, panel(spark, tables_dir)))


def panel_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators_table(spark, tables_dir).frame


def enriched_table(spark: SparkSession, tables_dir: str) -> Written:
    """The shared panel with its indicators and graduates per 1,000 inhabitants, written once per application."""
    return written_table(spark, "enriched_panel", tables_dir, INDICATOR_INPUTS,
                         lambda: enrich.per_capita(panel(spark, tables_dir), panel_indicators(spark, tables_dir)),
                         partition_by=("year",))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_table(spark, tables_dir).frame
