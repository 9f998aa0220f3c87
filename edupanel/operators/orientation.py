"""Orientation of fields: arts and social fields against sciences and engineering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupanel.functions.expr import DENOMINATOR_BROAD, NUMERATOR_BROAD, broad_of, rnd, safe_div, sum_when


def side_flags(code: str | Column) -> dict[str, Column]:
    """``broad``, ``numerator`` and ``denominator`` columns for a field code."""
    broad = broad_of(code)
    return {
        "broad": broad,
        "numerator": F.coalesce(broad.isin(list(NUMERATOR_BROAD)), F.lit(False)),
        "denominator": F.coalesce(broad.isin(list(DENOMINATOR_BROAD)), F.lit(False)),
    }


def classify_fields(field_codes: DataFrame) -> DataFrame:
    """Every field code with its broad parent and ratio-side flags."""
    return field_codes.select("iscedf_narrow").withColumns(side_flags("iscedf_narrow"))


def classify_disciplines(crosswalk: DataFrame) -> DataFrame:
    """Every crosswalk row with the flags of its target field."""
    return crosswalk.select("spu_disciplina", "iscedf_narrow").withColumns(side_flags("iscedf_narrow"))


def focus_last_year(panel: DataFrame, focus: str) -> DataFrame:
    """One row: the greatest panel year of the focus country."""
    return panel.where(F.col("iso3") == F.lit(focus)).agg(F.max("year").cast("int").alias("year"))


def in_year(panel: DataFrame, year: int | None, focus: str) -> DataFrame:
    """Panel rows of ``year``, or of the focus country's last year when ``year`` is None."""
    if year is not None:
        return panel.where(F.col("year") == F.lit(int(year)))
    return panel.where(F.col("year") == focus_last_year(panel, focus).scalar())


def ratio_ranking(panel_year: DataFrame, digits: int = 3) -> DataFrame:
    """Per country and year, numerator / denominator graduates, rounded, and a position.

    Residual codes count on their side. A country needs rows on both sides and a
    denominator above 0; a zero numerator stays. Positions follow the rounded ratio,
    descending, ties by iso3. The window runs on one row per country.
    """
    flags = side_flags("iscedf_narrow")
    sums = panel_year.groupBy("year", "iso3").agg(
        sum_when(flags["numerator"], "graduates", null_as_zero=False).alias("numerator"),
        sum_when(flags["denominator"], "graduates", null_as_zero=False).alias("denominator"),
    ).where(F.col("numerator").isNotNull() & (F.col("denominator") > 0))
    ranked = sums.withColumn("ratio", rnd(safe_div("numerator", "denominator"), digits)).withColumn(
        "position", F.row_number().over(Window.partitionBy("year").orderBy(F.desc("ratio"), F.asc("iso3")))
    )
    return ranked.select(
        F.col("year").cast("int").alias("year"), F.col("position").cast("int").alias("position"), "iso3",
        F.col("numerator").cast("double").alias("numerator"),
        F.col("denominator").cast("double").alias("denominator"), "ratio",
    )
