"""Per-capita cross-sections of countries against development indicators.

Joins between the aggregated panel and the indicator grid are left to the planner:
both sides are small aggregates, and adaptive execution broadcasts the indicator side
from its runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.functions.expr import safe_div


def country_totals(panel_year: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per country and year: all graduates (residual codes included) per 1,000 inhabitants."""
    sums = panel_year.groupBy("iso3", "year").agg(F.sum("graduates").alias("graduates"))
    ind = indicators.select("iso3", "year", "population", "gdp_pc_ppp", "hdi")
    return sums.join(ind, ["iso3", "year"], "left").withColumn(
        "per_1000", safe_div("graduates", "population") * F.lit(1000.0)
    )


def development_pairs(totals: DataFrame, indicators=("gdp_pc_ppp", "hdi")) -> DataFrame:
    """One row per (country, indicator) where both the rate and the indicator are known."""
    stacked = totals.select(
        "iso3", "per_1000",
        F.inline(F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(n).cast("double").alias("indicator_value"))
                           for n in indicators])),
    )
    return stacked.where(F.col("per_1000").isNotNull() & F.col("indicator_value").isNotNull()).select(
        "iso3", "indicator", "per_1000", "indicator_value"
    )


def defined_fields(panel: DataFrame, field_codes: DataFrame) -> DataFrame:
    """Panel rows whose field is a defined discipline (not a residual code)."""
    defined = field_codes.where(F.col("tipo") == "disciplina").select("iscedf_narrow")
    return panel.join(defined, "iscedf_narrow", "left_semi")


def field_cross_sections(panel_year: DataFrame, indicators: DataFrame, field_codes: DataFrame,
                         min_countries: int = 8) -> DataFrame:
    """Per defined field reported by at least ``min_countries`` countries (zeros count):
    each country's graduates, rate per 1,000, GDP per capita (PPP) and HDI."""
    sums = defined_fields(panel_year, field_codes).groupBy("iscedf_narrow", "iso3", "year").agg(
        F.sum("graduates").alias("graduates")
    )
    supported = sums.withColumn("countries", F.count(F.lit(1)).over(Window.partitionBy("iscedf_narrow"))) \
        .where(F.col("countries") >= F.lit(int(min_countries)))
    ind = indicators.select("iso3", "year", "population", "gdp_pc_ppp", "hdi")
    return supported.join(ind, ["iso3", "year"], "left").select(
        "iscedf_narrow", "iso3", F.col("graduates").cast("double").alias("graduates"),
        (safe_div("graduates", "population") * F.lit(1000.0)).alias("per_1000"),
        F.col("gdp_pc_ppp").cast("double").alias("gdp_pc_ppp"), F.col("hdi").cast("double").alias("hdi"),
    )


def development_association(panel_year: DataFrame, sections: DataFrame) -> DataFrame:
    """How each field's share of a country's graduates goes with its wealth and development.

    ``sections`` holds the rows of ``field_cross_sections`` and ``panel_year`` the panel rows of the
    same year, whose sum per country is the whole. Per field and indicator (the logarithm of GDP
    per capita, and HDI): countries used, Pearson's correlation and the least-squares line
    ``share = intercept + slope * x``. Fewer than two countries or equal indicator values give
    no line; equal shares give a flat line and no correlation.
    """
    totals = panel_year.groupBy("iso3").agg(F.sum("graduates").alias("total"))
    shares = sections.join(totals, "iso3").select(
        "iscedf_narrow", (safe_div("graduates", "total") * F.lit(100.0)).alias("share"),
        F.inline(F.array(F.struct(F.lit("gdp_pc_ppp").alias("indicator"), F.ln("gdp_pc_ppp").alias("x")),
                         F.struct(F.lit("hdi").alias("indicator"), F.col("hdi").alias("x")))),
    )
    used = F.col("share").isNotNull() & F.col("x").isNotNull() & ~F.isnan("x")
    pairs = shares.withColumns({"share": F.when(used, F.col("share")), "x": F.when(used, F.col("x"))})
    fitted = pairs.groupBy("iscedf_narrow", "indicator").agg(
        F.count("x").alias("countries"),
        # Not F.corr, which divides by zero for equal values.
        safe_div(F.regr_sxy("share", "x"), F.sqrt(F.regr_sxx("share", "x") * F.regr_syy("share", "x"))).alias("r"),
        F.regr_slope("share", "x").alias("b"), F.regr_intercept("share", "x").alias("a"),
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("share") < F.max("share")).alias("share_varies"),
    )
    return fitted.select(
        "iscedf_narrow", "indicator", "countries",
        F.when(F.col("x_varies") & F.col("share_varies"), F.col("r")).alias("correlation"),
        F.when(F.col("x_varies"), F.col("b")).alias("slope"), F.when(F.col("x_varies"), F.col("a")).alias("intercept"),
    )


def field_trend(panel: DataFrame, indicators: DataFrame, field_codes: DataFrame, country: str) -> DataFrame:
    """One country's defined fields per year, per 1,000 inhabitants, ordered by volume."""
    rows = defined_fields(panel.where(F.col("iso3") == F.lit(country)), field_codes)
    sums = rows.groupBy("iscedf_narrow", "iso3", "year").agg(F.sum("graduates").alias("graduates"))
    ind = indicators.select("iso3", "year", "population")
    rates = sums.join(ind, ["iso3", "year"], "left").withColumn(
        "per_1000", safe_div("graduates", "population") * F.lit(1000.0)
    ).where(F.col("per_1000").isNotNull())
    labels = field_codes.select("iscedf_narrow", F.col("label_es"))
    with_labels = rates.join(labels, "iscedf_narrow", "left")
    volume = F.sum("per_1000").over(Window.partitionBy("iscedf_narrow"))
    ordered = with_labels.withColumn("volume", volume).withColumn(
        "field_order", F.dense_rank().over(Window.orderBy(F.desc("volume"), F.asc("iscedf_narrow")))
    )
    return ordered.select(
        "iscedf_narrow", F.coalesce("label_es", "iscedf_narrow").alias("label"),
        F.col("year").cast("int").alias("year"), "per_1000", F.col("field_order").cast("int").alias("field_order"),
    )


def extremes_and_sample(rates: DataFrame, k: int = 6, m: int = 6, focus: str | None = None,
                        value: str = "per_1000") -> DataFrame:
    """Rows to label on a cross-section, by ascending ``value`` (ties by iso3).

    The lowest and highest ``k``; when there are more than ``2k`` rows, every
    ``max(1, middle // m)``-th middle row starting with the first; and the focus row.
    ``k = 0`` selects no extremes. The windows run on one row per country.
    """
    known = rates.where(F.col(value).isNotNull())
    w = Window.orderBy(F.asc(value), F.asc("iso3"))
    ranked = known.withColumn("rn", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))
    middle = F.col("n") - F.lit(2 * k)
    step = F.greatest(F.lit(1), F.floor(middle / F.lit(m)).cast("long")) if m > 0 else F.lit(1)
    extreme = (F.col("rn") <= F.lit(k)) | (F.col("rn") > F.col("n") - F.lit(k))
    in_middle = (F.col("rn") > F.lit(k)) & (F.col("rn") <= F.col("n") - F.lit(k)) & (middle > 0)
    sampled = in_middle & (F.pmod(F.col("rn") - F.lit(k + 1), step) == 0) if m > 0 else F.lit(False)
    chosen = extreme | sampled
    if focus is not None:
        chosen = chosen | (F.col("iso3") == F.lit(focus))
    return ranked.where(chosen).select("iso3", value)
