"""Development indicators on a country-year grid, and per-capita enrichment of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.functions.expr import safe_div
from edupanel.sources.indicators import INDICATOR_COLUMNS

INDICATOR_NAMES = ["population", "gdp_pc_usd", "gdp_pc_ppp", "hdi"]


def entity_year_grid(entities: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Every distinct iso3 of ``entities`` for every year of an inclusive range.

    Without explicit bounds the range runs from the least to the greatest year of
    ``entities``. The frame is first reduced to one row per entity, the global bounds
    are scalar subqueries over those rows (each a one-row aggregate computed once), and
    the years are a sequence exploded per entity, so no join is involved and no task
    has to hold every entity.
    """
    per_entity = entities.groupBy("iso3").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    lo = F.lit(int(first_year)) if first_year is not None else per_entity.agg(F.min("lo")).scalar()
    hi = F.lit(int(last_year)) if last_year is not None else per_entity.agg(F.max("hi")).scalar()
    bounded = per_entity.select("iso3", lo.alias("lo"), hi.alias("hi"))
    return bounded.where(F.col("lo").isNotNull() & F.col("hi").isNotNull()).select(
        "iso3", F.explode(F.sequence(F.col("lo").cast("int"), F.col("hi").cast("int"))).alias("year")
    )


def long_indicators(values: DataFrame, hdi: DataFrame) -> DataFrame:
    """``iso3, year, name, value`` from service values and the HDI table."""
    mapping = F.create_map(*[x for code, name in INDICATOR_COLUMNS.items() for x in (F.lit(code), F.lit(name))])
    service = values.select(
        "iso3", "year", mapping[F.col("indicator")].alias("name"), F.col("value").cast("double").alias("value")
    ).where(F.col("name").isNotNull())
    return service.unionByName(hdi.select("iso3", "year", F.lit("hdi").alias("name"),
                                          F.col("hdi").cast("double").alias("value")))


def wide_indicators(long: DataFrame) -> DataFrame:
    """One row per (iso3, year) with the four indicators; a duplicated key fails the job.

    The duplicate test sits inside each value expression, so it cannot be pruned away
    while the value is used.
    """
    aggs = []
    for name in INDICATOR_NAMES:
        is_name = F.col("name") == F.lit(name)
        dup = F.count_if(is_name) > 1
        aggs.append(
            F.when(dup, F.raise_error(F.lit(f"duplicate indicator key for {name}")).cast("double"))
            .otherwise(F.max(F.when(is_name, F.col("value")))).alias(name)
        )
    return long.groupBy("iso3", "year").agg(*aggs)


def assemble(grid: DataFrame, wide: DataFrame) -> DataFrame:
    """Left-join the indicators onto the grid; gaps stay NULL, entities off the grid fall away."""
    return grid.join(wide, ["iso3", "year"], "left").select("iso3", "year", *INDICATOR_NAMES)


def per_capita(panel: DataFrame, indicators: DataFrame) -> DataFrame:
    """The panel with the indicators and graduates per 1,000 inhabitants (unrounded).

    Both sides are aggregates keyed by country and year; adaptive execution broadcasts
    the indicator side when its runtime size is under the broadcast threshold.
    """
    ind = indicators.select("iso3", "year", *INDICATOR_NAMES)
    return panel.join(ind, ["iso3", "year"], "left").withColumn(
        "grad_per_1000", safe_div("graduates", "population") * F.lit(1000.0)
    )


def missing_by_entity(indicators: DataFrame) -> DataFrame:
    """Null cells per indicator per country, only for countries with a gap."""
    counts = indicators.groupBy("iso3").agg(
        *[F.count_if(F.col(n).isNull()).cast("bigint").alias(n) for n in INDICATOR_NAMES]
    )
    return counts.where(sum(F.col(n) for n in INDICATOR_NAMES) > 0)


def entity_series(values: DataFrame, indicator: str, iso3: str, out: str,
                  year_min: int | None = None, year_max: int | None = None) -> DataFrame:
    """One country's yearly values of one indicator, NULL values kept."""
    cond = (F.col("indicator") == F.lit(indicator)) & (F.col("iso3") == F.lit(iso3))
    if year_min is not None:
        cond = cond & (F.col("year") >= F.lit(int(year_min)))
    if year_max is not None:
        cond = cond & (F.col("year") <= F.lit(int(year_max)))
    return values.where(cond).select("year", F.col("value").alias(out))
