"""Comparative queries across countries over the panel and its indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupanel.operators import composition, cross_section, orientation, profile
from edupanel.plans import inputs

CATEGORICAL_COLUMNS = ["iso3", "year", "isced_level", "iscedf_narrow", "source"]
# Numeric columns of the enriched panel, profiled apart from the year.
NUMERIC_COLUMNS = ["graduates", "population", "gdp_pc_usd", "gdp_pc_ppp", "hdi", "grad_per_1000"]
DICTIONARY_SHEET = "panel_enriquecido"


def orientation_ratio_ranking(spark: SparkSession, tables_dir: str, year: int | None = None,
                              focus: str = inputs.FOCUS_ISO3) -> DataFrame:
    """Countries ranked by arts and social graduates per science and engineering graduate."""
    return orientation_ratio_ranking_over(inputs.panel(spark, tables_dir), year, focus)


def orientation_ratio_ranking_over(panel: DataFrame, year: int | None = None, focus: str = inputs.FOCUS_ISO3) -> DataFrame:
    return orientation.ratio_ranking(orientation.in_year(panel, year, focus))


def latest_common_year(spark: SparkSession, tables_dir: str, countries: list[str] | None = None) -> DataFrame:
    """The least, over the chosen countries, of each one's last panel year."""
    return composition.latest_common_year(inputs.panel(spark, tables_dir), countries)


def broad_composition(spark: SparkSession, tables_dir: str, countries: list[str] | None = None) -> DataFrame:
    """First-degree graduates by broad field as percentages, in the latest common year."""
    return composition.broad_composition(inputs.panel(spark, tables_dir), countries)


def top_broad_fields_with_other(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """Broad composition keeping the ``k`` fields of highest mean share, the rest as 'other'."""
    return composition.top_k_with_other(broad_composition(spark, tables_dir), k)


def field_share_series(spark: SparkSession, tables_dir: str, field: str = "F061") -> DataFrame:
    """One field's share of all first-degree graduates per country and year."""
    return composition.field_share_series(inputs.panel(spark, tables_dir), field)


def field_strengths(spark: SparkSession, tables_dir: str, year: int | None = None, focus: str = inputs.FOCUS_ISO3) -> DataFrame:
    """Fields in which each country graduates more first-degree students than countries do on the whole."""
    return composition.field_strengths(
        orientation.in_year(inputs.panel(spark, tables_dir), year, focus), inputs.field_codes(spark, tables_dir))


def peer_countries(spark: SparkSession, tables_dir: str, year: int | None = None, k: int = 5,
                   focus: str = inputs.FOCUS_ISO3) -> DataFrame:
    """For each country the ``k`` countries whose first-degree graduates are spread over fields most alike."""
    return composition.peers(
        orientation.in_year(inputs.panel(spark, tables_dir), year, focus), inputs.field_codes(spark, tables_dir), k)


def _year_totals(spark: SparkSession, tables_dir: str, year: int | None, focus: str) -> DataFrame:
    p = inputs.panel(spark, tables_dir)
    return cross_section.country_totals(orientation.in_year(p, year, focus), inputs.panel_indicators(spark, tables_dir))


def development_cross_section(spark: SparkSession, tables_dir: str, year: int | None = None,
                              focus: str = inputs.FOCUS_ISO3) -> DataFrame:
    """Per country in one year: graduates per 1,000 beside GDP per capita (PPP) and HDI."""
    return cross_section.development_pairs(_year_totals(spark, tables_dir, year, focus))


def extremes_and_sample(spark: SparkSession, tables_dir: str, k: int = 6, m: int = 6,
                        focus: str = inputs.FOCUS_ISO3, year: int | None = None) -> DataFrame:
    """Countries to label on the cross-section: extremes, an even middle sample and the focus."""
    totals = _year_totals(spark, tables_dir, year, focus).select("iso3", "per_1000")
    return cross_section.extremes_and_sample(totals, k, m, focus)


def field_cross_sections(spark: SparkSession, tables_dir: str, year: int | None = None, min_countries: int = 8,
                         focus: str = inputs.FOCUS_ISO3) -> DataFrame:
    """Per well-reported defined field: each country's rate beside GDP (PPP) and HDI."""
    p = inputs.panel(spark, tables_dir)
    return cross_section.field_cross_sections(
        orientation.in_year(p, year, focus), inputs.panel_indicators(spark, tables_dir),
        inputs.field_codes(spark, tables_dir), min_countries,
    )


def development_association(spark: SparkSession, tables_dir: str, year: int | None = None, min_countries: int = 8,
                            focus: str = inputs.FOCUS_ISO3) -> DataFrame:
    """Per field: how its share of graduates goes with GDP per capita and HDI across countries."""
    return cross_section.development_association(
        orientation.in_year(inputs.panel(spark, tables_dir), year, focus),
        field_cross_sections(spark, tables_dir, year, min_countries, focus))


def field_trend_per_capita(spark: SparkSession, tables_dir: str, country: str = inputs.FOCUS_ISO3) -> DataFrame:
    """One country's defined fields per year per 1,000 inhabitants, ordered by volume."""
    p = inputs.panel(spark, tables_dir)
    return cross_section.field_trend(p, inputs.panel_indicators(spark, tables_dir),
                                     inputs.field_codes(spark, tables_dir), country)


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, missing, min, exact median, mean and max of each numeric enriched-panel column."""
    return profile.profile_numeric(inputs.enriched(spark, tables_dir), NUMERIC_COLUMNS)


def approx_profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric profile with a sketch median and approximate distinct counts."""
    return profile.approx_profile_numeric(inputs.enriched(spark, tables_dir), NUMERIC_COLUMNS)


def profile_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count and the eight smallest values of each key column."""
    return profile.profile_categorical(inputs.enriched(spark, tables_dir), CATEGORICAL_COLUMNS)


def column_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiled enriched-panel columns with their dictionary definitions."""
    names = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
    cols = spark.createDataFrame([(c,) for c in names], "column_name string")
    return profile.annotate_dictionary(cols, inputs.column_notes(spark, tables_dir))


def report_tables(spark: SparkSession, tables_dir: str, panel: DataFrame, indicators: DataFrame,
                  enriched: DataFrame, year: int | None = None, focus: str = inputs.FOCUS_ISO3):
    """The comparative report's tables over an already built panel and indicator table."""
    from edupanel.sinks.publish import Table

    in_year = orientation.in_year(panel, year, focus)
    totals = cross_section.country_totals(in_year, indicators)
    fields = inputs.field_codes(spark, tables_dir)
    comp = composition.broad_composition(panel)
    return [
        Table("broad_composition", comp, "First-degree graduates by broad field, latest common year"),
        Table("top_broad_fields", composition.top_k_with_other(comp), "Seven leading broad fields and the rest"),
        Table("development_cross_section", cross_section.development_pairs(totals),
              "Graduates per 1,000 beside GDP (PPP) and HDI"),
        Table("extremes_and_sample", cross_section.extremes_and_sample(totals.select("iso3", "per_1000"), 6, 6, focus),
              "Countries to label on the cross-section"),
        Table("field_cross_sections", cross_section.field_cross_sections(in_year, indicators, fields),
              "Per defined field, graduates per 1,000 beside GDP (PPP) and HDI"),
        Table("field_trend", cross_section.field_trend(panel, indicators, fields, focus),
              "The focus country's fields per 1,000 inhabitants over time"),
        Table("field_share_f061", composition.field_share_series(panel), "Share of F061 among first-degree graduates"),
        Table("orientation_ratio_ranking", orientation.ratio_ranking(in_year), "Orientation ratio ranking"),
        Table("profile_numeric", profile.profile_numeric(enriched, NUMERIC_COLUMNS), "Numeric column profile"),
        Table("profile_categorical", profile.profile_categorical(enriched, CATEGORICAL_COLUMNS),
              "Key column profile"),
        Table("column_dictionary", column_dictionary(spark, tables_dir), "Column definitions"),
    ]


# Reference SQL (DuckDB) for the comparative queries.

from edupanel.plans.panel import INDICATORS_CTES_SQL, PANEL_CTES_SQL

# The focus country's last panel year.
_FOCUS_YEAR_SQL = "(SELECT max(year) FROM panel WHERE iso3 = 'MIW')"

ORIENTATION_RATIO_RANKING_SQL = "WITH " + PANEL_CTES_SQL + f""",
s AS (SELECT year, iso3,
        sum(graduates) FILTER (WHERE substr(iscedf_narrow, 1, 3) IN ('F02', 'F03')) AS numerator,
        sum(graduates) FILTER (WHERE substr(iscedf_narrow, 1, 3) IN ('F05', 'F06', 'F07')) AS denominator
      FROM panel WHERE year = {_FOCUS_YEAR_SQL} GROUP BY year, iso3),
r AS (SELECT *, round_even(numerator / denominator * 1000, 0) / 1000 AS ratio FROM s
      WHERE numerator IS NOT NULL AND denominator > 0)
SELECT CAST(year AS INTEGER) AS year, CAST(row_number() OVER (ORDER BY ratio DESC, iso3) AS INTEGER) AS position,
  iso3, numerator, denominator, ratio
FROM r"""

LATEST_COMMON_YEAR_SQL = "WITH " + PANEL_CTES_SQL + """
SELECT CAST(min(last_year) AS INTEGER) AS year FROM (SELECT iso3, max(year) AS last_year FROM panel GROUP BY iso3)"""

_COMPOSITION_CTES_SQL = PANEL_CTES_SQL + """,
lcy AS (SELECT min(last_year) AS year FROM (SELECT iso3, max(year) AS last_year FROM panel GROUP BY iso3)),
bs AS (SELECT iso3, substr(iscedf_narrow, 1, 3) AS broad, sum(graduates) AS graduates
       FROM panel WHERE isced_level = 'ED6' AND year = (SELECT year FROM lcy) GROUP BY ALL),
bgrid AS (SELECT c.iso3, b.broad FROM (SELECT DISTINCT iso3 FROM bs) c, (SELECT DISTINCT broad FROM bs) b),
bfill AS (SELECT g.iso3, g.broad, coalesce(bs.graduates, 0) AS graduates
          FROM bgrid g LEFT JOIN bs ON g.iso3 = bs.iso3 AND g.broad = bs.broad),
composition AS (SELECT iso3, broad, graduates / nullif(sum(graduates) OVER (PARTITION BY iso3), 0) * 100 AS share
                FROM bfill)
"""

BROAD_COMPOSITION_SQL = "WITH " + _COMPOSITION_CTES_SQL + "SELECT * FROM composition"

TOP_BROAD_FIELDS_WITH_OTHER_SQL = "WITH " + _COMPOSITION_CTES_SQL + """,
m AS (SELECT broad, avg(coalesce(share, 0)) AS mean_share FROM composition GROUP BY broad),
t AS (SELECT broad FROM m ORDER BY mean_share DESC, broad LIMIT 7)
SELECT iso3, CASE WHEN broad IN (SELECT broad FROM t) THEN broad ELSE 'other' END AS bucket, sum(share) AS share
FROM composition GROUP BY ALL"""

FIELD_SHARE_SERIES_SQL = "WITH " + PANEL_CTES_SQL + """
SELECT iso3, year,
  sum(graduates) FILTER (WHERE iscedf_narrow = 'F061') / nullif(sum(graduates), 0) * 100 AS share
FROM panel WHERE isced_level = 'ED6' GROUP BY iso3, year"""

_TOTALS_CTES_SQL = INDICATORS_CTES_SQL + f""",
totals AS (
  SELECT s.iso3, s.year, s.graduates / nullif(i.population, 0) * 1000 AS per_1000, i.gdp_pc_ppp, i.hdi
  FROM (SELECT iso3, year, sum(graduates) AS graduates FROM panel WHERE year = {_FOCUS_YEAR_SQL} GROUP BY ALL) s
  LEFT JOIN indicators i ON s.iso3 = i.iso3 AND s.year = i.year)
"""

DEVELOPMENT_CROSS_SECTION_SQL = "WITH " + _TOTALS_CTES_SQL + """
SELECT iso3, 'gdp_pc_ppp' AS indicator, per_1000, gdp_pc_ppp AS indicator_value FROM totals
WHERE per_1000 IS NOT NULL AND gdp_pc_ppp IS NOT NULL
UNION ALL
SELECT iso3, 'hdi', per_1000, hdi FROM totals WHERE per_1000 IS NOT NULL AND hdi IS NOT NULL"""

EXTREMES_AND_SAMPLE_SQL = "WITH " + _TOTALS_CTES_SQL + """,
r AS (SELECT iso3, per_1000, row_number() OVER (ORDER BY per_1000, iso3) AS rn, count(*) OVER () AS n
      FROM totals WHERE per_1000 IS NOT NULL)
SELECT iso3, per_1000 FROM r
WHERE rn <= 6 OR rn > n - 6
   OR (n > 12 AND rn > 6 AND rn <= n - 6 AND (rn - 7) % greatest(1, (n - 12) // 6) = 0)
   OR iso3 = 'MIW'"""

FIELD_CROSS_SECTIONS_SQL = "WITH " + INDICATORS_CTES_SQL + f""",
s AS (SELECT iscedf_narrow, iso3, year, sum(graduates) AS graduates FROM panel
      WHERE year = {_FOCUS_YEAR_SQL}
        AND iscedf_narrow IN (SELECT iscedf_narrow FROM field_codes WHERE tipo = 'disciplina')
      GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY iscedf_narrow) AS countries FROM s)
SELECT k.iscedf_narrow, k.iso3, k.graduates, k.graduates / nullif(i.population, 0) * 1000 AS per_1000,
  i.gdp_pc_ppp, i.hdi
FROM k LEFT JOIN indicators i ON k.iso3 = i.iso3 AND k.year = i.year
WHERE k.countries >= 8"""

DEVELOPMENT_ASSOCIATION_SQL = "WITH sections AS (" + FIELD_CROSS_SECTIONS_SQL + "), " + PANEL_CTES_SQL + f""",
t AS (SELECT iso3, sum(graduates) AS total FROM panel WHERE year = {_FOCUS_YEAR_SQL} GROUP BY iso3),
x AS (SELECT iscedf_narrow, 'gdp_pc_ppp' AS indicator, graduates / nullif(total, 0) * 100 AS share,
        CASE WHEN gdp_pc_ppp > 0 THEN ln(gdp_pc_ppp) END AS x FROM sections JOIN t USING (iso3)
      UNION ALL SELECT iscedf_narrow, 'hdi', graduates / nullif(total, 0) * 100, hdi FROM sections JOIN t USING (iso3)),
m AS (SELECT iscedf_narrow, indicator, avg(x) AS mx, avg(share) AS my FROM x
      WHERE x IS NOT NULL AND share IS NOT NULL GROUP BY ALL),
r AS (SELECT iscedf_narrow, indicator, count(x + share) AS countries, any_value(mx) AS mx, any_value(my) AS my,
        sum((x - mx) * (share - my)) AS sxy,
        CASE WHEN min(x) FILTER (WHERE share IS NOT NULL) < max(x) FILTER (WHERE share IS NOT NULL)
             THEN sum((x - mx) * (x - mx)) FILTER (WHERE share IS NOT NULL) END AS sxx,
        CASE WHEN min(share) FILTER (WHERE x IS NOT NULL) < max(share) FILTER (WHERE x IS NOT NULL)
             THEN sum((share - my) * (share - my)) FILTER (WHERE x IS NOT NULL) END AS syy
      FROM x LEFT JOIN m USING (iscedf_narrow, indicator) GROUP BY ALL)
SELECT iscedf_narrow, indicator, countries, sxy / sqrt(sxx * syy) AS correlation, sxy / sxx AS slope,
  my - sxy / sxx * mx AS intercept
FROM r"""

FIELD_TREND_PER_CAPITA_SQL = "WITH " + INDICATORS_CTES_SQL + """,
s AS (SELECT iscedf_narrow, iso3, year, sum(graduates) AS graduates FROM panel
      WHERE iso3 = 'MIW' AND iscedf_narrow IN (SELECT iscedf_narrow FROM field_codes WHERE tipo = 'disciplina')
      GROUP BY ALL),
r AS (SELECT s.iscedf_narrow, s.year, s.graduates / nullif(i.population, 0) * 1000 AS per_1000
      FROM s LEFT JOIN indicators i ON s.iso3 = i.iso3 AND s.year = i.year),
k AS (SELECT *, sum(per_1000) OVER (PARTITION BY iscedf_narrow) AS volume FROM r WHERE per_1000 IS NOT NULL)
SELECT k.iscedf_narrow, coalesce(f.label_es, k.iscedf_narrow) AS label, CAST(k.year AS INTEGER) AS year, k.per_1000,
  CAST(dense_rank() OVER (ORDER BY k.volume DESC, k.iscedf_narrow) AS INTEGER) AS field_order
FROM k LEFT JOIN field_codes f ON k.iscedf_narrow = f.iscedf_narrow"""

PROFILE_NUMERIC_SQL = "WITH " + INDICATORS_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS missing, "
    f"min({c}) AS min, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, max({c}) AS max FROM enriched"
    for c in NUMERIC_COLUMNS
)

PROFILE_CATEGORICAL_SQL = "WITH " + INDICATORS_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS distinct, "
    f"coalesce((SELECT string_agg(CAST(v AS VARCHAR), ',' ORDER BY v) FROM "
    f"(SELECT DISTINCT {c} AS v FROM enriched WHERE {c} IS NOT NULL ORDER BY v LIMIT 8)), '') AS sample, "
    f"count(DISTINCT {c}) > 8 AS more FROM enriched"
    for c in CATEGORICAL_COLUMNS
)

COLUMN_DICTIONARY_SQL = """
WITH cols AS (SELECT unnest(['graduates', 'population', 'gdp_pc_usd', 'gdp_pc_ppp', 'hdi', 'grad_per_1000',
                             'iso3', 'year', 'isced_level', 'iscedf_narrow', 'source']) AS column_name),
n AS (SELECT variable, definicion, fuente,
        row_number() OVER (PARTITION BY variable ORDER BY
          CASE hoja WHEN 'panel_enriquecido' THEN 1 WHEN 'panel' THEN 2 ELSE 3 END, definicion, fuente) AS rn
      FROM column_notes WHERE hoja IN ('panel_enriquecido', 'panel', 'indicadores'))
SELECT c.column_name, coalesce(n.definicion, '') AS definicion, coalesce(n.fuente, '') AS fuente
FROM cols c LEFT JOIN n ON c.column_name = n.variable AND n.rn = 1"""


# First-degree graduates per country and field in the register country's last year.
FIELD_COUNTS_CTE_SQL = """,
counts AS (
  SELECT iso3, iscedf_narrow, sum(graduates) AS n FROM panel
  WHERE isced_level = 'ED6' AND year = (SELECT max(year) FROM panel WHERE iso3 = 'MIW') GROUP BY ALL),
defined AS (SELECT iscedf_narrow FROM field_codes WHERE tipo = 'disciplina')"""

FIELD_STRENGTHS_SQL = "WITH " + PANEL_CTES_SQL + FIELD_COUNTS_CTE_SQL + """,
shares AS (
  SELECT iso3, iscedf_narrow, sum(n) OVER (PARTITION BY iso3) AS total,
    n * 100.0 / nullif(sum(n) OVER (PARTITION BY iso3), 0) AS share,
    sum(n) OVER (PARTITION BY iscedf_narrow) * 100.0 / nullif(sum(n) OVER (), 0) AS overall_share
  FROM counts)
SELECT iso3, iscedf_narrow, share, overall_share, share / nullif(overall_share, 0) AS strength
FROM shares WHERE total > 0 AND iscedf_narrow IN (SELECT iscedf_narrow FROM defined)"""

PEER_COUNTRIES_SQL = "WITH " + PANEL_CTES_SQL + FIELD_COUNTS_CTE_SQL + """,
mix AS (
  SELECT iso3, iscedf_narrow, n / sum(n) OVER (PARTITION BY iso3) * 100.0 AS pct
  FROM counts WHERE iscedf_narrow IN (SELECT iscedf_narrow FROM defined)
  QUALIFY sum(n) OVER (PARTITION BY iso3) > 0),
shared AS (SELECT a.iso3, b.iso3 AS peer, sum(least(a.pct, b.pct)) AS overlap FROM mix a JOIN mix b USING (iscedf_narrow) GROUP BY ALL),
countries AS (SELECT DISTINCT iso3 FROM mix),
pairs AS (
  SELECT a.iso3, b.iso3 AS peer, round_even(coalesce(s.overlap, 0), 3) AS overlap
  FROM countries a JOIN countries b ON a.iso3 <> b.iso3 LEFT JOIN shared s ON s.iso3 = a.iso3 AND s.peer = b.iso3)
SELECT iso3, CAST(row_number() OVER (PARTITION BY iso3 ORDER BY overlap DESC, peer) AS INTEGER) AS position, peer, overlap
FROM pairs QUALIFY position <= 5"""
