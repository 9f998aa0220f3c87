"""Queries that build, enrich, audit and summarise the harmonised panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions.expr import is_narrow
from edupanel.operators import enrich, panel as panel_ops, quality
from edupanel.plans import inputs
from edupanel.plans.feed import FEED_SCOPE_SQL
from edupanel.plans.indicators import INDICATOR_CTES_SQL
from edupanel.plans.reuse import written_once
from edupanel.plans.register import REGISTER_LEVEL_CTES_SQL
from edupanel.sources import feed


def build_panel(spark: SparkSession, tables_dir: str, include_especialidad: bool = True) -> DataFrame:
    """The panel by country, year, level and narrow field, from the feed and the register, with or without
    the register's specialisations among the master's degrees."""
    return inputs.panel(spark, tables_dir, include_especialidad)


def strict_masters_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the panel without specialisations and return what that takes from each field of master's degrees."""
    return panel_ops.removed_graduates(inputs.panel(spark, tables_dir), inputs.panel(spark, tables_dir, include_especialidad=False))


def panel_changes_since(spark: SparkSession, tables_dir: str, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """What changed in the feed's part of the panel since a date, in cells added, removed and revised.

    Writes the panel as it stood: built from the lines that had landed before ``since``, so a snapshot that
    landed later is unknown to it, however old its stamp.
    """
    def before() -> DataFrame:
        seen = inputs.feed_lines(spark, tables_dir).where(F.col("landed_at") < F.lit(since).cast("timestamp_ntz"))
        return panel_ops.clamp_cells(panel_ops.feed_cells(feed.current_snapshot_lines(seen), inputs.geo_codes(spark, tables_dir)))

    old = written_once(spark, "feed_panel_before", tables_dir, ["feed_rows", "geo_codes"], before, params=(since,), partition_by=("year",))
    return panel_ops.changes(old, panel_ops.clamp_cells(inputs.feed_cells(spark, tables_dir)))


def build_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population, GDP per capita (current and PPP) and HDI for every panel country and year."""
    return inputs.panel_indicators(spark, tables_dir)


def build_enriched_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with the indicators and graduates per 1,000 inhabitants."""
    return inputs.enriched(spark, tables_dir)


def indicator_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing indicator cells per country, for countries with a gap."""
    return written_once(spark, "indicator_gaps", tables_dir, inputs.INDICATOR_INPUTS,
                        lambda: enrich.missing_by_entity(inputs.panel_indicators(spark, tables_dir)))


def panel_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, countries, fields, year range, levels and narrow rows of the panel."""
    p = inputs.panel(spark, tables_dir)
    return p.agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("iso3").cast("bigint").alias("countries"),
        F.count_distinct("iscedf_narrow").cast("bigint").alias("fields"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.array_join(F.sort_array(F.collect_set("isced_level")), ",").alias("levels"),
        F.count_if(is_narrow("iscedf_narrow")).cast("bigint").alias("narrow_rows"),
    )


def panel_head(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` panel rows in key order."""
    return inputs.panel(spark, tables_dir).orderBy("iso3", "year", "isced_level", "iscedf_narrow", "source").limit(n)


def panel_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit findings: negative counts, NULLs and duplicate keys across sources."""
    return quality.panel_invariants(inputs.panel(spark, tables_dir))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel fields without a label and panel country-years without indicators."""
    p = inputs.panel(spark, tables_dir)
    return quality.orphan_keys(p, inputs.field_codes(spark, tables_dir), inputs.panel_indicators(spark, tables_dir))


def entity_completeness(spark: SparkSession, tables_dir: str, country: str = inputs.FOCUS_ISO3) -> DataFrame:
    """Levels a country lacks or has beyond ED6, ED7 and ED8."""
    return quality.entity_completeness(spark, inputs.panel(spark, tables_dir), country)


# Reference SQL (DuckDB) for the panel queries, over views named after the landed tables.


# The harmonised panel: current feed cells (newest snapshot wins, negatives clamped) plus
# the register by field under its country code.
PANEL_CTES_SQL = FEED_SCOPE_SQL + "," + REGISTER_LEVEL_CTES_SQL + r""",
feed_cells AS (
  SELECT iso3, year, isced11 AS isced_level, iscedf13 AS iscedf_narrow,
    arg_max(graduates, (snapshot_at, graduates)) AS reported
  FROM feed_scope
  WHERE graduates IS NOT NULL AND regexp_matches(iscedf13, '^F[0-9]{3}$')
  GROUP BY ALL),
panel AS (
  SELECT iso3, year, isced_level, iscedf_narrow, CASE WHEN reported < 0 THEN 0.0 ELSE reported END AS graduates,
    'feed' AS source
  FROM feed_cells
  UNION ALL
  SELECT 'MIW', CAST(year AS INTEGER), isced_level, iscedf_narrow, CAST(graduates AS DOUBLE), 'register' FROM reg_fields)
"""

BUILD_PANEL_SQL = "WITH " + PANEL_CTES_SQL + "SELECT * FROM panel"

CLAMPED_NEGATIVES_SQL = "WITH " + PANEL_CTES_SQL + """
SELECT iso3, year, isced_level, iscedf_narrow, reported FROM feed_cells WHERE reported < 0"""


# Indicators on the grid of the panel's countries and its year range.
INDICATORS_CTES_SQL = PANEL_CTES_SQL + "," + INDICATOR_CTES_SQL + """,
grid AS (
  SELECT c.iso3, unnest(range(b.lo, b.hi + 1)) AS year
  FROM (SELECT DISTINCT iso3 FROM panel) c, (SELECT min(year) AS lo, max(year) AS hi FROM panel) b),
ind_wide AS (
  SELECT iso3, year,
    max(value) FILTER (WHERE indicator = 'POP.TOTL.X') AS population,
    max(value) FILTER (WHERE indicator = 'GDPPC.CUR.X') AS gdp_pc_usd,
    max(value) FILTER (WHERE indicator = 'GDPPC.PPP.X') AS gdp_pc_ppp
  FROM ind_values GROUP BY iso3, year),
indicators AS (
  SELECT g.iso3, CAST(g.year AS INTEGER) AS year, w.population, w.gdp_pc_usd, w.gdp_pc_ppp, h.hdi
  FROM grid g LEFT JOIN ind_wide w ON g.iso3 = w.iso3 AND g.year = w.year
  LEFT JOIN hdi h ON g.iso3 = h.iso3 AND g.year = h.year),
enriched AS (
  SELECT p.*, i.population, i.gdp_pc_usd, i.gdp_pc_ppp, i.hdi,
    p.graduates / nullif(i.population, 0) * 1000 AS grad_per_1000
  FROM panel p LEFT JOIN indicators i ON p.iso3 = i.iso3 AND p.year = i.year)
"""

BUILD_INDICATORS_SQL = "WITH " + INDICATORS_CTES_SQL + "SELECT * FROM indicators"

BUILD_ENRICHED_PANEL_SQL = "WITH " + INDICATORS_CTES_SQL + "SELECT * FROM enriched"

INDICATOR_GAPS_SQL = "WITH " + INDICATORS_CTES_SQL + """,
g AS (SELECT iso3,
        count(*) FILTER (WHERE population IS NULL) AS population,
        count(*) FILTER (WHERE gdp_pc_usd IS NULL) AS gdp_pc_usd,
        count(*) FILTER (WHERE gdp_pc_ppp IS NULL) AS gdp_pc_ppp,
        count(*) FILTER (WHERE hdi IS NULL) AS hdi
      FROM indicators GROUP BY iso3)
SELECT * FROM g WHERE population + gdp_pc_usd + gdp_pc_ppp + hdi > 0"""

PANEL_OVERVIEW_SQL = "WITH " + PANEL_CTES_SQL + r"""
SELECT count(*) AS rows, count(DISTINCT iso3) AS countries, count(DISTINCT iscedf_narrow) AS fields,
  min(year) AS first_year, max(year) AS last_year,
  string_agg(DISTINCT isced_level, ',' ORDER BY isced_level) AS levels,
  count(*) FILTER (WHERE regexp_matches(iscedf_narrow, '^F[0-9]{3}$')) AS narrow_rows
FROM panel"""

PANEL_HEAD_SQL = "WITH " + PANEL_CTES_SQL + """
SELECT * FROM panel ORDER BY iso3, year, isced_level, iscedf_narrow, source LIMIT 10"""

PANEL_INVARIANTS_SQL = "WITH " + PANEL_CTES_SQL + """,
c AS (SELECT count(*) FILTER (WHERE graduates < 0) AS neg,
        count(*) FILTER (WHERE iso3 IS NULL) AS n_iso3, count(*) FILTER (WHERE year IS NULL) AS n_year,
        count(*) FILTER (WHERE isced_level IS NULL) AS n_level, count(*) FILTER (WHERE iscedf_narrow IS NULL) AS n_field,
        count(*) FILTER (WHERE graduates IS NULL) AS n_grad, count(*) FILTER (WHERE source IS NULL) AS n_source
      FROM panel),
f AS (
  SELECT 'negative' AS "check", 'graduates' AS detail, neg AS rows FROM c
  UNION ALL SELECT 'null', 'iso3', n_iso3 FROM c UNION ALL SELECT 'null', 'year', n_year FROM c
  UNION ALL SELECT 'null', 'isced_level', n_level FROM c UNION ALL SELECT 'null', 'iscedf_narrow', n_field FROM c
  UNION ALL SELECT 'null', 'graduates', n_grad FROM c UNION ALL SELECT 'null', 'source', n_source FROM c
  UNION ALL
  SELECT 'duplicate_key', concat_ws('|', iso3, CAST(year AS VARCHAR), isced_level, iscedf_narrow), count(*)
  FROM panel GROUP BY iso3, year, isced_level, iscedf_narrow HAVING count(*) > 1)
SELECT * FROM f WHERE rows > 0"""

ORPHAN_KEYS_SQL = "WITH " + INDICATORS_CTES_SQL + """
SELECT DISTINCT 'field' AS kind, iscedf_narrow, CAST(NULL AS VARCHAR) AS iso3, CAST(NULL AS INTEGER) AS year FROM panel
WHERE iscedf_narrow NOT IN (SELECT iscedf_narrow FROM field_codes)
UNION ALL
SELECT DISTINCT 'country_year', CAST(NULL AS VARCHAR), p.iso3, p.year FROM panel p
WHERE NOT EXISTS (SELECT 1 FROM indicators i WHERE i.iso3 = p.iso3 AND i.year = p.year)"""

ENTITY_COMPLETENESS_SQL = "WITH " + PANEL_CTES_SQL + """,
present AS (SELECT DISTINCT isced_level FROM panel WHERE iso3 = 'MIW'),
wanted AS (SELECT unnest(['ED6', 'ED7', 'ED8']) AS isced_level)
SELECT isced_level, 'missing' AS status FROM wanted WHERE isced_level NOT IN (SELECT isced_level FROM present)
UNION ALL
SELECT isced_level, 'unexpected' FROM present WHERE isced_level NOT IN (SELECT isced_level FROM wanted)"""


STRICT_MASTERS_PANEL_SQL = "WITH " + PANEL_CTES_SQL + """,
strict AS (
  SELECT r.anio AS year, m.iscedf_narrow, CAST(sum(coalesce(r.valor, 0)) AS DOUBLE) AS graduates
  FROM register_rows r JOIN discipline_map m ON r.discip_especif = m.spu_disciplina
  WHERE r.tipo_alumno = 'EGRESADOS' AND r.nivel_academ = 'Posgrado' AND r.of_academ = 'Maestría' GROUP BY ALL)
SELECT p.iso3, p.year, p.iscedf_narrow, p.graduates, s.graduates AS strict_graduates,
  p.graduates - coalesce(s.graduates, 0) AS removed
FROM panel p LEFT JOIN strict s USING (year, iscedf_narrow)
WHERE p.source = 'register' AND p.isced_level = 'ED7'"""


def _feed_panel_ctes(name: str, seen: str) -> str:
    """The feed's part of the panel from the landed lines for which ``seen`` holds."""
    return rf"""
{name}_files AS (
  SELECT file_name, min(file_id) AS file_id,
    regexp_extract(file_name, '__([0-9a-fA-F]+)__([0-9]{{8}}T[0-9]{{4}})\.csv$', 1) AS fingerprint,
    regexp_extract(file_name, '__([0-9a-fA-F]+)__([0-9]{{8}}T[0-9]{{4}})\.csv$', 2) AS stamp
  FROM feed_rows WHERE {seen} GROUP BY file_name),
{name}_current AS (SELECT * FROM {name}_files QUALIFY stamp = max(stamp) OVER (PARTITION BY fingerprint)),
{name}_values AS (
  SELECT g.iso3, CAST(r.time_period AS INTEGER) AS year, r.isced11 AS isced_level, r.iscedf13 AS iscedf_narrow, f.stamp,
    CASE WHEN regexp_matches(trim(r.obs_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(r.obs_value) AS DOUBLE) END AS n
  FROM feed_rows r JOIN {name}_current f USING (file_name, file_id) JOIN geo_codes g ON r.geo = g.geo
  WHERE r.freq = 'A' AND r.unit = 'NR' AND r.sex = 'T' AND r.isced11 IN ('ED6', 'ED7', 'ED8')
    AND regexp_matches(r.iscedf13, '^F[0-9]{{3}}$') AND CAST(r.time_period AS INTEGER) >= 2014),
{name} AS (
  SELECT iso3, year, isced_level, iscedf_narrow, greatest(arg_max(n, (stamp, n)), 0.0) AS graduates
  FROM {name}_values WHERE n IS NOT NULL GROUP BY ALL)"""


PANEL_CHANGES_SINCE_SQL = "WITH " + _feed_panel_ctes("old", "landed_at < TIMESTAMP '2024-01-01'") + "," + _feed_panel_ctes("new", "true") + """
SELECT iso3, year, isced_level, iscedf_narrow,
  CASE WHEN old.graduates IS NULL THEN 'added' WHEN new.graduates IS NULL THEN 'removed' ELSE 'revised' END AS change,
  old.graduates AS before, new.graduates AS after
FROM old FULL JOIN new USING (iso3, year, isced_level, iscedf_narrow)
WHERE old.graduates IS DISTINCT FROM new.graduates"""
