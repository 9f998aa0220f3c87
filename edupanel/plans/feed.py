"""Queries over the landed graduates feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupanel.operators import feed_checks, panel as panel_ops
from edupanel.plans import inputs
from edupanel.plans.reuse import written_once
from edupanel.sources import feed


def feed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current observations: the newest snapshot of each query, repeats removed, parsed."""
    return inputs.observations(spark, tables_dir).select(*feed.OBSERVATION_COLUMNS)


def latest_feed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed query: the snapshot in force, its landings and lines, and older snapshots."""
    return feed.snapshot_summary(inputs.feed_lines(spark, tables_dir), inputs.current_feed_lines(spark, tables_dir))


def slice_feed(spark: SparkSession, tables_dir: str, start_year: int | None = 2014, end_year: int | None = None,
               **dims) -> DataFrame:
    """Current observations sliced by dimensions and years; defaults give the canonical slice."""
    chosen = dict(feed.CANONICAL_SLICE)
    chosen.update(dims)
    return feed.slice_observations(inputs.observations(spark, tables_dir), start_year, end_year, **chosen)


def field_code_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field code of the current feed tagged broad, narrow or other, with its lines."""
    return panel_ops.field_code_levels(inputs.observations(spark, tables_dir))


def unmapped_geos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-letter feed geographies the panel drops for lack of an ISO3 code."""
    return panel_ops.unmapped_geos(inputs.observations(spark, tables_dir), inputs.geo_codes(spark, tables_dir))


def clamped_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel cells whose reported count was negative and became 0."""
    return panel_ops.negative_cells(inputs.feed_cells(spark, tables_dir))


def build_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: feed cells and years by code level, and its coverage status; written as CSV."""
    return written_once(spark, "coverage", tables_dir, ["feed_rows", "geo_codes"], lambda: panel_ops.coverage(
        inputs.current_feed_lines(spark, tables_dir), inputs.geo_codes(spark, tables_dir)).coalesce(1), csv=True)


def gender_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Women's share of graduates per country, year, level and narrow field."""
    return feed_checks.gender_gap(inputs.current_snapshot(spark, tables_dir), inputs.geo_codes(spark, tables_dir))


def field_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broad fields' reported graduates against the sum of their narrow fields."""
    return feed_checks.field_reconciliation(inputs.current_snapshot(spark, tables_dir), inputs.geo_codes(spark, tables_dir))


def feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that each snapshot of a feed query added, dropped and revised against the one before."""
    return feed_checks.revisions(inputs.feed_lines(spark, tables_dir))


def coverage_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries per coverage status, with their sorted codes."""
    return panel_ops.coverage_status_summary(build_coverage(spark, tables_dir))


# Reference SQL (DuckDB) for the feed queries, over views named after the landed tables.

# Distinct current lines: newest snapshot per fingerprint, one row per cell, latest landing.
CURRENT_LINES_SQL = r"""
feed_parts AS (
  SELECT *,
    regexp_extract(file_name, '__([0-9a-fA-F]+)__([0-9]{8}T[0-9]{4})\.csv$', 1) AS fingerprint,
    regexp_extract(file_name, '__([0-9a-fA-F]+)__([0-9]{8}T[0-9]{4})\.csv$', 2) AS stamp
  FROM feed_rows),
feed_newest AS (SELECT fingerprint, max(stamp) AS stamp FROM feed_parts GROUP BY fingerprint),
feed_snap AS (SELECT p.*, strptime(p.stamp, '%Y%m%dT%H%M') AS snapshot_at
              FROM feed_parts p JOIN feed_newest n ON p.fingerprint = n.fingerprint AND p.stamp = n.stamp),
feed_current AS (
  SELECT fingerprint, stamp, snapshot_at, isced11, iscedf13, sex, geo, time_period,
    arg_max(freq, (landed_at, file_id)) AS freq, arg_max(unit, (landed_at, file_id)) AS unit,
    arg_max(obs_value, (landed_at, file_id)) AS obs_value, arg_max(obs_flag, (landed_at, file_id)) AS obs_flag
  FROM feed_snap GROUP BY ALL),
feed_obs AS (
  SELECT geo, CAST(time_period AS INTEGER) AS year, isced11 AS isced_level, iscedf13, sex,
    CASE WHEN regexp_matches(trim(obs_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(obs_value) AS DOUBLE) END
      AS graduates,
    obs_flag AS flag, fingerprint, snapshot_at
  FROM feed_current)
"""

FEED_OBSERVATIONS_SQL = "WITH " + CURRENT_LINES_SQL + "SELECT * FROM feed_obs"

SLICE_FEED_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT * FROM feed_obs WHERE isced_level IN ('ED6', 'ED7', 'ED8') AND sex = 'T' AND year >= 2014"""

FIELD_CODE_LEVELS_SQL = "WITH " + CURRENT_LINES_SQL + r"""
SELECT iscedf13,
  CASE WHEN regexp_matches(iscedf13, '^F[0-9]{3}$') THEN 'narrow'
       WHEN regexp_matches(iscedf13, '^F[0-9]{2}$') THEN 'broad' ELSE 'otro' END AS code_level,
  count(*) AS lines
FROM feed_obs GROUP BY iscedf13"""

UNMAPPED_GEOS_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT geo, count(*) AS lines, count(graduates) AS valued_lines
FROM feed_obs
WHERE isced_level IN ('ED6', 'ED7', 'ED8') AND sex = 'T' AND year >= 2014 AND length(geo) = 2
  AND geo NOT IN (SELECT geo FROM geo_codes)
GROUP BY geo"""

LATEST_FEED_SNAPSHOT_SQL = "WITH " + CURRENT_LINES_SQL + """,
stamps AS (SELECT fingerprint, stamp, count(DISTINCT file_id) AS landings, min(landed_at) AS first_landed_at
           FROM feed_parts GROUP BY fingerprint, stamp),
per_query AS (SELECT fingerprint, max(stamp) AS stamp, count(*) - 1 AS older_snapshots FROM stamps GROUP BY fingerprint),
line_counts AS (SELECT fingerprint, count(*) AS lines FROM feed_current GROUP BY fingerprint)
SELECT q.fingerprint, strptime(q.stamp, '%Y%m%dT%H%M') AS snapshot_at, s.landings, l.lines,
       q.older_snapshots, s.first_landed_at
FROM per_query q JOIN stamps s USING (fingerprint, stamp) JOIN line_counts l USING (fingerprint)"""

# Current lines in the panel's scope, with iso3 and the parsed value.
FEED_SCOPE_SQL = CURRENT_LINES_SQL + r""",
feed_scope AS (
  SELECT c.*, g.iso3, CAST(c.time_period AS INTEGER) AS year,
    CASE WHEN regexp_matches(trim(c.obs_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(c.obs_value) AS DOUBLE) END
      AS graduates
  FROM feed_current c JOIN geo_codes g ON c.geo = g.geo
  WHERE c.freq = 'A' AND c.unit = 'NR' AND c.isced11 IN ('ED6', 'ED7', 'ED8') AND c.sex = 'T'
    AND CAST(c.time_period AS INTEGER) >= 2014)
"""

BUILD_COVERAGE_SQL = "WITH " + FEED_SCOPE_SQL + r""",
lv AS (SELECT iso3, year, graduates,
         CASE WHEN regexp_matches(iscedf13, '^F[0-9]{3}$') THEN 'narrow'
              WHEN regexp_matches(iscedf13, '^F[0-9]{2}$') THEN 'broad' ELSE 'otro' END AS lvl
       FROM feed_scope),
cov AS (
  SELECT iso3,
    count(graduates) FILTER (WHERE lvl = 'broad') AS celdas_broad,
    count(graduates) FILTER (WHERE lvl = 'narrow') AS celdas_narrow,
    count(graduates) FILTER (WHERE lvl = 'otro') AS celdas_otro,
    count(DISTINCT year) FILTER (WHERE lvl = 'broad' AND graduates IS NOT NULL) AS anios_broad,
    count(DISTINCT year) FILTER (WHERE lvl = 'narrow' AND graduates IS NOT NULL) AS anios_narrow,
    count(DISTINCT year) FILTER (WHERE lvl = 'otro' AND graduates IS NOT NULL) AS anios_otro
  FROM lv GROUP BY iso3)
SELECT *, CASE WHEN celdas_narrow > 0 THEN 'narrow' WHEN celdas_broad > 0 THEN 'solo_broad' ELSE 'sin_datos' END
  AS cobertura
FROM cov"""

GENDER_GAP_SQL = "WITH " + CURRENT_LINES_SQL + r""",
s AS (SELECT g.iso3, o.year, o.isced_level, o.iscedf13 AS iscedf_narrow, o.sex,
        greatest(arg_max(o.graduates, o.snapshot_at), 0) AS n
      FROM feed_obs o JOIN geo_codes g USING (geo)
      WHERE o.sex IN ('F', 'M') AND o.isced_level IN ('ED6', 'ED7', 'ED8') AND o.year >= 2014
        AND o.graduates IS NOT NULL AND regexp_matches(o.iscedf13, '^F[0-9]{3}$') GROUP BY ALL),
w AS (PIVOT s ON sex IN ('F', 'M') USING max(n) GROUP BY iso3, year, isced_level, iscedf_narrow)
SELECT iso3, year, isced_level, iscedf_narrow, F AS women, M AS men, F / nullif(F + M, 0) * 100 AS women_share FROM w"""

FIELD_RECONCILIATION_SQL = "WITH " + FEED_SCOPE_SQL + r""",
v AS (SELECT iso3, year, isced11 AS isced_level, iscedf13 AS code, arg_max(graduates, snapshot_at) AS n
      FROM feed_scope WHERE graduates IS NOT NULL GROUP BY ALL),
b AS (SELECT iso3, year, isced_level, code AS broad, n FROM v WHERE regexp_matches(code, '^F[0-9]{2}$')),
d AS (SELECT iso3, year, isced_level, substr(code, 1, 3) AS broad, sum(n) AS n, count(*) AS fields
      FROM v WHERE regexp_matches(code, '^F[0-9]{3}$') GROUP BY ALL)
SELECT iso3, year, isced_level, broad, b.n AS broad_total, d.n AS narrow_sum, coalesce(d.fields, 0) AS narrow_fields,
  b.n - d.n AS gap
FROM b FULL JOIN d USING (iso3, year, isced_level, broad)"""

# Each snapshot full-joined with the one before it, cell by cell.
FEED_REVISIONS_SQL = "WITH " + CURRENT_LINES_SQL + r""",
one_file AS (SELECT file_name, min(file_id) AS file_id FROM feed_rows GROUP BY file_name),
all_lines AS (
  SELECT DISTINCT fingerprint, strptime(stamp, '%Y%m%dT%H%M') AS taken, geo, time_period, isced11, iscedf13, sex,
    CASE WHEN regexp_matches(trim(obs_value), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(obs_value) AS DOUBLE) END AS n
  FROM feed_parts JOIN one_file USING (file_name, file_id)),
snaps AS (SELECT fingerprint, taken, lag(taken) OVER (PARTITION BY fingerprint ORDER BY taken) AS previous,
            lead(taken) OVER (PARTITION BY fingerprint ORDER BY taken) AS following
          FROM (SELECT DISTINCT fingerprint, taken FROM all_lines)),
new AS (SELECT e.*, s.previous FROM all_lines e JOIN snaps s USING (fingerprint, taken)),
old AS (SELECT e.* EXCLUDE (taken), s.following AS taken FROM all_lines e JOIN snaps s USING (fingerprint, taken) WHERE s.following IS NOT NULL),
pairs AS (SELECT fingerprint, taken, new.n AS n, old.n AS o, new.geo IS NOT NULL AS is_new, old.geo IS NOT NULL AS is_old
          FROM (SELECT *, concat_ws('|', geo, time_period, isced11, iscedf13, sex) AS cell FROM new) new
          FULL JOIN (SELECT *, concat_ws('|', geo, time_period, isced11, iscedf13, sex) AS cell FROM old) old
          USING (fingerprint, taken, cell))
SELECT fingerprint, taken AS snapshot_at, any_value(s.previous) AS previous_at, count(*) FILTER (WHERE is_new) AS cells,
  count(*) FILTER (WHERE is_new AND NOT is_old) AS added, count(*) FILTER (WHERE is_old AND NOT is_new) AS dropped,
  count(*) FILTER (WHERE is_new AND is_old AND n IS DISTINCT FROM o) AS revised,
  max(abs(n - o)) FILTER (WHERE is_new AND is_old) AS largest_change
FROM pairs JOIN snaps s USING (fingerprint, taken) GROUP BY fingerprint, taken"""

COVERAGE_STATUS_SUMMARY_SQL = "WITH c AS (" + BUILD_COVERAGE_SQL + """)
SELECT cobertura, count(*) AS countries, string_agg(iso3, ',' ORDER BY iso3) AS iso3_list
FROM c GROUP BY cobertura"""


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed feed lines as a stream into a fresh current-observations table
    under the shared checkpoint folder, and return that table."""
    from edupanel.sources.tables import table_path
    from edupanel.streaming import feed_stream

    # A glob of exactly this name, so that the file source accepts a single file as well as a folder.
    path = table_path(tables_dir, "feed_rows")
    return feed_stream.ingest(spark, f"{path[:-1]}[{path[-1]}]")

# The stream's final table equals the batch view of the current observations.
INGEST_FEED_STREAM_SQL = FEED_OBSERVATIONS_SQL
