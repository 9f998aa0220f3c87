"""Queries over the landed development-indicator pages and the HDI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupanel.operators.enrich import entity_series
from edupanel.plans import inputs
from edupanel.plans.reuse import written_once
from edupanel.sources import indicators as indicator_source


def indicator_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long values of each indicator from its current (newest, complete) page."""
    return inputs.indicator_values(spark, tables_dir)


def ingest_indicator_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed indicator pages and write the ``indicator, iso3, year, value`` rows; pages that
    cannot be used go to a quarantine table beside them."""
    written_once(spark, "quarantined_pages", tables_dir, ["indicator_pages"],
                 lambda: indicator_source.quarantined_pages(inputs.indicator_pages(spark, tables_dir)))
    return written_once(spark, "indicator_values", tables_dir, ["indicator_pages"],
                        lambda: inputs.indicator_values(spark, tables_dir))


def quarantined_indicator_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator pages set aside: multi-page responses and broken envelopes."""
    return indicator_source.quarantined_pages(inputs.indicator_pages(spark, tables_dir))


def hdi_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HDI per country and year, from the wide table."""
    return inputs.hdi_values(spark, tables_dir)


def population_series(spark: SparkSession, tables_dir: str, iso3: str = inputs.REGISTER_ISO3,
                      year_min: int | None = None, year_max: int | None = None) -> DataFrame:
    """Yearly population of one country (by default the register's)."""
    return entity_series(inputs.indicator_values(spark, tables_dir), "POP.TOTL.X", iso3, "population",
                         year_min, year_max)



# Reference SQL (DuckDB) for the indicator queries.

# Current page per indicator, parsed to long values (quarantined pages yield nothing).
INDICATOR_CTES_SQL = r"""
pages AS (
  SELECT *, strptime(regexp_extract(file_name, '__([0-9]{8})\.json$', 1), '%Y%m%d')::DATE AS file_date,
    CAST(json_extract(body, '$[0].pages') AS BIGINT) AS n_pages
  FROM indicator_pages),
chosen AS (SELECT indicator, arg_max(page_id, (file_date, landed_at, page_id)) AS page_id FROM pages GROUP BY indicator),
records AS (
  SELECT p.indicator, unnest(from_json(json_extract(p.body, '$[1]'),
    '[{"countryiso3code": "VARCHAR", "date": "VARCHAR", "value": "DOUBLE"}]')) AS r
  FROM pages p JOIN chosen c ON p.indicator = c.indicator AND p.page_id = c.page_id
  WHERE p.n_pages <= 1),
ind_values AS (
  SELECT indicator, r.countryiso3code AS iso3, CAST(r.date AS INTEGER) AS year, CAST(r.value AS DOUBLE) AS value
  FROM records WHERE length(r.countryiso3code) = 3),
hdi AS (
  SELECT iso3, CAST(substr(col, 5) AS INTEGER) AS year, CAST(trim(raw) AS DOUBLE) AS hdi
  FROM (UNPIVOT (SELECT iso3, COLUMNS('^hdi_[0-9]+$') FROM hdi_wide) ON COLUMNS('^hdi_[0-9]+$') INTO NAME col VALUE raw)
  WHERE regexp_matches(trim(raw), '^-?[0-9]+(\.[0-9]+)?$'))
"""

INDICATOR_VALUES_SQL = "WITH " + INDICATOR_CTES_SQL + "SELECT * FROM ind_values"

HDI_LONG_SQL = "WITH " + INDICATOR_CTES_SQL + "SELECT * FROM hdi"

INGEST_INDICATOR_PAGES_SQL = INDICATOR_VALUES_SQL

QUARANTINED_INDICATOR_PAGES_SQL = r"""
WITH p AS (SELECT page_id, indicator, file_name, landed_at, CAST(json_extract(body, '$[0].pages') AS BIGINT) AS pages,
             json_array_length(body) AS parts, json_type(json_extract(body, '$[0]')) AS meta_type,
             json_type(json_extract(body, '$[1]')) AS records_type
           FROM indicator_pages)
SELECT page_id, indicator, file_name, landed_at, pages,
  CASE WHEN coalesce(parts, 0) <> 2 OR meta_type IS DISTINCT FROM 'OBJECT' OR records_type IS DISTINCT FROM 'ARRAY'
         OR pages IS NULL THEN 'invalid_envelope' ELSE 'multi_page' END AS reason
FROM p
WHERE coalesce(parts, 0) <> 2 OR meta_type IS DISTINCT FROM 'OBJECT' OR records_type IS DISTINCT FROM 'ARRAY'
   OR pages IS NULL OR pages > 1"""
