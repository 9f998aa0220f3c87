"""Queries over the lookups: field codes and the discipline crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.operators import crosswalk, orientation, register
from edupanel.plans import inputs
from edupanel.plans.register import REGISTER_LEVEL_CTES_SQL

LABEL_LANGUAGES = ("es", "en")


def field_labels(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Field codes with their label in ``lang`` ('es' or 'en') and their kind."""
    if lang not in LABEL_LANGUAGES:
        raise ValueError(f"unknown label language {lang!r}; use one of {LABEL_LANGUAGES}")
    return inputs.field_codes(spark, tables_dir).select("iscedf_narrow", F.col(f"label_{lang}").alias("label"), "tipo")


def field_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field code with its broad parent and ratio-side flags."""
    return orientation.classify_fields(inputs.field_codes(spark, tables_dir))


def discipline_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crosswalk discipline with its target's broad parent and ratio-side flags."""
    return orientation.classify_disciplines(inputs.discipline_map(spark, tables_dir))


def mapping_review(spark: SparkSession, tables_dir: str, mode: str = "baja") -> DataFrame:
    """Crosswalk mappings to review, with their notes."""
    return crosswalk.review_queue(inputs.discipline_map(spark, tables_dir), mode)


def mapping_confidence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk mappings per confidence value."""
    return crosswalk.confidence_counts(inputs.discipline_map(spark, tables_dir))


def crosswalk_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of the crosswalk rules, one row per (discipline, rule) violated."""
    return crosswalk.validate(inputs.discipline_map(spark, tables_dir), inputs.branches(spark, tables_dir))


def mapping_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many register graduates hang on each mapping, so that doubtful ones that matter are reviewed first.
    Fails on an invalid crosswalk or an unmapped discipline."""
    rows, mapping = inputs.register_rows(spark, tables_dir), inputs.discipline_map(spark, tables_dir)
    crosswalk.check(mapping, inputs.branches(spark, tables_dir), register.mapped_disciplines(rows))
    return crosswalk.exposure(register.by_level(rows), mapping)


# Reference SQL (DuckDB) for the lookup queries.

FIELD_LABELS_SQL = "SELECT iscedf_narrow, label_es AS label, tipo FROM field_codes"

FIELD_ORIENTATION_SQL = """
SELECT iscedf_narrow, substr(iscedf_narrow, 1, 3) AS broad,
  coalesce(substr(iscedf_narrow, 1, 3) IN ('F02', 'F03'), false) AS numerator,
  coalesce(substr(iscedf_narrow, 1, 3) IN ('F05', 'F06', 'F07'), false) AS denominator
FROM field_codes"""

DISCIPLINE_ORIENTATION_SQL = """
SELECT spu_disciplina, iscedf_narrow, substr(iscedf_narrow, 1, 3) AS broad,
  coalesce(substr(iscedf_narrow, 1, 3) IN ('F02', 'F03'), false) AS numerator,
  coalesce(substr(iscedf_narrow, 1, 3) IN ('F05', 'F06', 'F07'), false) AS denominator
FROM discipline_map"""

MAPPING_REVIEW_SQL = "SELECT * FROM discipline_map WHERE confianza = 'baja'"

MAPPING_CONFIDENCE_COUNTS_SQL = "SELECT confianza, count(*) AS mappings FROM discipline_map GROUP BY confianza"

CROSSWALK_VALIDATION_SQL = r"""
WITH b AS (SELECT DISTINCT discip_ocde AS branch FROM register_rows WHERE discip_ocde IS NOT NULL),
m AS (SELECT *, count(*) OVER (PARTITION BY spu_disciplina) AS key_rows FROM discipline_map)
SELECT spu_disciplina, 'duplicate_key' AS rule FROM m WHERE spu_disciplina IS NULL OR key_rows > 1
UNION ALL SELECT spu_disciplina, 'target_not_narrow' FROM m
  WHERE NOT coalesce(regexp_matches(iscedf_narrow, '^F[0-9]{3}$'), false)
UNION ALL SELECT spu_disciplina, 'unknown_branch' FROM m WHERE spu_rama IS NULL OR spu_rama NOT IN (SELECT branch FROM b)
UNION ALL SELECT spu_disciplina, 'unknown_confidence' FROM m
  WHERE NOT coalesce(confianza IN ('alta', 'media', 'baja'), false)
UNION ALL SELECT spu_disciplina, 'baja_without_note' FROM m WHERE confianza = 'baja' AND NOT coalesce(regexp_matches(nota, '\S'), false)"""


MAPPING_EXPOSURE_SQL = "WITH " + REGISTER_LEVEL_CTES_SQL + """,
t AS (SELECT m.spu_disciplina, m.iscedf_narrow, m.confianza, CAST(coalesce(sum(r.graduates), 0) AS BIGINT) AS graduates
      FROM discipline_map m LEFT JOIN reg_level r ON r.spu_disciplina = m.spu_disciplina GROUP BY ALL)
SELECT *, graduates * 100.0 / nullif(sum(graduates) OVER (), 0) AS share,
  graduates * 100.0 / nullif(sum(graduates) OVER (PARTITION BY iscedf_narrow), 0) AS field_share
FROM t"""
