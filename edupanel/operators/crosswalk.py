"""The crosswalk from register disciplines to narrow fields: validation and application."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.functions.checks import fail_if_any
from edupanel.functions.expr import CONFIDENCE_ORDER, NARROW_CODE, confidence_rank, safe_div

RULES = ["duplicate_key", "target_not_narrow", "unknown_branch", "unknown_confidence", "baja_without_note"]


def validate(crosswalk: DataFrame, branches: DataFrame) -> DataFrame:
    """Findings of the crosswalk rules, one row per (spu_disciplina, rule) violated.

    Rules: a unique, non-null source key (every duplicate row is reported); a narrow
    target; a branch among ``branches`` (one column, ``branch``); a known confidence; a
    note on every 'baja' row. ``branches`` is reduced to its distinct values first.
    """
    known = branches.select(F.col("branch")).where(F.col("branch").isNotNull()).distinct()
    flagged = crosswalk.join(known, crosswalk.spu_rama == known.branch, "left").withColumn(
        "key_rows", F.count(F.lit(1)).over(Window.partitionBy("spu_disciplina"))
    )
    rules = F.array(
        F.when(F.col("spu_disciplina").isNull() | (F.col("key_rows") > 1), F.lit("duplicate_key")),
        F.when(~F.coalesce(F.col("iscedf_narrow").rlike(NARROW_CODE), F.lit(False)), F.lit("target_not_narrow")),
        F.when(F.col("branch").isNull(), F.lit("unknown_branch")),
        F.when(~F.coalesce(F.col("confianza").isin(list(CONFIDENCE_ORDER)), F.lit(False)),
               F.lit("unknown_confidence")),
        F.when((F.col("confianza") == "baja") & ~F.coalesce(F.col("nota").rlike(r"\S"), F.lit(False)),
               F.lit("baja_without_note")),
    )
    return flagged.select("spu_disciplina", F.explode(F.array_compact(rules)).alias("rule"))


def review_queue(crosswalk: DataFrame, mode: str = "baja") -> DataFrame:
    """Mappings to review: only 'baja' ones, or ('not_alta') every one not 'alta', NULL included."""
    if mode == "baja":
        return crosswalk.where(F.col("confianza") == "baja")
    if mode == "not_alta":
        return crosswalk.where(~F.col("confianza").eqNullSafe("alta"))
    raise ValueError(f"unknown review mode {mode!r}; use 'baja' or 'not_alta'")


def confidence_counts(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.groupBy("confianza").agg(F.count("*").cast("bigint").alias("mappings"))


def unmapped(keys: DataFrame, crosswalk: DataFrame, key: str = "spu_disciplina") -> DataFrame:
    """Distinct keys of ``keys`` that the crosswalk does not map (exact match).

    The anti join against the broadcast lookup runs before the distinct, so only
    unmapped keys reach the shuffle.
    """
    lookup = crosswalk.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.select(key).join(lookup, key, "left_anti").distinct()


def check(crosswalk: DataFrame, branches: DataFrame | None = None, disciplines: DataFrame | None = None) -> None:
    """Fail if the crosswalk breaks its rules (given ``branches``) or leaves one of ``disciplines`` unmapped."""
    findings = []
    if branches is not None:
        findings.append(validate(crosswalk, branches))
    if disciplines is not None:
        findings.append(unmapped(disciplines, crosswalk).select("spu_disciplina", F.lit("unmapped_discipline").alias("rule")))
    if findings:
        fail_if_any(reduce(DataFrame.unionByName, findings), "crosswalk check failed")


def exposure(tidy: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """How many graduates hang on each mapping, as a percentage of all and of those of its target field.

    One row per mapping; the windows run on the crosswalk, which is small.
    """
    totals = tidy.groupBy("spu_disciplina").agg(F.sum("graduates").alias("graduates"))
    counted = crosswalk.select("spu_disciplina", "iscedf_narrow", "confianza").join(totals, "spu_disciplina", "left") \
        .withColumn("graduates", F.coalesce("graduates", F.lit(0)).cast("bigint"))
    share = lambda *group: safe_div("graduates", F.sum("graduates").over(Window.partitionBy(*group))) * F.lit(100.0)
    return counted.select("*", share().alias("share"), share("iscedf_narrow").alias("field_share"))


def apply(tidy: DataFrame, crosswalk: DataFrame, min_confidence: str | None = None,
          branches: DataFrame | None = None, disciplines: DataFrame | None = None) -> DataFrame:
    """Reclassify graduates by discipline to narrow fields and sum per year, level and field.

    With no threshold the crosswalk is validated and any unmapped discipline fails, so
    totals are conserved. Given ``branches``, the crosswalk is validated first in both
    modes. With ``min_confidence`` ('media' or 'alta') only mappings at or
    above it are used, and disciplines without one drop silently. ``disciplines`` may give
    the disciplines to check more cheaply than ``tidy`` (same keys, no sums).
    """
    keys = disciplines if disciplines is not None else tidy
    check(crosswalk, branches, keys if min_confidence is None else None)
    if min_confidence is None:
        mapping = crosswalk
    else:
        if min_confidence not in ("media", "alta"):
            raise ValueError(f"invalid confidence threshold {min_confidence!r}; use 'media' or 'alta'")
        threshold = CONFIDENCE_ORDER.index(min_confidence) + 1
        mapping = crosswalk.where(confidence_rank("confianza") >= F.lit(threshold))
    lookup = mapping.select("spu_disciplina", "iscedf_narrow")
    return (
        tidy.join(lookup, "spu_disciplina", "inner")
        .groupBy("year", "isced_level", "iscedf_narrow")
        .agg(F.sum("graduates").cast("bigint").alias("graduates"))
    )
