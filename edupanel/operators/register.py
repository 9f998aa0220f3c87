"""Operators over the national register rows (lower-case landed layout)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.functions.expr import sum_or_zero, sum_when

GRADUATES = "EGRESADOS"
STUDENTS = "ESTUDIANTES"

# (nivel_academ, of_academ) pairs of graduates and the ISCED level they count in.
LEVEL_MAP = [
    ("Grado", "Otros", "ED6"),
    ("Posgrado", "Maestría", "ED7"),
    ("Posgrado", "Especialidad", "ED7"),
    ("Posgrado", "Doctorado", "ED8"),
]

OUTPUT_COLUMNS = ["anio", "tipo_univ", "nivel_academ", "of_academ", "discip_ocde", "discip_especif",
                  "tipo_alumno", "valor"]


def select_kind(rows: DataFrame, kind: str = GRADUATES) -> DataFrame:
    """Rows of one kind (graduates or students), always without the 'Pregrado' level.

    The level test is exact and null-safe: a NULL level and variants such as 'PREGRADO'
    are kept.
    """
    return rows.where(
        (F.col("tipo_alumno") == F.lit(kind)) & ~F.col("nivel_academ").eqNullSafe(F.lit("Pregrado"))
    ).select(*OUTPUT_COLUMNS)


def level_expr(include_especialidad: bool = True) -> Column:
    """ISCED level of a graduate row from its exact (level, offer) pair, else NULL."""
    expr = None
    for nivel, oferta, level in LEVEL_MAP:
        if oferta == "Especialidad" and not include_especialidad:
            continue
        cond = (F.col("nivel_academ") == F.lit(nivel)) & (F.col("of_academ") == F.lit(oferta))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr


def mapped_pair() -> Column:
    """True for the four (level, offer) pairs that the level map covers."""
    cond = F.lit(False)
    for nivel, oferta, _ in LEVEL_MAP:
        cond = cond | ((F.col("nivel_academ") == F.lit(nivel)) & (F.col("of_academ") == F.lit(oferta)))
    return F.coalesce(cond, F.lit(False))


def by_level(rows: DataFrame, include_especialidad: bool = True) -> DataFrame:
    """Graduates per discipline, year and ISCED level through the level map.

    Pairs outside the map, spelling variants and NULLs drop out; a NULL count adds 0 and
    repeated rows each count.
    """
    graduates = rows.where(F.col("tipo_alumno") == F.lit(GRADUATES)).withColumn(
        "isced_level", level_expr(include_especialidad)
    )
    return (
        graduates.where(F.col("isced_level").isNotNull())
        .groupBy(F.col("discip_especif").alias("spu_disciplina"), F.col("anio").alias("year"), "isced_level")
        .agg(sum_or_zero("valor").cast("bigint").alias("graduates"))
    )


def mapped_disciplines(rows: DataFrame, include_especialidad: bool = True) -> DataFrame:
    """Disciplines (as ``spu_disciplina``) of graduate rows that the level map keeps."""
    return rows.where(
        (F.col("tipo_alumno") == F.lit(GRADUATES)) & level_expr(include_especialidad).isNotNull()
    ).select(F.col("discip_especif").alias("spu_disciplina"))


def condensed(rows: DataFrame) -> DataFrame:
    """Far fewer rows with the same branches, mapped disciplines and graduates by level, for several uses of one scan.

    Graduates that the level map counts are added up per branch, discipline, year and (level, offer) pair. Of all
    other rows only the branch is left.
    """
    counts = (F.col("tipo_alumno") == F.lit(GRADUATES)) & mapped_pair()
    kept = ["tipo_alumno", "nivel_academ", "of_academ", "discip_especif", "anio"]
    return rows.groupBy("discip_ocde", *[F.when(counts, F.col(c)).alias(c) for c in kept]).agg(
        F.sum(F.when(counts, F.col("valor"))).alias("valor"))


def exclusions(rows: DataFrame) -> DataFrame:
    """Graduates that the level map drops, per distinct non-null (level, offer) pair."""
    return (
        rows.where((F.col("tipo_alumno") == F.lit(GRADUATES)) & ~mapped_pair())
        .where(F.col("nivel_academ").isNotNull() & F.col("of_academ").isNotNull())
        .groupBy("nivel_academ", "of_academ")
        .agg(sum_or_zero("valor").cast("bigint").alias("graduates"))
    )


def control_totals(rows: DataFrame) -> DataFrame:
    """Graduates per mapped level, their sum, and the register's native total."""
    levels = by_level(rows).groupBy(F.col("isced_level").alias("label")).agg(
        F.sum("graduates").cast("bigint").alias("graduates")
    )
    mapped = by_level(rows).agg(F.sum("graduates").cast("bigint").alias("graduates")).select(
        F.lit("mapped_total").alias("label"), F.coalesce("graduates", F.lit(0)).cast("bigint").alias("graduates")
    )
    native = select_kind(rows, GRADUATES).agg(sum_or_zero("valor").cast("bigint").alias("graduates")).select(
        F.lit("native_total").alias("label"), F.coalesce("graduates", F.lit(0)).cast("bigint").alias("graduates")
    )
    return levels.unionByName(mapped).unionByName(native)


def period_bounds(rows: DataFrame) -> DataFrame:
    """First and last year over all register rows."""
    return rows.agg(F.min("anio").cast("int").alias("first_year"), F.max("anio").cast("int").alias("last_year"))


def intake_summary(rows: DataFrame) -> DataFrame:
    """Per source file: its rows, years and disciplines, and its graduates, all and those that the level map keeps."""
    graduate = F.col("tipo_alumno") == F.lit(GRADUATES)
    total = lambda kept: F.coalesce(sum_when(graduate & kept, "valor"), F.lit(0)).cast("bigint")
    return rows.groupBy("source_file").agg(
        F.count("*").alias("rows"), F.min("anio").alias("first_year"), F.max("anio").alias("last_year"),
        F.count_distinct("discip_especif").alias("disciplines"),
        total(~F.col("nivel_academ").eqNullSafe(F.lit("Pregrado"))).alias("graduates"), total(mapped_pair()).alias("mapped_graduates"))
