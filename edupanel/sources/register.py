"""The national register: one row per published cell of the register workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions.checks import DataCheckError
from edupanel.session import path_exists

# Columns of the register layout, in source order, with their types.
REGISTER_LAYOUT = {
    "ANIO": "int", "TIPO_UNIV": "string", "NIVEL_ACADEM": "string", "OF_ACADEM": "string",
    "DISCIP_OCDE": "string", "DISCIP_ESPECIF": "string", "TIPO_ALUMNO": "string", "U_MED": "string",
    "VALOR": "bigint",
}

# Columns of a tidy register: graduates by discipline, year and ISCED level.
TIDY_REGISTER = {"spu_disciplina": "string", "year": "int", "isced_level": "string", "graduates": "bigint"}


def check_required(df: DataFrame, required, what: str) -> dict[str, str]:
    """Map required names (case-insensitive) to the frame's columns; fail on a missing one."""
    present = {c.upper(): c for c in df.columns}
    missing = [c for c in required if c.upper() not in present]
    if missing:
        raise DataCheckError(f"{what} lacks required columns: {missing}")
    return {c: present[c.upper()] for c in required}


def ingest_register(rows: DataFrame) -> DataFrame:
    """Typed register rows under the source layout's upper-case names, values unchanged."""
    names = check_required(rows, REGISTER_LAYOUT, "register")
    return rows.select(*[F.col(names[c]).cast(t).alias(c) for c, t in REGISTER_LAYOUT.items()])


def lower_register(rows: DataFrame) -> DataFrame:
    """Register rows with lower-case names (the layout of the landed table)."""
    names = check_required(rows, REGISTER_LAYOUT, "register")
    return rows.select(*[F.col(names[c]).cast(t).alias(c.lower()) for c, t in REGISTER_LAYOUT.items()])


def read_tidy_register(spark: SparkSession, path: str) -> DataFrame:
    """Read an already tidy register, Parquet or CSV with a header, by column name."""
    raw = spark.read.parquet(path) if path.endswith(".parquet") else spark.read.option("header", True).csv(path)
    present = {c.lower(): c for c in raw.columns}
    missing = [c for c in TIDY_REGISTER if c not in present]
    if missing:
        raise DataCheckError(f"tidy register lacks required columns: {missing}")
    return raw.select(*[F.col(present[c]).cast(t).alias(c) for c, t in TIDY_REGISTER.items()])


def empty_tidy_register(spark: SparkSession) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in TIDY_REGISTER.items())
    return spark.createDataFrame([], schema)


def register_source(spark: SparkSession, raw_path: str | None, tidy_path: str | None):
    """Pick the register input: the raw table if present, else a tidy file, else nothing.

    Returns ``(kind, frame)`` with kind 'raw' (register rows), 'tidy' (graduates by
    discipline, year and level) or 'none' (an empty tidy frame).
    """
    if raw_path and path_exists(spark, raw_path):
        return "raw", spark.read.parquet(raw_path)
    if tidy_path and path_exists(spark, tidy_path):
        return "tidy", read_tidy_register(spark, tidy_path)
    return "none", empty_tidy_register(spark)
