"""Reading the landed tables by name, with their declared columns checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions.checks import DataCheckError

# Declared columns of every landed table, as Spark DDL types.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "feed_rows": {
        "file_id": "bigint", "file_name": "string", "landed_at": "timestamp_ntz",
        "dataflow": "string", "freq": "string", "unit": "string", "isced11": "string",
        "iscedf13": "string", "sex": "string", "geo": "string", "time_period": "string",
        "obs_value": "string", "obs_flag": "string",
    },
    "register_rows": {
        "source_file": "string", "anio": "int", "tipo_univ": "string", "nivel_academ": "string",
        "of_academ": "string", "discip_ocde": "string", "discip_especif": "string",
        "tipo_alumno": "string", "u_med": "string", "valor": "bigint",
    },
    "indicator_pages": {
        "page_id": "bigint", "indicator": "string", "file_name": "string",
        "landed_at": "timestamp_ntz", "body": "string",
    },
    "geo_codes": {"geo": "string", "iso3": "string", "geo_name": "string"},
    "discipline_map": {
        "spu_disciplina": "string", "spu_rama": "string", "iscedf_narrow": "string",
        "iscedf_label": "string", "confianza": "string", "nota": "string",
    },
    "field_codes": {"iscedf_narrow": "string", "label_en": "string", "label_es": "string", "tipo": "string"},
    "column_notes": {"hoja": "string", "variable": "string", "definicion": "string", "fuente": "string"},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def enforce_columns(df: DataFrame, columns: dict[str, str], what: str) -> DataFrame:
    """Select the declared columns by name and cast them; fail if one is missing."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise DataCheckError(f"{what} lacks required columns: {missing}")
    return df.select(*[F.col(present[c.lower()]).cast(t).alias(c) for c, t in columns.items()])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table; declared tables keep exactly their declared columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in TABLE_COLUMNS:
        return enforce_columns(df, TABLE_COLUMNS[name], name)
    return df
