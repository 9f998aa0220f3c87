"""The human development index table, landed wide with one column per year."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.functions.expr import plain_number

HDI_YEAR_COLUMN = re.compile(r"^hdi_[0-9]+$")


def hdi_year_columns(columns: list[str]) -> list[str]:
    """Columns named ``hdi_`` followed only by digits (so not ``hdi_rank_2023``)."""
    return [c for c in columns if HDI_YEAR_COLUMN.match(c)]


def hdi_long(wide: DataFrame, id_column: str = "iso3") -> DataFrame:
    """Unpivot the yearly HDI columns to ``iso3, year, hdi``; non-numeric cells are dropped."""
    cols = hdi_year_columns(wide.columns)
    long = wide.select(id_column, *cols).unpivot(id_column, cols, "column", "raw")
    return long.select(
        F.col(id_column).alias("iso3"),
        F.substring("column", 5, 16).cast("int").alias("year"),
        plain_number("raw").alias("hdi"),
    ).where(F.col("hdi").isNotNull())


def read_wide_csv(spark, path: str) -> DataFrame:
    """Read a Latin-1 encoded wide CSV with a header, every column as text."""
    return spark.read.option("header", True).option("encoding", "ISO-8859-1").csv(path)
