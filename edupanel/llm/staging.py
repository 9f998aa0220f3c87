"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edupanel.session import delete_at_exit, run_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later jobs read the written rows, so a lost executor repeats none of the work above. The folder
    goes when the application ends.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
