"""Landed development-indicator responses: JSON pages of ``[metadata, records]``.

Each indicator lands many dated snapshots; the newest file date is current. A body whose
metadata reports more than one page holds only the first page, so it is quarantined and
never parsed into values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# `ind_<indicator>__<range tag>__<YYYYMMDD>.json`
PAGE_FILE_PATTERN = r"__([0-9]{8})\.json$"

# Indicator codes of the service and the column names they become.
INDICATOR_COLUMNS = {
    "POP.TOTL.X": "population",
    "GDPPC.CUR.X": "gdp_pc_usd",
    "GDPPC.PPP.X": "gdp_pc_ppp",
}

META_SCHEMA = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("pages", T.LongType()),
    T.StructField("per_page", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("lastupdated", T.StringType()),
])

_ID_VALUE = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])
RECORD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("indicator", _ID_VALUE),
    T.StructField("country", _ID_VALUE),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("obs_status", T.StringType()),
    T.StructField("decimal", T.LongType()),
]))

VALUE_COLUMNS = ["indicator", "iso3", "year", "value"]


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add the file date, the decoded metadata and an envelope status to each page row.

    status is 'ok', 'invalid_envelope' (not a two-element array of an object with a
    page count and an array of records) or 'multi_page' (more than one page).
    """
    meta_text = F.get_json_object("body", "$[0]")
    records_text = F.get_json_object("body", "$[1]")
    meta = F.from_json(meta_text, META_SCHEMA)
    valid = (
        F.coalesce(F.json_array_length("body") == 2, F.lit(False))
        & meta_text.startswith("{")
        & F.coalesce(records_text.startswith("["), F.lit(False))
        & meta.getField("pages").isNotNull()
    )
    return pages.withColumns({
        "file_date": F.to_date(F.regexp_extract("file_name", PAGE_FILE_PATTERN, 1), "yyyyMMdd"),
        "pages": meta.getField("pages"),
        "status": F.when(~F.coalesce(valid, F.lit(False)), F.lit("invalid_envelope"))
        .when(meta.getField("pages") > 1, F.lit("multi_page"))
        .otherwise(F.lit("ok")),
    })


def newest_pages(pages: DataFrame) -> DataFrame:
    """The current page of each indicator: newest file date, then last landed, then larger id.

    Ranked on the page metadata only, without the bodies, as a grouped max.
    """
    keyed = pages.select(
        "indicator",
        "page_id",
        F.to_date(F.regexp_extract("file_name", PAGE_FILE_PATTERN, 1), "yyyyMMdd").alias("file_date"),
        "landed_at",
    )
    return keyed.groupBy("indicator").agg(
        F.max_by("page_id", F.struct("file_date", "landed_at", "page_id")).alias("page_id")
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages that are not parsed: incomplete multi-page responses and broken envelopes."""
    env = with_envelope(pages.select("page_id", "indicator", "file_name", "landed_at", "body"))
    return env.where(F.col("status") != "ok").select(
        "page_id", "indicator", "file_name", "landed_at", "pages", F.col("status").alias("reason")
    )


def indicator_values(pages: DataFrame) -> DataFrame:
    """Long values from the current page of each indicator.

    One row per record whose ``countryiso3code`` has exactly three characters; NULL values
    are kept. If the current page is quarantined, that indicator yields no rows.
    """
    chosen = newest_pages(pages)
    # One row per indicator: broadcast, so that the bodies of outdated pages are never shuffled.
    current = with_envelope(pages.join(F.broadcast(chosen), ["indicator", "page_id"], "left_semi"))
    # The status decides inside the expression: as a filter it would move below the join and
    # decode every page ever landed.
    records = current.select(
        F.col("indicator").alias("page_indicator"),
        F.inline(F.when(F.col("status") == "ok", F.from_json(F.get_json_object("body", "$[1]"), RECORD_SCHEMA))),
    )
    return records.where(F.length("countryiso3code") == 3).select(
        F.col("page_indicator").alias("indicator"),
        F.col("countryiso3code").alias("iso3"),
        F.col("date").cast("int").alias("year"),
        F.col("value").cast("double").alias("value"),
    )
