"""A sample of bounded size for models that are fitted on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """At most ``size`` different texts of column ``text`` for each value of the columns ``by``.

    Every text has a seat by its hash, and the text with the least hash keeps it. So copies count once, the same
    rows always give the same sample, some text is drawn wherever there is one, and nearly all seats are taken
    once there are several texts for each. The sample is meant to fit one machine, so ``by`` must have few values;
    that also bounds the hashes, which go to every task while the texts stay where they are.
    """
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    seats = rows.groupBy(*by, F.pmod("text_hash", F.lit(size)).alias("seat")).agg(F.min("text_hash").alias("text_hash"))
    keys = [*by, "text_hash"]
    return rows.join(F.broadcast(seats.select(keys)), keys, "left_semi").dropDuplicates(keys).drop("text_hash")
