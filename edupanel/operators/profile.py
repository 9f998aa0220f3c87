"""Column profiles: numeric summaries, categorical samples and the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=("year",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value`` for every non-null cell of ``columns`` (as double)."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    return stacked


# The sketch that finds the middle range of a column is wrong by at most 1 / SKETCH_ACCURACY of the ranks; the range is wider.
SKETCH_ACCURACY = 10_000
MIDDLE = (0.499, 0.501)


def exact_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median of each column, by sorting only the values around the middle.

    A sketch gives each column a narrow range that must hold its median. All smaller values are only
    counted, larger ones are left out, and a running count over the sorted distinct values of the range
    finds the one or two middle values.
    """
    middle = [F.percentile_approx(F.col(c).cast("double"), F.array(*map(F.lit, MIDDLE)), F.lit(SKETCH_ACCURACY)) for c in columns]
    ranges = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), m.alias("range"), F.count(c).alias("n"))
                              for c, m in zip(columns, middle)]).alias("s")).select(F.inline("s"))
    value = F.col("value")
    in_range = F.when(value < F.col("range")[0], F.lit(float("-inf"))).when(value <= F.col("range")[1], value)
    counted = _long_values(df, columns).where(value.isNotNull()).join(F.broadcast(ranges), "column_name") \
        .select("column_name", "n", in_range.alias("value")).where(value.isNotNull()) \
        .groupBy("column_name", "n", "value").agg(F.count("*").alias("c"))
    w = Window.partitionBy("column_name").orderBy("value")
    running = counted.withColumn("upto", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .withColumn("before", F.col("upto") - F.col("c"))
    # 1-based ranks of the lower and upper middle values.
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    hits_lo = (F.col("before") < lo_rank) & (F.col("upto") >= lo_rank)
    hits_hi = (F.col("before") < hi_rank) & (F.col("upto") >= hi_rank)
    picked = running.where(hits_lo | hits_hi).groupBy("column_name").agg(
        F.max(F.when(hits_lo, F.col("value"))).alias("lo"),
        F.max(F.when(hits_hi, F.col("value"))).alias("hi"),
    )
    return picked.select("column_name", ((F.col("lo") + F.col("hi")) / F.lit(2.0)).alias("median"))


def _basic_stats(df: DataFrame, columns: list[str], extra=None) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        parts = [
            F.lit(c).alias("column_name"),
            F.count(v).cast("bigint").alias("count"),
            F.count_if(v.isNull()).cast("bigint").alias("missing"),
            F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max"),
        ]
        if extra:
            parts += extra(c)
        aggs.append(F.struct(*parts))
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def profile_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: count, missing, min, exact median, mean and max."""
    columns = columns if columns is not None else numeric_columns(df)
    stats = _basic_stats(df, columns)
    medians = exact_medians(df, columns)
    return stats.join(medians, "column_name", "left").select(
        "column_name", "count", "missing", "min", "median", "mean", "max"
    )


def approx_profile_numeric(df: DataFrame, columns: list[str] | None = None,
                           accuracy: int = 10_000, hll_lg_k: int = 14) -> DataFrame:
    """As ``profile_numeric`` with a sketch median and a sketch distinct count.

    Both are mergeable sketches computed in the same single aggregation as the exact
    count, missing, min, mean and max, so nothing is sorted or collected. The distinct
    count is a DataSketches HLL sketch of ``2**hll_lg_k`` buckets (relative standard
    error about 0.8% at the default), fed with a 64-bit hash of each value, which costs
    far less than formatting it as text (a collision among 64-bit hashes is negligible
    at any realistic count). Adding 0.0 first makes -0.0 and 0.0 one value, as in
    Spark's grouping. The sketch's buffer is one compact binary per column, unlike a
    register-array sketch whose wide buffer cannot be compiled into the aggregation.
    """
    columns = columns if columns is not None else numeric_columns(df)

    def extra(c):
        v = F.col(c).cast("double")
        hashed = F.when(v.isNotNull(), F.xxhash64(v + F.lit(0.0)))
        return [F.percentile_approx(v, 0.5, accuracy).alias("median"),
                F.hll_sketch_estimate(F.hll_sketch_agg(hashed, hll_lg_k)).cast("bigint").alias("distinct")]

    return _basic_stats(df, columns, extra).select(
        "column_name", "count", "missing", "min", "median", "mean", "max", "distinct"
    )


def profile_categorical(df: DataFrame, columns: list[str], sample_size: int = 8) -> DataFrame:
    """Per column: non-null count, distinct count, the smallest distinct values and a flag.

    Values sort in their own type (numbers numerically). Distinct values per column are
    grouped first; a per-column row number limited to ``sample_size`` keeps only the
    smallest ones, planned as a group limit.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("text"),
            (F.col(c).cast("double") if isinstance(fields[c], NUMERIC_TYPES) else F.lit(None).cast("double")).alias("num"),
        ) for c in columns
    ])))
    per_value = stacked.where(F.col("text").isNotNull()).groupBy("column_name", "text", "num").agg(
        F.count("*").alias("c")
    )
    totals = per_value.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("count"), F.count("*").cast("bigint").alias("distinct")
    )
    w = Window.partitionBy("column_name").orderBy(F.asc_nulls_last("num"), F.asc("text"))
    smallest = per_value.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= sample_size) \
        .groupBy("column_name").agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rn", "text"))), lambda s: s["text"]), ",")
            .alias("sample")
        )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(totals, "column_name", "left").join(smallest, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        F.coalesce("sample", F.lit("")).alias("sample"),
        (F.coalesce("distinct", F.lit(0)) > sample_size).alias("more"),
    )


def annotate_dictionary(columns: DataFrame, notes: DataFrame, sheets=("panel_enriquecido", "panel", "indicadores")) -> DataFrame:
    """Attach definitions to column names: the first sheet in ``sheets`` that defines one wins.

    ``columns`` has one column, ``column_name``. Missing definitions are empty text.
    """
    order = F.array_position(F.array(*[F.lit(s) for s in sheets]), F.col("hoja"))
    ranked = notes.where(F.col("hoja").isin(list(sheets))).select(
        F.col("variable").alias("column_name"), order.alias("priority"), "definicion", "fuente"
    ).groupBy("column_name").agg(
        F.min_by(F.struct("definicion", "fuente"), F.struct("priority", "definicion", "fuente")).alias("d")
    )
    return columns.join(ranked, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("d.definicion"), F.lit("")).alias("definicion"),
        F.coalesce(F.col("d.fuente"), F.lit("")).alias("fuente"),
    )
