"""Analysis tables of the national register in its own categories.

All of them start from graduate rows (``register.select_kind``) and aggregate first,
so every window below runs on one row per year and category or discipline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.functions.expr import rnd, safe_div, sum_or_zero, sum_when
from edupanel.operators.composition import zero_filled_long

CATEGORIES = ("tipo_univ", "nivel_academ")


def _category(category: str) -> str:
    if category not in CATEGORIES:
        raise ValueError(f"unknown category {category!r}; use one of {CATEGORIES}")
    return category


def by_year_and_category(graduates: DataFrame, category: str = "tipo_univ") -> DataFrame:
    """Summed graduates per (anio, categoria); rows with a NULL category are left out."""
    c = _category(category)
    return graduates.where(F.col(c).isNotNull()).groupBy("anio", F.col(c).alias("categoria")).agg(
        sum_or_zero("valor").cast("bigint").alias("egresados")
    )


def share_of_period(df: DataFrame, period: str, value: str, digits: int = 2) -> DataFrame:
    """``participacion``: a row's percentage of its period's total, rounded half to even."""
    total = F.sum(value).over(Window.partitionBy(period))
    return df.withColumn("participacion", rnd(safe_div(value, total) * F.lit(100.0), digits))


def index_base_100(df: DataFrame, entity: str, period: str, value: str, digits: int = 1) -> DataFrame:
    """``indice``: the value against the same entity's own first period, = 100."""
    base = F.min_by(F.col(value), F.col(period)).over(Window.partitionBy(entity))
    return df.withColumn("indice", rnd(safe_div(value, base) * F.lit(100.0), digits))


def category_detail(graduates: DataFrame, category: str = "tipo_univ") -> DataFrame:
    sums = by_year_and_category(graduates, category)
    out = share_of_period(index_base_100(sums, "categoria", "anio", "egresados"), "anio", "egresados")
    return out.select("anio", "categoria", "egresados", "indice", "participacion")


def latest_composition(graduates: DataFrame, category: str = "tipo_univ") -> DataFrame:
    """Category shares in the last year of the (category-bearing) graduate rows."""
    sums = by_year_and_category(graduates, category)
    latest = sums.where(F.col("anio") == sums.agg(F.max("anio")).scalar())
    shares = share_of_period(latest, "anio", "egresados").withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("egresados"), F.asc("categoria"))).cast("int")
    )
    return shares.select("categoria", "egresados", "participacion", "position")


def ordered_totals(sums: DataFrame, key: str, value: str) -> DataFrame:
    """The ``total`` of each key and its position by falling total, then by key; one row per key."""
    totals = sums.groupBy(key).agg(F.sum(value).cast("bigint").alias("total"))
    return totals.withColumn("position", F.row_number().over(Window.orderBy(F.desc("total"), F.asc(key))).cast("int"))


def category_year_pivot(graduates: DataFrame, category: str = "tipo_univ") -> DataFrame:
    """Thousands of graduates per year and category, zero-filled, with a column order."""
    sums = by_year_and_category(graduates, category)
    filled = zero_filled_long(sums, "anio", "categoria", "egresados")
    return filled.join(ordered_totals(sums, "categoria", "egresados"), "categoria").select(
        "anio", "categoria", (F.col("egresados") / F.lit(1000.0)).alias("miles"), F.col("position").alias("column_order")
    )


def by_year_and_discipline(graduates: DataFrame) -> DataFrame:
    return graduates.groupBy("anio", "discip_especif").agg(sum_or_zero("valor").cast("bigint").alias("egresados"))


def rank_within_period(graduates: DataFrame) -> DataFrame:
    """Per year and discipline: graduates, share of the year and rank (ties share the lowest)."""
    sums = share_of_period(by_year_and_discipline(graduates), "anio", "egresados")
    ranked = sums.withColumn("rank", F.rank().over(Window.partitionBy("anio").orderBy(F.desc("egresados"))).cast("int"))
    return ranked.select("anio", "discip_especif", "egresados", "participacion", "rank")


def top_n_per_period(ranked: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each year by rank then name; never more than ``n``."""
    w = Window.partitionBy("anio").orderBy(F.asc("rank"), F.asc("discip_especif"))
    top = ranked.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return top.select("anio", F.col("position").cast("int").alias("position"), "discip_especif", "egresados", "rank")


def matrix_with_total(graduates: DataFrame) -> DataFrame:
    """Discipline x year graduates, zero-filled, with the discipline's total and row order."""
    sums = by_year_and_discipline(graduates)
    filled = zero_filled_long(sums, "discip_especif", "anio", "egresados")
    return filled.join(ordered_totals(sums, "discip_especif", "egresados"), "discip_especif").select(
        "discip_especif", F.col("anio").cast("int").alias("anio"), F.col("egresados").cast("bigint").alias("egresados"),
        "total", F.col("position").alias("row_order"),
    )


def pair_ratio(graduates: DataFrame, num: str = "Psicología", den: str = "Ingeniería Civil",
               digits: int = 3) -> DataFrame:
    """Ratio of two disciplines per year plus a total row that is the ratio of the sums.

    A rollup over year: years are listed only where the numerator has rows, while the
    total's denominator covers every year.
    """
    is_num = F.col("discip_especif") == F.lit(num)
    is_den = F.col("discip_especif") == F.lit(den)
    rolled = graduates.rollup("anio").agg(
        sum_when(is_num, "valor").alias("n"),
        sum_when(is_den, "valor").alias("d"),
        F.count_if(is_num).alias("num_rows"),
        F.grouping("anio").alias("g"),
    )
    kept = rolled.where((F.col("g") == 1) | (F.col("num_rows") > 0))
    return kept.select(
        F.when(F.col("g") == 0, F.col("anio")).cast("int").alias("year"),
        (F.col("g") == 1).alias("is_total"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("numerator"),
        F.coalesce("d", F.lit(0)).cast("bigint").alias("denominator"),
        rnd(safe_div(F.coalesce("n", F.lit(0)), F.coalesce("d", F.lit(0))), digits).alias("ratio"),
    )


def flow_stock_ratio(rows: DataFrame, flow: DataFrame, stock: DataFrame) -> DataFrame:
    """Graduates per 100 students per year; a year on one side only keeps a NULL other side."""
    both = flow.select("anio", "valor", F.lit("e").alias("side")).unionByName(
        stock.select("anio", "valor", F.lit("s").alias("side"))
    )
    sums = both.groupBy("anio").agg(
        sum_when(F.col("side") == "e", "valor").cast("bigint").alias("egresados"),
        sum_when(F.col("side") == "s", "valor").cast("bigint").alias("estudiantes"),
    )
    return sums.select(
        "anio", "egresados", "estudiantes", rnd(safe_div("egresados", "estudiantes") * F.lit(100.0), 2).alias("ratio")
    )


def level_per_capita(graduates: DataFrame, population: DataFrame, level: str = "Grado") -> DataFrame:
    """Graduates of one level per year per 1,000 inhabitants, three decimals."""
    sums = graduates.where(F.col("nivel_academ") == F.lit(level)).groupBy("anio").agg(
        sum_or_zero("valor").cast("bigint").alias("egresados")
    )
    pop = population.select(F.col("year").alias("anio"), F.col("population").cast("double"))
    return sums.join(pop, "anio", "left").select(
        "anio", "egresados", "population",
        rnd(safe_div("egresados", "population") * F.lit(1000.0), 3).alias("per_1000"),
    )


def compare_period_top(graduates: DataFrame, n: int = 10, span: int = 3) -> DataFrame:
    """Disciplines in the top ``n`` of the first or of the last ``span`` years, with both sums.

    Fewer than ``span`` distinct years fails. The spans overlap below ``2 * span`` years.
    """
    years = graduates.select("anio").where(F.col("anio").isNotNull()).distinct()
    n_years = years.count()
    if n_years < span:
        raise ValueError(f"compare_period_top needs at least {span} distinct years, found {n_years}")
    flagged_years = years.select(
        "anio",
        (F.dense_rank().over(Window.orderBy(F.asc("anio"))) <= span).alias("early"),
        (F.dense_rank().over(Window.orderBy(F.desc("anio"))) <= span).alias("late"),
    )
    flagged = graduates.join(F.broadcast(flagged_years), "anio", "inner")
    sums = flagged.groupBy("discip_especif").agg(
        sum_when(F.col("early"), "valor").alias("early_sum"),
        sum_when(F.col("late"), "valor").alias("late_sum"),
    )
    early_rank = F.row_number().over(Window.orderBy(F.desc("early_sum"), F.asc("discip_especif")))
    late_rank = F.row_number().over(Window.orderBy(F.desc("late_sum"), F.asc("discip_especif")))
    ranked = sums.withColumns({
        "re": F.when(F.col("early_sum").isNotNull(), early_rank),
        "rl": F.when(F.col("late_sum").isNotNull(), late_rank),
    })
    kept = ranked.where((F.col("re") <= n) | (F.col("rl") <= n)).select(
        "discip_especif",
        F.coalesce("early_sum", F.lit(0)).cast("bigint").alias("early_sum"),
        F.coalesce("late_sum", F.lit(0)).cast("bigint").alias("late_sum"),
    )
    position = F.row_number().over(Window.orderBy(F.desc("late_sum"), F.desc("early_sum"), F.asc("discip_especif")))
    return kept.select("discip_especif", "early_sum", "late_sum", position.cast("int").alias("position"))
