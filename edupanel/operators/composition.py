"""Field composition of countries' graduates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.functions.expr import broad_of, rnd, safe_div


def latest_common_year(panel: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """One row: the least, over the chosen countries present, of each one's last year."""
    last = panel.groupBy("iso3").agg(F.max("year").alias("last_year"))
    if countries is not None:
        last = last.where(F.col("iso3").isin(list(countries)))
    return last.agg(F.min("last_year").cast("int").alias("year"))


def zero_filled_long(sums: DataFrame, row_key: str, column_key: str, value: str) -> DataFrame:
    """Every ``row_key`` with every ``column_key`` present in ``sums``; absent pairs get 0.

    The column keys present are collected once, and each row key's values become one map that is
    looked up for every column key, so no task holds more than its own rows of the grid. The column keys are
    bounded by their domain (years, fields, categories), not by the data.
    """
    present = sums.agg(F.sort_array(F.collect_set(column_key))).scalar()
    cell = F.when(F.col(column_key).isNotNull(), F.struct(column_key, value))
    rows = sums.groupBy(row_key).agg(F.map_from_entries(F.collect_list(cell)).alias("_cells"))
    grid = rows.withColumn("_present", present).select(row_key, "_cells", F.explode("_present").alias(column_key))
    return grid.select(
        row_key, column_key, F.coalesce(F.try_element_at("_cells", F.col(column_key)), F.lit(0)).alias(value)
    )


def broad_composition(panel: DataFrame, countries: list[str] | None = None, level: str = "ED6") -> DataFrame:
    """Each country's graduates of one level by broad field as percentages (unrounded).

    The year is the latest common year. Every country with rows that year gets every
    broad field present that year, zero-filled; a country total of 0 gives NULL shares.
    """
    scope = panel.where(
        (F.col("isced_level") == F.lit(level)) & (F.col("year") == latest_common_year(panel, countries).scalar())
    )
    sums = scope.groupBy("iso3", broad_of("iscedf_narrow").alias("broad")).agg(F.sum("graduates").alias("graduates"))
    filled = zero_filled_long(sums, "iso3", "broad", "graduates")
    total = F.sum("graduates").over(Window.partitionBy("iso3"))
    return filled.select("iso3", "broad", (safe_div("graduates", total) * F.lit(100.0)).alias("share"))


def top_k_with_other(composition: DataFrame, k: int = 7, other: str = "other") -> DataFrame:
    """Keep the ``k`` broad fields with the highest unweighted mean share; fold the rest.

    Absent shares count 0 in the mean. Ties go to the smaller code.
    """
    means = composition.groupBy("broad").agg(F.avg(F.coalesce("share", F.lit(0.0))).alias("mean_share"))
    top = means.withColumn("rn", F.row_number().over(Window.orderBy(F.desc("mean_share"), F.asc("broad")))) \
        .where(F.col("rn") <= k).select("broad", F.lit(True).alias("kept"))
    labelled = composition.join(top, "broad", "left").withColumn(
        "bucket", F.when(F.col("kept"), F.col("broad")).otherwise(F.lit(other))
    )
    return labelled.groupBy("iso3", "bucket").agg(F.sum("share").alias("share"))


def field_share_series(panel: DataFrame, field: str = "F061", level: str = "ED6") -> DataFrame:
    """One field's percentage of all graduates of a level, per country and year."""
    scope = panel.where(F.col("isced_level") == F.lit(level))
    sums = scope.groupBy("iso3", "year").agg(
        F.sum(F.when(F.col("iscedf_narrow") == F.lit(field), F.col("graduates"))).alias("field"),
        F.sum("graduates").alias("total"),
    )
    return sums.select("iso3", "year", (safe_div("field", "total") * F.lit(100.0)).alias("share"))


def field_counts(panel_year: DataFrame, level: str) -> DataFrame:
    """Graduates ``n`` of one level per country and field."""
    return panel_year.where(F.col("isced_level") == F.lit(level)).groupBy("iso3", "iscedf_narrow").agg(F.sum("graduates").alias("n"))


def defined_codes(field_codes: DataFrame) -> DataFrame:
    """The codes of fields that are defined, without the residual ones."""
    return field_codes.where(F.col("tipo") == "disciplina").select("iscedf_narrow")


def field_strengths(panel_year: DataFrame, field_codes: DataFrame, level: str = "ED6") -> DataFrame:
    """How much more of its graduates each country has in a defined field than all countries together.

    Shares are percentages of all fields, residual ones included. Countries without graduates have no
    rows; a field without graduates anywhere has no strength.
    """
    counts = field_counts(panel_year, level)
    everywhere = counts.agg(F.sum("n")).scalar()
    shares = counts.withColumns({
        "total": F.sum("n").over(Window.partitionBy("iso3")),
        "overall_share": safe_div(F.sum("n").over(Window.partitionBy("iscedf_narrow")), everywhere) * F.lit(100.0),
    }).where(F.col("total") > 0).withColumn("share", F.col("n") / F.col("total") * F.lit(100.0))
    return shares.join(defined_codes(field_codes), "iscedf_narrow", "left_semi").select(
        "iso3", "iscedf_narrow", "share", "overall_share", safe_div("share", "overall_share").alias("strength"))


def peers(panel_year: DataFrame, field_codes: DataFrame, k: int = 5, level: str = "ED6") -> DataFrame:
    """For each country the ``k`` others whose graduates are spread over the defined fields most alike.

    The overlap of two countries is the sum over all fields of the smaller of their two percentages. All
    countries' percentages fit one array (countries times fields), which each country is compared with.
    """
    counts = field_counts(panel_year, level).join(defined_codes(field_codes), "iscedf_narrow", "left_semi")
    fields = counts.agg(F.sort_array(F.collect_set("iscedf_narrow"))).scalar()
    countries = counts.groupBy("iso3").agg(
        F.map_from_entries(F.collect_list(F.struct("iscedf_narrow", "n"))).alias("counts"), F.sum("n").alias("total")
    ).where(F.col("total") > 0).withColumn("fields", fields)
    mix = F.transform("fields", lambda f: F.coalesce(F.try_element_at("counts", f), F.lit(0.0)) / F.col("total") * F.lit(100.0))
    mixes = countries.select("iso3", mix.alias("mix"))
    everyone = mixes.agg(F.collect_list(F.struct(F.col("iso3").alias("peer"), F.col("mix").alias("peer_mix")))).scalar()

    def compare(other):
        shared = F.aggregate(F.zip_with("mix", other.peer_mix, lambda a, b: F.least(a, b)), F.lit(0.0), lambda total, x: total + x)
        return F.struct((-rnd(shared, 3)).alias("rank"), other.peer.alias("peer"))

    others = F.filter("everyone", lambda other: other.peer != F.col("iso3"))
    nearest = F.slice(F.sort_array(F.transform(others, compare)), 1, k)
    return mixes.withColumn("everyone", everyone).select("iso3", F.posexplode(nearest).alias("at", "found")).select(
        "iso3", (F.col("at") + 1).cast("int").alias("position"), "found.peer", F.abs("found.rank").alias("overlap"))
