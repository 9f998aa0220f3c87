"""Comparisons inside the feed, panels from landed files and reports, on made-up lines worked out by hand."""

from __future__ import annotations

import re
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from edupanel.functions.checks import DataCheckError
from edupanel.operators import cross_section, enrich, feed_checks, panel, quality
from edupanel.plans import feed as feed_plans, jobs, panel as panel_plans
from edupanel.sources import feed
from edupanel.sources.tables import TABLE_COLUMNS

SCHEMA = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["feed_rows"].items())
HEADER = ["DATAFLOW", "freq", "unit", "isced11", "iscedf13", "sex", "geo", "TIME_PERIOD", "OBS_VALUE", "OBS_FLAG"]


def lines(spark, rows):
    """Feed lines from (file id, query, day of the snapshot, geo, field, sex, value)."""
    return spark.createDataFrame([
        (i, f"grad_field__{query}__202401{day:02d}T0000.csv", datetime(2024, 3, i), "F", "A", "NR", "ED6", field, sex, geo,
         "2020", value, None) for i, query, day, geo, field, sex, value in rows], SCHEMA)


def codes(spark):
    return spark.createDataFrame([("AA", "AAA"), ("BB", "BBB")], "geo string, iso3 string")


def test_gender_gap_tells_zero_from_missing(spark):
    rows = lines(spark, [
        (1, "a1", 5, "AA", "F011", "F", "30"), (1, "a1", 5, "AA", "F011", "M", "10"), (1, "a1", 5, "AA", "F011", "M", "10"),
        (1, "a1", 5, "AA", "F021", "F", "0"), (1, "a1", 5, "AA", "F021", "M", "-4"),
        (1, "a1", 5, "AA", "F031", "F", "8"), (1, "a1", 5, "AA", "F031", "M", ":"), (1, "a1", 5, "AA", "F031", "T", "20"),
        (2, "b2", 9, "AA", "F011", "F", "50"),  # a newer query reports the same cell
    ])
    got = {r.iscedf_narrow: (r.women, r.men, r.women_share)
           for r in feed_checks.gender_gap(feed.current_snapshot_lines(rows), codes(spark)).collect()}
    assert got == {"F011": (50.0, 10.0, pytest.approx(100 * 50 / 60)), "F021": (0.0, 0.0, None), "F031": (8.0, None, None)}


def test_reconciliation_sides_and_gap(spark):
    rows = lines(spark, [(1, "a1", 5, "AA", f, "T", v) for f, v in [
        ("F01", "100"), ("F011", "60"), ("F010", "0"), ("F0111", "7"), ("F02", "9"), ("F031", "-5"), ("F04", ":")]])
    got = {r.broad: (r.broad_total, r.narrow_sum, r.narrow_fields, r.gap)
           for r in feed_checks.field_reconciliation(feed.current_snapshot_lines(rows), codes(spark)).collect()}
    assert got == {"F01": (100.0, 60.0, 2, 40.0), "F02": (9.0, None, 0, None), "F03": (None, -5.0, 1, None)}


def test_revisions_between_snapshots(spark):
    rows = lines(spark, [
        (1, "a1", 5, "AA", "F011", "T", "12"), (1, "a1", 5, "AA", "F021", "T", "5"), (1, "a1", 5, "AA", "F031", "T", ":"),
        (4, "a1", 6, "AA", "F011", "T", "12.0"), (4, "a1", 6, "AA", "F031", "T", "3"), (4, "a1", 6, "AA", "F031", "T", "3"),
        (5, "a1", 6, "AA", "F041", "T", "1"),  # the same file landed again: only its first landing counts
        (2, "a1", 8, "AA", "F011", "T", "10"), (2, "a1", 8, "AA", "F021", "T", "5"),  # landed before the one of day 6
        (3, "b2", 5, "AA", "F011", "T", "1"),
    ])
    got = [(r.fingerprint, r.snapshot_at.day, r.previous_at and r.previous_at.day, r.cells, r.added, r.dropped, r.revised,
            r.largest_change) for r in feed_checks.revisions(rows).orderBy("fingerprint", "snapshot_at").collect()]
    assert got == [("a1", 5, None, 3, 3, 0, 0, None), ("a1", 6, 5, 2, 0, 1, 1, 0.0), ("a1", 8, 6, 2, 1, 1, 1, 2.0),
                   ("b2", 5, None, 1, 1, 0, 0, None)]


def test_revisions_shuffle_lines_once_and_ignore_later_landings(spark):
    rows = lines(spark, [
        (1, "a1", 5, "AA", "F011", "T", "1"), (1, "a1", 5, None, "F021", "T", None),
        (2, "a1", 6, "AA", "F031", "T", "7"), (3, "a1", 6, "AA", "F011", "T", "9"),  # the second landing adds a cell
        (1, "a1", 7, "AA", "F011", "T", "4"), (1, "a1", 7, None, "F021", "T", None),  # a file id used again
        (4, "a1", 8, "AA", "F011", "T", "4"), (4, "a1", 8, "AA", "F011", "T", "4"), (4, "a1", 8, None, "F021", "T", "2"),
    ])
    unnamed = rows.limit(1).withColumn("file_name", F.lit(None).cast("string"))
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as when there are very many files
    try:
        found = feed_checks.revisions(rows.unionByName(unnamed))
        assert not re.search(r"hashpartitioning\(file_name#\d+, file_id", steps(found))
        got = [tuple(r)[3:] for r in found.orderBy("snapshot_at").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    # cells, added, dropped, revised, largest change
    assert got == [(2, 2, 0, 0, None), (1, 1, 2, 0, None), (2, 2, 1, 0, None), (2, 0, 0, 1, 0.0)]
    assert feed_checks.revisions(rows.limit(0)).count() == 0


def test_newer_query_wins_a_shared_cell_and_negatives_are_clamped(spark):
    rows = lines(spark, [(1, "a1", 7, "AA", "F011", "T", "-3"), (2, "b2", 5, "AA", "F011", "T", "90"),
                         (2, "b2", 5, "BB", "F011", "T", "4")])
    cells = panel.feed_cells(feed.current_snapshot_lines(rows), codes(spark))
    assert {r.iso3: r.graduates for r in panel.clamp_cells(cells).collect()} == {"AAA": 0.0, "BBB": 4.0}
    assert [(r.iso3, r.reported) for r in panel.negative_cells(cells).collect()] == [("AAA", -3.0)]


def test_values_are_read_in_current_lines_only(spark):
    rows = lines(spark, [(1, "a1", 5, "AA", "F011", "T", "7"), (2, "a1", 6, "AA", "F011", "T", "8"), (2, "a1", 6, "AA", "F011", "T", "8"),
                         (3, "b2", 7, "AA", "F011", "T", ":"),  # newer, but without a value
                         (3, "b2", 7, "BB", "F011", "T", None), (3, "b2", 7, "BB", "F02", "T", "5"), (3, "b2", 7, None, "F011", "T", "5")])
    cells = panel.feed_cells(feed.current_snapshot_lines(rows), codes(spark))
    assert not [step for step in steps(cells).splitlines() if "Filter" in step and "obs_value" in step]
    assert [(r.iso3, r.iscedf_narrow, r.reported) for r in cells.collect()] == [("AAA", "F011", 8.0)]


def test_every_unmapped_geography_is_reported(spark):
    letters = "ABCDEFGHIJKLMNOP"
    rows = lines(spark, [(1, "a1", 5, a + b, "F011", "T", "1") for a in letters for b in letters])
    found = panel.unmapped_geos(feed.observations(rows), codes(spark))
    assert found.count() == 16 * 16 - 2


def test_country_without_values_is_covered_as_without_data(spark):
    rows = lines(spark, [(1, "a1", 5, "AA", "F011", "T", ":"), (1, "a1", 5, "BB", "F01", "T", "0")])
    got = {r.iso3: (r.celdas_broad, r.celdas_narrow, r.anios_broad, r.cobertura)
           for r in panel.coverage(feed.current_lines(rows), codes(spark)).collect()}
    assert got == {"AAA": (0, 0, 0, "sin_datos"), "BBB": (1, 0, 1, "solo_broad")}


PANEL = "iso3 string, year int, isced_level string, iscedf_narrow string, graduates double, source string"


def test_audits_find_what_is_wrong_with_a_panel(spark):
    broken = spark.createDataFrame([("AAA", 2020, "ED6", "F011", -1.0, "feed"), ("AAA", 2020, "ED6", "F011", 2.0, "register"),
                                    ("BBB", 2020, "ED5", "F999", None, "feed")], PANEL)
    found = {(r.check, r.detail, r.rows) for r in quality.panel_invariants(broken).collect()}
    assert found == {("negative", "graduates", 1), ("null", "graduates", 1), ("duplicate_key", "AAA|2020|ED6|F011", 2)}
    fields = spark.createDataFrame([("F011", "x", "x", "disciplina")],
                                   "iscedf_narrow string, label_en string, label_es string, tipo string")
    known = spark.createDataFrame([("AAA", 2020)], "iso3 string, year int")
    orphans = {(r.kind, r.iscedf_narrow, r.iso3, r.year) for r in quality.orphan_keys(broken, fields, known).collect()}
    assert orphans == {("field", "F999", None, None), ("country_year", None, "BBB", 2020)}
    levels = {(r.isced_level, r.status) for r in quality.entity_completeness(spark, broken, "BBB").collect()}
    assert levels == {("ED5", "unexpected"), ("ED6", "missing"), ("ED7", "missing"), ("ED8", "missing")}


def test_repeated_indicator_key_fails(spark):
    values = spark.createDataFrame([("POP.TOTL.X", "AAA", 2020, 5.0), ("POP.TOTL.X", "AAA", 2020, 6.0)],
                                   "indicator string, iso3 string, year int, value double")
    hdi = spark.createDataFrame([], "iso3 string, year int, hdi double")
    with pytest.raises(Exception, match="(?i)duplicate"):
        enrich.wide_indicators(enrich.long_indicators(values, hdi)).collect()


def test_association_line_and_its_missing_cases(spark):
    # Field F011 takes 10, 20 and 30 per cent where HDI is 0.5, 0.6 and 0.7; GDP is the same everywhere.
    year = spark.createDataFrame([(c, 2020, "ED6", f, n, "feed") for c, f, n in [
        ("AAA", "F011", 10.0), ("AAA", "F019", 90.0), ("BBB", "F011", 20.0), ("BBB", "F019", 80.0),
        ("CCC", "F011", 30.0), ("CCC", "F019", 70.0), ("DDD", "F011", 0.0)]], PANEL)
    sections = spark.createDataFrame(
        [("F011", "AAA", 10.0, None, 9.0, 0.5), ("F011", "BBB", 20.0, None, 9.0, 0.6), ("F011", "CCC", 30.0, None, 9.0, 0.7),
         ("F011", "DDD", 0.0, None, 5.0, 0.9)],
        "iscedf_narrow string, iso3 string, graduates double, per_1000 double, gdp_pc_ppp double, hdi double")
    got = {r.indicator: r for r in cross_section.development_association(year, sections).collect()}
    hdi, gdp = got["hdi"], got["gdp_pc_ppp"]
    assert (hdi.countries, hdi.correlation, hdi.slope, hdi.intercept) == (3, *map(pytest.approx, (1.0, 100.0, -40.0)))
    assert (gdp.countries, gdp.correlation, gdp.slope, gdp.intercept) == (3, None, None, None)


def _tables(small_dir, folder, *names):
    for name in names:
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def _extract(folder, name, order, rows):
    folder.mkdir(exist_ok=True)
    text = [",".join(order)] + [",".join({**dict(zip(HEADER, r)), "EXTRA": "x"}[h] for h in order) for r in rows]
    (folder / name).write_text("\n".join(text) + "\n")


def test_panel_from_files_with_each_kind_of_register(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    geo, iso3 = spark.read.parquet(f"{small_dir}/geo_codes.parquet").orderBy("geo").select("geo", "iso3").first()
    row = lambda level, field, year, value: ("F", "A", "NR", level, field, "T", geo, str(year), value, "")
    _extract(landing, "grad_field__a1__20240101T0000.csv", HEADER, [row("ED6", "F011", 2020, "5"), row("ED7", "F011", 2020, "6")])
    _extract(landing, "grad_field__b2__20240101T0000.csv", ["EXTRA", *reversed(HEADER)],
             [row("ED6", "F021", 2013, "7"), row("ED6", "F031", 2021, "-8")])
    cells = lambda df, source: {(r.iso3, r.year, r.isced_level, r.iscedf_narrow, r.graduates)
                                for r in df.where(F.col("source") == source).collect()}

    (tmp_path / "bare").mkdir()
    bare = _tables(small_dir, tmp_path / "bare", "geo_codes")
    got = jobs.panel_from_landed_files(spark, bare, str(landing), out_dir=str(tmp_path / "out"))
    assert cells(got, "feed") == {(iso3, 2020, "ED6", "F011", 5.0), (iso3, 2020, "ED7", "F011", 6.0), (iso3, 2021, "ED6", "F031", 0.0)}
    assert cells(got, "register") == set() and list((tmp_path / "out").glob("*/panel/year=2020"))
    chosen = jobs.panel_from_landed_files(spark, bare, str(landing), levels=["ED6"], fields=["F011", "F021"], geos=[], start_year=2010)
    assert cells(chosen, "feed") == {(iso3, 2020, "ED6", "F011", 5.0), (iso3, 2013, "ED6", "F021", 7.0)}

    (tmp_path / "tidy").mkdir()
    tidy = _tables(small_dir, tmp_path / "tidy", "geo_codes", "register_tidy", "discipline_map")
    from_tidy = jobs.panel_from_landed_files(spark, tidy, str(landing))
    total = spark.read.parquet(f"{tidy}/register_tidy.parquet").agg(F.sum("graduates")).first()[0]
    assert sum(c[-1] for c in cells(from_tidy, "register")) == total


@pytest.mark.parametrize("header", [[h for h in HEADER if h != "TIME_PERIOD"], ["a", "b"]])
def test_one_file_without_its_columns_fails_the_panel(spark, small_dir, tmp_path, header):
    landing = tmp_path / "landing"
    row = ("F", "A", "NR", "ED6", "F011", "T", "AA", "2020", "5", "")
    _extract(landing, "grad_field__a1__20240101T0000.csv", HEADER, [row])
    (landing / "grad_field__b2__20240101T0000.csv").write_text(",".join(header) + "\n1,2\n")
    with pytest.raises(Exception, match="header"):
        feed.read_sdmx_csv(spark, str(landing)).collect()


def test_single_queries_leave_their_tables_on_disk(spark, small_dir):
    coverage = feed_plans.build_coverage(spark, small_dir).inputFiles()
    assert coverage and all(f.endswith(".csv") for f in coverage)
    assert all("year=" in f for f in panel_plans.build_enriched_panel(spark, small_dir).inputFiles())
    assert panel_plans.build_indicators(spark, small_dir).inputFiles()
    published = jobs.build_and_publish_panel(spark, small_dir)
    assert published.count() == panel_plans.build_panel(spark, small_dir).count()
    assert len(published.inputFiles()) <= 2 * published.select("year").distinct().count()


def steps(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_outdated_lines_are_left_out_where_they_are_read(spark):
    rows = lines(spark, [(1, "a1", 5, "AA", "F011", "T", "1"), (2, "a1", 9, "AA", "F011", "T", "2")])
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as when sizes are unknown
    try:
        current = feed.current_snapshot_lines(rows)
        assert "BroadcastHashJoin" in steps(current) and [r.obs_value for r in current.collect()] == ["2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)


def test_newest_files_are_found_without_sorting_lines(spark):
    rows = lines(spark, [(1, "a1", 5, "AA", "F011", "T", "1"), (3, "a1", 9, "AA", "F011", "T", "2"), (2, "a1", 9, "AA", "F011", "T", "2"),
                         (4, "b2", 1, "AA", "F011", "T", "3")])
    newest = feed.current_files(rows)
    assert "SortAggregate" not in steps(newest)
    assert sorted((r.fingerprint, r.stamp, r.file_id) for r in newest.collect()) == [("a1", "20240109T0000", 2), ("b2", "20240101T0000", 4)]
