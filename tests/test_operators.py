"""Hand-built cases for the operators' edge rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from edupanel.functions.checks import DataCheckError
from edupanel.functions.expr import code_level, plain_number, rnd
from edupanel.operators import composition, cross_section, crosswalk, orientation, register, register_tables
from edupanel.sources import feed, hdi, indicators

REG_SCHEMA = ("anio int, tipo_univ string, nivel_academ string, of_academ string, discip_ocde string, "
              "discip_especif string, tipo_alumno string, u_med string, valor bigint")


def reg(spark, rows):
    full = [(r.get("anio", 2020), r.get("tipo_univ", "Pública"), r.get("nivel"), r.get("oferta"), r.get("rama", "R"),
             r.get("disc", "D"), r.get("tipo", "EGRESADOS"), "Personas", r.get("valor")) for r in rows]
    return spark.createDataFrame(full, REG_SCHEMA)


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (3.5,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2).alias("a")).collect()[:2]]
    assert got == [0.12, 0.14]
    assert [r[0] for r in df.select(rnd("x", 0)).collect()[2:]] == [2.0, 4.0]


def test_plain_number_and_code_level(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.5",), (":",), ("NaN",), ("-3",), ("1e3",), (None,)], "v string")
    assert [r[0] for r in df.select(plain_number("v")).collect()] == [12.0, 12.5, None, None, -3.0, None, None]
    codes = spark.createDataFrame([("F011",), ("F01",), ("F0111",), ("TOTAL",), ("F03_04",), ("F011\n",), (None,)], "c string")
    assert [r[0] for r in codes.select(code_level("c")).collect()] == [
        "narrow", "broad", "otro", "otro", "otro", "otro", "otro"]


def test_level_map_merges_files_and_lists_what_it_leaves_out(spark):
    # Made-up counts: one doctorate cell published in two workbooks, a short course and a new-entrant row.
    rows = reg(spark, [
        {"nivel": "Posgrado", "oferta": "Doctorado", "valor": 12},
        {"nivel": "Posgrado", "oferta": "Doctorado", "valor": 12},
        {"nivel": "Posgrado", "oferta": "Especialidad", "valor": 8},
        {"nivel": "Grado", "oferta": "Otros", "valor": 31},
        {"nivel": "Pregrado", "oferta": "Otros", "valor": 4},
        {"nivel": "Grado", "oferta": "Otros", "valor": 6, "tipo": "NUEVOS INSCRIPTOS"},
    ])
    # 12 + 12 doctorates; the specialisations are the only master-level rows; 31 first degrees.
    assert {r.isced_level: r.graduates for r in register.by_level(rows).collect()} == {"ED6": 31, "ED7": 8, "ED8": 24}
    without = {r.isced_level: r.graduates for r in register.by_level(rows, include_especialidad=False).collect()}
    assert without.get("ED7") in (None, 0) and without["ED8"] == 24
    assert [(r.nivel_academ, r.graduates) for r in register.exclusions(rows).collect()] == [("Pregrado", 4)]


def test_condensed_register_counts_like_the_full_one(spark):
    # Made-up counts, with nulls, repeats, spelling variants, and a branch that only students have.
    master = {"nivel": "Posgrado", "oferta": "Maestría"}
    rows = reg(spark, [
        {**master, "valor": 5}, {**master, "valor": 5}, {**master, "valor": None}, {**master, "disc": None, "valor": 2},
        {**master, "rama": None, "valor": 1}, {**master, "disc": "E", "valor": None}, {**master, "anio": None, "valor": 4},
        {"nivel": "Posgrado", "oferta": "Especialidad", "disc": "S", "valor": 8}, {"nivel": "Grado", "oferta": "Otros", "valor": 3},
        {"nivel": "GRADO", "oferta": "Otros", "disc": "X", "valor": 9}, {"nivel": None, "oferta": None, "disc": "X", "valor": 9},
        {"nivel": "Grado", "oferta": "Otros", "disc": "X", "tipo": "ESTUDIANTES", "rama": "Q", "valor": 9},
        {"nivel": "Grado", "oferta": "Otros", "disc": "X", "tipo": None, "valor": 9},
    ])
    few = register.condensed(rows)
    found = lambda df: sorted(map(str, df.collect()))
    for specialised in (True, False):
        assert found(register.by_level(few, specialised)) == found(register.by_level(rows, specialised))
        assert found(register.mapped_disciplines(few, specialised).distinct()) == found(register.mapped_disciplines(rows, specialised).distinct())
    assert found(few.select("discip_ocde").distinct()) == found(rows.select("discip_ocde").distinct())
    assert few.count() < rows.count() and register.condensed(rows.limit(0)).count() == 0


def test_flow_selection_keeps_null_and_variant_levels(spark):
    rows = reg(spark, [{"nivel": None, "valor": 1}, {"nivel": "PREGRADO", "valor": 2}, {"nivel": "Pregrado", "valor": 3}])
    assert sorted(r.valor for r in register.select_kind(rows).collect()) == [1, 2]


CW_SCHEMA = "spu_disciplina string, spu_rama string, iscedf_narrow string, iscedf_label string, confianza string, nota string"


def test_crosswalk_keeps_years_apart_and_refuses_gaps(spark):
    # Made-up mapping: two crafts share field F021, one of them on a doubtful mapping.
    cw = spark.createDataFrame([
        ("Vidrio", "Arte", "F021", "x", "alta", None),
        ("Tapiz", "Arte", "F021", "x", "baja", "por confirmar"),
        ("Riego", "Agro", "F081", "x", "media", None),
    ], CW_SCHEMA)
    tidy = spark.createDataFrame([("Vidrio", 2018, "ED6", 7), ("Tapiz", 2018, "ED6", 5), ("Vidrio", 2019, "ED7", 2),
                                  ("Riego", 2019, "ED6", 9)],
                                 "spu_disciplina string, year int, isced_level string, graduates bigint")
    cells = lambda df: {(r.year, r.isced_level, r.iscedf_narrow): r.graduates for r in df.collect()}
    assert cells(crosswalk.apply(tidy, cw)) == {(2018, "ED6", "F021"): 12, (2019, "ED7", "F021"): 2, (2019, "ED6", "F081"): 9}
    # Without the doubtful mapping the 5 of Tapiz go; the certain ones alone also lose Riego.
    assert cells(crosswalk.apply(tidy, cw, min_confidence="media"))[(2018, "ED6", "F021")] == 7
    assert (2019, "ED6", "F081") not in cells(crosswalk.apply(tidy, cw, min_confidence="alta"))
    with pytest.raises(DataCheckError, match="1 rows"):
        crosswalk.apply(tidy, cw.where("spu_disciplina != 'Riego'"))


def test_crosswalk_rules(spark):
    cw = spark.createDataFrame([
        ("A", "Salud", "F091", "x", "alta", None),
        ("A", "Salud", "F091", "x", "alta", None),
        (None, "Salud", "F091", "x", "alta", None),
        ("B", "Otra", "F09", "x", "baja", " "),
        ("C", "Salud", "F092", "x", "dudosa", None),
    ], CW_SCHEMA)
    branches = spark.createDataFrame([("Salud",)], "branch string")
    found = sorted((r.spu_disciplina or "", r.rule) for r in crosswalk.validate(cw, branches).collect())
    assert found == sorted([("A", "duplicate_key"), ("A", "duplicate_key"), ("", "duplicate_key"),
                            ("B", "target_not_narrow"), ("B", "unknown_branch"), ("B", "baja_without_note"),
                            ("C", "unknown_confidence")])


PANEL_SCHEMA = "iso3 string, year int, isced_level string, iscedf_narrow string, graduates double, source string"


def test_ratio_ranking_adds_levels_and_needs_both_sides(spark):
    # Made-up panel: KIR's levels add up to 9 / 6; LOM has no engineering or science at all.
    p = spark.createDataFrame([
        ("KIR", 2019, "ED6", "F031", 4.0, "feed"), ("KIR", 2019, "ED7", "F023", 5.0, "feed"),
        ("KIR", 2019, "ED7", "F053", 6.0, "feed"),
        ("LOM", 2019, "ED6", "F022", 40.0, "feed"),
        ("MUR", 2019, "ED8", "F032", 3.0, "feed"), ("MUR", 2019, "ED8", "F072", 12.0, "feed"),
    ], PANEL_SCHEMA)
    got = [(r.position, r.iso3, r.ratio) for r in orientation.ratio_ranking(p).orderBy("position").collect()]
    assert got == [(1, "KIR", 1.5), (2, "MUR", 0.25)]


def test_extremes_and_sample(spark):
    rates = spark.createDataFrame([(f"C{i:02d}", float(i)) for i in range(39)], "iso3 string, per_1000 double")
    chosen = {r.iso3 for r in cross_section.extremes_and_sample(rates, 6, 6, "C20").collect()}
    middle = [f"C{i:02d}" for i in range(6, 33)][::4]
    assert chosen == {f"C{i:02d}" for i in list(range(6)) + list(range(33, 39))} | set(middle) | {"C20"}
    none_extreme = {r.iso3 for r in cross_section.extremes_and_sample(rates, 0, 6, None).collect()}
    assert none_extreme == {f"C{i:02d}" for i in range(0, 39, 6)}


def test_pair_ratio_total_is_ratio_of_sums(spark):
    g = reg(spark, [
        {"anio": 2020, "disc": "P", "nivel": "Grado", "valor": 10}, {"anio": 2020, "disc": "I", "nivel": "Grado", "valor": 4},
        {"anio": 2021, "disc": "I", "nivel": "Grado", "valor": 6},
    ])
    rows = {r.is_total: r for r in register_tables.pair_ratio(g, "P", "I").collect()}
    assert rows[False].year == 2020 and rows[False].ratio == 2.5
    assert rows[True].numerator == 10 and rows[True].denominator == 10 and rows[True].ratio == 1.0
    assert register_tables.pair_ratio(g.where(F.lit(False)), "P", "I").count() == 0


def test_index_starts_late_and_zero_base(spark):
    g = reg(spark, [
        {"anio": 2020, "tipo_univ": "A", "nivel": "Grado", "valor": 10},
        {"anio": 2021, "tipo_univ": "A", "nivel": "Grado", "valor": 15},
        {"anio": 2021, "tipo_univ": "B", "nivel": "Grado", "valor": 0},
        {"anio": 2022, "tipo_univ": "B", "nivel": "Grado", "valor": 5},
    ])
    got = {(r.anio, r.categoria): (r.indice, r.participacion) for r in register_tables.category_detail(g).collect()}
    assert got[(2021, "A")] == (150.0, 100.0)
    assert got[(2022, "B")][0] is None


def test_compare_period_top(spark):
    g = reg(spark, [{"anio": y, "disc": d, "nivel": "Grado", "valor": v}
                    for y, d, v in [(2018, "A", 5), (2019, "A", 5), (2020, "B", 9), (2021, "C", 1), (2022, "C", 1)]])
    got = [(r.discip_especif, r.early_sum, r.late_sum, r.position)
           for r in register_tables.compare_period_top(g, n=1, span=3).orderBy("position").collect()]
    assert got == [("B", 9, 9, 1), ("A", 10, 0, 2)]
    with pytest.raises(ValueError):
        register_tables.compare_period_top(g.where(F.col("anio") < 2020), n=1, span=3)


def test_top_n_never_exceeds_n_on_ties(spark):
    g = reg(spark, [{"disc": d, "nivel": "Grado", "valor": 5} for d in "ABCD"])
    top = register_tables.top_n_per_period(register_tables.rank_within_period(g), 2).collect()
    assert [(r.position, r.discip_especif, r.rank) for r in sorted(top, key=lambda r: r.position)] == [(1, "A", 1), (2, "B", 1)]


def test_zero_filled_composition(spark):
    p = spark.createDataFrame([
        ("AAA", 2020, "ED6", "F021", 30.0, "feed"), ("AAA", 2020, "ED6", "F031", 10.0, "feed"),
        ("BBB", 2020, "ED6", "F021", 0.0, "feed"), ("BBB", 2019, "ED6", "F031", 7.0, "feed"),
    ], PANEL_SCHEMA)
    got = {(r.iso3, r.broad): r.share for r in composition.broad_composition(p).collect()}
    assert got == {("AAA", "F02"): 75.0, ("AAA", "F03"): 25.0, ("BBB", "F02"): None, ("BBB", "F03"): None}


LINE_SCHEMA = ("file_id bigint, file_name string, landed_at timestamp_ntz, dataflow string, freq string, unit string, "
               "isced11 string, iscedf13 string, sex string, geo string, time_period string, obs_value string, "
               "obs_flag string")


def _line(fid, name, geo, code, year, value):
    from datetime import datetime

    return (fid, name, datetime(2024, 1, 1 + fid), "FEED", "A", "NR", "ED6", code, "T", geo, year, value, None)


def test_newer_snapshot_replaces_older_whole(spark):
    old, new = "grad_field__aaaaaaaaaa__20240101T1000.csv", "grad_field__aaaaaaaaaa__20240301T1000.csv"
    lines = spark.createDataFrame([
        _line(1, old, "AA", "F011", "2020", "5"), _line(1, old, "AA", "F012", "2020", "7"),
        _line(2, new, "AA", "F011", "2020", "6"), _line(2, new, "AA", "F011", "2020", "6"),
        _line(3, new, "AA", "F011", "2020", "6"),
    ], LINE_SCHEMA)
    obs = feed.observations(lines).collect()
    assert [(r.iscedf13, r.graduates) for r in obs] == [("F011", 6.0)]
    summary = feed.snapshot_summary(lines).collect()[0]
    assert (summary.landings, summary.lines, summary.older_snapshots) == (2, 1, 1)


def test_non_year_fails(spark):
    lines = spark.createDataFrame([_line(1, "grad_field__bbbbbbbbbb__20240101T1000.csv", "AA", "F011", "20x0", "1")],
                                  LINE_SCHEMA)
    with pytest.raises(Exception):
        feed.observations(lines).collect()


def test_slice_rejects_unknown_dimension(spark):
    obs = spark.createDataFrame([], "geo string, year int, isced_level string, iscedf13 string, sex string")
    with pytest.raises(ValueError):
        feed.slice_observations(obs, colour="red")
    assert feed.slice_observations(obs, geo=[]).count() == 0


def _page(page_id, indicator, date, pages, records):
    body = json.dumps([{"page": 1, "pages": pages, "per_page": 50, "total": len(records)}, records])
    from datetime import datetime

    return (page_id, indicator, f"ind_{indicator}__all__{date}.json", datetime(2024, 1, 1), body)


def test_indicator_pages_quarantine_and_codes(spark):
    rec = lambda iso3, d, v: {"countryiso3code": iso3, "date": d, "value": v, "country": {"id": "AA", "value": "x"}}
    pages = spark.createDataFrame([
        _page(1, "POP.TOTL.X", "20240101", 1, [rec("AAA", "2020", 10), rec("", "2020", 3), rec("WLD", "2020", None)]),
        _page(2, "GDPPC.CUR.X", "20240101", 1, [rec("AAA", "2020", 1.5)]),
        _page(3, "GDPPC.CUR.X", "20240201", 2, [rec("AAA", "2020", 2.5)]),
    ], "page_id bigint, indicator string, file_name string, landed_at timestamp_ntz, body string")
    got = sorted((r.indicator, r.iso3, r.value) for r in indicators.indicator_values(pages).collect())
    assert got == [("POP.TOTL.X", "AAA", 10.0), ("POP.TOTL.X", "WLD", None)]
    assert [r.page_id for r in indicators.quarantined_pages(pages).collect()] == [3]


def test_bodies_of_outdated_pages_are_not_shuffled(spark):
    rec = {"countryiso3code": "AAA", "date": "2020", "value": 10}
    pages = spark.createDataFrame([_page(1, "POP.TOTL.X", "20240101", 1, [rec]), _page(2, "POP.TOTL.X", "20240201", 1, [rec | {"value": 11}])],
                                  "page_id bigint, indicator string, file_name string, landed_at timestamp_ntz, body string")
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as when sizes are unknown
    try:
        values = indicators.indicator_values(pages)
        assert "SortMergeJoin" not in values._jdf.queryExecution().executedPlan().toString()
        assert [r.value for r in values.collect()] == [11.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)


def test_hdi_columns_and_values(spark):
    wide = spark.createDataFrame([("AAA", "1", "0.5", "..", "", "0.7")],
                                 "iso3 string, hdi_rank_2021 string, hdi_2020 string, hdi_2021 string, hdi_2022 string, "
                                 "hdi_2023 string")
    got = sorted((r.year, r.hdi) for r in hdi.hdi_long(wide).collect())
    assert got == [(2020, 0.5), (2023, 0.7)]
