"""File readers: SDMX-CSV by header, Latin-1 wide CSV, and the register fallback."""

from __future__ import annotations

import os
import tempfile

import pytest

from edupanel.functions.checks import DataCheckError
from edupanel.plans import register as register_plans
from edupanel.sources import feed, hdi, register


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_sdmx_csv_binds_columns_by_header(spark):
    landing = tempfile.mkdtemp(prefix="edupanel-sdmx-")
    # Columns in an unusual order, with an extra one, to show binding by name.
    _write(f"{landing}/grad_field__abcdef0123__20240101T1000.csv",
           "OBS_VALUE,geo,TIME_PERIOD,LAST UPDATE,DATAFLOW,freq,unit,isced11,iscedf13,sex,OBS_FLAG\n"
           "12,AA,2020,x,FEED,A,NR,ED6,F011,T,\n"
           ":,AA,2021,x,FEED,A,NR,ED6,F011,T,c\n"
           "12,AA,2020,x,FEED,A,NR,ED6,F011,T,\n")
    lines = feed.read_sdmx_csv(spark, landing)
    obs = sorted((r.year, r.graduates, r.flag) for r in feed.observations(lines).collect())
    assert obs == [(2020, 12.0, None), (2021, None, "c")]
    assert {r.fingerprint for r in feed.observations(lines).collect()} == {"abcdef0123"}


def test_sdmx_csv_requires_the_observation_columns(spark):
    landing = tempfile.mkdtemp(prefix="edupanel-sdmx-")
    _write(f"{landing}/grad_field__abcdef0123__20240101T1000.csv", "geo,TIME_PERIOD\nAA,2020\n")
    with pytest.raises(DataCheckError):
        feed.read_sdmx_csv(spark, landing)


def test_latin1_wide_csv(spark):
    folder = tempfile.mkdtemp(prefix="edupanel-hdi-")
    _write(f"{folder}/hdi.csv", "iso3,country,hdi_rank_2021,hdi_2020,hdi_2021\nAAA,Côte,3,0.5,..\n", "latin-1")
    wide = hdi.read_wide_csv(spark, f"{folder}/hdi.csv")
    assert wide.first()["country"] == "Côte"
    assert [(r.year, r.hdi) for r in hdi.hdi_long(wide).collect()] == [(2020, 0.5)]


def test_register_fallback_branches(spark, small_dir):
    kind, _ = register.register_source(spark, None, None)
    assert kind == "none"
    folder = tempfile.mkdtemp(prefix="edupanel-tidy-")
    _write(f"{folder}/tidy.csv", "spu_disciplina,year,isced_level,graduates\nMedicina,2020,ED6,10\n")
    kind, df = register.register_source(spark, f"{folder}/missing.parquet", f"{folder}/tidy.csv")
    assert kind == "tidy" and df.collect()[0].graduates == 10
    raw = register_plans.register_source_fallback(spark, small_dir)
    assert {r.input_kind for r in raw.select("input_kind").distinct().collect()} == {"raw"}
    assert raw.count() == register_plans.register_by_level(spark, small_dir).count()


def test_register_requires_columns(spark):
    df = spark.createDataFrame([(2020, "x")], "anio int, tipo_univ string")
    with pytest.raises(DataCheckError):
        register.ingest_register(df)


def test_sdmx_csv_files_with_different_column_orders(spark, tmp_path):
    # Made-up extracts: the second one swaps columns and adds one.
    (tmp_path / "grad_field__aaaaaaaaaa__20240101T1000.csv").write_text(
        "DATAFLOW,freq,unit,isced11,iscedf13,sex,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG\n"
        "FEED:GRAD_FIELD(1.0),A,NR,ED6,F011,T,AA,2020,5,\n")
    (tmp_path / "grad_field__bbbbbbbbbb__20240101T1000.csv").write_text(
        "geo,LAST UPDATE,TIME_PERIOD,OBS_VALUE,DATAFLOW,freq,unit,isced11,iscedf13,sex,OBS_FLAG\n"
        "BB,01/01/24,2021,7,FEED:GRAD_FIELD(1.0),A,NR,ED7,F021,F,p\n")
    rows = feed.read_sdmx_csv(spark, str(tmp_path)).orderBy("geo").collect()
    assert [(r.geo, r.time_period, r.obs_value, r.isced11, r.iscedf13, r.sex, r.obs_flag, r.dataflow) for r in rows] == [
        ("AA", "2020", "5", "ED6", "F011", "T", None, "FEED:GRAD_FIELD(1.0)"),
        ("BB", "2021", "7", "ED7", "F021", "F", "p", "FEED:GRAD_FIELD(1.0)")]


def test_current_lines_of_sdmx_csv_files(spark, tmp_path):
    # Made-up extracts: the older one is outdated, and a later one holds no line.
    header = "DATAFLOW,freq,unit,isced11,iscedf13,sex,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG\n"
    for day, text in (("01", "F,A,NR,ED6,F011,T,AA,2020,5,\n"), ("02", 'F,A,NR,ED6,F011,T,AA,2020,"6",p\n\n'), ("03", "")):
        (tmp_path / f"grad_field__aaaaaaaaaa__202401{day}T1000.csv").write_text(header + text)
    current = feed.read_sdmx_csv(spark, str(tmp_path), current_only=True)
    expected = feed.current_snapshot_lines(feed.read_sdmx_csv(spark, str(tmp_path)))
    assert [r.obs_value for r in current.collect()] == ["6"]
    assert current.select(sorted(current.columns)).collect() == expected.select(sorted(expected.columns)).collect()
    (tmp_path / "grad_field__aaaaaaaaaa__20230101T1000.csv").write_text("F,A,NR,ED6,F011,T,AA,2020,5,\n")
    with pytest.raises(Exception, match="no SDMX-CSV header"):
        feed.read_sdmx_csv(spark, str(tmp_path), current_only=True).collect()
