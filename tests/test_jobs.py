"""The publishing jobs: written tables read back equal to the queries, manifests count them."""

from __future__ import annotations

import os
import tempfile

import pytest

from edupanel.plans import comparative, inputs, jobs, panel
from edupanel.sinks.publish import Table, current_manifest, new_version, publish_bundle, run_concurrently
from oracle import same_rows


def test_panel_job_round_trip_and_manifest(spark, small_dir):
    out = tempfile.mkdtemp(prefix="edupanel-job-")
    published = jobs.build_panel_job(spark, small_dir, out).collect()
    assert published == current_manifest(spark, out).collect()
    manifest, paths = ({r.table_name: r[name] for r in published} for name in ("rows", "path"))
    expected = panel.build_panel(spark, small_dir)
    written = spark.read.parquet(paths["panel"]).select(*expected.columns)
    ok, msg = same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in expected.collect()])
    assert ok, msg
    assert manifest["panel"] == expected.count()
    assert manifest["orientation_ratio_ranking"] == comparative.orientation_ratio_ranking(spark, small_dir).count()
    assert set(manifest) == set(jobs.PANEL_DESCRIPTIONS)
    header = spark.read.text(f"{os.path.dirname(paths['panel'])}/csv/coverage").first()[0]
    assert header.startswith("iso3,celdas_broad")


def test_register_report_publishes_every_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="edupanel-report-")
    manifest = jobs.register_report(spark, small_dir, out).collect()
    assert len(manifest) == 12 and all(r.rows > 0 for r in manifest)


def test_concurrent_writes_keep_order_and_raise_failures(spark):
    assert run_concurrently([lambda i=i: i * i for i in range(7)], parallelism=3) == [i * i for i in range(7)]

    def broken():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        run_concurrently([lambda: 1, broken, lambda: 3])

    out = tempfile.mkdtemp(prefix="edupanel-bundle-")
    tables = [Table(f"t{i}", spark.range(i), f"table of {i} rows") for i in range(6)]
    manifest = publish_bundle(spark, tables, out, parallelism=4).collect()
    assert [(r.table_name, r.rows) for r in manifest] == [(f"t{i}", i) for i in range(6)]
    assert [spark.read.parquet(f"{out}/t{i}").count() for i in range(6)] == list(range(6))


def test_shared_tables_are_published_where_they_lie(spark, small_dir):
    manifest = {r.table_name: r for r in jobs.build_panel_job(spark, small_dir).collect()}
    for name, table in (("panel", inputs.panel_table), ("indicators", inputs.indicators_table), ("enriched_panel", inputs.enriched_table)):
        shared = table(spark, small_dir)
        assert (manifest[name].path, manifest[name].rows) == (shared.path, shared.rows) and shared.rows == shared.frame.count()


def test_a_stopped_run_leaves_the_version_before_it(spark, tmp_path):
    out = str(tmp_path / "published")
    with pytest.raises(FileNotFoundError):
        current_manifest(spark, out)
    publish_bundle(spark, [Table("t", spark.range(3), "three rows")], new_version(out))
    broken = spark.range(5).selectExpr("CASE WHEN id = 4 THEN raise_error('stopped') ELSE id END AS id")
    with pytest.raises(Exception, match="stopped"):
        publish_bundle(spark, [Table("u", spark.range(1), "written"), Table("t", broken, "stopped")], new_version(out))
    row = current_manifest(spark, out).first()
    assert (row.table_name, row.rows, spark.read.parquet(row.path).count()) == ("t", 3, 3)
    publish_bundle(spark, [Table("t", spark.range(4), "four rows")], new_version(out))
    assert current_manifest(spark, out).first().rows == 4
