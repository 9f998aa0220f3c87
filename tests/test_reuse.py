"""Shared tables: written once per application, rebuilt when an input changes."""

from __future__ import annotations

import os
import shutil
import tempfile

from edupanel.plans import inputs, reuse


def _copy_tables(src_dir: str, names: list[str]) -> str:
    dst = tempfile.mkdtemp(prefix="edupanel-reuse-")
    for name in names:
        src = os.path.join(src_dir, f"{name}.parquet")
        dst_path = os.path.join(dst, f"{name}.parquet")
        if os.path.isdir(src):
            shutil.copytree(src, dst_path)
        else:
            shutil.copyfile(src, dst_path)
    return dst


def test_written_once_builds_once_and_rebuilds_on_change(spark, small_dir):
    tables_dir = _copy_tables(small_dir, ["geo_codes"])
    calls = []

    def build():
        calls.append(1)
        return inputs.geo_codes(spark, tables_dir).select("geo", "iso3")

    first = reuse.written_once(spark, "geo_test", tables_dir, ["geo_codes"], build)
    second = reuse.written_once(spark, "geo_test", tables_dir, ["geo_codes"], build)
    assert len(calls) == 1
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.count() == inputs.geo_codes(spark, tables_dir).count()

    # Replace the input with fewer rows: the signature changes and the table is rebuilt.
    path = os.path.join(tables_dir, "geo_codes.parquet")
    fewer = inputs.geo_codes(spark, tables_dir).limit(3).toPandas()
    if os.path.isdir(path):
        shutil.rmtree(path)
    else:
        os.remove(path)
    fewer.to_parquet(path, index=False)
    third = reuse.written_once(spark, "geo_test", tables_dir, ["geo_codes"], build)
    assert len(calls) == 2
    assert third.count() == 3


def test_shared_panel_equals_fresh_build(spark, small_dir):
    shared = inputs.panel(spark, small_dir)
    fresh = inputs.build_panel_frame(spark, small_dir)
    assert shared.columns == fresh.columns
    assert sorted(shared.collect()) == sorted(fresh.collect())


def test_second_panel_does_not_read_the_register_again(spark, small_dir):
    inputs.register_fields(spark, small_dir)
    strict = inputs.register_fields_frame(spark, small_dir, include_especialidad=False)
    assert strict.count() > 0 and not [f for f in strict.inputFiles() if "register_rows" in f]
