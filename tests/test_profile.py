"""The sketch profile against the exact one: medians within 1% in rank, distincts within 5%."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from edupanel.operators import profile
from edupanel.plans import comparative, inputs


def _within_bounds(exact_rows, approx_rows, values_by_column):
    exact = {r["column_name"]: r for r in exact_rows}
    approx = {r["column_name"]: r for r in approx_rows}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        for k in ("count", "missing", "min", "max"):
            assert a[k] == e[k], (name, k)
        if e["mean"] is None:
            assert a["mean"] is None
        else:
            assert abs(a["mean"] - e["mean"]) <= 1e-9 * max(1.0, abs(e["mean"])), name
        values = sorted(v for v in values_by_column[name] if v is not None)
        n = len(values)
        if n == 0:
            assert a["median"] is None
            continue
        true_rank = (n + 1) / 2
        lo = sum(1 for v in values if v < a["median"]) + 1
        hi = sum(1 for v in values if v <= a["median"])
        # Some rank the approximate median occupies is within 1% of n of the true middle rank.
        assert lo - 0.01 * n - 1 <= true_rank <= hi + 0.01 * n + 1, (name, a["median"], e["median"])
        distinct = len(set(v + 0.0 for v in values))
        assert abs(a["distinct"] - distinct) <= 0.05 * distinct, (name, a["distinct"], distinct)


def test_sketch_profile_on_made_up_values(spark):
    # Made-up values for the test: a skewed column with many repeats, nulls, -0.0 and a
    # column with a single distinct value.
    rng = random.Random(7)
    rows = []
    for i in range(20_000):
        skewed = 0.0 if i % 3 == 0 else float(rng.randint(1, 5_000))
        rows.append((skewed if i % 17 else None, -0.0 if i % 2 else 0.0, float(i)))
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in ("skewed", "zeros", "seq")])
    df = spark.createDataFrame(rows, schema)
    cols = ["skewed", "zeros", "seq"]
    exact = profile.profile_numeric(df, cols).collect()
    approx = profile.approx_profile_numeric(df, cols).collect()
    _within_bounds(exact, approx, {c: [r[i] for r in rows] for i, c in enumerate(cols)})


def test_sketch_profile_of_the_enriched_panel(spark, small_dir):
    enriched = inputs.enriched(spark, small_dir)
    cols = comparative.NUMERIC_COLUMNS
    values = {c: [r[c] for r in enriched.select(*cols).collect()] for c in cols}
    _within_bounds(comparative.profile_numeric(spark, small_dir).collect(),
                   comparative.approx_profile_numeric(spark, small_dir).collect(), values)
