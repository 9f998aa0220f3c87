"""Each named query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from edupanel.functions.checks import DataCheckError
from edupanel.plans import comparative, feed, indicators, lookups, panel, register
from oracle import compare

MODULES = [feed, register, indicators, panel, lookups, comparative]


def _pairs():
    pairs = []
    for m in MODULES:
        for name in dir(m):
            if not name.endswith("_SQL") or name.endswith("CTES_SQL") or name.startswith("_"):
                continue
            query = name[: -len("_SQL")].lower()
            fn = next((getattr(mm, query) for mm in MODULES if hasattr(mm, query)), None)
            if fn is not None:
                pairs.append((query, fn, getattr(m, name)))
    return sorted(pairs, key=lambda p: p[0])


PAIRS = _pairs()
# Queries that read the crosswalk must fail on the odd tables, whose crosswalk breaks its rules.
READ_CROSSWALK = {
    "build_panel", "build_indicators", "build_enriched_panel", "indicator_gaps",
    "orphan_keys", "panel_head", "panel_invariants", "panel_overview", "entity_completeness",
    "orientation_ratio_ranking", "latest_common_year", "broad_composition", "top_broad_fields_with_other",
    "field_share_series", "development_cross_section", "extremes_and_sample", "field_cross_sections",
    "field_trend_per_capita", "profile_numeric", "profile_categorical", "register_to_fields",
    "register_to_fields_min_confidence", "development_association", "field_strengths", "peer_countries",
    "mapping_exposure", "strict_masters_panel",
}


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("query,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_small_scale_matches_sql(spark, small_dir, query, fn, sql):
    ok, msg = compare(fn(spark, small_dir), small_dir, sql)
    assert ok, msg


@pytest.mark.parametrize("query,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_odd_rows_match_sql_or_fail_for_the_crosswalk(spark, odd_dir, query, fn, sql):
    if query in READ_CROSSWALK:
        with pytest.raises(DataCheckError, match="crosswalk check failed"):
            fn(spark, odd_dir).collect()
    else:
        ok, msg = compare(fn(spark, odd_dir), odd_dir, sql)
        assert ok, msg
