"""Plan shape of the relational datasets: no nested-loop or Cartesian join,
no Python evaluation, and promotion filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from ringside import datasets as D

RELATIONAL = [
    "processed_events_velmora", "processed_events_kestrel", "processed_payload_results", "processed_results_tidewater",
    "linked_velmora", "linked_brasswing", "linked_tidewater", "linked_kestrel", "combat_catalogue",
    "linkage_audit", "unmatched_events", "linkage_rule_stats", "shared_link_keys", "orphan_result_names",
    "fighter_records", "rematches", "promotion_year_summary", "attendance_change_by_promotion",
    "finish_method_shares", "card_section_counts", "busiest_venues_top10", "venue_location_conflicts",
    "market_year_change", "fight_null_profile", "result_table_widths", "approx_distinct_fighters",
]


@pytest.mark.parametrize("name", RELATIONAL)
def test_plan_has_no_nested_loop_or_python(spark, data_dir, name):
    plan = getattr(D, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_promotion_filter_reaches_the_scan(spark, data_dir):
    df = D.processed_results_tidewater(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(promotion,TDW)" in plan
    assert "unnamed_8" not in plan.split("ReadSchema:")[1].split("\n")[0]
