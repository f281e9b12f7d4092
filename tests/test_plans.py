"""Physical plans: no Python in batch jobs, limits and filters where expected."""

from __future__ import annotations

import pytest

from wattwise.operators import flows
from wattwise.plans import queries
from wattwise.plans.layers import layers_for

BATCH_QUERIES = [
    "merit_order",
    "daily_summary",
    "share_price_profile",
    "cheapest_hours",
    "most_expensive_hours",
    "negative_price_runs",
    "approx_price_quantiles",
    "market_fact_build",
    "flow_points",
    "flows_hourly_total",
    "flow_response_triage",
    "response_versions",
    "export_day_completeness",
    "local_time_to_utc",
]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_batch_plans(spark, sf0001, capsys, name):
    plan = plan_of(getattr(queries, name)(spark, sf0001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_top_hours_limit_per_area(spark, sf0001, capsys):
    plan = plan_of(queries.cheapest_hours(spark, sf0001), capsys)
    assert "WindowGroupLimit" in plan


def test_latest_response_limited_before_shuffle(spark, sf0001, capsys):
    layers = layers_for(spark, sf0001)
    plan = plan_of(flows.latest_response(layers.responses()), capsys)
    # the partial limit runs in the map tasks, the final one after the exchange
    assert "row_number(), 1, Partial" in plan
    assert "row_number(), 1, Final" in plan


def test_reports_read_only_needed_columns(spark, sf0001, capsys):
    plan = plan_of(queries.merit_order(spark, sf0001), capsys)
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "biomass_mwh" not in schema and "price_eur_mwh" in schema
