"""Reports without reference SQL: checked against brute force or made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from wattwise.operators import diagnostics, flows, reports
from wattwise.plans import queries


def test_price_quantiles_within_rank_tolerance(spark, sf001):
    mart = queries.hourly_mart(spark, sf001)
    prices = defaultdict(list)
    for r in mart.select("area_code", "renewable_share_bucket", "price_eur_mwh").collect():
        prices[(r.area_code, r.renewable_share_bucket)].append(r.price_eur_mwh)
    rows = queries.approx_price_quantiles(spark, sf001).collect()
    assert len(rows) == len(prices)
    for r in rows:
        values = sorted(prices[(r.area_code, r.renewable_share_bucket)])
        n = len(values)
        assert r.hours == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.05, r.p05_price), (0.5, r.p50_price), (0.95, r.p95_price)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (q, got)
            assert min(abs(k - exact) for k in ranks) <= tol, (q, got)


def test_repeated_autumn_hour_gets_two_instants(spark):
    raw = spark.createDataFrame(
        [
            ("A", "Oct 27, 2024 1:00 AM", "Oct 27, 2024 2:00 AM", "1"),
            ("A", "Oct 27, 2024 2:00 AM", "Oct 27, 2024 3:00 AM", "2"),
            ("A", "Oct 27, 2024 2:00 AM", "Oct 27, 2024 3:00 AM", "3"),
            ("A", "Oct 27, 2024 2:00 AM", "Oct 27, 2024 3:00 AM", "3"),
            ("A", "Jul 1, 2024 12:00 PM", "Jul 1, 2024 1:00 PM", "4"),
        ],
        "area_code string, start_date string, end_date string, x_mwh_calculated_resolutions string",
    ).coalesce(1)
    got = sorted(
        (r.local_start, r.interval_start_utc, r.utc_offset_minutes, r.copies)
        for r in diagnostics.local_to_utc(raw, "t").collect()
    )
    t = dt.datetime
    assert got == [
        (t(2024, 7, 1, 12), t(2024, 7, 1, 10), 120, 1),
        (t(2024, 10, 27, 1), t(2024, 10, 26, 23), 120, 1),
        (t(2024, 10, 27, 2), t(2024, 10, 27, 0), 120, 1),
        (t(2024, 10, 27, 2), t(2024, 10, 27, 1), 60, 2),
    ]


@pytest.fixture
def dims(spark):
    # made-up zones and one area whose list holds an unknown code and a silent one
    zones = spark.createDataFrame(
        [("ZHB", "E1", "Hub", 1.0, 2.0, True), ("ZAA", "E2", "Aa", 3.0, 4.0, False),
         ("ZBB", "E3", "Bb", 5.0, 6.0, False), ("ZLG", "E4", "Silent", 7.0, 8.0, False)],
        "zone_code string, eic_code string, zone_name string, latitude double, longitude double, is_hub boolean",
    )
    areas = spark.createDataFrame(
        [("A1", "EA", "Area", 10.0, 20.0, ["ZHB", "ZAA", "ZBB", "ZUN", "ZLG", "ZHB"])],
        "area_code string, eic_code string, area_name string, latitude double, longitude double, neighbors array<string>",
    )
    return zones, areas


def test_edges_and_neighbors_without_data(spark, dims):
    zones, areas = dims
    h = dt.datetime(2024, 7, 1)
    hourly = spark.createDataFrame(
        [("A1", h, "ZHB", 1000.0, 0.0), ("A1", h, "ZAA", 0.0, 500.0), ("A1", h, "ZBB", 5.0, 5.0),
         ("A1", h, "ZUN", 7.0, 0.0)],
        "area_code string, hour_utc timestamp, neighbor string, total_exports_mwh double, total_imports_mwh double",
    )
    avg = flows.neighbor_avg_net_flow(hourly, zones)
    assert {r.neighbor for r in avg.collect()} == {"ZHB", "ZAA", "ZBB"}
    edges = {r.neighbor: (r.width, r.flow_direction, r.to_latitude, r.from_latitude) for r in flows.flow_map_edges(avg, areas, zones).collect()}
    assert edges == {
        "ZHB": (10.0, "export", 1.0, 10.0),
        "ZAA": (5.0, "import", 3.0, 10.0),
        "ZBB": (1.0, "import", 5.0, 10.0),
    }
    silent = {(r.neighbor, r.zone_name) for r in flows.neighbors_without_data(areas, zones, hourly).collect()}
    assert silent == {("ZLG", "Silent")}
    grid = flows.request_grid(areas, zones, dt.date(2024, 7, 1), dt.date(2024, 7, 2)).collect()
    assert len(grid) == 5 * 2
    assert {r.out_domain for r in grid if r.neighbor == "ZUN" and r.direction == "A1_to_ZUN"} == {None}
    top = [(r.flow_rank, r.neighbor) for r in reports.top_neighbors_by_flow(avg).orderBy("flow_rank").collect()]
    assert top == [(1, "ZHB"), (2, "ZAA"), (3, "ZBB")]


def test_all_zero_flows_give_width_one(spark, dims):
    zones, areas = dims
    avg = spark.createDataFrame(
        [("A1", "ZAA", "Aa", 0.0), ("A1", "ZBB", "Bb", 0.0)],
        "area_code string, neighbor string, zone_name string, avg_net_flow_mwh double",
    )
    assert {r.width for r in flows.flow_map_edges(avg, areas, zones).collect()} == {1.0}


def test_negative_runs_break_on_missing_hour(spark):
    t = dt.datetime(2024, 10, 27, 0)
    hours = [t, t + dt.timedelta(hours=1), t + dt.timedelta(hours=3), t + dt.timedelta(hours=3)]
    df = spark.createDataFrame(
        [("A", h, p) for h, p in zip(hours, [-1.0, -2.555, -3.0, 4.0])],
        "area_code string, interval_start_utc timestamp, price_eur_mwh double",
    )
    got = sorted((r.run_start, r.run_end, r.hours, r.min_price_eur_mwh) for r in reports.negative_price_runs(df).collect())
    assert got == [(hours[0], hours[1], 2, -2.56), (hours[2], hours[2], 1, -3.0)]


def test_check_unique_finds_repeated_local_hours(spark, sf001):
    found = queries.check_unique(spark, sf001).filter(F.col("relation") == "hourly_mart").collect()
    mart = queries.hourly_mart(spark, sf001)
    dup = mart.groupBy("area_code", "interval_start_utc").count().filter("count > 1")
    assert len(found) == dup.count()
    assert all(len(r.key_value) == 19 for r in found)
