"""The fact's history and the delivered marts against full builds from what had arrived."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from wattwise.functions.numeric import round_half_up
from wattwise.operators import fact_history, flows, reports, text_exports
from wattwise.plans import deliveries, queries
from wattwise.plans.deliveries import DeliveredMarts, delivered_hours
from wattwise.plans.layers import layers_for
from wattwise.sources.tables import EXPORT_FILES, FLOW_RESPONSES, MARKET_AREAS, read_table


def fact_on(spark, tables, date):
    """The fact from the rows received by the end of a date, built in full."""
    received = F.to_date("received_at") <= F.lit(date)
    lines = text_exports.delivered_lines(read_table(spark, tables, EXPORT_FILES).filter(received))
    hours = text_exports.true_hours(text_exports.counting_lines(lines))
    last = hours.groupBy("dataset", "area_code", "hour_utc").agg(F.max("line_no").alias("line_no"))
    hours = hours.join(last, last.columns)
    wide = {d: text_exports.wide_table(hours, d, text_exports.measure_names(hours, d)) for d in ("generation", "prices")}
    where = ["area_code", "file_id", "line_no"]
    figures = {
        d: hours.select("area_code", "hour_utc", "file_id", "line_no").join(wide[d], where).select("area_code", "hour_utc", column)
        for d, column in (("generation", "renewable_share_pct"), ("prices", "market_area_eur_mwh"))
    }
    responses = read_table(spark, tables, FLOW_RESPONSES).filter(received)
    documents = flows.chosen_documents(flows.requested_responses(responses, read_table(spark, tables, MARKET_AREAS)))
    totals = flows.hourly_totals(flows.hourly_flows(flows.flow_points(documents)))
    price = F.col("market_area_eur_mwh")
    fact = figures["generation"].join(figures["prices"].filter(price > -500), ["area_code", "hour_utc"])
    return fact.join(totals, ["area_code", "hour_utc"], "left").select(
        "area_code", "hour_utc",
        *[round_half_up(c, 2) for c in (price, "renewable_share_pct", "total_exports_mwh", "total_imports_mwh")],
    )


def test_history_gives_the_fact_of_any_past_date(spark, sf001):
    history = queries.fact_history(spark, sf001)
    days = [r[0] for r in read_table(spark, sf001, EXPORT_FILES).select(F.to_date("received_at")).distinct().collect()]
    for date in (min(days), sorted(days)[len(days) // 2], max(days) + dt.timedelta(days=60)):
        assert_same_rows(spark_rows(fact_history.as_of(history, date)), spark_rows(fact_on(spark, sf001, date)), abs_tol=1e-6)
    assert history.filter("known_until <= known_from").isEmpty()
    assert history.groupBy("area_code", "hour_utc", "known_from").count().filter("count > 1").isEmpty()
    assert history.filter("known_until is not null").count() > 0


def test_history_grows_by_what_arrives(spark, sf0001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    for name in (MARKET_AREAS, "generation_exports", "price_exports", "zones"):
        read_table(spark, sf0001, name).write.parquet(f"{landing}/{name}.parquet")
    early = F.to_date("received_at") < F.lit(dt.date(2024, 7, 9))
    seen = []
    for rows in (early, ~early):
        for name in (EXPORT_FILES, FLOW_RESPONSES):
            read_table(spark, sf0001, name).filter(rows).write.mode("append").parquet(f"{landing}/{name}.parquet")
        seen.append(spark_rows(queries.fact_history(spark, landing)))
    assert_same_rows(seen[1], spark_rows(queries.fact_history(spark, sf0001)))
    closed = [row for row in seen[0] if row[3] is not None]
    assert set(closed) <= set(seen[1])  # later arrivals never change what was replaced before
    table = deliveries.PartTable(spark, f"{layers_for(spark, landing).root}/fact_history", deliveries.DAY)
    before = table.changes()
    queries.fact_history(spark, landing)
    assert table.changes() == before


@pytest.mark.parametrize("dates", [3])
def test_marts_equal_a_full_build_after_each_delivery(spark, data_root, scratch_dir, dates):
    files = read_table(spark, f"{data_root}/odd", EXPORT_FILES)
    day = F.to_date("received_at")
    last = sorted(r[0] for r in files.select(day).distinct().collect())[-dates:]
    marts = DeliveredMarts(spark, f"{scratch_dir}/marts")
    for until in last:
        marts.add(files.filter((day <= F.lit(until)) & (day > F.lit(until) - 1) if until != last[0] else day <= F.lit(until)))
        lines = text_exports.counting_lines(text_exports.delivered_lines(files.filter(day <= F.lit(until))))
        hourly = delivered_hours(lines)
        assert_same_rows(spark_rows(marts.profile_mart()), spark_rows(reports.share_price_profile(hourly)), abs_tol=1e-9)
        want = reports.daily_summary(hourly)
        assert_same_rows(spark_rows(marts.daily.rows().select(want.columns)), spark_rows(want))
    before = marts.daily.changes(), marts.lines.changes()
    marts.add(files.filter(day == F.lit(last[-1])))
    assert (marts.daily.changes(), marts.lines.changes()) == before
    touched = marts.hours.parts().groupBy("change").count().orderBy("change").collect()
    assert len(touched) > 1  # days that no later file touched keep their first files


def test_line_changes_sort_figures_instead_of_lines(spark, capsys):
    lines = spark.createDataFrame(
        [], "dataset string, area_code string, file_id long, line_no long, received_at timestamp, interval_start_utc timestamp, cells map<string, string>"
    )
    fact_history.line_changes(lines).explain()
    assert "max_by(cells" not in capsys.readouterr().out
