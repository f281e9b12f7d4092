"""Text deliveries made up for the test: byte-order mark, quotes, corrections, broken lines."""

from __future__ import annotations

import datetime as dt

from wattwise.operators import text_exports as te
from wattwise.plans import queries

HEAD = "\ufeffStart date;End date;Biomass [MWh] Calculated resolutions;Wind offshore [MWh] Calculated resolutions;Nuclear [MWh] Calculated resolutions"


def line(day, hour, *cells):
    return ";".join((f"Jul {day}, 2024 {hour}:00 AM", "x", *cells))


def test_latest_delivery_of_each_day_counts(spark):
    quoted = ";".join(f'"{part}"' for part in line(2, 1, "9.00", "1.00", "-").split(";"))
    first = "\n".join([HEAD, line(1, 1, "1,000.50", "-", "2.00"), line(2, 1, "5.00", "1.00", "2.00"), "broken;line", "soon;x;1;2;3", ""])
    second = "\r\n".join([HEAD.replace("\ufeff", ""), quoted])
    prices = "Start date;End date;∅ Neighbours [€/MWh] Calculated resolutions;Old [€/MWh] Calculated resolutions\n" + line(1, 1, "-5.25", "-")
    files = spark.createDataFrame(
        [(1, "A", "generation", dt.datetime(2024, 7, 3), first), (2, "A", "generation", dt.datetime(2024, 7, 4), second), (3, "A", "prices", dt.datetime(2024, 7, 3), prices)],
        "file_id long, area_code string, dataset string, received_at timestamp, body string",
    )
    lines = te.delivered_lines(files)
    assert {(r.file_id, r.line_no) for r in lines.filter("cells is null").collect()} == {(1, 4), (1, 5)}
    counting = te.counting_lines(lines)
    found = {}
    for dataset in (te.GENERATION, te.PRICES):
        for r in te.long_table(te.wide_table(counting, dataset, te.measure_names(lines, dataset))).collect():
            found[r.file_id, r.line_no, r.column_name] = r.value
    assert found == {
        (1, 2, "biomass_mwh"): 1000.5, (1, 2, "wind_offshore_mwh"): None, (1, 2, "nuclear_mwh"): 2.0,
        (1, 2, "total_renewable_mwh"): 1000.5, (1, 2, "total_generation_mwh"): 1002.5, (1, 2, "renewable_share_pct"): 99.8,
        (2, 2, "biomass_mwh"): 9.0, (2, 2, "wind_offshore_mwh"): 1.0, (2, 2, "nuclear_mwh"): None,
        (2, 2, "total_renewable_mwh"): 10.0, (2, 2, "total_generation_mwh"): 10.0, (2, 2, "renewable_share_pct"): 100.0,
        (3, 2, "avg_neighbours_eur_mwh"): -5.25,
    }


def test_revisions_list_each_changed_figure(spark):
    """A value changed and changed back, a repeated autumn hour and a file without the column."""
    head = "Start date;End date;Biomass [MWh];Nuclear [MWh]"
    stamp = "Oct 27, 2024 2:00 AM;x"  # the hour that comes twice
    texts = [
        f"{head}\n{stamp};1.00;-\n{stamp};5.00;n/e\nMar 31, 2024 2:30 AM;x;1;1",
        f"{head}\n{stamp};1.00;-\n{stamp};6.00;3.00\nMar 31, 2024 2:30 AM;x;2;2",
        f"Start date;End date;Nuclear [MWh]\n{stamp};-",
        f"{head}\n{stamp};1.00;2.00\n{stamp};5.00;4.00\n{stamp};5.00;3.00",
        f"{head}\n{stamp};1.00;2.00\n{stamp};5.00;3.00",
    ]
    arrived = [dt.datetime(2024, 11, day) for day in (1, 3, 2, 4, 4)]
    files = spark.createDataFrame(
        [(i, "A", "generation", at, text) for i, (at, text) in enumerate(zip(arrived, texts, strict=True))],
        "file_id long, area_code string, dataset string, received_at timestamp, body string",
    )
    first, second = dt.datetime(2024, 10, 27, 0), dt.datetime(2024, 10, 27, 1)
    found = {tuple(r)[2:] for r in te.revisions(te.delivered_lines(files)).collect()}
    assert found == {
        (second, "biomass_mwh", 0, 1, 5.0, 6.0),
        (second, "biomass_mwh", 1, 3, 6.0, 5.0),
        (second, "nuclear_mwh", 0, 1, None, 3.0),
        (first, "nuclear_mwh", 1, 3, None, 2.0),
    }


def test_sources_of_each_day(spark, sf001):
    rows = queries.day_sources(spark, sf001)
    assert rows.groupBy("area_code", "date", "source", "source_id").count().filter("count > 1").isEmpty()
    files = rows.filter("source <> 'flows'")
    assert files.groupBy("area_code", "date", "source").count().filter("count > 1").isEmpty()
    counting = queries.clean_text_exports(spark, sf001).selectExpr("area_code", "date(interval_start_utc) date", "dataset source", "file_id source_id")
    assert set(map(tuple, files.select("area_code", "date", "source", "source_id").collect())) == set(map(tuple, counting.distinct().collect()))
    points = queries.flow_points(spark, sf001).selectExpr("area_code", "date(timestamp_utc) date").distinct()
    assert set(map(tuple, rows.filter("source = 'flows'").select("area_code", "date").distinct().collect())) == set(map(tuple, points.collect()))


def test_header_is_read_once_per_file(spark, capsys):
    """The step that makes rows of lines comes after the one that cleans the names."""
    files = spark.createDataFrame([], "file_id long, area_code string, dataset string, received_at timestamp, body string")
    te.delivered_lines(files).explain()
    plan = capsys.readouterr().out  # last step first
    assert plan.index("Generate posexplode") < plan.index("calculated[ _]resolutions")
