"""Triage of response bodies agrees with an XML parser; all bodies are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wattwise.operators import flows, reports

PERIOD = (
    "<Period><timeInterval><start>2024-07-01T00:00Z</start></timeInterval>"
    "<resolution>PT60M</resolution><Point><position>{}</position><quantity>5</quantity></Point></Period>"
)
BODIES = {
    "plain": f"<D>{PERIOD.format(1)}</D>",
    "comment after the root": "<D><a/></D><!-- end -->",
    "instruction after the root": "<D></D><?done now?>\n",
    "tag in a leading comment": "<?xml version='1.0'?><!-- <old> --><D></D>",
    "other letters": "<Übersicht></Übersicht>",
    "empty root": "<D a='1'/>",
    "root inside root": "<D><D></D></D>",
    "two roots": "<D></D><D></D>",
    "two other roots": "<D/><E></E>",
    "text after the root": "<D></D> and more",
    "text before the root": "more <D></D>",
    "cut off": "<D><a></a>",
    "blank": "  ",
    "period in a comment": f"<D><!-- {PERIOD.format(1)} -->{PERIOD.format(2)}</D>",
    "period in character data": f"<D><![CDATA[{PERIOD.format(1)}]]>{PERIOD.format(2)}</D>",
    "far position": f"<D>{PERIOD.format(99999999).replace('PT60M', 'PT15M')}</D>",
    "no data": "<Acknowledgement_MarketDocument><Reason><text>none</text></Reason></Acknowledgement_MarketDocument>",
    "long tail": "<D></D>" + " " * 2000,
    "empty root before another": "<D/><D></D>",
    "broken leading comment": "<!-- a -- b --><D></D>",
    "point in an attribute": "<D a='<Point><position>1</position></Point>'></D>",
    "point as root": "<Point></Point>",
    "points of several forms": "<D><Period><timeInterval><start>2024-07-01T00:00Z</start></timeInterval>"
    "<Point> <position>2</position>\n<quantity>5</quantity> </Point>\n<Point><position> 3 </position></Point>"
    "<Point a='1'><position>4</position></Point><Point><quantity>5</quantity><position>5</position></Point>"
    "<Point><position>6</position><other/></Point><Point/></Period></D>",
    "points with two prefixes": "<a.b:D xmlns:a.b='u' xmlns:c='u'><a.b:Period><a.b:timeInterval><a.b:start>2024-07-01T00:00Z"
    "</a.b:start></a.b:timeInterval><a.b:Point><a.b:position>2</a.b:position></a.b:Point>"
    "<c:Point><c:position>3</c:position></c:Point></a.b:Period></a.b:D>",
}


def test_exact_and_constant_fits_have_no_statistics(spark):
    rows = [("exact", float(i) / 7, 3.3 - 0.1 * i / 7) for i in range(50)]
    rows += [("flat price", float(i), 5.0) for i in range(9)] + [("flat share", 1.0, float(i)) for i in range(9)]
    rows += [("nothing", None, None)]
    hours = spark.createDataFrame(rows, "area_code string, renewable_share_pct double, price_eur_mwh double")
    got = {r.area_code: r for r in reports.merit_order_regression(hours).collect()}
    assert got["exact"].slope == pytest.approx(-0.1) and got["exact"].r2 is None and got["exact"].t_stat is None
    assert got["flat price"].slope == 0 and got["flat price"].r2 is None
    assert got["flat share"].slope is None and got["flat share"].n == 9
    assert got["nothing"].n == 0


def test_refetch_ranges_are_maximal_runs(spark):
    day = lambda n: dt.date(2024, 7, n)
    states = {1: "missing", 2: "malformed", 3: "ok", 4: "missing", 5: "no_data", 6: "missing", 7: "missing"}
    rows = [("A", day(n), "N", "A_to_N", state) for n, state in states.items()]
    triaged = spark.createDataFrame(rows, "area_code string, day date, neighbor string, direction string, status string")
    grid = triaged.selectExpr("*", "'in' in_domain", "cast(null as string) out_domain")
    got = flows.refetch_ranges(grid, triaged).orderBy("start_day").collect()
    assert [(r.start_day, r.end_day, r.missing_days, r.malformed_days, r.in_domain, r.out_domain) for r in got] == [
        (day(1), day(3), 1, 1, "in", None),
        (day(4), day(5), 1, 0, "in", None),
        (day(6), day(8), 2, 0, "in", None),
    ]


def test_each_body_is_made_plain_once(spark):
    row = "area_code string, day date, neighbor string, direction string, response_id long, received_at timestamp, xml string"
    plan = flows.triaged(spark.createDataFrame([], row))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<!--.*?-->") == 1


def test_the_prolog_of_each_body_is_cut_off_once(spark):
    row = "area_code string, day date, neighbor string, direction string, response_id long, received_at timestamp, xml string"
    plan = flows.triaged(spark.createDataFrame([], row))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<!DOCTYPE") == 1


def test_simple_points_are_read_as_one_element(spark):
    point = "<n:Point><n:position>{}</n:position><n:quantity>5.5</n:quantity></n:Point>"
    body = f"<n:D>{point.format(1)}{point.format(2)} <n:Point/></n:D>"
    listed = spark.createDataFrame([(body,)], "xml string").select(flows.listed_points(F.col("xml"))).first()[0]
    assert listed == "<n:D><n:PointList>1=5.5;2=5.5</n:PointList><n:Point/></n:D>"


def test_times_end_with_the_year_9999(spark):
    rows = [("9999-12-31 23:00", 1), ("9999-12-31 23:00", 2), ("0001-01-01 00:00", 1), ("0001-01-01 00:00", 0)]
    time = flows.point_time(F.col("start").cast("timestamp"), F.col("position"), F.lit(60))
    got = spark.createDataFrame(rows, "start string, position int").select(time.cast("string")).collect()
    assert [row[0] for row in got] == ["9999-12-31 23:00:00", None, "0001-01-01 00:00:00", None]


def test_the_position_of_a_point_is_seldom_worked_out(spark):
    point = spark.createDataFrame([], "start timestamp, position string")
    time = flows.point_time(F.col("start"), flows.parse_position(F.col("position")), F.lit(60))
    plan = point.select(time)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as int)") <= 2
