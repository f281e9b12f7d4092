"""Flow jobs against a document-by-document reference, plus edge documents."""

from __future__ import annotations

import datetime as dt

import pytest
from wattwise.operators import flows
from wattwise.plans import queries


def test_request_grid_empty_range(spark, sf001):
    day = dt.date(2024, 7, 3)
    assert queries.flow_request_grid(spark, sf001, day, day).count() == 0
    assert queries.flow_request_grid(spark, sf001, day, day - dt.timedelta(days=2)).count() == 0


# Made-up flow documents for the parser edges.
EDGE_DOC = (
    '<Document xmlns="urn:example"><Series>'
    "<Period><timeInterval><start>2024-06-06T00:00Z</start></timeInterval>"
    "<resolution>PT15M</resolution>"
    "<Point><position>1</position><quantity>100</quantity></Point>"
    "<Point><position>2</position><quantity>50.5</quantity></Point>"
    "<Point><position>5</position></Point>"
    "<Point><position>6</position><quantity>Infinity</quantity></Point>"
    "<Point><position>7</position><quantity>NaN</quantity></Point></Period>"
    "<Period><timeInterval><start>2024-06-06T02:00Z</start></timeInterval>"
    "<Point><quantity>7</quantity></Point>"
    "<Point><position>2</position><quantity>9</quantity></Point></Period>"
    "<Period><Point><position>1</position><quantity>999</quantity></Point></Period>"
    "</Series></Document>"
)
PREFIXED_30M = (
    '<ns0:Doc xmlns:ns0="urn:x"><ns0:TimeSeries><ns0:Period><ns0:timeInterval>'
    "<ns0:start>2024-06-06T00:00Z</ns0:start></ns0:timeInterval><ns0:resolution>PT30M</ns0:resolution>"
    "<ns0:Point><ns0:position>2</ns0:position><ns0:quantity>4</ns0:quantity></ns0:Point>"
    "</ns0:Period></ns0:TimeSeries></ns0:Doc>"
)
ACK_WITH_TEXT = '<Acknowledgement_MarketDocument xmlns="a"><Reason><text>No data</text></Reason></Acknowledgement_MarketDocument>'
ACK_NO_TEXT = '<Acknowledgement_MarketDocument xmlns="a"><Reason><code>999</code></Reason></Acknowledgement_MarketDocument>'
TRUNCATED = '<Publication_MarketDocument><TimeSeries><Period><timeInterval><start>2024-06-06T00:00Z</start>'


def _docs(spark, rows):
    df = spark.createDataFrame(
        [(i + 1, "A1", dt.date(2024, 6, 6), "FR", d, dt.datetime(2024, 6, 7, 6, 0), x) for i, (d, x) in enumerate(rows)],
        "response_id long, area_code string, day date, neighbor string, direction string, received_at timestamp, xml string",
    )
    return flows.chosen_documents(df)


def test_point_edges(spark):
    docs = _docs(spark, [("A1_to_FR", EDGE_DOC), ("FR_to_A1", PREFIXED_30M)])
    pts = sorted(
        (r.direction, r.timestamp_utc, r.flow_mwh) for r in flows.flow_points(docs).collect()
    )
    t = dt.datetime(2024, 6, 6)
    assert pts == sorted(
        [
            ("A1_to_FR", t, 100.0),
            ("A1_to_FR", t + dt.timedelta(minutes=15), 50.5),
            ("A1_to_FR", t + dt.timedelta(hours=1), None),
            ("A1_to_FR", t + dt.timedelta(minutes=75), None),
            ("A1_to_FR", t + dt.timedelta(minutes=90), None),
            ("A1_to_FR", t + dt.timedelta(hours=2), 7.0),
            ("A1_to_FR", t + dt.timedelta(hours=3), 9.0),
            ("FR_to_A1", t + dt.timedelta(minutes=15), 4.0),
        ],
        key=lambda r: (r[0], r[1]),
    )
    hourly = {
        (r.hour_utc, r.total_exports_mwh, r.total_imports_mwh)
        for r in flows.hourly_flows(flows.flow_points(docs)).collect()
    }
    assert hourly == {
        (t, 150.5, 4.0),
        (t + dt.timedelta(hours=1), 0.0, 0.0),
        (t + dt.timedelta(hours=2), 7.0, 0.0),
        (t + dt.timedelta(hours=3), 9.0, 0.0),
    }


def test_triage_edges(spark):
    docs = _docs(
        spark,
        [("A1_to_FR", ACK_WITH_TEXT), ("FR_to_A1", ACK_NO_TEXT), ("A1_to_FR", TRUNCATED)],
    )
    got = sorted((r.response_id, r.status, r.reason) for r in docs.collect())
    # the truncated body (id 3) arrived later than id 1 for the same request
    assert got == [(2, "no_data", "unknown"), (3, "malformed", None)]


def test_latest_response_wins(spark):
    df = spark.createDataFrame(
        [
            (1, "A1", dt.date(2024, 6, 6), "FR", "A1_to_FR", dt.datetime(2024, 6, 7, 6), EDGE_DOC),
            (1, "A1", dt.date(2024, 6, 6), "FR", "A1_to_FR", dt.datetime(2024, 6, 7, 6), EDGE_DOC),
            (5, "A1", dt.date(2024, 6, 6), "FR", "A1_to_FR", dt.datetime(2024, 6, 9, 6), ACK_WITH_TEXT),
            (4, "A1", dt.date(2024, 6, 6), "FR", "A1_to_FR", dt.datetime(2024, 6, 9, 6), EDGE_DOC),
        ],
        "response_id long, area_code string, day date, neighbor string, direction string, received_at timestamp, xml string",
    )
    rows = flows.chosen_documents(df).collect()
    assert [(r.response_id, r.status, r.reason) for r in rows] == [(5, "no_data", "No data")]


def test_a_point_is_read_once(spark, capsys):
    """A quantity is checked after it has become a number, not read again for the check."""
    periods = f"array<struct<{flows.PERIOD_SCHEMA}>>"
    documents = spark.createDataFrame(
        [], f"area_code string, day date, neighbor string, direction string, response_id long, received_at timestamp, status string, periods {periods}"
    )
    flows.document_hours(documents).explain()
    assert capsys.readouterr().out.count("quantity, None) as double)") == 1
