"""Export cleaning: header names, number parsing, totals, share, dedupe."""

from __future__ import annotations

import datetime as dt

import pytest

from wattwise.functions.headers import clean_header
from wattwise.operators import cleaning, diagnostics

GEN_COLS = [
    "area_code",
    "start_date",
    "end_date",
    "biomass_mwh_calculated_resolutions",
    "wind_offshore_mwh_calculated_resolutions",
    "nuclear_mwh_calculated_resolutions",
    "lignite_mwh_calculated_resolutions",
    "hydro_pumped_storage_mwh_calculated_resolutions",
]


def _gen(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in GEN_COLS))


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("Wind offshore [MWh] Calculated resolutions", "wind_offshore_mwh"),
        # made-up zone names in the display-header layout
        ("Northland/Eastmark [€/MWh] Calculated resolutions", "northland_eastmark_eur_mwh"),
        ("∅ NL/EM neighbours [€/MWh] Calculated resolutions", "avg_nl_em_neighbours_eur_mwh"),
        ("\ufeffStart date", "interval_start_utc"),
        ("biomass_mwh_calculated_resolutions", "biomass_mwh"),
        ("market_area_eur_mwh_calculated_resolutions", "market_area_eur_mwh"),
        ("start_date", "interval_start_utc"),
        ("end_date", "end_date"),
    ],
)
def test_clean_header(raw, clean):
    assert clean_header(raw) == clean


def test_generation_totals_and_share(spark):
    t = "Jun 6, 2024 12:00 AM"
    rows = [
        ("A", t, t, "4,000.25", "1,999.75", "-", "2,000.00", "500.00"),
        ("B", t, t, "-", "-", "-", "3,000.00", "-"),
        ("C", t, t, "0.00", "0.00", "-", "0.00", "-"),
        ("D", t, t, "1.00", "-", "-", "31.00", "-"),
        ("E", t, t, "-", "-", "-", "-", "-"),
    ]
    got = {
        r.area_code: (r.total_renewable_mwh, r.total_generation_mwh, r.renewable_share_pct)
        for r in cleaning.clean_generation(_gen(spark, rows)).collect()
    }
    assert got == {
        "A": (6000.0, 8000.0, 75.0),
        "B": (None, 3000.0, None),
        "C": (0.0, 0.0, None),
        "D": (1.0, 32.0, 3.12),
        "E": (None, None, None),
    }


def test_numbers_time_and_repeats(spark):
    rows = [
        # made-up export rows: junk cells, a blank, a negative, an exact repeat
        ("A", "Oct 27, 2024 2:00 AM", "Oct 27, 2024 3:00 AM", "abc", "1d", "NaN", "-12.50", None),
        ("A", "Oct 27, 2024 2:00 AM", "Oct 27, 2024 3:00 AM", "abc", "1d", "NaN", "-12.50", None),
        ("A", "Oct 27, 2024 2:00 AM", "Oct 27, 2024 3:00 AM", "1e2", ".5", "-", "7", "-"),
        ("A", "Jul 1, 2024 12:00 PM", "Jul 1, 2024 1:00 PM", "1,234,567.89", "-0.01", "-", "0", ""),
    ]
    out = cleaning.clean_generation(_gen(spark, rows))
    assert "end_date" not in out.columns
    got = {
        (r.interval_start_utc, r.biomass_mwh, r.wind_offshore_mwh, r.nuclear_mwh, r.lignite_mwh, r.hydro_pumped_storage_mwh)
        for r in out.collect()
    }
    assert out.count() == 3
    assert got == {
        (dt.datetime(2024, 7, 1, 12, 0), 1234567.89, -0.01, None, 0.0, None),
        (dt.datetime(2024, 10, 27, 2, 0), None, None, None, -12.5, None),
        (dt.datetime(2024, 10, 27, 2, 0), 100.0, 0.5, None, 7.0, None),
    }


def test_price_placeholder_columns(spark):
    rows = [
        ("A", "Jul 1, 2024 12:00 AM", "x", "10.00", "-", "-"),
        ("A", "Jul 1, 2024 1:00 AM", "x", "-500.00", "-", None),
        ("A", "Jul 1, 2024 2:00 AM", "x", "n/e", "-", "-"),
    ]
    raw = spark.createDataFrame(
        rows,
        "area_code string, start_date string, end_date string, "
        "market_area_eur_mwh_calculated_resolutions string, "
        "legacy_eur_mwh_calculated_resolutions string, interim_eur_mwh_calculated_resolutions string",
    )
    assert cleaning.placeholder_only_columns(raw) == ["legacy_eur_mwh_calculated_resolutions"]
    out = cleaning.clean_prices(raw)
    assert out.columns == ["area_code", "interval_start_utc", "market_area_eur_mwh", "interim_eur_mwh"]
    assert sorted(r.market_area_eur_mwh for r in out.collect() if r.market_area_eur_mwh is not None) == [-500.0, 10.0]
    header = {r.raw_header: (r.clean_name, r.all_dash, r.dropped) for r in diagnostics.header_map(raw, "p", True).collect()}
    assert header["legacy_eur_mwh_calculated_resolutions"] == ("legacy_eur_mwh", True, True)
    assert header["interim_eur_mwh_calculated_resolutions"] == ("interim_eur_mwh", False, False)
    assert header["start_date"] == ("interval_start_utc", False, False)


def test_empty_price_export_drops_nothing(spark):
    raw = spark.createDataFrame(
        [], "area_code string, start_date string, end_date string, p_eur_mwh_calculated_resolutions string"
    )
    assert cleaning.placeholder_only_columns(raw) == []
    assert cleaning.clean_prices(raw).columns == ["area_code", "interval_start_utc", "p_eur_mwh"]


def test_header_collision_is_an_error(spark):
    raw = spark.createDataFrame(
        [("A", "Jul 1, 2024 12:00 AM", "x", "1", "2")],
        "area_code string, start_date string, end_date string, "
        "`Wind [MWh] Calculated resolutions` string, wind_mwh_calculated_resolutions string",
    )
    with pytest.raises(ValueError):
        cleaning.clean_generation(raw)


def test_bad_cells(spark):
    t = "Jun 6, 2024 12:00 AM"
    rows = [
        ("A", t, t, "n/e", "NaN", "-", "", None),
        ("A", t, t, "1,000.00", "1d", "-", "5", "-"),
    ]
    got = {r.column_name: (r.dash_cells, r.blank_cells, r.bad_cells) for r in diagnostics.bad_cells(_gen(spark, rows), "g").collect()}
    assert got["biomass_mwh"] == (0, 0, 1)
    assert got["wind_offshore_mwh"] == (0, 0, 2)
    assert got["nuclear_mwh"] == (2, 0, 0)
    assert got["lignite_mwh"] == (0, 1, 0)
    assert got["hydro_pumped_storage_mwh"] == (1, 1, 0)
