"""The price model on days it has not seen, and the drivers against plain least squares."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattwise.operators import price_models
from wattwise.plans import queries


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_model_beats_the_mean_price_on_later_days(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    mart = queries.hourly_mart(spark, tables).select("area_code", "date", "interval_start_utc", "price_eur_mwh").toPandas()
    found = queries.price_model_holdout(spark, tables).toPandas()
    own_error = mean_error = rows = 0
    for area, own in mart.groupby("area_code"):
        days = sorted(own["date"].unique())
        held = own[own["date"].isin(days[len(days) - len(days) // 5 :])]
        learned = own[~own.index.isin(held.index)]
        mean_error += (held["price_eur_mwh"] - learned["price_eur_mwh"].mean()).abs().sum()
        rows += len(held)
        assert sorted(held["interval_start_utc"]) == sorted(found[found["area_code"] == area]["interval_start_utc"])
    own_error = (found["price_eur_mwh"] - found["predicted_price_eur_mwh"]).abs().sum()
    assert rows == len(found) and np.isfinite(found["predicted_price_eur_mwh"]).all()
    assert own_error <= 0.85 * mean_error, own_error / mean_error


def test_held_out_prices_do_not_matter(spark, sf001):
    mart = queries.hourly_mart(spark, sf001)
    key = ["area_code", "interval_start_utc", "predicted_price_eur_mwh"]
    before = price_models.price_holdout(mart)
    last = before.agg(F.min("interval_start_utc")).first()[0]
    held = F.col("interval_start_utc") >= F.lit(last)
    changed = mart.withColumn("price_eur_mwh", F.when(held, F.lit(9999.0)).otherwise(F.col("price_eur_mwh")))
    blank = changed.withColumn("net_flow_mwh", F.when(held & (F.col("hour") == 3), F.col("net_flow_mwh")))
    assert _close(price_models.price_holdout(changed).select(key), before.select(key))
    assert price_models.price_holdout(blank).filter("predicted_price_eur_mwh is null or isnan(predicted_price_eur_mwh)").isEmpty()


def _close(left, right) -> bool:
    left, right = (sorted(map(tuple, df.collect())) for df in (left, right))
    return all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-6 for a, b in zip(left, right, strict=True))


def test_drivers_equal_plain_least_squares(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = queries.hourly_mart(spark, tables).toPandas().dropna(subset=["price_eur_mwh", "renewable_share_pct", "net_flow_mwh"])
    found = {(r.area_code, r.term): r for r in queries.price_drivers(spark, tables).collect()}
    for area, own in rows.groupby("area_code"):
        flow = own["net_flow_mwh"] / 1000
        terms = np.column_stack([own["renewable_share_pct"], flow, own["renewable_share_pct"] * flow])
        cells = own.groupby(["year", "month", "hour"]).ngroup().to_numpy()
        centre = lambda v: v - (np.array([np.bincount(cells, c) for c in v.T]) / np.bincount(cells)).T[cells]
        z, y = centre(terms), centre(own[["price_eur_mwh"]].to_numpy())[:, 0]
        inverse = np.linalg.inv(z.T @ z)
        estimate = inverse @ z.T @ y
        dates = own["date"].astype("category").cat.codes.to_numpy()
        score = np.array([np.bincount(dates, c) for c in (z * (y - z @ estimate)[:, None]).T])
        error = np.sqrt(np.diag(inverse @ score @ score.T @ inverse))
        for i, term in enumerate(price_models.TERMS):
            row = found[area, term]
            assert (row.n, row.estimate, row.std_error) == pytest.approx((len(own), estimate[i], error[i]), rel=1e-6)
            assert row.t_stat == pytest.approx(estimate[i] / error[i], rel=1e-6)


def test_drivers_without_variation_have_no_estimate(spark, sf0001):
    mart = queries.hourly_mart(spark, sf0001).withColumn("net_flow_mwh", F.lit(5.0))
    rows = price_models.price_drivers(mart).collect()
    assert len(rows) == 3 and all(r.n > 0 and r.estimate is None and r.std_error is None and r.t_stat is None for r in rows)
