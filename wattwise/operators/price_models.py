"""What moves the price: a model tested on later days, and the effect of each driver.

Both are linear models per area.  Spark reduces the rows to sums of products, so what
has to be solved per area is as small as the number of inputs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HELD_OUT_SHARE = 5  # one day in five
DAMPING = 0.02  # ridge penalty per learning row, on inputs of variance 1

SOURCES = ("total_wind_mwh", "photovoltaics_mwh", "biomass_mwh", "hydropower_mwh", "total_generation_mwh")


def _inputs() -> dict[str, Column]:
    """Inputs of the price model by name; none of them depends on a price."""
    share, hour = F.col("renewable_share_pct"), F.col("hour")
    angle = F.dayofyear("interval_start_utc") * F.lit(2 * math.pi / 365.25)
    inputs = {name: F.col(name) for name in ("renewable_share_pct", "net_flow_mwh", *SOURCES)}
    inputs |= {
        "share_squared": share * share,
        "conventional_mwh": F.col("total_generation_mwh") - F.col("total_renewable_mwh"),
        "weekend": F.col("is_weekend").cast("double"),
        "year_sine": F.sin(angle),
        "year_cosine": F.cos(angle),
    }
    for waves in (1, 2, 3):
        inputs[f"day_sine_{waves}"] = F.sin(hour * F.lit(2 * math.pi * waves / 24))
        inputs[f"day_cosine_{waves}"] = F.cos(hour * F.lit(2 * math.pi * waves / 24))
    return inputs


def solved(sums: pd.DataFrame) -> pd.DataFrame:
    """Coefficients per area from the sums of products of standardised inputs."""
    weights = []
    for row in sums.itertuples():
        size = len(row.with_price)
        products = np.zeros((size, size))
        products[np.triu_indices(size)] = row.products
        products = products + np.triu(products, 1).T + (DAMPING * row.n + 1e-9) * np.eye(size)
        weights.append(np.linalg.solve(products, np.asarray(row.with_price, dtype=float)))
    return pd.DataFrame({"area_code": sums["area_code"], "weights": weights})


def price_holdout(hourly: DataFrame) -> DataFrame:
    """Predicted prices of each area's latest fifth of days, learned from the days before.

    Inputs are standardised by the learning rows of the area; a missing input counts as
    its mean there.  Areas with fewer than five days have no held-out row.
    """
    inputs = _inputs()
    days = hourly.select("area_code", "date").distinct()
    rank = F.row_number().over(Window.partitionBy("area_code").orderBy(F.desc("date")))
    total = F.count(F.lit(1)).over(Window.partitionBy("area_code"))
    late = days.select("area_code", "date", (rank <= F.floor(total / HELD_OUT_SHARE)).alias("held_out"))
    rows = hourly.join(late, ["area_code", "date"]).select(
        "area_code", "interval_start_utc", "price_eur_mwh", "held_out", *[c.alias(n) for n, c in inputs.items()]
    )
    learning = rows.filter(~F.col("held_out") & F.col("price_eur_mwh").isNotNull())
    scales = learning.groupBy("area_code").agg(
        F.avg("price_eur_mwh").alias("mean_price"),
        *[F.avg(name).alias(f"{name}_mean") for name in inputs],
        *[F.stddev_pop(name).alias(f"{name}_spread") for name in inputs],
    )

    def standard(df: DataFrame) -> DataFrame:
        scaled = [F.coalesce(F.try_divide(F.col(n) - F.col(f"{n}_mean"), F.col(f"{n}_spread")), F.lit(0.0)) for n in inputs]
        return df.join(scales, "area_code").select(
            "area_code", "interval_start_utc", "price_eur_mwh", "mean_price", *[c.alias(n) for c, n in zip(scaled, inputs, strict=True)]
        )

    names = list(inputs)
    pairs = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    with_price = [F.sum(F.col(n) * (F.col("price_eur_mwh") - F.col("mean_price"))) for n in names]
    sums = standard(learning).groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n"), F.array(*pairs).alias("products"), F.array(*with_price).alias("with_price")
    )
    weights = sums.mapInPandas(lambda parts: map(solved, parts), "area_code string, weights array<double>")
    predicted = F.col("mean_price") + reduce(lambda a, b: a + b, [F.col("weights")[i] * F.col(n) for i, n in enumerate(names)])
    return standard(rows.filter("held_out")).join(weights, "area_code").select(
        "area_code", "interval_start_utc", "price_eur_mwh", predicted.alias("predicted_price_eur_mwh")
    )


# ------------------------------------------------------------------- drivers

TERMS = ("share", "flow", "share_x_flow")
SINGULAR = 1e-10  # of the product of the variances


def _inverse(m: dict[tuple[int, int], Column]) -> tuple[Column, dict[tuple[int, int], Column]]:
    """(determinant, inverse) of a symmetric 3 x 3 matrix, given and returned by its upper triangle."""
    a, b, c, d, e, f = (m[k] for k in ((0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)))
    minors = {(0, 0): d * f - e * e, (0, 1): c * e - b * f, (0, 2): b * e - c * d}
    minors |= {(1, 1): a * f - c * c, (1, 2): b * c - a * e, (2, 2): a * d - b * b}
    size = a * minors[0, 0] + b * minors[0, 1] + c * minors[0, 2]
    usable = F.when(size > SINGULAR * a * d * f, size)
    return usable, {k: v / usable for k, v in minors.items()}


def price_drivers(hourly: DataFrame) -> DataFrame:
    """How renewable share, net flow and both together move the price of each area.

    Least squares with an intercept for each year, month and hour of day; standard errors
    allow for related hours within a date.  Inputs that do not vary independently
    have no estimate.
    """
    cell = Window.partitionBy("area_code", "year", "month", "hour")
    flow = F.col("net_flow_mwh") / 1000
    rows = hourly.filter("price_eur_mwh is not null and renewable_share_pct is not null and net_flow_mwh is not null").select(
        "area_code", "date", "year", "month", "hour", F.col("price_eur_mwh").alias("price"),
        F.col("renewable_share_pct").alias("share"), flow.alias("flow"), (F.col("renewable_share_pct") * flow).alias("share_x_flow"),
    )
    within = rows.select("area_code", "date", *[(F.col(c) - F.avg(c).over(cell)).alias(c) for c in ("price", *TERMS)])
    upper = [(i, j) for i in range(3) for j in range(i, 3)]
    sums = within.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(TERMS[i]) * F.col(TERMS[j])).alias(f"z{i}{j}") for i, j in upper],
        *[F.sum(F.col(t) * F.col("price")).alias(f"y{i}") for i, t in enumerate(TERMS)],
    )
    _, inverse = _inverse({(i, j): F.col(f"z{i}{j}") for i, j in upper})
    entry = lambda i, j: F.col(f"b{min(i, j)}{max(i, j)}")
    fits = sums.select("area_code", "n", "y0", "y1", "y2", *[inverse[k].alias(f"b{k[0]}{k[1]}") for k in upper])
    fits = fits.withColumns({f"estimate{i}": sum(entry(i, j) * F.col(f"y{j}") for j in range(3)) for i in range(3)})

    residual = F.col("price") - sum(F.col(f"estimate{i}") * F.col(t) for i, t in enumerate(TERMS))
    dates = within.join(fits, "area_code").groupBy("area_code", "date").agg(
        *[F.sum(F.col(t) * residual).alias(f"s{i}") for i, t in enumerate(TERMS)]
    )
    spread = dates.groupBy("area_code").agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"m{i}{j}") for i, j in upper])
    middle = lambda i, j: F.col(f"m{min(i, j)}{max(i, j)}")
    error = [F.sqrt(sum(entry(t, i) * middle(i, j) * entry(j, t) for i in range(3) for j in range(3))) for t in range(3)]
    each = [
        F.struct(F.lit(t).alias("term"), F.col(f"estimate{i}").alias("estimate"), error[i].alias("std_error"))
        for i, t in enumerate(TERMS)
    ]
    found = fits.join(spread, "area_code").select("area_code", "n", F.inline(F.array(*each)))
    return found.select(
        "area_code", "term", "n", "estimate", "std_error", F.try_divide("estimate", "std_error").alias("t_stat")
    )
