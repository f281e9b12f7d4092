"""Every report that has reference SQL matches it on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck, spark_rows
from wattwise.plans import queries
from wattwise.plans.reference_sql import BY_QUERY

# Unrounded statistics: compared with a relative tolerance.
LOOSE = {"seasonal_premium", "merit_order_regression", "regression_by_season"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    if (folder, name) == ("odd", "clean_price_export"):
        # The odd tables put a NULL into the otherwise all-dash legacy zone
        # column, so cleaning keeps it; the statement lists fixed columns.
        pytest.skip("column set depends on the data")
    tables = os.path.join(data_root, folder)
    got = spark_rows(getattr(queries, name)(spark, tables))
    con = duck(tables)
    want = con.execute(BY_QUERY[name]).fetchall()
    if name in LOOSE:
        assert_same_rows(got, want, rel=1e-6, abs_tol=1e-6)
    else:
        assert_same_rows(got, want)
