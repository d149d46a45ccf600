"""The demand forecast: its error on held-out weeks, and that those weeks don't reach it."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from marketweave import DEFAULT_AS_OF
from marketweave.operators.forecast import demand_forecast
from marketweave.operators.orders import product_units
from marketweave.plans import behavior
from marketweave.sources.tables import Snapshot


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_beats_repeating_the_last_period(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = behavior.demand_forecast(spark, root).collect()
    s = Snapshot(spark, root)
    assert len(rows) == s.products.count()
    end = F.to_timestamp(F.lit(DEFAULT_AS_OF))

    def units_between(first, last):
        orders = s.requests.where((F.col("created_at") >= end - datetime.timedelta(days=first))
                                  & (F.col("created_at") < end - datetime.timedelta(days=last)))
        return {r.pid: r.units for r in product_units(orders).collect()}

    sold, before = units_between(28, 0), units_between(56, 28)
    assert all(r.sold == sold.get(r.productID.upper(), 0) and r.backtest >= 0 and r.forecast >= 0 for r in rows)
    naive = sum(abs(before.get(r.productID.upper(), 0) - r.sold) for r in rows)
    error = sum(abs(r.backtest - r.sold) for r in rows)
    assert error <= 0.9 * naive, error / naive


def test_backtest_ignores_the_weeks_it_forecasts(spark, sf):
    s = Snapshot(spark, sf)
    earlier = s.requests.where(F.col("created_at") < F.to_timestamp(F.lit(DEFAULT_AS_OF)) - datetime.timedelta(days=28))
    with_all = {r.productID: r.backtest for r in demand_forecast(s.products, s.requests, DEFAULT_AS_OF).collect()}
    without = {r.productID: r.backtest for r in demand_forecast(s.products, earlier, DEFAULT_AS_OF).collect()}
    assert with_all == without
