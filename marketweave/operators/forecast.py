"""Demand forecast per product, from weighted averages of past four-week periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.operators.orders import product_units
from marketweave.session import materialize

PERIOD_DAYS = 28
# Periods that an average reaches back.
REACH = 12
# Weight of a period relative to the next newer one, and the factor on the average. Demand that is
# mostly zero is missed least by less than its average.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0)
FACTORS = (0.6, 0.7, 0.8, 0.9, 1.0, 1.1, 1.25)


def _average(newest: int, decay: float) -> Column:
    """Weighted average of the periods from ``newest`` (0 = the latest) back."""
    weights = [decay ** i for i in range(REACH)]
    total = sum((F.col(f"u{newest + i}") * w for i, w in enumerate(weights) if w), F.lit(0.0))
    return F.greatest(total / sum(weights), F.lit(0.0))


def _best_choices(history: DataFrame) -> list[tuple[float, float]]:
    """Decay and factor that would have missed the fewest units, as known now and one period ago.

    Each is judged by the latest two periods known at that time. Misses are summed as decimals, so
    that the choice doesn't depend on the order of rows.
    """
    def missed(period):
        return F.sum(F.abs(F.col(f"a.after{period + 1}") * F.col("factor") - F.col(f"u{period}")).cast("decimal(20,6)"))

    averages = F.array(*[F.struct(F.lit(d).alias("decay"), *[_average(p, d).alias(f"after{p}") for p in (1, 2, 3)])
                         for d in DECAYS])
    tried = (history.withColumn("a", F.explode(averages)).withColumn("factor", F.explode(F.array(*map(F.lit, FACTORS))))
             .groupBy("a.decay", "factor").agg(*[missed(p).alias(f"missed{p}") for p in (0, 1, 2)]))
    best = tried.agg(*[F.min(F.struct(F.col(f"missed{p}") + F.col(f"missed{p + 1}"), "decay", "factor")) for p in (0, 1)])
    return [(b["decay"], b["factor"]) if b else (1.0, 1.0) for b in best.first()]


def demand_forecast(products: DataFrame, requests: DataFrame, as_of: str) -> DataFrame:
    """Units sold in the four weeks before ``as_of``, their forecast from earlier orders, and that of the next four.

    Both forecasts choose decay and factor the same way: those that would have missed the last two
    periods known to them by the fewest units over all products.
    """
    period = PERIOD_DAYS * 86_400_000_000
    age = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("created_at")
    periods = REACH + 3
    dated = requests.withColumn("period", F.floor((age - 1) / period)).where(F.col("period").between(0, periods - 1))
    units = product_units(dated, "period").groupBy("pid").agg(*[
        F.sum(F.when(F.col("period") == i, F.col("units"))).alias(f"u{i}") for i in range(periods)])
    history = (products.select("productID", F.upper("productID").alias("pid")).join(units, "pid", "left")
               .select("productID", *[F.coalesce(f"u{i}", F.lit(0)).cast("bigint").alias(f"u{i}") for i in range(periods)]))
    history = materialize(history, "product-history")
    (decay, factor), (past_decay, past_factor) = _best_choices(history)
    return history.select("productID", F.col("u0").alias("sold"),
                          (_average(1, past_decay) * past_factor).alias("backtest"),
                          (_average(0, decay) * factor).alias("forecast"))
