"""Numbering rows within groups without sending a hot group to one task.

``row_number() over (partition by k order by o)`` puts every row of a key in one
task. When one key holds a large share of the rows (one supplier owning a third
of the order lines) that task dominates the stage. ``spread_row_number`` cuts
each key into slices by a coarse column that follows the order (the day of a
timestamp, say), numbers rows inside each (key, slice) and adds the row counts of
the key's earlier slices. The counts are a small partial aggregate, so no stage
ever holds a whole key. The order must be total (end it with a unique column) for
the numbering to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], slice_by: Column,
                      descending: bool, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1-based position of each row within its key, in ``order``.

    ``slice_by`` must be monotone in the first order column: ascending when
    ``descending`` is false, descending otherwise (nulls last in both cases, as
    Spark orders them by default).
    """
    keys = list(keys)
    sliced = df.withColumn("_slice", slice_by)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)))
    # Counting from the numbered rows lets Spark reuse the window's shuffle instead
    # of reading and shuffling the input a second time.
    counts = local.groupBy(*keys, "_slice").agg(F.max("_local").alias("_n"))
    slice_order = F.col("_slice").desc_nulls_last() if descending else F.col("_slice").asc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*keys, "_slice"])
            .withColumn(out, (F.col("_local") + F.col("_off")).cast("int"))
            .drop("_slice", "_local", "_off"))


def newest_first_rank(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, out: str = "rank") -> DataFrame:
    """Rank rows of each key by ``ts`` descending, then ``tiebreak`` descending, sliced by hour.

    Hour slices keep even a busy key's busiest day spread over many tasks; the
    offsets table has one row per (key, hour with rows).
    """
    return spread_row_number(df, keys, [F.col(ts).desc(), F.col(tiebreak).desc()],
                             F.date_trunc("hour", F.col(ts)), descending=True, out=out)


def carry_value(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, slice_by: Column,
                out: str, forward: bool = True) -> DataFrame:
    """For each row, the nearest non-null ``value_col`` within its key, in ``order_col`` order.

    ``forward=True`` looks back (the last value at or before the row),
    ``forward=False`` looks ahead (the first value at or after it). Work is cut
    into (key, slice) windows; values are carried across slices through a small
    per-slice table, so a key with very many rows is spread over many tasks.
    ``slice_by`` must be monotone in ``order_col``.
    """
    keys = list(keys)
    d = df.withColumn("_slice", slice_by)
    if forward:
        local_w = Window.partitionBy(*keys, "_slice").orderBy(F.col(order_col).asc()).rowsBetween(
            Window.unboundedPreceding, 0)
        pick = F.max_by(value_col, order_col)
        prev_w = Window.partitionBy(*keys).orderBy(F.col("_slice").asc()).rowsBetween(Window.unboundedPreceding, -1)
    else:
        local_w = Window.partitionBy(*keys, "_slice").orderBy(F.col(order_col).desc()).rowsBetween(
            Window.unboundedPreceding, 0)
        pick = F.min_by(value_col, order_col)
        prev_w = Window.partitionBy(*keys).orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.last(value_col, ignorenulls=True).over(local_w))
    per_slice = d.where(F.col(value_col).isNotNull()).groupBy(*keys, "_slice").agg(pick.alias("_val"))
    slices = d.select(*keys, "_slice").distinct().join(per_slice, [*keys, "_slice"], "left")
    carried = slices.select(*keys, "_slice", F.last("_val", ignorenulls=True).over(prev_w).alias("_carry"))
    return (d.join(carried, [*keys, "_slice"], "left")
            .withColumn(out, F.coalesce("_local", "_carry")).drop("_slice", "_local", "_carry"))


def spread_running_sum(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, slice_by: Column,
                       out: str) -> DataFrame:
    """Add ``out`` = running sum of ``value_col`` within each key in ``order_col`` order (rows unique per key).

    Sums run inside (key, slice) windows; each slice adds the totals of the
    key's earlier slices, so no window holds a whole key. ``slice_by`` must be
    monotone ascending in ``order_col``.
    """
    keys = list(keys)
    d = df.withColumn("_slice", slice_by)
    local = d.withColumn("_local", F.sum(value_col).over(
        Window.partitionBy(*keys, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)))
    totals = local.groupBy(*keys, "_slice").agg(F.sum(value_col).alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_slice", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*keys, "_slice"])
            .withColumn(out, F.col("_local") + F.col("_off")).drop("_slice", "_local", "_off"))
