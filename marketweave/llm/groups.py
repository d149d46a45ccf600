"""Bringing together the texts that share a signature, without listing their pairs.

All texts with one signature are sent to the same member of that set, its pivot.
Any two of them meet there, and texts that share many signatures still go to few
pivots. A group too large for one task is cut into blocks, and each pair of
blocks becomes a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_pivots(signed: DataFrame, *within: str) -> DataFrame:
    """Rows of ``signed`` (key, signature, ...) whose signature other keys have too, with the least such key as ``pivot``.

    Keys then meet only where they agree on the columns ``within`` as well.
    """
    same = Window.partitionBy("signature", *within)
    return (signed.withColumns({"pivot": F.min("key").over(same), "_most": F.max("key").over(same)})
            .where(F.col("pivot") < F.col("_most")).drop("_most", "signature", *within))


def deal_tasks(members: DataFrame, limit: int) -> DataFrame:
    """Repeat each member (key, pivot, size, ...) for every ``task`` of its pivot that it takes part in.

    Every two members of a pivot share at least one task, and a task holds about
    2 x ``limit`` in size at most, or two members.
    """
    totals = members.groupBy("pivot").agg(F.ceil(F.sum("size") / limit).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    tasks = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(F.col("block"), other) * F.col("blocks") + F.greatest(F.col("block"), other)))
    return (members.join(totals, "pivot").withColumn("block", block)
            .withColumn("task", F.explode_outer(tasks)).drop("block", "blocks"))


def by_task(dealt: DataFrame, *order: str) -> DataFrame:
    """Rows of a task one after another within one partition, in the given order."""
    return dealt.repartition("pivot", "task").sortWithinPartitions("pivot", "task", *order)


def task_rows(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[bool, tuple]]:
    """Each row's ``columns``, and whether it starts a new task."""
    current = None
    for batch in batches:
        tasks = zip(batch.column("pivot").to_pylist(), batch.column("task").to_pylist())
        for task, row in zip(tasks, zip(*(batch.column(c).to_pylist() for c in columns))):
            yield task != current, row
            current = task
