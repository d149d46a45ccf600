"""Tables written one folder per micro-batch.

``<base>/<name>/batch=<id>/attempt=<time>`` holds what one attempt at batch ``id``
wrote. A batch that runs again after a failure writes a new attempt and readers
take the newest one of each batch, so nothing counts twice and no file is replaced.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, base: str, name: str, batch_id: int) -> None:
    df.write.parquet(os.path.join(base, name, f"batch={batch_id}", f"attempt={time.time_ns()}"))


def _read(spark: SparkSession, base: str, name: str, schema: T.StructType) -> tuple[DataFrame, dict[int, int]]:
    """The table with ``batch`` and ``attempt``, and the newest attempt of each batch, of empty ones too."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(os.path.join(base, name))
    except AnalysisException:
        return spark.createDataFrame([], full), {}
    newest: dict[int, int] = {}
    for path in df.inputFiles():
        batch, attempt = map(int, re.search(r"/batch=(\d+)/attempt=(\d+)/", path).groups())
        newest[batch] = max(attempt, newest.get(batch, 0))
    return df, newest


def read_batches(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All rows written by completed batches (with a ``batch`` column), optionally only earlier ones."""
    df, newest = _read(spark, base, name, schema)
    kept = [attempt for batch, attempt in newest.items() if before is None or batch < before]
    return df.where(F.col("attempt").isin(kept)).drop("attempt")


def latest_batch(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of the newest completed batch (a full current-state table), optionally before a given id."""
    df, newest = _read(spark, base, name, schema)
    last = max((batch for batch in newest if before is None or batch < before), default=None)
    return df.where(F.col("attempt") == F.lit(newest.get(last, -1))).drop("batch", "attempt")
