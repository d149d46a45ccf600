"""Reading snapshot tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketweave.sources.schemas import RAW
from marketweave.sources.table_store import stored_rows


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _comparable(dt: T.DataType) -> T.DataType:
    # TIMESTAMP_NTZ and TIMESTAMP are both accepted for UTC timestamps.
    return T.TimestampType() if isinstance(dt, T.TimestampNTZType) else dt


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing or has another type."""
    have = {f.name: _comparable(f.dataType) for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"{f.name}: missing")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: {have[f.name].simpleString()} is not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one snapshot table under its declared schema.

    The check reads only the Parquet footer schema; the scan itself is lazy, so
    column pruning and filter pushdown still reach the files.
    """
    path = table_path(root, name)
    declared = RAW[name]
    if check:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return stored_rows(spark.read.schema(declared).parquet(path))


class Snapshot:
    """Lazy access to the tables of one snapshot folder: ``snap.products`` etc."""

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark, self.root, self.check = spark, root, check
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.check)
        return self._cache[name]
