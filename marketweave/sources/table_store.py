"""Snapshot tables that change in place, kept in buckets by key.

A stored table is a folder ``<name>.parquet`` with one partition for each bucket of
its key, the first column. Saving a changed table rewrites only the buckets whose
rows differ. Every bucket to be replaced is complete in the checkpoint folder before
the first one is touched, so a job may read the tables that it replaces.

A bucket's partition names the number of buckets too (``3-of-16``). A bucket that
loses all its rows keeps one row without key, which reads leave out.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.session import materialize

BUCKET = "bucket"


def stored_rows(table: DataFrame) -> DataFrame:
    """A table's rows as they were saved: without buckets and the rows that keep empty ones."""
    if BUCKET not in table.columns:
        return table
    return table.where(F.col(table.columns[0]).isNotNull()).drop(BUCKET)


def _bucket(key: str, buckets: int) -> Column:
    return F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def _marks(table: DataFrame) -> dict[str, tuple]:
    """A fingerprint of each bucket's rows, whatever their order."""
    row = F.xxhash64(*[c for c in table.columns if c != BUCKET])
    marks = table.groupBy(BUCKET).agg(F.count("*").alias("rows"), F.bit_xor(row).alias("mixed"),
                                      F.sum(row.cast("decimal(20,0)")).alias("total"))
    return {m[BUCKET]: (m["rows"], m["mixed"], m["total"]) for m in marks.collect()}


class TableStore:
    """The tables of one folder. New tables get ``buckets`` buckets, by default one for each shuffle partition."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _folder(self, name: str) -> str:
        return os.path.join(self.path, f"{name}.parquet")

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._folder(name))
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self, name: str) -> DataFrame:
        return stored_rows(self.spark.read.parquet(self._folder(name)))

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        (rows.repartition(self.buckets, BUCKET).write.partitionBy(BUCKET).mode(mode)
         .option("partitionOverwriteMode", "dynamic").parquet(self._folder(name)))

    def _changed(self, name: str, table: DataFrame, stored: DataFrame) -> DataFrame:
        """The new rows of every bucket that differs from the stored one."""
        if BUCKET not in stored.columns:
            raise ValueError(f"{self._folder(name)} is not kept in buckets")
        old = _marks(stored.where(F.col(table.columns[0]).isNotNull()).select(*table.columns, BUCKET))
        some = stored.select(BUCKET).first()
        new = table.withColumn(BUCKET, _bucket(table.columns[0], int(some[BUCKET].partition("-of-")[2]) if some else self.buckets))
        now = _marks(new)
        rows = new.where(F.col(BUCKET).isin([b for b, mark in now.items() if old.get(b) != mark]))
        emptied = [(b,) for b in old if b not in now]
        if emptied:
            rows = rows.unionByName(self.spark.createDataFrame(emptied, f"{BUCKET} string"), allowMissingColumns=True)
        return materialize(rows, f"changed-{name}")

    def save(self, tables: dict[str, DataFrame]) -> None:
        """Write each table, or those of its buckets that differ if it exists. Rows need a key."""
        changed = {}
        for name, table in tables.items():
            stored = self._stored(name)
            if stored is None:
                self._write(name, table.withColumn(BUCKET, _bucket(table.columns[0], self.buckets)), "error")
            else:
                changed[name] = self._changed(name, table, stored)
        for name, rows in changed.items():
            self._write(name, rows, "overwrite")
