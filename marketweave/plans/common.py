"""Shared plumbing for jobs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from marketweave.session import materialize, scratch_path, ship_package, use_utc
from marketweave.sources.table_store import TableStore
from marketweave.sources.tables import Snapshot

log = logging.getLogger(__name__)


def snapshot(spark: SparkSession, root: str) -> Snapshot:
    use_utc(spark)
    ship_package(spark)
    return Snapshot(spark, root)


def write_tables(out: str | None, tables: dict[str, DataFrame]) -> None:
    """Write each table as ``out/<name>.parquet``, which must not exist yet; nothing when ``out`` is None."""
    if not out:
        return
    for name, df in tables.items():
        df.write.parquet(os.path.join(out, f"{name}.parquet"))


def save_changes(spark: SparkSession, job: str, out: str | None, tables: dict[str, DataFrame],
                 reports: dict[str, DataFrame] | None = None) -> None:
    """Save what a job changed.

    ``tables`` become the tables of the store in ``out`` (see ``TableStore``), which may be the folder
    that the job reads; what the job returns must then be materialized. ``reports``, such as refused
    requests, are added to those of earlier runs.
    Without ``out`` all go into a fresh folder under the checkpoint folder, which the log names.
    """
    if not out:
        out = scratch_path(spark, job)
        log.info("%s saves its tables in %s", job, out)
    reports = reports or {}
    if tables:
        reports = {name: materialize(df, name) for name, df in reports.items()}
    TableStore(spark, out).save(tables)
    for name, df in reports.items():
        df.write.mode("append").parquet(os.path.join(out, f"{name}.parquet"))
