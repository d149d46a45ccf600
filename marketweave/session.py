"""Session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marketweave",
                  checkpoint: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE and skew joins on."""
    builder = SparkSession.builder.config("spark.driver.memory", driver_memory)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All stored timestamps are UTC and date parts are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is. When it is unset, local runs take a fresh local folder, once per Spark
    context; on a cluster that is an error, as executors could not see it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="marketweave-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the marketweave package importable by Python workers (pandas UDF steps).

    Zips the installed package once per process and adds it with ``addPyFile``,
    as ``--py-files`` would; workers on other machines then import the same code.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="marketweave-pkg-"), "marketweave")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the data only once (a
    reliable checkpoint of an unpersisted Dataset computes it twice), and later
    reads get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
