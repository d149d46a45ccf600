"""New-order alerts while orders stream in, each message at most once an hour.

Two queries run one after the other. The first logs every alert candidate of the orders.
The second follows that log and keeps, for each (supplier, type, message), the candidates that may still change places with
later arrivals, and writes what each batch changes: an alert that now goes out, or one
taken back because an earlier order came in after it. Messages share ``SLOTS`` pieces of
state, so a batch loads few of them. An event-time timer drops a message an hour after
its last alert.

Orders that arrive later than ``lateness`` find no state any more, and Spark leaves
them out there. The log then holds more candidates of their messages than the state
has seen, and those messages are decided anew from the log.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.operators import alerts
from marketweave.plans.common import save_changes
from marketweave.session import materialize, scratch_path, use_utc
from marketweave.sources.tables import read_table
from marketweave.streaming.jobs import run_batches, table_stream
from marketweave.streaming.suppression import OncePerHour

CANDIDATES = "orderID bigint, position int, supplierID string, type string, message string, created_at timestamp"
#: ``change`` is 1 for an alert at ``t`` and -1 for one taken back; ``seen`` counts candidates that reached the state.
CHANGES = "supplierID string, type string, message string, t bigint, change int, seen bigint"
#: Pieces of state that messages are dealt to; a checkpoint needs the number it began with.
SLOTS = 1024
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing has streamed in yet
        return spark.createDataFrame([], schema)


def standing_alerts(candidates: DataFrame, changes: DataFrame, notifications: DataFrame) -> DataFrame:
    """Every alert that stands after all changes; messages with candidates that the state missed come from the log."""
    logged = candidates.groupBy(*alerts.KEY).agg(F.count("*").alias("logged"))
    seen = changes.groupBy(*alerts.KEY).agg(F.sum("seen").alias("seen"))
    missed = materialize(logged.join(seen, alerts.KEY, "left").where(~F.col("logged").eqNullSafe(F.col("seen"))).select(*alerts.KEY),
                         "messages-with-late-orders")
    on_time = (changes.where("change <> 0").groupBy(*alerts.KEY, "t").agg(F.sum("change").alias("change")).where("change > 0")
               .join(missed, alerts.KEY, "left_anti").select(*alerts.KEY, F.timestamp_micros("t").alias("created_at")))
    return on_time.unionByName(alerts.throttle_alerts(candidates.join(missed, alerts.KEY, "left_semi"), notifications))


def alert_stream(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None,
                 stop_after: int | None = None, lateness: str = "1 hour", out: str | None = None) -> DataFrame:
    """New-order alerts from the order stream under the one-hour suppression rule; saves notifications with them added.

    ``state`` holds the checkpoints, the log and the changes; a restart with the same ``state`` goes on where the
    last batches ended. State is kept for orders up to ``lateness`` behind the newest one.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    state = state or scratch_path(spark, "alert-stream")
    history = read_table(spark, root, "notifications")
    slot = F.pmod(F.xxhash64(*alerts.KEY), F.lit(SLOTS)).alias("slot")
    sent = (history.where(F.col("type") == alerts.NEW_REQUEST).groupBy(*alerts.KEY)
            .agg(F.collect_set(F.unix_micros("created_at")).alias("times"))
            .groupBy(slot).agg(F.collect_list(F.struct(*alerts.KEY, "times")).alias("messages")).groupBy("slot"))

    def follow(name: str, rows: DataFrame) -> None:
        run_batches(rows.writeStream.format("parquet").option("path", os.path.join(state, name))
                    .option("checkpointLocation", os.path.join(state, f"_{name}")), stop_after)

    follow("candidates", alerts.order_alert_candidates(table_stream(spark, root, "requests", max_files)))
    log = spark.readStream.schema(CANDIDATES)
    if max_files:
        log = log.option("maxFilesPerTrigger", max_files)
    live = (log.parquet(os.path.join(state, "candidates")).withWatermark("created_at", lateness)
            .select(slot, *alerts.KEY, F.unix_micros("created_at").alias("t"), "created_at"))
    follow("changes", live.groupBy("slot").transformWithState(OncePerHour(), CHANGES, "Append", "EventTime", initialState=sent))

    emitted = materialize(standing_alerts(_written(spark, os.path.join(state, "candidates"), CANDIDATES),
                                          _written(spark, os.path.join(state, "changes"), CHANGES), history), "standing-alerts")
    added = alerts.as_notifications(emitted, history, F.col("created_at"))
    save_changes(spark, "alert_stream", out, {"notifications": history.unionByName(added)})
    return emitted
