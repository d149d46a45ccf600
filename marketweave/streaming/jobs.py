"""Streaming jobs over a snapshot folder: incremental KPIs, ratings, carts and the request log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.operators import carts_replay, orders, reviews
from marketweave.session import scratch_path, ship_package, use_utc
from marketweave.sources import commands as cmd
from marketweave.sources.schemas import RAW
from marketweave.sources.tables import read_table
from marketweave.streaming.versioned import latest_batch, read_batches, write_batch

KPI_SCHEMA = T.StructType([
    T.StructField("supplierID", T.StringType()), T.StructField("sales", T.LongType()),
    T.StructField("pending", T.LongType()), T.StructField("customers", T.LongType()),
    T.StructField("profit", T.DecimalType(28, 2))])
CUSTOMER_SCHEMA = T.StructType([T.StructField("supplierID", T.StringType()), T.StructField("userID", T.StringType())])


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream: every ``<name>*.parquet`` file or folder in ``folder``, oldest first."""
    ship_package(spark)
    reader = spark.readStream.schema(RAW[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}*.parquet")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------------------
# Supplier KPIs


def kpi_batch(spark: SparkSession, state: str):
    """foreachBatch body: fold one batch of new orders into the KPI table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        pairs = orders.supplier_order_pairs(batch).cache()
        seen = read_batches(spark, state, "customers", CUSTOMER_SCHEMA, before=batch_id).drop("batch")
        new_customers = pairs.select("supplierID", "userID").distinct().join(seen, ["supplierID", "userID"],
                                                                            "left_anti")
        write_batch(new_customers, state, "customers", batch_id)
        fresh = read_batches(spark, state, "customers", CUSTOMER_SCHEMA).where(F.col("batch") == batch_id)
        delta = (pairs.groupBy("supplierID").agg(
            F.count(F.lit(1)).alias("sales"), F.count_if(F.col("status") == "Pending").alias("pending"),
            F.sum(F.when(F.col("status") == "Accepted", F.coalesce("total_price", F.lit(0)))).alias("profit"))
            .join(fresh.groupBy("supplierID").agg(F.count(F.lit(1)).alias("customers")), "supplierID", "full"))
        prev = latest_batch(spark, state, "kpis", KPI_SCHEMA, before=batch_id)
        merged = prev.alias("p").join(delta.alias("d"), "supplierID", "full").select(
            "supplierID", *[(F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0)))
                            .cast(KPI_SCHEMA[c].dataType).alias(c) for c in ("sales", "pending", "customers", "profit")])
        write_batch(merged, state, "kpis", batch_id)
        pairs.unpersist()

    return apply


def supplier_kpis_stream(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None,
                         stop_after: int | None = None) -> DataFrame:
    """Keeps per-supplier order, pending, customer and revenue counts as orders stream in.

    ``state`` holds the checkpoint and the per-batch tables; a restart with the
    same ``state`` continues where the last completed batch ended. Returns the
    current KPI table.
    """
    use_utc(spark)
    state = state or scratch_path(spark, "supplier-kpis-stream")
    writer = (table_stream(spark, root, "requests", max_files).writeStream
              .foreachBatch(kpi_batch(spark, state))
              .option("checkpointLocation", os.path.join(state, "_checkpoint")))
    run_batches(writer, stop_after)
    return latest_batch(spark, state, "kpis", KPI_SCHEMA)


def run_batches(writer, stop_after: int | None) -> None:
    """Run until the input is consumed, or stop after ``stop_after`` batches (to test restarts)."""
    if stop_after is None:
        run_to_end(writer.trigger(availableNow=True).start())
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = [p for p in query.recentProgress if p["numInputRows"] > 0]
            if len(progress) >= stop_after or not query.isActive:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


# ---------------------------------------------------------------------------
# Ratings


def rating_stream(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None,
                  stop_after: int | None = None) -> DataFrame:
    """Keeps every product's review count and average rating current as reviews stream in.

    A streaming aggregation holds (count, sum, non-null count) per product in
    Spark's checkpointed state store; each batch writes the updated products.
    """
    use_utc(spark)
    state = state or scratch_path(spark, "rating-stream")
    sums = (table_stream(spark, root, "reviews", max_files).groupBy("productID")
            .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_sum"),
                 F.count("rating").alias("_n")))
    schema = T.StructType([T.StructField("productID", T.StringType()), T.StructField("review_count", T.LongType()),
                           T.StructField("_sum", T.LongType()), T.StructField("_n", T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = latest_batch(spark, state, "ratings", schema, before=batch_id)
        merged = prev.join(batch.select("productID"), "productID", "left_anti").unionByName(
            batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        write_batch(merged, state, "ratings", batch_id)

    writer = (sums.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", os.path.join(state, "_checkpoint")))
    run_batches(writer, stop_after)
    current = latest_batch(spark, state, "ratings", schema)
    return current.select("productID", reviews.mean_half_up("_sum", "_n").alias("avg_rating"),
                          F.col("review_count").cast("bigint").alias("review_count"))


# ---------------------------------------------------------------------------
# Carts


CART_LOG = T.StructType([T.StructField(f.name, f.dataType) for f in RAW["commands"].fields])
CART_ITEMS = T.StructType([T.StructField("userID", T.StringType()), T.StructField("position", T.IntegerType()),
                           T.StructField("productID", T.StringType()), T.StructField("quantity", T.IntegerType())])
CART_USERS = T.StructType([T.StructField("userID", T.StringType())])


def cart_stream(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None,
                stop_after: int | None = None) -> DataFrame:
    """Keeps every user's cart current as cart requests stream in, in seq order per user.

    Each batch appends its new distinct requests to a log; users touched by the
    batch are re-folded from the snapshot and their whole logged history (so a
    request arriving late is applied in its seq place), and their carts replace
    the previous ones.
    """
    use_utc(spark)
    state = state or scratch_path(spark, "cart-stream")
    snapshot_cart = read_table(spark, root, "cart")

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = cmd.distinct_commands(batch, carts_replay.CART_OPS).where(F.col("actor").isNotNull())
        logged = read_batches(spark, state, "log", CART_LOG, before=batch_id).drop("batch")
        new = new.join(logged.select("seq"), "seq", "left_anti")
        write_batch(new, state, "log", batch_id)
        everything = read_batches(spark, state, "log", CART_LOG)
        touched = everything.where(F.col("batch") == batch_id).select(F.col("actor").alias("userID")).distinct()
        log = everything.drop("batch")
        history = log.join(touched.withColumnRenamed("userID", "actor"), "actor", "left_semi")
        carts = snapshot_cart.join(touched, "userID", "left_semi")
        items = carts_replay.final_cart_items(carts_replay.replay_carts(carts, history))
        prev = latest_batch(spark, state, "items", CART_ITEMS, before=batch_id)
        untouched = prev.join(touched, "userID", "left_anti")
        write_batch(untouched.unionByName(items), state, "items", batch_id)
        prev_users = latest_batch(spark, state, "users", CART_USERS, before=batch_id)
        write_batch(prev_users.unionByName(touched).distinct(), state, "users", batch_id)

    writer = (table_stream(spark, root, "commands", max_files).writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(state, "_checkpoint")))
    run_batches(writer, stop_after)
    streamed = latest_batch(spark, state, "items", CART_ITEMS)
    users = latest_batch(spark, state, "users", CART_USERS)
    untouched = carts_replay.cart_items(snapshot_cart.join(users, "userID", "left_anti"))
    return untouched.unionByName(streamed)


# ---------------------------------------------------------------------------
# Request log


INGESTED = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()), T.StructField("actor", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("body_ok", T.BooleanType())])


def command_stream(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None,
                   stop_after: int | None = None) -> DataFrame:
    """The request log ingested as a stream: each seq once, with body_ok, like the batch ingest."""
    use_utc(spark)
    state = state or scratch_path(spark, "command-stream")

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, state, "commands", INGESTED, before=batch_id).select("seq")
        write_batch(cmd.ingest_commands(batch).join(seen, "seq", "left_anti"), state, "commands", batch_id)

    writer = (table_stream(spark, root, "commands", max_files).writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(state, "_checkpoint")))
    run_batches(writer, stop_after)
    return read_batches(spark, state, "commands", INGESTED).drop("batch")
