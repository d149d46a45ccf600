"""Supplier alerts: candidates, the one-hour suppression rule and notification views.

An alert is keyed by (supplierID, type, message). The message text holds the
fields that decide what counts as a repeat: product name and quantity for new
orders, product ID (and stock) for stock and model alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.ordering import carry_value, newest_first_rank, spread_row_number
from marketweave.operators.orders import order_lines
from marketweave.session import materialize

NEW_REQUEST, LOW_STOCK, OUT_OF_STOCK, MODEL_READY = "NEW_REQUEST", "LOW_STOCK", "OUT_OF_STOCK", "MODEL_READY"
KEY = ["supplierID", "type", "message"]
SUPPRESS_MICROS = 3600 * 1_000_000


def new_request_message(name, quantity):
    """"New request for your product 'NAME' (xQ)"; a missing quantity reads 'undefined'."""
    q = F.coalesce(quantity.cast("string"), F.lit("undefined"))
    return F.concat(F.lit("New request for your product '"), F.coalesce(name, F.lit("undefined")), F.lit("' (x"), q,
                    F.lit(")"))


def order_alert_candidates(requests: DataFrame) -> DataFrame:
    """One NEW_REQUEST candidate per order line with a supplier, at the order's time."""
    return (order_lines(requests).where(F.col("supplierID").isNotNull())
            .select("orderID", "position", "supplierID", F.lit(NEW_REQUEST).alias("type"),
                    new_request_message(F.col("product_name"), F.col("quantity")).alias("message"), "created_at"))


def new_order_alerts(requests: DataFrame, as_of: str, minutes: int = 5) -> DataFrame:
    since = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {minutes} MINUTES")
    return (order_alert_candidates(requests.where(F.col("created_at") >= since))
            .select("orderID", "position", "supplierID", "type", "message"))


def model_ready_alerts(model_jobs: DataFrame, products: DataFrame) -> DataFrame:
    ready = model_jobs.where(F.col("status") == "ready").select("id", "product_id")
    owners = products.where(F.col("supplierID").isNotNull()).select(F.col("productID").alias("product_id"),
                                                                    "supplierID")
    return ready.join(owners, "product_id").select(
        "id", "supplierID", F.lit(MODEL_READY).alias("type"),
        F.concat(F.lit("Your 3D model for product "), F.col("product_id"), F.lit(" is ready!")).alias("message"))


def stock_alerts(products: DataFrame, threshold: int = 10) -> DataFrame:
    low = products.where(F.col("stock") <= threshold)
    product = F.concat(F.lit("Product '"), F.col("name"), F.lit("' (ID: "), F.col("productID"), F.lit(")"))
    out = F.col("stock") == 0
    return low.select(
        "productID", "supplierID",
        F.when(out, F.lit(OUT_OF_STOCK)).otherwise(F.lit(LOW_STOCK)).alias("type"),
        F.when(out, F.concat(product, F.lit(" is OUT OF STOCK!")))
        .otherwise(F.concat(product, F.lit(" is running low. Only "), F.col("stock").cast("string"),
                            F.lit(" left."))).alias("message"))


def alert_poll(model_jobs: DataFrame, products: DataFrame, requests: DataFrame, notifications: DataFrame,
               as_of: str) -> DataFrame:
    """One run of the alert check: distinct candidates not sent within the last hour."""
    candidates = (model_ready_alerts(model_jobs, products).select(*KEY)
                  .unionByName(new_order_alerts(requests, as_of).select(*KEY))
                  .unionByName(stock_alerts(products).select(*KEY))
                  .distinct())
    recent = notifications.where(
        F.col("created_at") >= F.to_timestamp(F.lit(as_of)) - F.expr("INTERVAL 1 HOUR")).select(*KEY)
    return candidates.join(recent, KEY, "left_anti")


def as_notifications(alerts: DataFrame, notifications: DataFrame, created_at) -> DataFrame:
    """Emitted alerts as new notifications rows, with ids above the existing ones.

    Ids follow (supplierID, type, message) order; numbering is sliced by supplier
    and the one-row maximum of the existing ids is broadcast.
    """
    base = notifications.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    numbered = spread_row_number(alerts, [], [F.col(c) for c in KEY], F.col("supplierID"), descending=False,
                                 out="_n")
    return numbered.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("_n")).cast("bigint").alias("id"), "supplierID", "type", "message",
        F.lit(False).alias("is_read"), created_at.alias("created_at"))


# ---------------------------------------------------------------------------
# The one-hour suppression rule over a whole history.

def _alert_times(events: DataFrame) -> DataFrame:
    """Distinct times of each key's alerts: key, t in microseconds and the start of its hour."""
    times = (events.where(F.col("created_at").isNotNull())
             .select(F.struct(*KEY).alias("key"), F.unix_micros("created_at").alias("t")).distinct())
    return times.withColumn("hour", _hour(F.col("t")))


def _hour(t: Column) -> Column:
    return t - F.pmod(t, F.lit(SUPPRESS_MICROS))


def _with_recent(times: DataFrame, events: DataFrame, out: str, itself: bool) -> DataFrame:
    """Add ``out``: whether one of ``events`` lies in the hour up to t, t itself counting only if ``itself``.

    Of the same clock hour only the first event matters, of the one before only
    the last, so each time meets two rows however many events its key has.
    """
    hours = events.groupBy("key", "hour").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    earlier = hours.select("key", (F.col("hour") + SUPPRESS_MICROS).alias("hour"), F.col("_last").alias("_before"))
    first = F.col("_first") <= F.col("t") if itself else F.col("_first") < F.col("t")
    recent = F.coalesce(first, F.lit(False)) | F.coalesce(F.col("_before") >= F.col("t") - SUPPRESS_MICROS, F.lit(False))
    return (times.join(hours.drop("_last"), ["key", "hour"], "left").join(earlier, ["key", "hour"], "left")
            .withColumn(out, recent).drop("_first", "_before"))


def _with_next(times: DataFrame) -> DataFrame:
    """Add ``next``: the key's first time more than an hour after t, if it has a candidate in the hour before it."""
    due = F.col("t") + SUPPRESS_MICROS + 1
    target = F.struct("t", "follows")
    asked = times.select("key", "t", "follows", F.struct(due.alias("at"), F.lit(0).alias("tag")).alias("order"),
                         F.lit(None).cast("struct<t:bigint,follows:boolean>").alias("target"))
    there = times.select("key", F.lit(None).cast("bigint").alias("t"), "follows",
                         F.struct(F.col("t").alias("at"), F.lit(1).alias("tag")).alias("order"), target.alias("target"))
    found = carry_value(asked.unionByName(there), ["key"], "order", "target", _hour(F.col("order.at")), "found",
                        forward=False)
    return found.where(F.col("t").isNotNull()).select(
        "key", "t", F.when(F.col("found.follows"), F.col("found.t")).alias("next"))


def throttle_alerts(candidates: DataFrame, notifications: DataFrame) -> DataFrame:
    """The alerts sent when candidates (supplierID, type, message, created_at) are replayed through the rule.

    Candidates within an hour after an alert in ``notifications`` never go out. Of
    the rest, one without another in the hour before it always does. From
    there on each sent alert determines the next: the first candidate more than an
    hour later. These steps are followed for all keys at once and double in length
    each round, so a key with very many candidates takes few rounds and is spread
    over many tasks. Candidates without a time are left out.
    """
    times = _with_recent(_alert_times(candidates), _alert_times(notifications), "sent", itself=True)
    times = materialize(times.where(~F.col("sent")).drop("sent"), "alert-times")
    times = materialize(_with_recent(times, times, "follows", itself=False), "alert-times")
    sent = times.where(~F.col("follows")).select("key", "t")
    # Keys whose candidates all lie more than an hour apart are done.
    busy = times.join(times.where("follows").select("key").distinct(), "key", "left_semi")
    steps = materialize(_with_next(busy).where(F.col("next").isNotNull()), "alert-steps")
    while not steps.isEmpty():
        reached = sent.join(steps, ["key", "t"]).select("key", F.col("next").alias("t"))
        sent = materialize(sent.unionByName(reached), "alerts-sent")
        onward = steps.select("key", F.col("t").alias("next"), F.col("next").alias("after"))
        steps = materialize(steps.join(onward, ["key", "next"]).select("key", "t", F.col("after").alias("next")),
                            "alert-steps")
    return sent.select("key.*", F.timestamp_micros("t").alias("created_at"))


def notification_feed(notifications: DataFrame) -> DataFrame:
    ranked = newest_first_rank(notifications, ["supplierID"], "created_at", "id")
    return ranked.select("supplierID", "rank", "id", "type", "message", "is_read", "created_at")


def notification_unread(notifications: DataFrame) -> DataFrame:
    return notifications.groupBy("supplierID", "type").agg(
        F.count_if(~F.col("is_read")).cast("bigint").alias("unread"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.max("created_at").alias("latest"))
