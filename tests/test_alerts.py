"""The one-hour suppression rule against a sequential model, on the tables and on hand-made keys."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketweave.operators import alerts
from marketweave.plans import alerts as jobs
from tests import replay_model as model


def _utc(x):
    return x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x


def test_throttle_minutes(spark):
    base = dt.datetime(2027, 1, 1, 0, 0)
    times = [0, 40, 60, 61, 100, 122]
    cands = spark.createDataFrame(
        [("SUP001", "NEW_REQUEST", "m", base + dt.timedelta(minutes=m), i, 0) for i, m in enumerate(times)],
        "supplierID string, type string, message string, created_at timestamp, orderID bigint, position int")
    hist = spark.createDataFrame([], "supplierID string, type string, message string, created_at timestamp")
    got = sorted(_utc(r.created_at) for r in alerts.throttle_alerts(cands, hist).collect())
    assert got == [base + dt.timedelta(minutes=m) for m in (0, 61, 122)]


def test_throttle_history_blocks_same_instant(spark):
    base = dt.datetime(2027, 1, 1, 0, 0)
    cands = spark.createDataFrame(
        [("S", "T", "m", base, 1, 0), ("S", "T", "m", base + dt.timedelta(minutes=61), 2, 0)],
        "supplierID string, type string, message string, created_at timestamp, orderID bigint, position int")
    hist = spark.createDataFrame([("S", "T", "m", base)],
                                 "supplierID string, type string, message string, created_at timestamp")
    got = sorted(_utc(r.created_at) for r in alerts.throttle_alerts(cands, hist).collect())
    assert got == [base + dt.timedelta(minutes=61)]


def test_throttle_busy_key(spark):
    """One message with candidates every few minutes for weeks, some repeated, beside quiet ones."""
    base = dt.datetime(2027, 1, 1, 0, 0)
    draw = random.Random(5)
    minutes = sorted(draw.randrange(60 * 24 * 20) for _ in range(4000)) + [7, 67, 68, 128, 188, 189]
    rows = [("S", "T", "busy", base + dt.timedelta(minutes=m), i, 0) for i, m in enumerate(minutes)]
    rows += [("S", "T", f"quiet{i % 9}", base + dt.timedelta(minutes=61 * i), 9000 + i, 0) for i in range(40)]
    sent = [("S", "T", "busy", base + dt.timedelta(minutes=m)) for m in (-30, 500, 501, 9000)]
    cands = spark.createDataFrame(
        rows, "supplierID string, type string, message string, created_at timestamp, orderID bigint, position int")
    hist = spark.createDataFrame(sent, "supplierID string, type string, message string, created_at timestamp")
    want = model.throttle([(r[:3], *r[3:]) for r in rows], [(r[:3], r[3]) for r in sent])
    got = [((r.supplierID, r.type, r.message), _utc(r.created_at)) for r in alerts.throttle_alerts(cands, hist).collect()]
    assert sorted(got) == sorted(want)


def test_throttle_whole_history(spark, sf):
    cand = alerts.order_alert_candidates(spark.read.parquet(f"{sf}/requests.parquet"))
    rows = [((r.supplierID, r.type, r.message), _utc(r.created_at), r.orderID, r.position) for r in cand.collect()]
    keys = {k for k, *_ in rows}
    hist = [((r.supplierID, r.type, r.message), _utc(r.created_at))
            for r in spark.read.parquet(f"{sf}/notifications.parquet").collect()
            if (r.supplierID, r.type, r.message) in keys]
    want = sorted(model.throttle(rows, hist))
    got = sorted(((r.supplierID, r.type, r.message), _utc(r.created_at))
                 for r in jobs.throttle_alerts(spark, sf).collect())
    assert got == want
