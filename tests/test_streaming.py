"""Streaming jobs: restarted half way, they end with the batch result."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketweave.operators import reviews as review_ops
from marketweave.plans import alerts as alert_jobs
from marketweave.plans import dashboard
from marketweave.sources.commands import ingest_commands
from marketweave.sources.schemas import RAW
from marketweave.sources.tables import read_table
from marketweave.streaming import jobs
from marketweave.streaming.alerts import alert_stream
from tests.compare import rows_of


def _split(src_root, name, parts, work, sort_by=None):
    """Copy one table into ``parts`` files, in row order, next to the other tables it needs."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    if sort_by:
        t = t.sort_by(sort_by)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(work, f"{name}-{i:03d}.parquet"))
    return work


@pytest.fixture()
def state():
    return os.path.join(tempfile.mkdtemp(prefix="stream-state-"), "state")


@pytest.fixture()
def work(sf):
    d = tempfile.mkdtemp(prefix="stream-input-")
    for name in ("cart", "notifications", "products"):
        os.symlink(os.path.join(sf, f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    return d


def _restarted(run, folder, state):
    run(folder, state=state, max_files=1, stop_after=2)
    return run(folder, state=state, max_files=1)


def _sorted(df, cols):
    return sorted(rows_of(df.select(*cols)), key=str)


def test_supplier_kpis_stream(spark, sf, work, state):
    folder = _split(sf, "requests", 5, work)
    got = _restarted(lambda f, **k: jobs.supplier_kpis_stream(spark, f, **k), folder, state)
    batch = dashboard.supplier_kpis(spark, sf).where("sales > 0").withColumnRenamed("totalcustomers", "customers")
    cols = ["supplierID", "sales", "pending", "customers", "profit"]
    assert _sorted(got, cols) == _sorted(batch, cols)


def test_rating_stream(spark, sf, work, state):
    folder = _split(sf, "reviews", 4, work)
    got = _restarted(lambda f, **k: jobs.rating_stream(spark, f, **k), folder, state)
    want = review_ops.rating_aggregates(read_table(spark, sf, "reviews"))
    cols = ["productID", "avg_rating", "review_count"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_emptied_cart_stays_empty(spark, work, state):
    # Made-up requests: one file adds a product, the next one clears the cart.
    for i, op in enumerate(("cart.add", "cart.clear")):
        row = (i + 1, dt.datetime(2027, 1, 1), "NEW1", op, "PRD001" if op == "cart.add" else None, None)
        spark.createDataFrame([row], RAW["commands"]).coalesce(1).write.parquet(os.path.join(work, f"commands-{i}.parquet"))
    found = jobs.cart_stream(spark, work, state=state, max_files=1)
    assert found.where("userID = 'NEW1'").count() == 0


@pytest.mark.parametrize("lateness, sort_by", [("1 hour", None), ("31 days", None), ("1 hour", "created_at")])
def test_alert_stream(spark, sf, work, state, lateness, sort_by):
    """Late orders beyond the state's reach, late ones within it, and none."""
    folder = _split(sf, "requests", 4, work, sort_by)
    got = _restarted(lambda f, **k: alert_stream(spark, f, lateness=lateness, **k), folder, state)
    want = alert_jobs.throttle_alerts(spark, sf)
    cols = ["supplierID", "type", "message", "created_at"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_streamed_alerts_join_the_notifications(spark, sf, work, state):
    out = os.path.join(work, "out")
    emitted = alert_stream(spark, sf, state=state, out=out).count()
    old = read_table(spark, sf, "notifications")
    new = read_table(spark, out, "notifications").join(old.select("id"), "id", "left_anti")
    assert new.count() == new.where("not is_read").select("id").distinct().count() == emitted > 0


def test_alerts_are_taken_back_and_state_expires(spark, work, state):
    # Made-up orders, a file each: product and minutes after midnight.
    start = dt.datetime(2030, 1, 1)
    for i, (name, minute) in enumerate([("Q", 10), ("N", 100), ("N", 50), ("N", 105), ("N", 5000), ("N", 5010)]):
        line = json.dumps([{"productID": "P", "product_name": name, "supplierID": "S", "quantity": 1}])
        row = (i, "U", line, None, "Pending", start + dt.timedelta(minutes=minute))
        spark.createDataFrame([row], RAW["requests"]).coalesce(1).write.parquet(os.path.join(work, f"requests-{i}.parquet"))
    found = alert_stream(spark, work, state=state, max_files=1, lateness="2 hours")
    assert [r.created_at - start for r in found.orderBy("created_at").collect()] == [dt.timedelta(minutes=m) for m in (10, 50, 5000)]
    changes = spark.read.parquet(os.path.join(state, "changes")).where("change <> 0")
    minutes = (F.col("t") - F.lit(start).cast("timestamp").cast("bigint") * 1_000_000) / 60_000_000
    assert sorted(tuple(r) for r in changes.where("message like '%''N''%'").select(minutes, "change").collect()) == [
        (50, 1), (100, -1), (100, 1), (5000, 1)]
    left = spark.read.format("statestore").option("stateVarName", "messages").load(os.path.join(state, "_changes"))
    assert ["'N'" in r.message for r in left.selectExpr("inline(value.messages)").collect()] == [True]


def test_command_stream(spark, sf, work, state):
    folder = _split(sf, "commands", 4, work)
    got = _restarted(lambda f, **k: jobs.command_stream(spark, f, **k), folder, state)
    want = ingest_commands(read_table(spark, sf, "commands"))
    cols = ["seq", "ts", "actor", "op", "target", "body_ok"]
    assert _sorted(got, cols) == _sorted(want, cols)
