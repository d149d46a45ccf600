"""What jobs save: whole new tables in the folder that they read, with unchanged buckets left alone."""

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketweave.operators import settlement
from marketweave.plans import alerts, dashboard, state
from marketweave.sources.schemas import SNAPSHOT_TABLES
from marketweave.sources.table_store import TableStore
from marketweave.sources.tables import Snapshot
from tests import replay_model as model


@pytest.fixture
def store(spark, sf, tmp_path):
    """A snapshot folder whose tables are kept in 8 buckets each."""
    shutil.copy(os.path.join(sf, "commands.parquet"), tmp_path)
    snapshot = Snapshot(spark, sf)
    TableStore(spark, str(tmp_path), buckets=8).save({t: getattr(snapshot, t) for t in SNAPSHOT_TABLES})
    return str(tmp_path)


def files(store, name):
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(store, f"{name}.parquet")) for f in names if f.endswith(".parquet")}


def saved(spark, store, name):
    return [r.asDict() for r in getattr(Snapshot(spark, store), name).collect()]


def original(sf, name):
    return pq.read_table(os.path.join(sf, f"{name}.parquet")).to_pylist()


def by(rows, key, *columns):
    return {r[key]: tuple(_plain(r[c]) for c in columns) for r in rows}


def _plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def test_only_buckets_that_differ_are_written_again(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=4)
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    store.save({"t": rows})
    before = files(store.path, "t")
    store.save({"t": rows.withColumn("v", F.when(F.col("k") == 7, "b").otherwise(F.col("v")))})
    after = files(store.path, "t")
    assert len(before) == 4 and len(before & after) == 3
    assert {r.k: r.v for r in store.read("t").collect()} == {k: "b" if k == 7 else "a" for k in range(40)}
    store.save({"t": store.read("t").where("k = 7")})
    assert [tuple(r) for r in store.read("t").collect()] == [(7, "b")]
    store.save({"t": rows.limit(0)})
    assert store.read("t").count() == 0
    store.save({"t": rows})
    assert store.read("t").count() == 40


def test_tables_without_buckets_are_not_replaced(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    with pytest.raises(ValueError, match="not kept in buckets"):
        TableStore(spark, str(tmp_path)).save({"t": spark.range(2)})
    assert spark.read.parquet(str(tmp_path / "t.parquet")).count() == 3


def test_deletions_take_reviews_and_favorites_along(spark, sf, store):
    gone = {r.productID for r in state.product_delete(spark, store, out=store).collect()}
    assert gone
    for name in ("products", "reviews", "favorites"):
        left = [r for r in original(sf, name) if r["productID"] not in gone]
        assert len(saved(spark, store, name)) == len(left)


def test_alerts_and_reads_reach_notifications(spark, sf, store):
    sent = alerts.alert_poll(spark, store, out=store).collect()
    old = by(original(sf, "notifications"), "id", "message")
    new = [r for r in saved(spark, store, "notifications") if r["id"] not in old]
    assert sorted((r["supplierID"], r["type"], r["message"]) for r in new) == sorted((r.supplierID, r.type, r.message) for r in sent)
    assert not any(r["is_read"] for r in new)
    assert alerts.alert_poll(spark, store, out=store).count() == 0
    read = {r.id: (r.is_read,) for r in state.notifications_mark_read(spark, store, out=store).collect()}
    assert by(saved(spark, store, "notifications"), "id", "is_read") == read


def test_sales_counters(spark, store):
    units = {r.productID: (r.units,) for r in dashboard.sales_counter_rebuild(spark, store, out=store).collect()}
    assert by(saved(spark, store, "products"), "productID", "sales") == units


def requests_of(spark, rows):
    """Made-up requests (seq, actor, op, target, body)."""
    return spark.createDataFrame([(seq, dt.datetime(2026, 12, 10), actor, op, target, json.dumps(body) if body else None)
                                  for seq, actor, op, target, body in rows],
                                 "seq bigint, ts timestamp, actor string, op string, target string, body string")


def test_suppliers_share_a_products_stock(spark):
    line = {"productID": "P1", "price": "1", "quantity": 3}
    orders = spark.createDataFrame(
        [(1, "U", json.dumps([line | {"supplierID": "S1"}, line | {"supplierID": "S2"}]), None, "Pending", None),
         (2, "U", json.dumps([line | {"supplierID": "S2", "productID": "p1", "quantity": 1}]), None, "Pending", None),
         (3, "U", json.dumps([line | {"supplierID": "S2"}]), None, "Pending", None)],
        "orderID bigint, userID string, products string, total_price decimal(18,2), status string, created_at timestamp")
    products = spark.createDataFrame([("P1", "S1", 4)], "productID string, supplierID string, stock int")
    accept = {"status": "accepted"}
    decisions = requests_of(spark, [(1, "S1", "order.decide", "1", accept), (2, "S2", "order.decide", "3", accept),
                                    (3, "S2", "order.decide", "1", accept), (4, "S2", "order.decide", "2", accept)])
    outcome, stock, status = settlement.settle_orders(orders, products, decisions)
    assert {r.seq: r.reason for r in outcome.collect()} == {1: None, 2: "short_stock", 3: "processed", 4: None}
    assert [tuple(r) for r in settlement.apply_settlement(orders, products, stock, status)[1].collect()] == [("P1", "S1", 0)]
