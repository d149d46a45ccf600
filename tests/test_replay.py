"""Replays of the request log against sequential models."""

import datetime as dt
import json
import os
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq

from marketweave.plans import behavior, replay
from marketweave.sources.schemas import RAW
from tests import replay_model as model

NOW = dt.datetime(2027, 1, 2)


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _tables(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.table, []).append(json.loads(r.row))
    return found


def test_order_flow_replay(spark, sf):
    want = model.order_flow(_rows(sf, "cart"), _rows(sf, "products"), _rows(sf, "requests"), _rows(sf, "commands"))
    found = _tables(replay.order_flow_replay(spark, sf))
    old = {r["orderID"] for r in _rows(sf, "requests")}
    assert {r["orderID"]: r["status"] for r in found["requests"] if r["orderID"] not in old} == want
    assert old <= {r["orderID"] for r in found["requests"]}
    assert {r["productID"] for r in found["products"]} == {r["productID"] for r in _rows(sf, "products")}
    assert found["cart"] and found["alerts"] and found["refused"]


def test_requests_see_products_as_of_their_turn(spark):
    # A made-up catalog and request log in which families affect each other.
    log = [
        ("U1", "checkout.submit", None, None),
        ("S1", "product.patch", "PRD001", {"price": 99, "stock": 1}),
        ("S1", "order.decide", "1", {"status": "accepted"}),
        ("U2", "checkout.submit", None, None),
        ("U1", "favorite.add", "PRD002", None),
        ("U1", "review.add", "PRD002", {"rating": 5}),
        ("U2", "review.add", "PRD001", {"rating": 4}),
        ("U3", "checkout.submit", None, None),
        ("S1", "product.delete", "PRD002", None),
        ("U2", "review.add", "PRD002", {"rating": 3}),
        ("S1", "product.patch", "PRD002", {"price": 5}),
        ("S1", "sale.apply", "PRD001", {"discount_price": 80, "sale_start": "2027-01-01", "sale_end": "2027-02-01"}),
        ("S1", "product.patch", "PRD001", {"price": 70}),
        ("S1", "sale.remove", "PRD001", None),
    ]
    commands = [dict(seq=i, ts=NOW, actor=a, op=op, target=t, body=json.dumps(b or {})) for i, (a, op, t, b) in enumerate(log, 1)]
    product = dict(supplierID="S1", name="Chair", price=Decimal("10.00"), stock=5, created_at=NOW)
    rows = {
        "commands": commands,
        "products": [dict(product, productID="PRD001"), dict(product, productID="PRD002")],
        "cart": [dict(userID=u, items=json.dumps([{"productID": p, "quantity": 2}]))
                 for u, p in [("U1", "PRD001"), ("U2", "PRD001"), ("U3", "PRD002")]],
        "requests": [],
    }
    tables = {name: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])], schema)
              for name, schema in RAW.items()}
    final = replay.replay_log(SimpleNamespace(**tables))
    orders = {r.userID: r for r in final["requests"].collect()}
    assert {u: r.total_price for u, r in orders.items()} == {"U1": 20, "U2": 198, "U3": 20}
    assert json.loads(orders["U3"].products)[0]["productID"] == "PRD002"
    refused = {r.seq: r.reason for r in final["refused"].collect()}
    assert refused == {3: "short_stock", 10: "product_not_found", 11: "not_found"}
    assert [(r.productID, r.price, r.original_price, r.stock) for r in final["products"].collect()] == [("PRD001", 99, 99, 1)]
    assert [(r.productID, r.userID) for r in final["reviews"].collect()] == [("PRD001", "U2")]
    assert final["favorites"].count() == 0


def _price_history(products, commands):
    """{(productID, from_seq): (to_seq, price)} by applying the requests one by one."""
    catalog = {p["productID"]: dict(p) for p in products}
    found = {(k, 0): [None, p["price"]] for k, p in catalog.items()}
    since = dict.fromkeys(catalog, 0)
    created = model.product_creates(products, commands)
    for c in model.distinct_commands(commands, {"product.create", "product.patch", "product.delete", "sale.apply", "sale.remove"}):
        key, seq = c["target"], c["seq"]
        if c["op"] == "product.create":
            key = created[seq][1]
            if key is not None:
                catalog[key] = dict(productID=key, supplierID=c["actor"], original_price=None,
                                    price=model.positive_amount(model.body(c)["price"]))
                found[key, seq], since[key] = [None, catalog[key]["price"]], seq
            continue
        product = catalog.get(key)
        if product is None:
            continue
        if c["op"] == "product.delete":
            if c["actor"] == product["supplierID"]:
                found[key, since[key]][0] = seq
                del catalog[key]
            continue
        apply = model.patches if c["op"] == "product.patch" else model.sales
        changed = apply([product], [c]).get(key, product)
        catalog[key] = changed
        if changed["price"] != product["price"]:
            found[key, since[key]][0] = seq
            found[key, seq], since[key] = [None, changed["price"]], seq
    return {k: tuple(v) for k, v in found.items()}


def test_command_log_replay(spark, sf):
    found = _tables(replay.command_log_replay(spark, sf))
    refused = found["refused"]
    assert refused and len({r["seq"] for r in refused}) == len(refused)
    assert {r["family"] for r in refused} >= {"cart", "order", "review", "card"}
    prices = {k: price for (k, _), (end, price) in _price_history(_rows(sf, "products"), _rows(sf, "commands")).items()
              if end is None}
    assert {r["productID"]: Decimal(str(r["price"])) for r in found["products"]} == prices
    deleted = {p["productID"] for p in _rows(sf, "products")} - set(prices)
    assert deleted and not deleted & {r["productID"] for r in found["reviews"]}
    assert set(found) == {"products", "cart", "requests", "notifications", "users", "suppliers", "model_jobs", "reviews",
                          "favorites", "addresses", "payment_methods", "refused"}


def test_price_history(spark, sf):
    want = _price_history(_rows(sf, "products"), _rows(sf, "commands"))
    rows = replay.price_history(spark, sf).collect()
    assert {(r.productID, r.from_seq): (r.to_seq, r.price) for r in rows} == want
    assert len(rows) == len(want) > len(_rows(sf, "products"))


def test_product_funnel(spark, sf):
    commands, products = _rows(sf, "commands"), {p["productID"] for p in _rows(sf, "products")}
    customers = {}
    views = dict.fromkeys(products, 0)
    ops = {"product.view": 0, "favorite.add": 1, "cart.add": 2}
    for c in model.distinct_commands(commands, set(ops)):
        if c["target"] in products:
            views[c["target"]] += c["op"] == "product.view"
            if c["actor"] is not None:
                customers.setdefault((c["target"], ops[c["op"]]), set()).add(c["actor"])
    user = {c["seq"]: c["actor"] for c in model.distinct_commands(commands, {"checkout.submit"})}
    for seq, items in model.carts(_rows(sf, "cart"), commands, checkouts_reset=True)[2].items():
        for product, _ in items:
            customers.setdefault((product, 3), set()).add(user[seq])
    got = {r[0]: tuple(r[1:]) for r in behavior.product_funnel(spark, sf).collect()}
    assert got == {p: (views[p], *(len(customers.get((p, k), ())) for k in range(4))) for p in products}
