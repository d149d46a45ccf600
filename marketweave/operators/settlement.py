"""Order settlement: suppliers' accept and reject decisions applied in request order.

A decision depends on earlier ones in two ways: an order leaves Pending once, whoever
of its suppliers decides, and an accepted decision takes its products' stock, all or
nothing. A product whose stock covers every unit that decisions may ask for can't run
short, so it ties no decisions together. What remains are scarce products and the
orders that need them; decisions are folded in seq order within each connected group
of those. Most orders are a group of their own, so even a single busy supplier's
decisions spread over all tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.components import connected_components
from marketweave.functions.json_text import parse_object
from marketweave.operators.orders import order_lines, with_typed_lines
from marketweave.operators.product_history import exists_at
from marketweave.session import materialize
from marketweave.sources.commands import target_as_long

STATUSES = ("Pending", "Accepted", "Rejected")


def normalize_status(text):
    t = F.trim(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def _fold_groups(batches):
    """Reasons of decisions in rows sorted by (group, seq), a group's first stock levels before all others.

    Only the current group's scarce stock and decided orders are held.
    """
    current, stock, decided = None, {}, set()
    for pdf in batches:
        seqs, reasons = [], []
        for group, seq, order, status, pids, amounts in zip(*(pdf[c] for c in ("group", "seq", "orderID", "status", "pids", "amounts"))):
            if group != current:
                current, stock, decided = group, {}, set()
            if status is None:
                stock[pids[0]] = None if amounts is None else amounts[0]
                continue
            reason = None
            if order in decided:
                reason = "processed"
            elif any(stock.get(p) is None or stock[p] < n for p, n in zip(pids, amounts)):
                reason = "short_stock"
            else:
                for p, n in zip(pids, amounts):
                    stock[p] -= n
                if status != "Pending":
                    decided.add(order)
            seqs.append(int(seq))
            reasons.append(reason)
        yield pd.DataFrame({"seq": seqs, "reason": pd.Series(reasons, dtype=object)})


def check_decisions(requests: DataFrame, decisions: DataFrame, created: DataFrame | None = None) -> DataFrame:
    """Decisions (seq, orderID, supplierID, status) with the ``static`` reason that no other decision changes.

    ``created`` optionally gives (orderID, from_seq) for orders placed by requests
    in the same log: a decision with a lower seq does not find them.
    """
    d = decisions.select("seq", F.col("actor").alias("supplierID"), target_as_long().alias("orderID"),
                         normalize_status(parse_object("body")["status"]).alias("status"))
    owned = (order_lines(requests).groupBy("orderID", "supplierID").agg(F.first("status").alias("order_status")))
    d = d.join(owned, ["orderID", "supplierID"], "left")
    late = F.lit(False)
    if created is not None:
        d = d.join(created.select("orderID", "from_seq"), "orderID", "left")
        late = F.coalesce(F.col("seq") < F.col("from_seq"), F.lit(False))
    static = (F.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), F.lit("bad_status"))
              .when(F.col("order_status").isNull() | late, F.lit("not_found"))
              .when(F.col("order_status") != "Pending", F.lit("processed")))
    return d.select("seq", "orderID", "supplierID", "status", static.alias("static"))


def needed_stock(requests: DataFrame, products: DataFrame, checked: DataFrame) -> DataFrame:
    """seq, pid and the units that each accepting decision takes of an existing product.

    Products with ``from_seq`` and ``to_seq`` count only for decisions while they exist.
    """
    lines = order_lines(requests).select("orderID", "supplierID", F.upper("productID").alias("pid"), "quantity")
    dates = [c for c in ("from_seq", "to_seq") if c in products.columns]
    known = F.col("pid") == F.col("_pid")
    if dates:
        known = known & exists_at(F.col("seq"))
    return (checked.where(F.col("static").isNull() & (F.col("status") == "Accepted")).select("seq", "orderID", "supplierID")
            .join(lines, ["orderID", "supplierID"])
            .join(products.select(F.upper("productID").alias("_pid"), *dates), known, "left_semi")
            .groupBy("seq", "orderID", "pid").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("need")))


def settle_orders(requests: DataFrame, products: DataFrame, decisions: DataFrame, created: DataFrame | None = None,
                  restocks: DataFrame | None = None):
    """Returns (outcome per decision, new stock per product taken from, new status per changed order).

    ``restocks`` optionally gives (seq, productID, stock) where requests in the same
    log set a product's stock between the decisions.
    """
    # Only decided orders matter; their lines are parsed once.
    decided = decisions.select(target_as_long().alias("orderID")).distinct()
    requests = materialize(with_typed_lines(requests.join(decided, "orderID", "left_semi")), "decided-orders")
    checked = materialize(check_decisions(requests, decisions, created), "checked-decisions")
    needs = materialize(needed_stock(requests, products, checked), "needed-stock")
    levels = products.groupBy(F.upper("productID").alias("pid")).agg(
        F.lit(None).cast("bigint").alias("seq"), F.max_by("stock", "productID").cast("bigint").alias("stock"))
    if restocks is not None:
        levels = levels.unionByName(restocks.select(F.upper("productID").alias("pid"), "seq", F.col("stock").cast("bigint").alias("stock")))
    levels = materialize(levels.join(needs.select("pid"), "pid", "left_semi"), "stock-levels")

    asked = needs.groupBy("pid").agg(F.sum(F.greatest("need", F.lit(0))).alias("asked"))
    lowest = levels.groupBy("pid").agg(F.min("stock").alias("lowest"), F.count_if(F.col("stock").isNull()).alias("unknown"))
    scarce = asked.join(lowest, "pid").where((F.col("unknown") > 0) | (F.col("lowest") < F.col("asked"))).select("pid")
    tight = materialize(needs.join(scarce, "pid", "left_semi"), "scarce-stock")
    order, product = F.concat(F.lit("order "), "orderID"), F.concat(F.lit("product "), "pid")
    groups = connected_components(tight.select(order.alias("a"), product.alias("b")))

    taken = tight.groupBy("seq").agg(F.collect_list(F.struct("pid", "need")).alias("_needs"))
    rows = (checked.where(F.col("static").isNull()).join(taken, "seq", "left")
            .select(order.alias("node"), "seq", "orderID", "status", F.coalesce("_needs.pid", F.array()).alias("pids"),
                    F.coalesce("_needs.need", F.array()).alias("amounts"))
            .unionByName(levels.join(scarce, "pid", "left_semi").select(
                product.alias("node"), "seq", F.array("pid").alias("pids"),
                F.when(F.col("stock").isNotNull(), F.array("stock")).alias("amounts")), allowMissingColumns=True)
            .join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("node", "component"))
    folded = (rows.repartition("group").sortWithinPartitions("group", F.asc_nulls_first("seq"))
              .mapInPandas(_fold_groups, "seq bigint, reason string"))
    reason = F.coalesce("static", "reason")
    outcome = materialize(checked.join(folded, "seq", "left").select(
        "seq", "orderID", "supplierID", "status", reason.isNull().alias("applied"), reason.alias("reason")), "settled-decisions")

    last = levels.groupBy("pid").agg(F.max("seq").alias("since"), F.max_by("stock", F.coalesce("seq", F.lit(-1))).alias("stock"))
    new_stock = (needs.join(outcome.where("applied").select("seq"), "seq", "left_semi").join(last, "pid")
                 .groupBy("pid", "stock").agg(F.sum(F.when(F.col("since").isNull() | (F.col("seq") > F.col("since")), F.col("need"))
                                                    .otherwise(0)).alias("taken"))
                 .select("pid", (F.col("stock") - F.col("taken")).cast("int").alias("stock")))
    new_status = (outcome.where(F.col("applied") & (F.col("status") != "Pending"))
                  .groupBy("orderID").agg(F.min_by("status", "seq").alias("status")))
    return outcome, new_stock, new_status


def apply_settlement(requests: DataFrame, products: DataFrame, new_stock: DataFrame, new_status: DataFrame):
    """(new requests table, new products table)."""
    st = new_status.withColumnRenamed("status", "_new")
    req = requests.join(st, "orderID", "left").select(*[
        F.coalesce("_new", "status").alias("status") if c == "status" else F.col(c) for c in requests.columns])
    ns = new_stock.withColumnRenamed("stock", "_new")
    prod = products.join(ns, F.upper(products["productID"]) == ns["pid"], "left").select(*[
        F.when(F.col("pid").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c) if c == "stock" else F.col(c)
        for c in products.columns])
    return req, prod
