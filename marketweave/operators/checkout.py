"""Checkout: turning the cart seen by each checkout request into a Pending order.

The cart a checkout reads comes from the cart replay with checkouts acting as
resets (a checkout reads the cart, then empties it). Lines are priced at the
current product price; unknown products drop out, but a cart holding only
unknown products still becomes an order with no lines and total 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.ids import assign_numeric_ids
from marketweave.operators.carts_replay import replay_carts
from marketweave.operators.product_history import exists_at
from marketweave.session import materialize


def submit_orders(requests: DataFrame, cart: DataFrame, products: DataFrame, commands: DataFrame,
                  versions: DataFrame | None = None):
    """Returns (outcome per checkout, new order rows, per-product sales increments, folded carts).

    ``commands`` are distinct cart and checkout commands. New orders get
    orderIDs above every existing one, in seq order. With ``versions`` (products
    from ``from_seq`` to ``to_seq``) lines take name and price as of the checkout.
    """
    folded = materialize(replay_carts(cart, commands, checkouts_reset=True), "checkout-fold")
    read = folded.where(F.col("rowtype") == "line")
    checkouts = commands.where(F.col("op") == "checkout.submit").select("seq", "ts", F.col("actor").alias("userID"))
    had_items = read.select("seq").distinct().withColumn("_nonempty", F.lit(True))
    current = products if versions is None else versions
    dates = [] if versions is None else ["from_seq", "to_seq"]
    priced = read.join(current.select("productID", F.col("name").alias("product_name"), "supplierID", "price", *dates),
                       "productID")
    if versions is not None:
        priced = priced.where(exists_at(F.col("seq")))
    per_order = priced.groupBy("seq").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(18,2)").alias("total_price"),
        F.array_sort(F.collect_list(F.struct("kind", "key", "productID", "product_name", "supplierID", "price",
                                             "quantity"))).alias("_lines"))
    judged = checkouts.join(had_items, "seq", "left").join(per_order, "seq", "left")
    accepted = judged.where(F.col("_nonempty"))
    accepted = assign_numeric_ids(accepted, requests, "orderID", "seq")
    zero = F.lit(0).cast("decimal(18,2)")
    accepted = accepted.select("seq", "ts", "userID", "orderID", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                               F.coalesce("total_price", zero).alias("total_price"), "_lines")
    rejected = judged.where(F.col("_nonempty").isNull()).select(
        "seq", "userID", F.lit(None).cast("bigint").alias("orderID"), F.lit(None).cast("int").alias("n_lines"),
        F.lit(None).cast("decimal(18,2)").alias("total_price"), F.lit("empty_cart").alias("reason"))
    outcome = accepted.select("seq", "userID", "orderID", "n_lines", "total_price",
                              F.lit(None).cast("string").alias("reason")).unionByName(rejected)
    lines = F.transform(F.coalesce("_lines", F.array()), lambda l: F.struct(
        l["productID"].alias("productID"), l["product_name"].alias("product_name"),
        l["supplierID"].alias("supplierID"), l["price"].cast("string").alias("price"),
        l["quantity"].alias("quantity")))
    new_orders = accepted.select("orderID", "userID", F.to_json(lines).alias("products"), "total_price",
                                 F.lit("Pending").alias("status"), F.col("ts").alias("created_at"))
    q = F.col("quantity")
    increments = (priced.groupBy("productID")
                  .agg(F.sum(F.when(q.isNull() | (q == 0), F.lit(1)).otherwise(q)).cast("bigint").alias("units")))
    return outcome, new_orders, increments, folded


def bump_sales(products: DataFrame, increments: DataFrame) -> DataFrame:
    """products with ``sales`` raised by the increments (null sales count as 0)."""
    cols = [(F.coalesce("sales", F.lit(0)) + F.col("units")).alias("sales") if c == "sales" else F.col(c)
            for c in products.columns]
    touched = products.join(increments, "productID").select(*cols)
    return products.join(increments, "productID", "left_anti").unionByName(touched)


def emptied_carts(cart: DataFrame, outcome: DataFrame) -> DataFrame:
    """Users whose checkout was accepted get an empty cart."""
    done = outcome.where(F.col("reason").isNull()).select("userID").distinct()
    return (cart.join(done, "userID", "left_anti")
            .unionByName(cart.join(done, "userID", "left_semi").select("userID", F.lit("[]").alias("items"))))
