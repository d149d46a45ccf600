"""What customers do: products bought together, the way from view to order, and who comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.json_text import parse_array
from marketweave.session import materialize


def ordered_ids() -> Column:
    """The different products of an order, trimmed and upper-cased."""
    lines = parse_array("products", "array<struct<productID:string>>")
    return F.array_compact(F.array_distinct(F.transform(lines, lambda l: F.upper(F.trim(l["productID"])))))


def bought_together(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For every product, the others found in the same orders, with the count and share of its orders.

    Each order gives its pairs once, in one direction, and a product paired with
    itself counts the orders that hold it; counts are summed before the shuffle.
    """
    return pair_shares(requests.select(ordered_ids().alias("ids")), products)


def pair_shares(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``bought_together`` for orders given as arrays ``ids`` of their different products."""
    pairs = (orders.select("ids", F.explode("ids").alias("a"))
             .select("a", F.explode(F.filter("ids", lambda x: x >= F.col("a"))).alias("b")))
    known = products.select(F.col("productID").alias("a"))
    counts = (pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).join(known, "a", "left_semi")
              .join(known.withColumnRenamed("a", "b"), "b", "left_semi"))
    counts = materialize(counts, "bought-together")
    holding = counts.where(F.col("a") == F.col("b")).select("a", F.col("n").alias("_orders"))
    one_way = counts.where(F.col("a") != F.col("b")).select("a", "b", "n")
    both_ways = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    return both_ways.join(holding, "a").select(
        F.col("a").alias("productID"), F.col("b").alias("other_productID"), F.col("n").alias("orders_together"),
        (F.col("n") / F.col("_orders")).alias("share"))


def customer_cohorts(requests: DataFrame) -> DataFrame:
    """Per month of first order, the customers ordering in each later month and their accepted revenue.

    Orders without a customer or a time are left out.
    """
    paid = F.when(F.col("status") == "Accepted", F.col("total_price"))
    months = (requests.where(F.col("userID").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("userID", F.trunc("created_at", "month").alias("month")).agg(F.sum(paid).alias("_paid")))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("userID")))
    return (months.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))


def product_funnel(products: DataFrame, commands: DataFrame, new_orders: DataFrame) -> DataFrame:
    """For every product, its views and the customers who viewed, saved, added and bought it.

    ``commands`` are distinct requests; ``new_orders`` the orders that they placed.
    Requests are summed by product and customer first, so that a popular product is
    spread over its customers.
    """
    bought = new_orders.select(F.explode(parse_array("products", "array<struct<productID:string>>")).alias("l"), "userID")
    events = (commands.select(F.col("target").alias("productID"), F.col("actor").alias("userID"), "op")
              .unionByName(bought.select("l.productID", "userID", F.lit("bought").alias("op"))))
    counts = {"viewers": "product.view", "savers": "favorite.add", "adders": "cart.add", "buyers": "bought"}
    by_customer = events.groupBy("productID", "userID").agg(
        *[F.count_if(F.col("op") == op).alias(name) for name, op in counts.items()])
    customer = F.col("userID").isNotNull()
    totals = by_customer.groupBy("productID").agg(
        F.sum("viewers").alias("views"), *[F.count_if(customer & (F.col(name) > 0)).alias(name) for name in counts])
    return products.select("productID").join(totals, "productID", "left").select(
        "productID", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("views", *counts)])
