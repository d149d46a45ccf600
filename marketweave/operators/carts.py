"""Carts: typed items, current prices, totals and checkout previews.

A cart is one row per user with its items as JSON text. Repeated product IDs are
resolved inside the row (the first item's quantity wins), so pricing needs no
shuffle on the cart side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.json_text import parse_array
from marketweave.operators.customers import default_payment, preferred_address
from marketweave.sources.schemas import RAW_CART_ITEM

DELIVERY_FEE = "15.00"


def cart_items(cart: DataFrame) -> DataFrame:
    """One row per item in cart order: userID, position, productID, quantity (missing as 1)."""
    items = F.coalesce(parse_array("items", RAW_CART_ITEM), F.array().cast(RAW_CART_ITEM))
    return (cart.select("userID", F.posexplode(items).alias("position", "i"))
            .select("userID", F.col("position").cast("int").alias("position"), F.col("i.productID").alias("productID"),
                    F.coalesce(F.trim(F.col("i.quantity")).try_cast("int"), F.lit(1)).alias("quantity")))


def first_items(cart: DataFrame) -> DataFrame:
    """One row per (userID, productID): the quantity of the first item naming the product."""
    items = F.coalesce(parse_array("items", RAW_CART_ITEM), F.array().cast(RAW_CART_ITEM))
    firsts = F.transform(F.array_distinct(F.transform(items, lambda i: i["productID"])),
                         lambda p: F.get(F.filter(items, lambda i: i["productID"].eqNullSafe(p)), 0))
    return (cart.select("userID", F.explode(firsts).alias("i"))
            .select("userID", F.col("i.productID").alias("productID"),
                    F.coalesce(F.trim(F.col("i.quantity")).try_cast("int"), F.lit(1)).alias("quantity")))


def price_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items of known products with current price and line total."""
    return (items.join(products.select("productID", "name", "price", "supplierID"), "productID")
            .withColumn("line_total", (F.col("price") * F.col("quantity")).cast("decimal(21,2)")))


def cart_lines(cart: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    named = suppliers.select("supplierID", F.col("name").alias("supplier_name"))
    return (price_lines(first_items(cart), products).join(named, "supplierID", "left")
            .select("userID", "productID", "name", "price", "quantity", "line_total", "supplier_name"))


def cart_totals(cart: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart row: number of priced lines and exact total, 0.00 when none."""
    per_user = (price_lines(first_items(cart), products).groupBy("userID")
                .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("line_total").alias("total")))
    return (cart.select("userID").join(per_user, "userID", "left")
            .select("userID", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("total", F.lit(0)).cast("decimal(31,2)").alias("total")))


def checkout_preview(users: DataFrame, cart: DataFrame, products: DataFrame, addresses: DataFrame,
                     payment_methods: DataFrame) -> DataFrame:
    totals = cart_totals(cart, products)
    address = preferred_address(addresses).select("userID", "addressID")
    card = default_payment(payment_methods).select("userID", "paymentID")
    order_total = F.coalesce("total", F.lit(0)).cast("decimal(31,2)")
    return (users.select("userID").join(address, "userID", "left").join(card, "userID", "left")
            .join(totals, "userID", "left")
            .select("userID", "addressID", "paymentID", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    order_total.alias("orderTotal"),
                    (order_total + F.lit(DELIVERY_FEE).cast("decimal(4,2)")).cast("decimal(32,2)").alias("summary")))
