"""Orders: typing the JSON line arrays, unnesting them and (supplier, order) pairs.

An order (a ``requests`` row) keeps its lines as JSON text. An order belongs to
every supplier named by one of its lines; most supplier metrics count each
(supplier, order) pair once, however many lines the supplier has on the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.json_text import parse_array
from marketweave.functions.ordering import newest_first_rank
from marketweave.sources.schemas import RAW_ORDER_LINE

ORDER_COLUMNS = ("orderID", "userID", "total_price", "status", "created_at")


def _typed_line(l):
    return F.struct(
        F.upper(F.trim(l["productID"])).alias("productID"),
        l["product_name"].alias("product_name"),
        l["supplierID"].alias("supplierID"),
        F.trim(l["price"]).try_cast("decimal(10,2)").alias("price"),
        F.trim(l["quantity"]).try_cast("int").alias("quantity"),
    )


def parsed_lines(requests: DataFrame):
    """Column: the typed line array, null when the text is not a JSON array.

    A DataFrame that already carries typed ``lines`` (see ``typed_orders``) is
    used as is, so a job that reads the orders several times parses them once.
    """
    if "lines" in requests.columns:
        return F.col("lines")
    return F.transform(parse_array("products", RAW_ORDER_LINE), _typed_line)


def with_typed_lines(requests: DataFrame) -> DataFrame:
    """Every order with ``lines`` typed (null when its text is not a JSON array), unfiltered."""
    return requests.select("orderID", "userID", parsed_lines(requests).alias("lines"), "total_price", "status",
                           "created_at")


def typed_orders(requests: DataFrame) -> DataFrame:
    """One row per order whose products text is a JSON array, with typed ``lines``."""
    return (requests.select("orderID", "userID", parsed_lines(requests).alias("lines"), "total_price", "status",
                            "created_at")
            .where(F.col("lines").isNotNull()))


def order_lines(requests: DataFrame) -> DataFrame:
    """One row per line of every parsable order, with its 0-based position."""
    return (requests.select(*ORDER_COLUMNS, F.posexplode(parsed_lines(requests)).alias("position", "l"))
            .select("orderID", F.col("position").cast("int").alias("position"), "l.productID", "l.product_name",
                    "l.supplierID", "l.price", "l.quantity", "userID", "status", "created_at"))


def supplier_order_pairs(requests: DataFrame, *also: str) -> DataFrame:
    """Distinct (supplierID, order) pairs; lines without a supplier are ignored.

    Only the supplierID of each line is parsed, and the pairs of one order are made
    distinct inside the row, so no shuffle is needed. ``also`` names further columns to keep.
    """
    lines = (F.col("lines") if "lines" in requests.columns
             else parse_array("products", "array<struct<supplierID:string>>"))
    suppliers = F.array_compact(F.array_distinct(F.transform(lines, lambda l: l["supplierID"])))
    return requests.select(F.explode(suppliers).alias("supplierID"), *ORDER_COLUMNS, *also)


def orders_containing_supplier(requests: DataFrame) -> DataFrame:
    """Every supplier's orders, once for each with a line of theirs, ranked newest first, with the order's full text."""
    ranked = newest_first_rank(supplier_order_pairs(requests, "products"), ["supplierID"], "created_at", "orderID")
    return ranked.select("supplierID", "orderID", "userID", "products", "total_price", "status", "created_at", "rank")


def supplier_orders(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each supplier's orders with the customer's name, ranked newest first."""
    named = supplier_order_pairs(requests).join(
        users.select("userID", F.col("name").alias("customer_name")), "userID")
    ranked = newest_first_rank(named, ["supplierID"], "created_at", "orderID")
    return ranked.select("supplierID", "orderID", "customer_name", "status", "total_price", "created_at", "rank")


def accepted_order_count(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted orders per user, 0 for users without any."""
    counts = (requests.where(F.col("status") == "Accepted").groupBy("userID")
              .agg(F.count(F.lit(1)).alias("accepted_orders")))
    return (users.select("userID").join(counts, "userID", "left")
            .select("userID", F.coalesce("accepted_orders", F.lit(0)).cast("bigint").alias("accepted_orders")))


def product_units(requests: DataFrame, *by: str) -> DataFrame:
    """Units ordered per upper-cased productID, and per value of ``by``, over all orders, any status.

    A zero or missing quantity counts 1. Lines are summed map-side before the
    shuffle, so a best-selling product does not overload one task.
    """
    if "lines" in requests.columns:
        lines = requests.select(F.explode("lines").alias("l"), *by)
        q = F.col("l.quantity").cast("bigint")
    else:
        lines = requests.select(F.explode(parse_array("products", "array<struct<productID:string,quantity:string>>"))
                                .alias("l"), *by)
        q = F.trim(F.col("l.quantity")).try_cast("bigint")
    return (lines.select(F.upper(F.col("l.productID")).alias("pid"),
                         F.when(q.isNull() | (q == 0), F.lit(1)).otherwise(q).alias("q"), *by)
            .groupBy("pid", *by).agg(F.sum("q").alias("units")))


def sales_counter_rebuild(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's all-time units sold; null when no line names it."""
    units = product_units(requests)
    return (products.select("productID").join(units, F.upper(products["productID"]) == units["pid"], "left")
            .select("productID", F.col("units").cast("bigint").alias("units")))


def products_with_rebuilt_sales(requests: DataFrame, products: DataFrame) -> DataFrame:
    """The products table with ``sales`` replaced by the rebuilt counter."""
    units = sales_counter_rebuild(requests, products).withColumnRenamed("units", "_units")
    cols = [F.col("_units").alias("sales") if c == "sales" else F.col(c) for c in products.columns]
    return products.join(units, "productID", "left").select(*cols)
