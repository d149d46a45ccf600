"""Supplier dashboard metrics, each computed for every supplier in one job.

All metrics except the bestsellers start from distinct (supplier, order) pairs,
so an order counts once per supplier however many lines it has, and every
supplier on an order is credited the whole order total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.operators.orders import order_lines, supplier_order_pairs, supplier_orders

AMOUNT = "decimal(28,2)"


def _as_of(as_of: str):
    return F.to_timestamp(F.lit(as_of))


def _accepted_total():
    return F.when(F.col("status") == "Accepted", F.coalesce(F.col("total_price"), F.lit(0)))


def kpi_aggregates(pairs: DataFrame, as_of: str) -> DataFrame:
    """Order, pending, same-day, customer and recent-customer counts and profit, one pass."""
    today = F.to_date(_as_of(as_of))
    recent_start = F.date_sub(today, 7).cast("timestamp")
    return pairs.groupBy("supplierID").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("status") == "Pending").alias("pending"),
        F.count_if(F.to_date("created_at") == today).alias("dayorders"),
        F.count_distinct("userID").alias("totalcustomers"),
        F.count_distinct(F.when(F.col("created_at") >= recent_start, F.col("userID"))).alias("newcustomers"),
        F.coalesce(F.sum(_accepted_total()), F.lit(0)).cast(AMOUNT).alias("profit"),
    )


def supplier_kpis(suppliers: DataFrame, requests: DataFrame, as_of: str) -> DataFrame:
    """One row per supplier; suppliers without orders get zeros."""
    agg = kpi_aggregates(supplier_order_pairs(requests), as_of)
    zero = F.lit(0).cast("bigint")
    return (suppliers.select("supplierID").join(agg, "supplierID", "left").select(
        "supplierID",
        *[F.coalesce(c, zero).alias(c) for c in ("sales", "pending", "dayorders", "totalcustomers", "newcustomers")],
        F.coalesce("profit", F.lit(0).cast(AMOUNT)).alias("profit")))


def supplier_regions(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct state_region over all addresses of each supplier's customers.

    Both sides are made distinct before the join, so a customer with many orders
    or a supplier with many customers does not multiply rows.
    """
    customers = supplier_order_pairs(requests).select("supplierID", "userID").distinct()
    regions = addresses.where(F.col("state_region").isNotNull()).select("userID", "state_region").distinct()
    return customers.join(regions, "userID").select("supplierID", "state_region").distinct()


def supplier_monthly_income(requests: DataFrame) -> DataFrame:
    """Accepted revenue per supplier and calendar month number, years merged."""
    return (supplier_order_pairs(requests).where(F.col("status") == "Accepted")
            .groupBy("supplierID", F.month("created_at").alias("month"))
            .agg(F.sum(F.coalesce("total_price", F.lit(0))).cast(AMOUNT).alias("income")))


def supplier_weekday_income(requests: DataFrame) -> DataFrame:
    """Accepted revenue per supplier and weekday (Sunday = 1), over all time."""
    return (supplier_order_pairs(requests).where(F.col("status") == "Accepted")
            .groupBy("supplierID", F.dayofweek("created_at").alias("day_number"))
            .agg(F.sum(F.coalesce("total_price", F.lit(0))).cast(AMOUNT).alias("income"))
            .select("supplierID", "day_number",
                    F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_number")).alias("day_name"),
                    "income"))


# Full English weekday names, Sunday first (dayofweek numbering).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def supplier_bestsellers(requests: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top k product names per supplier by units ordered, any status.

    Lines are summed per (supplier, product) before they meet the products table,
    so the join sees one row per pair rather than one per line. Products sharing a
    lower-cased current name are merged; deleted products drop out.
    """
    per_product = (order_lines(requests).where(F.col("supplierID").isNotNull())
                   .groupBy("supplierID", F.upper("productID").alias("pid"))
                   .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))
    named = per_product.join(products.select(F.upper("productID").alias("pid"), "name"), "pid")
    groups = (named.groupBy("supplierID", F.lower("name").alias("key"))
              .agg(F.sum("units").cast("bigint").alias("units"), F.min("name").alias("product_name")))
    w = Window.partitionBy("supplierID").orderBy(F.col("units").desc(), F.col("product_name").asc())
    return (groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("supplierID", F.col("rank").cast("int").alias("rank"), "product_name", "units"))


def supplier_customers_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per supplier."""
    return (supplier_order_pairs(requests).groupBy("supplierID")
            .agg(F.approx_count_distinct("userID", rsd).cast("double").alias("customers")))


def supplier_dashboard(suppliers: DataFrame, requests: DataFrame, users: DataFrame, addresses: DataFrame,
                       products: DataFrame, as_of: str, part_orders: int = 1000) -> DataFrame:
    """One document per supplier: KPIs, all orders, regions, bestsellers and income.

    A supplier's order list grows without bound, so the document comes in parts
    numbered from 0, each with the next ``part_orders`` orders, newest first, and
    the same other fields. These are bounded: at most 12 months, 7 weekdays, k bestsellers and
    the distinct region names.
    """
    kpis = supplier_kpis(suppliers, requests, as_of)
    page = (supplier_orders(requests, users)
            .groupBy("supplierID", F.floor((F.col("rank") - 1) / part_orders).cast("int").alias("part")).agg(F.array_sort(F.collect_list(F.struct(
                "rank", "orderID", "customer_name", "status", "total_price", "created_at"))).alias("orders")))
    regions = (supplier_regions(requests, addresses).groupBy("supplierID")
               .agg(F.array_sort(F.collect_list("state_region")).alias("regions")))
    best = (supplier_bestsellers(requests, products).groupBy("supplierID")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "product_name", "units"))).alias("bestsellers")))
    monthly = (supplier_monthly_income(requests).groupBy("supplierID")
               .agg(F.array_sort(F.collect_list(F.struct("month", "income"))).alias("monthly_income")))
    weekday = (supplier_weekday_income(requests).groupBy("supplierID")
               .agg(F.array_sort(F.collect_list(F.struct("day_number", "day_name", "income"))).alias("weekday_income")))
    doc = kpis
    for part in (page, regions, best, monthly, weekday):
        doc = doc.join(part, "supplierID", "left")
    return doc.select(
        "supplierID", F.coalesce("part", F.lit(0)).alias("part"),
        "sales", "pending", "dayorders", "totalcustomers", "newcustomers", "profit",
        F.coalesce(F.col("orders"), F.array().cast(page.schema["orders"].dataType)).alias("orders"),
        F.coalesce(F.col("regions"), F.array().cast("array<string>")).alias("regions"),
        F.coalesce(F.col("bestsellers"), F.array().cast(best.schema["bestsellers"].dataType)).alias("bestsellers"),
        F.coalesce(F.col("monthly_income"), F.array().cast(monthly.schema["monthly_income"].dataType)).alias("monthly_income"),
        F.coalesce(F.col("weekday_income"), F.array().cast(weekday.schema["weekday_income"].dataType)).alias("weekday_income"),
    )
