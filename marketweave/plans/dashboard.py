"""Supplier dashboard jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave import DEFAULT_AS_OF
from marketweave.operators import dashboard as ops
from marketweave.operators import orders
from marketweave.plans.common import materialize, save_changes, snapshot
from marketweave.plans.sql_common import ORDER_LINES_CTE


def supplier_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = snapshot(spark, root)
    return ops.supplier_kpis(s.suppliers, s.requests, as_of)


def supplier_dashboard(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The dashboard reads the orders six times, so their JSON is parsed once into a typed table first."""
    s = snapshot(spark, root)
    typed = materialize(orders.with_typed_lines(s.requests), "typed-orders")
    return ops.supplier_dashboard(s.suppliers, typed, s.users, s.addresses, s.products, as_of)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_lines(snapshot(spark, root).requests)


def orders_containing_supplier(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_containing_supplier(snapshot(spark, root).requests)


def supplier_orders(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return orders.supplier_orders(s.requests, s.users)


def supplier_regions(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.supplier_regions(s.requests, s.addresses)


def supplier_monthly_income(spark: SparkSession, root: str) -> DataFrame:
    return ops.supplier_monthly_income(snapshot(spark, root).requests)


def supplier_weekday_income(spark: SparkSession, root: str) -> DataFrame:
    return ops.supplier_weekday_income(snapshot(spark, root).requests)


def supplier_bestsellers(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.supplier_bestsellers(s.requests, s.products)


def supplier_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return ops.supplier_customers_approx(snapshot(spark, root).requests)


def accepted_order_count(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return orders.accepted_order_count(s.users, s.requests)


def sales_counter_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Units sold per product; saves products with the new counter."""
    s = snapshot(spark, root)
    products = orders.products_with_rebuilt_sales(s.requests, s.products)
    result = materialize(orders.sales_counter_rebuild(s.requests, s.products), "sales-counter-rebuild")
    save_changes(spark, "sales_counter_rebuild", out, {"products": products})
    return result


SUPPLIER_KPIS_SQL = f"""
WITH {ORDER_LINES_CTE},
agg AS (
  SELECT supplierID, count(*) AS sales,
         count(*) FILTER (WHERE status = 'Pending') AS pending,
         count(*) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2027-01-01') AS dayorders,
         count(DISTINCT userID) AS totalcustomers,
         count(DISTINCT userID) FILTER (WHERE created_at AT TIME ZONE 'UTC' >= TIMESTAMP '2026-12-25 00:00:00')
           AS newcustomers,
         sum(CASE WHEN status = 'Accepted' THEN coalesce(total_price, 0) END) AS profit
  FROM pairs GROUP BY supplierID
)
SELECT s.supplierID,
       CAST(coalesce(a.sales, 0) AS BIGINT) AS sales, CAST(coalesce(a.pending, 0) AS BIGINT) AS pending,
       CAST(coalesce(a.dayorders, 0) AS BIGINT) AS dayorders,
       CAST(coalesce(a.totalcustomers, 0) AS BIGINT) AS totalcustomers,
       CAST(coalesce(a.newcustomers, 0) AS BIGINT) AS newcustomers,
       CAST(coalesce(a.profit, 0) AS DECIMAL(28,2)) AS profit
FROM suppliers s LEFT JOIN agg a USING (supplierID)
"""

ORDER_LINES_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT orderID, position, productID, product_name, supplierID, price, quantity, userID, status, created_at
FROM lines
"""

SUPPLIER_ORDERS_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT p.supplierID, p.orderID, u.name AS customer_name, p.status, p.total_price, p.created_at,
       CAST(row_number() OVER (PARTITION BY p.supplierID ORDER BY p.created_at DESC, p.orderID DESC) AS INTEGER)
         AS rank
FROM pairs p JOIN users u USING (userID)
"""

ORDERS_CONTAINING_SUPPLIER_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT p.supplierID, p.orderID, p.userID, r.products, p.total_price, p.status, p.created_at,
       CAST(row_number() OVER (PARTITION BY p.supplierID ORDER BY p.created_at DESC, p.orderID DESC) AS INTEGER)
         AS rank
FROM pairs p JOIN (SELECT DISTINCT orderID, products FROM requests) r USING (orderID)
"""

SUPPLIER_REGIONS_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT DISTINCT p.supplierID, a.state_region
FROM (SELECT DISTINCT supplierID, userID FROM pairs) p
JOIN addresses a USING (userID)
WHERE a.state_region IS NOT NULL
"""

SUPPLIER_MONTHLY_INCOME_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT supplierID, CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(sum(coalesce(total_price, 0)) AS DECIMAL(28,2)) AS income
FROM pairs WHERE status = 'Accepted' GROUP BY ALL
"""

SUPPLIER_WEEKDAY_INCOME_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT supplierID, CAST(dayofweek(created_at AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_number,
       dayname(created_at AT TIME ZONE 'UTC') AS day_name,
       CAST(sum(coalesce(total_price, 0)) AS DECIMAL(28,2)) AS income
FROM pairs WHERE status = 'Accepted' GROUP BY ALL
"""

SUPPLIER_BESTSELLERS_SQL = f"""
WITH {ORDER_LINES_CTE},
named AS (
  SELECT l.supplierID, p.name, coalesce(l.quantity, 0) AS q
  FROM lines l JOIN products p ON upper(l.productID) = upper(p.productID)
  WHERE l.supplierID IS NOT NULL
),
groups AS (
  SELECT supplierID, CAST(sum(q) AS BIGINT) AS units, min(name) AS product_name
  FROM named GROUP BY supplierID, lower(name)
)
SELECT supplierID, CAST(rank AS INTEGER) AS rank, product_name, units FROM (
  SELECT *, row_number() OVER (PARTITION BY supplierID ORDER BY units DESC, product_name ASC) AS rank FROM groups
) WHERE rank <= 5
"""

ACCEPTED_ORDER_COUNT_SQL = """
SELECT u.userID, CAST(count(r.orderID) AS BIGINT) AS accepted_orders
FROM users u LEFT JOIN requests r ON r.userID = u.userID AND r.status = 'Accepted'
GROUP BY u.userID
"""

SALES_COUNTER_REBUILD_SQL = f"""
WITH {ORDER_LINES_CTE},
u AS (
  SELECT upper(j->>'productID') AS pid,
         sum(CASE WHEN coalesce(TRY_CAST(trim(j->>'quantity') AS BIGINT), 0) = 0 THEN 1
                  ELSE TRY_CAST(trim(j->>'quantity') AS BIGINT) END) AS units
  FROM raw_lines GROUP BY 1
)
SELECT p.productID, CAST(u.units AS BIGINT) AS units FROM products p LEFT JOIN u ON upper(p.productID) = u.pid
"""
