"""Jobs applying simple request-driven state changes and the constraint report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave import DEFAULT_AS_OF
from marketweave.operators import quality, state
from marketweave.plans.common import save_changes, snapshot
from marketweave.session import materialize
from marketweave.sources.commands import distinct_commands


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return quality.constraint_report({t: getattr(s, t) for t in quality.KEYS})


def notifications_mark_read(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = snapshot(spark, root)
    updated = state.mark_read(s.notifications, distinct_commands(s.commands, ["notification.read"]))
    result = materialize(updated.select("id", "supplierID", "is_read"), "notifications-mark-read")
    save_changes(spark, "notifications_mark_read", out, {"notifications": updated})
    return result


def model_job_rescue(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    s = snapshot(spark, root)
    updated = state.rescue_stale_jobs(s.model_jobs, as_of)
    result = materialize(updated.select("id", "status", "picked_at", "rescued"), "model-job-rescue")
    save_changes(spark, "model_job_rescue", out, {"model_jobs": updated.drop("rescued")})
    return result


def product_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = snapshot(spark, root)
    deletes = distinct_commands(s.commands, ["product.delete"]).select("seq", "actor", "target")
    summary, products, reviews, favorites, refused = state.delete_products(s.products, s.reviews, s.favorites,
                                                                           deletes)
    summary = materialize(summary, "product-delete")
    save_changes(spark, "product_delete", out, {"products": products, "reviews": reviews, "favorites": favorites},
                        {"product_delete_refused": refused})
    return summary


_ORPHAN_CHECKS = [
    ("products", "productID", "supplierID", "suppliers", "supplierID"),
    ("requests", "orderID", "userID", "users", "userID"),
    ("favorites", "favoriteID", "userID", "users", "userID"),
    ("reviews", "reviewID", "userID", "users", "userID"),
    ("addresses", "addressID", "userID", "users", "userID"),
    ("payment_methods", "paymentID", "userID", "users", "userID"),
    ("favorites", "favoriteID", "productID", "products", "productID"),
    ("reviews", "reviewID", "productID", "products", "productID"),
    ("model_jobs", "id", "product_id", "products", "productID"),
    ("notifications", "id", "supplierID", "suppliers", "supplierID"),
]

CONSTRAINT_REPORT_SQL = "\nUNION\n".join(
    [f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, 'duplicate_key' AS rule, '{k}' AS column_name "
     f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
     for t, k in quality.KEYS.items()]
    + [f"SELECT '{t}', CAST({k} AS VARCHAR), 'duplicate_email', 'email' FROM {t} "
       f"WHERE lower(trim(email)) IN (SELECT lower(trim(email)) FROM {t} WHERE email IS NOT NULL "
       f"GROUP BY 1 HAVING count(*) > 1)"
       for t, k in (("users", "userID"), ("suppliers", "supplierID"))]
    + ["SELECT 'favorites', CAST(favoriteID AS VARCHAR), 'duplicate_pair', 'userID,productID' FROM favorites "
       "WHERE (userID, productID) IN (SELECT (userID, productID) FROM favorites WHERE userID IS NOT NULL "
       "AND productID IS NOT NULL GROUP BY userID, productID HAVING count(*) > 1)"]
    + [f"SELECT '{t}', CAST({quality.KEYS[t]} AS VARCHAR), 'missing', '{c}' FROM {t} WHERE {c} IS NULL"
       for t, cols in quality.MISSING.items() for c in cols]
    + [f"SELECT '{t}', CAST({k} AS VARCHAR), 'orphan', '{c}' FROM {t} WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT {rk} FROM {ref} WHERE {rk} IS NOT NULL)"
       for t, k, c, ref, rk in _ORPHAN_CHECKS]
    + ["SELECT 'requests', CAST(orderID AS VARCHAR), 'bad_value', 'status' FROM requests "
       "WHERE status NOT IN ('Pending', 'Accepted', 'Rejected')",
       "SELECT 'reviews', CAST(reviewID AS VARCHAR), 'bad_value', 'rating' FROM reviews WHERE rating < 1 OR rating > 5",
       "SELECT 'payment_methods', CAST(paymentID AS VARCHAR), 'bad_value', 'expire_month' FROM payment_methods "
       "WHERE expire_month < 1 OR expire_month > 12",
       "SELECT 'products', productID, 'bad_value', 'price' FROM products WHERE price <= 0"])

NOTIFICATIONS_MARK_READ_SQL = """
WITH r AS (SELECT DISTINCT TRY_CAST(trim(target) AS BIGINT) AS id FROM commands WHERE op = 'notification.read')
SELECT n.id, n.supplierID, n.is_read OR n.id IN (SELECT id FROM r WHERE id IS NOT NULL) AS is_read
FROM notifications n
"""

MODEL_JOB_RESCUE_SQL = """
WITH j AS (
  SELECT *, coalesce(status = 'processing' AND finished_at IS NULL AND picked_at IS NOT NULL
    AND (epoch_us(TIMESTAMPTZ '2027-01-01 12:00:00+00') - epoch_us(picked_at)) // 60000000 > 30, false) AS rescued
  FROM model_jobs
)
SELECT id, CASE WHEN rescued THEN 'queued' ELSE status END AS status, picked_at, rescued FROM j
"""

PRODUCT_DELETE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, actor, target FROM commands WHERE op = 'product.delete'),
gone AS (SELECT DISTINCT p.productID, p.supplierID FROM d JOIN products p ON p.productID = d.target
         AND p.supplierID = d.actor)
SELECT g.productID, g.supplierID,
       CAST((SELECT count(*) FROM reviews r WHERE r.productID = g.productID) AS BIGINT) AS reviews_removed,
       CAST((SELECT count(*) FROM favorites f WHERE f.productID = g.productID) AS BIGINT) AS favorites_removed
FROM gone g
"""
