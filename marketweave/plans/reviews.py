"""Rating and review list jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave.operators import reviews as ops
from marketweave.plans.common import snapshot


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.rating_summary(s.products, s.reviews)


def supplier_reviews(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.supplier_reviews(s.reviews, s.users, s.products)


def product_reviews(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.product_reviews(s.reviews, s.users)


def user_favorites(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.user_favorites(s.favorites, s.products, s.suppliers)


RATING_SUMMARY_SQL = """
WITH a AS (
  SELECT productID, count(*) AS n_all, sum(rating) AS total, count(rating) AS n FROM reviews GROUP BY productID
)
SELECT p.productID,
       CASE WHEN a.n > 0 THEN CAST(CAST((a.total * 20000 + a.n) // (2 * a.n) AS DECIMAL(38,0)) / 10000
                                   AS DECIMAL(14,4)) END AS avg_rating,
       CAST(coalesce(a.n_all, 0) AS BIGINT) AS review_count
FROM products p LEFT JOIN a USING (productID)
"""

SUPPLIER_REVIEWS_SQL = """
SELECT p.supplierID,
       CAST(row_number() OVER (PARTITION BY p.supplierID ORDER BY r.createdAt DESC, r.reviewID DESC) AS INTEGER)
         AS rank,
       r.reviewID, r.productID, p.name AS product_name, u.name AS customer_name, r.rating, r.comment, r.createdAt
FROM reviews r JOIN products p USING (productID) JOIN users u ON u.userID = r.userID
"""

PRODUCT_REVIEWS_SQL = """
SELECT r.productID,
       CAST(row_number() OVER (PARTITION BY r.productID ORDER BY r.createdAt DESC, r.reviewID DESC) AS INTEGER)
         AS rank,
       r.reviewID, r.userID, u.email, r.rating, r.comment, r.createdAt
FROM reviews r JOIN users u USING (userID)
"""

USER_FAVORITES_SQL = """
SELECT f.userID,
       CAST(row_number() OVER (PARTITION BY f.userID ORDER BY f.added_at DESC, f.favoriteID DESC) AS INTEGER) AS rank,
       f.favoriteID, f.productID, p.name, p.price, s.name AS supplier_name, f.added_at
FROM favorites f JOIN products p USING (productID) JOIN suppliers s ON s.supplierID = p.supplierID
"""


def customer_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """The customer-facing rating summary: products without ratings show 0.0000 instead of null."""
    s = snapshot(spark, root)
    return ops.rating_summary(s.products, s.reviews, empty_as_zero=True)


CUSTOMER_RATING_SUMMARY_SQL = """
WITH a AS (
  SELECT productID, count(*) AS n_all, sum(rating) AS total, count(rating) AS n FROM reviews GROUP BY productID
)
SELECT p.productID,
       CASE WHEN a.n > 0 THEN CAST(CAST((a.total * 20000 + a.n) // (2 * a.n) AS DECIMAL(38,0)) / 10000
                                   AS DECIMAL(14,4))
            ELSE CAST(0 AS DECIMAL(14,4)) END AS avg_rating,
       CAST(coalesce(a.n_all, 0) AS BIGINT) AS review_count
FROM products p LEFT JOIN a USING (productID)
"""
