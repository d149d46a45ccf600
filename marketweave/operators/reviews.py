"""Ratings, review lists and favorites lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.ordering import newest_first_rank


def mean_half_up(total: str, count: str, places: int = 4):
    """total / count rounded half up to ``places`` decimals, in exact integer arithmetic."""
    scale = 10 ** places
    q = F.expr(f"(CAST({total} AS DECIMAL(38,0)) * {2 * scale} + {count}) div (2 * {count})")
    return F.when(F.col(count) > 0, (q.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({10 + places},{places})"))


def rating_aggregates(reviews: DataFrame) -> DataFrame:
    """productID, avg_rating, review_count over the given reviews."""
    agg = reviews.groupBy("productID").agg(F.count(F.lit(1)).alias("review_count"),
                                          F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    return agg.select("productID", mean_half_up("_sum", "_n").alias("avg_rating"),
                      F.col("review_count").cast("bigint").alias("review_count"))


def rating_summary(products: DataFrame, reviews: DataFrame, empty_as_zero: bool = False) -> DataFrame:
    """Average rating and review count per product.

    Products without rated reviews get a null average, or 0.0000 with
    ``empty_as_zero`` (the customer-facing view).
    """
    agg = rating_aggregates(reviews)
    avg = F.col("avg_rating")
    if empty_as_zero:
        avg = F.coalesce(avg, F.lit(0).cast("decimal(14,4)"))
    return (products.select("productID").join(agg, "productID", "left")
            .select("productID", avg.alias("avg_rating"),
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count")))


def supplier_reviews(reviews: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    joined = (reviews.join(products.select("productID", "supplierID", F.col("name").alias("product_name")), "productID")
              .join(users.select("userID", F.col("name").alias("customer_name")), "userID"))
    ranked = newest_first_rank(joined, ["supplierID"], "createdAt", "reviewID")
    return ranked.select("supplierID", "rank", "reviewID", "productID", "product_name", "customer_name", "rating",
                         "comment", "createdAt")


def product_reviews(reviews: DataFrame, users: DataFrame) -> DataFrame:
    joined = reviews.join(users.select("userID", "email"), "userID")
    ranked = newest_first_rank(joined, ["productID"], "createdAt", "reviewID")
    return ranked.select("productID", "rank", "reviewID", "userID", "email", "rating", "comment", "createdAt")


def user_favorites(favorites: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    joined = (favorites.join(products.select("productID", "name", "price", "supplierID"), "productID")
              .join(suppliers.select("supplierID", F.col("name").alias("supplier_name")), "supplierID"))
    ranked = newest_first_rank(joined, ["userID"], "added_at", "favoriteID")
    return ranked.select("userID", "rank", "favoriteID", "productID", "name", "price", "supplier_name", "added_at")
