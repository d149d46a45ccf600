"""Simple state changes driven by the request log: read flags, stale jobs, deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.sources.commands import target_as_long


def mark_read(notifications: DataFrame, reads: DataFrame) -> DataFrame:
    """notifications with is_read set for every id named by a read request (any actor)."""
    named = reads.select(target_as_long().alias("id")).where(F.col("id").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    cols = [(F.col("is_read") | F.coalesce("_hit", F.lit(False))).alias("is_read") if c == "is_read" else F.col(c)
            for c in notifications.columns]
    return notifications.join(named, "id", "left").select(*cols)


def rescue_stale_jobs(model_jobs: DataFrame, as_of: str, minutes: int = 30) -> DataFrame:
    """model_jobs with ``rescued`` and status 'queued' for jobs processing more than ``minutes`` whole minutes."""
    elapsed = F.expr(f"(unix_micros(to_timestamp('{as_of}')) - unix_micros(picked_at)) div 60000000")
    stale = ((F.col("status") == "processing") & F.col("finished_at").isNull() & F.col("picked_at").isNotNull()
             & (elapsed > minutes))
    return model_jobs.withColumn("rescued", F.coalesce(stale, F.lit(False))).withColumn(
        "status", F.when(F.col("rescued"), F.lit("queued")).otherwise(F.col("status")))


def delete_products(products: DataFrame, reviews: DataFrame, favorites: DataFrame, deletes: DataFrame):
    """Owner deletes with cascade to reviews and favorites; orders keep their lines.

    ``deletes`` has seq, actor, target. Returns (summary, products, reviews,
    favorites, refused). A second delete of an already deleted product is refused
    as not found.
    """
    owners = products.select(F.col("productID").alias("target"), F.col("supplierID").alias("_owner"))
    checked = deletes.join(owners, "target", "left")
    first = Window.partitionBy("target").orderBy("seq")
    valid = checked.where(F.col("_owner").isNotNull() & (F.col("actor") == F.col("_owner")))
    valid = valid.withColumn("_n", F.row_number().over(first))
    accepted = valid.where(F.col("_n") == 1).select(F.col("target").alias("productID"), F.col("_owner").alias("supplierID"))
    refused = (checked.join(valid.where(F.col("_n") == 1).select("seq"), "seq", "left_anti")
               .select("seq", F.when(F.col("_owner").isNull(), F.lit("not_found"))
                       .when(F.col("actor").eqNullSafe(F.col("_owner")), F.lit("not_found"))
                       .otherwise(F.lit("not_owner")).alias("reason")))
    gone = accepted.select("productID")
    rev_counts = reviews.join(gone, "productID", "left_semi").groupBy("productID").agg(
        F.count(F.lit(1)).alias("reviews_removed"))
    fav_counts = favorites.join(gone, "productID", "left_semi").groupBy("productID").agg(
        F.count(F.lit(1)).alias("favorites_removed"))
    summary = (accepted.join(rev_counts, "productID", "left").join(fav_counts, "productID", "left")
               .select("productID", "supplierID",
                       F.coalesce("reviews_removed", F.lit(0)).cast("bigint").alias("reviews_removed"),
                       F.coalesce("favorites_removed", F.lit(0)).cast("bigint").alias("favorites_removed")))
    return (summary, products.join(gone, "productID", "left_anti"), reviews.join(gone, "productID", "left_anti"),
            favorites.join(gone, "productID", "left_anti"), refused)
