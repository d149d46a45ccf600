"""The catalog over the course of the request log.

Products are created, patched, put on sale and deleted while other requests refer
to them. ``dated_catalog`` gives every product the seqs between which it exists,
and ``versions`` its name and price from seq to seq, so that a request can be
joined to the product as it was at that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.operators.merges import apply_patches, apply_sales


def exists_at(seq: Column) -> Column:
    """Whether a row with ``from_seq`` and ``to_seq`` holds at ``seq``."""
    return (seq > F.col("from_seq")) & (F.col("to_seq").isNull() | (seq < F.col("to_seq")))


def dated_catalog(products: DataFrame, new_products: DataFrame, created: DataFrame, deletes: DataFrame):
    """(all products with from_seq and to_seq, refused deletes).

    ``created`` has the seq of the request behind each new product. Snapshot
    products start at 0; ``to_seq`` is the owner's first delete, or null.
    """
    born = new_products.join(created.select("productID", F.col("seq").alias("from_seq")), "productID")
    known = products.withColumn("from_seq", F.lit(0).cast("bigint")).unionByName(born)
    owners = known.select(F.col("productID").alias("target"), F.col("supplierID").alias("_owner"), "from_seq")
    checked = deletes.select("seq", "actor", "target").join(owners, "target", "left")
    ends = (checked.where((F.col("actor") == F.col("_owner")) & (F.col("seq") > F.col("from_seq")))
            .groupBy("target").agg(F.min("seq").alias("to_seq")))
    judged = checked.join(ends, "target", "left").where(~F.col("seq").eqNullSafe(F.col("to_seq")))
    refused = judged.select("seq", F.when(exists_at(F.col("seq")), F.lit("not_owner"))
                            .otherwise(F.lit("not_found")).alias("reason"))
    return known.join(ends.withColumnRenamed("target", "productID"), "productID", "left"), refused


def split_by_existence(commands: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(commands whose target product exists at their seq, refusals of the others)."""
    dated = commands.join(catalog.select(F.col("productID").alias("target"), "from_seq", "to_seq"), "target", "left")
    alive = F.coalesce(exists_at(F.col("seq")), F.lit(False))
    return (dated.where(alive).select(*commands.columns),
            dated.where(~alive).select("seq", F.lit("not_found").alias("reason")))


def original_prices(catalog: DataFrame, patches: DataFrame, sales: DataFrame) -> DataFrame:
    """(productID, original): the price to restore after a sale, for products with an accepted sale request.

    It is the stored original price, else the price just before the first sale.
    """
    first = (sales.where(F.col("reason").isNull()).groupBy("productID")
             .agg(F.min(F.when(F.col("op") == "sale.apply", F.col("seq"))).alias("_first")))
    before = (patches.where(F.col("reason").isNull() & F.col("price").isNotNull()).join(first, "productID")
              .where(F.col("seq") < F.col("_first")).groupBy("productID").agg(F.max_by("price", "seq").alias("_patched")))
    return (catalog.select("productID", "original_price", "price").join(first, "productID")
            .join(before, "productID", "left")
            .select("productID", F.coalesce("original_price", "_patched", "price").alias("original")))


def versions(catalog: DataFrame, patches: DataFrame, sales: DataFrame, originals: DataFrame) -> DataFrame:
    """productID, supplierID, name and price from ``from_seq`` up to ``to_seq`` (null: still so)."""
    start = catalog.select("productID", F.col("from_seq").alias("seq"), "name", "price")
    patched = patches.where(F.col("reason").isNull()).select("productID", "seq", "name", "price")
    sold = (sales.where(F.col("reason").isNull()).join(originals, "productID")
            .select("productID", "seq", F.lit(None).cast("string").alias("name"),
                    F.when(F.col("op") == "sale.apply", F.col("discount_price")).otherwise(F.col("original")).alias("price")))
    in_order = Window.partitionBy("productID").orderBy("seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = start.unionByName(patched).unionByName(sold).select(
        "productID", F.col("seq").alias("from_seq"), F.last("name", ignorenulls=True).over(so_far).alias("name"),
        F.last("price", ignorenulls=True).over(so_far).alias("price"), F.lead("seq").over(in_order).alias("_next"))
    return (steps.join(catalog.select("productID", "supplierID", F.col("to_seq").alias("_end")), "productID")
            .select("productID", "supplierID", "name", "price", "from_seq", F.coalesce("_next", "_end").alias("to_seq")))


def price_stretches(product_versions: DataFrame) -> DataFrame:
    """One row for each unbroken stretch of the log in which a product has one price."""
    in_order = Window.partitionBy("productID").orderBy("from_seq")
    changes = (product_versions
               .withColumn("_before", F.lag("price").over(in_order))
               .withColumn("_end", F.last("to_seq").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("price"))))
    return changes.select("productID", "from_seq", F.coalesce(F.lead("from_seq").over(in_order), "_end").alias("to_seq"),
                          "price")


def final_products(catalog: DataFrame, patches: DataFrame, sales: DataFrame, originals: DataFrame,
                   product_versions: DataFrame) -> DataFrame:
    """The products that exist after the last request, with their final fields."""
    changed = apply_sales(apply_patches(catalog, patches)[1], sales)[1]
    prices = product_versions.groupBy("productID").agg(F.max_by("price", "from_seq").alias("_price"))
    applied = (sales.where(F.col("reason").isNull() & (F.col("op") == "sale.apply")).select("productID").distinct()
               .join(originals, "productID"))
    final = {"price": F.col("_price"), "original_price": F.coalesce("original", "original_price")}
    return (changed.where(F.col("to_seq").isNull()).join(prices, "productID").join(applied, "productID", "left")
            .select(*[final.get(c, F.col(c)).alias(c) for c in catalog.columns if c not in ("from_seq", "to_seq")]))
