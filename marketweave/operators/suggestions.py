"""Suggests products to customers from what others bought together.

A candidate's score adds up its shares in the orders of each of the customer's products. As the
shares of one product add up to the mean number of other products in its orders, only a bounded
number of them can be large, however many partners a popular product has. So each customer's
candidates are first ranked by large shares alone. Small shares are looked up only for candidates
that could still reach the top with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.ordering import spread_row_number
from marketweave.operators.behavior import ordered_ids, pair_shares
from marketweave.session import materialize

#: Shares from here on are large. Shares and scores are in millionths.
LARGE_SHARE = 1000
#: The products of customers with more than this are added up across tasks.
MANY_PRODUCTS = 20_000


def _whole_customers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by customer, cut only between customers."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        last = pc.index(rows["userID"], rows["userID"][-1]).as_py()
        if last:
            yield rows[:last]
        rest = rows[last:]
    if rest:
        yield rest


def _leading(rows: pa.Table, k: int) -> pa.RecordBatch:
    """Per customer, the candidates that can be among the best ``k``, with their scores from large shares.

    ``missing`` is above what small shares can add to any score. If they could lift a product
    without large shares to the top, the customer gets a single row without product.
    """
    users = rows["userID"].combine_chunks().dictionary_encode()
    user, partners = users.indices.to_numpy().astype(np.int64), rows["partners"].combine_chunks()
    sizes = partners.value_lengths().to_numpy()
    found, at = np.unique(np.repeat(user, sizes) << 32 | partners.flatten().to_numpy(), return_inverse=True)
    scores = np.bincount(at, np.repeat(rows["share"].to_numpy(), sizes), len(found)).astype(np.int64)
    new = ~np.isin(found, user << 32 | rows["own"].to_numpy())
    found, scores = found[new], scores[new]
    order = np.lexsort((found, -scores, found >> 32))
    found, scores = found[order], scores[order]

    n = len(users.dictionary)
    missing = np.bincount(user, rows["missing"].to_numpy(), n).astype(np.int64)
    owner = found >> 32
    rank = np.arange(len(found)) - np.searchsorted(owner, np.arange(n))[owner]
    last = np.zeros(n, np.int64)
    last[owner[rank == k - 1]] = scores[rank == k - 1]
    unsettled = missing > last
    keep = ~unsettled[owner] & ((rank < k) | (scores + missing[owner] > last[owner]) & (missing[owner] > 0))
    again = np.flatnonzero(unsettled)
    owner, other = np.append(owner[keep], again), np.append(found[keep] & 0xFFFFFFFF, np.zeros(len(again), np.int64))
    return pa.RecordBatch.from_pydict({
        "userID": users.dictionary.take(pa.array(owner)),
        "other": pa.array(other, pa.int32(), mask=np.arange(len(other)) >= keep.sum()),
        "score": pa.array(np.append(scores[keep], np.zeros(len(again), np.int64))), "missing": pa.array(missing[owner])})


def customer_suggestions(users: DataFrame, requests: DataFrame, products: DataFrame, k: int = 10,
                         large_share: int = LARGE_SHARE, many_products: int = MANY_PRODUCTS) -> DataFrame:
    """For every customer, the ``k`` products most often bought together with theirs that they haven't ordered."""
    # Numbers follow the order of the IDs, which decides between equal scores.
    names = materialize(spread_row_number(
        products.select("productID").where(F.col("productID").isNotNull()).distinct(), [], [F.col("productID").asc()],
        F.substring("productID", 1, 7), descending=False, out="own"), "product-numbers")
    others = names.withColumnsRenamed({"productID": "other_productID", "own": "other"})
    orders = materialize(requests.select("userID", ordered_ids().alias("ids")), "orders")
    owned = materialize(orders.join(users.select("userID"), "userID", "left_semi")
                        .select("userID", F.explode("ids").alias("productID")).distinct()
                        .join(names, "productID").select("userID", "own"), "owned")
    share = (F.round("share", 6).cast("decimal(18,6)") * 1_000_000).cast("int")
    shares = materialize(pair_shares(orders, products).join(names, "productID").join(others, "other_productID")
                         .select("own", "other", share.alias("share")), "shares")

    small = shares.where(F.col("share") < large_share)
    bounds = small.groupBy("own").agg((F.max("share") + 1).alias("missing"))
    lists = (shares.where(F.col("share") >= large_share).groupBy("own", "share")
             .agg(F.collect_list("other").alias("partners"), F.lit(0).alias("missing"))
             .unionByName(bounds.select("own", F.lit(0).alias("share"), F.array().cast("array<int>").alias("partners"), "missing")))
    many = owned.groupBy("userID").count().where(F.col("count") > many_products).select("userID")
    leading = materialize(
        owned.join(many, "userID", "left_anti").join(lists, "own").repartition("userID").sortWithinPartitions("userID")
        .mapInArrow(lambda batches: (_leading(rows, k) for rows in _whole_customers(batches)),
                    "userID string, other int, score long, missing long"), "leading")

    close = leading.where(F.col("other").isNotNull())
    added = (close.where(F.col("missing") > 0).select("userID", "other")
             .join(owned.join(bounds, "own", "left_semi"), "userID").join(small, ["own", "other"])
             .groupBy("userID", "other").agg(F.sum("share").alias("added")))
    scores = close.join(added, ["userID", "other"], "left").select(
        "userID", "other", (F.col("score") + F.coalesce("added", F.lit(0))).alias("score"))
    in_full = many.union(leading.where(F.col("other").isNull()).select("userID"))
    full = (owned.join(in_full, "userID", "left_semi").join(shares, "own").groupBy("userID", "other")
            .agg(F.sum("share").alias("score")).join(owned.withColumnRenamed("own", "other"), ["userID", "other"], "left_anti"))

    best = Window.partitionBy("userID").orderBy(F.col("score").desc(), "other")
    return (scores.unionByName(full).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(others, "other").select("userID", F.col("other_productID").alias("productID"), "rank",
                                          (F.col("score").cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)").alias("score")))
