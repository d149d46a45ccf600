"""Replaying cart requests: final carts, refused requests and the cart seen by each checkout.

A cart is an ordered list of items. Requests act on the items of one product
(add, decrease, remove) or on the whole cart (clear; a checkout also empties the
cart after reading it). The replay is cut into independent pieces:

* each (user, product) pair is folded on its own, in seq order, while its rows
  stream through a sorted partition (no pair is ever held whole);
* whole-cart resets reach a pair only through "the first reset after each of the
  pair's requests", found with a sliced look-ahead, so a reset is never copied to
  every product of the user;
* final positions come from sort keys kept by the fold: snapshot items keep
  their place, appended items follow in the order they were appended.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.functions.ordering import carry_value
from marketweave.operators.carts import cart_items

CART_OPS = ("cart.add", "cart.decrease", "cart.remove", "cart.clear")
SLICE = 4096

FOLD_OUT = T.StructType([
    T.StructField("rowtype", T.StringType()), T.StructField("userID", T.StringType()),
    T.StructField("productID", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("kind", T.IntegerType()), T.StructField("key", T.LongType()),
    T.StructField("quantity", T.IntegerType())])


class _PairFold:
    """The cart state of one (user, product) pair while its rows stream past."""

    def __init__(self, user, product, out):
        self.user, self.product, self.out = user, product, out
        self.items = []
        self.pending = None

    def reset(self):
        seq, is_checkout = self.pending
        self.pending = None
        if is_checkout and self.items:
            kind, key, qty = self.items[0]
            self.out.append(("line", self.user, self.product, seq, kind, key, qty))
        self.items = []

    def event(self, seq, op, reset_seq, reset_checkout):
        if self.pending is not None and self.pending[0] < seq:
            self.reset()
        if op == "cart.add":
            if self.items:
                self.items[0][2] += 1
            else:
                self.items.append([1, seq, 1])
        elif op == "cart.decrease":
            if not self.items:
                self.out.append(("refused", self.user, self.product, seq, None, None, None))
            else:
                self.items[0][2] -= 1
                if self.items[0][2] <= 0:
                    self.items.pop(0)
        elif op == "cart.remove":
            if not self.items:
                self.out.append(("refused", self.user, self.product, seq, None, None, None))
            else:
                self.items = []
        self.pending = None if reset_seq is None else (reset_seq, bool(reset_checkout))

    def finish(self):
        if self.pending is not None:
            self.reset()
        for kind, key, qty in self.items:
            self.out.append(("item", self.user, self.product, None, kind, key, qty))


def _nullable_int(v):
    return None if v is None or v != v else int(v)


def _fold_partition(batches):
    """Fold rows sorted by (user, product, row kind, key, seq): start, then snapshot items, then requests."""
    fold, current = None, None
    columns = [f.name for f in FOLD_OUT.fields]
    for pdf in batches:
        out = []
        if fold is not None:
            fold.out = out
        rows = zip(pdf["rowtype"], pdf["userID"], pdf["productID"], pdf["seq"], pdf["op"], pdf["key"],
                   pdf["quantity"], pdf["reset_seq"], pdf["reset_checkout"])
        for rowtype, user, product, seq, op, key, qty, reset_seq, reset_checkout in rows:
            if (user, product) != current:
                if fold is not None:
                    fold.finish()
                current = (user, product)
                fold = _PairFold(user, product, out)
            if rowtype == "start":
                r = _nullable_int(reset_seq)
                fold.pending = None if r is None else (r, bool(reset_checkout))
            elif rowtype == "init":
                fold.items.append([0, int(key), int(qty)])
            else:
                fold.event(int(seq), op, _nullable_int(reset_seq), reset_checkout)
        yield pd.DataFrame(out, columns=columns)
    if fold is not None:
        out = []
        fold.out = out
        fold.finish()
        yield pd.DataFrame(out, columns=columns)


def replay_carts(cart: DataFrame, commands: DataFrame, checkouts_reset: bool = False) -> DataFrame:
    """Fold cart requests (and, when ``checkouts_reset``, checkout.submit) over the snapshot.

    ``commands`` are distinct commands with non-null actor. Returns fold rows:
    'item' (a surviving item with its sort key), 'refused' (a request acting on
    an absent product) and 'line' (an item read by a checkout).
    """
    reset_ops = ["cart.clear"] + (["checkout.submit"] if checkouts_reset else [])
    cmds = commands.where(F.col("actor").isNotNull()).select(
        F.col("actor").alias("userID"), "seq", "op", F.col("target").alias("productID"))
    is_reset = F.col("op").isin(*reset_ops)
    marked = cmds.select("userID", "seq", "op", "productID",
                         F.when(is_reset, F.struct(F.col("seq").alias("s"),
                                                   (F.col("op") == "checkout.submit").alias("c"))).alias("_reset"))
    # Look-ahead: the first reset strictly after each pair request (seqs are distinct).
    ahead = carry_value(marked, ["userID"], "seq", "_reset", F.floor(F.col("seq") / SLICE), "_next", forward=False)
    pair_events = ahead.where(~is_reset & F.col("op").isin(*CART_OPS)).select(
        F.lit("event").alias("rowtype"), "userID", "productID", "seq", "op", F.lit(None).cast("long").alias("key"),
        F.lit(None).cast("int").alias("quantity"), F.col("_next.s").alias("reset_seq"),
        F.col("_next.c").alias("reset_checkout"))
    init = cart_items(cart).select(
        F.lit("init").alias("rowtype"), "userID", "productID", F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("op"), F.col("position").cast("long").alias("key"), "quantity",
        F.lit(None).cast("long").alias("reset_seq"), F.lit(None).cast("boolean").alias("reset_checkout"))
    first_reset = (cmds.where(is_reset).groupBy("userID")
                   .agg(F.min_by(F.struct(F.col("seq").alias("s"), (F.col("op") == "checkout.submit").alias("c")),
                                 "seq").alias("_r")))
    pairs = init.select("userID", "productID").unionByName(pair_events.select("userID", "productID")).distinct()
    start = pairs.join(first_reset, "userID", "left").select(
        F.lit("start").alias("rowtype"), "userID", "productID", F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("op"), F.lit(None).cast("long").alias("key"),
        F.lit(None).cast("int").alias("quantity"), F.col("_r.s").alias("reset_seq"),
        F.col("_r.c").alias("reset_checkout"))
    rows = init.unionByName(pair_events).unionByName(start)
    order = F.when(F.col("rowtype") == "start", 0).when(F.col("rowtype") == "init", 1).otherwise(2)
    ordered = (rows.repartition("userID", "productID")
               .sortWithinPartitions("userID", "productID", order, "key", "seq"))
    return ordered.mapInPandas(_fold_partition, FOLD_OUT)


def final_cart_items(folded: DataFrame) -> DataFrame:
    """userID, position (0-based), productID, quantity of every final cart."""
    items = folded.where(F.col("rowtype") == "item")
    w = Window.partitionBy("userID").orderBy("kind", "key")
    return items.select("userID", (F.row_number().over(w) - 1).cast("int").alias("position"), "productID",
                        "quantity")


def refused_requests(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("rowtype") == "refused").select("seq", F.lit("absent").alias("reason"))


def cart_snapshot(cart: DataFrame, final_items: DataFrame, users_with_commands: DataFrame) -> DataFrame:
    """The new cart table: one row per user in the old cart or with requests; items as JSON text."""
    lists = final_items.groupBy("userID").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("position", "productID", "quantity"))),
                              lambda i: F.struct(i["productID"].alias("productID"),
                                                 i["quantity"].alias("quantity")))).alias("items"))
    users = cart.select("userID").unionByName(users_with_commands.select("userID")).distinct()
    return users.join(lists, "userID", "left").select("userID", F.coalesce("items", F.lit("[]")).alias("items"))
