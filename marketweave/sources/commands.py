"""The request log: one row per API request received after the snapshot.

A request may be delivered twice (same ``seq``, identical row). ``distinct_commands``
filters to the wanted operations first -- the filter reaches the Parquet scan --
and then keeps one row per seq.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.json_text import parse_object

# Operations that carry no body.
BODYLESS_OPS = (
    "cart.add", "cart.decrease", "cart.remove", "cart.clear", "checkout.submit", "market.view", "product.view",
    "favorite.add", "favorite.remove", "product.delete", "sale.remove", "review.delete", "address.delete",
    "address.select", "card.default", "notification.read",
)
# Operations whose body is a JSON object.
BODY_OPS = (
    "order.decide", "search", "review.add", "review.edit", "address.add", "address.edit", "card.add", "card.edit",
    "user.register", "user.edit", "supplier.register", "supplier.edit", "product.create", "product.patch",
    "sale.apply", "job.result",
)
ALL_OPS = BODYLESS_OPS + BODY_OPS


def distinct_commands(commands: DataFrame, ops: Iterable[str] | None = None) -> DataFrame:
    """One row per seq, optionally only for the given operations."""
    if ops is not None:
        commands = commands.where(F.col("op").isin(list(ops)))
    return commands.dropDuplicates(["seq"])


def body_field(name: str, body: str = "body") -> Column:
    """A body field as text (numbers and nested values as their JSON), null when absent."""
    return parse_object(body)[name]


def with_body(commands: DataFrame) -> DataFrame:
    """Add ``b``: the body as a map of field name to text, null unless a JSON object."""
    return commands.withColumn("b", parse_object("body"))


def target_as_long(col: str = "target") -> Column:
    """The target read as an integer key, null when it is not one."""
    return F.trim(F.col(col)).try_cast("bigint")


# Body fields of each operation family, kept as text columns in the typed tables.
FAMILIES = {
    "cart": (("cart.add", "cart.decrease", "cart.remove", "cart.clear"), ()),
    "checkout": (("checkout.submit",), ()),
    "order": (("order.decide",), ("status",)),
    "search": (("search",), ("q", "category", "style", "min_price", "max_price", "price_max", "material", "seats",
                             "limit", "offset")),
    "view": (("product.view", "market.view"), ()),
    "favorite": (("favorite.add", "favorite.remove"), ()),
    "review": (("review.add", "review.edit", "review.delete"), ("rating", "comment")),
    "address": (("address.add", "address.edit", "address.delete", "address.select"),
                ("full_name", "address_line", "city", "state_region", "zip_code", "country")),
    "card": (("card.add", "card.edit", "card.default"),
             ("nameOnCard", "cardNumber", "expiryDate", "cvv", "cardType", "setDefault")),
    "account": (("user.register", "user.edit", "supplier.register", "supplier.edit"),
                ("email", "first_name", "last_name", "name", "phone", "address", "photo")),
    "product": (("product.create", "product.patch", "product.delete"),
                ("name", "description", "price", "stock", "picture")),
    "sale": (("sale.apply", "sale.remove"), ("discount_price", "sale_start", "sale_end")),
    "notification": (("notification.read",), ()),
    "job": (("job.result",), ("glb_url", "obj_url", "error")),
}


def body_ok() -> Column:
    """Null body for an operation without one, or a JSON object body for a known operation."""
    known = F.col("op").isin(*ALL_OPS)
    no_body = F.col("op").isin(*BODYLESS_OPS) & F.col("body").isNull()
    return known & (no_body | parse_object("body").isNotNull())


def ingest_commands(commands: DataFrame) -> DataFrame:
    """One row per distinct seq with ``body_ok``."""
    return (commands.dropDuplicates(["seq"])
            .select("seq", "ts", "actor", "op", "target", F.coalesce(body_ok(), F.lit(False)).alias("body_ok")))


def stored_fields(body: Column, field: str) -> list[Column]:
    """The columns kept of a body field; of card numbers and codes only the last four digits and whether they are well-formed."""
    value = body[field]
    if field == "cardNumber":
        return [F.regexp_extract(value, r"([0-9]{4})\s*\z", 1).alias("last_four"),
                value.rlike(r"^[0-9]{4}( [0-9]{4}){3}\z").alias("number_ok")]
    if field == "cvv":
        return [value.rlike(r"^[0-9]{3}\z").alias("cvv_ok")]
    return [value.alias(field)]


def command_families(commands: DataFrame) -> dict[str, DataFrame]:
    """One typed table per operation family from distinct, well-formed commands."""
    good = commands.dropDuplicates(["seq"]).where(body_ok())
    b = parse_object("body")
    out = {}
    for family, (ops, fields) in FAMILIES.items():
        out[family] = good.where(F.col("op").isin(*ops)).select(
            "seq", "ts", "actor", "op", "target", *[c for f in fields for c in stored_fields(b, f)])
    return out


def command_quarantine(commands: DataFrame) -> DataFrame:
    """seq and reason of every distinct command whose body is not acceptable."""
    d = commands.dropDuplicates(["seq"]).where(~F.coalesce(body_ok(), F.lit(False)))
    return d.select("seq", F.when(~F.col("op").isin(*ALL_OPS), F.lit("unknown_op"))
                    .when(F.col("body").isNull(), F.lit("missing_body"))
                    .otherwise(F.lit("bad_body")).alias("reason"))
