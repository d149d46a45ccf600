"""Typed snapshots: JSON text columns become arrays and structs; bad rows are set aside.

``requests.products``, ``cart.items`` and ``model_jobs.payload`` hold JSON text.
The typed snapshot stores them as ``array<struct>`` / ``struct`` columns; rows whose
text does not parse go to a quarantine table with the table name, the row key and
a reason. The input folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.json_text import looks_like_array, looks_like_object, parse_array, parse_object
from marketweave.operators.orders import parsed_lines
from marketweave.sources.schemas import RAW_CART_ITEM, RAW_JOB_PAYLOAD

QUARANTINE_COLUMNS = ("table_name", "row_key", "column_name", "reason")


def typed_requests(requests: DataFrame) -> DataFrame:
    """requests with ``lines`` typed (null when the text is not a JSON array)."""
    return requests.select("orderID", "userID", parsed_lines(requests).alias("lines"), "total_price", "status",
                           "created_at")


def typed_cart(cart: DataFrame) -> DataFrame:
    items = F.transform(parse_array("items", RAW_CART_ITEM), lambda i: F.struct(
        i["productID"].alias("productID"), F.trim(i["quantity"]).try_cast("int").alias("quantity")))
    return cart.select("userID", items.alias("items"))


def typed_model_jobs(model_jobs: DataFrame) -> DataFrame:
    cols = [parse_object("payload", RAW_JOB_PAYLOAD).alias("payload") if c == "payload" else F.col(c)
            for c in model_jobs.columns]
    return model_jobs.select(*cols)


def _reason(text: str, shape) -> F.Column:
    return (F.when(F.col(text).isNull(), F.lit("null"))
            .when(~shape(F.col(text)), F.lit("not_json_of_expected_shape"))
            .otherwise(F.lit("malformed_json")))


def quarantine(raw: DataFrame, typed: DataFrame, table: str, key: str, text: str, parsed: str, shape) -> DataFrame:
    """Rows of ``raw`` whose ``text`` column did not type, with the reason."""
    joined = raw.select(key, text).join(typed.select(key, F.col(parsed).alias("_typed")), key)
    return (joined.where(F.col("_typed").isNull() & (F.col(text).isNotNull() | F.lit(table != "model_jobs")))
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                    F.lit(text).alias("column_name"), _reason(text, shape).alias("reason")))


def typed_snapshot(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """(typed tables, quarantine). Unparsable rows stay out of the typed nested tables."""
    req = typed_requests(tables["requests"])
    cart = typed_cart(tables["cart"])
    jobs = typed_model_jobs(tables["model_jobs"])
    q = (quarantine(tables["requests"], req, "requests", "orderID", "products", "lines", looks_like_array)
         .unionByName(quarantine(tables["cart"], cart, "cart", "userID", "items", "items", looks_like_array))
         .unionByName(quarantine(tables["model_jobs"], jobs, "model_jobs", "id", "payload", "payload",
                                 looks_like_object)))
    out = dict(tables)
    out["requests"] = req.where(F.col("lines").isNotNull())
    out["cart"] = cart.where(F.col("items").isNotNull())
    out["model_jobs"] = jobs
    return out, q
