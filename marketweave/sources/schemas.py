"""Declared schemas of the marketplace snapshot tables and of their typed forms."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW = {
    "users": _struct(("userID", _S), ("email", _S), ("name", _S), ("phone", _S), ("address", _S),
                     ("profile_photo", _S)),
    "suppliers": _struct(("supplierID", _S), ("email", _S), ("name", _S), ("phone", _S)),
    "products": _struct(
        ("productID", _S), ("supplierID", _S), ("name", _S), ("description", _S), ("price", MONEY),
        ("stock", _I), ("picture", _S), ("category", _S), ("style", _S), ("sales", _L),
        ("original_price", MONEY), ("discount_price", MONEY), ("sale_start", _TS), ("sale_end", _TS),
        ("model_status", _S), ("glb_url", _S), ("obj_url", _S), ("job_id", _S), ("model_error", _S),
        ("created_at", _TS)),
    "requests": _struct(("orderID", _L), ("userID", _S), ("products", _S), ("total_price", TOTAL),
                        ("status", _S), ("created_at", _TS)),
    "cart": _struct(("userID", _S), ("items", _S)),
    "favorites": _struct(("favoriteID", _L), ("userID", _S), ("productID", _S), ("added_at", _TS)),
    "reviews": _struct(("reviewID", _L), ("productID", _S), ("userID", _S), ("rating", _I),
                       ("comment", _S), ("createdAt", _TS)),
    "addresses": _struct(("addressID", _L), ("userID", _S), ("full_name", _S), ("address_line", _S),
                         ("city", _S), ("state_region", _S), ("zip_code", _S), ("country", _S),
                         ("is_selected", _B), ("created_at", _TS)),
    "payment_methods": _struct(("paymentID", _L), ("userID", _S), ("name_on_card", _S), ("last_four", _S),
                               ("expire_month", _I), ("expire_year", _I), ("is_default", _B),
                               ("card_type", _S), ("created_at", _TS)),
    "notifications": _struct(("id", _L), ("supplierID", _S), ("type", _S), ("message", _S),
                             ("is_read", _B), ("created_at", _TS)),
    "model_jobs": _struct(("id", _L), ("product_id", _S), ("payload", _S), ("status", _S), ("attempts", _I),
                          ("error", _S), ("created_at", _TS), ("picked_at", _TS), ("finished_at", _TS)),
    "commands": _struct(("seq", _L), ("ts", _TS), ("actor", _S), ("op", _S), ("target", _S), ("body", _S)),
}

SNAPSHOT_TABLES = ("users", "suppliers", "products", "requests", "cart", "favorites", "reviews", "addresses",
                   "payment_methods", "notifications", "model_jobs")

# One line of an order as stored in requests.products (price as text or number).
RAW_ORDER_LINE = "array<struct<productID:string,product_name:string,supplierID:string,price:string,quantity:string>>"
ORDER_LINE = T.StructType([
    T.StructField("productID", _S), T.StructField("product_name", _S), T.StructField("supplierID", _S),
    T.StructField("price", MONEY), T.StructField("quantity", _I)])

RAW_CART_ITEM = "array<struct<productID:string,quantity:string>>"
CART_ITEM = T.StructType([T.StructField("productID", _S), T.StructField("quantity", _I)])

RAW_JOB_PAYLOAD = "struct<imageUrls:array<string>>"
