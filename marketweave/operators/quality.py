"""Constraint report: snapshot rows that break a rule the stores enforce on write.

Each table is read once. It gives one row per value that a rule looks at: its keys, the
keys that it refers to, and missing or bad values. Duplicates of all tables are then found
by one grouped count, and orphans of all tables by one anti join with the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.session import materialize

KEYS = {
    "users": "userID", "suppliers": "supplierID", "products": "productID", "requests": "orderID",
    "favorites": "favoriteID", "reviews": "reviewID", "addresses": "addressID", "payment_methods": "paymentID",
    "notifications": "id", "model_jobs": "id",
}
MISSING = {"products": ["name", "price", "supplierID"], "requests": ["userID"], "reviews": ["productID", "userID"]}
# (table, column, referenced table)
ORPHANS = [
    ("products", "supplierID", "suppliers"), ("requests", "userID", "users"), ("favorites", "userID", "users"),
    ("reviews", "userID", "users"), ("addresses", "userID", "users"), ("payment_methods", "userID", "users"),
    ("favorites", "productID", "products"), ("reviews", "productID", "products"),
    ("model_jobs", "product_id", "products"), ("notifications", "supplierID", "suppliers"),
]
ORDER_STATUSES = ("Pending", "Accepted", "Rejected")


def _bad_values() -> dict[str, tuple[str, Column]]:
    return {
        "requests": ("status", ~F.col("status").isin(*ORDER_STATUSES)),
        "reviews": ("rating", (F.col("rating") < 1) | (F.col("rating") > 5)),
        "payment_methods": ("expire_month", (F.col("expire_month") < 1) | (F.col("expire_month") > 12)),
        "products": ("price", F.col("price") <= 0),
    }


def _checked_values(table: str, df: DataFrame) -> DataFrame:
    """(table_name, row_key, rule, column_name, ref, value) for each value of a row that a rule looks at."""
    def check(rule, column, value, ref=None):
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                        F.lit(ref).cast("string").alias("ref"), value.cast("string").alias("value"))

    key = KEYS[table]
    checks = [check("duplicate_key", key, F.col(key))]
    if table in ("users", "suppliers"):
        checks.append(check("duplicate_email", "email", F.lower(F.trim("email"))))
    if table == "favorites":
        both = F.col("userID").isNotNull() & F.col("productID").isNotNull()
        checks.append(check("duplicate_pair", "userID,productID", F.when(both, F.to_json(F.array("userID", "productID")))))
    checks += [check("missing", c, F.when(F.col(c).isNull(), F.lit(""))) for c in MISSING.get(table, ())]
    checks += [check("orphan", c, F.col(c), ref) for t, c, ref in ORPHANS if t == table]
    bad = _bad_values()
    if table in bad:
        column, is_bad = bad[table]
        checks.append(check("bad_value", column, F.when(is_bad, F.lit(""))))
    found = F.filter(F.array(*checks), lambda c: c["value"].isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                     F.inline(found))


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    values = materialize(reduce(DataFrame.unionByName, [_checked_values(t, tables[t]) for t in KEYS]), "checked-values")
    report = ["table_name", "row_key", "rule", "column_name"]
    wrong = values.where(F.col("rule").isin("missing", "bad_value"))
    unique = values.where(F.col("rule").startswith("duplicate"))
    group = ["table_name", "rule", "value"]
    repeated = unique.groupBy(*group).count().where(F.col("count") > 1)
    keys = values.where(F.col("rule") == "duplicate_key").select(F.col("table_name").alias("ref"), "value").distinct()
    orphans = values.where(F.col("rule") == "orphan").join(keys, ["ref", "value"], "left_anti")
    parts = [wrong, unique.join(repeated, group, "left_semi"), orphans]
    return reduce(DataFrame.unionByName, [p.select(*report) for p in parts]).distinct()
