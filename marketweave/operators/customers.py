"""Customer views: cards, addresses, profiles and account conflicts.

Per-user picks (preferred address, default card, first card) are ``max_by`` /
``min_by`` aggregates rather than windows: they combine map-side, so a user with
very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.json_text import parse_object

ADDRESS_FIELDS = ("full_name", "address_line", "city", "state_region", "zip_code", "country")


def masked_cards(payment_methods: DataFrame) -> DataFrame:
    return payment_methods.select(
        "paymentID", "userID", "name_on_card",
        F.concat(F.lit("**** **** **** "), F.col("last_four")).alias("masked"),
        F.concat_ws("/", F.col("expire_month").cast("string"), F.col("expire_year").cast("string")).alias("expiry"),
        "card_type", "is_default")


def address_book(addresses: DataFrame) -> DataFrame:
    return addresses.select("addressID", "userID", *ADDRESS_FIELDS, "is_selected", "created_at")


def preferred_address(addresses: DataFrame) -> DataFrame:
    """The selected address (newest, then lowest ID, if several), else the newest."""
    payload = F.struct("addressID", *ADDRESS_FIELDS, "is_selected")
    rank = F.struct(F.col("is_selected"), F.col("created_at"), -F.col("addressID"))
    return (addresses.groupBy("userID").agg(F.max_by(payload, rank).alias("a"))
            .select("userID", "a.*"))


def default_payment(payment_methods: DataFrame) -> DataFrame:
    """The lowest-ID default card per user; users without a default card are absent."""
    payload = F.struct("paymentID", "last_four", "card_type", "expire_month", "expire_year")
    return (payment_methods.where(F.col("is_default")).groupBy("userID")
            .agg(F.min_by(payload, F.col("paymentID")).alias("c")).select("userID", "c.*"))


def split_name(name):
    """(first, last): text before the first space of the trimmed name, and after it."""
    n = F.trim(name)
    at = F.instr(n, " ")
    first = F.when(at > 0, F.substring_index(n, " ", 1)).otherwise(n)
    last = F.when(at > 0, n.substr(at + 1, F.length(n))).otherwise(F.lit(""))
    return first, last


def customer_profiles(users: DataFrame, requests: DataFrame, addresses: DataFrame,
                      payment_methods: DataFrame) -> DataFrame:
    accepted = (requests.where(F.col("status") == "Accepted").groupBy("userID")
                .agg(F.count(F.lit(1)).alias("accepted_orders")))
    first_card = (payment_methods.groupBy("userID")
                  .agg(F.min_by("last_four", F.col("paymentID")).alias("card_last_four")))
    address = preferred_address(addresses).select("userID", "addressID")
    first, last = split_name(F.col("name"))
    return (users.select("userID", "name", "email", "phone")
            .join(accepted, "userID", "left").join(first_card, "userID", "left").join(address, "userID", "left")
            .select("userID", first.alias("first_name"), last.alias("last_name"), "email", "phone",
                    F.coalesce("accepted_orders", F.lit(0)).cast("bigint").alias("accepted_orders"),
                    "card_last_four", "addressID"))


def account_conflicts(registrations: DataFrame, users: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Registration requests whose email or phone already belongs to an account of the same kind.

    ``registrations`` has seq, op and body. Existing emails and phones are
    reduced to distinct keys per kind, then equi-joined; an OR-join would be a
    nested loop.
    """
    kinds = (users.select(F.lit("user.register").alias("op"), "email", "phone")
             .unionByName(suppliers.select(F.lit("supplier.register").alias("op"), "email", "phone")))
    emails = (kinds.select("op", F.lower("email").alias("email_key")).where(F.col("email_key").isNotNull())
              .distinct().withColumn("email_hit", F.lit(True)))
    phones = (kinds.select("op", F.col("phone").alias("phone_key"))
              .where(F.col("phone_key").isNotNull() & (F.col("phone_key") != "")).distinct()
              .withColumn("phone_hit", F.lit(True)))
    b = parse_object("body")
    regs = (registrations.select("seq", "op", b.alias("b")).where(F.col("b").isNotNull())
            .select("seq", "op", F.lower(F.trim(F.col("b")["email"])).alias("email_key"),
                    F.col("b")["phone"].alias("phone_key")))
    flagged = regs.join(emails, ["op", "email_key"], "left").join(phones, ["op", "phone_key"], "left")
    return flagged.select("seq", "op", F.when(F.col("email_hit"), F.lit("email"))
                          .when(F.col("phone_hit"), F.lit("phone")).alias("conflict"))


def conform_users(users: DataFrame) -> DataFrame:
    """One canonical ``photo`` column from whichever photo column the export has."""
    names = users.columns
    source = next((c for c in ("profile_photo", "profilePhoto", "photo") if c in names), None)
    photo = F.col(source).cast("string") if source else F.lit(None).cast("string")
    cols = [F.col(c) if c in names else F.lit(None).cast("string").alias(c)
            for c in ("userID", "email", "name", "phone", "address")]
    return users.select(*cols, photo.alias("photo"))
