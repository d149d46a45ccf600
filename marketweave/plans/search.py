"""Search jobs over a snapshot folder and its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave.functions.text import MATERIAL_WORDS
from marketweave.operators import search as ops
from marketweave.plans.common import snapshot
from marketweave.sources.commands import distinct_commands


def _searches(s):
    return distinct_commands(s.commands, ["search"]).select("seq", "body")


def search_token_matches(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.search_token_matches(_searches(s), s.products)


def search_facet_matches(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.search_facet_matches(_searches(s), s.products)


def product_material_classes(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_material_classes(snapshot(spark, root).products)


def product_seat_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_seat_counts(snapshot(spark, root).products)


_SEARCH_BODIES = """
s AS (SELECT DISTINCT ON (seq) seq, body FROM commands WHERE op = 'search'),
b AS (
  SELECT seq, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
                   THEN body END AS body
  FROM s
)
"""

SEARCH_TOKEN_MATCHES_SQL = f"""
WITH {_SEARCH_BODIES},
t AS (
  SELECT seq, list_distinct(list_filter(string_split_regex(lower(coalesce(body->>'q', '')), '\\s+'), lambda x: x <> ''))
    AS toks
  FROM b
)
SELECT seq, CAST((
  SELECT count(*) FROM products p WHERE NOT EXISTS (
    SELECT 1 FROM unnest(t.toks) AS u(tok)
    WHERE NOT (lower(coalesce(p.name, '')) LIKE '%' || tok || '%'
               OR lower(coalesce(p.description, '')) LIKE '%' || tok || '%'))
) AS BIGINT) AS matches
FROM t
"""

SEARCH_FACET_MATCHES_SQL = f"""
WITH {_SEARCH_BODIES},
f AS (
  SELECT seq, lower(body->>'category') AS cat, lower(body->>'style') AS sty,
         TRY_CAST(trim(body->>'min_price') AS DECIMAL(38,10)) AS lo,
         coalesce(TRY_CAST(trim(body->>'price_max') AS DECIMAL(38,10)),
                  TRY_CAST(trim(body->>'max_price') AS DECIMAL(38,10))) AS hi
  FROM b
)
SELECT seq, CAST((
  SELECT count(*) FROM products p
  WHERE (f.cat IS NULL OR lower(p.category) = f.cat) AND (f.sty IS NULL OR lower(p.style) = f.sty)
    AND (f.lo IS NULL OR p.price >= f.lo) AND (f.hi IS NULL OR p.price <= f.hi)
) AS BIGINT) AS matches
FROM f
"""


def _bounded(words: str) -> str:
    return f"(^|[^A-Za-z])({words})([^A-Za-z]|$)"


_MATERIAL_REGEX = {m: _bounded("|".join(w)) for m, w in MATERIAL_WORDS.items()}

PRODUCT_MATERIAL_CLASSES_SQL = "\nUNION ALL\n".join(
    f"SELECT productID, '{m}' AS material FROM products "
    f"WHERE coalesce(regexp_matches(name, '{r}', 'i'), false) "
    f"OR coalesce(regexp_matches(description, '{r}', 'i'), false)"
    for m, r in _MATERIAL_REGEX.items())

PRODUCT_SEAT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT productID, {n} AS seats FROM products WHERE "
    + " OR ".join(f"coalesce(regexp_matches({c}, '(^|[^A-Za-z0-9]){n}\\s*[- ]?\\s*(seater|seats|seat)([^A-Za-z0-9]|$)', 'i'), false)"
                  for c in ("name", "description"))
    for n in range(1, 10))


def search_page(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.search_page(_searches(s), s.products)


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often customers searched for each phrase, found nothing, or put a found product into the cart."""
    s = snapshot(spark, root)
    return ops.search_outcomes(distinct_commands(s.commands, ["search", "cart.add"]), s.products)
