"""Jobs on customers' behavior over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave import DEFAULT_AS_OF
from marketweave.operators import behavior as ops
from marketweave.operators import carts_replay, checkout, forecast, suggestions
from marketweave.plans.common import snapshot
from marketweave.sources.commands import distinct_commands


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.bought_together(s.requests, s.products)


BOUGHT_TOGETHER_SQL = """
WITH o AS (
  SELECT list_distinct(list_transform(from_json(products, '["JSON"]'), lambda x: upper(trim(x->>'productID')))) AS ids
  FROM requests WHERE CASE WHEN json_valid(products) THEN json_type(products) = 'ARRAY' ELSE false END
),
numbered AS (SELECT row_number() OVER () AS n, ids FROM o),
held AS (
  SELECT n, id FROM (SELECT n, unnest(ids) AS id FROM numbered) WHERE id IN (SELECT productID FROM products)
),
orders_of AS (SELECT id, count(*) AS orders FROM held GROUP BY id)
SELECT a.id AS productID, b.id AS other_productID, count(*) AS orders_together,
       count(*) / any_value(orders)::DOUBLE AS share
FROM held a JOIN held b ON a.n = b.n AND a.id <> b.id JOIN orders_of ON orders_of.id = a.id
GROUP BY a.id, b.id
"""


def customer_suggestions(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return suggestions.customer_suggestions(s.users, s.requests, s.products)


CUSTOMER_SUGGESTIONS_SQL = f"""
WITH shares AS ({BOUGHT_TOGETHER_SQL}),
owned AS (
  SELECT DISTINCT userID, upper(trim(unnest(from_json(products, '["JSON"]'))->>'productID')) AS productID
  FROM requests WHERE CASE WHEN json_valid(products) THEN json_type(products) = 'ARRAY' ELSE false END
    AND userID IN (SELECT userID FROM users)
),
scores AS (
  SELECT userID, other_productID AS productID, sum(CAST(round(share, 6) AS DECIMAL(18,6))) AS score
  FROM owned JOIN shares USING (productID) GROUP BY ALL
)
SELECT userID, productID, CAST(row_number() OVER (PARTITION BY userID ORDER BY score DESC, productID) AS INTEGER) AS rank,
       CAST(score AS DECIMAL(18,6)) AS score
FROM scores ANTI JOIN owned USING (userID, productID) QUALIFY rank <= 10
"""


def demand_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Units that each product will sell in the next four weeks, and how the same forecast did on the last four."""
    s = snapshot(spark, root)
    return forecast.demand_forecast(s.products, s.requests, as_of)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_cohorts(snapshot(spark, root).requests)


CUSTOMER_COHORTS_SQL = """
WITH months AS (
  SELECT userID, CAST(date_trunc('month', created_at) AS DATE) AS month,
         sum(CASE WHEN status = 'Accepted' THEN coalesce(total_price, 0) ELSE 0 END) AS paid
  FROM requests WHERE userID IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY userID) AS cohort FROM months)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, count(*) AS customers,
       CAST(sum(paid) AS DECIMAL(18,2)) AS revenue
FROM cohorts GROUP BY ALL
"""


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    carts = distinct_commands(s.commands, [*carts_replay.CART_OPS, "checkout.submit"])
    _, new_orders, _, _ = checkout.submit_orders(s.requests, s.cart, s.products, carts)
    seen = distinct_commands(s.commands, ["product.view", "favorite.add", "cart.add"])
    return ops.product_funnel(s.products, seen, new_orders)
