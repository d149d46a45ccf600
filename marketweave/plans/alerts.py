"""Alert jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave import DEFAULT_AS_OF
from marketweave.operators import alerts as ops
from marketweave.plans.common import save_changes, snapshot
from marketweave.session import materialize
from marketweave.plans.sql_common import ORDER_LINES_CTE


def new_order_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ops.new_order_alerts(snapshot(spark, root).requests, as_of)


def model_ready_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.model_ready_alerts(s.model_jobs, s.products)


def stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ops.stock_alerts(snapshot(spark, root).products)


def alert_poll(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Alerts to send at as_of; saves notifications with them appended."""
    s = snapshot(spark, root)
    emitted = materialize(ops.alert_poll(s.model_jobs, s.products, s.requests, s.notifications, as_of), "new-alerts")
    new = ops.as_notifications(emitted, s.notifications, F.to_timestamp(F.lit(as_of)))
    save_changes(spark, "alert_poll", out, {"notifications": s.notifications.unionByName(new)})
    return emitted


def throttle_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = snapshot(spark, root)
    return ops.throttle_alerts(ops.order_alert_candidates(s.requests), s.notifications)


def notification_feed(spark: SparkSession, root: str) -> DataFrame:
    return ops.notification_feed(snapshot(spark, root).notifications)


def notification_unread(spark: SparkSession, root: str) -> DataFrame:
    return ops.notification_unread(snapshot(spark, root).notifications)


_MESSAGE = ("'New request for your product ''' || coalesce(product_name, 'undefined') || ''' (x' || "
            "coalesce(CAST(quantity AS VARCHAR), 'undefined') || ')'")

NEW_ORDER_ALERTS_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT orderID, position, supplierID, 'NEW_REQUEST' AS type, {_MESSAGE} AS message
FROM lines
WHERE supplierID IS NOT NULL AND created_at >= TIMESTAMPTZ '2027-01-01 12:00:00+00' - INTERVAL 5 MINUTE
"""

MODEL_READY_ALERTS_SQL = """
SELECT j.id, p.supplierID, 'MODEL_READY' AS type, 'Your 3D model for product ' || j.product_id || ' is ready!' AS message
FROM model_jobs j JOIN products p ON p.productID = j.product_id
WHERE j.status = 'ready' AND p.supplierID IS NOT NULL
"""

STOCK_ALERTS_SQL = """
SELECT productID, supplierID,
       CASE WHEN stock = 0 THEN 'OUT_OF_STOCK' ELSE 'LOW_STOCK' END AS type,
       CASE WHEN stock = 0 THEN 'Product ''' || name || ''' (ID: ' || productID || ') is OUT OF STOCK!'
            ELSE 'Product ''' || name || ''' (ID: ' || productID || ') is running low. Only '
                 || CAST(stock AS VARCHAR) || ' left.' END AS message
FROM products WHERE stock <= 10
"""

ALERT_POLL_SQL = f"""
WITH {ORDER_LINES_CTE},
cand AS (
  SELECT p.supplierID, 'MODEL_READY' AS type, 'Your 3D model for product ' || j.product_id || ' is ready!' AS message
  FROM model_jobs j JOIN products p ON p.productID = j.product_id
  WHERE j.status = 'ready' AND p.supplierID IS NOT NULL
  UNION
  SELECT supplierID, 'NEW_REQUEST', {_MESSAGE} FROM lines
  WHERE supplierID IS NOT NULL AND created_at >= TIMESTAMPTZ '2027-01-01 12:00:00+00' - INTERVAL 5 MINUTE
  UNION
  SELECT supplierID, CASE WHEN stock = 0 THEN 'OUT_OF_STOCK' ELSE 'LOW_STOCK' END,
         CASE WHEN stock = 0 THEN 'Product ''' || name || ''' (ID: ' || productID || ') is OUT OF STOCK!'
              ELSE 'Product ''' || name || ''' (ID: ' || productID || ') is running low. Only '
                   || CAST(stock AS VARCHAR) || ' left.' END
  FROM products WHERE stock <= 10
)
SELECT * FROM cand c WHERE NOT EXISTS (
  SELECT 1 FROM notifications n
  WHERE n.supplierID = c.supplierID AND n.type = c.type AND n.message = c.message
    AND n.created_at >= TIMESTAMPTZ '2027-01-01 12:00:00+00' - INTERVAL 1 HOUR)
"""

NOTIFICATION_FEED_SQL = """
SELECT supplierID,
       CAST(row_number() OVER (PARTITION BY supplierID ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
       id, type, message, is_read, created_at
FROM notifications
"""

NOTIFICATION_UNREAD_SQL = """
SELECT supplierID, type, CAST(count(*) FILTER (WHERE NOT is_read) AS BIGINT) AS unread,
       CAST(count(*) AS BIGINT) AS total, max(created_at) AS latest
FROM notifications GROUP BY supplierID, type
"""
