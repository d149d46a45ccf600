"""Ingest jobs: typed snapshots, the typed request log and uploaded images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.plans.common import save_changes, snapshot
from marketweave.plans.sql_common import ORDER_LINES_CTE
from marketweave.sources import commands as cmd
from marketweave.sources import images
from marketweave.sources.schemas import SNAPSHOT_TABLES
from marketweave.sources.snapshot import typed_snapshot

IMAGE_BASE_URL = "https://cdn.example.com/products/"


def snapshot_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The typed orders; saves every typed table, and the quarantine.

    Each table is read under its declared schema and the job fails on a mismatch.
    """
    s = snapshot(spark, root)
    tables = {t: getattr(s, t) for t in SNAPSHOT_TABLES}
    typed, quarantined = typed_snapshot(tables)
    save_changes(spark, "snapshot_ingest", out, typed, {"quarantine": quarantined})
    return typed["requests"]


def command_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct commands with body_ok; saves one table of typed requests for each family, and the quarantine."""
    s = snapshot(spark, root)
    families = {f"{family}_commands": table for family, table in cmd.command_families(s.commands).items()}
    save_changes(spark, "command_ingest", out, {}, {
        **families, "command_quarantine": cmd.command_quarantine(s.commands)})
    return cmd.ingest_commands(s.commands)


def image_ingest(spark: SparkSession, root: str, out: str | None = None,
                 base_url: str = IMAGE_BASE_URL) -> DataFrame:
    """Every picture entry of product creation requests, decoded; saves the images by content hash."""
    s = snapshot(spark, root)
    creates = cmd.distinct_commands(s.commands, ["product.create"]).select("seq", "body")
    decoded = images.decode_entries(images.picture_entries(creates), base_url)
    save_changes(spark, "image_ingest", out, {}, {
        "images": images.stored_objects(decoded), "image_rejects": decoded.where(~F.col("ok")).select("seq", "position")})
    return decoded


SNAPSHOT_INGEST_SQL = f"""
WITH {ORDER_LINES_CTE}
SELECT o.orderID, o.userID,
       coalesce((SELECT list({{'productID': l.productID, 'product_name': l.product_name, 'supplierID': l.supplierID,
                               'price': l.price, 'quantity': l.quantity}} ORDER BY l.position)
                 FROM lines l WHERE l.orderID = o.orderID), []) AS lines,
       o.total_price, o.status, o.created_at
FROM ok_orders o
"""

COMMAND_INGEST_SQL = f"""
SELECT DISTINCT ON (seq) seq, ts, actor, op, target,
  CASE WHEN op IN ({", ".join(f"'{o}'" for o in cmd.BODYLESS_OPS)}) AND body IS NULL THEN true
       WHEN op NOT IN ({", ".join(f"'{o}'" for o in cmd.ALL_OPS)}) THEN false
       WHEN body IS NULL THEN false
       WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
       ELSE false END AS body_ok
FROM commands
"""
