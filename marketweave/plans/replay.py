"""Replaying the request log against a snapshot.

``order_flow_replay`` runs the order flow in seq order: cart requests and
checkouts (each checkout reads the cart, places a Pending order and empties the
cart), sales counters, suppliers' decisions on old and new orders (a decision
does not see an order placed after it) and new-order alerts under the
one-hour suppression rule.

``command_log_replay`` applies every operation family. What one family needs of
another is looked up as of the request's seq: checkouts take the product's name
and price of that moment, decisions its stock, and reviews, patches and promotions
apply only while it exists. A deleted product takes its reviews and favorites along.

Both return every final table as rows (table, row), ``row`` being the record as JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.operators import accounts, alerts, carts_replay, checkout, merges, product_history, product_ingest
from marketweave.operators import records, settlement, state
from marketweave.plans.common import snapshot, write_tables
from marketweave.session import materialize
from marketweave.sources.commands import distinct_commands, target_as_long


def _refusals(df: DataFrame, op_family: str) -> DataFrame:
    return df.where(F.col("reason").isNotNull()).select("seq", F.lit(op_family).alias("family"), "reason")


def _as_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All tables in one, each record as JSON text."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in tables.items()])


def order_flow(s, products: DataFrame, notifications: DataFrame, catalog: DataFrame | None = None,
               versions: DataFrame | None = None, restocks: DataFrame | None = None):
    """(final tables, new alerts, refused requests) of carts, checkouts and decisions over the tables ``s``.

    ``products`` gets the new stock and sales. If products change during the log,
    ``catalog``, ``versions`` and ``restocks`` tell how (see ``product_history``).
    """
    cmds = distinct_commands(s.commands, [*carts_replay.CART_OPS, "checkout.submit"])
    outcome, new_orders, increments, folded = checkout.submit_orders(s.requests, s.cart, products, cmds, versions)
    # Each phase's results are written once: later phases read them several times.
    outcome, new_orders = materialize(outcome, "checkout-outcome"), materialize(new_orders, "new-orders")
    users = cmds.where(F.col("actor").isNotNull()).select(F.col("actor").alias("userID"))
    final_cart = carts_replay.cart_snapshot(s.cart, carts_replay.final_cart_items(folded), users)
    products = materialize(checkout.bump_sales(products, increments), "products-with-sales")
    all_orders = s.requests.unionByName(new_orders)
    created = outcome.where(F.col("orderID").isNotNull()).select("orderID", F.col("seq").alias("from_seq"))
    decisions = distinct_commands(s.commands, ["order.decide"])
    settled, new_stock, new_status = settlement.settle_orders(
        all_orders, products if catalog is None else catalog, decisions, created, restocks)
    all_orders, products = settlement.apply_settlement(all_orders, products, new_stock, new_status)
    emitted = materialize(alerts.throttle_alerts(alerts.order_alert_candidates(new_orders), notifications), "new-alerts")
    notifications = notifications.unionByName(alerts.as_notifications(emitted, notifications, F.col("created_at")))
    refused = (_refusals(carts_replay.refused_requests(folded), "cart")
               .unionByName(_refusals(outcome, "checkout")).unionByName(_refusals(settled, "order")))
    tables = {"products": products, "cart": final_cart, "requests": all_orders, "notifications": notifications}
    return tables, emitted, refused


def order_flow_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Final carts, orders, stock with sales counters, new alerts and refused requests; ``out`` gets the whole tables."""
    s = snapshot(spark, root)
    tables, emitted, refused = order_flow(s, s.products, s.notifications)
    write_tables(out, {**tables, "refused": refused})
    return _as_rows({"cart": tables["cart"], "requests": tables["requests"],
                     "products": tables["products"].select("productID", "stock", "sales"),
                     "alerts": emitted, "refused": refused})


def _catalog_changes(s):
    """(dated catalog, new model jobs, images, checked patches, checked sales, original prices, versions, refused)."""
    c = s.commands
    created, new_products, new_jobs, images = product_ingest.ingest_products(
        s.products, s.model_jobs, distinct_commands(c, ["product.create"]), "https://cdn.example.com/products/")
    catalog, refused_deletes = product_history.dated_catalog(
        s.products, new_products, created, distinct_commands(c, ["product.delete"]))
    catalog = materialize(catalog, "dated-catalog")
    patches, late_patches = product_history.split_by_existence(distinct_commands(c, ["product.patch"]), catalog)
    patches = materialize(merges.check_patches(catalog, patches), "checked-patches")
    sales, late_sales = product_history.split_by_existence(distinct_commands(c, ["sale.apply", "sale.remove"]), catalog)
    sales = materialize(merges.check_sales(catalog, sales), "checked-sales")
    originals = product_history.original_prices(catalog, patches, sales)
    versions = materialize(product_history.versions(catalog, patches, sales, originals), "product-versions")
    refused = [_refusals(created, "product.create"), _refusals(refused_deletes, "product.delete"),
               _refusals(patches, "product.patch"), _refusals(late_patches, "product.patch"),
               _refusals(sales, "sale"), _refusals(late_sales, "sale")]
    return catalog, new_jobs, images, patches, sales, originals, versions, refused


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price of every product with the seqs between which it held."""
    return product_history.price_stretches(_catalog_changes(snapshot(spark, root))[6])


def _merge_favorites(s, deleted: DataFrame) -> DataFrame:
    """Favorites after the log; a product's deletion removes those it has by then."""
    asked = distinct_commands(s.commands, ["favorite.add", "favorite.remove"]).select("seq", "ts", "actor", "op", "target")
    pairs = (s.favorites.select(F.col("userID").alias("actor"), F.col("productID").alias("target"))
             .unionByName(asked.select("actor", "target")).distinct())
    cascade = pairs.join(deleted.select(F.col("productID").alias("target"), F.col("to_seq").alias("seq")), "target")
    removals = cascade.select("seq", F.lit(None).cast("timestamp").alias("ts"), "actor",
                              F.lit("favorite.remove").alias("op"), "target")
    return merges.merge_favorites(s.favorites, asked.unionByName(removals))


def replay_log(s) -> dict[str, DataFrame]:
    """Every table after the last request in ``s.commands``, and ``refused`` (seq, family, reason)."""
    c = s.commands
    asked = distinct_commands(c, ["user.register", "user.edit", "supplier.register", "supplier.edit"])
    account_outcome, users, suppliers = accounts.merge_accounts(asked, s.users, s.suppliers)

    catalog, new_jobs, images, patches, sales, originals, versions, refused = _catalog_changes(s)
    deleted = catalog.where(F.col("to_seq").isNotNull())
    products = product_history.final_products(catalog, patches, sales, originals, versions)
    born = catalog.where(F.col("from_seq") > 0).select(F.col("job_id").cast("bigint").alias("_job"), "from_seq")
    results = distinct_commands(c, ["job.result"])
    results = results.join(born, (target_as_long() == F.col("_job")) & (F.col("seq") < F.col("from_seq")), "left_anti")
    _, model_jobs, products = records.reconcile_model_jobs(s.model_jobs.unionByName(new_jobs), products, results)
    products = materialize(products, "patched-products")

    reviews, refused_reviews = records.merge_reviews(
        s.reviews, catalog, distinct_commands(c, ["review.add", "review.edit", "review.delete"]))
    addresses, refused_addresses = records.merge_addresses(
        s.addresses, distinct_commands(c, ["address.add", "address.edit", "address.delete", "address.select"]))
    cards, refused_cards = records.merge_cards(
        s.payment_methods, distinct_commands(c, ["card.add", "card.edit", "card.default"]))
    notifications = state.mark_read(s.notifications, distinct_commands(c, ["notification.read"]))

    restocks = patches.where(F.col("reason").isNull() & F.col("stock").isNotNull())
    flow, _, refused_orders = order_flow(s, products, notifications, catalog, versions, restocks)
    refused += [_refusals(account_outcome, "account"), _refusals(refused_reviews, "review"),
                _refusals(refused_addresses, "address"), _refusals(refused_cards, "card"), refused_orders]
    return {**flow, "users": users, "suppliers": suppliers, "model_jobs": model_jobs,
            "reviews": reviews.join(deleted, "productID", "left_anti"), "favorites": _merge_favorites(s, deleted),
            "addresses": addresses, "payment_methods": cards, "images": images,
            "refused": reduce(DataFrame.unionByName, refused)}


def command_log_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every table after the last request and the refused requests; ``out`` gets them as tables."""
    tables = replay_log(snapshot(spark, root))
    write_tables(out, tables)
    return _as_rows({name: df for name, df in tables.items() if name != "images"})
