"""Search outcomes against a walk over the request log, with matches from a scan of every product."""

import re
from collections import defaultdict
from datetime import datetime

import pytest

from marketweave.operators.search import search_outcomes as outcomes_of
from marketweave.plans import search
from marketweave.sources.schemas import RAW
from tests import replay_model as model
from tests.test_search_page import matching_products, read_rows


def walk(root):
    products = read_rows(root, "products")
    rows = defaultdict(lambda: [0, 0, set(), 0])
    open_search = {}
    for c in sorted(model.distinct_commands(read_rows(root, "commands"), {"search", "cart.add"}), key=lambda c: c["seq"]):
        if c["op"] == "cart.add":
            found = open_search.get(c["actor"])
            if found and c["target"] in found[1]:
                found[0][3] += 1
                del open_search[c["actor"]]
            continue
        body = model.body(c) or {}
        row = rows[re.sub(r"\s+", " ", (model.as_text(body.get("q")) or "").lower()).strip()]
        ids = {p["productID"] for p in matching_products(body, products)}
        row[0] += 1
        row[1] += not ids
        if c["actor"] is not None:
            row[2].add(c["actor"])
            open_search[c["actor"]] = (row, ids)
    return {phrase: (n, none, len(actors), led) for phrase, (n, none, actors, led) in rows.items()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_the_walk(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    got = {r.phrase: (r.searches, r.no_match, r.searchers, r.to_cart) for r in search.search_outcomes(spark, root).collect()}
    assert got == walk(root)


def test_only_the_latest_search_counts(spark):
    """Made-up requests: A adds after a second search, B adds something not found, C adds twice."""
    made = datetime(2026, 1, 1)
    blank = {f.name: None for f in RAW["products"].fields}
    products = spark.createDataFrame([
        {**blank, "productID": "P1", "name": "Oak table", "created_at": made},
        {**blank, "productID": "P2", "name": "Red sofa", "created_at": None}], RAW["products"])
    requests = spark.createDataFrame([
        (1, "A", "search", None, '{"q": "OAK"}'), (2, "A", "search", None, '{"q": " red \\t sofa"}'),
        (3, "A", "cart.add", "P1", None), (4, "B", "search", None, '{"q": "oak"}'), (5, "B", "cart.add", "P2", None),
        (6, "C", "search", None, '{"q": "r_d so%"}'), (7, "C", "cart.add", "P2", None), (8, "C", "cart.add", "P2", None),
        (9, None, "search", None, "no object"), (10, None, "cart.add", "P1", None),
        (11, "D", "search", None, '{"q": "__________"}'), (12, "D", "search", None, '{"q": "oak", "max_price": 5}'),
    ], "seq bigint, actor string, op string, target string, body string")
    got = {tuple(r) for r in outcomes_of(requests, products).collect()}
    assert got == {("oak", 3, 1, 3, 0), ("red sofa", 1, 0, 1, 0), ("r_d so%", 1, 0, 1, 1), ("", 1, 0, 0, 0),
                   ("__________", 1, 1, 1, 0)}
