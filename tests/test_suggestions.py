"""Suggestions equal a plain sum over all pairs, however they are put together."""

import json
import random
from collections import Counter, defaultdict

import pytest

from marketweave.operators.suggestions import customer_suggestions


def _plain(orders, k):
    holding, pairs, owned = Counter(), Counter(), defaultdict(set)
    for user, ids in orders:
        owned[user] |= ids
        holding.update(ids)
        pairs.update((a, b) for a in ids for b in ids if a != b)
    partners = defaultdict(list)
    for (a, b), n in pairs.items():
        partners[a].append((b, int(n / holding[a] * 10 ** 6 + 0.5)))
    rows = set()
    for user, own in owned.items():
        scores = Counter()
        for a in own:
            for b, share in partners[a]:
                if b not in own:
                    scores[b] += share
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]
        rows |= {(user, b, rank, score) for rank, (b, score) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("large_share,many_products", [(1000, 20000), (60000, 20000), (250000, 20000), (60000, 8)])
def test_small_shares_and_large_customers_count_in_full(spark, large_share, many_products):
    # Made-up orders for the test: P0 and P1 stand in most of them, so each of their other partners has a small share.
    draw = random.Random(5)
    orders = [(f"U{draw.randrange(40)}", {f"P{int(60 * draw.random() ** 3)}" for _ in range(4)}) for _ in range(250)]
    orders += [(f"V{i}", {"P0"}) for i in range(3)]
    requests = spark.createDataFrame(
        [(u, json.dumps([{"productID": p} for p in sorted(ids)])) for u, ids in orders], "userID string, products string")
    users = spark.createDataFrame([(u,) for u in sorted({u for u, _ in orders})], "userID string")
    products = spark.createDataFrame([(f"P{i}",) for i in range(60)], "productID string")
    got = customer_suggestions(users, requests, products, 5, large_share, many_products).collect()
    assert {(r.userID, r.productID, r.rank, int(r.score * 10 ** 6)) for r in got} == _plain(orders, 5)
    assert len(got) == len(_plain(orders, 5))
