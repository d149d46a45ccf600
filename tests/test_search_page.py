"""Search pages against a brute-force scan of every product for every logged search."""

import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from marketweave.functions.text import MATERIAL_WORDS, material_pattern, seat_pattern
from marketweave.plans import search
from tests import replay_model as model


def _like(text, token):
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in token)
    return re.search(rx, text, re.S) is not None


def _num(v):
    t = model.as_text(v)
    try:
        return Decimal(t.strip()) if t is not None else None
    except InvalidOperation:
        return None


def _int(v):
    t = model.as_text(v)
    try:
        return int(t.strip()) if t is not None else None
    except ValueError:
        return None


def _java_regex(pattern):
    return re.compile(pattern.replace("(?i)", ""), re.I)


def read_rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def matching_products(b, products):
    """The products that pass the filters of a search body, by a look at each."""
    tokens = {t for t in re.split(r"\s+", (model.as_text(b.get("q")) or "").lower()) if t}
    cat, sty = model.as_text(b.get("category")), model.as_text(b.get("style"))
    lo = _num(b.get("min_price"))
    hi = _num(b.get("price_max"))
    hi = _num(b.get("max_price")) if hi is None else hi
    material = (model.as_text(b.get("material")) or "").strip().lower()
    material = _java_regex(material_pattern(material)) if material in MATERIAL_WORDS else None
    seats = _int(b.get("seats"))
    seats = _java_regex(seat_pattern(seats)) if seats and seats > 0 else None
    hits = []
    for p in products:
        texts = [p["name"], p["description"]]
        low = [(t or "").lower() for t in texts]
        if not all(_like(low[0], t) or _like(low[1], t) for t in tokens):
            continue
        if cat is not None and (p["category"] is None or p["category"].lower() != cat.lower()):
            continue
        if sty is not None and (p["style"] is None or p["style"].lower() != sty.lower()):
            continue
        if (lo is not None and p["price"] < lo) or (hi is not None and p["price"] > hi):
            continue
        if material and not any(material.search(t) for t in texts if t is not None):
            continue
        if seats and not any(seats.search(t) for t in texts if t is not None):
            continue
        hits.append(p)
    return hits


def brute_force_pages(root):
    products = read_rows(root, "products")
    out = {}
    for c in model.distinct_commands(read_rows(root, "commands"), {"search"}):
        b = model.body(c) or {}
        limit = _int(b.get("limit"))
        limit = 20 if limit is None else min(max(limit, 1), 100)
        offset = max(_int(b.get("offset")) or 0, 0)
        hits = matching_products(b, products)
        hits.sort(key=lambda p: p["productID"])
        hits.sort(key=lambda p: p["created_at"], reverse=True)
        page = [p["productID"] for p in hits[offset:offset + limit]]
        out[c["seq"]] = (len(hits), page, offset + len(page))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_search_page(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    want = brute_force_pages(root)
    got = {r.seq: (r.total, [i.productID for i in r.items], r.next_offset)
           for r in search.search_page(spark, root).collect()}
    assert got == want
