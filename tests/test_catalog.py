"""Catalog jobs without a DuckDB statement, and hand-made edge cases."""

import datetime as dt
from decimal import Decimal

from marketweave.operators import search


def _products(spark, rows):
    return spark.createDataFrame(
        [(f"P{i}", "S", name, desc, Decimal("10.00")) for i, (name, desc) in enumerate(rows)],
        "productID string, supplierID string, name string, description string, price decimal(10,2)")


def test_material_words_respect_letter_boundaries(spark):
    # Made-up product texts for the test.
    df = _products(spark, [("Oak desk", None), ("Cloak hook", ""), ("Faux leather sofa", None),
                           ("Pineapple print", None), ("Marble top", None), ("vegan \t leather", None)])
    got = {(r.productID, r.material) for r in search.product_material_classes(df).collect()}
    assert got == {("P0", "wood"), ("P2", "leather"), ("P2", "faux leather"), ("P5", "leather"),
                   ("P5", "faux leather")}


def test_seat_counts(spark):
    # Made-up product texts for the test.
    df = _products(spark, [("3-Seater sofa", None), ("Bench", "3 seats"), ("Table", "13 seats"),
                           ("three seater", None), ("2seat", "4 seaters"), (None, "5 - seat")])
    got = {(r.productID, r.seats) for r in search.product_seat_counts(df).collect()}
    assert got == {("P0", 3), ("P1", 3), ("P4", 2), ("P5", 5)}


def test_seat_counts_for_search_include_larger_counts(spark):
    # Made-up product texts for the test.
    df = _products(spark, [("12-seater table", None), ("Bench", "3 seats"), ("Sofa", "03 seats")])
    got = {(r.productID, r.seats) for r in search.product_seat_counts(df, any_count=True).collect()}
    assert got == {("P0", 12), ("P1", 3)}
