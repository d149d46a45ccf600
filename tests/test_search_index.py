"""Counts and pages of filter sets equal a look at every product, over several blocks and tasks."""

import pytest
from pyspark.sql import functions as F

from marketweave.operators import search_index as index


@pytest.mark.parametrize("per_task,at_once", [(4096, 256), (3, 2)])
def test_counts_and_pages(spark, monkeypatch, per_task, at_once):
    monkeypatch.setattr(index, "SEARCHES_PER_TASK", per_task)
    monkeypatch.setattr(index, "SEARCHES_AT_ONCE", at_once)
    n = index.BLOCK + 2000
    catalog = spark.range(n).select(
        (F.col("id") / index.BLOCK).cast("bigint").alias("block"), (F.col("id") % index.BLOCK).alias("bit"),
        F.lit("chair").alias("name"), F.lit(None).cast("string").alias("description"),
        (F.col("id") % 7).cast("string").alias("color"), F.col("id").alias("price"))
    sets = {f"{color}-{end}": [("color", str(color)), ("price", f"100:{end}")] for color in (0, 3, 9) for end in (101, 5000, n)}
    asked = spark.createDataFrame(list(sets.items()), f"set_id string, filters {index.FILTERS}")
    bitmaps = index.filter_bitmaps(asked, catalog, {"color": F.array("color")}, {"price": F.col("price")})
    counts = index.match_counts(asked, bitmaps)
    pages = asked.withColumns({"offset": F.lit(4670), "limit": F.lit(20)})
    rows = index.page_rows(pages, counts, bitmaps).collect()

    matches = {s: [i for i in range(100, int(s.split("-")[1])) if str(i % 7) == s.split("-")[0]] for s in sets}
    assert counts.columns == ["set_id", "block", "n"]
    assert {r.set_id: r.n for r in counts.groupBy("set_id").agg(F.sum("n").alias("n")).collect()} == {
        s: len(found) for s, found in matches.items() if found}
    assert sorted((r.set_id, r["rank"], r.block * index.BLOCK + r.bit) for r in rows) == sorted(
        (s, 4671 + i, at) for s, found in matches.items() for i, at in enumerate(found[4670:4690]))


@pytest.mark.parametrize("per_task,at_once", [(4096, 256), (3, 2)])
def test_price_ranges_need_no_bitmaps(spark, monkeypatch, per_task, at_once):
    """A match is found at either end of a range, inside it, or nowhere, over three blocks."""
    monkeypatch.setattr(index, "SEARCHES_PER_TASK", per_task)
    monkeypatch.setattr(index, "SEARCHES_AT_ONCE", at_once)
    red = {1, 64, 65, index.BLOCK, index.BLOCK + 1, 3 * index.BLOCK}
    catalog = spark.range(1, 3 * index.BLOCK + 1).select(
        F.bitmap_bucket_number("id").alias("block"), F.bitmap_bit_position("id").alias("bit"), F.lit("chair").alias("name"),
        F.lit(None).cast("string").alias("description"), F.when(F.col("id").isin(red), "red").otherwise("blue").alias("color"))
    sets = spark.createDataFrame([(c, [("color", c)]) for c in ("red", "green")], f"set_id string, filters {index.FILTERS}")
    bitmaps = index.filter_bitmaps(sets, catalog, {"color": F.array("color")}, {})
    ranges = [(after, upto) for after in (-1, 0, 1, 63, 64, 65, index.BLOCK - 1, index.BLOCK, index.BLOCK + 1, 3 * index.BLOCK - 1)
              for upto in (1, 63, 64, 65, index.BLOCK, index.BLOCK + 1, 3 * index.BLOCK - 1, 3 * index.BLOCK, 2 ** 31)]
    asked = sets.crossJoin(spark.createDataFrame(ranges, "after bigint, upto bigint"))
    found = index.any_between(asked, index.match_counts(sets, bitmaps), bitmaps).collect()
    assert sorted(map(tuple, found)) == sorted(("red", a, b) for a, b in ranges if any(a < pos <= b for pos in red))
    assert {r.kind for r in bitmaps.select("kind").distinct().collect()} == {"color"}
