"""Removal of benchmark passages from training text.

The word windows of all benchmark items form a hash table that every task holds;
each word of the training text starts one look-up, and a hit is verified by
comparing the words themselves.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a window; an item with fewer words is one window.
WINDOW = 10
#: Most distinct windows that go to every task; more are joined by a shuffle.
HELD_WINDOWS = 500_000


def _words(text: str) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _key(size: int) -> Column:
    """Hash of the ``size`` words from ``at`` on."""
    return F.xxhash64(F.lit(size), *(F.get("words", F.col("at") + i) for i in range(size)))


def _windows(words: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """A row for every word and window size that fits: ``keep``, words, at, size, key."""
    placed = words.select(*keep, "words", F.posexplode_outer("words").alias("at", "_"))
    if len(sizes) == 1:
        return placed.where(F.col("at") + sizes[0] <= F.size("words")).select("*", F.lit(sizes[0]).alias("size"), _key(sizes[0]).alias("key"))
    keys = F.explode(F.array(*(F.struct(F.lit(n).alias("size"), _key(n).alias("key")) for n in sizes)))
    return placed.select("*", keys.alias("k")).select("*", "k.size", "k.key").drop("k").where(F.col("at") + F.col("size") <= F.size("words"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of all items, with the ids of the items they stand in."""
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    found = _windows(items, list(range(1, window + 1)), "item_id").where(
        (F.col("size") == window) | (F.size("words") == F.col("size")))
    gram = F.slice("words", F.col("at") + 1, F.col("size")).alias("gram")
    return found.select("key", "size", gram, "item_id").groupBy("key", "size", "gram").agg(F.collect_set("item_id").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each row of ``docs``: doc_id, text_hash, n_words, n_hit and items.

    ``n_hit`` counts the words that stand inside an occurrence of a benchmark
    window, ``items`` holds the ids of the items with such windows. Null and
    empty texts have no words and no hits, nor has anything if the benchmark is
    empty. Rows of equal doc_id are told apart by their text.
    """
    grams = benchmark_windows(benchmark, window).persist()
    counts = {r["size"]: r["n"] for r in grams.groupBy("size").agg(F.count("*").alias("n")).collect()}
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"))
    held = F.broadcast(grams) if sum(counts.values()) <= HELD_WINDOWS else grams
    hits = (_windows(texts, sorted(counts) or [window], "doc_id", "text_hash").join(held, ["key", "size"])
            .where(F.slice("words", F.col("at") + 1, F.col("size")) == F.col("gram"))
            .groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    covered = F.aggregate(
        "hits", F.expr("struct(0 as n, 0 as upto)"),
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(F.lit(0), hit["at"] + hit["size"] - F.greatest(done["upto"], hit["at"]))).alias("n"),
            F.greatest(done["upto"], hit["at"] + hit["size"]).alias("upto")))["n"]
    found = hits.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), covered.alias("n_hit"), "items")
    all_rows = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    return (all_rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    found = (find_contamination(docs, benchmark, window).where("n_hit > 0")
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_anti").select("row.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how much of it stands in the benchmark and in which items."""
    items = F.array_sort(F.transform(F.coalesce("items", F.array()), lambda i: i.cast("string")))
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
