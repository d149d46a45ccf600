"""Bitmap index of the catalog: which products pass each set of search filters.

Products are numbered from the newest to the oldest and cut into blocks of 32,768. A
filter's matches in a block are one bitmap of 4 KB, so searches and products never meet
row by row: values of a filter are joined with OR, filters of a search with AND, and a
count of bits gives the number of matches. Only values that some search asks for get
bitmaps. Bitmaps are kept per filter, not per search: searches go to the blocks and leave
with counts, or with the products of one page. Blocks run from new to old, so a result
page reads the few blocks that hold it.

Where only the existence of a match matters, products can be numbered by price instead. A
price range is then a range of numbers and needs no bitmap (``any_between``).

A filter is a (kind, value) pair of one of these sorts:

* an attribute, such as ``category``: products whose list of that attribute has the value;
* a range, such as ``price``: the value ``a:b`` stands for whole numbers from a to b - 1.
  Ranges are put together from nodes of 1, 16, 256, ... numbers, at most 30 a level;
* ``word``: products with a word that contains the value. The value is compared with the
  distinct words of the catalog, not with its products;
* ``like``: products whose name or description is LIKE ``%value%``, for values with
  wildcards, which may reach over several words;
* ``all``: every product.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType

from marketweave.functions.ordering import spread_row_number
from marketweave.functions.text import like_escape
from marketweave.session import materialize

# Products per bitmap, as Spark's bitmap functions have it.
BLOCK = 32768
# Characters of a search word by which it finds the catalog's words.
WORD_KEY = 6
# Range nodes span 16 ** level numbers; 16 ** 9 is above every price in cents.
RANGE_LEVELS = 8
# Searches that meet the bitmaps of a block in one task, and those combined at a time.
SEARCHES_PER_TASK, SEARCHES_AT_ONCE = 4096, 256
# Words whose lowest 0 to 64 bits are set.
FIRST_BITS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)
FILTERS = "array<struct<kind:string,value:string>>"


def words(text: Column) -> Column:
    """Distinct lower-cased words of a text; none for null."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda t: t != ""))


def number_catalog(products: DataFrame, by_price: bool = False) -> DataFrame:
    """Products with ``pos``, ``block`` and ``bit``, saved for repeated reads.

    Position 1 is the newest product, or the cheapest if ``by_price`` is set, with unpriced ones
    last; ties are ordered by productID.
    """
    rest = [F.col(c).asc() for c in ("productID", "name", "description")]
    if by_price:
        numbered = spread_row_number(products, [], [F.col("price").asc_nulls_last(), *rest],
                                     F.coalesce(F.floor("price"), F.lit(10 ** 8)), descending=False, out="pos")
    else:
        made = F.coalesce("created_at", F.lit("0001-01-01").cast("timestamp"))
        numbered = spread_row_number(products, [], [made.desc(), *rest], F.date_trunc("hour", made), descending=True,
                                     out="pos")
    return materialize(numbered.withColumns({
        "block": F.bitmap_bucket_number("pos"), "bit": F.bitmap_bit_position("pos")}), "catalog")


@pandas_udf(ArrayType(IntegerType()))
def _set_bits(bits: pd.Series, skip: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8), bitorder="little"))[s:e]
                      for b, s, e in zip(bits, skip, end)])


def _like_matches(tokens: DataFrame, word_matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bitmaps of the products whose name or description is LIKE a token with wildcards.

    Each literal piece of a match lies in one of its words, so only products that have all pieces
    are unpacked and compared. ``word_matches`` has the bitmaps of the pieces.
    """
    found = (tokens.select("token", F.size(_pieces("token")).alias("need"), F.explode(_pieces("token")).alias("value"))
             .join(word_matches, "value").groupBy("token", "need", "block")
             .agg(F.bitmap_and_agg("bits").alias("bits"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") == F.col("need")))
    candidates = found.select("token", "block", F.explode(_set_bits("bits", F.lit(0), F.lit(BLOCK))).alias("bit"))
    texts = catalog.select("block", "bit", *[F.lower(c).alias(c) for c in ("name", "description")])
    return (candidates.join(texts, ["block", "bit"])
            .withColumn("pattern", F.concat(F.lit("%"), like_escape(F.col("token")), F.lit("%")))
            .where(F.expr("name LIKE pattern OR description LIKE pattern"))
            .groupBy(F.lit("like").alias("kind"), F.col("token").alias("value"), "block")
            .agg(F.bitmap_construct_agg("bit").alias("bits")))


def _pieces(token: str) -> Column:
    return F.array_distinct(F.filter(F.split(token, "[%_]"), lambda p: p != ""))


def _node(level: Column, number: Column) -> Column:
    return F.concat_ws(":", level.cast("string"), number.cast("string"))


def _nodes_of(number: Column) -> Column:
    """The range nodes that hold a number, one a level; none for null."""
    return F.when(number.isNotNull(), F.array(*[
        _node(F.lit(level), F.shiftright(number, 4 * level)) for level in range(RANGE_LEVELS + 1)]))


def _cover(a: Column, b: Column) -> Column:
    """Range nodes that together hold exactly the numbers from a to b - 1."""
    def span(level, start, end):
        return F.when(start < end, F.transform(F.sequence(start, end - 1), lambda x: _node(level, x))).otherwise(
            F.array().cast("array<string>"))

    def step(acc, level):
        left, right = acc["l"], acc["r"]
        up, down = F.shiftright(left + 15, 4), F.shiftright(right, 4)
        left_end = F.least(right, up * 16)
        right_start = F.greatest(left_end, down * 16)
        nodes = F.concat(acc["n"], span(level, left, left_end), span(level, right_start, right))
        return F.struct(up.alias("l"), down.alias("r"), nodes.alias("n"))

    start = F.struct(a.alias("l"), b.alias("r"), F.array().cast("array<string>").alias("n"))
    levels = F.sequence(F.lit(0), F.lit(RANGE_LEVELS - 1))
    return F.aggregate(levels, start, step, lambda acc: F.concat(
        acc["n"], span(F.lit(RANGE_LEVELS), acc["l"], acc["r"])))


def _words_containing(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(token, word) for every catalog word that contains the token, met by the token's first characters."""
    length = F.length("word")
    keys = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), length), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(WORD_KEY), length - i + 1)), lambda n: F.substring("word", i, n)))))
    return (tokens.withColumn("key", F.substring("token", 1, WORD_KEY))
            .join(vocabulary.select("word", F.explode(keys).alias("key")), "key")
            .where(F.contains("word", "token")).select("token", "word"))


def _tagged(kind: str, values: Column) -> Column:
    return F.transform(F.coalesce(values, F.array().cast("array<string>")),
                       lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("part")))


def filter_bitmaps(sets: DataFrame, catalog: DataFrame, attributes: Mapping[str, Column],
                   ranges: Mapping[str, Column]) -> DataFrame:
    """(kind, value, block, bits) for every filter and every block in which it has matches, saved for repeated reads.

    ``sets`` has ``filters``, an array of (kind, value) pairs. ``attributes`` maps kinds to arrays of text over the catalog's columns, ``ranges`` maps
    kinds to whole numbers from 0 on. Null attributes and numbers match no filter.
    """
    filters = sets.select(F.explode("filters").alias("f")).select("f.kind", "f.value").distinct()
    product_words = F.array_distinct(F.concat(words(F.col("name")), words(F.col("description"))))
    vocabulary = catalog.select(F.explode(product_words).alias("word")).distinct()
    token = F.col("value").alias("token")
    bounds = F.split("value", ":")
    # The values whose bitmaps make up each filter.
    like = filters.where(F.col("kind") == "like").select(token)
    plain = (filters.where(F.col("kind") == "word").select(token)
             .union(like.select(F.explode(_pieces("token")))).distinct())
    by_word = _words_containing(plain, vocabulary).select(
        F.lit("word").alias("kind"), F.col("token").alias("value"), F.col("word").alias("part"))
    by_range = filters.where(F.col("kind").isin(*ranges)).select("kind", "value", F.explode(
        _cover(bounds[0].cast("bigint"), bounds[1].cast("bigint"))).alias("part"))
    by_value = filters.where(F.col("kind").isin("all", *attributes)).select("kind", "value", F.col("value").alias("part"))
    parts = by_value.unionByName(by_range).unionByName(by_word)

    held = {"all": F.array(F.lit("")), "word": product_words, **attributes,
            **{kind: _nodes_of(number) for kind, number in ranges.items()}}
    pairs = F.flatten(F.array(*[_tagged(kind, values) for kind, values in held.items()]))
    postings = (catalog.select("block", "bit", F.explode(pairs).alias("p")).select("block", "bit", "p.kind", "p.part")
                .join(parts.select("kind", "part").distinct(), ["kind", "part"], "left_semi")
                .groupBy("kind", "part", "block").agg(F.bitmap_construct_agg("bit").alias("bits")))
    by_filter = (parts.join(postings, ["kind", "part"]).groupBy("kind", "value", "block")
                 .agg(F.bitmap_or_agg("bits").alias("bits")))
    word_matches = by_filter.where(F.col("kind") == "word").select("value", "block", "bits")
    return materialize(by_filter.unionByName(_like_matches(like, word_matches, catalog)), "bitmaps")


def _between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A bitmap for each pair, with the bits from ``low`` to ``high`` - 1 set."""
    word = np.arange(0, BLOCK, 64)
    below = [FIRST_BITS[np.clip(ends[:, None] - word, 0, 64)] for ends in (low, high)]
    return below[1] & ~below[0]


def _combine(asked: pa.Table, bitmaps: pa.Table) -> pa.Table:
    """``asked`` with the number ``n`` of products that pass all filters and, of these, the bits from ``skip`` to ``end`` - 1.

    If ``asked`` has ``low`` and ``high``, only the bits from ``low`` to ``high`` - 1 count.
    """
    def key(kind, value):
        return pc.binary_join_element_wise(kind, value, ":")

    maps = np.frombuffer(b"".join([*bitmaps["bits"].to_pylist(), bytes(BLOCK // 8)]), np.uint64).reshape(-1, BLOCK // 64)
    filters = asked["filters"].combine_chunks()
    wanted = filters.flatten()
    at = pc.index_in(key(wanted.field("kind"), wanted.field("value")), value_set=key(bitmaps["kind"], bitmaps["value"]).combine_chunks())
    at = at.fill_null(len(maps) - 1).to_numpy()
    starts = np.concatenate([[0], np.cumsum(filters.value_lengths().to_numpy())])
    skip, end = asked["skip"].to_numpy(), asked["end"].to_numpy()
    counts, bits = [], []
    for i in range(0, asked.num_rows, SEARCHES_AT_ONCE):
        j = min(i + SEARCHES_AT_ONCE, asked.num_rows)
        passed = np.bitwise_and.reduceat(maps[at[starts[i]:starts[j]]], starts[i:j] - starts[i])
        if "low" in asked.column_names:
            passed &= _between(*(asked[c][i:j].to_numpy() for c in ("low", "high")))
        counts.extend(np.bitwise_count(passed).sum(axis=1, dtype=np.int64))
        bits.extend(np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little"))[s:e].astype(np.int32) if s < e else []
                    for row, s, e in zip(passed, skip[i:j], end[i:j]))
    return (asked.drop_columns(["filters", "part"]).append_column("n", pa.array(counts, pa.int64()))
            .append_column("bits", pa.array(bits, pa.list_(pa.int32()))))


def _look_up(asked: DataFrame, bitmaps: DataFrame, searches: int) -> DataFrame:
    """``_combine`` for rows that name a block, of which each block has at most about ``searches``."""
    parts = max(1, math.ceil(searches / SEARCHES_PER_TASK))
    asked = asked.withColumn("part", F.pmod(F.xxhash64(*[c for c in asked.columns if c not in ("filters", "block")]), F.lit(parts)).cast("int"))
    needed = (asked.select("block", "part", F.explode("filters").alias("f")).select("block", "part", "f.kind", "f.value")
              .distinct().join(bitmaps, ["kind", "value", "block"]).withColumnsRenamed({"block": "in_block", "part": "in_part"}))
    schema = asked.drop("filters", "part").schema.add("n", LongType()).add("bits", ArrayType(IntegerType()))
    return asked.groupBy("block", "part").cogroup(needed.groupBy("in_block", "in_part")).applyInArrow(_combine, schema)


def match_counts(sets: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(set_id, block, n) for every set of filters and every block in which ``n`` > 0 products pass them all.

    ``sets`` has distinct ``set_id`` and ``filters``, of which there is at least one.
    """
    asked = sets.crossJoin(F.broadcast(bitmaps.select("block").distinct())).withColumns({"skip": F.lit(0), "end": F.lit(0)})
    return materialize(_look_up(asked, bitmaps, sets.count()).where(F.col("n") > 0).select("set_id", "block", "n"), "matches")


def any_between(ranges: DataFrame, counts: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The distinct (set_id, after, upto) for which a product at a position from ``after`` + 1 to ``upto`` passes all filters.

    ``ranges`` has these columns and ``filters``. Blocks that lie wholly inside a range are settled by
    their ``counts``; only if these hold no match are the blocks at its two ends looked into.
    """
    held = counts.groupBy("set_id").agg(F.collect_list("block").alias("held"))
    first, last = (F.floor(c / BLOCK) + 1 for c in (F.col("after"), F.col("upto") - 1))
    placed = (ranges.where(F.col("after") < F.col("upto")).distinct().join(held, "set_id")
              .withColumns({"first": first, "last": last})
              .withColumn("inside", F.exists("held", lambda b: (b > F.col("first")) & (b < F.col("last")))))
    start = (F.col("block") - 1) * BLOCK
    ends = F.array_intersect(F.array("first", "last"), "held")
    placed = materialize(placed.select("set_id", "filters", "after", "upto", "inside", F.when(~F.col("inside"), ends).alias("ends")), "ranges")
    edges = placed.select("set_id", "filters", "after", "upto", F.explode("ends").alias("block")).withColumns({
        "low": F.greatest(F.col("after") - start, F.lit(0)), "high": F.least(F.col("upto") - start, F.lit(BLOCK))})
    place = ["set_id", "block", "low", "high"]
    asked = edges.select(*place, "filters").distinct().withColumns({"skip": F.lit(0), "end": F.lit(0)})
    most = asked.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    found = edges.join(_look_up(asked, bitmaps, most).where(F.col("n") > 0).select(*place), place, "left_semi")
    result = ["set_id", "after", "upto"]
    return placed.where("inside").select(*result).union(found.select(*result).distinct())


def has_bit(bits: Column, bit: Column) -> Column:
    """Whether a bitmap has a bit (from 0) set."""
    byte = F.conv(F.hex(F.substring(bits, (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1


def page_rows(pages: DataFrame, counts: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(set_id, offset, limit, rank, block, bit) of the matches ranked offset + 1 to offset + limit, newest first.

    ``pages`` has distinct (set_id, offset, limit) and their ``filters``. Blocks are picked by their
    ``counts`` alone; only those that the page touches are looked up.
    """
    newer = Window.partitionBy("set_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("newer", F.coalesce(F.sum("n").over(newer), F.lit(0)))
    last = F.col("offset").cast("bigint") + F.col("limit")
    touched = (pages.join(counts, "set_id").where((F.col("newer") < last) & (F.col("newer") + F.col("n") > F.col("offset")))
               .drop("n").withColumns({"skip": F.greatest(F.col("offset") - F.col("newer"), F.lit(0)), "end": last - F.col("newer")}))
    return (_look_up(touched, bitmaps, pages.count())
            .select("set_id", "offset", "limit", "block", (F.col("newer") + F.col("skip")).alias("first"),
                    F.posexplode("bits").alias("i", "bit"))
            .select("set_id", "offset", "limit", (F.col("first") + F.col("i") + 1).alias("rank"), "block", "bit"))
