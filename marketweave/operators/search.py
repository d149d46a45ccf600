"""Catalog search over every logged search at once.

Matching each search against each product would be a cross product of two
growing tables. Instead:

* searches are reduced to distinct sets of filters, which a bitmap index of the
  catalog answers (``search_index``): match counts, result pages and whether a
  given product was found all come from the same bitmaps;
* counts by facets alone join a per-(category, style, price) histogram of products,
  and price bounds are answered from cumulative counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.json_text import parse_object
from marketweave.functions.ordering import carry_value, spread_running_sum
from marketweave.functions.text import MATERIAL_WORDS, material_pattern, mentions, seat_pattern
from marketweave.operators.catalog import images_column
from marketweave.operators.search_index import FILTERS, any_between, filter_bitmaps, has_bit, match_counts, number_catalog, page_rows, words
from marketweave.session import materialize


def search_bodies(searches: DataFrame) -> DataFrame:
    """seq and the body fields as text; an unparsable body counts as empty."""
    b = F.coalesce(parse_object("body"), F.create_map().cast("map<string,string>"))
    return searches.select("seq", b.alias("b"))


def _token_filters(q: Column) -> Column:
    """One filter per word of a search text; a word of '_' alone asks for a text of that length."""
    def to_filter(t):
        literal = F.regexp_replace(t, "[%_]", "") != ""
        blanks = F.length(F.regexp_replace(t, "%", ""))
        return F.struct(
            F.when(~literal, F.lit("length")).when(t.rlike("[%_]"), F.lit("like")).otherwise(F.lit("word")).alias("kind"),
            F.when(literal, t).otherwise(F.concat(blanks.cast("string"), F.lit(f":{2 ** 31}"))).alias("value"))

    return F.transform(words(q), to_filter)


def _filter_sets(bodies: DataFrame, filters: Column) -> DataFrame:
    """``bodies`` with ``filters``, sorted and never empty, and ``set_id``, equal for equal filters."""
    found = F.array_sort(F.array_distinct(filters))
    every = F.array(F.struct(F.lit("all").alias("kind"), F.lit("").alias("value")))
    with_filters = bodies.withColumn("filters", F.when(F.size(found) > 0, found).otherwise(every).cast(FILTERS))
    return with_filters.withColumn("set_id", F.sha2(F.to_json("filters"), 256))


def _text_length() -> Column:
    return F.greatest(*[F.length(F.lower(F.coalesce(c, F.lit("")))) for c in ("name", "description")]).cast("bigint")


def search_token_matches(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Per search seq: products matching all its free-text tokens."""
    asked = materialize(_filter_sets(search_bodies(searches), _token_filters(F.col("b")["q"])).drop("b"), "searches")
    catalog = number_catalog(products.select("productID", "name", "description", "created_at"))
    sets = asked.select("set_id", "filters").distinct()
    found = match_counts(sets, filter_bitmaps(sets, catalog, {}, {"length": _text_length()}))
    counts = found.groupBy("set_id").agg(F.sum("n").alias("matches"))
    return (asked.join(counts, "set_id", "left")
            .select("seq", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def _numeric(c: Column) -> Column:
    return F.trim(c).try_cast("decimal(38,10)")


def facet_specs(bodies: DataFrame) -> DataFrame:
    """seq, lower-cased category and style (null = any), numeric price bounds (null = none)."""
    b = F.col("b")
    hi = F.coalesce(_numeric(b["price_max"]), _numeric(b["max_price"]))
    return bodies.select("seq", F.lower(b["category"]).alias("cat"), F.lower(b["style"]).alias("sty"),
                         _numeric(b["min_price"]).alias("lo"), hi.alias("hi"))


def search_facet_matches(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Per search seq: products passing its category, style and price filters.

    Products are reduced to counts per (category, style, price) and, for each of
    the four facet shapes, to cumulative counts along price. A bound is looked up
    as of its value within the facet key, so the work grows with distinct prices
    and distinct filter combinations, not with their product.
    """
    specs = facet_specs(search_bodies(searches))
    combos = specs.select("cat", "sty", "lo", "hi").distinct()
    base = products.select(F.lower("category").alias("cat"), F.lower("style").alias("sty"),
                           F.col("price").cast("decimal(38,10)").alias("price"))
    counts = None
    for use_cat, use_sty in ((True, True), (True, False), (False, True), (False, False)):
        keys = [k for k, used in (("cat", use_cat), ("sty", use_sty)) if used]
        shape = combos.where((F.col("cat").isNotNull() == F.lit(use_cat))
                             & (F.col("sty").isNotNull() == F.lit(use_sty)))
        part = _range_counts(shape, base, keys)
        counts = part if counts is None else counts.unionByName(part)
    cond = [specs[c].eqNullSafe(counts[c]) for c in ("cat", "sty", "lo", "hi")]
    return (specs.join(counts, cond, "left")
            .select("seq", F.coalesce(counts["matches"], F.lit(0)).cast("bigint").alias("matches")))


def _cum_at(bounds: DataFrame, cum: DataFrame, keys: list[str], value: str, strict: bool, out: str) -> DataFrame:
    """For each (keys, value) bound: products of the key priced <= value (< when strict).

    An as-of lookup: bounds and cumulative rows are unioned per key, ordered by
    price, and the last cumulative count at or before each bound is carried
    forward. At equal prices cumulative rows sort before a non-strict bound and
    after a strict one. The carry runs in (key, whole-price) slices, so even the
    key-less price list is spread over many tasks.
    """
    b = bounds.select(*keys, F.col(value).alias("price"), F.lit(None).cast("bigint").alias("cum"),
                      F.lit(0 if strict else 2).alias("tag"))
    c = cum.select(*keys, "price", F.col("cum").cast("bigint").alias("cum"), F.lit(1).alias("tag"))
    u = b.unionByName(c).withColumn("_ord", F.struct("price", "tag"))
    looked = carry_value(u, keys, "_ord", "cum", F.floor("price"), "seen", forward=True).where(F.col("tag") != 1)
    return looked.select(*keys, F.col("price").alias(value), F.coalesce("seen", F.lit(0)).alias(out))


def _range_counts(shape: DataFrame, base: DataFrame, keys: list[str]) -> DataFrame:
    hist = base.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("n"))
    cum = spread_running_sum(hist, keys, "price", "n", F.floor("price"), "cum").select(*keys, "price", "cum")
    totals = hist.groupBy(*keys).agg(F.sum("n").alias("total"))
    lo = _cum_at(shape.where(F.col("lo").isNotNull()).select(*keys, "lo").distinct(), cum, keys, "lo", True, "below")
    hi = _cum_at(shape.where(F.col("hi").isNotNull()).select(*keys, "hi").distinct(), cum, keys, "hi", False, "upto")
    joined = shape.join(totals, keys, "left") if keys else shape.crossJoin(F.broadcast(totals))
    joined = joined.join(lo, [*keys, "lo"], "left").join(hi, [*keys, "hi"], "left")
    total = F.coalesce("total", F.lit(0))
    upper = F.when(F.col("hi").isNull(), total).otherwise(F.coalesce("upto", F.lit(0)))
    lower = F.when(F.col("lo").isNull(), F.lit(0)).otherwise(F.coalesce("below", F.lit(0)))
    return joined.select("cat", "sty", "lo", "hi", F.greatest(upper - lower, F.lit(0)).alias("matches"))


def _materials() -> Column:
    return F.array_compact(F.array(*[F.when(mentions(material_pattern(m), "name", "description"), F.lit(m))
                                     for m in MATERIAL_WORDS]))


def _seats(any_count: bool) -> Column:
    """Seat counts stated in the name or description, as text."""
    pattern = seat_pattern(any_count=any_count)
    return F.array_distinct(F.concat(
        *[F.coalesce(F.regexp_extract_all(F.col(c), F.lit(pattern), 1), F.array().cast("array<string>"))
          for c in ("name", "description")]))


def product_material_classes(products: DataFrame) -> DataFrame:
    return products.select("productID", F.explode(_materials()).alias("material"))


def product_seat_counts(products: DataFrame, any_count: bool = False) -> DataFrame:
    """(productID, seats) for every seat count stated in the name or description, from 1 to 9 unless ``any_count`` is set."""
    return products.select("productID", F.explode(F.transform(_seats(any_count), lambda x: x.try_cast("int"))).alias("seats"))


# ---------------------------------------------------------------------------
# Whole searches: result pages and what customers did next

PAGE_DEFAULT, PAGE_MAX = 20, 100
# Prices are whole cents of decimal(10,2), moved up so that none is below 0.
CENTS_ABOVE = 10 ** 10


def _price_filter(lo: Column, hi: Column) -> Column:
    def cents(bound, rounded):
        inside = F.greatest(F.least(bound, F.lit(10 ** 8)), F.lit(-(10 ** 8))).cast("decimal(20,10)")
        return F.when(bound.isNotNull(), rounded(inside * 100).cast("bigint") + CENTS_ABOVE)

    start = F.coalesce(cents(lo, F.ceil), F.lit(0))
    end = F.coalesce(cents(hi, F.floor) + 1, F.lit(2 * CENTS_ABOVE))
    return F.when(lo.isNotNull() | hi.isNotNull(), F.concat_ws(":", start.cast("string"), end.cast("string")))


def search_requests(searches: DataFrame) -> DataFrame:
    """Per search: its other columns, its filters, page size (1 to 100, default 20) and offset (>= 0, default 0)."""
    bodies = searches.withColumn("b", F.coalesce(parse_object("body"), F.create_map().cast("map<string,string>")))
    b = F.col("b")
    material = F.lower(F.trim(b["material"]))
    seats = F.trim(b["seats"]).try_cast("int")
    facets = {
        "category": F.lower(b["category"]), "style": F.lower(b["style"]),
        "price": _price_filter(_numeric(b["min_price"]), F.coalesce(_numeric(b["price_max"]), _numeric(b["max_price"]))),
        "material": F.when(material.isin(*MATERIAL_WORDS), material),
        "seats": F.when(seats > 0, seats.cast("string")),
    }
    chosen = F.filter(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in facets.items()]),
                      lambda f: f["value"].isNotNull())
    limit = F.coalesce(F.trim(b["limit"]).try_cast("int"), F.lit(PAGE_DEFAULT))
    offset = F.coalesce(F.trim(b["offset"]).try_cast("int"), F.lit(0))
    paged = bodies.withColumns({"limit": F.least(F.greatest(limit, F.lit(1)), F.lit(PAGE_MAX)),
                                "offset": F.greatest(offset, F.lit(0))})
    return _filter_sets(paged, F.concat(_token_filters(b["q"]), chosen))


def _search_matches(asked: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The number of products that pass all filters, per filter set and block, and the bitmaps of single filters."""
    attributes = {"category": F.array_compact(F.array(F.lower("category"))),
                  "style": F.array_compact(F.array(F.lower("style"))),
                  "material": _materials(), "seats": _seats(True)}
    ranges = {"length": _text_length(), "price": (F.col("price") * 100).cast("bigint") + CENTS_ABOVE}
    sets = asked.select("set_id", "filters").distinct()
    bitmaps = filter_bitmaps(sets, catalog, attributes, ranges)
    return match_counts(sets, bitmaps), bitmaps


def search_page(searches: DataFrame, products: DataFrame) -> DataFrame:
    """For every logged search: total matches, the page of products (newest first) and next_offset."""
    asked = materialize(search_requests(searches).select("seq", "set_id", "filters", "limit", "offset"), "searches")
    shown = ["productID", "name", "price", "stock", "description", "images", "model_status", "glb_url", "obj_url"]
    catalog = number_catalog(products.withColumn("images", images_column()).select(
        *shown, "category", "style", "created_at"))
    matches, bitmaps = _search_matches(asked, catalog)
    totals = matches.groupBy("set_id").agg(F.sum("n").alias("total"))
    page = ["set_id", "offset", "limit"]
    items = (page_rows(asked.select(*page, "filters").distinct(), matches, bitmaps)
             .join(catalog.select("block", "bit", *shown), ["block", "bit"])
             .groupBy(*page).agg(F.array_sort(F.collect_list(F.struct(
                 (F.col("rank") - F.col("offset")).cast("int").alias("position"), *shown))).alias("items")))
    out = asked.join(totals, "set_id", "left").join(items, page, "left")
    got = F.coalesce(F.col("items"), F.array().cast(items.schema["items"].dataType))
    return out.select("seq", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                      (F.col("offset") + F.size(got)).cast("int").alias("next_offset"), got.alias("items"))


def _with_positions(asked: DataFrame, catalog: DataFrame) -> DataFrame:
    """``asked`` with its price filter replaced by the positions ``after`` + 1 to ``upto`` in a catalog numbered by price."""
    price = F.split(F.get(F.filter("filters", lambda f: f["kind"] == "price"), F.lit(0))["value"], ":")
    bound = [((price[i].cast("bigint") - CENTS_ABOVE) / 100).cast("decimal(20,2)") for i in (0, 1)]
    asked = asked.withColumns({"lo": bound[0], "hi": bound[1]})
    bounds = asked.select(F.explode(F.array("lo", "hi")).alias("at")).where(F.col("at").isNotNull()).distinct()
    upto = catalog.where(F.col("price").isNotNull()).groupBy("price").agg(F.max("pos").alias("cum"))
    below = materialize(_cum_at(bounds, upto, [], "at", True, "below"), "price-positions")
    for bound, position in (("lo", "after"), ("hi", "upto")):
        asked = asked.join(below.withColumnsRenamed({"at": bound, "below": position}), bound, "left")
    # Without a price filter every position counts, and so does every block as a whole.
    return _filter_sets(asked.drop("lo", "hi"), F.filter("filters", lambda f: f["kind"] != "price")).withColumns({
        "after": F.coalesce("after", F.lit(-1)).cast("bigint"), "upto": F.coalesce("upto", F.lit(2 ** 31)).cast("bigint")})


def search_outcomes(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per search phrase: its searches, those without a match, its searchers, and searches that led to the cart.

    ``requests`` holds searches and ``cart.add`` requests. A search led to the cart if its customer
    added one of its matches before searching again. An addition belongs to the customer's latest
    search; it is looked up in the bitmaps of that search's filters. Phrases differ neither by case nor by white space.
    As the order of matches plays no part, products are numbered by price: the many different price
    ranges are ranges of positions, and only the other filters have bitmaps.
    """
    is_search = F.col("op") == "search"
    phrase = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col("b")["q"], F.lit(""))), r"\s+", " "))
    asked = materialize(search_requests(requests.where(is_search)).select("seq", "actor", phrase.alias("phrase"), "filters"), "searches")
    catalog = number_catalog(products.select(
        "productID", "name", "description", "price", "category", "style", "created_at"), by_price=True)
    asked = materialize(_with_positions(asked, catalog), "placed-searches")
    matches, bitmaps = _search_matches(asked, catalog)
    acts = requests.where(F.col("actor").isNotNull()).select(
        "actor", "seq", "op", "target", F.when(is_search, F.col("seq")).alias("searched"))
    # Slices of the log keep a customer with very many requests out of a single task.
    latest = carry_value(acts, ["actor"], "seq", "searched", F.floor(F.col("seq") / 65536), "search_seq")
    added = latest.where((F.col("op") == "cart.add") & F.col("search_seq").isNotNull()).select(
        F.col("search_seq").alias("seq"), F.col("target").alias("productID")).distinct()
    led = (added.join(catalog.select("productID", "pos", "block", "bit"), "productID")
           .join(asked.select("seq", "after", "upto", "filters"), "seq")
           .where((F.col("pos") > F.col("after")) & (F.col("pos") <= F.col("upto")))
           .select("seq", "productID", "block", "bit", F.size("filters").alias("need"), F.explode("filters").alias("f"))
           .select("seq", "productID", "block", "bit", "need", "f.kind", "f.value").join(bitmaps, ["kind", "value", "block"])
           .where(has_bit(F.col("bits"), F.col("bit"))).groupBy("seq", "productID", "block", "bit", "need").count()
           .where(F.col("count") == F.col("need")).select("seq").distinct().withColumn("led", F.lit(True)))
    place = ["set_id", "after", "upto"]
    found = any_between(asked.select(*place, "filters"), matches, bitmaps).withColumn("found", F.lit(True))
    return (asked.join(found, place, "left").join(led, "seq", "left").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("found").isNull()).alias("no_match"),
        F.count_distinct("actor").alias("searchers"), F.count("led").alias("to_cart")))
