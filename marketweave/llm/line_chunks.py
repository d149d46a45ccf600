"""Removal of multi-line passages that documents share.

A text's lines are cut into chunks where a rolling hash over two line hashes is lower
than its neighbours. That depends on four lines only, so a passage is cut alike
wherever it stands, and no chunk has fewer than two lines. Of equal chunks the first
stays. For each later one the texts are compared, and the match grows over the equal
lines of two chunks on either side: the ends of a passage may be cut otherwise than in
the first text, but only within two lines. A passage made of such matches goes if it has
at least ``SHORTEST`` words; closing braces and the like stay.

A shared passage without a whole chunk is missed. Chunks have three lines on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the shortest passage that is removed.
SHORTEST = 50
WORD = r"[^\x20\x09-\x0D]+"


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _solid(lines: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(lines, lambda line: line.rlike(WORD))


def _join_row(rows: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Join by _id and _hash, where null ids match each other."""
    marks = marks.withColumnsRenamed({"_id": "_mark_id", "_hash": "_mark_hash"})
    return rows.join(marks, F.col("_id").eqNullSafe(F.col("_mark_id")) & (F.col("_hash") == F.col("_mark_hash")), how)


def _chunks(hashes: Column) -> Column:
    """Structs of each chunk's first line ``k``, ``size``, ``digest`` and the lines ``lead`` and ``trail`` of two chunks on either side."""
    rolling = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))),
                         lambda line, following: F.xxhash64(line, following))

    def cuts(rolled: Column) -> Column:
        inner = F.when(F.size(rolled) >= 4, F.sequence(F.lit(2), F.size(rolled) - 2)).otherwise(F.array().cast("array<int>"))
        lower = F.filter(inner, lambda at: (F.get(rolled, at - 1) < F.get(rolled, at - 2)) & (F.get(rolled, at - 1) < F.get(rolled, at)))
        return F.concat(F.array(F.lit(0)), lower, F.array(F.size(rolled)))

    def between(cut: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(cut) - 2), lambda i: F.struct(
            F.get(cut, i).alias("k"), (F.get(cut, i + 1) - F.get(cut, i)).alias("size"),
            F.xxhash64(F.slice(hashes, F.get(cut, i) + 1, F.get(cut, i + 1) - F.get(cut, i))).alias("digest"),
            (F.get(cut, i) - F.get(cut, F.greatest(i - 2, F.lit(0)))).alias("lead"),
            (F.get(cut, F.least(i + 3, F.size(cut) - 1)) - F.get(cut, i + 1)).alias("trail")))

    # One-element arrays name a step's result, or Spark would compute it again for each use.
    named = F.flatten(F.transform(F.transform(F.array(rolling), cuts), between))
    return F.when(F.size(hashes) >= 2, named)


def _alike(own: Column, other: Column) -> Column:
    """How many lines two lists of lines have in common from their start."""
    differs = F.array_position(F.zip_with(own, other, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.size(own)).otherwise(differs - 1).cast("int")


def repeated_lines(keyed: DataFrame) -> DataFrame:
    """The lines that equal chunks and their neighbours repeat, as one row for each document: _id, _hash and ``gone``.

    ``gone`` holds places among the lines with a word. Arrays are exploded with the outer form: the plain
    one makes Spark test the array's size beforehand, by computing every step again.
    """
    hashed = keyed.select("_id", "_hash", F.transform(_solid(_lines()), lambda line: F.xxhash64(line)).alias("hashes"))
    places = (hashed.select("_id", "_hash", F.explode_outer(_chunks(F.col("hashes"))).alias("chunk"))
              .where("chunk is not null").select("_id", "_hash", "chunk.*"))
    place = F.struct("_id", "_hash", "k", "size", "lead", "trail")
    firsts = places.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = places.join(firsts, "digest").where(~place.eqNullSafe(F.col("first"))).select(*places.columns, F.lit(False).alias("is_first"))
    marks = (later.unionByName(firsts.select("first.*", "digest", F.lit(True).alias("is_first"))).groupBy("_id", "_hash")
             .agg(F.collect_set(F.struct("k", "size", "lead", "trail", "digest", "is_first")).alias("marks")))
    # The lines are named twice below, or Spark would split the text again for every mark.
    found = (_join_row(keyed, marks, "inner").select("_id", "_hash", "marks", _solid(_lines()).alias("solid"))
             .select("_id", "_hash", F.explode_outer(F.transform("marks", lambda mark: F.struct(
                 mark["k"].alias("k"), mark["size"].alias("size"), mark["digest"].alias("digest"), mark["is_first"].alias("is_first"),
                 F.array_join(F.slice("solid", mark["k"] + 1, mark["size"]), "\n").alias("text"),
                 F.reverse(F.slice("solid", mark["k"] - mark["lead"] + 1, mark["lead"])).alias("before"),
                 F.slice("solid", mark["k"] + mark["size"] + 1, mark["trail"]).alias("after")))).alias("mark"))
             .select("_id", "_hash", "mark.*"))
    original = found.where("is_first").select(*(F.col(c).alias(f"_{c}") for c in ("digest", "text", "before", "after")))
    same = (F.col("digest") == F.col("_digest")) & (F.col("text") == F.col("_text"))
    start = F.col("k") - _alike(F.col("before"), F.col("_before"))
    end = F.col("k") + F.col("size") + _alike(F.col("after"), F.col("_after"))
    return (found.where("not is_first").join(original, same).select("_id", "_hash", F.sequence(start, end - 1).alias("lines"))
            .groupBy("_id", "_hash").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("lines")))).alias("gone")))


def mark_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the text that stays, ``n_lines`` and ``n_removed``.

    A passage goes if it stands earlier: in a document with a smaller doc_id (null comes first, rows of
    equal doc_id are ordered by their text's hash) or further up in the same text. Lines without a word
    don't count, and go with the passage that they stand in. Rows equal in both doc_id and text are treated
    alike. Null texts become empty.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text",
                        *([F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("others")] if others else []))
    own = {"doc_id": F.col("_id"), "text": F.col("text")}
    row = F.struct(*((own[c] if c in own else F.col("others")[f"c{others.index(c)}"]).alias(c) for c in docs.columns))
    split = _join_row(keyed, repeated_lines(keyed.select("_id", "_hash", "text")), "left").select(
        row.alias("row"), F.coalesce("gone", F.array().cast("array<int>")).alias("gone"), _lines().alias("lines"))
    placed = split.withColumn("solid", F.array_compact(F.transform("lines", lambda line, i: F.when(line.rlike(WORD), i))))
    first = F.array_except("gone", F.transform("gone", lambda k: k + 1))
    last = F.array_except("gone", F.transform("gone", lambda k: k - 1))
    passages = placed.withColumn("passages", F.zip_with(first, last, lambda a, b: F.struct(
        F.get("solid", a).alias("a"), F.get("solid", b).alias("b"))))
    long = F.filter("passages", lambda p: F.regexp_count(
        F.array_join(F.slice("lines", p["a"] + 1, p["b"] - p["a"] + 1), "\n"), F.lit(WORD)) >= SHORTEST)
    dropped = passages.withColumn("dropped", F.flatten(F.transform(long, lambda p: F.sequence(p["a"], p["b"]))))
    left = dropped.withColumn("left", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")))
    return left.select("row", F.when(F.size("dropped") == 0, F.coalesce("row.text", F.lit("")))
                       .otherwise(F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")).alias("text"),
                       F.size("lines").alias("n_lines"), F.size("dropped").alias("n_removed"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and without the documents of which no word is left by that."""
    # Spark computes a condition before the columns it reads, and every chunk again for it, unless a row number is among them.
    marked = mark_repeated_chunks(docs).withColumn("at", F.monotonically_increasing_id())
    cleaned = marked.where((F.col("at") >= 0) & ((F.col("n_removed") == 0) | (F.trim(F.replace("text", F.lit("\n"), F.lit(""))) != "")))
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("text")).alias("text")
    return cleaned.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def chunk_report(docs: DataFrame) -> DataFrame:
    """Per document, how many lines it has, how many go, and a digest of the text that stays."""
    return mark_repeated_chunks(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_removed", F.char_length("text").alias("chars_left"), F.sha2("text", 256).alias("kept_sha256"))
