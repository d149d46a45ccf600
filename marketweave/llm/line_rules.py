"""Quality rules within documents and across the documents of a host.

Lines that too many documents of one host share (menus, notices, templates) are
removed. Documents that lose most of their words that way are rejected, and so are
those of which the rest fails the rules for single documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.llm.text import Words, as_bytes, byte_class, chunks, mix, range_hashes, with_columns
from marketweave.session import materialize, ship_package

#: A line is common if it stands in more than this share of its host's documents ...
COMMON_SHARE = 0.01
#: ... and in more than this many.
COMMON_DOCUMENTS = 10
#: A document is depleted if fewer of its words than this share remain.
LEAST_LEFT = 0.3

SYMBOLS = byte_class(b"#*$%&|<>")


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = ordered[1:] == ordered[:-1]
    return out


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands anywhere else."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def measure_texts(texts: list[bytes]) -> dict[str, pa.Array]:
    """Counts of each text, and its distinct normalised lines with their number of words."""
    words = Words(texts)
    n = len(texts)
    owner = words.text_of_words()
    hashes = words.hashes(lower=True)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))

    at = words.windows(3)
    exact = words.hashes()
    triples = range_hashes(exact, at, at + 3) + salt[owner[at]]
    covered = np.zeros(len(owner) + 1, np.int64)
    twice = at[_repeated(triples)]
    np.add.at(covered, twice, 1)
    np.add.at(covered, np.minimum(twice + 3, len(owner)), -1)
    repeats = np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=n)

    breaks = np.flatnonzero(words.buffer == 10)
    starts = np.unique(np.concatenate([words.text_starts[:-1], breaks + 1]))
    starts = starts[starts < words.text_starts[-1]]
    text = np.searchsorted(words.text_starts, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], words.text_starts[-1]) - 1, words.text_starts[text + 1] - 1)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    filled = first < last
    starts, ends, text, first, last = (x[filled] for x in (starts, ends, text, first, last))
    again = _seen_before(words.byte_range_hashes(starts, ends) + salt[text])

    normal = range_hashes(hashes, first, last)
    order = np.lexsort((normal, text))
    normal, text_of, size = normal[order], text[order], (last - first)[order]
    new = np.ones(len(order), bool)
    new[1:] = (normal[1:] != normal[:-1]) | (text_of[1:] != text_of[:-1])
    totals = np.add.reduceat(size, np.flatnonzero(new)) if len(size) else size
    offsets = pa.array(np.searchsorted(text_of[new], np.arange(n + 1)), pa.int32())

    starters = np.concatenate([[0], np.cumsum((words.buffer & 0xC0) != 0x80)])
    characters = np.concatenate([[0], np.cumsum(starters[words.ends] - starters[words.starts])])
    return {
        "n_words": pa.array(words.counts, pa.int64()),
        "word_chars": pa.array(np.diff(characters[words.first]), pa.int64()),
        "n_symbols": pa.array(np.add.reduceat(SYMBOLS[words.buffer], words.text_starts[:-1], dtype=np.int64)),
        "n_dup_lines": pa.array(np.bincount(text[again], minlength=n), pa.int64()),
        "n_repeat_words": pa.array(repeats, pa.int64()),
        "lines": pa.ListArray.from_arrays(offsets, pa.array(normal[new].view(np.int64))),
        "line_words": pa.ListArray.from_arrays(offsets, pa.array(totals, pa.int32())),
    }


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure_documents(docs: DataFrame, keep: list[str], host: str = "source") -> DataFrame:
    """Per row of ``docs``: its columns ``keep`` as the struct ``row``, its host, the counts of its text and its lines' hashes."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(2))
            for part in chunks(texts):
                here = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_pydict({"row": here.column(0), "host": here.column(1)} | measure_texts(texts[part]))

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, host string, {COUNTS}, lines array<long>, line_words array<int>")


def common_lines(measured: DataFrame, share: float = COMMON_SHARE, least: int = COMMON_DOCUMENTS) -> DataFrame:
    """Per host, the lines that stand in more than ``least`` of its documents and more than ``share`` of them.

    As a line needs that share, a host has at most 1 / ``share`` times as many
    such lines as its average document has lines, whatever the host's size.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"))
    lines = measured.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > least)
    return (lines.join(hosts, "host").where(F.col("n") > F.col("documents") * share)
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def _without_lines(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the lines whose hashes are given."""
    lines = text.split(b"\n")
    words = Words(lines)
    filled = np.flatnonzero(words.counts)
    found = range_hashes(words.hashes(lower=True), words.first[filled], words.first[filled + 1]).view(np.int64)
    dropped = set(filled[np.isin(found, gone)].tolist())
    return b"\n".join(line for i, line in enumerate(lines) if i not in dropped)


def _remove_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their ``text`` less the lines ``gone``, and the counts of what is left."""
    for batch in batches:
        texts = as_bytes(batch["text"])
        for part in chunks(texts):
            here = batch.slice(part.start, part.stop - part.start)
            rest = [_without_lines(text, np.array(gone)) if gone else text for text, gone in zip(texts[part], here["gone"].to_pylist())]
            left = {c: here[c].to_numpy(zero_copy_only=False).copy() for c in ("n_words", "n_repeat_words")}
            changed = np.flatnonzero(here["gone"].value_lengths().to_numpy(zero_copy_only=False))
            if len(changed):
                found = measure_texts([rest[i] for i in changed])
                for c, values in left.items():
                    values[changed] = found[c].to_numpy()
            yield with_columns(here.drop_columns(["text", "gone"]), {
                "text": pa.array(rest, pa.binary()).cast(pa.string()), "words_left": pa.array(left["n_words"]),
                "repeats_left": pa.array(left["n_repeat_words"])})


def _fails(n_words: str, n_repeat_words: str) -> Column:
    return (F.col(n_words) < 50) | (100 * F.col(n_repeat_words) > 50 * F.col(n_words))


def apply_line_rules(docs: DataFrame, keep: list[str], host: str = "source", least_left: float = LEAST_LEFT) -> DataFrame:
    """One row for each row of ``docs``: its columns ``keep`` as ``row``, its counts, ``text``, ``words_left``, ``base_failed`` and ``kept``.

    ``text`` is the text without its host's common lines and ``words_left`` its number of words.
    ``base_failed`` marks whole texts under 50 words and those more than half made of repeated
    three-word windows. ``kept`` is false for these, for documents that keep less than
    ``least_left`` of their words, and if what is left fails in the same way. Null and
    empty texts have no words and fail; documents without a host form one of their own.
    """
    lines = materialize(common_lines(measure_documents(docs, ["doc_id"], host)), "common-lines")
    measured = measure_documents(docs.withColumn("_text", F.col("text")), [*keep, "_text"], host)
    # Texts are cleaned with their own few common lines, not with all those of the host.
    gone = F.coalesce(F.array_intersect("lines", "common"), F.array().cast("array<bigint>"))
    counts = [c.split()[0] for c in COUNTS.split(", ")]
    joined = measured.join(lines, "host", "left").select(F.col("row").dropFields("_text").alias("row"), *counts, F.col("row._text").alias("text"), gone.alias("gone"))
    cleaned = joined.mapInArrow(_remove_lines, f"row {joined.schema['row'].dataType.simpleString()}, {COUNTS}, text string, words_left long, repeats_left long")
    return (cleaned.withColumn("base_failed", _fails("n_words", "n_repeat_words"))
            .withColumn("kept", ~F.col("base_failed") & ~_fails("words_left", "repeats_left") & (F.col("words_left") >= least_left * F.col("n_words")))
            .drop("repeats_left"))


def drop_common_lines(docs: DataFrame, host: str = "source", least_left: float = LEAST_LEFT) -> DataFrame:
    """``docs`` without its hosts' common lines and without the documents that the rules reject."""
    ruled = apply_line_rules(docs, [c for c in docs.columns if c != "text"], host, least_left).where("kept")
    return ruled.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_rules(docs: DataFrame) -> DataFrame:
    """The counts and the verdict on every document."""
    return apply_line_rules(docs, ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left")
