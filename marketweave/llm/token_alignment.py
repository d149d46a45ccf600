"""Which tokens of two tokenizers cover the same bytes, and how common each such pair is in the corpus.

Both tokenizers cut the same bytes, so the ends of their tokens cut a text into
segments that each belong to exactly one token of either side: one segment is
one link. Counting in how many documents each pair of ids is linked takes an
external sort whose runs travel through Spark's shuffle:

1. A task sorts the links of a block of documents by (id A, id B, document) and
   deals them by the low bits of id A into zstd runs. A run's head has each pair
   once with its number of documents, its tail the documents themselves.
2. The heads of a partition are merged by a heap, page by page of ids A. All
   partners of an id A come out together, which also yields its highest count.
3. The tails stream past those counts, and every document gets its share back.

Only heads are merged, and they hold a pair once for each block however many
documents have it, so a pair that stands in most documents is no hot key. Tails
are dealt to as many tasks as their size asks for.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm import bpe
from marketweave.llm.text import chunks
from marketweave.session import materialize, ship_package

#: How a byte-level BPE splits text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space of this length overflows that pattern's search in the fast encoder; such texts take another.
LONG_BLANKS = 100_000
BLANKS = re.compile(rf"\s{{{LONG_BLANKS}}}")
#: Bits of a link's sort key: id A (its lowest ``RADIX_BITS`` first), id B, document of the block.
ID_BITS, DOCUMENT_BITS, RADIX_BITS = 20, 22, 6
#: A block of documents ends with the text in which it reaches so many links.
BLOCK_LINKS = 2_000_000
#: Compressed tails that one task takes.
SLICE_BYTES = 32 << 20
#: Heads merged at a time.
FAN_IN = 256
#: The ids A that a heap step takes together have these key bits in common.
PAGE_SHIFT = ID_BITS + 5

ALIGNED = ("block string, place int, key {key}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "radix int, head binary, tail binary")
COUNTS = "radix int, slice int, pairs binary"
SHARES = "block string, shares binary"
SUMS = "block string, place int, n_best long, count_sum long"


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length as a zstd frame, bytes of equal weight side by side."""
    table = np.ascontiguousarray(np.stack([c.astype(np.int64) for c in columns]))
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(frame: bytes, columns: int) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(frame), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).reshape(columns, -1)


class ByteBpe:
    """A byte-level BPE from its JSON file; special tokens' spellings are plain text to it."""

    def __init__(self, source: str) -> None:
        model = bpe.Tokenizer(source)
        if (np.diff(model.merged) <= 0).any():
            raise ValueError("the vocabulary must number its tokens in the order of the merges")
        model.split_special = None
        self.by_tree = model
        raw, ends = model.spelling.tobytes(), model.spelling_ends.tolist()
        self.spelling = [raw[a:b] for a, b in zip([0, *ends], ends)]
        special = set(model.special.values())
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            word: i for i, word in enumerate(self.spelling) if word and i not in special})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode(" " + text) for text in texts]

    def _encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_BLANKS and BLANKS.search(text):
            return self.by_tree.encode([text])[0].astype(np.int64)
        return np.array(self.fast.encode_ordinary(text), np.int64)


class PieceBpe:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.spelling = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                         else self.model.id_to_piece(i).replace("\u2581", " ").encode() for i in ids]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


class Aligner:
    """Aligns the tokens that two tokenizers make of the same texts."""

    def __init__(self, a: ByteBpe, b: PieceBpe) -> None:
        self.sides = a, b
        self.sizes = [np.fromiter(map(len, side.spelling), np.int64, len(side.spelling)) for side in self.sides]
        most = max(map(len, self.sizes))
        if most > 1 << ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << ID_BITS} ids are not supported")
        self.digits = np.char.mod("%d", np.arange(most)).astype("S").view(np.uint8).reshape(most, -1)
        self.digits = np.pad(self.digits, ((0, 0), (0, 1)))
        self.widths = (self.digits > 0).sum(axis=1)

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """The texts that both sides spell in full, and for each side their ids in a row and numbers of ids."""
        encoded = [side.encode(texts) for side in self.sides]
        whole = [i for i, text in enumerate(texts) if text and all(
            b"".join(map(side.spelling.__getitem__, ids[i].tolist())) == b" " + text.encode()
            for side, ids in zip(self.sides, encoded))]
        kept = [[ids[i] for i in whole] for ids in encoded]
        return (np.array(whole, np.int64), [np.concatenate([np.zeros(0, np.int64), *ids]) for ids in kept],
                [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in kept])

    def align(self, texts: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """The aligned texts, their figures, and each link's text (its place among those), id A and id B."""
        whole, ids, counts = self.tokens(texts)
        none = np.zeros(0, np.int64)
        if not len(whole):
            return whole, {k: none for k in ("n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": none}, none, none, none
        byte_ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        marks = [np.zeros(byte_ends[0][-1] + 1, bool) for _ in ids]
        for mark, ends in zip(marks, byte_ends):
            mark[ends] = True
        ends = np.flatnonzero(marks[0] | marks[1])
        ends_a, ends_b = marks[0][ends], marks[1][ends]
        link_a, link_b = (ids[k][np.cumsum(e) - e] for k, e in enumerate((ends_a, ends_b)))
        text_ends = byte_ends[0][np.cumsum(counts[0]) - 1]
        links_to = np.searchsorted(ends, text_ends, "right")
        common = ends[ends_a & ends_b]
        groups_to = np.searchsorted(common, text_ends, "right")
        figures = {"n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(groups_to, prepend=0),
                   "n_links": np.diff(links_to, prepend=0), "groups_sha256": self.digests(ids, byte_ends, common, groups_to)}
        return whole, figures, np.repeat(np.arange(len(whole)), figures["n_links"]), link_a, link_b

    def digests(self, ids: list[np.ndarray], byte_ends: list[np.ndarray], common: np.ndarray, groups_to: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        to_a, to_b = (np.searchsorted(ends, common, "right") for ends in byte_ends)
        before_a, before_b = (np.repeat(other, np.diff(own, prepend=0)) for own, other in (
            (to_a, np.concatenate([[0], to_b[:-1]])), (to_b, to_a)))
        row = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        row[np.arange(len(ids[0])) + before_a] = ids[0]
        row[np.arange(len(ids[1])) + before_b] = ids[1]
        after = np.full(len(row), ord(","), np.uint8)
        after[to_a + np.concatenate([[0], to_b[:-1]]) - 1] = ord("|")
        after[to_a + to_b - 1] = ord(";")
        cells, widths = self.digits[row], self.widths[row]
        cells[np.arange(len(row)), widths] = after
        written = cells[np.arange(cells.shape[1]) <= widths[:, None]].tobytes()
        ends = np.cumsum(widths + 1)[(to_a + to_b)[groups_to - 1] - 1].tolist()
        return [sha256(written[a:b - 1]).hexdigest() for a, b in zip([0, *ends], ends)]


@lru_cache(1)
def _aligner(source: str, model: bytes) -> Aligner:
    return Aligner(ByteBpe(source), PieceBpe(model))


def _runs(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """The links of a block as one (radix, head, tail) for each radix of the ids A."""
    low = (1 << RADIX_BITS) - 1
    keys = (((a & low) << ID_BITS - RADIX_BITS | a >> RADIX_BITS) << ID_BITS | b) << DOCUMENT_BITS | text
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(first, append=len(keys))
    keys = keys[first]
    pairs, documents = keys >> DOCUMENT_BITS, keys & (1 << DOCUMENT_BITS) - 1
    heads = np.flatnonzero(np.diff(pairs, prepend=-1))
    in_documents = np.diff(heads, append=len(pairs))
    radix = pairs[heads] >> 2 * ID_BITS - RADIX_BITS
    cuts = np.flatnonzero(np.diff(radix, prepend=-1, append=-1))
    for at, to in zip(cuts[:-1], cuts[1:]):
        part = slice(heads[at], heads[to] if to < len(heads) else len(pairs))
        yield int(radix[at]), pack(np.diff(pairs[heads[at:to]], prepend=0), in_documents[at:to]), pack(documents[part], times[part])


def _head(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = unpack(frame, 2)
    return np.cumsum(steps), counts


def _pages(frame: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    pairs, counts = _head(frame)
    pages = pairs >> PAGE_SHIFT
    cuts = np.flatnonzero(np.diff(pages, prepend=-1, append=-1)).tolist()
    for at, to in zip(cuts[:-1], cuts[1:]):
        yield int(pages[at]), pairs[at:to], counts[at:to]


def merge_heads(frames: list[bytes], fan_in: int = FAN_IN) -> bytes:
    """Sorted heads as one, ``fan_in`` at a time: each pair once, with its counts added up."""
    while len(frames) > 1:
        pairs, counts = [], []
        for _, page in groupby(heapq.merge(*map(_pages, frames[:fan_in]), key=lambda x: x[0]), key=lambda x: x[0]):
            _, some, times = zip(*page)
            some, times = np.concatenate(some), np.concatenate(times)
            order = np.argsort(some, kind="stable")
            some = some[order]
            first = np.flatnonzero(np.diff(some, prepend=-1))
            pairs.append(some[first])
            counts.append(np.add.reduceat(times[order], first))
        frames = [pack(np.diff(np.concatenate(pairs), prepend=0), np.concatenate(counts)), *frames[fan_in:]]
    return frames[0]


def _merge(table: pa.Table) -> pa.Table:
    merged = merge_heads(table.column("pairs").to_pylist())
    return pa.table({"radix": table.column("radix")[:1], "slice": table.column("slice")[:1], "pairs": pa.array([merged], pa.binary())})


def _share(counts: pa.Table, runs: pa.Table) -> pa.Table:
    """For every run, what its pairs add to each document of its block: links of the highest count, and counts."""
    blocks, shares = [], []
    if len(runs):
        pairs, totals = _head(counts.column("pairs")[0].as_py())
        side = pairs >> ID_BITS
        first = np.flatnonzero(np.diff(side, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(first, append=len(pairs)))
        for block, head, tail in zip(*(runs.column(c).to_pylist() for c in ("block", "head", "tail"))):
            own, in_documents = _head(head)
            at = np.repeat(np.searchsorted(pairs, own), in_documents)
            documents, times = unpack(tail, 2)
            order = np.argsort(documents, kind="stable")
            documents, times, at = documents[order], times[order], at[order]
            starts = np.flatnonzero(np.diff(documents, prepend=-1))
            blocks.append(block)
            shares.append(pack(documents[starts], np.add.reduceat(times * (totals[at] == highest[at]), starts),
                               np.add.reduceat(times * totals[at], starts)))
    return pa.table({"block": pa.array(blocks, pa.string()), "shares": pa.array(shares, pa.binary())})


def _sum(table: pa.Table) -> pa.Table:
    places, best, sums = np.concatenate([unpack(x, 3) for x in table.column("shares").to_pylist()], axis=1)
    order = np.argsort(places, kind="stable")
    first = np.flatnonzero(np.diff(places[order], prepend=-1))
    return pa.table({"block": pa.array([table.column("block")[0].as_py()] * len(first), pa.string()),
                     "place": pa.array(places[order][first], pa.int32()),
                     "n_best": pa.array(np.add.reduceat(best[order], first)), "count_sum": pa.array(np.add.reduceat(sums[order], first))})


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece BPE (B) in every whole text.

    ``byte_bpe`` is the path of the JSON file of A, ``piece_bpe`` that of the model of B. Both encode a
    space and the text. Returns for each row of ``docs``: ``key``, n_a and n_b (tokens), n_groups
    (stretches between bytes where tokens of both end), n_links (pairs of tokens that share bytes),
    groups_sha256 (of the ids by group), n_best (links whose ids are linked in as many documents as any
    pair of that id A) and count_sum (over the links, the number of documents that have their ids linked).

    A text that is null or empty, or that a side doesn't spell in full (a character that B reads as a space),
    has no tokens: its numbers are 0 and its digest is empty. Repeated rows, null keys and equal texts are
    documents of their own; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = spark.sparkContext.broadcast(spark.read.text(byte_bpe, wholetext=True).head()[0])
    model = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(piece_bpe).head()["content"]))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = ALIGNED.format(key=rows.schema["key"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(source.value, model.value)
        block, placed, links = uuid.uuid4().hex, 0, []

        def runs() -> pa.RecordBatch:
            dealt = list(_runs(*map(np.concatenate, zip(*links))))
            radix, heads, tails = map(list, zip(*dealt))
            return _batch(out, len(dealt), block=[block] * len(dealt), radix=radix, head=heads, tail=tails)

        for batch in batches:
            out = out_schema(batch.schema.field("key").type)
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for part in chunks(texts):
                whole, figures, of, a, b = aligner.align(texts[part])
                n = part.stop - part.start
                columns = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
                for name, column in columns.items():
                    column[whole] = figures[name]
                digests, places = [""] * n, [None] * n
                for i, (at, digest) in enumerate(zip(whole.tolist(), figures["groups_sha256"])):
                    digests[at], places[at] = digest, placed + i
                yield _batch(out, n, key=batch.column("key").slice(part.start, n), block=[block] * n, place=places,
                             groups_sha256=digests, **columns)
                if len(a):
                    links.append((of + placed, a, b))
                placed += len(whole)
                if sum(len(x[1]) for x in links) >= BLOCK_LINKS:
                    yield runs()
                    block, placed, links = uuid.uuid4().hex, 0, []
        if links:
            yield runs()

    aligned = materialize(rows.mapInArrow(run, schema), "aligned-tokens")
    runs = aligned.where("radix is not null").select("block", "radix", "head", "tail")
    size = runs.agg(F.sum(F.length("tail"))).head()[0] or 0
    slices = 1 + size // (SLICE_BYTES << RADIX_BITS)
    sliced = runs.withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(slices)).cast("int"))
    counts = sliced.select("radix", "slice", F.col("head").alias("pairs")).groupBy("radix", "slice").applyInArrow(_merge, COUNTS)
    if slices > 1:
        counts = counts.withColumn("slice", F.lit(0)).groupBy("radix", "slice").applyInArrow(_merge, COUNTS)
    counts = counts.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1).cast("int"))))
    shares = (counts.groupBy("radix", "slice").cogroup(sliced.groupBy("radix", "slice"))
              .applyInArrow(_share, SHARES).groupBy("block").applyInArrow(_sum, SUMS))
    return aligned.where("radix is null").join(shares, ["block", "place"], "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def out_schema(key: pa.DataType) -> pa.Schema:
    """Arrow's form of ``ALIGNED``."""
    long, text, small, raw = pa.int64(), pa.string(), pa.int32(), pa.binary()
    return pa.schema({"block": text, "place": small, "key": key, "n_a": long, "n_b": long, "n_groups": long, "n_links": long,
                      "groups_sha256": text, "radix": small, "head": raw, "tail": raw})


def _batch(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """A batch of ``n`` rows that is null in the columns not given."""
    return pa.RecordBatch.from_arrays([
        pa.nulls(n, f.type) if f.name not in columns else
        columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in schema], schema=schema)
