"""Byte-level BPE encoding and decoding of whole documents.

Every piece of text keeps a segment tree over the merge ranks of its adjacent
token pairs. The root holds the lowest rank, at its leftmost place; a merge
changes at most three leaves and their ancestors, and encoding ends when the
root holds no rank. Short pieces, nearly all of a text, run thousands of such
trees side by side as rows of one array.

Vocabulary and merges come from the JSON file of a public tokenizer, whose path
is a parameter. Tasks read it through Spark, so any shared store will do.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketweave.llm.text import chunks, with_columns
from marketweave.session import ship_package

#: How the texts split before merging: contractions, words, numbers, other signs, white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Longer pieces take a tree of their own.
ROW_BYTES = 64
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED = 400_000
NONE = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary's spelling."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """Encodes and decodes by one vocabulary; holds the pieces met so far."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = spec["model"]["vocab"]
        spelled = {i: bytes(letters[c] for c in word) for word, i in vocab.items() if word not in self.special}
        spelled |= {i: word.encode() for word, i in self.special.items()}
        self.size = max(spelled) + 1
        sizes = np.array([len(spelled.get(i, b"")) for i in range(self.size)])
        self.spelling = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(self.size)), np.uint8)
        self.spelling_ends = np.cumsum(sizes)
        self.spelling_sizes = sizes
        self.of_byte = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.pair_order = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.pair_order]
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self.split = regex.compile(PIECES)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.bank: list[np.ndarray] = []
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(0, np.int64)
        for word, i in self.special.items():
            self._remember([word], [np.array([i], np.int32)])

    def _remember(self, pieces: list[str], encoded: list[np.ndarray]) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *encoded]).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, ``NONE`` where the pair does not merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_order[at], NONE)

    def encode_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Encode pieces of at most ``width`` bytes (a power of two), one segment tree a row."""
        rows = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, rows)
        cells = np.arange(width) < sizes[:, None]
        tokens = np.full((rows, width + 1), -1, np.int64)
        tokens[:, :width][cells] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = after - 2
        tree = np.full((rows, 2 * width), NONE, np.int64)
        rank = self.ranks(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:] = np.where(rank == NONE, NONE, rank * width + np.arange(width))
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        live = np.arange(rows)
        while True:
            live = live[tree[live, 1] != NONE]
            if not len(live):
                return [row[row >= 0].astype(np.int32) for row in tokens]
            best = tree[live, 1]
            at = best % width
            gone = after[live, at]
            follow = np.minimum(after[live, gone], width)
            tokens[live, at] = self.merged[best // width]
            tokens[live, gone] = -1
            after[live, at] = follow
            before[live, follow] = at
            ahead = before[live, at]
            beside = np.where(ahead >= 0, tokens[live, ahead], -1)
            new = self.ranks(tokens[live, at], tokens[live, follow])
            old = self.ranks(beside, tokens[live, at])
            self._update(tree, live, gone, np.full(len(live), NONE), width)
            self._update(tree, live, at, np.where(new == NONE, NONE, new * width + at), width)
            has = ahead >= 0
            self._update(tree, live[has], ahead[has], np.where(old == NONE, NONE, old * width + ahead)[has], width)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaves: np.ndarray, values: np.ndarray, width: int) -> None:
        node = leaves + width
        inside = leaves < width
        rows, node, values = rows[inside], node[inside], values[inside]
        tree[rows, node] = values
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def encode_long(self, piece: bytes) -> np.ndarray:
        """Encode one piece of any length by a single segment tree."""
        count = len(piece)
        width = 1 << (count - 1).bit_length()
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        none = NONE
        ranks = np.full(width, none, np.int64)
        found = self.ranks(np.array(tokens[:-1]), np.array(tokens[1:]))
        ranks[:count - 1] = np.where(found == none, none, found * width + np.arange(count - 1))
        levels = [ranks]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        merged, rank_of, size = self.merged.tolist(), self.rank_of, self.size

        def put(leaf: int, left: int | None, right: int | None) -> None:
            rank = None if left is None or right is None else rank_of.get(left * size + right)
            node = leaf + width
            tree[node] = none if rank is None else rank * width + leaf
            while node > 1:
                node >>= 1
                low, high = tree[2 * node], tree[2 * node + 1]
                lowest = low if low < high else high
                if tree[node] == lowest:
                    break
                tree[node] = lowest

        while tree[1] != none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            follow = after[gone]
            tokens[at], tokens[gone] = merged[rank], None
            after[at] = follow
            if follow < count:
                before[follow] = at
            put(gone, None, None)
            put(at, tokens[at], tokens[follow] if follow < count else None)
            if before[at] >= 0:
                put(before[at], tokens[before[at]], tokens[at])
        return np.array([t for t in tokens if t is not None], np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            size = len(piece.encode())
            by_width.setdefault(max(2, 1 << (size - 1).bit_length()) if size <= ROW_BYTES else 0, []).append(piece)
        for width, group in by_width.items():
            raw = [p.encode() for p in group]
            step = (1 << 18) // (width or 1)
            self._remember(group, [self.encode_long(p) for p in raw] if not width else
                           [ids for i in range(0, len(raw), step) for ids in self.encode_rows(raw[i:i + step], width)])

    def pieces(self, text: str) -> list[str]:
        if self.split_special is None or not any(word in text for word in self.special):
            return self.split.findall(text)
        parts = self.split_special.split(text)
        return [piece for part in parts for piece in ([part] if part in self.special else self.split.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.pieces(text) for text in texts]
        flat = [piece for pieces in split for piece in pieces]
        new = set(flat).difference(self.known)
        if new:
            self.learn(new)
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        starts = np.concatenate([[0], self.ends])[at]
        ids, ends = gather(self.ids, starts, self.ends[at] - starts)
        counts = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        return ids, np.concatenate([[0], ends])[counts]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where each id's bytes end."""
        sizes = self.spelling_sizes[ids]
        return gather(self.spelling, self.spelling_ends[ids] - sizes, sizes)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start:start + size]`` of every range one after another, and where each ends."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)], ends


@lru_cache(2)
def _tokenizer(source: str) -> Tokenizer:
    return Tokenizer(source)


def _source(docs: DataFrame, path: str):
    """The tokenizer file's text, sent once to every executor; its size is that of a vocabulary."""
    ship_package(docs.sparkSession)
    text = docs.sparkSession.read.text(path, wholetext=True).head()[0]
    return docs.sparkSession.sparkContext.broadcast(text)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column ``into``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file. Null and
    empty texts give an empty array; a special token's spelling inside a text
    gives that token's id. An older column named ``into`` is replaced, all other
    columns, repeated rows and rows of equal key pass through unchanged.
    """
    source = _source(docs, tokenizer)
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(source.value)
        for batch in batches:
            texts = [x or "" for x in batch.column(text).to_pylist()]
            for part in chunks(texts):
                ids, ends = model.encode(texts[part])
                offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                column = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
                yield with_columns(batch.slice(part.start, part.stop - part.start), {into: column})

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, tokenizer: str, token_ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids spells, special tokens included.

    A null array gives an empty text. Ids that cut a character in two give the
    replacement character, as lenient UTF-8 decoding does.
    """
    source = _source(docs, tokenizer)
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(source.value)
        for batch in batches:
            column = batch.column(token_ids)
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            step = 1 + int(100_000 // max(1, sizes.mean() if len(sizes) else 1))
            for at in range(0, len(column), step):
                part = batch.slice(at, step)
                ids = part.column(token_ids).flatten().to_numpy(zero_copy_only=False)
                raw, ends = model.decode(ids)
                limits = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes[at:at + step])])]
                data = raw.tobytes()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(limits[:-1].tolist(), limits[1:].tolist())]
                yield with_columns(part, {into: pa.array(texts, pa.string())})

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.StringType())]))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: its number of tokens and SHA-256 digests of its ids and of the decoded text."""
    coded = decode(encode(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
