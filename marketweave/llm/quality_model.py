"""Document quality by gradient-boosted trees over text statistics.

Trees are grown on histograms of binned statistics and stored as flat arrays of
complete binary trees, so that a batch of documents walks down all of them by
numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.language_id import held_out
from marketweave.llm.text import Words, as_bytes, byte_class, chunks, mix
from marketweave.session import ship_package

#: Most labelled documents that a model is fitted on; the trees need no more.
TRAINING_ROWS = 20_000
#: Score from which a document counts as good.
GOOD = 0.3

_UPPER = byte_class(bytes(range(65, 91)))
_LETTER = _UPPER | byte_class(bytes(range(97, 123)))
_CLASSES = (
    _UPPER, _LETTER, byte_class(b"0123456789"), byte_class(b".,;:'\"?"), byte_class(b"#*$%&|<>!@^~_=+/\\{}[]"),
    byte_class(b"\n"), byte_class(b" \t\n\v\f\r"), byte_class(bytes(range(128, 256))),
)


def _distinct(words: Words, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each text, how many of its hashes differ."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=len(words.counts))


def statistics(texts: list[bytes]) -> np.ndarray:
    """A row of statistics for each text: its size, the mix of its characters and how much it repeats."""
    words = Words(texts)
    size = np.diff(words.text_starts).astype(float)
    shares = []
    for table in _CLASSES:
        shares.append(np.add.reduceat(table[words.buffer], words.text_starts[:-1], dtype=np.int64))
    upper, letters, digits, stops, signs, lines, blanks, wide = shares
    n = words.counts
    hashes, owner = words.hashes(lower=True), words.text_of_words()
    at = words.windows(3)
    triples = mix(hashes[at] + np.uint64(3) * hashes[at + 1] + np.uint64(7) * hashes[at + 2]) if len(at) else at.astype(np.uint64)
    some = np.maximum(n, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(n), (size - blanks) / some, upper / np.maximum(letters, 1), digits / size,
        stops / some, signs / some, lines / some, wide / size,
        _distinct(words, hashes, owner) / some,
        _distinct(words, triples, owner[at]) / np.maximum(n - 2, 1),
    ]).astype(np.float32)


class BoostedTrees:
    """Binary classification by boosted complete trees of equal depth.

    ``feature`` and ``limit`` hold the split of each inner node, ``value`` the
    output of each leaf, one row a tree. Node ``i`` has the children ``2i + 1``
    (value up to the limit) and ``2i + 2``.
    """

    def __init__(self, depth: int = 4, trees: int = 60, rate: float = 0.15, bins: int = 64, least: float = 3.0) -> None:
        self.depth, self.trees, self.rate, self.bins, self.least = depth, trees, rate, bins, least
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        inner = 2 ** self.depth - 1
        self.feature = np.zeros((self.trees, inner), np.int32)
        self.limit = np.full((self.trees, inner), np.inf, np.float32)
        self.value = np.zeros((self.trees, inner + 1))
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        if not len(y) or y.min() == y.max():
            return self
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        edges = [np.unique(np.quantile(column, steps, method="lower")) for column in x.T]
        binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
        score = np.full(len(y), self.base)
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                start, width = 2 ** level - 1, 2 ** level
                best = np.full(width, 1e-9)
                cut = np.full(width, self.bins)
                for f in range(x.shape[1]):
                    cell = (node - start) * self.bins + binned[:, f]
                    g = np.bincount(cell, slope, width * self.bins).reshape(width, -1).cumsum(axis=1)
                    h = np.bincount(cell, bend, width * self.bins).reshape(width, -1).cumsum(axis=1)
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gain[(h < self.least) | (rest_h < self.least)] = 0
                    gain[:, len(edges[f]):] = 0
                    at = gain.argmax(axis=1)
                    top = gain[np.arange(width), at]
                    better = np.flatnonzero(top > best)
                    best[better], cut[better] = top[better], at[better]
                    self.feature[tree, start + better] = f
                    self.limit[tree, start + better] = edges[f][at[better]]
                node = 2 * node + 1 + (binned[np.arange(len(y)), self.feature[tree, node]] > cut[node - start])
            leaf = node - inner
            g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
            self.value[tree] = self.rate * g / (h + 1)
            score += self.value[tree, leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        rows, score = np.arange(len(x)), np.full(len(x), self.base)
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit a model on at most ``rows`` documents whose quality is labelled 0 or 1.

    The labelled documents are drawn by a hash of their id. Labels that are
    null, other than 0 and 1, or that contradict each other for one document are
    passed over. Without labels the model scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where(F.col("quality") == F.col("other")))
    drawn = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(0))
            for part in chunks(texts):
                yield pa.RecordBatch.from_pydict({"x": pa.array(list(statistics(texts[part])), pa.list_(pa.float32())),
                                                  "y": batch.column(1).slice(part.start, part.stop - part.start)})

    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
              .mapInArrow(measure, "x array<float>, y int").toArrow())
    x = np.array(sample.column("x").to_pylist(), np.float32).reshape(len(sample), statistics([b""]).shape[1])
    order = np.lexsort(x.T) if len(x) else np.arange(0)
    return BoostedTrees().fit(x[order], sample.column("y").to_numpy()[order].astype(float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Score each whole text from 0 to 1; returns doc_id and score, one row for each row of ``docs``.

    Null and empty texts are scored by their statistics like any other.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for part in chunks(texts):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(part.start, part.stop - part.start),
                                                  "score": shared.value.predict(statistics(texts[part]))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents by a model learned from four of five folds of the labels."""
    model = fit_quality(docs, labels.where(~held_out("doc_id", 5, 0)))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
