"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is tied into a graph of near neighbours, the graph
is cut into parts of equal size that few ties cross, and a small classifier learns
from the vectors which part they and their neighbours are in. It then places every
vector of the table in its likeliest part. A query looks into its most probable
parts, as many as held-out vectors of the sample need to find their neighbours, and
ranks what is there by exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.llm.vectors import array_column, matrix, usable_vectors
from marketweave.session import materialize, ship_package

#: Vectors that a part should hold; there are at most ``MOST_PARTS`` parts.
PART_ROWS = 512
MOST_PARTS = 1024
#: Sampled vectors for each part; the sample is bounded by this times ``MOST_PARTS``.
SAMPLE_PER_PART = 16
#: Neighbours of a vector in the graph.
TIES = 10
#: The share of held-out neighbours that the parts looked into must hold.
RECALL = 0.98
#: Vectors and queries that a task compares.
TASK_ROWS, TASK_QUERIES = 50_000, 10_000
#: Queries compared at a time.
TOGETHER = 64


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def neighbour_graph(sample: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """The places of the ``TIES`` nearest other vectors of each sampled one (place, v)."""
    sent = sample.sparkSession.sparkContext.broadcast(vectors)
    ties = min(TIES, len(vectors) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                place = part.column("place").to_numpy()
                apart = squared_distances(matrix(part.column("v")), sent.value)
                apart[np.arange(len(place)), place] = np.inf
                near = np.argpartition(apart, ties - 1, axis=1)[:, :ties]
                yield pa.RecordBatch.from_pydict({"place": part.column("place"), "near": array_column(near.astype(np.int64))})

    rows = sample.mapInArrow(run, "place int, near array<bigint>").orderBy("place").collect()
    return np.array([r.near for r in rows])


def balanced_parts(near: np.ndarray, halvings: int, seed: int = 7) -> np.ndarray:
    """Halve the graph again and again: the part of each vertex, with sizes at most ``halvings`` apart.

    A half starts as the vertices on one side of the median of a smooth function over
    the graph; pairs from both sides then change places as long as that unties fewer
    neighbours.
    """
    count = len(near)
    rng = np.random.default_rng(seed)
    a, b = np.repeat(np.arange(count), near.shape[1]), near.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part = np.zeros(count, np.int64)
    for _ in range(halvings):
        inside = part[a] == part[b]
        a, b = a[inside], b[inside]
        degree = np.maximum(np.bincount(a, minlength=count), 1)
        sizes = np.maximum(np.bincount(part), 1)
        height = rng.normal(size=count)
        for _ in range(40):
            height = height + np.bincount(a, height[b], count) / degree
            height -= (np.bincount(part, height) / sizes)[part]
            height /= np.sqrt(np.bincount(part, height ** 2) / sizes + 1e-30)[part]
        order = np.lexsort((height, part))
        first = np.concatenate([[0], np.cumsum(np.bincount(part))])
        rank = np.empty(count, np.int64)
        rank[order] = np.arange(count)
        side = (rank - first[part]) * 2 >= first[part + 1] - first[part]
        for _ in range(20):
            gain = np.bincount(a, np.where(side[a] == side[b], -1, 1), count)
            halves = []
            for half in (False, True):
                own = np.flatnonzero(side == half)
                own = own[np.lexsort((-gain[own], part[own]))]
                start = np.searchsorted(part[own], part[own])
                halves.append((own, part[own] * count + np.arange(len(own)) - start))
            _, left, right = np.intersect1d(halves[0][1], halves[1][1], return_indices=True)
            left, right = halves[0][0][left], halves[1][0][right]
            swap = (gain[left] + gain[right] > 2) & (rng.random(len(left)) < 0.5)
            if not swap.any():
                break
            side[left[swap]], side[right[swap]] = True, False
        part = 2 * part + side
    return part


@dataclass
class Router:
    """A linear classifier of vectors into parts, and how many parts a query looks into."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    bias: np.ndarray
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) / self.scale @ self.weights + self.bias


def fit_router(vectors: np.ndarray, near: np.ndarray, parts: int, steps: int = 60) -> Router:
    """Learn the parts of a neighbour graph; every eighth vector only serves to choose the number of probes."""
    part = balanced_parts(near, parts.bit_length() - 1)
    centre = vectors.mean(axis=0)
    scale = float(np.sqrt(((vectors - centre) ** 2).mean())) or 1.0
    held_out = np.arange(len(vectors)) % 8 == 7
    x = ((vectors - centre) / scale)[~held_out]
    own = np.eye(parts)[part]
    target = (own + own[near].mean(axis=1))[~held_out] / 2
    means = target.T @ x / np.maximum(target.sum(axis=0), 1e-9)[:, None]
    spread = max(float(((x - means[target.argmax(axis=1)]) ** 2).mean()), 1e-9)
    params = [means.T / spread, -(means ** 2).sum(axis=1) / 2 / spread]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        scores = x @ params[0] + params[1]
        guess = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (guess / guess.sum(axis=1, keepdims=True) - target) / len(x)
        for i, slope in enumerate((x.T @ error, error.sum(axis=0))):
            mean, square = moments[i] = (0.9 * moments[i][0] + 0.1 * slope, 0.99 * moments[i][1] + 0.01 * slope ** 2)
            params[i] = params[i] - 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-12)
    router = Router(centre, scale, *params)
    scores = router.scores(vectors)
    place = scores.argmax(axis=1)
    queries = np.flatnonzero(held_out)
    rank = np.empty((len(queries), parts), np.int64)
    np.put_along_axis(rank, np.argsort(-scores[queries], axis=1), np.arange(parts)[None, :], axis=1)
    needed = np.take_along_axis(rank, place[near[queries]], axis=1)
    router.probes = int(np.quantile(needed, RECALL, method="higher")) + 1 if len(queries) else parts
    return router


def learn_parts(vectors: DataFrame) -> Router:
    """Fit a router for a table (id, v) to a sample whose size is bounded."""
    count = vectors.count()
    parts = 1 << int(np.log2(min(max(count / PART_ROWS, 1), MOST_PARTS)))
    share = SAMPLE_PER_PART * parts / max(count, 1)
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("id", "v")
    rows = chosen.limit(2 * SAMPLE_PER_PART * parts).orderBy("id").select("v").toArrow()
    sample = matrix(rows.column("v"))
    if parts == 1 or len(sample) <= TIES:
        size = sample.shape[1] if len(sample) else 0
        return Router(np.zeros(size), 1.0, np.zeros((size, 1)), np.zeros(1))
    spark = vectors.sparkSession
    table = pa.table({"place": pa.array(range(len(sample)), pa.int32()), "v": array_column(sample)})
    placed = spark.createDataFrame(table).repartition(spark.sparkContext.defaultParallelism)
    return fit_router(sample, neighbour_graph(placed, sample), parts)


def _nearest(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """For each query of a part, its ``k`` nearest other rows there."""
    out = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
    if len(rows) and len(queries):
        ids, vectors = rows.column("id").to_numpy(), matrix(rows.column("v"))
        order = np.lexsort((*vectors.T, ids))
        ids, vectors = ids[order], vectors[order]
        fresh = np.concatenate([[True], (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)])
        ids, vectors = ids[fresh], vectors[fresh]
        asked, wanted = queries.column("id").to_numpy(), matrix(queries.column("v"))
        longest = (vectors * vectors).sum(axis=1).max()
        for at in range(0, len(asked), TOGETHER):
            part = wanted[at:at + TOGETHER]
            apart = squared_distances(part, vectors)
            apart[asked[at:at + TOGETHER, None] == ids] = np.inf
            last = min(k, len(ids)) - 1
            limit = np.partition(apart, last, axis=1)[:, last] + 1e-12 * ((part * part).sum(axis=1) + longest)
            query, row = np.nonzero((apart <= limit[:, None]) & (apart < np.inf))
            exact = np.sqrt(((part[query] - vectors[row]) ** 2).sum(axis=1))
            order = np.lexsort((ids[row], exact, query))
            query, row, exact = query[order], row[order], exact[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < k
            out["query_id"].append(asked[at:at + TOGETHER][query[kept]])
            out["vec_id"].append(ids[row[kept]])
            out["score"].append(exact[kept])
    return pa.table({name: np.concatenate(parts) for name, parts in out.items()})


def nearest_neighbours(rows: DataFrame, asked: str, k: int = 10, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each row that meets the SQL condition ``asked`` (on ``key``).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision; of equally
    near rows, those of smaller ids come first. A query never finds its own id. All other rows are candidates,
    and if fewer than ``k`` exist, all are returned. Few of the true neighbours are missed (see ``RECALL``).

    Rows without id take no part, nor do vectors that are null, zero, of unusual length or hold null or
    non-finite entries. A row that repeats an id and its vector counts once. Other columns are not read.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = usable_vectors(rows, key, column, zero=False).where(F.col(key).isNotNull())
    vectors = usable.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("v"))
    # No query needs more than k + 1 rows of one vector.
    copies = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    candidates = materialize(vectors.withColumn("copy", copies).where(F.col("copy") <= k + 1).select("id", "v"), "vectors")
    model = spark.sparkContext.broadcast(learn_parts(candidates))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                part = model.value.scores(matrix(batch.column("v"))).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], ["id", "v", "part"])

    schema = "id long, v array<double>, part int"
    placed = materialize(candidates.mapInArrow(place, schema), "placed-vectors")
    held = np.zeros(len(model.value.bias), np.int64)
    for part, count in placed.groupBy("part").agg(F.countDistinct("id")).collect():
        held[part] = count

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-model.value.scores(matrix(batch.column("v"))), axis=1)
                before = np.cumsum(held[order], axis=1) - held[order]
                query, at = np.nonzero(((np.arange(len(held)) < model.value.probes) | (before <= k)) & (held[order] > 0))
                chosen = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(order[query, at], pa.int32())], ["id", "v", "part"])

    queries = vectors.withColumnRenamed("id", key).where(asked).withColumnRenamed(key, "id").distinct()
    probing = materialize(queries.mapInArrow(probe, schema), "probing-queries")
    # One row for each part at most, of which there are MOST_PARTS.
    blocks = F.broadcast(probing.groupBy("part").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("query_blocks")).join(
        placed.groupBy("part").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("row_blocks")), "part"))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return (table.join(blocks, "part").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("id", "v", "part", "row_block", "query_block").groupBy("part", "row_block", "query_block"))

    found = dealt(placed, "row_block", "query_block").cogroup(dealt(probing, "query_block", "row_block")).applyInArrow(
        lambda a, b: _nearest(a, b, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
