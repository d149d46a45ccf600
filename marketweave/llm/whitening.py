"""Whitening of integer vectors: uncorrelated components of variance one.

Equal vectors are grouped first. The covariance takes each distinct vector with
its number of copies or with one as weight, every distinct vector is whitened
once, and a join takes the result back to the rows. Tasks add up products of
centred vectors; only sums of the size of the covariance reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.vectors import array_column, matrix, usable_vectors
from marketweave.session import materialize, ship_package

#: Components with a smaller share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-10
#: Vectors multiplied at a time.
ROWS = 4096


def on_grid(rows: DataFrame, key: str, column: str, steps: int = 64, zero: int = 1_000_000) -> DataFrame:
    """``key`` and integer vectors ``x``: each entry in steps of 1 / ``steps``, rounded down, counted from ``zero``."""
    grid = F.transform(column, lambda c: F.floor(c.cast("double") * steps) + F.lit(zero).cast("long"))
    return usable_vectors(rows, key, column).select(key, grid.alias("x"))


def _products(distinct: DataFrame, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weighted sum of each product of two entries of the transformed vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                values = transform(matrix(part.column("x"), np.int64))
                product = (values * part.column("weight").to_numpy()[:, None]).T @ values
                total = product if total is None else total + product
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "row": array_column(total)})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"i": rows.column("i")[:1], "row": array_column(matrix(rows.column("row")).sum(axis=0, keepdims=True))})

    schema = "i int, row array<double>"
    sums = distinct.mapInArrow(run, schema).groupBy("i").applyInArrow(add, schema).orderBy("i").collect()
    return np.array([r.row for r in sums])


def whiten(rows: DataFrame, key: str = "vec_id", column: str = "x", components: int = 16, count_copies: bool = False) -> DataFrame:
    """Whiten integer vectors by their principal components.

    Returns for each row and each of the first ``components`` components: ``key``, component (from 1, by
    falling variance), n (total weight), deviation (squared distance of n times the vector from the sum of
    all vectors, exact; null beyond 63 bits), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity at most).

    With ``count_copies`` a vector weighs as often as it occurs, else once. Repeated rows and rows of equal
    key all come back. Components without variance are left out, so a table whose vectors are all equal gives
    no rows, as an empty one does. Null vectors are left out; the others must have one length.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{column}`").alias("x")).where("x is not null")
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    n = distinct.agg(F.sum("weight")).head()[0] or 0
    sums = (distinct.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("weight") * F.col("col")).alias("sum"))
            .orderBy("pos").collect())
    total = np.array([r["sum"] for r in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    schema = "x array<bigint>, deviation long, whitened array<double>"
    if not len(total):
        found, explained, error, projection = 0, np.zeros(0), 0.0, np.zeros((0, 0))
    else:
        covariance = _products(distinct, centred) / n
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        found = int((values > LEAST_VARIANCE * max(values[0], 0)).sum()) if values[0] > 0 else 0
        projection = vectors[:, :found] / np.sqrt(values[:found])
        explained = values[:found] / np.trace(covariance) if found else np.zeros(0)
        error = float(np.abs(_products(distinct, lambda x: centred(x) @ projection) / n - np.eye(found)).max()) if found else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), np.int64)
            apart = n * x - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2 ** 63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_pydict({"x": batch.column("x"), "deviation": deviation, "whitened": array_column(apart / n @ projection)})

    if not found:
        distinct = distinct.limit(0)
    parts = F.array(*map(F.lit, explained.tolist())) if found else F.array(F.lit(0.0))
    return (rows.join(distinct.select("x").mapInArrow(run, schema), "x")
            .select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(parts, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
