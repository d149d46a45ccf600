"""Neighbour search and whitening against brute force on small made-up vectors."""

import numpy as np
import pytest

from marketweave.llm import vector_search, whitening

SCHEMA = "vec_id long, embedding array<float>, id long, v string, part int, key string, `a.b` int"
DIMS = 6


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, DIMS)) * 3
    found = (centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, DIMS))).astype(np.float32)
    found[1000:3000] = found[0]
    found[4000:4050] = found[3999]
    entries = [[float(c) for c in v] for v in found]
    entries[100], entries[200], entries[301] = None, [0.0] * DIMS, [1.0, None] + [2.0] * (DIMS - 2)
    entries[302], entries[303], entries[304] = [float("nan")] + [1.0] * (DIMS - 1), [float("inf")] + [1.0] * (DIMS - 1), [1.0]
    rows = [(i, v, 0, "x", 1, None, 2) for i, v in enumerate(entries)]
    return spark.createDataFrame([*rows, rows[500], rows[7], (None, entries[8], 0, "", 0, "", 0)], SCHEMA).repartition(5)


def usable(vectors, zero):
    kept = {}
    for row in vectors.select("vec_id", "embedding").collect():
        v = row.embedding
        if v and len(v) == DIMS and None not in v and np.isfinite(v).all() and (zero or any(v)):
            kept.setdefault(row.vec_id, []).append(v)
    return kept


def test_neighbours_are_nearly_all_found_and_ranked_exactly(vectors):
    found = {}
    for r in vector_search.nearest_neighbours(vectors, "vec_id % 100 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id, r["rank"]))
    kept = {i: v[0] for i, v in usable(vectors, zero=False).items() if i is not None}
    ids, all_vectors = np.array(list(kept)), np.array(list(kept.values()), float)
    assert set(found) == {i for i in kept if i % 100 == 0}
    hits = 0
    for query, rows in found.items():
        apart = np.sqrt(((all_vectors - np.array(kept[query])) ** 2).sum(axis=1))
        expected = [(apart[i], ids[i]) for i in np.lexsort((ids, apart)) if ids[i] != query][:10]
        assert [r[2] for r in rows] == list(range(1, 11))
        assert rows == sorted(rows)
        of = dict(zip(ids.tolist(), apart))
        assert all(abs(score - of[i]) < 1e-12 and i != query for score, i, _ in rows)
        hits += len({i for _, i in expected} & {i for _, i, _ in rows})
    assert hits >= 9 * len(found)
    assert [i for _, i, _ in found[1500 - 1500 % 100]] == [0, *range(1000, 1009)]


def test_all_candidates_come_back_if_few_exist(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(rows, "vec_id = 0").orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0), (4, 4, 4.0)]
    assert vector_search.nearest_neighbours(rows.limit(0), "vec_id = 0").count() == 0


def test_graph_parts_are_balanced_and_follow_clusters():
    cluster = np.repeat(np.arange(8), 64)
    rng = np.random.default_rng(1)
    near = cluster[:, None] * 64 + rng.integers(0, 64, (512, 10))
    part = vector_search.balanced_parts(near, 3)
    assert np.bincount(part).tolist() == [64] * 8
    assert (part[near] == part[:, None]).mean() > 0.9


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_vectors_equal_the_eigenvectors_of_numpy(vectors, count_copies):
    grid = whitening.on_grid(vectors, "vec_id", "embedding")
    rows = whitening.whiten(grid, components=4, count_copies=count_copies).collect()
    kept = [(i, v) for i, some in usable(vectors, zero=True).items() for v in some]
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v in kept])
    fitted = x if count_copies else np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (n * x - total) / n @ axes[:, :4] / np.sqrt(values[:4])
    deviation = ((n * x - total) ** 2).sum(axis=1)
    by_key = {}
    for (i, _), line, apart in zip(kept, expected, deviation):
        by_key.setdefault((i, int(apart)), []).append(np.abs(line))
    assert len(rows) == 4 * len(kept)
    for r in rows:
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
        assert any(abs(abs(r.whitened) - line[r.component - 1]) < 1e-8 for line in by_key[r.vec_id, r.deviation])


def test_tables_without_variance_give_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    for rows in (same, same.limit(0)):
        assert whitening.whiten(whitening.on_grid(rows, "vec_id", "embedding")).count() == 0
