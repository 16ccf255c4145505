"""Whitening and nearest vectors, against plain numpy. All vectors are made up for the tests."""

import numpy as np
import pytest

from finstat.llm import neighbours, whitening
from finstat.llm.common import read_table

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)


def untidy_rows(rng, count=120, size=7):
    vectors = (rng.normal(size=(count, size)) * np.arange(1, size + 1)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    rows += [(900, None), (901, [nan] * size), (902, [inf] + [0.0] * (size - 1)), (903, [None] + [1.0] * (size - 1)),
             (904, []), (905, [0.0] * size), (906, rows[3][1]), (906, rows[3][1]), (907, [1e30] * size)]
    return rows


def whitened(df):
    return df.orderBy("vec_id").collect()


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rows = untidy_rows(np.random.default_rng(1))
    found = whitened(whitening.whiten(table(spark, rows), components=5))
    used = sorted([(i, v) for i, v in rows if i < 900 or i in (905, 906)], key=lambda r: r[0])
    assert [r["vec_id"] for r in found] == [i for i, _ in used]
    steps = np.floor(np.array([v for _, v in used], float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, units = np.linalg.eigh(centred.T @ centred / n)
    values, units = values[::-1], units[:, ::-1]
    expected = (steps - sums / n) @ units[:, :5] / np.sqrt(values[:5])
    actual = np.array([[c["whitened"] for c in r["components"]] for r in found])
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-9)
    assert np.allclose([c["explained"] for c in found[0]["components"]], values[:5] / values.sum())
    assert [r["deviation"] for r in found] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert {r["n"] for r in found} == {n} and found[0]["identity_error"] < 1e-9


def test_whitening_of_few_dimensions_and_large_values(spark):
    flat = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [4.0, 8.0]), (4, [1.0]), (5, [1.0]), (6, [2.0 ** 45, 0.0, 1.0]),
            (7, [0.0, 1.0, 0.0])]
    found = {r["vec_id"]: r for r in whitened(whitening.whiten(table(spark, flat)))}
    assert [len(found[i]["components"]) for i in (1, 2, 3)] == [1, 1, 1]
    assert found[1]["components"][0]["explained"] == pytest.approx(1)
    assert found[4]["components"] == [] and found[4]["n"] == 1 and found[4]["deviation"] == 0
    assert found[6]["deviation"] is None and len(found[6]["components"]) == 1
    assert whitened(whitening.whiten(table(spark, []))) == []


def test_jacobi_splits_matrices_of_uneven_scale():
    rng = np.random.default_rng(2)
    basis = rng.normal(size=(9, 9)) * 10.0 ** np.arange(-4, 5)[:, None]
    matrix = basis @ basis.T
    units, values = whitening.principal_components(matrix, 9)
    assert np.allclose(units.T @ units, np.eye(len(values)), atol=1e-12)
    assert np.allclose(units * values @ units.T, matrix, rtol=1e-9, atol=1e-12 * matrix.max())


def brute_force(rows, queries, neighbours_):
    found = {}
    for q, vector in queries:
        scores = sorted((-float(np.dot(np.array(vector, float), np.array(v, float))), i) for i, v in rows if i != q)
        found[q] = [(i, -s) for s, i in scores[:neighbours_]]
    return found


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(3)
    rows = untidy_rows(rng, count=100, size=5) + [(i, [3.0, 3.0, 3.0, 3.0, 3.0]) for i in range(200, 260)]
    asked = table(spark, rows)
    found = neighbours.nearest(asked, asked.vec_id % 20 == 0, neighbours=6)
    lists = {}
    for r in found.orderBy("query_id", "rank").collect():
        lists.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(lists[r["query_id"]])
    usable = sorted({(i, tuple(v)) for i, v in rows if i < 900 or i in (906, 907)})
    expected = brute_force(usable, [(i, v) for i, v in usable if i % 20 == 0], 6)
    assert {q: [i for i, _ in hits] for q, hits in lists.items()} == {q: [i for i, _ in h] for q, h in expected.items()}
    assert all(s == pytest.approx(t) for q in lists for (_, s), (_, t) in zip(lists[q], expected[q]))
    empty = table(spark, [])
    assert neighbours.nearest(empty, empty.vec_id % 20 == 0).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_index_finds_nine_in_ten_neighbours(spark, monkeypatch, spread):
    """In several blocks, for vectors of one length and of many."""
    monkeypatch.setattr(neighbours, "BLOCK", 2000)
    monkeypatch.setattr(neighbours, "LEAST_AGAIN", 1)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5000, 32))
    vectors *= np.exp(rng.normal(size=(5000, 1)) * spread) / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    asked = table(spark, rows)
    found = neighbours.nearest(asked, asked.vec_id % 100 == 0).groupBy("query_id").agg({"vec_id": "collect_list"}).collect()
    expected = brute_force(rows, rows[::100], 20)
    hits = [len({i for i, _ in expected[q]} & set(ids)) / 20 for q, ids in found]
    assert len(hits) == 50 and np.mean(hits) >= 0.9


def test_index_over_all_embeddings(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, folder, "embeddings").collect()]
    found = neighbours.nearest_vectors(spark, folder).groupBy("query_id").agg({"vec_id": "collect_list"}).collect()
    matrix, ids = np.array([v for _, v in rows], float), np.array([i for i, _ in rows])
    share = []
    for query, near in found:
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -np.inf
        share.append(len(set(ids[np.argsort(-scores)[:20]].tolist()) & set(near)) / 20)
    assert len(share) == (ids % 20 == 0).sum() and np.mean(share) >= 0.9
