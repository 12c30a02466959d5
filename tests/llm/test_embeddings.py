"""Embedding operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm import neighbours, vector_codes, whitening

FIELDS = "vec_id long, embedding array<float>, label int"


def made(count: int, length: int = 32) -> list[tuple]:
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(5, length))
    rows = [(i, (middles[i % 5] + 0.7 * draw.normal(size=length)).astype(np.float32).tolist(), i % 5 or None) for i in range(count)]
    same = rows[7][1]
    return [*rows, *((count + i, same, 1) for i in range(15)), (count + 20, None, 1), (count + 21, [1.0, None] * (length // 2), 2),
            (count + 22, [float("nan")] * length, None), (count + 23, [float("inf")] * length, 3), (count + 24, [1.0], 3),
            (count + 25, [0.0] * length, 3), (100, rows[100][1], 4)]


@pytest.fixture(scope="module")
def rows():
    return made(900)


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    root = tmp_path_factory.mktemp("embeddings")
    spark.createDataFrame(rows, FIELDS).repartition(5).write.parquet(str(root / "embeddings.parquet"))
    return str(root)


def whole(rows):
    return [r for r in rows if r[1] and len(r[1]) > 1 and all(x is not None and np.isfinite(x) for x in r[1])]


def test_whitening_equals_plain_covariance(spark, data_dir, rows):
    kept = whole(rows)
    x = np.floor(np.array([r[1] for r in kept], float) * 64).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    found = whitening.whitened_embeddings(spark, data_dir).collect()
    assert len(found) == 16 * len(kept)
    by_row = {}
    for row in found:
        by_row.setdefault((row.vec_id, row.component), []).append(row)
    signs = np.sign([by_row[kept[0][0], k + 1][0].whitened * expected[0, k] for k in range(16)])
    for i, (vec_id, _, _) in enumerate(kept):
        for k in range(16):
            row = by_row[vec_id, k + 1][0]
            assert row.n == n and row.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums))
            assert row.whitened == pytest.approx(signs[k] * expected[i, k], abs=1e-8)
            assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and row.identity_error < 1e-9


def test_covariance_is_exact_for_huge_entries():
    vectors = np.array([[1 << 60, -5], [-(1 << 60), 7], [3, 1 << 59]])
    n, sums = 3, [int(c) for c in vectors.astype(object).sum(axis=0)]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    squares = [int(x) for x in whitening.centred_squares(vectors, np.array(centre))]
    found = whitening.covariance(squares, [s - n * c for s, c in zip(sums, centre)], n)
    for a in range(2):
        for b in range(2):
            exact = sum((int(v[a]) - Fraction(sums[a], n)) * (int(v[b]) - Fraction(sums[b], n)) for v in vectors) / n
            assert found[a, b] == float(exact)


def test_flat_and_single_vectors_have_no_whitened_value(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    found = whitening.whiten(one).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(1, 0, None, None)] * 4
    flat = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    found = sorted(whitening.whiten(flat).collect())
    assert [r.component for r in found if r.whitened is None] == [2, 2] and found[0].identity_error < 1e-9


def test_codes_equal_an_exhaustive_search(spark, data_dir, rows):
    kept = sorted(whole(rows), key=lambda r: (r[0], r[1]))
    x = np.floor(np.array([r[1] for r in kept], float) * 256).astype(int).reshape(len(kept), 16, -1)
    books = x[:64].transpose(1, 0, 2)

    def assign():
        away = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2)

    for _ in range(2):
        near = assign()[0]
        books = np.array([[x[near[:, p] == e, p].sum(axis=0) // (near[:, p] == e).sum() if (near[:, p] == e).any() else books[p, e]
                           for e in range(64)] for p in range(16)])
    near, away = assign()
    errors = away.sum(axis=1)
    by_label = {}
    for row, error in zip(kept, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = sorted((r[0], "".join(f"{e:02x}" for e in n), int(error), int(by_label[r[2]]), digest)
                      for r, n, error in zip(kept, near, errors))
    found = vector_codes.embedding_codes(spark, data_dir).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert sorted(map(tuple, found.collect())) == expected


def test_rare_labels_get_their_totals_too(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "COMMON", 2)
    coded = spark.createDataFrame([(i, [None, 1, 1, 1, 2][i % 5], i) for i in range(50)], "vec_id long, label int, error long")
    found = {r.vec_id: r.label_error for r in vector_codes.with_label_errors(coded).collect()}
    totals = [sum(i for i in range(50) if [None, 1, 1, 1, 2][i % 5] == x) for x in (None, 1, 2)]
    assert found == {i: totals[[0, 1, 1, 1, 2][i % 5]] for i in range(50)}


def test_neighbours_are_ranked_and_found(spark, data_dir, rows):
    kept = [r for r in whole(rows) if any(r[1])]
    vectors, ids = np.array([r[1] for r in kept], float), np.array([r[0] for r in kept])
    found = {}
    for row in neighbours.embedding_neighbours(spark, data_dir).collect():
        found.setdefault(row.query_id, {}).setdefault(row["rank"], (row.vec_id, row.score))
    assert sorted(found) == [*range(0, 1000, 100)]
    hits = 0
    for query, ranked in found.items():
        away = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        expected = sorted((d, i) for d, i in zip(away, ids) if i != query)[:10]
        assert sorted(ranked) == [*range(1, 11)]
        scores = [ranked[k] for k in sorted(ranked)]
        assert scores == sorted(scores, key=lambda x: (x[1], x[0]))
        assert all(score == pytest.approx(away[ids == i][0], rel=1e-12) for i, score in scores)
        hits += len({i for i, _ in scores} & {i for _, i in expected})
    assert hits >= 0.9 * 10 * len(found)


def test_copies_come_first_by_id(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    rows += [(i, rows[200][1]) for i in range(400, 300, -1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id = 200")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 0.0) for i in range(301, 311)]


def test_few_and_no_rows(spark, tmp_path):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 2.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    spark.createDataFrame([], FIELDS).write.parquet(str(tmp_path / "embeddings.parquet"))
    for job in (whitening.whitened_embeddings, vector_codes.embedding_codes, neighbours.embedding_neighbours):
        assert job(spark, str(tmp_path)).count() == 0
