"""Whitening against eigenvectors of the covariance, vector codes against plain whole-number loops."""

from __future__ import annotations

from hashlib import sha256
from math import floor

import numpy as np
import pytest

from cinemetric.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, whitened int"


def _rows(n: int, length: int = 16) -> list[tuple]:
    """Made-up vectors: copies, a null label, and rows that must be left out."""
    rng = np.random.default_rng(2)
    mix = rng.normal(size=(length, length)) * np.linspace(3, 0.2, length)
    vectors = (rng.normal(size=(n, length)) @ mix).astype(np.float32).tolist()
    rows = [(7 * i + 3, v, None if i % 5 == 0 else i % 3, "x", i) for i, v in enumerate(vectors)]
    rows += [(10_000 + i, vectors[0], 1, "x", None) for i in range(n // 3)]
    none, nan = [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]]
    return rows + [(1, None, 1, "", 1), (2, none, 1, "", 1), (4, nan, 1, "", 1),
                   (5, [float("inf"), *vectors[0][1:]], 1, "", 1), (6, vectors[0][:3], 1, "", 1), (8, [], 1, "", 1)]


def _table(spark, tmp_dir, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_dir}/embeddings.parquet")
    return tmp_dir


def test_whitened_components(spark, tmp_dir):
    rows = _rows(300)
    kept = {r[0]: np.floor(np.array(r[1], float) * 64) + 1_000_000 for r in rows[:-6]}
    x = np.stack(list(kept.values()))
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    got = whitening.whitened_embeddings(spark, _table(spark, tmp_dir, rows)).collect()
    assert len(got) == n * 16
    signs = {}
    for r in got:
        value, direction = values[-r.component], directions[:, -r.component]
        white = (kept[r.vec_id] - sums / n) @ direction / np.sqrt(value)
        sign = signs.setdefault(r.component, np.sign(white * r.whitened) if abs(white) > 0.1 else None) or np.sign(
            white * r.whitened)
        assert abs(r.whitened - sign * white) < 1e-7
        assert r.n == n and abs(r.explained / (value / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(kept[r.vec_id], sums))


@pytest.mark.parametrize("vectors", [
    np.eye(12), np.vstack([np.eye(6), -np.eye(6)]), np.zeros((5, 4)), np.ones((3, 1)),
    np.repeat(np.random.default_rng(1).normal(size=(3, 9)), 40, 0),
    np.random.default_rng(2).normal(size=(50, 30)) * np.logspace(0, -9, 30),
    # Wilkinson's matrix has pairs of values that agree to many digits.
    np.linalg.cholesky(np.diag(np.abs(np.arange(21) - 10.0) + 2) + np.eye(21, k=1) + np.eye(21, k=-1)).T])
def test_small_matrices(vectors):
    n = vectors.shape[1]
    r = np.zeros((n, n))
    factor = np.linalg.qr(vectors, mode="r")
    r[:len(factor)] = factor
    diagonal, upper, turned = whitening.bidiagonal(r)
    values = whitening.squared_singular_values(diagonal, upper)
    right = turned @ whitening.singular_vectors(diagonal, upper, values)
    exact = np.linalg.svd(vectors, compute_uv=False) ** 2
    assert np.allclose(values[:len(exact)], exact, rtol=1e-12, atol=1e-14 * exact.max())
    assert np.allclose(right.T @ right, np.eye(n), atol=1e-12)
    assert np.allclose(vectors.T @ (vectors @ right), right * values, atol=1e-12 * (exact.max() or 1))


def test_unvarying_vectors_have_no_components(spark, tmp_dir):
    same = [(i, [1.0, 2.0], 0, "", 0) for i in range(4)]
    got = whitening.whitened_embeddings(spark, _table(spark, tmp_dir, same)).collect()
    assert len(got) == 8 and all(r.whitened is None and r.deviation == 0 for r in got)


@pytest.mark.parametrize("query", [whitening.whitened_embeddings, vector_codes.embedding_codes])
def test_no_vectors(spark, tmp_dir, query):
    assert query(spark, _table(spark, tmp_dir, [(1, None, 1, "", 1)])).count() == 0


def _codes(kept: dict[int, list[int]], parts: int = 8, entries: int = 16, rounds: int = 6):
    """Codes, errors and codebooks by plain loops."""
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def near(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))
    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for v in cut.values():
            for p in range(parts):
                groups[p][near(p, v[p])[1]].append(v[p])
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else entry for g, entry in zip(groups[p], books[p])]
                 for p in range(parts)]
    found = {i: [near(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    digest = sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, digest


@pytest.mark.parametrize("n", [5, 150])
def test_codes_match_plain_loops(spark, tmp_dir, n):
    rows = _rows(n)
    expected, digest = _codes({r[0]: [floor(4096 * c) for c in r[1]] for r in rows[:-6]})
    got = vector_codes.embedding_codes(spark, _table(spark, tmp_dir, rows)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(expected)
    labels = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.codebooks_sha256 == digest
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])


def test_products_are_exact_for_large_numbers():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-2 ** 29, 2 ** 29, (50, 7)), rng.integers(-2 ** 29, 2 ** 29, (20, 7))
    exact = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert vector_codes.exact_products(a, b).tolist() == exact


def test_vectors_too_large_for_exact_distances_are_refused():
    with pytest.raises(ValueError, match="exactly"):
        vector_codes.whole_numbers(np.array([[1e30, 0.0]]), 4096)
