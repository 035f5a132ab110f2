"""Vector codes and whitening against brute force, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerline.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n, seed, dims=16):
    """Clustered vectors with ties, repeats and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims)) / 4
    x = (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, dims)) / 20).astype(np.float32)
    x[n // 2 : n // 2 + n // 8] = x[0]
    x[-5:] = np.round(x[-5:], 1)
    rows = [(int(i), v.tolist(), None if i % 7 == 0 else int(i % 3)) for i, v in zip(rng.permutation(n), x)]
    odd = [None, [], [None] * dims, [math.nan] + [0.0] * (dims - 1), [math.inf] * dims]
    return rows, [(n + i, v, 1) for i, v in enumerate(odd)]


def plain_codes(rows, parts, entries, rounds):
    """Measures every part against every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(np.int64)
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        distance = ((x[:, :, None, :] - books[None]) ** 2).sum(3)
        code = distance.argmin(2)
        if last == rounds:
            return {r[0]: ("".join(f"{c:02x}" for c in cs), int(e)) for r, cs, e in zip(rows, code, distance.min(2).sum(1))}, books
        for p in range(parts):
            for e in range(len(books[p])):
                mine = x[code[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("n, seed", [(700, 1), (300, 2), (9, 3), (1, 4)])
def test_codes_equal_those_of_measuring_everything(spark, tmp_path, n, seed):
    rows, odd = vectors(n, seed)
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("code", F.lit("own")).withColumn("of", F.lit(1))
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    expected, books = plain_codes(rows, 8, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == n
    by_label = {}
    for key, _, label in rows:
        by_label[label] = by_label.get(label, 0) + expected[key][1]
    labels = {r[0]: r[2] for r in rows}
    assert all(r.label_error == by_label[labels[r.vec_id]] for r in got)
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}


@pytest.mark.parametrize("leaf_rows", [1, 3, 8])
def test_equally_near_entries_go_to_the_first(leaf_rows):
    rng = np.random.default_rng(leaf_rows)
    points, book = rng.integers(-2, 3, (200, 2)), rng.integers(-2, 3, (7, 2))
    code, distance = vector_codes.nearest(vector_codes.build_tree(points, leaf_rows), vector_codes.build_tree(book, 1), book)
    every = ((points[:, None] - book[None]) ** 2).sum(2)
    assert (code == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_far_nodes_are_assigned_by_their_stored_sums():
    points = np.concatenate([np.arange(64).reshape(-1, 1), 10_000 + np.arange(64).reshape(-1, 1)])
    book = np.array([[0], [10_000]])
    data = vector_codes.build_tree(points, 8)
    found = vector_codes.assign(data, vector_codes.build_tree(book, 1))
    assert len(found.points) == 0 and len(found.nodes) == 2
    assert vector_codes.sums_by_entry(data, found, 2).tolist() == [[64, 2016], [64, 642016]]


@pytest.mark.parametrize("n, seed", [(600, 1), (2, 5)])
def test_whitened_vectors_equal_those_of_the_plain_covariance(spark, tmp_path, n, seed):
    rows, odd = vectors(n, seed)
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("x", F.lit("own"))
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    exact = {r[0]: sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for r, row in zip(rows, x)}
    assert len(got) == n * 16 and all(r.n == n and r.deviation == exact[r.vec_id] for r in got)
    place = {r[0]: i for i, r in enumerate(rows)}
    for k in range(16):
        e, axis = values[-1 - k], axes[:, -1 - k]
        mine = sorted((r for r in got if r.component == k + 1), key=lambda r: place[r.vec_id])
        assert mine[0].explained == pytest.approx(e / values.sum(), rel=1e-6, abs=1e-12)
        if e < 1e-9:
            assert all(r.whitened is None for r in mine)
            continue
        z = np.array([r.whitened for r in mine])
        assert min(abs(z - centred @ axis / e**0.5).max(), abs(z + centred @ axis / e**0.5).max()) < 1e-6
    assert {r.identity_error < 1e-9 for r in got} == {True}


def test_sums_stay_exact_where_squares_exceed_64_bits(spark):
    x = [[2**40 + 3, -(2**41)], [5, 7], [-(2**42), 1]]
    rows = spark.createDataFrame([(v,) for v in x], "x array<long>")
    known = whitening.moments(rows)
    got = whitening.squared_sums(rows, known)
    means = [s // 3 for s in known.sums]
    y = [[a - m for a, m in zip(v, means)] for v in x]
    assert got == {(0, 0): sum(a * a for a, _ in y), (1, 1): sum(b * b for _, b in y), (0, 1): sum((a + b) ** 2 for a, b in y)}
    white = whitening.whiten(rows, whitening.fit(rows)).collect()
    assert [int(r.deviation) for r in white] == [sum((3 * a - s) ** 2 for a, s in zip(v, known.sums)) for v in x]


def test_tables_without_usable_vectors_give_no_rows(spark, tmp_path):
    spark.createDataFrame(vectors(16, 1)[1], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).count() == 0
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
