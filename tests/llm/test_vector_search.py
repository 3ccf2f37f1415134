"""Nearest neighbours against a full comparison, with odd vectors."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import vector_search


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 400)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    vectors = (centres[rng.integers(0, 12, 1500)] + 0.6 * rng.standard_normal((1500, 24))).astype(np.float32)
    vectors[100:140] = vectors[100]  # forty copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, "x"), (2050, [0.0] * 24, "x"), (2100, [float("nan")] * 24, "x"), (2150, [None] * 24, "x"), (2200, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string")
    got = {}
    for r in vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    assert set(got) == set(range(0, 1500, 50))
    for q, found in got.items():
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -np.round(scores, 12)))[:5]
        assert sorted(found) == [1, 2, 3, 4, 5]
        for vec_id, score in found.values():
            assert abs(score - scores[vec_id]) < 1e-9
        hits += len({v for v, _ in found.values()} & set(best.tolist()))
    assert hits >= 0.9 * 5 * len(got)
    assert [v for v, _ in (got[100][r] for r in range(1, 6))] == [101, 102, 103, 104, 105]


def test_fewer_vectors_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r["query_id"], r["vec_id"]) for r in vector_search.nearest(table, table).collect()] == [(0, 1), (1, 0)]
    assert vector_search.nearest(table.where("vec_id > 9"), table).collect() == []
