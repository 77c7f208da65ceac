"""Top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np

from ridepulse.llm import topk


def test_best_matches_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 300)
    monkeypatch.setattr(topk, "LEAF", 16)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 12)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(1500, 8)))]
    rows += [(2000 + i, rows[7][1]) for i in range(400)]
    rows += [(5000, None), (5001, [1.0] * 7 + [math.nan]), (5002, [1.0] * 7 + [None]), (5003, [math.inf] * 8), (5004, [0.5, 0.25]), (5050, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int")
    vectors = topk.whole_numbers(table)
    codes = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in codes if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], v, strict=True)), i) for i, v in codes.items() if i != q and len(v) == len(codes[q]))
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    got = topk.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_ids_take_one_place_each(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 40)
    monkeypatch.setattr(topk, "LEAF", 4)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-99, 99, 4)]) for i in range(120)]
    rows += [(200, [900.0] * 4)] * 30 + [(i, [float(x) for x in rng.integers(-300, 300, 4)]) for i in (0, 50, 7, 7, 8, 8, 8)]
    rows += rows[50:51] * 3
    vectors = spark.createDataFrame(rows, "vec_id long, codes array<double>")
    expected = set()
    for q in (0, 50, 100):
        best: dict[int, int] = {}
        for i, v in rows:
            for own in (w for j, w in rows if j == q and i != q):
                best[i] = max(best.get(i, topk.LOWEST), int(np.dot(own, v)))
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected |= {(q, rank, i, s) for rank, (i, s) in enumerate(ranked, 1)}
    got = topk.top_k(vectors, vectors.where("vec_id in (0, 50, 100)")).collect()
    assert len(got) == 15 and {tuple(r) for r in got} == expected
