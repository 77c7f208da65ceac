"""Target weights against a step-by-step sharing, and balance of the sampled copies."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ridepulse.llm import mixing


def direct_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 2.0 * sizes[s] for s in over}


def test_mix_meets_targets_and_repeats(make_docs, spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 40)
    rng = random.Random(4)
    sources = ["b", "a", None, "é", "Z", "tiny"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 30, 300])), rng.choices(sources, [40, 20, 10, 20, 9, 1])[0]) for i in range(900)]
    rows += [(900, None, "a"), (None, "w w", "b"), (5, rows[5][1], rows[5][2])]
    docs = make_docs(rows)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    source_of = {r[0]: r[2] for r in rows}
    for r in got:
        s = source_of[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r.copies * r["size"]
        target[s] = r.target
        longest[s] = max(longest[s], r["size"])
        assert 0 <= r.copies <= 2
    expected = direct_targets(sizes)
    for s, value in expected.items():
        assert target[s] == pytest.approx(value)
        assert abs(taken[s] - value) <= longest[s]
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}
    applied = mixing.apply_mix(docs)
    assert applied.columns == docs.columns and applied.count() == sum(r.copies for r in got)


def test_empty_and_wordless_tables(make_docs):
    assert mixing.mix(make_docs({0: "x"}).limit(0)).count() == 0
    assert [(r.target, r["size"]) for r in mixing.mix(make_docs({0: None, 1: ""})).collect()] == [(0.0, 0), (0.0, 0)]
