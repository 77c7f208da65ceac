"""The whole pipeline on a small corpus: junk and near copies go, and all that stays is packed without gaps.  Texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
import pytest
from test_quality import prose


def test_from_documents_to_sequences(spark, make_docs, tmp_path):
    rng = random.Random(12)
    clean = {i: prose(rng, 120) for i in range(40)}
    copies = {100 + i: clean[i] for i in range(10)}
    junk = {200 + i: " ".join(w + "$$$" for w in prose(rng, 60).split()) for i in range(4)} | {300: "too short", 301: None, 302: ""}
    docs = make_docs(clean | copies | junk)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The second of the three sources has the smallest weight, so mixing leaves out some of its documents.
    packed = {r.doc_id for r in rows}
    assert packed <= set(clean) and {i for i in clean if i % 3 != 1} <= packed and len(packed) >= 35
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(placed), sorted(placed)[1:], strict=False)) and min(placed)[0] == 0


def test_goes_on_after_the_last_finished_stage(spark, make_docs, tmp_path, monkeypatch):
    rng = random.Random(13)
    make_docs({i: prose(rng, 60) for i in range(20)}).write.parquet(f"{tmp_path}/documents.parquet")
    calls, stages = [], corpus_pipeline.STAGES

    def watched(number, stage, fails):
        def run(spark, docs, data_dir):
            calls.append(number)
            if fails:
                raise OSError("stopped on purpose")
            return stage(spark, docs, data_dir)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(i, stage, i == 3)) for i, (name, stage) in enumerate(stages)])
    with pytest.raises(OSError, match="on purpose"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(i, stage, False)) for i, (name, stage) in enumerate(stages)])
    again = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    assert calls == [0, 1, 2, 3, 3, 4] and again.count() > 0


def test_empty_table(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
