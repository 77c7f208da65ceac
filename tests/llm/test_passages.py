"""Removed passages against a direct comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from ridepulse.llm import passages


def direct(rows: list[tuple[int, str | None]]) -> dict:
    first, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i:i + 20]), (doc, i)) != (doc, i):
                gone.update(range(i, i + 20))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_removed_words_equal_direct_comparison(make_docs, spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["a", "the", "of", "Été", "漢字", "x.", *(f"w{i}" for i in range(200))]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [some(n) for n in (19, 20, 21, 25, 60, 200)]
    rows = [(1000, None), (1001, ""), (1002, " ".join(some(19))), (1003, "a " * 50), (1004, "a b " * 40), (1005, "  ".join(some(20)))]
    for i in range(150):
        words = some(rng.randrange(0, 60))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            words += passage + some(rng.randrange(0, 30))
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(500 + i, rows[20 + i][1]) for i in range(5)]
    rng.shuffle(rows)
    make_docs(rows).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.deduplicated_documents(spark, str(tmp_path)).collect()}
    assert got == direct(rows)
    # The same with every recurring phrase taken as crowded, and with shards of a few stretches.
    monkeypatch.setattr(passages, "SHARD_ROWS", 10)
    split = passages.without_repeats(make_docs(rows).repartition(5), crowded_least=0).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in split} == got


def test_null_and_repeated_ids_and_empty_table(make_docs):
    long = " ".join(f"w{i}" for i in range(30))
    got = sorted((str(r.doc_id), r.n_removed) for r in passages.without_repeats(
        make_docs([(None, long), (3, long), (3, long), (3, long + " more"), (4, "short")])).collect())
    assert got == [("3", 30), ("3", 30), ("3", 30), ("4", 0), ("None", 0)]
    assert passages.without_repeats(make_docs({0: "x"}).limit(0)).count() == 0
