"""SimHash groups against a direct comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from ridepulse.llm import simhash


def direct_fingerprint(text: str | None, n: int = 4) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(marks: list[int], ids: list[int], max_bits: int = 4) -> list[int]:
    root = list(range(len(marks)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, d in enumerate(ids):
        least[find(i)] = min(d, least.get(find(i), d))
    return [least[find(i)] for i in range(len(marks))]


def test_groups_equal_direct_comparison(make_docs):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "one", "One", "two words", "çà  Été x \x0b É", "a b c d", "a b c d e"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([30, 400, 900]))]
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    docs = make_docs(list(zip(ids, texts, strict=True)))
    marks = [direct_fingerprint(t) for t in texts]
    expected = {i: (f"{m:016x}", c) for i, m, c in zip(ids, marks, direct_groups(marks, ids), strict=True)}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == expected
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == {c for _, c in expected.values()}


def test_dense_bucket_and_chains_connect_every_linked_pair(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    marks = {centre}
    for _ in range(600):
        mark = rng.choice(sorted(marks))
        for _ in range(rng.randrange(1, 6)):
            mark ^= 1 << rng.randrange(64)
        marks.add(mark)
    marks |= {rng.getrandbits(64) for _ in range(200)}
    marks = sorted(marks)
    signed = [int(np.uint64(m).astype(np.int64)) for m in marks]
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(signed)], "doc_id long, fingerprint long")
    groups = {r.fingerprint: r.component_id for r in simhash.fingerprint_groups(rows).collect()}
    assert [groups[m] for m in signed] == direct_groups(marks, list(range(len(marks))))


def test_null_and_repeated_ids_and_empty_table(make_docs):
    docs = make_docs([(None, "same text here now"), (7, "same text here now"), (7, "same text here now"), (None, "x y z")])
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert sorted(str(r.doc_id) for r in simhash.keep_one_per_group(docs).collect()) == ["7", "None"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_where_ids_and_column_names_repeat(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(7, text, "a", 1), (7, text, "b", 2), (7, text + " more", "c", 3), (9, text, "d", 4), (8, "another text", "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, row int")
    first = {tuple(r) for r in simhash.keep_one_per_group(docs, max_bits=20).collect()}
    again = {tuple(r) for r in simhash.keep_one_per_group(docs.repartition(5), max_bits=20).collect()}
    assert first == again and len(first) == 2 and first <= set(rows) and rows[4] in first
