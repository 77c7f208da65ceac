"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from ridepulse.llm import variants


def counted(rows):
    """Words of ``(doc_id, text)`` rows by the plain rule."""
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += 1
    return {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def grouped(n):
    """Expected rows for words with their counts."""
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near[word]), n[form[word]] if form[word] else None))
    return rows


def test_words_are_counted_by_the_rule(make_docs):
    rng = random.Random(3)
    bits = ["letter", "LETTERS", "Élan", "ÉLANÉLAN", "naïveté", "été-à-l'école", "don't", "×÷×÷×÷", "漢字letter漢", "x" * 40, "semícolons", "Ābcdefg"]
    rows = [(i, " ".join(rng.choice(bits) for _ in range(rng.choice([0, 3, 300])))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "letter"), (503, "letter"), (504, "letterletter " * 30_000), *((i, "variants " * 5) for i in range(600, 1200))]
    got = {r.word: r.n for r in variants.count_words(make_docs(rows)).collect()}
    assert got == counted(rows) and any(w != "variants" and one_edit(w, "variants") for w in got)


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "abcdefghijklmnopqrstuvwxyzéÿ"])
def test_equals_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(6, 12))) for _ in range(150)}
    for word in list(words):
        for _ in range(6):
            i, c = rng.randrange(len(word) + 1), rng.choice(letters)
            word = rng.choice([word[:i] + c + word[i:], word[:i] + word[i + 1:], word[:i] + c + word[i + 1:]])
            if len(word) >= 6:
                words.add(word)
    n = {w: int(5 * 6 ** rng.uniform(0, 5)) for w in sorted(words)}
    got = variants.group_variants(spark.createDataFrame(list(n.items()), "word string, n long"))
    expected = grouped(n)
    assert {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(n) and any(r[1] != r[2] and r[1] for r in expected)


def test_documents_without_words(make_docs):
    for rows in ([], [(1, None), (2, "short 12")]):
        assert variants.group_variants(variants.count_words(make_docs(rows))).collect() == []
