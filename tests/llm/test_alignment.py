"""Aligned tokens against a byte-by-byte alignment of every document."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridepulse.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_bytes(texts, paths):
    """Expected rows: every byte names its token on both sides."""
    one, two = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    letters = alignment.byte_letters()
    aligned = []
    for text in texts:
        raw = f" {text}".encode()
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(two.id_to_piece, b), strict=True)]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            aligned.append(([], [], [], []))
            continue
        owner_a, owner_b = ([k for k, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes))
        groups = [([a[owner_a[0]]], [b[owner_b[0]]])]
        for i in range(1, len(raw)):
            new_a, new_b = owner_a[i] != owner_a[i - 1], owner_b[i] != owner_b[i - 1]
            if new_a and new_b:
                groups.append(([], []))
            if new_a:
                groups[-1][0].append(a[owner_a[i]])
            if new_b:
                groups[-1][1].append(b[owner_b[i]])
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b, strict=True)))]
        aligned.append((a, b, groups, links))
    n = Counter(link for *_, links in aligned for link in links)
    most = {}
    for (_, b), k in n.items():
        most[b] = max(most.get(b, 0), k)
    rows = []
    for i, (a, b, groups, links) in enumerate(aligned):
        said = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((i, len(a), len(b), len(groups), len(links), sum(n[x] == most[x[1]] for x in links), sum(n[x] for x in links),
                     hashlib.sha256(said.encode()).hexdigest() if said else ""))
    return rows


def test_equals_alignment_by_bytes(make_docs, paths):
    rng = random.Random(11)
    bits = ["the", "tokenisation", "cat's", "naïve", "é", " ", " ", " ", "  ", "\n", "\t", "12.5%", "ΣΑΣ", "<|endoftext|>", "<s>", "漢字", "\U0001F600", "x" * 70, "\x00", "\x85"]
    texts = [None, "", " ", "  \n", "a", "a ▁ mark that only one side keeps", *("".join(rng.choice(bits) for _ in range(rng.choice([2, 20, 200]))) for _ in range(80))]
    texts += ["the same text", "the same text", " ".join(rng.choice(bits) for _ in range(20_000))]
    expected = by_bytes(texts, paths)
    docs = make_docs(dict(enumerate(texts)))
    for pairs_at_once in (alignment.SLICE_PAIRS, 100):
        assert sorted(map(tuple, alignment.align_documents(docs, *paths, pairs_at_once).collect())) == expected


def test_repeated_rows_and_empty_table(make_docs, paths):
    rows = [tuple(r) for r in alignment.align_documents(make_docs([(1, "one two"), (1, "one two"), (None, "one")]), *paths).collect()]
    assert len(rows) == 3 and rows.count(next(r for r in rows if r[0] == 1)) == 2
    assert alignment.align_documents(make_docs([]), *paths).collect() == []


def test_extra_columns_do_not_clash(make_docs, paths):
    docs = make_docs([(1, "one two")])
    more = docs.selectExpr("*", "7 as block", "'x' as pair", "3 as n", "0 as windows")
    assert alignment.align_documents(more, *paths).collect() == alignment.align_documents(docs, *paths).collect()
