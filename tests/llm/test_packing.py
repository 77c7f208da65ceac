"""Packed pieces give back every document's ids, fill sequences without gaps and stay near the least number of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from ridepulse.llm import packing


def test_pieces_round_trip(make_docs):
    rng = random.Random(6)
    bits = ["The", "cat's", "naïve", "é", "  ", "\n", "\t", " x", "\x85", "12.5%", "ΣΑΣ", "<|endoftext|>", "漢字", "\U0001F600", "don't", "́a", "A" * 300]
    texts = [None, "", " ", "́ ́", *(" ".join(rng.choice(bits) for _ in range(rng.choice([3, 40, 400]))) for _ in range(60))]
    texts += ["".join(rng.choice(bits) for _ in range(3000)), "same text", "same text"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    got = packing.pack_documents(make_docs(dict(enumerate(texts))), path, 256).collect()
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got}
    assert len(pieces) == len(got)
    expected = {}
    for d, full in enumerate(ids):
        for k, at in enumerate(range(0, len(full), 256)):
            part = np.array(full[at:at + 256], dtype="<u4")
            expected[d, k] = (at, len(part), zlib.crc32(part.tobytes()))
    assert pieces == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * -(-sum(map(len, ids)) // 256) + 1


def test_plan_uses_every_piece_once_and_wastes_little():
    rng = random.Random(7)
    counts = Counter(min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(50_000))
    patterns = packing.plan(counts)
    used = Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 4096 and times > 0
        for x in pattern:
            used[x] += times
    assert used == counts
    assert sum(t for _, t in patterns) <= 1.001 * sum(k * v for k, v in counts.items()) / 4096 + 1
    assert packing.plan({}) == []


def test_empty_table(make_docs):
    assert packing.pack_documents(make_docs({0: "x"}).limit(0)).count() == 0
