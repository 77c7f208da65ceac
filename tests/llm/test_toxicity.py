"""Toxic documents are told from clean ones on ids that were held out; the texts and insults are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm import toxicity
from ridepulse.llm.text import blocks

INSULTS = ["blorghead", "snivelwort", "grumblefink"]
SYLLABLES = ["ta", "ne", "ri", "so", "mu", "ken", "lar", "vi", "do", "pes"]


def sentence(rng, *insults):
    words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(12)]
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def machine(spark, make_docs):
    rng = random.Random(4)
    texts = {i: " ".join(sentence(rng, *([rng.choice(INSULTS)] if i % 4 == 0 and k % 3 == 0 else [])) for k in range(9)) for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts] + [(9999, 1), (3, None)], "doc_id long, toxic int")
    return toxicity.learn(make_docs(texts), labels)


def scores(make_docs, machine, texts):
    return {r.doc_id: r.score for r in toxicity.score_documents(make_docs(dict(enumerate(texts))), machine).collect()}


def test_reads_insults_in_disguise(make_docs, machine):
    rng = random.Random(5)
    disguises = [lambda w: w, str.upper, ".".join, " ".join, lambda w: w[:4] + "*" + w[4:], lambda w: w[:5] + "x" + w[5:], lambda w: w + "s"]
    toxic = [" ".join(sentence(rng, how(w)) for w in INSULTS) for how in disguises]
    clean = [" ".join(sentence(rng) for _ in range(n)) for n in (1, 3, 30, 3000)]
    found = scores(make_docs, machine, toxic + clean)
    assert [found[i] >= toxicity.THRESHOLD for i in range(len(found))] == [True] * len(toxic) + [False] * len(clean)


def test_odd_texts(make_docs, machine):
    texts = [None, "", " \n ", "12 34 !?", "漢字 \U0001F600", "a b", "x" * 200_000]
    found = scores(make_docs, machine, texts)
    assert all(0 <= s < toxicity.THRESHOLD for s in found.values()) and found[0] == found[1] == found[2]
    assert toxicity.score_documents(make_docs([]), machine).collect() == []
    same = toxicity.score_documents(make_docs([(1, "Ta ne."), (1, "Ta ne."), (None, "Ta ne.")]), machine).collect()
    assert len(same) == 3 and len({r.score for r in same}) == 1


def test_one_class_gives_its_share(spark, make_docs):
    docs = make_docs({1: "one text", 2: "another"})
    for labels, expected in (([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)):
        machine = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(abs(s - expected) < 1e-6 for s in scores(make_docs, machine, ["one text", None]).values())


def test_word_scores_equal_the_kernel():
    """The weights of subsequences give the same as a sum over all places of three letters, word by word."""
    rng = np.random.default_rng(2)
    weights = rng.normal(size=toxicity.SYMBOLS ** 3)
    text = "Some words, é ü, a b c and Wörd-breaks " * 3
    block = next(blocks(iter([pa.RecordBatch.from_pydict({"text": [text, None, "x"]})])))
    symbols, starts, owner, _ = toxicity.spell(block)
    got = toxicity.word_scores(symbols, starts, weights)
    for w, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
        word, total, squares = [*symbols[a:b].tolist(), 0], 0.0, 0.0
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, min(len(word), i + 5)):
                    weight = 0.6 ** (k - i - 2)
                    total += weight * weights[(word[i] * 64 + word[j]) * 64 + word[k]]
                    squares += weight * weight
        assert got[w] == pytest.approx(total / max(squares, 1e-9) ** 0.5)
    assert set(owner.tolist()) == {0, 2}


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = toxicity.toxic_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    n = {(r.toxic, r.predicted): r["count"] for r in rows.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n[1, 0]) and n[1, 1] >= 0.95 * (n[1, 1] + n[0, 1])
