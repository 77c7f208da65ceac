"""Toxicity by a string-kernel support vector machine that still reads insults with gaps or inserted characters.

Two words are compared by the subsequences of three letters they share, where a
gapped one counts less the wider it stands (a subsequence kernel).  Characters
other than letters are ignored within a word, and letters that stand alone are
joined, so ``i.d-i*o t`` is close to ``idiot``.

The machine learns from sentences that carry their document's label.  A toxic
document is mostly made of harmless sentences, so it is represented by its few
most suspicious ones, and each of these by its worst word; the machine chooses
them anew in each turn.  Landmark words and the Nyström method turn the kernel
into plain vectors for training.  As the kernel is linear in the subsequences,
the trained machine folds into one weight for each of them, so scoring a text
takes a few lookups per letter, whatever the number of landmarks.

Learning runs on a sample of bounded size; scoring reads every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.text import IS_SPACE, Block, blocks, byte_set
from ridepulse.session import ensure_checkpoint_dir, ship_package

#: At most so many labelled documents of each class are learnt from, and of each at most so many sentences, spread over it.
TOXIC_DOCUMENTS = 2000
CLEAN_DOCUMENTS = 4000
SENTENCES = 200
LANDMARKS = 256
TURNS = 4
#: Suspicious sentences that stand for a toxic document, and words whose scores make up a document's.
WORST = 3
#: Harmless words in each turn: so many drawn at random, and as many that look the most toxic.
HARMLESS = 10_000
#: Words that are scored at a time while learning.
CHUNK = 20_000
THRESHOLD = 0.3

#: Steps to the second and third letter of a subsequence, and its weight: one skipped letter costs two fifths.
STEPS = [(j, k, 0.6 ** (k - 2)) for k in (2, 3, 4) for j in range(1, k)]
#: Letters are numbered from 1: a to z in either case, then the last bytes of other characters (upper and lower case alike).
#: 0 stands between words, and what is ignored has the highest number.
IGNORED = 255
SYMBOL = np.full(256, IGNORED, dtype=np.uint8)
SYMBOL[IS_SPACE] = 0
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:192] = 27 + np.arange(64) % 32
SYMBOLS = 64
ENDS_SENTENCE = byte_set(b".!?\n")
#: The score of words that a document doesn't have.
NO_WORD = -2.0


def spell(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all words, each word after a 0; where words start (one more entry), their document and their sentence."""
    n = len(block.bounds) - 1
    data = np.insert(block.data, block.bounds[:-1], 32)
    symbols, begin = SYMBOL[data], block.bounds[:-1] + np.arange(n)
    kept = np.flatnonzero(symbols != IGNORED)
    gap = symbols[kept] == 0
    kept = kept[~(gap & np.append(gap[1:], True))]
    starts = np.append(np.flatnonzero(symbols[kept] == 0), len(kept))
    owner = np.searchsorted(begin, kept[starts[:-1]], side="right") - 1
    # Letters that stand alone, one after another, are one word.
    alone = np.diff(starts) == 2
    joined = np.flatnonzero(alone[1:] & alone[:-1] & (owner[1:] == owner[:-1])) + 1
    kept = np.delete(kept, starts[joined])
    starts = np.append(np.flatnonzero(symbols[kept] == 0), len(kept))
    return symbols[kept], starts, np.delete(owner, joined), np.cumsum(ENDS_SENTENCE[data])[kept[starts[:-1]]]


def subsequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Where each subsequence begins, its number, and its weight; the marks around a word count as letters."""
    ended = np.append(symbols, 0)
    gaps = np.cumsum(ended == 0)
    wide = ended.astype(np.int32)
    for second, third, weight in STEPS:
        last = len(ended) - third
        at = np.flatnonzero(gaps[third - 1:last + third - 1] == gaps[:last])
        yield at, (wide[at] * SYMBOLS + wide[at + second]) * SYMBOLS + wide[at + third], weight


def word_scores(symbols: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of ``weights`` over each word's subsequences, for a word of length one in the kernel's space."""
    if len(starts) == 1:
        return np.zeros(0)
    sums, squares = np.zeros(len(symbols)), np.zeros(len(symbols))
    for at, number, weight in subsequences(symbols):
        sums[at] += weight * weights[number]
        squares[at] += weight * weight
    return np.add.reduceat(sums, starts[:-1]) / np.sqrt(np.maximum(np.add.reduceat(squares, starts[:-1]), 1e-9))


@dataclass
class Machine:
    """A trained machine: a weight for each subsequence, and how a document's worst words and length make a probability."""

    weights: np.ndarray
    bias: float
    document: np.ndarray

    def measure(self, block: Block) -> np.ndarray:
        """For each document, the scores of its worst words, a measure of its length, and 1."""
        symbols, starts, owner, _ = spell(block)
        scores, n = word_scores(symbols, starts, self.weights) + self.bias, len(block.bounds) - 1
        order = np.lexsort((-scores, owner))
        first = np.searchsorted(owner[order], np.arange(n + 1))
        places = first[:-1, None] + np.arange(WORST)
        worst = np.where(places < first[1:, None], np.append(scores[order], NO_WORD)[np.minimum(places, len(order))], NO_WORD)
        return np.column_stack((worst, np.log1p(np.diff(first)) / 5, np.ones(n)))

    def probability(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measured @ self.document, -500, 500)))


class Vocabulary:
    """Distinct words.  Their subsequences are many times larger and are found anew for the words at hand."""

    def __init__(self, words: list[bytes]) -> None:
        self.symbols = np.frombuffer(b"".join(b"\0" + w for w in words), dtype=np.uint8)
        self.starts, self.size = np.append(np.flatnonzero(self.symbols == 0), len(self.symbols)), len(words)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The score of every word under these weights."""
        parts = []
        for first in range(0, self.size, CHUNK):
            starts = self.starts[first:first + CHUNK + 1]
            parts.append(word_scores(self.symbols[starts[0]:starts[-1]], starts - starts[0], weights))
        return np.concatenate(parts)

    def entries(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subsequences of ``words`` as row, number and weight, ordered by row; each row has length one."""
        sizes = self.starts[words + 1] - self.starts[words]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        symbols = self.symbols[np.arange(starts[-1]) + np.repeat(self.starts[words] - starts[:-1], sizes)]
        parts = [(np.searchsorted(starts, at, side="right") - 1, number, np.full(len(at), weight)) for at, number, weight in subsequences(symbols)]
        rows, numbers, weights = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(rows, kind="stable")
        rows, numbers, weights = rows[order], numbers[order], weights[order]
        return rows, numbers, weights / np.sqrt(np.bincount(rows, weights ** 2, len(words)))[rows]

    def similar(self, words: np.ndarray, table: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The kernel between each of ``words`` and each landmark of ``spread``."""
        out = []
        for at in range(0, len(words), 500):
            rows, numbers, weights = self.entries(words[at:at + 500])
            upto = np.cumsum(table[place[numbers]] * weights[:, None], axis=0)
            out.append(np.diff(upto[np.searchsorted(rows, np.arange(rows[-1] + 1), side="right") - 1], axis=0, prepend=0).astype(np.float32))
        return np.concatenate(out)

    def spread(self, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The landmarks' weights by subsequence, and the row of each subsequence in that table (0 for all others)."""
        rows, numbers, weights = self.entries(landmarks)
        used = np.unique(numbers)
        place = np.zeros(SYMBOLS ** 3, dtype=np.int32)
        place[used] = np.arange(len(used)) + 1
        table = np.zeros((len(used) + 1, len(landmarks)), dtype=np.float32)
        np.add.at(table, (place[numbers], rows), weights)
        return table, place


def separate(vectors: np.ndarray, toxic: np.ndarray, times: np.ndarray, steps: int = 30) -> np.ndarray:
    """The weights (the last one is the bias) of a linear machine with squared hinge loss, by Newton's method."""
    vectors, side, weights = np.column_stack((vectors, np.ones(len(vectors)))), np.where(toxic, 1.0, -1.0), np.zeros(vectors.shape[1] + 1)
    for _ in range(steps):
        near = side * (vectors @ weights) < 1
        some = vectors[near] * times[near, None]
        new = np.linalg.solve(np.eye(len(weights)) + some.T @ vectors[near], some.T @ side[near])
        done = np.abs(new - weights).max() < 1e-5
        weights = new
        if done:
            break
    return weights


def train(clean: pa.Table, toxic: pa.Table, n_clean: int, n_toxic: int, turns: int = TURNS) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias, from ``word, n`` of clean documents and ``doc, sentence, word`` of toxic ones."""
    every = pa.chunked_array([*clean["word"].chunks, *toxic["word"].chunks], pa.binary()).combine_chunks().dictionary_encode()
    words, said = Vocabulary(every.dictionary.to_pylist()), every.indices.to_numpy()[len(clean):]
    harmless = np.bincount(every.indices.to_numpy()[:len(clean)], clean["n"].to_numpy(), words.size)
    doc, sentence = toxic["doc"].to_numpy(), toxic["sentence"].to_numpy()
    once = np.unique(np.unique(doc, return_inverse=True)[1] * words.size + said) % words.size
    suspect = np.bincount(once, minlength=words.size)
    # Before the first turn, words are as suspicious as the labels of their documents make them.
    score = suspect * np.log((suspect + 0.5) / n_toxic / ((harmless + 0.5) / n_clean))
    landmarks = np.unique(np.concatenate([np.argsort(-x, kind="stable")[:LANDMARKS // 2] for x in (score, suspect + harmless)]))
    table, place = words.spread(landmarks)
    values, axes = np.linalg.eigh(words.similar(landmarks, table, place) + 1e-3 * np.eye(len(landmarks)))
    project = axes / np.sqrt(np.maximum(values, 1e-3))
    drawn = np.random.default_rng(7).permutation(np.flatnonzero(harmless))[:HARMLESS]
    negative, known = drawn, np.full(words.size, -1)
    vectors = np.zeros((0, len(landmarks)), dtype=np.float32)
    for _ in range(turns):
        # Each sentence's worst word, then each document's worst sentences.
        order = np.lexsort((said, -score[said], sentence, doc))
        d, s = doc[order], sentence[order]
        lead = order[np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (s[1:] != s[:-1])))]
        lead = lead[np.lexsort((said[lead], -score[said[lead]], doc[lead]))]
        rank = np.arange(len(lead)) - np.searchsorted(doc[lead], doc[lead])
        positive, times = np.unique(said[lead[rank < WORST]], return_counts=True)
        chosen = np.concatenate((positive, negative))
        new = np.unique(chosen[known[chosen] < 0])
        if len(new):
            known[new] = len(vectors) + np.arange(len(new))
            vectors = np.concatenate((vectors, (words.similar(new, table, place) @ project).astype(np.float32)))
        fitted = separate(vectors[known[chosen]], np.arange(len(chosen)) < len(positive),
                          np.concatenate((times, harmless[negative])))
        weights, bias = (table @ (project @ fitted[:-1]))[place], float(fitted[-1])
        score = words.scores(weights) + bias
        clean_words = np.flatnonzero(harmless)
        negative = np.unique(np.concatenate((drawn, clean_words[np.argsort(-score[clean_words], kind="stable")[:HARMLESS]])))
    return weights, bias


def calibrate(measured: np.ndarray, toxic: np.ndarray, times: np.ndarray, steps: int = 100) -> np.ndarray:
    """Weights of a logistic regression of the label on a document's measures."""
    weights = np.zeros(measured.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(measured @ weights, -500, 500)))
        slope = measured.T @ (times * (toxic - p)) - 0.1 * weights
        bend = (measured * (times * p * (1 - p))[:, None]).T @ measured + 0.1 * np.eye(len(weights))
        step = np.clip(np.linalg.solve(bend, slope), -1, 1)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> Machine:
    """A machine that tells documents labelled toxic (1) from clean ones (0); ``labels`` has ``doc_id`` and ``toxic``.

    The sample takes the documents with the smallest hashes of their ids.  Labels that are null or without a document
    are left out.  Without documents of both classes, every text gets the share of toxic ones (0 if there are none).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    picked = (known.where("toxic = 1").orderBy(order, "doc_id").limit(TOXIC_DOCUMENTS)
              .union(known.where("toxic = 0").orderBy(order, "doc_id").limit(CLEAN_DOCUMENTS)))
    # Of rows that repeat an id, one is learnt from; the sample's size is bounded, so its ids may go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).checkpoint()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            symbols, starts, owner, sentence = spell(block)
            raw, edges, ids = symbols.tobytes(), starts.tolist(), block.rows.column("doc_id").to_pylist()
            toxic = block.rows.column("toxic").to_numpy()
            first = np.searchsorted(owner, np.arange(len(ids) + 1))
            said = set()
            for i in range(len(ids)):
                numbers = np.unique(sentence[first[i]:first[i + 1]], return_inverse=True)[1]
                every = numbers.max(initial=0) // SENTENCES + 1
                for w in (first[i] + np.flatnonzero(numbers % every == 0)).tolist():
                    said.add((ids[i], int(toxic[i]), int(sentence[w]) if toxic[i] else 0, raw[edges[w] + 1:edges[w + 1]]))
            columns = zip(*sorted(said), strict=True) if said else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                                             names=["doc", "toxic", "sentence", "word"])

    said = sample.mapInArrow(read, "doc long, toxic int, sentence long, word binary").where(F.length("word") > 0).checkpoint()
    clean = said.where("toxic = 0").groupBy("word").agg(F.count("*").alias("n")).toArrow().sort_by("word")
    toxic = said.where("toxic = 1").select("doc", "sentence", "word").toArrow().sort_by([(c, "ascending") for c in ("doc", "sentence", "word")])
    taken = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not len(clean) or not len(toxic):
        share = total.get(1, 0) / max(1, sum(total.values()))
        return Machine(np.zeros(SYMBOLS ** 3), 0.0, np.array([0.0] * (WORST + 1) + [np.log((share + 1e-9) / (1 - share + 1e-9))]))
    weights, bias = train(clean, toxic, taken[0], taken[1])
    machine = Machine(weights.astype(np.float32), bias, np.zeros(WORST + 2))
    rows = measured(sample, machine, "toxic").toArrow()
    side = rows["toxic"].to_numpy()
    values = rows["measured"].combine_chunks().values.to_numpy().reshape(len(rows), -1)
    # The classes are sampled apart, so each document stands for its class's share.
    machine.document = calibrate(values, side, np.where(side == 1, total[1] / taken[1], total[0] / taken[0]))
    return machine


def measured(docs: DataFrame, machine: Machine, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and, in ``measured``, the machine's measures of each text; ``score`` has the probability."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    chosen = docs.select(*columns, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = shared.value.measure(block)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in columns), lists, pa.array(shared.value.probability(found))],
                                             names=[*columns, "measured", "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields if f.name != "text")
    return chosen.mapInArrow(run, f"{kinds}, measured array<double>, score double")


def score_documents(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs``: the probability that it is toxic, and 1 if that reaches the threshold.

    Null and empty texts have no words and score low; repeated rows score alike.
    """
    ship_package(docs.sparkSession)
    return measured(docs, machine, "doc_id").select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table; a quarter of the ids is held out from learning."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    scored = score_documents(docs, learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
