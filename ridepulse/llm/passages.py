"""Removal of passages that already stand in an earlier document or earlier in the same one.

A passage repeats if a window of ``WINDOW`` consecutive words does.  Every
window has one phrase of ``PHRASE`` words with the smallest hash, so equal
windows share it, and consecutive windows mostly do too.  Three steps follow:

1. Count the phrases of all documents; those that come once are done with.
2. Cut the stretches around the other phrases out of the texts and send equal
   phrases to the same shard.
3. In each shard, confirm by their text which phrases recur, compile them into
   an Aho-Corasick automaton, and stream every stretch through it.  The windows
   around each hit are compared word for word, and all but the first of equal
   ones are marked.

Phrases and stretches that repeat within a task's own texts are settled there:
one of them goes on, so a passage that a third of all documents share reaches
its shard once per block of documents instead of once per document.  A phrase at
the edge of such a passage stands in different stretches, though.  The stretches
of these crowded phrases are split into their windows, which go to shards by
their own words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.text import Block, blocks, document_key
from ridepulse.session import ensure_checkpoint_dir, ship_package

WINDOW = 20
PHRASE = 8
#: A phrase is crowded if it has more than one in so many of all stretches (so there are no more such phrases), ...
CROWDED_PART = 10_000
#: ... and more than a shard handles in passing.
CROWDED_LEAST = 1_000
#: A shard's automaton is built for so many stretches at a time; those of one phrase stay together.
SHARD_ROWS = 20_000
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _again(hashes: np.ndarray, where: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether the phrase at ``where`` comes again before the stretch ends; gaps in a stretch are below a window."""
    again = np.zeros(len(where), dtype=bool)
    for shift in range(1, WINDOW - PHRASE + 2):
        later = np.minimum(where + shift, len(hashes) - 1)
        again |= (hashes[later] == hashes[where]) & (later > where) & (later <= high + WINDOW - PHRASE)
    return again


def stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest phrase hash: hash, document, first window, last window, phrase, repeats.

    The last tells whether the phrase comes again within the run.  Windows and phrases are given by the number of their first word within the block.
    """
    starts, ends, first = block.words()
    none = np.zeros(0, np.int64)
    if len(starts) < WINDOW:
        return none.view(np.uint64), none, none, none, none, none.astype(bool)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[block.data] * _power(_BASE, len(block.data)))))
    hashes = _mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(block.data))[starts])
    width = 1
    while width < PHRASE:
        hashes = _mix(hashes[:-width] * np.uint64(_BASE) + hashes[width:])
        width *= 2
    # The smallest of the phrases of each window, by doubling the number of phrases compared.
    phrases, least, width = WINDOW - PHRASE + 1, hashes, 1
    while 2 * width <= phrases:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if phrases > width:
        least = np.minimum(least[:width - phrases], least[phrases - width:])
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(document[:len(least)] == document[WINDOW - 1:])
    if not len(inside):
        return none.view(np.uint64), none, none, none, none, none.astype(bool)
    value, owner = least[inside], document[inside]
    edge = np.flatnonzero(np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))))
    low, high = inside[edge], inside[np.append(edge[1:], len(inside)) - 1]
    where = np.full(len(edge), -1)
    for shift in range(phrases):
        hit = (where < 0) & (hashes[low + shift] == value[edge])
        where[hit] = low[hit] + shift
    return value[edge], owner[edge], low, high, where, _again(hashes, where, high)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index of each distinct key, and how often it comes."""
    _, index, counts = np.unique(keys, return_index=True, return_counts=True)
    return index, counts


def recurring_phrases(keyed: DataFrame) -> DataFrame:
    """``doc_key, phrase, times`` for phrases that come at least twice; ``keyed`` has ``doc_key`` and ``text``.

    One row of each phrase has in ``times`` how often it comes in all, the others have 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            value, owner, *_, again = stretches(block)
            keys = block.rows.column("doc_key").to_numpy()[owner]
            index, counts = _grouped(value)
            # The first one of this block stands for all; the others are known to recur and only travel along.
            times, route = np.zeros(len(value), np.int64), keys.copy()
            times[index] = counts + again[index]
            route[index] = value[index].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(route), pa.array(value.view(np.int64)), pa.array(keys), pa.array(times)],
                                             names=["route", "phrase", "doc_key", "times"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            phrase, times = table["phrase"].to_numpy(), table["times"].to_numpy()
            _, index, group = np.unique(phrase, return_index=True, return_inverse=True)
            sums = np.bincount(group, weights=times).astype(np.int64)
            again, total = (times == 0) | (sums > 1)[group], np.zeros(len(times), np.int64)
            total[index] = sums
            yield from table.select(["doc_key", "phrase"]).append_column("times", pa.array(total)).filter(pa.array(again)).to_batches()

    counted = keyed.select("doc_key", "text").mapInArrow(count, "route long, phrase long, doc_key long, times long")
    return counted.repartition("route").mapInArrow(keep, "doc_key long, phrase long, times long")


def crowded_phrases(phrases: DataFrame, least: int = CROWDED_LEAST) -> np.ndarray:
    """The phrases with more than ``least`` stretches and more than one in ``CROWDED_PART`` of all, which bounds their number."""
    total = phrases.agg(F.sum("times")).first()[0] or 0
    rows = phrases.where(F.col("times") > max(least, total // CROWDED_PART)).select("phrase").collect()
    return np.array([r.phrase for r in rows], dtype=np.int64)


STRETCH = "route long, doc_id long, doc_key long, low int, high int, phrase int, words string"


def cut_stretches(marked: DataFrame, crowded: np.ndarray) -> DataFrame:
    """The stretches around recurring phrases (``phrases`` of each row), as ``STRETCH``.

    ``words`` is null for a stretch that stands in the same block before: all its windows repeat.  Stretches of
    ``crowded`` phrases are split into windows, each a stretch that starts with its phrase.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            value, owner, low, high, phrase, _ = stretches(block)
            wanted = block.rows.column("phrases")
            lists = wanted.offsets.to_numpy() - wanted.offsets[0].as_py()
            flat = wanted.flatten().to_numpy().view(np.uint64)
            pair = lambda row, hashes: _mix(hashes + np.uint64(_BASE) * row.astype(np.uint64))
            rows = np.repeat(np.arange(block.rows.num_rows), np.diff(lists))
            pick = np.flatnonzero(np.isin(pair(owner, value), pair(rows, flat)))
            text, begin, stop, first = block.joined(fold=False)
            ids, keys = (block.rows.column(n).to_numpy() for n in ("doc_id", "doc_key"))
            pick = pick[np.lexsort((low[pick], keys[owner[pick]], ids[owner[pick]]))]
            out, seen = [], {}

            def send(route: int | None, row: int, a: int, b: int, phrase: int) -> bool:
                """Add windows a to b as one stretch; false if it is new and has no route yet."""
                words, start = text[begin[a]:stop[b + WINDOW - 1]], int(first[row])
                place = (int(keys[row]), a - start)
                if seen.setdefault(words, place) != place:
                    out.append((place[0], int(ids[row]), *place, b - start, phrase, None))
                elif route is None and a < b:
                    return False
                else:
                    route = xxhash.xxh64_intdigest(words) - (1 << 63) if route is None else route
                    out.append((route, int(ids[row]), *place, b - start, phrase, words.decode()))
                return True

            split = np.isin(value[pick].view(np.int64), crowded).tolist()
            for hash_, row, a, b, p, apart in zip(*(x[pick].tolist() for x in (value.view(np.int64), owner, low, high, phrase)), split, strict=True):
                if not send(None if apart else hash_, row, a, b, 0 if apart else p - a):
                    for window in range(a, b + 1):
                        send(None, row, window, window, 0)
            columns = zip(*out, strict=True) if out else [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=[f.split()[0] for f in STRETCH.split(", ")])

    return marked.mapInArrow(run, STRETCH)


def shard_repeats(rows: list[tuple[int, int, int, int, int, str]]) -> Iterator[tuple[int, int, int]]:
    """``doc_key, first word, end word`` of repeated windows; rows are ``doc_id, doc_key, low, high, phrase, words``."""
    import ahocorasick

    rows = sorted(rows)
    split = [r[5].split(" ") for r in rows]
    seen: Counter[str] = Counter()
    for r, words in zip(rows, split, strict=True):
        phrase, text = f" {' '.join(words[r[4]:r[4] + PHRASE])} ", f" {r[5]} "
        seen[phrase] += 1 + (text.find(phrase) != text.rfind(phrase))
    automaton = ahocorasick.Automaton()
    for phrase, times in seen.items():
        if times > 1:
            automaton.add_word(phrase, True)
    if not len(automaton):
        return
    automaton.make_automaton()
    first: dict[str, tuple[int, int]] = {}
    for (_, key, low, _, _, text), words in zip(rows, split, strict=True):
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        upto, repeated = 0, []
        for end, _ in automaton.iter(f" {text} "):
            # The hit's last word ends where its closing space stands; windows that hold the whole phrase surround it.
            last = int(np.searchsorted(starts, end))
            for window in range(max(upto, last - WINDOW), min(last - PHRASE, len(words) - WINDOW) + 1):
                place = (key, low + window)
                if first.setdefault(text[starts[window]:starts[window + WINDOW] - 1], place) != place:
                    repeated.append(low + window)
                upto = window + 1
        run = None
        for window in repeated:
            if run and window <= run[1] - WINDOW + 1:
                run[1] = window + WINDOW
            else:
                if run:
                    yield key, *run
                run = [window, window + WINDOW]
        if run:
            yield key, *run


def repeated_ranges(sent: DataFrame) -> DataFrame:
    """``doc_key, start, end`` of word ranges to remove; they may overlap."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int]]]:
        rows, last = [], None
        for batch in batches:
            found = []
            for route, doc_id, key, low, high, phrase, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if words is None:
                    found.append((key, low, high + WINDOW))
                    continue
                if len(rows) >= SHARD_ROWS and route != last:
                    found += shard_repeats(rows)
                    rows = []
                rows.append((doc_id, key, low, high, phrase, words))
                last = route
            yield found
        yield list(shard_repeats(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in filter(None, ranges(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["doc_key", "start", "end"])

    return sent.repartition("route").sortWithinPartitions("route").mapInArrow(run, "doc_key long, start long, end long")


def without_repeats(docs: DataFrame, crowded_least: int = CROWDED_LEAST) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row of ``docs``; kept words are joined by one space.

    Documents are ordered by id, null first, and documents with the same id by a hash of their text.  Rows that
    repeat both id and text count as one document and lose the same words.  Null texts have no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    least = F.lit(-(1 << 63))
    keyed = docs.select(F.coalesce("doc_id", least).alias("doc_id"), document_key(docs).alias("doc_key"), "text")
    recurring = recurring_phrases(keyed).checkpoint()
    phrases = recurring.groupBy("doc_key").agg(F.collect_set("phrase").alias("phrases"))
    marked = keyed.join(phrases, "doc_key").select("doc_id", "doc_key", "text", "phrases")
    ranges = repeated_ranges(cut_stretches(marked, crowded_phrases(recurring, crowded_least)))
    gone = ranges.groupBy("doc_key").agg(F.collect_set(F.struct("start", "end")).alias("gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, begin, stop, first = block.joined(fold=False)
            removed, kept = [], []
            for row, spans in enumerate(block.rows.column("gone").to_pylist()):
                at, end, parts, n = int(first[row]), int(first[row + 1]), [], 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    a, b = max(at, int(first[row]) + span[0]), int(first[row]) + span[1]
                    if a > at:
                        parts.append(text[begin[at]:stop[a - 1]])
                    n += max(0, b - a)
                    at = max(at, b)
                if end > at:
                    parts.append(text[begin[at]:stop[end - 1]])
                removed.append(n)
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    cleaned = keyed.join(gone, "doc_key", "left").select("doc_id", "text", "gone").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_text string")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != least, F.col("doc_id")))


def deduplicated_documents(spark, data_dir: str) -> DataFrame:
    """Words kept and removed in every row of the ``documents`` table, with a digest of what is kept."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
