"""Token alignment between two tokenizers: which ids of one stand where ids of the other do.

Both tokenizers split the same bytes, a space and the text.  Where tokens of
both end at the same byte, the document falls into groups; within a group, a
token is linked to every token of the other side whose bytes it overlaps.

After a document is tokenised as a whole, it is cut into windows before every
pair of tokens that starts with a space at the same byte.  Most windows are
single words, so a window's alignment is found once and remembered by a 64-bit
hash of its ids.

How often a pair of ids is linked in the corpus decides which partner of an id
is its best.  These counts form a table of pairs of vocabulary entries.  The
documents look it up in slices of bounded size, one slice after another, so no
task ever holds more than one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.session import ensure_checkpoint_dir, ship_package

SPACE_MARK = "▁"
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are tokenised so many characters at a time; a longer text stands alone.
BLOCK_CHARS = 4 << 20
#: Windows that a task remembers.
KNOWN_WINDOWS = 300_000
#: What follows an id: another of its side, the other side, another group, or nothing.
MARKS = (b",", b"|", b";", b"")
#: Pairs of ids, with their counts, that are sent to the tasks at once (17 bytes each).
SLICE_PAIRS = 4_000_000

BLOCK = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
         "n_windows array<int>, windows array<int>, link_ends array<int>, links array<long>")
#: An odd number that spreads ids over 64 bits.
ODD = np.uint64(0x9E3779B97F4A7C15)
NONE = np.zeros(0, np.uint32)
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable bytes are their own letters, the rest follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``first`` up to its ``last``, one range after another."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)


def _keys(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ids between each two neighbouring ``cuts``."""
    place = np.arange(cuts[-1]) - np.repeat(cuts[:-1], np.diff(cuts))
    power = np.full(place.max() + 1, ODD)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * ODD
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.multiply.accumulate(power)[place]
    sums = np.add.reduceat(mixed ^ mixed >> np.uint64(32), cuts[:-1])
    return sums ^ sums >> np.uint64(31)


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the windows aligned so far."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        model, byte_of = json.loads(byte_level), byte_letters()
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for raw, i in ranks.items():
            a_bytes[i] = raw
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes = [np.array([len(x) for x in t]) for t in (a_bytes, self.b_bytes)]
        self.marked = [np.array([x[:1] == b" " for x in t]) for t in (a_bytes, self.b_bytes)]
        self.forget()

    def forget(self) -> None:
        """Drop the windows known so far."""
        self.known: dict[int, int] = {}
        self.text: list[bytes] = []
        self.groups, self.links, self.link_ends = (np.zeros(0, np.int64) for _ in range(3))

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Both sides' ids of whole texts; none for a text that is empty or that the second tokenizer changes."""
        b_bytes = self.b_bytes.__getitem__
        b = [ids if text and b"".join(map(b_bytes, ids)) == b" " + text.encode() else []
             for text, ids in zip(texts, self.b.encode(texts, num_threads=1), strict=True)]
        # Strings of special tokens in a text are ordinary text, as the tokenizer knows none.
        return [self.a.encode_to_numpy(f" {text}", disallowed_special=()) if ids else NONE for text, ids in zip(texts, b, strict=True)], b

    def windows(self, tokens: tuple[list[np.ndarray], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all windows of the documents, and how many each document has."""
        a, b = tokens
        sides = [np.concatenate([NONE, *a]), np.fromiter(chain.from_iterable(b), dtype=np.uint32, count=sum(map(len, b)))]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, sides, strict=True)]
        # Tokens that begin with a space where one of the other side does so too; every document's first tokens are among them.
        marked = [np.flatnonzero(mark[ids]) for mark, ids in zip(self.marked, sides, strict=True)]
        starts = [end[at] - size[ids[at]] for end, at, size, ids in zip(ends, marked, self.sizes, sides, strict=True)]
        _, *both = np.intersect1d(*starts, assume_unique=True, return_indices=True)
        cuts = [np.append(at[k], len(ids)) for at, k, ids in zip(marked, both, sides, strict=True)]
        if len(cuts[0]) == 1:
            return np.zeros(0, np.int64), np.zeros(len(a), np.int64)
        keys, first, place = np.unique(_keys(sides[0], cuts[0]) * ODD ^ _keys(sides[1], cuts[1]), return_index=True, return_inverse=True)
        order = np.argsort(first)
        known, before = self.known, len(self.known)
        numbers = np.empty(len(keys), dtype=np.int64)
        numbers[order] = [known.setdefault(key, len(known)) for key in keys[order].tolist()]
        self._align(sides, ends, cuts, first[order][numbers[order] >= before])
        return numbers[place], np.diff(np.searchsorted(cuts[0][:-1], np.concatenate(([0], np.cumsum([len(ids) for ids in a])))))

    def _align(self, sides: list[np.ndarray], ends: list[np.ndarray], cuts: list[np.ndarray], new: np.ndarray) -> None:
        """Align the windows at the places ``new``, in this order, and remember them."""
        if not len(new):
            return
        tokens = [_ranges(cut[new], cut[new + 1]) for cut in cuts]
        a, b = (ids[at] for ids, at in zip(sides, tokens, strict=True))
        a_ends, b_ends = (end[at] for end, at in zip(ends, tokens, strict=True))
        # Between any two neighbouring ends, one token of each side overlaps.
        every = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        again = np.append(every[1:] == every[:-1], False)
        every, shared, last = every[~again], every[again], ends[0][cuts[0][new + 1] - 1]
        links = a[np.searchsorted(a_ends, every)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, every)]
        self.link_ends = np.append(self.link_ends, len(self.links) + np.searchsorted(every, last, side="right"))
        self.links = np.append(self.links, links)
        self.groups = np.append(self.groups, np.diff(np.searchsorted(shared, last, side="right"), prepend=0))
        # Each id is written with the mark that follows it, first all of a group's first side, then its second.
        order = np.argsort(np.concatenate((2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1)), kind="stable")
        marks = np.concatenate((np.where(np.isin(a_ends, shared), 1, 0), np.where(np.isin(b_ends, last), 3, np.where(np.isin(b_ends, shared), 2, 0))))
        written = [b"%d%b" % (i, MARKS[m]) for i, m in zip(np.concatenate((a, b))[order].tolist(), marks[order].tolist(), strict=True)]
        edges = np.flatnonzero(marks[order] == 3) + 1
        self.text += [b"".join(written[i:j]) for i, j in pairwise([0, *edges.tolist()])]


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """The aligner of two tokenizer files; a Python worker keeps it, and what it remembers, from task to task."""
    return Aligner(byte_level, pieces)


def _parts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of texts of up to ``BLOCK_CHARS`` characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BLOCK_CHARS:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def align_blocks(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """One row per block of documents, as ``BLOCK``.

    ``windows`` has the windows of all its documents, by their number within the block; window n has the ``links`` up
    to ``link_ends[n]``, each with the first side's id in the upper 32 bits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(tuple(files))
    types = {"array<long>": pa.int64(), "array<int>": pa.int32(), "array<string>": pa.string()}
    names, kinds = zip(*[(f.split()[0], types[f.split()[1]]) for f in BLOCK.split(", ")], strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*shared.value)
        for batch in batches:
            every = [t or "" for t in batch.column("text").to_pylist()]
            for first, last in _parts(every):
                if len(both.known) > KNOWN_WINDOWS:
                    both.forget()
                tokens = both.tokens(every[first:last])
                windows, sizes = both.windows(tokens)
                upto = np.concatenate(([0], np.cumsum(sizes)))
                n_a, n_b = (np.array([len(ids) for ids in side]) for side in tokens)
                groups = np.diff(np.concatenate(([0], np.cumsum(both.groups[windows])))[upto])
                texts = list(map(both.text.__getitem__, windows.tolist()))
                digests = [hashlib.sha256(b";".join(texts[i:j])).hexdigest() if i < j else "" for i, j in pairwise(upto.tolist())]
                used, local = np.unique(windows, return_inverse=True)
                begin, end = np.concatenate(([0], both.link_ends))[used], both.link_ends[used]
                # A group of m and n tokens has m + n - 1 links.
                columns = (batch.column("doc_id").slice(first, last - first), n_a, n_b, groups, n_a + n_b - groups, digests,
                           sizes, local, np.cumsum(end - begin), both.links[_ranges(begin, end)])
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c, kind))
                    for c, kind in zip(columns, kinds, strict=True)], names=list(names))

    return docs.select("doc_id", "text").mapInArrow(run, BLOCK)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: how often the corpus links each pair of ids, and whether that is the most for its second id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                windows, ends, links = (batch.column(c)[row].values.to_numpy() for c in ("windows", "link_ends", "links"))
                uses = np.bincount(windows, minlength=len(ends))
                pairs, place = np.unique(links, return_inverse=True)
                n = np.bincount(place, np.repeat(uses, np.diff(ends, prepend=0)), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    counted = aligned.select("windows", "link_ends", "links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    return counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second)))


def with_counts(aligned: DataFrame, pairs: pa.Table) -> DataFrame:
    """``block, place, doc_id, MEASURES, groups_sha256, n_best, count_sum`` for each document, as far as its links are among ``pairs``.

    ``place`` is the document's place in its block.
    """
    order = np.argsort(pairs["pair"].to_numpy())
    table = aligned.sparkSession.sparkContext.broadcast(tuple(pairs[c].to_numpy()[order] for c in ("pair", "n", "best")))
    names = ["doc_id", *MEASURES, "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = table.value
        for batch in batches:
            for row in range(batch.num_rows):
                links, ends, windows, sizes = (batch.column(c)[row].values.to_numpy() for c in ("links", "link_ends", "windows", "n_windows"))
                place = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
                there = keys[place] == links if len(keys) else np.zeros(len(links), bool)
                sums = []
                for value in (best, n):
                    upto = np.concatenate(([0], np.cumsum(np.where(there, value[place], 0) if len(keys) else np.zeros(len(links), np.int64))))
                    each = np.diff(upto[np.concatenate(([0], ends))])[windows]
                    sums.append(np.diff(np.concatenate(([0], np.cumsum(each)))[np.concatenate(([0], np.cumsum(sizes)))]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), batch.column("block")[row].as_py())), pa.array(np.arange(len(sizes))), *(batch.column(c)[row].values for c in names), *map(pa.array, sums)],
                    names=["block", "place", *names, "n_best", "count_sum"])

    schema = f"block long, place long, doc_id long, {', '.join(f'{m} long' for m in MEASURES)}, groups_sha256 string, n_best long, count_sum long"
    return aligned.mapInArrow(run, schema)


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of ``docs``.

    ``n_best`` counts links whose pair of ids is linked more often in the corpus than the second id is to any other id
    (or as often), ``count_sum`` adds up how often the corpus links the pair of each link.  ``groups_sha256`` digests
    ``a1,a2|b1;a3|b2,b3``, the ids of both sides by group.  Texts that are null or empty, or that a tokenizer changes,
    have no tokens: zeros and an empty digest.  Repeated rows count, and are returned, each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    aligned = align_blocks(docs, byte_level_path, pieces_path).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    pairs = pair_counts(aligned).checkpoint()
    slices = max(1, -(-pairs.count() // slice_pairs))
    parts = [with_counts(aligned, pairs.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow()) for k in range(slices)]
    same = ["doc_id", *MEASURES, "groups_sha256"]
    found = parts[0] if slices == 1 else reduce(DataFrame.union, parts).groupBy("block", "place", *same).agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark, data_dir: str) -> DataFrame:
    """Align every row of the ``documents`` table between the tokenizers in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
