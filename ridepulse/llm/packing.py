"""Best-fit packing of tokenised documents with exact complements.

Documents longer than a sequence are cut into full pieces and a rest.  All that
packing needs to know is how many pieces there are of each length, a table no
longer than a sequence has tokens, whatever the input's size.  For the longest
pieces first, the gap beside them is looked up among single lengths, sums of
two and sums of three, as far as pieces of these lengths are left; what finds
no exact complement is packed by best fit.  The plan is a list of patterns
with their number of repetitions, and each piece finds its place in it by its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import struct
import tempfile
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.text import document_key
from ridepulse.session import ensure_checkpoint_dir, ship_package

SEQUENCE = 4096
END_ID = 1
#: Distinct chunks of text and distinct words whose ids a task remembers.
KNOWN_CHUNKS = 500_000
KNOWN_WORDS = 1_000_000
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin letters and the marks after it; an apostrophe may bind to letters and is left to the tokenizer.
PLAIN_CHUNK = re.compile(rf"([{LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")
#: Pieces of one length are ranked in so many groups, so a very common length is no single group.
RANK_GROUPS = 64
ID_BYTES = 4


class ChunkTokenizer(dict):
    """Token ids of chunks of text between spaces, as little-endian 32-bit integers, found once and remembered.

    It fits tokenizers that lower-case, drop white space and split letters from marks, with byte-level merges: a
    text's ids are then those of its chunks, one after another, and a plain chunk's are those of its word and its
    marks.  Words of Latin letters go straight to the merges; all else goes through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spell(chr(i))[0][0] for i in range(0xDF, 0x100) if i != 0xF7}
        self.words: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        plain = PLAIN_CHUNK.fullmatch(chunk)
        if plain is None:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        else:
            word = plain[1].lower()
            ids = self.words.get(word)
            if ids is None:
                found = [t.id for t in self.merge(word if word.isascii() else word.translate(self.spelling))]
                ids = self.words[word] = struct.pack(f"<{len(found)}I", *found)
            if plain[2]:
                ids += self[plain[2]]
        self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > KNOWN_CHUNKS:
            self.clear()
            self[""] = b""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def tokenizer_from(file_bytes: bytes) -> ChunkTokenizer:
    """The tokenizer of a file's content; a Python worker keeps it, and what it remembers, from task to task."""
    with tempfile.NamedTemporaryFile(suffix=".json") as file:
        file.write(file_bytes)
        file.flush()
        return ChunkTokenizer(file.name)


def cut(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of the documents: ``doc_id, doc_key, piece, start, length, ids_crc32``.

    Each document is its token ids and an end id; null and empty texts are the end id alone.  The tokenizer's file
    is sent to the executors with the job.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizer_from(vocabulary.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                where, piece, start, length, crc = [], [], [], [], []
                for i, text in enumerate(rows.column("text").to_pylist()):
                    ids = tokenizer.ids(text or "") + end
                    for k, at in enumerate(range(0, len(ids), sequence * ID_BYTES)):
                        part = ids[at:at + sequence * ID_BYTES]
                        where.append(i)
                        piece.append(k)
                        start.append(at // ID_BYTES)
                        length.append(len(part) // ID_BYTES)
                        crc.append(zlib.crc32(part))
                if where:
                    take = pa.array(where)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(take), rows.column("doc_key").take(take), pa.array(piece, pa.int32()),
                         *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                        names=["doc_id", "doc_key", "piece", "start", "length", "ids_crc32"])

    keyed = docs.select("doc_id", document_key(docs).alias("doc_key"), "text")
    return keyed.mapInArrow(run, "doc_id long, doc_key long, piece int, start long, length long, ids_crc32 long")


class Complements:
    """Lengths with pieces left, and which sums two of them make.

    The index of sums is renewed when it has named too many sums whose pieces are used up; it never misses one.
    """

    def __init__(self, left: np.ndarray) -> None:
        self.left, self.stale = left, 0
        self._index()

    def _index(self) -> None:
        self.stale, self.sums = 0, np.zeros(len(self.left), dtype=bool)
        there = self.left > 0
        for one in np.flatnonzero(there):
            self.sums[one:] |= there[:len(there) - one]

    def pair(self, gap: int) -> list[int] | None:
        """Two lengths that sum to ``gap``, the most unequal first."""
        one = np.arange(gap - 1, (gap - 1) // 2, -1)
        other = gap - one
        fits = np.flatnonzero((self.left[one] > 0) & (self.left[other] > 0) & ((one != other) | (self.left[one] > 1)))
        return [int(one[fits[0]]), int(other[fits[0]])] if len(fits) else None

    def fill(self, gap: int) -> list[int] | None:
        """One, two or three lengths that sum to ``gap`` exactly, the fewest that can."""
        if self.left[gap]:
            return [gap]
        found = self.pair(gap) if self.sums[gap] else None
        if found:
            return found
        ones = np.flatnonzero(self.left[:gap])
        for one in ones[self.sums[gap - ones]][::-1]:
            self.left[one] -= 1
            rest = self.pair(gap - int(one))
            self.left[one] += 1
            if rest:
                return [int(one), *rest]
            self.stale += 1
            if self.stale > 200:
                self._index()
        return None


def plan(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths, none longer than a sequence in all, and how often each is used."""
    left = np.zeros(sequence + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: list[int]) -> None:
        times = min(int(left[x]) // pattern.count(x) for x in set(pattern))
        for x in pattern:
            left[x] -= times
        patterns.append((tuple(pattern), times))

    if left[sequence]:
        use([sequence])
    residual, complements = np.zeros_like(left), Complements(left)
    for length in range(sequence - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            rest = complements.fill(sequence - length)
            left[length] += 1
            if rest is None:
                residual[length], left[length] = left[length], 0
            else:
                use([length, *rest])
    left = residual
    for length in range(sequence - 1, 0, -1):
        while left[length]:
            pattern, gap = [length], sequence - length
            left[length] -= 1
            while gap and len(fits := np.flatnonzero(left[:gap + 1])):
                pattern.append(int(fits[-1]))
                left[fits[-1]] -= 1
                gap -= pattern[-1]
            for x in pattern:
                left[x] += 1
            use(pattern)
    return patterns


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; lengths must be between 1 and ``sequence``.

    ``pieces`` needs ``doc_key``, ``piece`` and ``length`` and must give the same rows each time it is read.
    """
    groups = F.pmod(F.xxhash64("doc_key", "piece"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("rank_group", groups)
    sizes = grouped.groupBy("length", "rank_group").count()
    by_length = Window.partitionBy("length").orderBy("rank_group")
    starts = sizes.withColumn("before", F.sum("count").over(by_length) - F.col("count")).drop("count")
    within = Window.partitionBy("length", "rank_group").orderBy("doc_key", "piece")
    ranked = (grouped.withColumn("place", F.row_number().over(within) - 1).join(starts, ["length", "rank_group"])
              .withColumn("place", F.col("before") + F.col("place")).drop("before", "rank_group"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # For each length, the first rank of each slot, and the slot's first sequence and offset.
    slots: dict[int, tuple[list[int], list[int], list[int]]] = {n: ([], [], []) for n in counts}
    used, first_sequence = dict.fromkeys(counts, 0), 0
    for pattern, times in plan(counts, sequence):
        offset = 0
        for length in pattern:
            for column, value in zip(slots[length], (used[length], first_sequence, offset), strict=True):
                column.append(value)
            used[length] += times
            offset += length
        first_sequence += times
    shared = pieces.sparkSession.sparkContext.broadcast(slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            ids, offsets = [], []
            for length, place in zip(batch.column("length").to_pylist(), batch.column("place").to_pylist(), strict=True):
                ranks, sequences, starts_at = table[length]
                slot = bisect_right(ranks, place) - 1
                ids.append(sequences[slot] + place - ranks[slot])
                offsets.append(starts_at[slot])
            names = [n for n in batch.schema.names if n != "place"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                                             names=[*names, "sequence_id", "offset"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields if f.name != "place"]
    return ranked.mapInArrow(run, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.  Repeated rows are packed each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut(docs, path, sequence).checkpoint()
    return pack(pieces, sequence).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
