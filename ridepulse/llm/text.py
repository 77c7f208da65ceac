"""Words and identities of whole documents, for the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  ``blocks`` hands a task its texts as one byte
array at a time, so word boundaries of thousands of documents are found by a
few numpy passes.  Texts are never cut: a text longer than a block is a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 4 << 20


def byte_set(chars: bytes) -> np.ndarray:
    """A table of 256 booleans that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


IS_SPACE = byte_set(SPACES.encode())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def document_key(docs: DataFrame) -> Column:
    """A 64-bit key of a document's id and text; rows that repeat both share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def with_plain_names(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the ``used`` ones named by number, so none clashes with working columns, and the way back."""
    own = {name: name if name in used else f"own_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*own.values()), [F.col(inner).alias(name) for name, inner in own.items()]


@dataclass
class Block:
    """Consecutive documents: their rows, the UTF-8 bytes of their texts and where each text starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def words(self, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and each document's first word (one more entry than documents)."""
        solid = ~is_gap[self.data]
        before = np.zeros_like(solid)
        before[1:] = solid[:-1]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(solid))]
        before[self.bounds[:-1][self.bounds[:-1] < len(solid)]] = False
        after = np.zeros_like(solid)
        after[:-1] = solid[1:]
        after[inner - 1] = False
        starts = np.flatnonzero(solid & ~before)
        ends = np.flatnonzero(solid & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def joined(self, is_gap: np.ndarray = IS_SPACE, fold: bool = True) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """All words with one space between a document's words, their byte starts and ends, and each document's first word.

        ``fold`` turns A to Z into lower case.
        """
        starts, ends, first = self.words(is_gap)
        kept = ~is_gap[self.data]
        kept[ends[ends < len(kept)]] = True
        place = np.cumsum(kept)
        spaced = np.where(is_gap[self.data], np.uint8(32), self.data)[kept]
        text = (LOWER[spaced] if fold else spaced).tobytes()
        begin = place[starts] - 1
        return text, begin, begin + ends - starts, first


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Block]:
    """Split batches into blocks of a few megabytes of text; a null text is an empty one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset:text.offset + len(text) + 1]
        raw = text.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(text))
            yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last
