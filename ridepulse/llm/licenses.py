"""License scans: exact phrases, and short notices with a few edits.

A notice may have up to ``k`` character edits.  Split into ``k + 1`` pieces, at
least one piece must then stand unchanged, so exact search for the pieces finds
every candidate place.  There the ``regex`` library matches the whole notice
with a bounded number of errors, which verifies the edits and gives the span.  The
words that tell one license from another must stand there.
Texts are compared as lower-case words with single spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridepulse.llm.text import Block, blocks, byte_set
from ridepulse.session import ship_package

#: Words are digits, ASCII letters and all characters beyond ASCII.
IS_GAP = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices, their label, the edits they may have (about one in twelve characters), and the words that tell the
#: license from others, which must stand there (a regular expression, for look-alike letters and dots).
NOTICES = (
    ("released under the mit license", "mit", 2, "m[i1l]t"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6, "free of charge"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc", 8, "without fee"),
    ("released under the isc license", "isc", 2, "isc"),
    ("licensed under the apache license version 2 0", "apache", 3, "apache"),
    ("licensed under the gnu general public license version 3", "gpl", 4, "gnu general"),
    ("licensed under the gnu lesser general public license version 3", "lgpl", 4, "lesser"),
    ("licensed under the gnu affero general public license version 3", "agpl", 4, "affero"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", 7, "binary"),
    *((f"licensed under cc {parts} 4 0", f"cc-{parts.replace(' ', '-')}", 2, f"c ?c {parts} 4")
      for parts in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")),
    ("licensed under the mozilla public license version 2 0", "mpl", 4, "mozilla"),
    ("licensed under the eclipse public license version 2 0", "epl", 4, "eclipse"),
)

FIELDS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notices string"


def pieces(notice: str, edits: int) -> list[tuple[int, bytes]]:
    """The notice in ``edits + 1`` pieces with their offsets."""
    raw = notice.encode()
    cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@cache
def _pattern(notice: str, edits: int):
    import regex

    return regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={edits}}}".encode())


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def find_notices(text: bytes, bounds: np.ndarray) -> list[tuple[int, str, int, int, int, int]]:
    """``document, label, start byte, end byte, edits, length`` of the notices in documents that ``bounds`` delimit."""
    found = []
    for notice, label, edits, words in NOTICES:
        windows, exact = set(), re.compile(rf"(?<![^ ]){words}(?![^ ])".encode())
        for offset, part in pieces(notice, edits):
            for at in _places(text, part):
                row = int(np.searchsorted(bounds, at, side="right")) - 1
                windows.add((row, max(int(bounds[row]), at - offset - edits), min(int(bounds[row + 1]), at - offset + len(notice) + edits)))
        upto = -1
        for row, start, end in sorted(windows):
            match = _pattern(notice, edits).search(text, max(start, upto), end) if end > upto else None
            if match and exact.search(text, match.start(), match.end()):
                upto = match.end()
                found.append((row, label, match.start(), match.end(), sum(match.fuzzy_counts), len(notice)))
    return found


def scan_block(block: Block) -> list[tuple]:
    """One tuple of ``FIELDS`` for each document of the block."""
    text, begin, end, first = block.joined(IS_GAP)
    rows = len(first) - 1
    # A document's words start where its first word does; empty documents have no bytes.
    bounds = np.append(begin, len(text) + 1)[np.minimum(first, len(begin))]
    bounds[-1] = len(text) + 1
    base: list[list[tuple[int, str]]] = [[] for _ in range(rows)]
    for phrase, label in PHRASES.items():
        raw = phrase.encode()
        for at in _places(text, raw):
            word = int(np.searchsorted(begin, at))
            last = word + phrase.count(" ")
            if word < len(begin) and begin[word] == at and last < len(end) and end[last] == at + len(raw):
                row = int(np.searchsorted(first, word, side="right")) - 1
                if last < first[row + 1]:
                    base[row].append((word - int(first[row]), label))
    notices: list[list[tuple[str, int, int, float]]] = [[] for _ in range(rows)]
    for row, label, start, stop, edits, length in find_notices(text, bounds):
        row = int(np.searchsorted(first, np.searchsorted(begin, start, side="right") - 1, side="right")) - 1
        words = np.searchsorted(begin, [start + 1, stop]) - first[row]
        notices[row].append((label, max(int(words[0]) - 1, 0), int(words[1]), 1 - edits / length))
    out = []
    for row in range(rows):
        places, labels = [w for w, _ in base[row]], {x for _, x in base[row]}
        every = labels | {n[0] for n in notices[row]}
        out.append((int(first[row + 1] - first[row]), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(labels)), ",".join(sorted(every)),
                    1.0 if places else max((n[3] for n in notices[row]), default=0.0),
                    ",".join(f"{n[0]}:{n[1]}:{n[2]}" for n in sorted(notices[row], key=lambda n: n[1:3]))))
    return out


def find_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each row: ``doc_id`` and ``FIELDS``.

    Word numbers count from 0 within the document.  ``labels`` has those of phrases and notices, ``notices`` lists
    ``label:first word:end word``.  ``score`` is 1 for an exact phrase, else the best notice's share of unchanged
    characters, else 0.  Null and empty texts have no words, empty labels and score 0.
    """
    ship_package(docs.sparkSession)
    names = [f.split()[0] for f in FIELDS.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    kinds = [types[f.split()[1]] for f in FIELDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            columns = zip(*scan_block(block), strict=True)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {FIELDS}")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licenses that every row of the ``documents`` table names."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
