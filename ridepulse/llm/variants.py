"""Spelling variants: words of one letter's difference, found by pivotal grams, and the form they are variants of.

Of two words that differ by one inserted, deleted or replaced letter, the edit
touches at most one of two grams (pairs of neighbouring letters) of a word that
share no letter.  So each word picks two such pivots among its rarest grams by
dynamic programming, and other words are searched for them in their gram
prefixes: their three rarest grams, which must hold an untouched pivot if they
reach as far as those of the first word.

The edit stands to the right of the untouched pivot or to its left.  All letters
up to the pivot, or all from it on, are then equal, which fixes its position, and
of the letters on the other side, one half is equal too.  Pivots and prefixes
are joined on the equal letters, so even a gram that most words have makes few
candidates.  The edit distance of each candidate is verified.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.text import LOWER, Block, blocks
from ridepulse.session import ensure_checkpoint_dir, ship_package

#: Runs whose checksum this number divides lose one letter, so that every corpus has a few known misspellings.
SLIP = 199
LEAST_LETTERS = 6
LEAST_TIMES = 5
#: A variant's form comes at least so many times as often.
FORM_TIMES = 5
#: Lead byte of the letters from U+00C0 to U+00FF.
LEAD = 0xC3
GRAM_PREFIX = 3

_polynomial = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _polynomial = np.where(_polynomial & 1, np.uint32(0xEDB88320) ^ _polynomial >> 1, _polynomial >> 1)
CRC_OF_BYTE = _polynomial
_RANDOM = np.random.default_rng(20250117)
LETTER_HASH = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of a block in lower case, where each run of letters starts (one more entry), and its document."""
    data, bounds = block.data, block.bounds
    # A letter is A to Z, a to z, or the lead byte with the byte after it.
    lead = data == LEAD
    letter = lead | ((LOWER[data] >= 97) & (LOWER[data] <= 122))
    letter[1:] |= lead[:-1]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    starts = np.flatnonzero(letter & (first[:-1] | ~np.concatenate(([False], letter[:-1]))))
    place = np.concatenate(([0], np.cumsum(letter)))
    owner = np.searchsorted(bounds, starts, side="right") - 1
    return LOWER[data[letter]], np.append(place[starts], place[-1]), owner


def checksums(letters: np.ndarray, starts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each run, continued from the checksum of what stands ``before`` it; all runs advance a byte at a time."""
    crc, sizes = before ^ np.uint32(0xFFFFFFFF), np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    crc, at, longest = crc[order], starts[:-1][order], -sizes[order]
    for step in range(int(sizes.max(initial=0))):
        still = np.searchsorted(longest, -step)
        crc[:still] = CRC_OF_BYTE[(crc[:still] ^ letters[at[:still] + step]) & 0xFF] ^ crc[:still] >> 8
    out = np.empty_like(crc)
    out[order] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``word, n``: how often each run of letters comes, of those long and frequent enough; see ``SLIP``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            letters, starts, owner = runs(block)
            ids = [zlib.crc32(b"%d:" % (i or 0)) for i in block.rows.column("doc_id").to_pylist()]
            crc = checksums(letters, starts, np.array(ids, dtype=np.uint32)[owner])
            slips = np.flatnonzero(crc % SLIP == 0)
            words = pa.StringArray.from_buffers(len(owner), pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(letters))
            slipped: Counter[str] = Counter()
            for word, h in zip(words.take(pa.array(slips)).to_pylist(), crc[slips].tolist(), strict=True):
                slipped[word[:h % len(word)] + word[h % len(word) + 1:]] += 1
            kept = np.ones(len(owner), dtype=bool)
            kept[slips] = False
            counts = words.filter(pa.array(kept)).value_counts()
            every = pa.concat_arrays([counts.field(0), pa.array(slipped.keys(), pa.string())])
            n = pa.concat_arrays([counts.field(1), pa.array(slipped.values(), pa.int64())])
            long = pc.greater_equal(pc.utf8_length(every), least_letters)
            yield pa.RecordBatch.from_arrays([every.filter(long), n.filter(long)], names=["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def gram_order(words: DataFrame) -> np.ndarray:
    """The place of each gram, from rare to frequent; grams of two letters are at most 65,536, whatever the number of words."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2))))
    rows = words.select(gram.alias("gram")).groupBy("gram").count().collect()
    order = np.zeros(1 << 16, dtype=np.int64)
    for place, row in enumerate(sorted(rows, key=lambda r: (r["count"], r.gram))):
        one, two = row.gram.encode("latin-1")
        order[one << 8 | two] = place + 1
    return order


def pivots(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length, given by the places of their grams in the order: which grams are pivots, which the prefix, and its last place.

    The prefix has the rarest grams, with all that are as rare as the last of them.  The pivots are the two grams of the
    prefix that share no letter and have the smallest sum of places.
    """
    last = np.sort(places, axis=1)[:, GRAM_PREFIX - 1]
    prefix = places <= last[:, None]
    cost = np.where(prefix, places, 1 << 40)
    # The best first pivot up to each gram; the second follows two letters later.
    best = np.minimum.accumulate(cost, axis=1)
    second = np.argmin(best[:, :-2] + cost[:, 2:], axis=1) + 2
    rows = np.arange(len(places))
    first = np.argmax(cost == best[rows, second - 2][:, None], axis=1)
    chosen = np.zeros_like(prefix)
    chosen[rows, first] = chosen[rows, second] = True
    return chosen, prefix, last


def equal_letters(letters: np.ndarray, row: np.ndarray, gram: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``row, key`` of what a word must share with a near word if the gram at ``gram`` is untouched.

    ``letters`` has words of one length, and a near word may be as long, one shorter or one longer.  With ``least`` letters
    in the shorter of the two beyond the gram, either the first half of these is equal, or the last ``least - half`` are.
    """
    size = letters.shape[1]
    powers = np.multiply.accumulate(np.full(size + 1, ODD))
    hashed = LETTER_HASH[letters]
    # Hashes of the first letters count places from the left, those of the last letters from the right.
    head = np.concatenate((np.zeros((len(letters), 1), np.uint64), np.cumsum(hashed * powers[:size], axis=1)), axis=1)
    tail = np.concatenate((np.zeros((len(letters), 1), np.uint64), np.cumsum(hashed[:, ::-1] * powers[:size], axis=1)), axis=1)
    for shorter in (0, 1):
        for right in (False, True):
            least = (size - gram - 2 if right else gram) - shorter
            there = np.flatnonzero(least >= 0)
            r, g, m = row[there], gram[there], least[there]
            half = m // 2
            # The edit is to the right: all up to the gram is equal.  To the left: all from the gram on is.
            sides = ((g + 2 + half, np.zeros_like(g)), (g + 2, m - half)) if right else ((half, size - g), (np.zeros_like(g), size - g + m - half))
            for kind, (front, back) in enumerate(sides):
                key = head[r, front] * ODD ^ tail[r, back] ^ (m * 4 + 2 * right + kind).astype(np.uint64) * powers[2]
                yield r, (key ^ key >> np.uint64(32)) * ODD


def near_keys(words: DataFrame, order: np.ndarray) -> DataFrame:
    """``key, pivot, last, word, n``: the keys of each word's pivots and of its gram prefix, and the place of the prefix's last gram."""
    shared = words.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.array([w.encode("latin-1") for w in batch.column("word").to_pylist()], dtype=object)
            sizes = np.array(list(map(len, spelled)), dtype=np.int64)
            for size in np.unique(sizes):
                where = np.flatnonzero(sizes == size)
                letters = np.frombuffer(b"".join(spelled[where]), dtype=np.uint8).reshape(-1, size)
                *marks, last = pivots(shared.value[letters[:, :-1].astype(np.int64) << 8 | letters[:, 1:]])
                for pivot, mark in zip((True, False), marks, strict=True):
                    rows, keys = zip(*equal_letters(letters, *np.nonzero(mark)), strict=True)
                    rows, keys = np.concatenate(rows), np.concatenate(keys).view(np.int64)
                    picked = batch.take(pa.array(where[rows]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.repeat(pivot, len(keys)), pa.array(last[rows]), *picked.columns],
                                                     names=["key", "pivot", "last", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "key long, pivot boolean, last long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for all ordered pairs of ``words`` (``word, n``) that differ by exactly one edit.

    Words are distinct, of at least four letters up to U+00FF, and must be the same each time they are read.
    """
    ensure_checkpoint_dir(words.sparkSession)
    ship_package(words.sparkSession)
    keys = near_keys(words, gram_order(words))
    # An untouched pivot stands in the other word's prefix if that reaches as far in the order of grams.
    found = (keys.where("pivot").alias("p").join(keys.where("not pivot").alias("q"), "key")
             .where((F.col("p.last") <= F.col("q.last")) & (F.col("p.word") != F.col("q.word")) & (F.levenshtein("p.word", "q.word", 1) == 1)))
    both = F.explode(F.array(*[F.struct(F.col(f"{a}.word").alias("word"), F.col(f"{b}.word").alias("other"), F.col(f"{b}.n").alias("other_n"))
                               for a, b in ("pq", "qp")]))
    return found.select(both.alias("x")).select("x.*").distinct()


def group_variants(words: DataFrame, form_times: int = FORM_TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``).

    A word's form is its most frequent near word (of equals, the first in code point order), if that comes at least
    ``form_times`` times as often, else null.  Its root is the last word reached over forms.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    near = words.join(best, "word", "left")
    form_n = F.when(-F.col("best.less") >= form_times * F.col("n"), -F.col("best.less"))
    formed = near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form_n.alias("form_n"),
                         F.when(form_n.isNotNull(), F.col("best.form")).alias("form")).checkpoint()
    # Forms become more frequent with every step, so their chains are short; each turn doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.select("word", "root")
        if not further.where("moved").limit(1).count():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark, data_dir: str) -> DataFrame:
    """Words of the ``documents`` table with the form and the root that each is a variant of."""
    ensure_checkpoint_dir(spark)
    return group_variants(count_words(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint())
