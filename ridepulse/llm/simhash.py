"""Near-duplicate groups by SimHash fingerprints and pigeonring filtering.

A document's 64-bit fingerprint has a bit set where more than half of the XXH64
hashes of its word shingles have it.  Two fingerprints are linked at up to
``max_bits`` differing bits.  Cut into ``max_bits + 1`` segments on a ring, a
linked pair must have a segment from which every chain of l consecutive
segments differs in at most ``l * max_bits / segments`` bits.  The first two
steps of such a chain are the search key (one equal segment, and an equal part
of the next one), the longer ones prune the pairs of a bucket, and only what
is left gets the full bit count.

Equal fingerprints are merged before the search, and a bucket yields links that
connect its groups rather than all its pairs, so large groups of near copies
cost links in proportion to their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridepulse.llm.components import components
from ridepulse.llm.text import Block, blocks, with_plain_names
from ridepulse.session import ensure_checkpoint_dir, saved_table, ship_package

SEED = 42
BITS = 64
#: Buckets up to this size are compared by shifted arrays, larger ones by growing groups.
SMALL_BUCKET = 32
#: For each byte value, its eight bits in eight byte lanes of one integer.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64)[:, 0]


def block_fingerprints(block: Block, shingle_words: int) -> np.ndarray:
    """One unsigned fingerprint for each document of the block; zero for a document without words."""
    joined, begin, stop, first = block.joined()
    counts = np.diff(first)
    out = np.zeros(len(counts), dtype=np.uint64)
    if not len(begin):
        return out
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), shingles)
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    head = first[row] + np.arange(len(row)) - bounds[row]
    tail = np.minimum(head + shingle_words, first[row + 1]) - 1
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(begin[head].tolist(), stop[tail].tolist(), strict=True)),
                         dtype=np.uint64, count=len(row))
    # Bits are counted in byte lanes over runs of up to 255 shingles, then summed per document.
    runs = -(-shingles // 255)
    run_row = np.repeat(np.arange(len(counts)), runs)
    run_bounds = np.concatenate(([0], np.cumsum(runs)))
    run_start = bounds[run_row] + 255 * (np.arange(len(run_row)) - run_bounds[run_row])
    filled = np.flatnonzero(shingles)
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    for byte in range(8):
        lanes = np.add.reduceat(LANES[columns[:, byte]], run_start).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(lanes.astype(np.int64), run_bounds[filled], axis=0)
        ones = np.packbits(2 * totals > shingles[filled][:, None], axis=1, bitorder="little")[:, 0]
        out[filled] |= ones.astype(np.uint64) << np.uint64(8 * byte)
    return out


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long column."""
    ship_package(docs.sparkSession)
    fields = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            marks = pa.array(block_fingerprints(block, shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([*block.rows.columns, marks], names=[*block.rows.schema.names, name])

    return fields.mapInArrow(run, StructType([*fields.schema.fields, StructField(name, LongType())]))


def segment_bounds(max_bits: int) -> list[tuple[int, int]]:
    """Start bit and width of the ``max_bits + 1`` segments."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _mask(start: int, width: int) -> int:
    return ((1 << width) - 1) << start


def chain_keys(max_bits: int) -> list[int]:
    """Bit masks of the search keys; a linked pair agrees on at least one of them.

    Key ``i * parts + j`` covers segment i and part j of the next one.  A chain of two may differ in
    ``2 * max_bits // segments`` bits, so with one part more than that, some part is equal.
    """
    segments = segment_bounds(max_bits)
    m = len(segments)
    if m == 1:
        return [_mask(0, BITS)]
    parts = 2 * max_bits // m + 1
    masks = []
    for i in range(m):
        start, width = segments[(i + 1) % m]
        cuts = [start + width * j // parts for j in range(parts + 1)]
        masks += [_mask(*segments[i]) | _mask(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return masks


def within_chain(differing: np.ndarray, first: int, max_bits: int) -> np.ndarray:
    """Indices of the XOR patterns whose chains from segment ``first`` keep every budget up to the full count."""
    segments = segment_bounds(max_bits)
    m, left, mask = len(segments), np.arange(len(differing)), 0
    for length in range(1, m + 1):
        mask |= _mask(*segments[(first + length - 1) % m])
        bits = np.bitwise_count(differing[left] & np.uint64(mask))
        left = left[bits <= length * max_bits // m]
    return left


def bucket_links(keys: np.ndarray, which: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked within each bucket; ``which`` is the number of the key's mask."""
    order = np.lexsort((marks, keys, which))
    keys, which, marks = keys[order], which[order], marks[order]
    edge = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (which[1:] != which[:-1]))))
    size = np.diff(np.append(edge, len(keys)))
    parts = max(1, len(chain_keys(max_bits)) // (max_bits + 1))
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    small = np.repeat(np.where(size <= SMALL_BUCKET, size, 0), size)
    rank = np.arange(len(keys)) - np.repeat(edge, size)
    for shift in range(1, int(small.max(initial=1))):
        a = np.flatnonzero(rank + shift < small)
        for segment in range(max_bits + 1):
            pick = a[which[a] // parts == segment]
            good = pick[within_chain(marks[pick] ^ marks[pick + shift], segment, max_bits)]
            left.append(marks[good])
            right.append(marks[good + shift])
    for k in np.flatnonzero(size > SMALL_BUCKET):
        rest, segment = marks[edge[k]:edge[k] + size[k]], int(which[edge[k]]) // parts
        while len(rest):
            front, rest = [rest[0]], rest[1:]
            while front and len(rest):
                near = within_chain(rest ^ front[-1], segment, max_bits)
                mark = front.pop()
                left.append(np.full(len(near), mark))
                right.append(rest[near])
                front += list(rest[near])
                rest = np.delete(rest, near)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(marks: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``) that connect all pairs within ``max_bits``."""
    ship_package(marks.sparkSession)
    masks = [m - (1 << 64) if m >> 63 else m for m in chain_keys(max_bits)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(masks)]))
    keyed = (marks.select("fingerprint").distinct().select("fingerprint", keys.alias("k"))
             .select("k.which", "k.key", "fingerprint").repartition("which", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            which, key, mark = (table.column(i).to_numpy() for i in range(3))
            a, b = bucket_links(key, which, mark.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return keyed.mapInArrow(run, "a long, b long").distinct()


def fingerprint_groups(marks: DataFrame, max_bits: int = 4) -> DataFrame:
    """``fingerprint, component_id`` from rows of ``doc_id, fingerprint``: the smallest id of the linked documents."""
    least = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = components(fingerprint_links(marks, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.join(ids, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links, the document's own included.  Texts that are
    null, empty or blank have fingerprint zero and are linked like any other.  Null ids are not candidates for
    the smallest id; a group of only such rows has a null component.  Repeated rows are separate members.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    groups = fingerprint_groups(marks, max_bits)
    return marks.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id (a null id if there is no other).

    Rows that share this id are ordered by a hash of all their columns but maps, and rows that are equal there count as
    one.  Null and empty texts form one group with all others of fingerprint zero.  An empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain, own = with_plain_names(docs, "doc_id", "text")
    row = F.xxhash64(*[name for name, kind in plain.dtypes if "map<" not in kind])
    marked = saved_table(with_fingerprint(plain.withColumn("row", row), shingle_words), "fingerprints")
    groups = fingerprint_groups(marked.select("doc_id", "fingerprint"), max_bits)
    least = (marked.select("doc_id", "fingerprint", "row").join(groups, "fingerprint")
             .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("root").agg(F.min(F.struct("row", "fingerprint")).alias("first")).select("first.row", "first.fingerprint"))
    # Joined by row, copies of one text don't meet in one task.
    return marked.join(least, ["row", "fingerprint"]).dropDuplicates(["row", "fingerprint"]).select(*own)


def simhash_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: four-word shingles, up to four differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
