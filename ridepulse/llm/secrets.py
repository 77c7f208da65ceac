"""Secret scans with multipart credential linking.

Strong secrets are reported wherever they stand.  Weak candidates, such as an
account name, a short password or an endpoint, are ordinary text on their own.
An identifier and a credential (who and what) are reported when they stand
within ``SCOPE`` characters of each other, and an endpoint (where) when both
stand as near to it.

The interval join behind this runs on cells of the scope's width: each cell
keeps the first and last place of each kind of part, and a candidate looks at
its own and the two neighbouring cells.  That answers whether a partner is in
reach exactly, and never builds pairs, however many parts a document has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.spans import SPAN, SPANS, count_of, in_order, listed
from ridepulse.llm.text import document_key
from ridepulse.session import ensure_checkpoint_dir, ship_package

BASE = ("assign", "access", "hex")
PARTS = ("identifier", "credential", "endpoint")
KINDS = BASE + PARTS
SCOPE = 400
MASK = "[SECRET]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Where a name's last part begins: ``PASSWORD`` in ``DB_PASSWORD``, ``dbPassword`` and ``PGPASSWORD``, but not ``host`` in ``ghost``.
PART = r"(?:(?<![A-Za-z0-9])(?:db|pg)?|(?-i:(?<=[a-z0-9])(?=[A-Z])))"
#: Names before ``=`` or ``:`` that mark a part, and its value.
WEAK = {
    "identifier": re.compile(
        PART + r"""(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|access_?(?:key_?)?id)["']?\x20?[:=]\x20?["']?([\w.@+-]{3,})""", re.I | re.A),
    "credential": re.compile(
        PART + r"""(?:password|passwd|pwd|pass(?:phrase)?|secret(?:_?key)?|token|api_?key|private_?key|client_?secret|(?:secret_?)?access_?key)["']?\x20?[:=]\x20?["']?([^\s"',;]{4,})""", re.I | re.A),
    "endpoint": re.compile(
        PART + r"""(?:host(?:name)?|server|endpoint|url|jdbc|dsn)["']?\x20?[:=]\x20?["']?([\w./:@?&=%+-]{4,})""", re.I | re.A),
}
#: User, password and host inside an address, as in ``https://user:password@host``.
ADDRESS = re.compile(r"://([^\s:/@]+):([^\s/@]+)@([\w.-]+)")
#: The parts that a strong secret stands for when candidates look for partners.
STANDS_FOR = {"assign": "credential", "hex": "credential", "access": "identifier"}


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets by their form alone: leftmost matches that do not overlap within a kind; short ones are dropped."""
    found = []
    if ASSIGN_WORDS.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def weak_spans(text: str) -> list[tuple[str, int, int]]:
    """Values that may be parts of a credential."""
    if "=" not in text and ":" not in text:
        return []
    found = [(kind, *m.span(1)) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    if "://" in text:
        found += [(kind, *m.span(i)) for m in ADDRESS.finditer(text) for i, kind in enumerate(PARTS, 1)]
    return found


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, strong, weak`` for each row: arrays of spans in the whole text (null: empty)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [pa.array([f(t) for t in texts], type=SPANS) for f in (strong_spans, weak_spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc_key"), *spans],
                                             names=["doc_id", "doc_key", "strong", "weak"])

    keyed = docs.select("doc_id", document_key(docs).alias("doc_key"), "text")
    return keyed.mapInArrow(run, f"doc_id long, doc_key long, strong array<{SPAN}>, weak array<{SPAN}>")


def _reaches(part: str) -> Column:
    """Whether a part of this kind stands within the scope of the candidate; cells hold its first and last place."""
    near = lambda cell: F.coalesce((F.col(f"{cell}.{part}_first") <= F.col("start") + SCOPE)
                                   & (F.col(f"{cell}.{part}_last") >= F.col("start") - SCOPE), F.lit(False))
    return near("own") | near("before") | near("after")


def link_parts(found: DataFrame) -> DataFrame:
    """``doc_key, linked``: identifiers and credentials within the scope of each other, and endpoints within that of both.

    ``found`` has the columns of ``scan``.  Rows with the same key have the same text and count once.
    """
    strong = F.transform("strong", lambda s: F.struct(F.element_at(F.create_map(
        *[F.lit(x) for pair in STANDS_FOR.items() for x in pair]), s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    some = found.where(F.size("weak") > 0)
    parts = some.select("doc_key", F.explode(F.concat("weak", strong)).alias("s")).select("doc_key", "s.*")
    cell = F.floor(F.col("start") / SCOPE).cast("long")
    places = [f(F.when(F.col("kind") == p, F.col("start"))).alias(f"{p}_{name}")
              for p in PARTS for f, name in ((F.min, "first"), (F.max, "last"))]
    cells = parts.groupBy("doc_key", cell.alias("cell")).agg(*places)
    summary = F.struct(*[F.col(f"{p}_{end}") for p in PARTS for end in ("first", "last")])
    # Each cell's summary goes to the candidates of its own cell and of both neighbours.
    sent = cells.select("doc_key", F.explode(F.array(*[
        F.struct((F.col("cell") + step).alias("cell"), F.lit(side).alias("side"), summary.alias("places"))
        for step, side in ((0, "own"), (1, "before"), (-1, "after"))])).alias("x")).select("doc_key", "x.*")
    around = sent.groupBy("doc_key", "cell").agg(*[
        F.max(F.when(F.col("side") == side, F.col("places"))).alias(side) for side in ("own", "before", "after")])
    candidates = some.select("doc_key", F.explode("weak").alias("s")).select("doc_key", "s.*").distinct().withColumn("cell", cell)
    needed = {"identifier": ["credential"], "credential": ["identifier"], "endpoint": ["identifier", "credential"]}
    complete = F.lit(False)
    for part, partners in needed.items():
        complete = complete | reduce(and_, map(_reaches, partners), F.col("kind") == part)
    return (candidates.join(around, ["doc_key", "cell"]).where(complete).groupBy("doc_key")
            .agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, strong, spans`` for each row of ``docs``: all strong secrets, and with them the linked parts.

    Null and empty texts have no spans; repeated rows are reported each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = scan(docs).checkpoint()
    none = F.array().cast(f"array<{SPAN}>")
    return (found.join(link_parts(found), "doc_key", "left")
            .select("doc_id", "doc_key", "strong", F.concat("strong", F.coalesce("linked", none)).alias("spans")))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span replaced by a mark and ``n_chars`` set to the new length; no row is dropped."""
    spans = (find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_key"])
             .select(F.col("doc_key").alias("mask_key"), F.col("spans").alias("mask_spans")))
    text = F.col("text")
    # From left to right: keep the text up to each span, then skip to its end; overlapping spans share one mark.
    state = F.aggregate(
        in_order(F.col("mask_spans"), KINDS), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(MASK)))
            .otherwise(s["out"]).alias("out"), F.greatest(s["at"], x["end"]).alias("at")))
    joined = docs.withColumn("mask_key", document_key(docs)).join(spans, "mask_key", "left").withColumn("mask_state", state)
    masked = F.when(F.col("mask_spans").isNull(), text).otherwise(F.concat(
        F.col("mask_state.out"), F.substring(text, F.col("mask_state.at") + 1, F.length(text))))
    changed = {"text": masked}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("mask_spans").isNull(), F.col("n_chars")).otherwise(F.length(masked).cast("long"))
    return joined.withColumns(changed).select(*docs.columns)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every row of the ``documents`` table, counted by kind and listed as spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[count_of(F.col("strong"), k).alias(f"n_{k}") for k in BASE],
        F.sha2(listed(F.col("strong"), KINDS), 256).alias("base_sha256"), listed(F.col("spans"), KINDS).alias("spans"))
