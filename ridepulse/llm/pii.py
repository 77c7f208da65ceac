"""Personal data by form and by learnt context.

Addresses, card and phone numbers are found by their form.  They also are the
seeds of a bootstrapped extraction: the words before them are lexical patterns,
and the text pieces with digits or an at sign that such words introduce are
instances.  Patterns and instances form a graph that Spark scores in turns: a
pattern is as reliable as the instances it introduces, an instance as the best
pattern that introduces it.  Reliable patterns then point out identifiers that
no form covers, such as a customer number after the same words.  What they
introduce is trusted a little less and may make further patterns reliable, until
no new one is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.spans import SPAN, SPANS, count_of, listed
from ridepulse.session import ensure_checkpoint_dir, ship_package

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "context")
TURNS = 3
#: A pattern is used if it introduces at least so many different instances, with at least this reliability.
LEAST_INSTANCES = 5
LEAST_SCORE = 0.8

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
SPACE = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Amounts, such as 60,000, $1.50 or 12.5%, identify nobody.
AMOUNT = re.compile(r"[^\w]*(?:[0-9]{1,3}(?:[,.][0-9]{3})+(?:[.,][0-9]+)?|[0-9]+[.,][0-9]+)[^\w]*")
OCCURRENCE = "struct<pattern:string,instance:string,start:int,end:int,seed:boolean>"
OCCURRENCES = pa.list_(pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_())]))


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each at sign is looked at once, so long runs of letters cost no more than others."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data by form: leftmost matches that do not overlap within a kind; failing ones are dropped."""
    found = [("email", *span) for span in emails(text)]
    if not MARK.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


def words_before(text: str, end: int) -> list[str]:
    """The last two words that end before ``end``, as a whole, however long they are."""
    size = 60
    while True:
        # Of three words in sight, the last two are whole.
        words = text[max(0, end - size):end].split()
        if len(words) > 2 or size >= end:
            return words[-2:]
        size *= 4


def occurrences(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, str, int, int, bool]]:
    """Pieces with a digit or an at sign after two words: the words, the piece, its place and whether its form is known."""
    out, upto, known = [], 0, sorted(known, key=lambda s: s[1])
    mark, k, words = MARK.search(text), 0, []
    while mark:
        # The piece around the mark, and the two words before it.
        begin = mark.start()
        while begin > upto and not SPACE.match(text[begin - 1]):
            begin -= 1
        end = WORD.match(text, begin).end()
        while k < len(known) and known[k][2] <= begin:
            k += 1
        seed = k < len(known) and known[k][1] < end
        if seed:
            end = max(end, known[k][2])
        words = words_before(text, begin)
        if len(words) == 2 and end - begin >= 5 and (seed or not AMOUNT.fullmatch(text, begin, end)) and not any(MARK.search(w) for w in words):
            out.append((" ".join(words).lower(), text[begin:end], begin, end, seed))
        upto = end
        mark = MARK.search(text, end)
    return out


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, base, found`` for each row: spans by form, and pieces in their context."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [base_spans(t) for t in texts]
            found = [occurrences(t, b) for t, b in zip(texts, base, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, SPANS), pa.array(found, OCCURRENCES)],
                                             names=["doc_id", "base", "found"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base array<{SPAN}>, found array<{OCCURRENCE}>")


def score_patterns(edges: DataFrame, turns: int = TURNS) -> DataFrame:
    """``pattern, score, instances`` from distinct ``pattern, instance, trust``.

    In each turn a pattern gets the mean score of its instances, and an instance without trust of its own the score of
    its best pattern.  The first turn counts such instances as 0.
    """
    scored = edges.select("pattern", "instance", "trust", F.col("trust").alias("score"))
    for _ in range(turns - 1):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("p"))
        best = scored.join(patterns, "pattern").groupBy("instance").agg(F.max("p").alias("best"))
        scored = scored.join(best, "instance").select(
            "pattern", "instance", "trust", F.when(F.col("trust") > 0, F.col("trust")).otherwise(F.col("best")).alias("score")).checkpoint()
    return scored.groupBy("pattern").agg(F.avg("score").alias("score"), F.count("*").alias("instances"))


def reliable_patterns(edges: DataFrame) -> DataFrame:
    """``pattern, score`` of all reliable patterns, from distinct ``pattern, instance, seed``.

    Seeds are trusted fully.  What a reliable pattern introduces is trusted as far as the pattern was when it became
    reliable, and may make further patterns reliable; this repeats until none is added.  Trust thus falls with each step
    from the seeds.
    """
    known, before = edges.select("pattern", "instance", F.col("seed").cast("double").alias("trust")).checkpoint(), 0
    while True:
        # Patterns that introduce nothing known have score 0.
        reached = known.where("trust > 0").select("pattern").distinct()
        patterns = score_patterns(known.join(reached, "pattern")).where(
            (F.col("score") >= LEAST_SCORE) & (F.col("instances") >= LEAST_INSTANCES)).select("pattern", "score").checkpoint()
        now = patterns.count()
        if now == before:
            return patterns
        before = now
        taught = known.join(patterns, "pattern").groupBy("instance").agg(F.max("score").alias("taught"))
        known = known.join(taught, "instance", "left").select(
            "pattern", "instance", F.when(F.col("trust") > 0, F.col("trust")).otherwise(F.coalesce("taught", F.lit(0.0))).alias("trust")).checkpoint()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for each row of ``docs``: spans by form, and those with what reliable patterns introduce.

    Null and empty texts have no spans; repeated rows are reported each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = scan(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    each = found.select("row", F.explode("found").alias("o")).select("row", "o.*")
    edges = each.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    new = (each.where("not seed").join(reliable_patterns(edges).select("pattern"), "pattern").groupBy("row")
           .agg(F.collect_list(F.struct(F.lit("context").alias("kind"), "start", "end")).alias("new")))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(new, "row", "left").select("doc_id", "base", F.concat("base", F.coalesce("new", none)).alias("spans"))


def personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data of every row of the ``documents`` table, counted by kind and listed as spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in BASE],
                        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"), listed(F.col("spans"), KINDS).alias("spans"))
