"""Mixing sources to target weights by balanced sampling with the cube method.

A document's expected number of copies is its source's target divided by the
source's size, at most two.  The whole part is taken as it is; the fraction is
an inclusion probability.  The cube method moves these probabilities, a few at
a time, along the null space of the totals of documents and words, until they
are 0 or 1, so both totals stay what the probabilities promise.

Documents are dealt into blocks of bounded size within their source.  Each
block ends with at most two undecided documents, which meet again in fewer
blocks, until one block per source is left; the last two are settled by the
choice that misses the source's number of words the least.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.text import document_key
from ridepulse.session import ensure_checkpoint_dir, ship_package

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
BLOCK_ROWS = 4096
SEED = 17
CLOSE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times all words.  A
    target stops at ``MAX_COPIES`` times its source's size; what is over goes to the others by weight.  The global
    windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights)).cast("int"))
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = MAX_COPIES * F.col("source_size")
    # The level is the number of words per unit of weight.  Sources fill up in the order of their limit per weight.
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    levels = table.withColumn("level", (share * F.sum("source_size").over(everything)
                                        - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return levels.withColumn("top", open_level).select(
        "source", "source_size", F.when(F.col("top").isNull() | (F.col("top") * F.col("weight") > limit), limit.cast("double"))
        .otherwise(F.col("top") * F.col("weight")).alias("target"))


def flight(chances: list[float], sizes: list[float], rng: random.Random) -> list[float]:
    """Move probabilities to 0 or 1, three units at a time, keeping their sum and their sum weighted by size."""
    chances = list(chances)
    waiting = [i for i in range(len(chances) - 1, -1, -1) if CLOSE < chances[i] < 1 - CLOSE]
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            return [round(p) if p <= CLOSE or p >= 1 - CLOSE else p for p in chances]
        a, b, c = (sizes[i] for i in active)
        # The direction orthogonal to (1, 1, 1) and to the sizes; equal sizes leave two units to trade.
        step = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - chances[i] if s > 0 else chances[i]) / abs(s) for i, s in zip(active, step, strict=True) if s)
        down = min((chances[i] if s > 0 else 1 - chances[i]) / abs(s) for i, s in zip(active, step, strict=True) if s)
        move = up if rng.random() * (up + down) < down else -down
        for i, s in zip(active, step, strict=True):
            chances[i] = min(1.0, max(0.0, chances[i] + move * s))
        active = [i for i in active if CLOSE < chances[i] < 1 - CLOSE]


def land(chances: list[float], sizes: list[float]) -> list[int]:
    """Settle up to two open units so that the words taken miss their expectation the least."""
    still = [i for i, p in enumerate(chances) if CLOSE < p < 1 - CLOSE]
    wanted = sum(chances[i] * sizes[i] for i in still)
    best = min(range(1 << len(still)), key=lambda pick: abs(wanted - sum(sizes[i] for k, i in enumerate(still) if pick >> k & 1)))
    out = [round(p) for p in chances]
    for k, i in enumerate(still):
        out[i] = best >> k & 1
    return out


def decide(units: DataFrame) -> DataFrame:
    """``units`` (``doc_key, source, size, chance``) with ``chance`` settled to 0 or 1, balanced within each source.

    The same units give the same choice, in whatever order and however often tasks run.
    """
    ship_package(units.sparkSession)
    columns = "doc_key long, source string, size long, chance double, block long"

    def settle(last: bool):
        def run(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values("doc_key", ignore_index=True)
            rng = random.Random(f"{SEED}:{frame.doc_key[0]}:{len(frame)}")
            sizes = frame["size"].astype(float).tolist()
            chances = flight(frame.chance.tolist(), sizes, rng)
            frame["chance"] = [float(p) for p in (land(chances, sizes) if last else chances)]
            return frame
        return run

    open_units, settled = units, []
    while True:
        most = open_units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-most // BLOCK_ROWS)
        dealt = open_units.select("doc_key", "source", "size", "chance",
                                  F.pmod(F.xxhash64("doc_key", F.lit(blocks)), F.lit(max(blocks, 1))).alias("block"))
        done = dealt.groupBy("source", "block").applyInPandas(settle(blocks <= 1), columns).drop("block")
        if blocks <= 1:
            settled.append(done)
            break
        done = done.checkpoint()
        settled.append(done.where("chance in (0, 1)"))
        open_units = done.where("chance not in (0, 1)")
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``doc_id, doc_key, size, source_size, target, copies`` for each row of ``docs``.

    ``size`` is the text's number of words (null: 0).  Rows that repeat an id, a text and a source share one
    decision.  Documents without words are sampled like the others and add no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long")
    sized = docs.select("doc_id", F.xxhash64(document_key(docs), "source").alias("doc_key"), "source", size.alias("size")).checkpoint()
    targets = source_targets(sized, weights, share).checkpoint()
    whole = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(share))
    rated = whole.withColumn("expected", copies).withColumn("least", F.floor("expected"))
    units = (rated.groupBy("doc_key", "source").agg(F.sum("size").alias("size"), F.first(F.col("expected") - F.col("least")).alias("chance")))
    chosen = decide(units).select("doc_key", F.col("chance").cast("long").alias("more"))
    return rated.join(chosen, "doc_key").select(
        "doc_id", "doc_key", "size", "source_size", "target", (F.col("least") + F.col("more")).alias("copies"))


def apply_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``docs`` as often as the mix takes them: rows are left out, kept or repeated."""
    copies = mix(docs, weights, share).dropDuplicates(["doc_key"]).select(F.col("doc_key").alias("mix_key"), F.col("copies").alias("mix_copies"))
    keyed = docs.withColumn("mix_key", F.xxhash64(document_key(docs), "source"))
    return (keyed.join(copies, "mix_key").where("mix_copies > 0")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select(*docs.columns))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """What the mix takes of every row of the ``documents`` table."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
