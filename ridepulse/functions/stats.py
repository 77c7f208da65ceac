"""Distributed statistics helpers.

Quantiles are exact and linearly interpolated between order statistics at
position p * (n - 1), the definition pandas and DuckDB's ``quantile_cont`` use.
Small inputs go through Spark's ``percentile`` aggregate over (value, frequency)
pairs; larger ones are narrowed down range by range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Values up to this estimated size are sorted by one task; larger inputs are narrowed down first.
ONE_TASK_BYTES = 64 << 20
#: Rank error of the estimates that narrow a range is one in so many.
ACCURACY = 10_000


def exact_quantiles(df: DataFrame, value: Column | str, probs: list[float],
                    names: list[str], one_task_bytes: int = ONE_TASK_BYTES) -> DataFrame:
    """One row with one interpolated quantile per probability (null on no values).

    Above ``one_task_bytes``, jobs run at once that count values per range and then look only into the range that holds
    the quantile, so no task gathers more than a few values, even if none repeats.
    """
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if estimated_bytes(values) > one_task_bytes:
        total = values.count()
        found = []
        for p in probs if total else []:
            place = p * (total - 1)
            low, upto = value_at(values, math.floor(place), total)
            high = low if math.ceil(place) < upto else values.where(F.col("_v") > low).agg(F.min("_v")).first()[0]
            found.append(low + (high - low) * (place - math.floor(place)))
        return df.sparkSession.createDataFrame([tuple(found or [None] * len(names))], ", ".join(f"`{n}` double" for n in names))
    counted = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.percentile(F.col("_v"), F.lit(p), F.col("_n")).alias(n) for p, n in zip(probs, names)]
    return counted.agg(*aggs)


def value_at(values: DataFrame, rank: int, total: int, few: int = 10_000) -> tuple[float, int]:
    """The value at ``rank`` (from 0) of column ``_v`` with ``total`` values, and how many are not above it.

    Each turn estimates two values around the rank and counts what lies below, at, between and above them.  The rank is
    at one of them, or the search goes on strictly between them, where only a small share of the values is left.
    """
    below, margin, v = 0, 2 / ACCURACY, F.col("_v")
    while total > few:
        share = (rank - below) / total
        around = F.array(F.lit(max(0.0, share - margin)), F.lit(min(1.0, share + margin)))
        first, last = values.agg(F.percentile_approx("_v", around, F.lit(ACCURACY)).alias("q")).first().q
        under, low, between, high = values.agg(F.count_if(v < first), F.count_if(v == first), F.count_if((v > first) & (v < last)),
                                               F.count_if((v == last) & (v > first))).first()
        start = below + under
        if not start <= rank < start + low + between + high:
            margin *= 4
        elif rank < start + low:
            return first, start + low
        elif rank >= start + low + between:
            return last, start + low + between + high
        else:
            values, below, total = values.where((v > first) & (v < last)), start + low, between
    for value, count in sorted((r._v, r["count"]) for r in values.groupBy("_v").count().collect()):
        below += count
        if rank < below:
            return value, below
    raise ValueError("the rank is beyond the last value")


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast (its size is one row by construction), so the
    large side is never shuffled.
    """
    return df.join(F.broadcast(scalars), how="left", on=F.lit(True))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (what Spark itself uses to pick joins)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return 1 << 62


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Hint a broadcast only when the estimated size is below ``max_bytes``.

    Larger inputs are returned unhinted, so the planner falls back to a shuffled
    sort-merge join (and AQE may still convert it at run time).
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
