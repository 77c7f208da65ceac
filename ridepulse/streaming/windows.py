"""Event-time windows and sessions over ride events, for batch or streaming input.

Every function accepts a batch or a streaming DataFrame.  On a stream, an
event-time watermark is applied first (20 seconds by default) and the result
is meant for append mode: a window is emitted once the watermark passes its
end, and the final output equals the batch result over the same rows.

Batch sessions are computed on time buckets one gap wide.  Two rows of the
same bucket are less than one gap apart, so a session never splits inside a
bucket; rows are pre-aggregated per (key, bucket) and only the buckets of one
key are ordered.  A very busy key (a corporate account) therefore costs its
number of buckets - bounded by the calendar - rather than its number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import (
    CANCELED_BY_DRIVER, CANCELED_BY_USER, COMPLETED, DRIVER_RATED, REQUESTED, USER_RATED, epoch_micros,
    is_type,
)

DEFAULT_WATERMARK = "20 seconds"


def with_watermark(df: DataFrame, delay: str = DEFAULT_WATERMARK, ts: str = "timestamp") -> DataFrame:
    """Apply an event-time watermark to a stream; batch input is returned unchanged."""
    return df.withWatermark(ts, delay) if df.isStreaming else df


def _windowed(df: DataFrame, duration: str, slide: str | None, aggs: dict, watermark: str) -> DataFrame:
    """Aggregate ``aggs`` (name -> expression) per epoch-aligned, half-open event-time window."""
    src = with_watermark(df, watermark)
    w = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    return (src.groupBy(w.alias("w")).agg(*[e.alias(n) for n, e in aggs.items()])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs))


def window_requests(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Request rows per 60-minute tumbling window."""
    return _windowed(events.where(is_type(REQUESTED)), "60 minutes", None,
                     {"requests": F.count(F.lit(1))}, watermark)


WINDOW_REQUESTS_SQL = """
SELECT time_bucket(INTERVAL 60 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 60 MINUTE, "timestamp") + INTERVAL 60 MINUTE AS window_end, count(*) AS requests
FROM ride_events WHERE event_type = 'RIDE_REQUESTED' GROUP BY 1, 2
"""


def window_completions(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Completed rows per 1-minute tumbling window."""
    return _windowed(events.where(is_type(COMPLETED)), "1 minute", None,
                     {"completions": F.count(F.lit(1))}, watermark)


WINDOW_COMPLETIONS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end, count(*) AS completions
FROM ride_events WHERE event_type = 'RIDE_COMPLETED' GROUP BY 1, 2
"""


def window_cancellations(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """User and driver cancellation rows per 5-minute window of all events."""
    return _windowed(events, "5 minutes", None,
                     {"user_cancellations": F.count_if(is_type(CANCELED_BY_USER)),
                      "driver_cancellations": F.count_if(is_type(CANCELED_BY_DRIVER))}, watermark)


WINDOW_CANCELLATIONS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (WHERE event_type = 'RIDE_CANCELED_BY_USER') AS user_cancellations,
       count(*) FILTER (WHERE event_type = 'RIDE_CANCELED_BY_DRIVER') AS driver_cancellations
FROM ride_events GROUP BY 1, 2
"""


def window_avg_duration(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Mean actual duration of completed rows per 5-minute window."""
    return _windowed(events.where(is_type(COMPLETED)), "5 minutes", None,
                     {"avg_duration_minutes": F.avg(F.col("ride_details.actual_duration_minutes").cast("double"))},
                     watermark)


WINDOW_AVG_DURATION_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       avg(ride_details.actual_duration_minutes::DOUBLE) AS avg_duration_minutes
FROM ride_events WHERE event_type = 'RIDE_COMPLETED' GROUP BY 1, 2
"""


def window_avg_surge(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Mean surge multiplier of all rows per 5-minute window."""
    return _windowed(events, "5 minutes", None,
                     {"avg_surge": F.avg(F.col("ride_details.surge_multiplier").cast("double"))}, watermark)


WINDOW_AVG_SURGE_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       avg(ride_details.surge_multiplier::DOUBLE) AS avg_surge
FROM ride_events GROUP BY 1, 2
"""


def window_revenue(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Sum of completed fares per 5-minute window (null when all are null)."""
    return _windowed(events.where(is_type(COMPLETED)), "5 minutes", None,
                     {"revenue": F.sum(F.col("ride_details.total_fare").cast("double"))}, watermark)


WINDOW_REVENUE_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       sum(ride_details.total_fare::DOUBLE) AS revenue
FROM ride_events WHERE event_type = 'RIDE_COMPLETED' GROUP BY 1, 2
"""


def window_ratings(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Mean ratings given by users and by drivers over rating rows per 5-minute window."""
    return _windowed(events.where(is_type(USER_RATED, DRIVER_RATED)), "5 minutes", None,
                     {"avg_user_to_driver": F.avg(F.col("ratings.user_to_driver_rating").cast("double")),
                      "avg_driver_to_user": F.avg(F.col("ratings.driver_to_user_rating").cast("double"))},
                     watermark)


WINDOW_RATINGS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       avg(ratings.user_to_driver_rating::DOUBLE) AS avg_user_to_driver,
       avg(ratings.driver_to_user_rating::DOUBLE) AS avg_driver_to_user
FROM ride_events WHERE event_type IN ('USER_RATED_DRIVER', 'DRIVER_RATED_USER') GROUP BY 1, 2
"""


def hopping_avg_fare(events: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Mean completed fare over 5-minute windows sliding every minute."""
    return _windowed(events.where(is_type(COMPLETED)), "5 minutes", "1 minute",
                     {"avg_fare": F.avg(F.col("ride_details.total_fare").cast("double"))}, watermark)


HOPPING_AVG_FARE_SQL = """
WITH r AS (SELECT "timestamp", ride_details.total_fare::DOUBLE AS fare FROM ride_events
           WHERE event_type = 'RIDE_COMPLETED'),
x AS (SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") - k * INTERVAL 1 MINUTE AS window_start, fare
      FROM r, range(0, 5) t(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(fare) AS avg_fare FROM x GROUP BY 1
"""


def gap_sessions(events: DataFrame, key: str, gap_seconds: int, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Sessions per ``key``: consecutive rows at most ``gap_seconds`` apart share one.

    session_end is the last timestamp plus the gap; events counts rows.
    """
    if events.isStreaming:
        src = with_watermark(events.select(key, "timestamp"), watermark)
        s = F.session_window("timestamp", f"{gap_seconds} seconds")
        return (src.groupBy(key, s.alias("s")).agg(F.count(F.lit(1)).alias("events"))
                .select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                        "events"))
    gap_us = gap_seconds * 1_000_000
    buckets = (events.select(key, "timestamp")
               .groupBy(key, F.floor(epoch_micros("timestamp") / F.lit(gap_us)).alias("_b"))
               .agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"),
                    F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(key).orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    brk = F.when(prev_hi.isNull() | ((epoch_micros("_lo") - epoch_micros(prev_hi)) > gap_us), 1).otherwise(0)
    labelled = (buckets.withColumn("_brk", brk)
                .withColumn("_sid", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (labelled.groupBy(key, "_sid")
            .agg(F.min("_lo").alias("session_start"), F.max("_hi").alias("_last"), F.sum("_n").alias("events"))
            .select(key, "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                    F.col("events").cast("bigint").alias("events")))


def _sessions_sql(key: str, gap_us: int, gap: str) -> str:
    return f"""
WITH o AS (SELECT {key}, "timestamp",
                  CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY {key} ORDER BY "timestamp"))
                            <= {gap_us} THEN 0 ELSE 1 END AS brk FROM ride_events),
s AS (SELECT *, sum(brk) OVER (PARTITION BY {key} ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT {key}, min("timestamp") AS session_start, max("timestamp") + INTERVAL {gap} AS session_end, count(*) AS events
FROM s GROUP BY {key}, sid
"""


def ride_sessions(events: DataFrame, gap_seconds: int = 120, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Sessions of each ride's events split by gaps over two minutes."""
    return gap_sessions(events, "ride_id", gap_seconds, watermark)


RIDE_SESSIONS_SQL = _sessions_sql("ride_id", 120_000_000, "2 MINUTE")


def user_sessions(events: DataFrame, gap_seconds: int = 180, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """App sessions of each user's events split by gaps over three minutes."""
    return gap_sessions(events, "user_id", gap_seconds, watermark)


USER_SESSIONS_SQL = _sessions_sql("user_id", 180_000_000, "3 MINUTE")
