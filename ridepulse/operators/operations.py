"""Operations dashboard figures: request load over time, peaks, drivers and tiers.

Aggregations are plain ``groupBy`` jobs with map-side partial aggregation, so a
hot key (one corporate account, one busy hour) never concentrates raw rows in
one task.  Dense time grids are built from the observed bounds in two levels
(days, then hours or minutes).  Windows without a partition key only ever run
over already-aggregated rows whose count is bounded by the calendar (24 hours,
7 weekdays, the number of weeks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import (
    ASSIGNED, COMPLETED, REQUESTED, dense_grid, efficiency_ratio, epoch_micros,
    is_type, weekday_index, weekday_name,
)
from ridepulse.operators.lifecycle import ride_facts

MICROS = 1_000_000.0


def _requests(events: DataFrame) -> DataFrame:
    return events.where(is_type(REQUESTED))


def hourly_requests_dense(events: DataFrame) -> DataFrame:
    """Distinct requested rides per clock hour, every hour from first to last, zero-filled."""
    return dense_hours(_requests(events).select(F.date_trunc("hour", "timestamp").alias("hour_start"), "ride_id")
                       .groupBy("hour_start").agg(F.count_distinct("ride_id").alias("requests")))


def dense_hours(counts: DataFrame) -> DataFrame:
    """``hour_start, requests`` with a zero for every hour that is missing between the first and the last."""
    bounds = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = dense_grid(bounds, "lo", "hi", "hour", "hour_start")
    return (grid.join(counts, "hour_start", "left")
            .select("hour_start", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


HOURLY_REQUESTS_DENSE_SQL = """
WITH c AS (SELECT date_trunc('hour', "timestamp") AS hour_start, count(DISTINCT ride_id) AS requests
           FROM ride_events WHERE event_type = 'RIDE_REQUESTED' GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
      FROM c HAVING count(*) > 0)
SELECT g.hour_start, coalesce(c.requests, 0) AS requests FROM g LEFT JOIN c USING (hour_start)
"""


def hourly_request_stats(events: DataFrame) -> DataFrame:
    """Mean and maximum request rows per observed clock hour, and the number of hours."""
    return hour_stats(_requests(events).groupBy(F.date_trunc("hour", "timestamp").alias("h"))
                      .agg(F.count(F.lit(1)).alias("requests")))


def hour_stats(counts: DataFrame) -> DataFrame:
    """Mean, maximum and number of the hourly ``requests``."""
    return counts.agg(F.avg("requests").cast("double").alias("mean_per_hour"),
                      F.max("requests").cast("bigint").alias("max_per_hour"),
                      F.count(F.lit(1)).alias("hours"))


HOURLY_REQUEST_STATS_SQL = """
WITH c AS (SELECT date_trunc('hour', "timestamp") AS h, count(*) AS n
           FROM ride_events WHERE event_type = 'RIDE_REQUESTED' GROUP BY 1)
SELECT avg(n)::DOUBLE AS mean_per_hour, max(n) AS max_per_hour, count(*) AS hours FROM c
"""


def counts_by_hour_of_day(events: DataFrame) -> DataFrame:
    """All rows and request rows per hour of day (0..23) that has any row."""
    return (events.groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_type(REQUESTED)).alias("requests")))


COUNTS_BY_HOUR_OF_DAY_SQL = """
SELECT hour("timestamp")::INTEGER AS hour, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'RIDE_REQUESTED') AS requests
FROM ride_events GROUP BY 1
"""


def requests_by_weekday(events: DataFrame) -> DataFrame:
    """Request rows per weekday (0 = Monday) that has any."""
    return (_requests(events).groupBy(weekday_index("timestamp").alias("weekday_index"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("weekday_index", weekday_name(F.col("weekday_index")).alias("weekday_name"), "requests"))


REQUESTS_BY_WEEKDAY_SQL = """
SELECT (isodow("timestamp") - 1)::INTEGER AS weekday_index, dayname("timestamp") AS weekday_name,
       count(*) AS requests
FROM ride_events WHERE event_type = 'RIDE_REQUESTED' GROUP BY 1, 2
"""


def minute_load(events: DataFrame) -> DataFrame:
    """Per clock minute: rows, request rows, and the sum and number of efficiency ratios."""
    ratio = efficiency_ratio()
    return events.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_type(REQUESTED)).alias("requests"),
        F.sum(ratio).alias("s_ratio"), F.count(ratio).alias("c_ratio"))


def top_three(counts: DataFrame, order_col: str, cols: list[str]) -> DataFrame:
    """The three rows with the most ``requests``, ranked; ties go to the smaller ``order_col``."""
    # counts has at most 24 (hours) or 7 (weekdays) rows: a global window is bounded.
    w = Window.orderBy(F.col("requests").desc(), F.col(order_col).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= 3).select("rank", *cols, "requests"))


def peak_hours(events: DataFrame) -> DataFrame:
    """The three hours of day with the most request rows; ties to the earlier hour."""
    counts = _requests(events).groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"))
    return top_three(counts, "hour", ["hour"])


PEAK_HOURS_SQL = """
WITH c AS (SELECT hour("timestamp")::INTEGER AS hour, count(*) AS requests
           FROM ride_events WHERE event_type = 'RIDE_REQUESTED' GROUP BY 1)
SELECT * FROM (SELECT (row_number() OVER (ORDER BY requests DESC, hour))::INTEGER AS rank, hour, requests FROM c)
WHERE rank <= 3
"""


def busiest_days(events: DataFrame) -> DataFrame:
    """The three weekdays with the most request rows; ties to the earlier weekday."""
    counts = _requests(events).groupBy(weekday_index("timestamp").alias("wd")).agg(
        F.count(F.lit(1)).alias("requests"))
    out = top_three(counts, "wd", ["wd"])
    return out.select("rank", weekday_name(F.col("wd")).alias("weekday_name"), "requests")


BUSIEST_DAYS_SQL = """
WITH c AS (SELECT isodow("timestamp") AS wd, dayname("timestamp") AS weekday_name, count(*) AS requests
           FROM ride_events WHERE event_type = 'RIDE_REQUESTED' GROUP BY 1, 2)
SELECT rank, weekday_name, requests FROM (
  SELECT (row_number() OVER (ORDER BY requests DESC, wd))::INTEGER AS rank, weekday_name, requests FROM c)
WHERE rank <= 3
"""


def rating_tier(avg_rating):
    return (F.when(avg_rating >= 4.5, "Gold").when(avg_rating >= 4.0, "Silver").otherwise("Bronze"))


def _rated_rows(events: DataFrame) -> DataFrame:
    utd = F.col("ratings.user_to_driver_rating")
    return events.where(F.col("driver_id").isNotNull() & utd.isNotNull()).select(
        "driver_id", "timestamp", utd.cast("double").alias("rating"))


def driver_rating_tier(events: DataFrame) -> DataFrame:
    """Mean received rating per driver (rows carrying one) and its Gold/Silver/Bronze tier."""
    avg = _rated_rows(events).groupBy("driver_id").agg(F.avg("rating").alias("avg_rating"))
    return avg.withColumn("tier", rating_tier(F.col("avg_rating")))


DRIVER_RATING_TIER_SQL = """
SELECT driver_id, avg(ratings.user_to_driver_rating::DOUBLE) AS avg_rating,
       CASE WHEN avg(ratings.user_to_driver_rating::DOUBLE) >= 4.5 THEN 'Gold'
            WHEN avg(ratings.user_to_driver_rating::DOUBLE) >= 4.0 THEN 'Silver' ELSE 'Bronze' END AS tier
FROM ride_events WHERE driver_id IS NOT NULL AND ratings.user_to_driver_rating IS NOT NULL
GROUP BY driver_id
"""


def driver_parts(events: DataFrame) -> DataFrame:
    """Per ride and driver: assignments, completions and received ratings, each with its number and sum."""
    ts, rating = epoch_micros("timestamp"), F.col("ratings.user_to_driver_rating").cast("double")
    rows = events.where(F.col("driver_id").isNotNull() & (is_type(ASSIGNED, COMPLETED) | rating.isNotNull()))
    return rows.groupBy("ride_id", "driver_id").agg(
        F.count_if(is_type(ASSIGNED)).alias("nA"), F.sum(F.when(is_type(ASSIGNED), ts)).alias("sA"),
        F.count_if(is_type(COMPLETED)).alias("nC"), F.sum(F.when(is_type(COMPLETED), ts)).alias("sC"),
        F.count(rating).alias("n_rated"), F.sum(rating).alias("s_rated"))


def driver_scorecard(events: DataFrame, parts: DataFrame | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Rated drivers with tier, mean response seconds, completed rides and mean trip minutes.

    Pairs are (request, assignment-by-this-driver) and (start, completion-by-this-
    driver) of one ride; their counts and gap sums come from per-ride (``facts``) and per
    (ride, driver) partial aggregates (``parts``), never from materialised pairs.
    """
    z = F.lit(0)
    rides = (facts or ride_facts(events)).select(
        "ride_id", F.col("n_requested").alias("nR"), F.coalesce("s_requested", z).alias("sR"),
        F.col("n_started").alias("nS"), F.coalesce("s_started", z).alias("sS"))
    j = (parts or driver_parts(events)).join(rides, "ride_id", "left").fillna(0, ["nR", "sR", "nS", "sS"])
    per = j.groupBy("driver_id").agg(
        F.sum(F.col("nR") * F.col("nA")).alias("resp_pairs"),
        F.sum((F.col("nR") * F.coalesce("sA", z) - F.col("nA") * F.col("sR")).cast("double")).alias("resp_gap"),
        F.sum(F.col("nS") * F.col("nC")).alias("trip_pairs"),
        F.sum((F.col("nS") * F.coalesce("sC", z) - F.col("nC") * F.col("sS")).cast("double")).alias("trip_gap"),
        F.count_if(F.col("nC") > 0).alias("completed_rides"),
        F.try_divide(F.sum("s_rated"), F.sum("n_rated").cast("double")).alias("avg_rating"))
    return per.where(F.col("avg_rating").isNotNull()).select(
        "driver_id", "avg_rating", rating_tier(F.col("avg_rating")).alias("tier"),
        F.try_divide(F.col("resp_gap"), F.col("resp_pairs").cast("double") * MICROS).alias("avg_response_seconds"),
        F.when(F.col("completed_rides") > 0, F.col("completed_rides")).cast("bigint").alias("completed_rides"),
        F.try_divide(F.col("trip_gap"), F.col("trip_pairs").cast("double") * (60 * MICROS)).alias("avg_trip_minutes"),
    )


DRIVER_SCORECARD_SQL = """
WITH t AS (""" + DRIVER_RATING_TIER_SQL + """),
resp AS (SELECT a.driver_id, avg((epoch_us(a."timestamp") - epoch_us(r."timestamp")) / 1e6) AS v
         FROM ride_events r JOIN ride_events a ON r.ride_id = a.ride_id
         WHERE r.event_type = 'RIDE_REQUESTED' AND a.event_type = 'DRIVER_ASSIGNED' AND a.driver_id IS NOT NULL
         GROUP BY 1),
comp AS (SELECT driver_id, count(DISTINCT ride_id) AS n FROM ride_events
         WHERE event_type = 'RIDE_COMPLETED' AND driver_id IS NOT NULL GROUP BY 1),
trip AS (SELECT c.driver_id, avg((epoch_us(c."timestamp") - epoch_us(s."timestamp")) / 6e7) AS v
         FROM ride_events s JOIN ride_events c ON s.ride_id = c.ride_id
         WHERE s.event_type = 'RIDE_STARTED' AND c.event_type = 'RIDE_COMPLETED' AND c.driver_id IS NOT NULL
         GROUP BY 1)
SELECT t.driver_id, t.avg_rating, t.tier, resp.v AS avg_response_seconds, comp.n AS completed_rides,
       trip.v AS avg_trip_minutes
FROM t LEFT JOIN resp USING (driver_id) LEFT JOIN comp USING (driver_id) LEFT JOIN trip USING (driver_id)
"""

TIERS = ["Gold", "Silver", "Bronze"]


def _tier_frame(spark):
    return spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)], "tier string, _order int")


def driver_tier_summary(events: DataFrame, parts: DataFrame | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Exactly three rows (Gold, Silver, Bronze): driver count and unweighted means."""
    sc = driver_scorecard(events, parts, facts)
    agg = sc.groupBy("tier").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.avg("avg_response_seconds").alias("avg_response_seconds"),
        F.avg(F.col("completed_rides").cast("double")).alias("avg_completed_rides"),
        F.avg("avg_trip_minutes").alias("avg_trip_minutes"))
    return (F.broadcast(_tier_frame(events.sparkSession)).join(agg, "tier", "left")
            .select("tier", F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers"),
                    "avg_response_seconds", "avg_completed_rides", "avg_trip_minutes"))


DRIVER_TIER_SUMMARY_SQL = """
WITH sc AS (""" + DRIVER_SCORECARD_SQL + """),
tiers AS (SELECT * FROM (VALUES ('Gold'), ('Silver'), ('Bronze')) v(tier))
SELECT tiers.tier, count(sc.driver_id) AS drivers, avg(sc.avg_response_seconds) AS avg_response_seconds,
       avg(sc.completed_rides::DOUBLE) AS avg_completed_rides, avg(sc.avg_trip_minutes) AS avg_trip_minutes
FROM tiers LEFT JOIN sc ON sc.tier = tiers.tier GROUP BY tiers.tier
"""


def driver_performance_tier(drivers_dynamic: DataFrame) -> DataFrame:
    """Gold / Silver / Bronze from a driver's rating, ride count and cancellation fraction."""
    r = F.col("rating").cast("double")
    n = F.col("no_of_rides")
    c = F.col("cancellation_rate").cast("double")
    gold = (r >= 4.5) & (n >= 1000) & (c <= 0.05)
    silver = (r >= 4.0) & (n >= 500) & (c <= 0.1)
    tier = (F.when(F.coalesce(gold, F.lit(False)), "Gold")
            .when(F.coalesce(silver, F.lit(False)), "Silver").otherwise("Bronze"))
    return drivers_dynamic.select("driver_id", tier.alias("performance_tier"))


DRIVER_PERFORMANCE_TIER_SQL = """
SELECT driver_id,
  CASE WHEN coalesce(rating::DOUBLE >= 4.5 AND no_of_rides >= 1000 AND cancellation_rate::DOUBLE <= 0.05, false) THEN 'Gold'
       WHEN coalesce(rating::DOUBLE >= 4.0 AND no_of_rides >= 500 AND cancellation_rate::DOUBLE <= 0.1, false) THEN 'Silver'
       ELSE 'Bronze' END AS performance_tier
FROM drivers_dynamic
"""


def driver_rollup(events: DataFrame) -> DataFrame:
    """Per driver: event rows, mean rating (0 if none), completed fares and share of cancel rows."""
    utd = F.col("ratings.user_to_driver_rating").cast("double")
    fare = F.when(is_type(COMPLETED), F.col("ride_details.total_fare").cast("double"))
    return (events.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("no_of_rides"),
        F.coalesce(F.avg(utd), F.lit(0.0)).alias("rating"),
        F.coalesce(F.sum(fare), F.lit(0.0)).alias("money_earned"),
        (F.count_if(F.col("event_type").contains("CANCELED")) / F.count(F.lit(1))).cast("double")
        .alias("cancellation_rate")))


DRIVER_ROLLUP_SQL = """
SELECT driver_id, count(*) AS no_of_rides,
       coalesce(avg(ratings.user_to_driver_rating::DOUBLE), 0.0) AS rating,
       coalesce(sum(CASE WHEN event_type = 'RIDE_COMPLETED' THEN ride_details.total_fare::DOUBLE END), 0.0)
         AS money_earned,
       (count(*) FILTER (WHERE contains(event_type, 'CANCELED')))::DOUBLE / count(*) AS cancellation_rate
FROM ride_events WHERE driver_id IS NOT NULL GROUP BY driver_id
"""


def weekly_tier_counts(events: DataFrame) -> DataFrame:
    """Drivers per rating tier per Monday-to-Sunday week (tier of that week's mean)."""
    rows = _rated_rows(events).withColumn("week_start", F.to_date(F.date_trunc("week", "timestamp")))
    per = rows.groupBy("week_start", "driver_id").agg(F.avg("rating").alias("r"))
    t = rating_tier(F.col("r"))
    return per.groupBy("week_start").agg(
        F.count_if(t == "Gold").alias("gold"), F.count_if(t == "Silver").alias("silver"),
        F.count_if(t == "Bronze").alias("bronze"))


WEEKLY_TIER_COUNTS_SQL = """
WITH p AS (SELECT date_trunc('week', "timestamp")::DATE AS week_start, driver_id,
                  avg(ratings.user_to_driver_rating::DOUBLE) AS r
           FROM ride_events WHERE driver_id IS NOT NULL AND ratings.user_to_driver_rating IS NOT NULL
           GROUP BY 1, 2)
SELECT week_start, count(*) FILTER (WHERE r >= 4.5) AS gold,
       count(*) FILTER (WHERE r >= 4.0 AND r < 4.5) AS silver,
       count(*) FILTER (WHERE r < 4.0) AS bronze
FROM p GROUP BY 1
"""


def weekly_tier_change(events: DataFrame) -> DataFrame:
    """Latest week's tier counts minus the previous observed week's (0 with one week)."""
    wk = weekly_tier_counts(events)
    w = Window.orderBy("week_start")  # one row per week: bounded by the calendar
    out = wk
    for c in ["gold", "silver", "bronze"]:
        out = out.withColumn(f"{c}_change",
                             F.coalesce(F.col(c) - F.lag(c).over(w), F.lit(0)).cast("bigint"))
    out = out.withColumn("_last", F.max("week_start").over(Window.partitionBy(F.lit(1))))
    return out.where(F.col("week_start") == F.col("_last")).select(
        "week_start", "gold_change", "silver_change", "bronze_change")


WEEKLY_TIER_CHANGE_SQL = """
WITH wk AS (""" + WEEKLY_TIER_COUNTS_SQL + """),
d AS (SELECT week_start,
             coalesce(gold - lag(gold) OVER (ORDER BY week_start), 0) AS gold_change,
             coalesce(silver - lag(silver) OVER (ORDER BY week_start), 0) AS silver_change,
             coalesce(bronze - lag(bronze) OVER (ORDER BY week_start), 0) AS bronze_change
      FROM wk)
SELECT * FROM d WHERE week_start = (SELECT max(week_start) FROM wk)
"""


def rolling_efficiency(events: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Per-minute mean efficiency ratio and the trailing mean of minute means.

    Each non-empty minute's mean is sent to the ``window_minutes`` minutes whose
    trailing window it falls in, and the targets are averaged: a distributed
    aggregate instead of an ordered window over the whole timeline.
    """
    ratio = efficiency_ratio()
    return rolling_means(events.select(F.date_trunc("minute", "timestamp").alias("minute"), ratio.alias("ratio"))
                         .where(F.col("ratio").isNotNull())
                         .groupBy("minute").agg(F.avg("ratio").alias("minute_ratio")), window_minutes)


def rolling_means(mm: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Every minute from the first to the last of ``minute, minute_ratio`` with its trailing mean."""
    contrib = mm.select(
        F.explode(F.sequence(F.col("minute"),
                             F.col("minute") + F.expr(f"INTERVAL {window_minutes - 1} MINUTES"),
                             F.expr("INTERVAL 1 MINUTE"))).alias("minute"), "minute_ratio")
    rolling = contrib.groupBy("minute").agg(F.avg("minute_ratio").alias("rolling_ratio"))
    bounds = mm.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    grid = dense_grid(bounds, "lo", "hi", "minute", "minute")
    return (grid.join(mm, "minute", "left").join(rolling, "minute", "left")
            .select("minute", "minute_ratio", "rolling_ratio"))


ROLLING_EFFICIENCY_SQL = """
WITH r AS (SELECT date_trunc('minute', "timestamp") AS minute,
                  ride_details.actual_duration_minutes::DOUBLE / ride_details.estimated_duration_minutes AS ratio
           FROM ride_events
           WHERE event_type = 'RIDE_COMPLETED' AND ride_details.actual_duration_minutes IS NOT NULL
             AND ride_details.estimated_duration_minutes > 0),
mm AS (SELECT minute, avg(ratio) AS minute_ratio FROM r GROUP BY 1),
g AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM mm
      HAVING count(*) > 0),
d AS (SELECT g.minute, mm.minute_ratio FROM g LEFT JOIN mm USING (minute))
SELECT minute, minute_ratio,
       avg(minute_ratio) OVER (ORDER BY minute ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS rolling_ratio
FROM d
"""
