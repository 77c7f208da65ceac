"""Fraud pattern detectors over ride events, and a per-user watch list.

Thresholds are parameters with the platform's defaults.  Per-user patterns are
found without ordering all of a user's events in one task: time is cut into
buckets one threshold wide, so the ordered work per partition is bounded by
the activity of one user within a few minutes - even for a corporate account
that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import (
    ASSIGNED, CANCELED_BY_USER, COMPLETED, DRIVER_RATED, REQUESTED, USER_RATED, epoch_micros, is_type,
)


def _distinct(events: DataFrame, etype: str) -> DataFrame:
    return events.where(is_type(etype)).dropDuplicates(["event_id"])


def _surge1(col="ride_details.surge_multiplier"):
    return F.round(F.col(col).cast("double"), 1)


def fraud_circular_rides(events: DataFrame, max_offset_deg: float = 0.001, min_surge: float = 1.8) -> DataFrame:
    """Completed rides ending where they started (both axes within ``max_offset_deg``) at high surge."""
    c = _distinct(events, COMPLETED)
    dlat = F.abs(F.col("pickup_location.latitude") - F.col("dropoff_location.latitude"))
    dlon = F.abs(F.col("pickup_location.longitude") - F.col("dropoff_location.longitude"))
    cond = F.coalesce((dlat <= max_offset_deg) & (dlon <= max_offset_deg) & (_surge1() >= min_surge), F.lit(False))
    return c.where(cond).select("event_id", "ride_id", "user_id", "driver_id", _surge1().alias("surge"))


FRAUD_CIRCULAR_RIDES_SQL = """
SELECT event_id, ride_id, user_id, driver_id, round(ride_details.surge_multiplier::DOUBLE, 1) AS surge
FROM (SELECT DISTINCT ON (event_id) * FROM ride_events WHERE event_type = 'RIDE_COMPLETED')
WHERE abs(pickup_location.latitude - dropoff_location.latitude) <= 0.001
  AND abs(pickup_location.longitude - dropoff_location.longitude) <= 0.001
  AND round(ride_details.surge_multiplier::DOUBLE, 1) >= 1.8
"""


def fraud_impossible_trips(events: DataFrame, max_gap_seconds: int = 180) -> DataFrame:
    """Requests made at most ``max_gap_seconds`` after the user's previous completion of another ride.

    Partitions are (user, time bucket of ``max_gap_seconds``); each completion is
    also copied into the next bucket, so a request sees every completion that
    could be close enough.  "Latest completion of another ride" is resolved with
    runs: per partition, completions ordered by (time, ride) form runs of one
    ride, and each run remembers the completion just before it.
    """
    bucket_us = max_gap_seconds * 1_000_000
    bucket = F.floor(epoch_micros("timestamp") / F.lit(bucket_us))
    req = (_distinct(events, REQUESTED)
           .select("user_id", "ride_id", "timestamp", bucket.alias("_pb"), F.lit(0).alias("_kind")))
    comp = (events.where(is_type(COMPLETED)).select("user_id", "ride_id", "timestamp").distinct()
            .withColumn("_b", bucket)
            .withColumn("_pb", F.explode(F.array(F.col("_b"), F.col("_b") + 1))).drop("_b"))
    cw = Window.partitionBy("user_id", "_pb").orderBy("timestamp", "ride_id")
    prev_ride = F.lag("ride_id").over(cw)
    run_start = prev_ride.isNull() | (prev_ride != F.col("ride_id"))
    comp = (comp.withColumn("_rs", F.when(run_start, F.struct(F.lag("timestamp").over(cw).alias("t"))))
            .withColumn("_before_run", F.last("_rs", ignorenulls=True).over(
                cw.rowsBetween(Window.unboundedPreceding, Window.currentRow))["t"])
            .select("user_id", "ride_id", "timestamp", "_pb", F.lit(1).alias("_kind"), "_before_run"))
    rows = req.withColumn("_before_run", F.lit(None).cast("timestamp")).unionByName(comp)
    w = (Window.partitionBy("user_id", "_pb").orderBy("timestamp", "_kind", "ride_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    last_c = F.last(F.when(F.col("_kind") == 1, F.struct(F.col("timestamp").alias("t"), F.col("ride_id").alias("r"),
                                                          F.col("_before_run").alias("b"))),
                    ignorenulls=True).over(w)
    found = rows.withColumn("_l", last_c).where(F.col("_kind") == 0)
    prev = F.when(F.col("_l.r") != F.col("ride_id"), F.col("_l.t")).otherwise(F.col("_l.b"))
    gap = (epoch_micros(F.col("timestamp")) - epoch_micros(prev)) / F.lit(1_000_000.0)
    return (found.select("user_id", "ride_id", F.col("timestamp").alias("request_time"),
                         prev.alias("prev_completed_time"), gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") <= max_gap_seconds))


FRAUD_IMPOSSIBLE_TRIPS_SQL = """
WITH r AS (SELECT DISTINCT ON (event_id) user_id, ride_id, "timestamp" FROM ride_events
           WHERE event_type = 'RIDE_REQUESTED'),
c AS (SELECT DISTINCT user_id, ride_id, "timestamp" FROM ride_events WHERE event_type = 'RIDE_COMPLETED'),
m AS (SELECT r.user_id, r.ride_id, r."timestamp" AS request_time,
             (SELECT max(c."timestamp") FROM c WHERE c.user_id = r.user_id AND c.ride_id <> r.ride_id
                AND c."timestamp" < r."timestamp") AS prev_completed_time FROM r)
SELECT user_id, ride_id, request_time, prev_completed_time,
       (epoch_us(request_time) - epoch_us(prev_completed_time)) / 1e6 AS gap_seconds
FROM m WHERE prev_completed_time IS NOT NULL AND (epoch_us(request_time) - epoch_us(prev_completed_time)) <= 180000000
"""


def fraud_fake_surge(events: DataFrame, gap_seconds: int = 180, min_requests: int = 3,
                     max_span_deg: float = 0.004, max_not_cancelled: int = 1) -> DataFrame:
    """Bursts of one user's requests from one spot that were (almost) all cancelled by the user."""
    gap_us = gap_seconds * 1_000_000
    cancelled = (events.groupBy("ride_id").agg(F.bool_or(is_type(CANCELED_BY_USER)).alias("_user_cancelled")))
    req = (_distinct(events, REQUESTED)
           .select("user_id", "ride_id", "timestamp", F.col("pickup_location.latitude").alias("lat"),
                   F.col("pickup_location.longitude").alias("lon"),
                   F.floor(epoch_micros("timestamp") / F.lit(gap_us)).alias("_b"))
           .join(cancelled, "ride_id", "left"))
    buckets = req.groupBy("user_id", "_b").agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    w = Window.partitionBy("user_id").orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    brk = F.when(prev_hi.isNull() | ((epoch_micros("_lo") - epoch_micros(prev_hi)) > gap_us), 1).otherwise(0)
    labels = (buckets.withColumn("_brk", brk)
              .withColumn("_burst", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .select("user_id", "_b", "_burst"))
    bursts = req.join(labels, ["user_id", "_b"]).groupBy("user_id", "_burst").agg(
        F.min("timestamp").alias("burst_start"), F.max("timestamp").alias("burst_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("_nulls"),
        (F.max("lat") - F.min("lat")).alias("_lat_span"), (F.max("lon") - F.min("lon")).alias("_lon_span"),
        F.count_distinct(F.when(~F.coalesce("_user_cancelled", F.lit(False)), F.col("ride_id"))).alias("not_cancelled"))
    flagged = ((F.col("requests") >= min_requests) & (F.col("_nulls") == 0) & (F.col("_lat_span") <= max_span_deg)
               & (F.col("_lon_span") <= max_span_deg) & (F.col("not_cancelled") <= max_not_cancelled))
    return bursts.where(flagged).select("user_id", "burst_start", "burst_end", "requests", "not_cancelled")


FRAUD_FAKE_SURGE_SQL = """
WITH cx AS (SELECT ride_id, bool_or(event_type = 'RIDE_CANCELED_BY_USER') AS uc FROM ride_events GROUP BY 1),
r AS (SELECT DISTINCT ON (event_id) user_id, ride_id, "timestamp", pickup_location.latitude AS lat,
             pickup_location.longitude AS lon FROM ride_events WHERE event_type = 'RIDE_REQUESTED'),
o AS (SELECT r.*, coalesce(cx.uc, false) AS uc,
             CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp"))
                       <= 180000000 THEN 0 ELSE 1 END AS brk
      FROM r LEFT JOIN cx USING (ride_id)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM o),
g AS (SELECT user_id, b, min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS requests,
             count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS nulls, max(lat) - min(lat) AS las,
             max(lon) - min(lon) AS los, count(DISTINCT CASE WHEN NOT uc THEN ride_id END) AS not_cancelled
      FROM s GROUP BY 1, 2)
SELECT user_id, burst_start, burst_end, requests, not_cancelled FROM g
WHERE requests >= 3 AND nulls = 0 AND las <= 0.004 AND los <= 0.004 AND not_cancelled <= 1
"""


def fraud_collusion(events: DataFrame, min_rides: int = 3, max_assign_seconds: int = 8,
                    min_surge: float = 1.5) -> DataFrame:
    """User-driver pairs with repeated quickly assigned, surged rides rated 5 both ways."""
    ts = F.col("timestamp")
    utd = F.col("ratings.user_to_driver_rating")
    dtu = F.col("ratings.driver_to_user_rating")
    per = events.groupBy("ride_id").agg(
        F.count_if(is_type(COMPLETED)).alias("_nc"),
        F.min(F.when(is_type(REQUESTED), ts)).alias("_req"), F.min(F.when(is_type(ASSIGNED), ts)).alias("_asg"),
        F.min(F.when(is_type(COMPLETED), _surge1())).alias("_surge"),
        F.count(utd).alias("_nu"), F.min(utd).alias("_u0"), F.max(utd).alias("_u1"),
        F.count(dtu).alias("_nd"), F.min(dtu).alias("_d0"), F.max(dtu).alias("_d1"),
        F.max(F.when(is_type(COMPLETED), F.col("user_id"))).alias("user_id"),
        F.max(F.when(is_type(COMPLETED), F.col("driver_id"))).alias("driver_id"))
    quick = (epoch_micros("_asg") - epoch_micros("_req")) <= max_assign_seconds * 1_000_000
    ok = ((F.col("_nc") > 0) & quick & (F.col("_surge") >= min_surge) & (F.col("_nu") > 0) & (F.col("_nd") > 0)
          & (F.col("_u0") == 5) & (F.col("_u1") == 5) & (F.col("_d0") == 5) & (F.col("_d1") == 5)
          & F.col("driver_id").isNotNull())
    return (per.where(F.coalesce(ok, F.lit(False))).groupBy("user_id", "driver_id")
            .agg(F.count_distinct("ride_id").alias("suspicious_rides"))
            .where(F.col("suspicious_rides") >= min_rides))


FRAUD_COLLUSION_SQL = """
WITH p AS (SELECT ride_id, count(*) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS nc,
                  min("timestamp") FILTER (WHERE event_type = 'RIDE_REQUESTED') AS req,
                  min("timestamp") FILTER (WHERE event_type = 'DRIVER_ASSIGNED') AS asg,
                  min(round(ride_details.surge_multiplier::DOUBLE, 1)) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS surge,
                  count(ratings.user_to_driver_rating) AS nu, min(ratings.user_to_driver_rating) AS u0,
                  max(ratings.user_to_driver_rating) AS u1, count(ratings.driver_to_user_rating) AS nd,
                  min(ratings.driver_to_user_rating) AS d0, max(ratings.driver_to_user_rating) AS d1,
                  max(user_id) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS user_id,
                  max(driver_id) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS driver_id
           FROM ride_events GROUP BY 1)
SELECT user_id, driver_id, count(DISTINCT ride_id) AS suspicious_rides FROM p
WHERE nc > 0 AND epoch_us(asg) - epoch_us(req) <= 8000000 AND surge >= 1.5 AND nu > 0 AND nd > 0
  AND u0 = 5 AND u1 = 5 AND d0 = 5 AND d1 = 5 AND driver_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT ride_id) >= 3
"""


def _all_equal(x: float):
    return (F.col("_u0") == x) & (F.col("_u1") == x) & (F.col("_v0") == x) & (F.col("_v1") == x)


def fraud_rating_manipulation(events: DataFrame, min_rides: int = 3, max_seconds: int = 30) -> DataFrame:
    """Users with repeated rides whose mutual ratings are both 5 or both 1 and posted within seconds."""
    d = events.dropDuplicates(["event_id"]).select(
        "ride_id", "user_id", "event_id", "event_type", "timestamp",
        F.col("ratings.user_to_driver_rating").alias("utd"), F.col("ratings.driver_to_user_rating").alias("dtu"))
    w = Window.partitionBy("ride_id").orderBy("timestamp", "event_id")
    d = d.withColumn("_gap", epoch_micros("timestamp") - epoch_micros(F.lag("timestamp").over(w)))
    rating = is_type(USER_RATED, DRIVER_RATED)
    quick = F.coalesce(F.col("_gap") <= max_seconds * 1_000_000, F.lit(False))
    u = F.when(is_type(USER_RATED), F.col("utd"))
    v = F.when(is_type(DRIVER_RATED), F.col("dtu"))
    per = d.groupBy("ride_id").agg(
        F.count_if(is_type(USER_RATED)).alias("_nu"), F.count_if(is_type(DRIVER_RATED)).alias("_nd"),
        F.count_if(rating & ~quick).alias("_slow"),
        F.count(u).alias("_cu"), F.min(u).alias("_u0"), F.max(u).alias("_u1"),
        F.count(v).alias("_cv"), F.min(v).alias("_v0"), F.max(v).alias("_v1"),
        F.max("user_id").alias("user_id"))
    ok = ((F.col("_nu") > 0) & (F.col("_nd") > 0) & (F.col("_slow") == 0)
          & (F.col("_cu") == F.col("_nu")) & (F.col("_cv") == F.col("_nd")) & (_all_equal(5) | _all_equal(1)))
    return (per.where(F.coalesce(ok, F.lit(False))).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("manipulated_rides")).where(F.col("manipulated_rides") >= min_rides))


FRAUD_RATING_MANIPULATION_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) ride_id, user_id, event_id, event_type, "timestamp",
                  ratings.user_to_driver_rating AS utd, ratings.driver_to_user_rating AS dtu FROM ride_events),
g AS (SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY ride_id ORDER BY "timestamp", event_id)) AS gap FROM d),
p AS (SELECT ride_id, max(user_id) AS user_id,
             count(*) FILTER (WHERE event_type = 'USER_RATED_DRIVER') AS nu,
             count(*) FILTER (WHERE event_type = 'DRIVER_RATED_USER') AS nd,
             count(*) FILTER (WHERE event_type IN ('USER_RATED_DRIVER', 'DRIVER_RATED_USER')
                              AND NOT coalesce(gap <= 30000000, false)) AS slow,
             count(utd) FILTER (WHERE event_type = 'USER_RATED_DRIVER') AS cu,
             min(utd) FILTER (WHERE event_type = 'USER_RATED_DRIVER') AS u0,
             max(utd) FILTER (WHERE event_type = 'USER_RATED_DRIVER') AS u1,
             count(dtu) FILTER (WHERE event_type = 'DRIVER_RATED_USER') AS cv,
             min(dtu) FILTER (WHERE event_type = 'DRIVER_RATED_USER') AS v0,
             max(dtu) FILTER (WHERE event_type = 'DRIVER_RATED_USER') AS v1
      FROM g GROUP BY 1)
SELECT user_id, count(*) AS manipulated_rides FROM p
WHERE nu > 0 AND nd > 0 AND slow = 0 AND cu = nu AND cv = nd
  AND ((u0 = 5 AND u1 = 5 AND v0 = 5 AND v1 = 5) OR (u0 = 1 AND u1 = 1 AND v0 = 1 AND v1 = 1))
GROUP BY 1 HAVING count(*) >= 3
"""

WATCHLIST_COLUMNS = ["circular_rides", "impossible_trips", "fake_surge_bursts", "collusion_pairs",
                     "manipulated_rides"]


def fraud_watchlist_report(events: DataFrame) -> DataFrame:
    """One row per user flagged by any detector, with a count per pattern and the number of patterns."""
    parts = {
        "circular_rides": fraud_circular_rides(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")),
        "impossible_trips": fraud_impossible_trips(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")),
        "fake_surge_bursts": fraud_fake_surge(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")),
        "collusion_pairs": fraud_collusion(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")),
        "manipulated_rides": fraud_rating_manipulation(events).select(
            "user_id", F.col("manipulated_rides").alias("n")),
    }
    long = None
    for name, df in parts.items():
        part = df.select("user_id", *[(F.col("n") if c == name else F.lit(0)).cast("bigint").alias(c)
                                      for c in WATCHLIST_COLUMNS])
        long = part if long is None else long.unionByName(part)
    out = long.groupBy("user_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in WATCHLIST_COLUMNS])
    patterns = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in WATCHLIST_COLUMNS[1:]),
                   F.when(F.col(WATCHLIST_COLUMNS[0]) > 0, 1).otherwise(0))
    return out.withColumn("patterns", patterns.cast("int"))


def _watch_sql() -> str:
    def body(sql):
        return sql.strip()

    return (
        "WITH c AS (SELECT user_id, count(*) AS n FROM (" + body(FRAUD_CIRCULAR_RIDES_SQL) + ") GROUP BY 1),\n"
        "i AS (SELECT user_id, count(*) AS n FROM (" + body(FRAUD_IMPOSSIBLE_TRIPS_SQL) + ") GROUP BY 1),\n"
        "f AS (SELECT user_id, count(*) AS n FROM (" + body(FRAUD_FAKE_SURGE_SQL) + ") GROUP BY 1),\n"
        "k AS (SELECT user_id, count(*) AS n FROM (" + body(FRAUD_COLLUSION_SQL) + ") GROUP BY 1),\n"
        "m AS (SELECT user_id, manipulated_rides AS n FROM (" + body(FRAUD_RATING_MANIPULATION_SQL) + ")),\n"
        "u AS (SELECT user_id FROM c UNION SELECT user_id FROM i UNION SELECT user_id FROM f "
        "UNION SELECT user_id FROM k UNION SELECT user_id FROM m)\n"
        "SELECT u.user_id, coalesce(c.n, 0) AS circular_rides, coalesce(i.n, 0) AS impossible_trips, "
        "coalesce(f.n, 0) AS fake_surge_bursts, coalesce(k.n, 0) AS collusion_pairs, "
        "coalesce(m.n, 0) AS manipulated_rides, "
        "((coalesce(c.n, 0) > 0)::INT + (coalesce(i.n, 0) > 0)::INT + (coalesce(f.n, 0) > 0)::INT "
        "+ (coalesce(k.n, 0) > 0)::INT + (coalesce(m.n, 0) > 0)::INT) AS patterns "
        "FROM u LEFT JOIN c USING (user_id) LEFT JOIN i USING (user_id) LEFT JOIN f USING (user_id) "
        "LEFT JOIN k USING (user_id) LEFT JOIN m USING (user_id)")


FRAUD_WATCHLIST_REPORT_SQL = _watch_sql()


# Pattern names of the fraud labels and the watch list's count for each.
LABELLED_PATTERNS = {
    "circular_rides": "circular_rides",
    "impossible_trips": "impossible_trips",
    "fake_surge": "fake_surge_bursts",
    "collusion": "collusion_pairs",
    "rating_manipulation": "manipulated_rides",
}


def fraud_detector_evaluation(events: DataFrame, specials: DataFrame) -> DataFrame:
    """Precision and recall of each detector against the users labelled in the event feed; always five rows."""
    names = F.array(*[F.lit(p) for p in LABELLED_PATTERNS])
    labelled = (specials.where(F.col("type") == "fraud_patterns")
                .select(F.explode("fraud_users").alias("user_id"), "patterns")
                .select("user_id", F.explode("patterns").alias("pattern"), F.lit(1).alias("label"), F.lit(0).alias("flag"))
                .where(F.col("user_id").isNotNull() & F.array_contains(names, F.col("pattern"))))
    counts = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(c).alias("n")) for p, c in LABELLED_PATTERNS.items()])
    flagged = (fraud_watchlist_report(events).where(F.col("user_id").isNotNull())
               .select("user_id", F.explode(counts).alias("c")).where("c.n > 0")
               .select("user_id", "c.pattern", F.lit(0).alias("label"), F.lit(1).alias("flag")))
    # One row without a user per pattern, so a pattern that nobody has still gets its row.
    every = events.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("user_id"), F.explode(names).alias("pattern"), F.lit(0).alias("label"), F.lit(0).alias("flag"))
    users = (labelled.unionByName(flagged).unionByName(every).groupBy("pattern", "user_id")
             .agg(F.max("label").alias("label"), F.max("flag").alias("flag")))
    totals = users.groupBy("pattern").agg(
        F.sum("label").alias("labelled_users"), F.sum("flag").alias("flagged_users"),
        F.sum(F.col("label") * F.col("flag")).alias("matched_users"))
    share = lambda whole: F.when(F.col(whole) > 0, F.col("matched_users") / F.col(whole))
    return totals.withColumns({"precision": share("flagged_users"), "recall": share("labelled_users")})


FRAUD_DETECTOR_EVALUATION_SQL = """
WITH w AS (""" + FRAUD_WATCHLIST_REPORT_SQL + """),
f AS (""" + " UNION ALL ".join(f"SELECT '{p}' AS pattern, user_id FROM w WHERE {c} > 0" for p, c in LABELLED_PATTERNS.items()) + """),
u AS (SELECT unnest(fraud_users) AS user_id, patterns FROM special_events WHERE type = 'fraud_patterns'),
l AS (SELECT DISTINCT user_id, unnest(patterns) AS pattern FROM u WHERE user_id IS NOT NULL),
p AS (SELECT unnest([""" + ", ".join(f"'{p}'" for p in LABELLED_PATTERNS) + """]) AS pattern),
n AS (SELECT pattern, (SELECT count(DISTINCT user_id) FROM l WHERE l.pattern = p.pattern) AS labelled_users,
             (SELECT count(DISTINCT user_id) FROM f WHERE f.pattern = p.pattern) AS flagged_users,
             (SELECT count(DISTINCT f.user_id) FROM f JOIN l USING (user_id, pattern) WHERE f.pattern = p.pattern) AS matched_users
      FROM p)
SELECT *, matched_users / nullif(flagged_users, 0) AS "precision", matched_users / nullif(labelled_users, 0) AS recall FROM n
"""
