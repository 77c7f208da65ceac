"""Ride lifecycle metrics: status sets, event-pair gaps, KPIs and the lifecycle audit.

Design: almost every figure here is a function of per-ride partial aggregates.
``ride_facts`` reduces the event table to one row per ride in a single shuffle
on ride_id (with map-side partial aggregation); the KPIs are then one global
aggregate over it.  Event-pair means (request to assignment and the like) are
computed algebraically per ride - for nR requests and nA assignments the pair
count is nR*nA and the gap sum is nR*sum(A) - nA*sum(R) - so duplicated events
multiply pairs exactly as an inner self-join would, without materialising the
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import (
    ARRIVED, ASSIGNED, CANCELED_BY_DRIVER, CANCELED_BY_USER, COMPLETED, PAID, REQUESTED,
    STARTED, USER_RATED, efficiency_ratio, epoch_micros, is_type, safe_ratio,
)

MICROS = 1_000_000.0


def _n(pred):
    return F.count_if(pred)


def _s(expr):
    return F.sum(expr)


def ride_facts(events: DataFrame) -> DataFrame:
    """One row per ride_id with set flags, row counts, gap partial sums and the clock hours of its requests.

    The figures below take this table as ``facts``, so a caller that wants several of them computes it once.
    """
    ts = epoch_micros("timestamp")
    utd = F.col("ratings.user_to_driver_rating").cast("double")
    dtu = F.col("ratings.driver_to_user_rating").cast("double")
    ratio = efficiency_ratio()

    def cnt(t):
        return _n(is_type(t))

    def tsum(t):
        return _s(F.when(is_type(t), ts))

    # Pickup wait: each start matched to the latest request of the ride at or before it.
    w = (Window.partitionBy("ride_id").orderBy(F.col("timestamp"), F.col("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_wait = (events
                 .withColumn("_kind", F.when(is_type(REQUESTED), 0).otherwise(1))
                 .withColumn("_last_req", F.last(F.when(is_type(REQUESTED), F.col("timestamp")),
                                                 ignorenulls=True).over(w))
                 .withColumn("_wait", F.when(is_type(STARTED) & F.col("_last_req").isNotNull(),
                                             (epoch_micros("timestamp") - epoch_micros("_last_req"))
                                             / F.lit(60 * MICROS))))
    return with_wait.groupBy("ride_id").agg(
        cnt(REQUESTED).alias("n_requested"),
        cnt(ASSIGNED).alias("n_assigned"),
        cnt(ARRIVED).alias("n_arrived"),
        cnt(STARTED).alias("n_started"),
        cnt(COMPLETED).alias("n_completed"),
        cnt(PAID).alias("n_paid"),
        cnt(CANCELED_BY_USER).alias("n_cancel_user"),
        cnt(CANCELED_BY_DRIVER).alias("n_cancel_driver"),
        tsum(REQUESTED).alias("s_requested"),
        tsum(ASSIGNED).alias("s_assigned"),
        tsum(STARTED).alias("s_started"),
        tsum(COMPLETED).alias("s_completed"),
        _s(F.when(is_type(STARTED), F.floor(ts / MICROS))).alias("s_started_sec"),
        _s(F.when(is_type(PAID), F.floor(ts / MICROS))).alias("s_paid_sec"),
        _s(utd).alias("s_utd"), F.count(utd).alias("c_utd"),
        _s(dtu).alias("s_dtu"), F.count(dtu).alias("c_dtu"),
        _s(F.when(is_type(USER_RATED), utd)).alias("s_utd_rated"),
        F.count(F.when(is_type(USER_RATED), utd)).alias("c_utd_rated"),
        _s(ratio).alias("s_ratio"), F.count(ratio).alias("c_ratio"),
        F.count_if(ratio <= 1).alias("c_ratio_within"),
        _s(F.when(is_type(COMPLETED), F.col("ride_details.actual_duration_minutes"))).alias("s_dur"),
        F.count(F.when(is_type(COMPLETED), F.col("ride_details.actual_duration_minutes"))).alias("c_dur"),
        _s(F.when(is_type(COMPLETED), F.col("ride_details.distance_km").cast("double"))).alias("s_dist"),
        F.count(F.when(is_type(COMPLETED), F.col("ride_details.distance_km"))).alias("c_dist"),
        _s("_wait").alias("s_wait"), F.count("_wait").alias("c_wait"),
        F.collect_set(F.when(is_type(REQUESTED), F.date_trunc("hour", "timestamp"))).alias("request_hours"),
    )


def _flags(facts: DataFrame) -> DataFrame:
    return facts.select(
        (F.col("n_requested") > 0).alias("req"),
        ((F.col("n_assigned") > 0)).alias("asg"),
        (F.col("n_started") > 0).alias("sta"),
        (F.col("n_completed") > 0).alias("com"),
        ((F.col("n_cancel_user") + F.col("n_cancel_driver")) > 0).alias("can"),
    )


def ride_status_counts(events: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Pending, active, completed and cancelled rides by set algebra on distinct ride ids.

    terminal = completed | cancelled; pending = requested - terminal (it includes
    active rides); active = started - terminal.
    """
    f = _flags(facts or ride_facts(events))
    terminal = F.col("com") | F.col("can")
    return f.agg(
        F.count_if(F.col("req") & ~terminal).alias("pending"),
        F.count_if(F.col("sta") & ~terminal).alias("active"),
        F.count_if("com").alias("completed"),
        F.count_if("can").alias("cancelled"),
    )


RIDE_STATUS_COUNTS_SQL = """
WITH f AS (
  SELECT ride_id,
         bool_or(event_type = 'RIDE_REQUESTED') AS req,
         bool_or(event_type = 'RIDE_STARTED') AS sta,
         bool_or(event_type = 'RIDE_COMPLETED') AS com,
         bool_or(event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS can
  FROM ride_events GROUP BY ride_id)
SELECT count(*) FILTER (WHERE req AND NOT (com OR can)) AS pending,
       count(*) FILTER (WHERE sta AND NOT (com OR can)) AS active,
       count(*) FILTER (WHERE com) AS completed,
       count(*) FILTER (WHERE can) AS cancelled
FROM f
"""


def acceptance_rate(events: DataFrame) -> DataFrame:
    """|requested & (assigned | started)| / |requested|; null with no requests."""
    f = _flags(ride_facts(events))
    return f.agg(safe_ratio(F.count_if(F.col("req") & (F.col("asg") | F.col("sta"))),
                            F.count_if("req")).alias("acceptance_rate"))


ACCEPTANCE_RATE_SQL = """
WITH f AS (
  SELECT ride_id,
         bool_or(event_type = 'RIDE_REQUESTED') AS req,
         bool_or(event_type IN ('DRIVER_ASSIGNED', 'RIDE_STARTED')) AS acc
  FROM ride_events GROUP BY ride_id)
SELECT CASE WHEN count(*) FILTER (WHERE req) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE req AND acc))::DOUBLE / count(*) FILTER (WHERE req) END
       AS acceptance_rate
FROM f
"""


def _cancellation_rate_col():
    req = F.col("n_requested") > 0
    can = (F.col("n_cancel_user") + F.col("n_cancel_driver")) > 0
    return F.coalesce(safe_ratio(F.count_if(req & can), F.count_if(req)), F.lit(0.0))


def cancellation_rate(events: DataFrame) -> DataFrame:
    """|requested & cancelled| / |requested| over distinct rides; 0 with no requests."""
    return ride_facts(events).agg(_cancellation_rate_col().alias("cancellation_rate"))


CANCELLATION_RATE_SQL = """
WITH f AS (
  SELECT ride_id,
         bool_or(event_type = 'RIDE_REQUESTED') AS req,
         bool_or(event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS can
  FROM ride_events GROUP BY ride_id)
SELECT coalesce((count(*) FILTER (WHERE req AND can))::DOUBLE
                / nullif(count(*) FILTER (WHERE req), 0), 0.0) AS cancellation_rate
FROM f
"""


def _pair_stats(n_a, s_a, n_b, s_b):
    """Pair count and gap sum (b - a) over all pairs of one ride, exact integers."""
    pairs = F.col(n_a) * F.col(n_b)
    gap = F.col(n_a) * F.coalesce(F.col(s_b), F.lit(0)) - F.col(n_b) * F.coalesce(F.col(s_a), F.lit(0))
    return pairs, gap


def _pair_mean(facts: DataFrame, a: str, b: str, scale: float, pairs_name: str, mean_name: str,
               suffix: str = "") -> DataFrame:
    pairs, gap = _pair_stats(f"n_{a}", f"s_{a}{suffix}", f"n_{b}", f"s_{b}{suffix}")
    total_pairs = F.sum(pairs)
    return facts.agg(
        F.coalesce(total_pairs, F.lit(0)).cast("bigint").alias(pairs_name),
        F.try_divide(F.sum(gap.cast("double")), total_pairs.cast("double") * F.lit(scale)).alias(mean_name),
    )


def driver_response_time(events: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Mean seconds over every (request, assignment) pair of the same ride."""
    return _pair_mean(facts or ride_facts(events), "requested", "assigned", MICROS, "pairs",
                      "avg_response_seconds")


DRIVER_RESPONSE_TIME_SQL = """
SELECT count(*) AS pairs,
       avg((epoch_us(a."timestamp") - epoch_us(r."timestamp")) / 1e6) AS avg_response_seconds
FROM ride_events r JOIN ride_events a ON r.ride_id = a.ride_id
WHERE r.event_type = 'RIDE_REQUESTED' AND a.event_type = 'DRIVER_ASSIGNED'
"""


def ride_duration(events: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Mean minutes over every (start, completion) pair of the same ride."""
    return _pair_mean(facts or ride_facts(events), "started", "completed", 60 * MICROS, "pairs",
                      "avg_trip_minutes")


RIDE_DURATION_SQL = """
SELECT count(*) AS pairs,
       avg((epoch_us(c."timestamp") - epoch_us(s."timestamp")) / 6e7) AS avg_trip_minutes
FROM ride_events s JOIN ride_events c ON s.ride_id = c.ride_id
WHERE s.event_type = 'RIDE_STARTED' AND c.event_type = 'RIDE_COMPLETED'
"""


def payment_delay(events: DataFrame) -> DataFrame:
    """Mean whole seconds from start to payment over every pair of the same ride."""
    facts = ride_facts(events)
    pairs = F.col("n_started") * F.col("n_paid")
    gap = (F.col("n_started") * F.coalesce(F.col("s_paid_sec"), F.lit(0))
           - F.col("n_paid") * F.coalesce(F.col("s_started_sec"), F.lit(0)))
    return facts.agg(
        F.coalesce(F.sum(pairs), F.lit(0)).cast("bigint").alias("pairs"),
        F.try_divide(F.sum(gap.cast("double")), F.sum(pairs).cast("double")).alias(
            "avg_payment_delay_seconds"),
    )


PAYMENT_DELAY_SQL = """
SELECT count(*) AS pairs,
       avg(floor(epoch_us(p."timestamp") / 1e6) - floor(epoch_us(s."timestamp") / 1e6))
         AS avg_payment_delay_seconds
FROM ride_events s JOIN ride_events p ON s.ride_id = p.ride_id
WHERE s.event_type = 'RIDE_STARTED' AND p.event_type = 'PAYMENT_COMPLETED'
"""


def pickup_wait_time(events: DataFrame) -> DataFrame:
    """Mean minutes from the latest request at or before each start; 0 with no matches."""
    return ride_facts(events).agg(
        F.coalesce(F.sum("c_wait"), F.lit(0)).cast("bigint").alias("starts_matched"),
        F.coalesce(F.try_divide(F.sum("s_wait"), F.sum("c_wait").cast("double")),
                   F.lit(0.0)).alias("avg_wait_minutes"),
    )


PICKUP_WAIT_TIME_SQL = """
WITH m AS (
  SELECT s.ride_id, s.event_id, s."timestamp" AS st, max(r."timestamp") AS rt
  FROM (SELECT *, row_number() OVER () AS rn FROM ride_events WHERE event_type = 'RIDE_STARTED') s
  JOIN ride_events r ON r.ride_id = s.ride_id AND r.event_type = 'RIDE_REQUESTED'
       AND r."timestamp" <= s."timestamp"
  GROUP BY s.rn, s.ride_id, s.event_id, s."timestamp")
SELECT count(*) AS starts_matched,
       coalesce(avg((epoch_us(st) - epoch_us(rt)) / 6e7), 0.0) AS avg_wait_minutes
FROM m
"""


def efficiency_summary(events: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Mean actual/estimated ratio of completed rows and % within estimate."""
    facts = facts or ride_facts(events)
    trips = F.coalesce(F.sum("c_ratio"), F.lit(0)).cast("bigint")
    return facts.agg(
        trips.alias("trips"),
        F.try_divide(F.sum("s_ratio"), F.sum("c_ratio").cast("double")).alias("mean_ratio"),
        (F.try_divide(F.sum("c_ratio_within").cast("double"), F.sum("c_ratio").cast("double"))
         * 100.0).alias("pct_within_estimate"),
    )


EFFICIENCY_SUMMARY_SQL = """
WITH r AS (
  SELECT ride_details.actual_duration_minutes::DOUBLE / ride_details.estimated_duration_minutes AS ratio
  FROM ride_events
  WHERE event_type = 'RIDE_COMPLETED' AND ride_details.actual_duration_minutes IS NOT NULL
    AND ride_details.estimated_duration_minutes IS NOT NULL
    AND ride_details.estimated_duration_minutes > 0)
SELECT count(*) AS trips, avg(ratio) AS mean_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE ratio <= 1) / count(*) END
         AS pct_within_estimate
FROM r
"""


def _satisfaction(mean_rating, mean_ratio, cancel_rate):
    rating_part = (mean_rating - 1.0) / 4.0
    eff_part = F.least(F.greatest(2.0 - mean_ratio, F.lit(0.0)), F.lit(1.0))
    cancel_part = 1.0 - F.least(cancel_rate / 0.5, F.lit(1.0))
    return 0.4 * rating_part + 0.3 * eff_part + 0.3 * cancel_part


def satisfaction_score(events: DataFrame) -> DataFrame:
    """0.4*(rating-1)/4 + 0.3*clip(2-ratio, 0, 1) + 0.3*(1-min(cancel/0.5, 1)), with parts."""
    facts = ride_facts(events)
    agg = facts.agg(
        F.try_divide(F.sum("s_utd"), F.sum("c_utd").cast("double")).alias("mean_rating"),
        F.try_divide(F.sum("s_ratio"), F.sum("c_ratio").cast("double")).alias("mean_efficiency_ratio"),
        _cancellation_rate_col().alias("cancellation_rate"),
    )
    return agg.withColumn("satisfaction", _satisfaction(F.col("mean_rating"),
                                                        F.col("mean_efficiency_ratio"),
                                                        F.col("cancellation_rate")))


SATISFACTION_SCORE_SQL = """
WITH f AS (
  SELECT bool_or(event_type = 'RIDE_REQUESTED') AS req,
         bool_or(event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS can
  FROM ride_events GROUP BY ride_id),
c AS (SELECT coalesce((count(*) FILTER (WHERE req AND can))::DOUBLE
                      / nullif(count(*) FILTER (WHERE req), 0), 0.0) AS cr FROM f),
m AS (SELECT avg(ratings.user_to_driver_rating::DOUBLE) AS mr,
             avg(CASE WHEN event_type = 'RIDE_COMPLETED' AND ride_details.estimated_duration_minutes > 0
                      THEN ride_details.actual_duration_minutes::DOUBLE
                           / ride_details.estimated_duration_minutes END) AS me
      FROM ride_events)
SELECT mr AS mean_rating, me AS mean_efficiency_ratio, cr AS cancellation_rate,
       0.4 * (mr - 1) / 4 + 0.3 * least(greatest(2 - me, 0), 1) + 0.3 * (1 - least(cr / 0.5, 1))
         AS satisfaction
FROM m, c
"""


def ride_kpis(events: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Headline KPIs: row counts, cancellation and acceptance %, satisfaction x 100."""
    facts = facts or ride_facts(events)
    agg = facts.agg(
        F.coalesce(F.sum(F.col("n_started") + F.col("n_arrived")), F.lit(0)).cast("bigint").alias("active_rides"),
        F.coalesce(F.sum("n_requested"), F.lit(0)).cast("bigint").alias("requested_rides"),
        F.coalesce(F.sum("n_completed"), F.lit(0)).cast("bigint").alias("completed_rides"),
        _cancellation_rate_col().alias("_cr"),
        F.coalesce(safe_ratio(F.sum("n_assigned"), F.sum("n_requested")) * 100.0, F.lit(0.0)).alias("acceptance_pct"),
        F.try_divide(F.sum("s_utd_rated"), F.sum("c_utd_rated").cast("double")).alias("_mr"),
        F.try_divide(F.sum("s_ratio"), F.sum("c_ratio").cast("double")).alias("_me"),
    )
    rating_part = F.coalesce((F.col("_mr") - 1.0) / 4.0, F.lit(0.0))
    eff_part = F.coalesce(F.least(F.greatest(2.0 - F.col("_me"), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    cancel_part = 1.0 - F.least(F.col("_cr") / 0.5, F.lit(1.0))
    return agg.select(
        "active_rides", "requested_rides", "completed_rides",
        (F.col("_cr") * 100.0).alias("cancellation_pct"),
        "acceptance_pct",
        (100.0 * (0.4 * rating_part + 0.3 * eff_part + 0.3 * cancel_part)).alias("satisfaction"),
    )


RIDE_KPIS_SQL = """
WITH f AS (
  SELECT bool_or(event_type = 'RIDE_REQUESTED') AS req,
         bool_or(event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS can
  FROM ride_events GROUP BY ride_id),
c AS (SELECT coalesce((count(*) FILTER (WHERE req AND can))::DOUBLE
                      / nullif(count(*) FILTER (WHERE req), 0), 0.0) AS cr FROM f),
m AS (SELECT count(*) FILTER (WHERE event_type IN ('RIDE_STARTED', 'DRIVER_ARRIVED')) AS active_rides,
             count(*) FILTER (WHERE event_type = 'RIDE_REQUESTED') AS requested_rides,
             count(*) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS completed_rides,
             count(*) FILTER (WHERE event_type = 'DRIVER_ASSIGNED') AS assigned_rows,
             avg(CASE WHEN event_type = 'USER_RATED_DRIVER' THEN ratings.user_to_driver_rating::DOUBLE END) AS mr,
             avg(CASE WHEN event_type = 'RIDE_COMPLETED' AND ride_details.estimated_duration_minutes > 0
                      THEN ride_details.actual_duration_minutes::DOUBLE
                           / ride_details.estimated_duration_minutes END) AS me
      FROM ride_events)
SELECT active_rides, requested_rides, completed_rides, cr * 100 AS cancellation_pct,
       coalesce(100.0 * assigned_rows / nullif(requested_rides, 0), 0.0) AS acceptance_pct,
       100 * (0.4 * coalesce((mr - 1) / 4, 0) + 0.3 * coalesce(least(greatest(2 - me, 0), 1), 0)
              + 0.3 * (1 - least(cr / 0.5, 1))) AS satisfaction
FROM m, c
"""


def ride_metrics(events: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """The eleven summary metrics of the operations summary."""
    facts = facts or ride_facts(events)
    canceled = F.sum(F.col("n_cancel_user") + F.col("n_cancel_driver"))
    requested = F.sum("n_requested")
    cr = F.coalesce(safe_ratio(canceled, requested) * 100.0, F.lit(0.0))
    active = F.count_if((F.col("n_assigned") + F.col("n_arrived") + F.col("n_started")) > 0)

    def mean(s, c):
        return F.try_divide(F.sum(s).cast("double"), F.sum(c).cast("double"))

    return facts.agg(
        F.coalesce(requested, F.lit(0)).cast("bigint").alias("requested_rides"),
        F.coalesce(F.sum("n_completed"), F.lit(0)).cast("bigint").alias("completed_rides"),
        F.coalesce(canceled, F.lit(0)).cast("bigint").alias("canceled_rides"),
        cr.alias("cancellation_rate"),
        F.when(F.coalesce(requested, F.lit(0)) == 0, F.lit(0.0)).otherwise(100.0 - cr).alias("acceptance_ratio"),
        active.alias("active_rides"),
        mean("s_utd", "c_utd").alias("avg_driver_rating"),
        mean("s_dtu", "c_dtu").alias("avg_user_rating"),
        mean("s_dur", "c_dur").alias("avg_duration"),
        mean("s_dist", "c_dist").alias("avg_distance"),
        F.coalesce(mean("s_wait", "c_wait"), F.lit(0.0)).alias("avg_wait_time"),
    )


RIDE_METRICS_SQL = """
WITH w AS (
  SELECT s.rn, (epoch_us(s."timestamp") - epoch_us(max(r."timestamp"))) / 6e7 AS wait
  FROM (SELECT *, row_number() OVER () AS rn FROM ride_events WHERE event_type = 'RIDE_STARTED') s
  JOIN ride_events r ON r.ride_id = s.ride_id AND r.event_type = 'RIDE_REQUESTED'
       AND r."timestamp" <= s."timestamp"
  GROUP BY s.rn, s."timestamp"),
a AS (SELECT count(DISTINCT ride_id) AS active_rides FROM ride_events
      WHERE event_type IN ('DRIVER_ASSIGNED', 'DRIVER_ARRIVED', 'RIDE_STARTED')),
m AS (SELECT count(*) FILTER (WHERE event_type = 'RIDE_REQUESTED') AS requested_rides,
             count(*) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS completed_rides,
             count(*) FILTER (WHERE event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS canceled_rides,
             avg(ratings.user_to_driver_rating::DOUBLE) AS avg_driver_rating,
             avg(ratings.driver_to_user_rating::DOUBLE) AS avg_user_rating,
             avg(CASE WHEN event_type = 'RIDE_COMPLETED' THEN ride_details.actual_duration_minutes::DOUBLE END) AS avg_duration,
             avg(CASE WHEN event_type = 'RIDE_COMPLETED' THEN ride_details.distance_km::DOUBLE END) AS avg_distance
      FROM ride_events)
SELECT requested_rides, completed_rides, canceled_rides,
       coalesce(100.0 * canceled_rides / nullif(requested_rides, 0), 0.0) AS cancellation_rate,
       CASE WHEN requested_rides = 0 THEN 0.0 ELSE 100.0 - 100.0 * canceled_rides / requested_rides END
         AS acceptance_ratio,
       active_rides, avg_driver_rating, avg_user_rating, avg_duration, avg_distance,
       coalesce((SELECT avg(wait) FROM w), 0.0) AS avg_wait_time
FROM m, a
"""


# Allowed consecutive event types of one ride (from -> to).
LIFECYCLE_TRANSITIONS = [
    ("RIDE_REQUESTED", "DRIVER_ASSIGNED"), ("RIDE_REQUESTED", "RIDE_CANCELED_BY_USER"),
    ("DRIVER_ASSIGNED", "DRIVER_ARRIVED"), ("DRIVER_ASSIGNED", "RIDE_CANCELED_BY_DRIVER"),
    ("DRIVER_ARRIVED", "RIDE_STARTED"), ("RIDE_STARTED", "RIDE_COMPLETED"),
    ("RIDE_COMPLETED", "PAYMENT_COMPLETED"), ("PAYMENT_COMPLETED", "USER_RATED_DRIVER"),
    ("PAYMENT_COMPLETED", "DRIVER_RATED_USER"), ("USER_RATED_DRIVER", "DRIVER_RATED_USER"),
    ("DRIVER_RATED_USER", "USER_RATED_DRIVER"),
]


def lifecycle_audit(events: DataFrame) -> DataFrame:
    """Consecutive event pairs of a ride that the lifecycle does not allow.

    Events are deduplicated on event_id, ordered by time and then by the event
    number after the last underscore of event_id.  A ride whose first event is
    not a request is reported with a null ``from`` side.  Windows are per ride,
    so no partition holds more than one ride's events.
    """
    dedup = events.select("ride_id", "event_id", "event_type", "timestamp").dropDuplicates(["event_id"])
    seq = F.element_at(F.split("event_id", "_"), -1).try_cast("bigint")
    w = Window.partitionBy("ride_id").orderBy("timestamp", "_seq", "event_id")
    pairs = (dedup.withColumn("_seq", seq)
             .withColumn("from_event_id", F.lag("event_id").over(w))
             .withColumn("from_type", F.lag("event_type").over(w))
             .withColumn("_pos", F.row_number().over(w)))
    conds = None
    for a, b in LIFECYCLE_TRANSITIONS:
        c = (F.col("from_type") == a) & (F.col("event_type") == b)
        conds = c if conds is None else (conds | c)
    first_bad = (F.col("_pos") == 1) & (F.col("event_type") != "RIDE_REQUESTED")
    later_bad = (F.col("_pos") > 1) & ~F.coalesce(conds, F.lit(False))
    return pairs.where(first_bad | later_bad).select(
        "ride_id",
        F.when(F.col("_pos") > 1, F.col("from_event_id")).alias("from_event_id"),
        F.when(F.col("_pos") > 1, F.col("from_type")).alias("from_type"),
        F.col("event_id").alias("to_event_id"),
        F.col("event_type").alias("to_type"),
    )


LIFECYCLE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) ride_id, event_id, event_type, "timestamp" FROM ride_events),
o AS (SELECT *, lag(event_id) OVER w AS from_event_id, lag(event_type) OVER w AS from_type,
             row_number() OVER w AS pos
      FROM d WINDOW w AS (PARTITION BY ride_id ORDER BY "timestamp",
                          TRY_CAST(split_part(event_id, '_', -1) AS BIGINT), event_id))
SELECT ride_id,
       CASE WHEN pos > 1 THEN from_event_id END AS from_event_id,
       CASE WHEN pos > 1 THEN from_type END AS from_type,
       event_id AS to_event_id, event_type AS to_type
FROM o
WHERE (pos = 1 AND event_type <> 'RIDE_REQUESTED')
   OR (pos > 1 AND NOT coalesce(
        (from_type = 'RIDE_REQUESTED' AND event_type IN ('DRIVER_ASSIGNED', 'RIDE_CANCELED_BY_USER'))
     OR (from_type = 'DRIVER_ASSIGNED' AND event_type IN ('DRIVER_ARRIVED', 'RIDE_CANCELED_BY_DRIVER'))
     OR (from_type = 'DRIVER_ARRIVED' AND event_type = 'RIDE_STARTED')
     OR (from_type = 'RIDE_STARTED' AND event_type = 'RIDE_COMPLETED')
     OR (from_type = 'RIDE_COMPLETED' AND event_type = 'PAYMENT_COMPLETED')
     OR (from_type = 'PAYMENT_COMPLETED' AND event_type IN ('USER_RATED_DRIVER', 'DRIVER_RATED_USER'))
     OR (from_type = 'USER_RATED_DRIVER' AND event_type = 'DRIVER_RATED_USER')
     OR (from_type = 'DRIVER_RATED_USER' AND event_type = 'USER_RATED_DRIVER'), false))
"""

