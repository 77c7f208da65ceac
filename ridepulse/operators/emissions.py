"""Carbon footprint analytics over completed rides.

``ride_emissions`` is the input of every figure: completed ride rows joined to
the driver dimension, with the powertrain read from the vehicle description.
The dimension join broadcasts the driver table only when its estimated size is
small; otherwise it is an ordinary shuffled join.  Global sessions are found on
5-minute time buckets (no gap larger than 5 minutes can fall inside one bucket),
so the only ordered pass runs over buckets, whose count is bounded by the
calendar, never over rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import (
    COMPLETED, WEEKDAY_NAMES, dense_grid, epoch_micros, is_type, weekday_index, weekday_name,
)
from ridepulse.functions.stats import attach_scalars, broadcast_if_small, exact_quantiles

# Grams of CO2 per km by the powertrain named in the vehicle description.
EMISSION_FACTORS_G_PER_KM = {"Electric": 124.0, "Hybrid": 162.0, "Gas": 218.0, "Unknown": 180.0}

# kg of CO2 per km by vehicle class and powertrain (gas, hybrid, electric).
CLASS_FACTORS_KG_PER_KM = {
    "Economy": {"gas": 0.15, "hybrid": 0.10, "electric": 0.05},
    "Comfort": {"gas": 0.20, "hybrid": 0.15, "electric": 0.08},
    "XL": {"gas": 0.30, "hybrid": 0.22, "electric": 0.12},
    "Luxury": {"gas": 0.35, "hybrid": 0.25, "electric": 0.15},
}

PEAK_HOURS = [7, 8, 9, 17, 18, 19]
TRAFFIC_LEVELS = ["LOW", "MEDIUM", "HIGH", "SEVERE"]
DELAY_BUCKETS = ["0-10", "10-20", "20-30", "30-40", "40-50", "50-60", "60+"]
GRAMS_PER_TREE = 25_000.0


def powertrain_from_vehicle(vehicle) -> F.Column:
    """The word in the parenthesis ending the vehicle text if it is a known powertrain, else Unknown."""
    word = F.regexp_extract(vehicle, r"\(([^()]*)\)$", 1)
    known = [k for k in EMISSION_FACTORS_G_PER_KM if k != "Unknown"]
    return F.when(word.isin(known), word).otherwise(F.lit("Unknown"))


def _factor_map(d: dict) -> F.Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(float(v)))])


def ride_emissions(events: DataFrame, drivers_static: DataFrame) -> DataFrame:
    """Grams of CO2 per completed ride row: distance x the powertrain's factor."""
    drivers = broadcast_if_small(drivers_static.select("driver_id", "vehicle"))
    rows = events.where(is_type(COMPLETED)).select(
        "event_id", "ride_id", "timestamp", "driver_id",
        F.col("ride_details.distance_km").cast("double").alias("distance_km"),
        F.col("traffic_conditions.traffic_level").alias("traffic_level"),
        F.col("traffic_conditions.estimated_delay_minutes").alias("estimated_delay_minutes"),
        F.col("pickup_location.latitude").alias("pickup_latitude"),
        F.col("pickup_location.longitude").alias("pickup_longitude"))
    j = rows.join(drivers, "driver_id", "left")
    vtype = F.coalesce(powertrain_from_vehicle(F.col("vehicle")), F.lit("Unknown"))
    factor = F.try_element_at(_factor_map(EMISSION_FACTORS_G_PER_KM), vtype)
    return j.select(
        "event_id", "ride_id", "timestamp", "driver_id", "distance_km",
        vtype.alias("vehicle_emissions_type"), factor.alias("emission_factor"),
        (F.col("distance_km") * factor).alias("total_emissions"),
        "traffic_level", "estimated_delay_minutes", "pickup_latitude", "pickup_longitude")


RIDE_EMISSIONS_SQL = """
WITH r AS (
  SELECT e.event_id, e.ride_id, e."timestamp", e.driver_id, e.ride_details.distance_km::DOUBLE AS distance_km,
         CASE WHEN regexp_extract(d.vehicle, '\\(([^()]*)\\)$', 1) IN ('Electric', 'Hybrid', 'Gas')
              THEN regexp_extract(d.vehicle, '\\(([^()]*)\\)$', 1) ELSE 'Unknown' END AS vehicle_emissions_type,
         e.traffic_conditions.traffic_level AS traffic_level,
         e.traffic_conditions.estimated_delay_minutes AS estimated_delay_minutes,
         e.pickup_location.latitude AS pickup_latitude, e.pickup_location.longitude AS pickup_longitude
  FROM ride_events e LEFT JOIN drivers_static d ON e.driver_id = d.driver_id
  WHERE e.event_type = 'RIDE_COMPLETED'),
f AS (SELECT *, CASE vehicle_emissions_type WHEN 'Electric' THEN 124.0 WHEN 'Hybrid' THEN 162.0
                     WHEN 'Gas' THEN 218.0 ELSE 180.0 END::DOUBLE AS emission_factor FROM r)
SELECT event_id, ride_id, "timestamp", driver_id, distance_km, vehicle_emissions_type, emission_factor,
       distance_km * emission_factor AS total_emissions, traffic_level, estimated_delay_minutes,
       pickup_latitude, pickup_longitude
FROM f
"""


def _em(sql_body: str) -> str:
    return "WITH em AS (" + RIDE_EMISSIONS_SQL + ")\n" + sql_body


def ride_emissions_by_class(events: DataFrame, drivers_static: DataFrame,
                            factors: dict | None = None) -> DataFrame:
    """kg CO2 of every ride event from distance, vehicle class and the driver's powertrain."""
    factors = factors or CLASS_FACTORS_KG_PER_KM
    flat = {f"{c}|{p}": v for c, d in factors.items() for p, v in d.items()}
    drivers = broadcast_if_small(drivers_static.select("driver_id", "vehicle_powertrain"))
    j = events.select("event_id", "driver_id", F.col("ride_details.vehicle_type").alias("cls"),
                      F.col("ride_details.distance_km").cast("double").alias("km")).join(drivers, "driver_id", "left")
    cls = F.when(F.col("cls").isin(list(factors)), F.col("cls")).otherwise(F.lit("Economy"))
    pt = F.when(F.col("vehicle_powertrain").isin("gas", "hybrid", "electric"),
                F.col("vehicle_powertrain")).otherwise(F.lit("gas"))
    factor = F.try_element_at(_factor_map(flat), F.concat_ws("|", cls, pt))
    return j.select("event_id", F.coalesce(F.col("km") * factor, F.lit(0.0)).alias("emissions_kg_co2"))


RIDE_EMISSIONS_BY_CLASS_SQL = """
WITH j AS (
  SELECT e.event_id, e.ride_details.distance_km::DOUBLE AS km,
         CASE WHEN e.ride_details.vehicle_type IN ('Economy', 'Comfort', 'XL', 'Luxury')
              THEN e.ride_details.vehicle_type ELSE 'Economy' END AS cls,
         CASE WHEN d.vehicle_powertrain IN ('gas', 'hybrid', 'electric') THEN d.vehicle_powertrain ELSE 'gas' END AS pt
  FROM ride_events e LEFT JOIN drivers_static d ON e.driver_id = d.driver_id)
SELECT event_id, coalesce(km * CASE cls || '|' || pt
    WHEN 'Economy|gas' THEN 0.15 WHEN 'Economy|hybrid' THEN 0.10 WHEN 'Economy|electric' THEN 0.05
    WHEN 'Comfort|gas' THEN 0.20 WHEN 'Comfort|hybrid' THEN 0.15 WHEN 'Comfort|electric' THEN 0.08
    WHEN 'XL|gas' THEN 0.30 WHEN 'XL|hybrid' THEN 0.22 WHEN 'XL|electric' THEN 0.12
    WHEN 'Luxury|gas' THEN 0.35 WHEN 'Luxury|hybrid' THEN 0.25 WHEN 'Luxury|electric' THEN 0.15 END, 0.0)
  AS emissions_kg_co2
FROM j
"""


def emission_totals(em: DataFrame) -> DataFrame:
    """Total grams and tonnes, mean per row (null as 0) and trees needed to offset."""
    total = F.coalesce(F.sum("total_emissions"), F.lit(0.0))
    return em.agg(total.alias("total_grams"),
                  (total / 1_000_000.0).alias("total_tonnes"),
                  F.coalesce(F.avg(F.coalesce("total_emissions", F.lit(0.0))), F.lit(0.0)).alias("avg_per_ride"),
                  (total / GRAMS_PER_TREE).alias("trees_needed"))


EMISSION_TOTALS_SQL = _em("""
SELECT coalesce(sum(total_emissions), 0.0) AS total_grams,
       coalesce(sum(total_emissions), 0.0) / 1000000.0 AS total_tonnes,
       coalesce(avg(coalesce(total_emissions, 0.0)), 0.0) AS avg_per_ride,
       coalesce(sum(total_emissions), 0.0) / 25000.0 AS trees_needed
FROM em
""")


def peak_offpeak_emissions(em: DataFrame) -> DataFrame:
    """Mean emissions in peak vs off-peak hours and their % difference."""
    peak = F.hour("timestamp").isin(PEAK_HOURS)
    agg = em.agg(F.avg(F.when(peak, F.col("total_emissions"))).alias("peak_avg"),
                 F.avg(F.when(~peak, F.col("total_emissions"))).alias("offpeak_avg"))
    pct = F.when(F.col("offpeak_avg").isNull() | (F.col("offpeak_avg") == 0) | F.col("peak_avg").isNull(),
                 F.lit(0.0)).otherwise(100.0 * (F.col("peak_avg") - F.col("offpeak_avg")) / F.col("offpeak_avg"))
    return agg.select("peak_avg", "offpeak_avg", pct.alias("pct_difference"))


PEAK_OFFPEAK_EMISSIONS_SQL = _em("""
, a AS (SELECT avg(total_emissions) FILTER (WHERE hour("timestamp") IN (7, 8, 9, 17, 18, 19)) AS peak_avg,
             avg(total_emissions) FILTER (WHERE hour("timestamp") NOT IN (7, 8, 9, 17, 18, 19)) AS offpeak_avg
      FROM em)
SELECT peak_avg, offpeak_avg,
       CASE WHEN offpeak_avg IS NULL OR offpeak_avg = 0 OR peak_avg IS NULL THEN 0.0
            ELSE 100.0 * (peak_avg - offpeak_avg) / offpeak_avg END AS pct_difference
FROM a
""")


def hourly_emissions_per_ride(em: DataFrame) -> DataFrame:
    """Sum of emissions / distinct rides per clock hour on a dense hourly grid."""
    per = (em.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
           .agg(F.coalesce(F.sum("total_emissions"), F.lit(0.0)).alias("s"),
                F.count_distinct("ride_id").alias("n")))
    bounds = per.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = dense_grid(bounds, "lo", "hi", "hour", "hour_start")
    return grid.join(per, "hour_start", "left").select(
        "hour_start", F.try_divide(F.col("s"), F.col("n").cast("double")).alias("emissions_per_ride"))


HOURLY_EMISSIONS_PER_RIDE_SQL = _em("""
, p AS (SELECT date_trunc('hour', "timestamp") AS hour_start, coalesce(sum(total_emissions), 0.0) AS s,
               count(DISTINCT ride_id) AS n FROM em GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
      FROM p HAVING count(*) > 0)
SELECT g.hour_start, p.s / p.n AS emissions_per_ride FROM g LEFT JOIN p USING (hour_start)
""")


def emissions_by_hour_of_day(em: DataFrame) -> DataFrame:
    """Mean non-null emissions per hour of day (0..23) holding a row."""
    return em.groupBy(F.hour("timestamp").alias("hour")).agg(F.avg("total_emissions").alias("avg_emissions"))


EMISSIONS_BY_HOUR_OF_DAY_SQL = _em("""
SELECT hour("timestamp")::INTEGER AS hour, avg(total_emissions) AS avg_emissions FROM em GROUP BY 1
""")


def _weekdays(spark) -> DataFrame:
    return spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "weekday_index int, weekday_name string")


def emissions_by_weekday(em: DataFrame) -> DataFrame:
    """Total emissions per weekday; all seven weekdays appear, absent ones as 0."""
    per = em.groupBy(weekday_index("timestamp").alias("weekday_index")).agg(
        F.sum("total_emissions").alias("t"))
    return (F.broadcast(_weekdays(em.sparkSession)).join(per, "weekday_index", "left")
            .select("weekday_index", "weekday_name",
                    F.coalesce("t", F.lit(0.0)).alias("total_emissions")))


EMISSIONS_BY_WEEKDAY_SQL = _em("""
, w AS (SELECT (i - 1)::INTEGER AS weekday_index,
               ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i] AS weekday_name
        FROM range(1, 8) t(i)),
p AS (SELECT (isodow("timestamp") - 1)::INTEGER AS weekday_index, sum(total_emissions) AS t FROM em GROUP BY 1)
SELECT w.weekday_index, w.weekday_name, coalesce(p.t, 0.0) AS total_emissions
FROM w LEFT JOIN p USING (weekday_index)
""")


def avg_daily_emissions(em: DataFrame) -> DataFrame:
    """Dense daily totals (a day without rows is 0), averaged per weekday; 7 rows."""
    daily = (em.groupBy(F.date_trunc("day", "timestamp").alias("day"))
             .agg(F.coalesce(F.sum("total_emissions"), F.lit(0.0)).alias("t")))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = dense_grid(bounds, "lo", "hi", "day", "day")
    dense = grid.join(daily, "day", "left").select(
        weekday_index("day").alias("weekday_index"), F.coalesce("t", F.lit(0.0)).alias("t"))
    per = dense.groupBy("weekday_index").agg(F.count(F.lit(1)).alias("days"), F.avg("t").alias("a"))
    return (F.broadcast(_weekdays(em.sparkSession)).join(per, "weekday_index", "left")
            .select("weekday_index", "weekday_name",
                    F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                    F.col("a").alias("avg_daily_emissions")))


AVG_DAILY_EMISSIONS_SQL = _em("""
, d AS (SELECT "timestamp"::DATE AS day, coalesce(sum(total_emissions), 0.0) AS t FROM em GROUP BY 1),
g AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d HAVING count(*) > 0),
dd AS (SELECT (isodow(g.day) - 1)::INTEGER AS weekday_index, coalesce(d.t, 0.0) AS t FROM g LEFT JOIN d USING (day)),
w AS (SELECT (i - 1)::INTEGER AS weekday_index,
             ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i] AS weekday_name
      FROM range(1, 8) t(i))
SELECT w.weekday_index, w.weekday_name, count(dd.t) AS days, avg(dd.t) AS avg_daily_emissions
FROM w LEFT JOIN dd USING (weekday_index) GROUP BY 1, 2
""")


def delay_bucket(delay, open_top: bool = True) -> F.Column:
    """Left-closed 10-minute bins 0-10 .. 50-60, then 60+ (or null with ``open_top=False``)."""
    d = F.col(delay) if isinstance(delay, str) else delay
    expr = F.when(d.isNull() | (d < 0), F.lit(None).cast("string"))
    for i in range(6):
        expr = expr.when(d < (i + 1) * 10, F.lit(f"{i * 10}-{(i + 1) * 10}"))
    return expr.otherwise(F.lit("60+") if open_top else F.lit(None).cast("string"))


def traffic_delay_pivot(em: DataFrame, fill_empty: float | None = 0.0) -> DataFrame:
    """Mean emissions by delay bucket x traffic level; empty cells are ``fill_empty``."""
    b = em.withColumn("delay_bucket", delay_bucket("estimated_delay_minutes")).where(
        F.col("delay_bucket").isNotNull())
    aggs = []
    for lvl in TRAFFIC_LEVELS:
        m = F.avg(F.when(F.col("traffic_level") == lvl, F.col("total_emissions")))
        aggs.append((F.coalesce(m, F.lit(fill_empty)) if fill_empty is not None else m).alias(lvl))
    return b.groupBy("delay_bucket").agg(*aggs)


TRAFFIC_DELAY_PIVOT_SQL = _em("""
, b AS (SELECT *, CASE WHEN estimated_delay_minutes IS NULL OR estimated_delay_minutes < 0 THEN NULL
                       WHEN estimated_delay_minutes >= 60 THEN '60+'
                       ELSE (10 * (estimated_delay_minutes // 10))::VARCHAR || '-'
                            || (10 * (estimated_delay_minutes // 10) + 10)::VARCHAR END AS delay_bucket
        FROM em)
SELECT delay_bucket,
       coalesce(avg(total_emissions) FILTER (WHERE traffic_level = 'LOW'), 0.0) AS "LOW",
       coalesce(avg(total_emissions) FILTER (WHERE traffic_level = 'MEDIUM'), 0.0) AS "MEDIUM",
       coalesce(avg(total_emissions) FILTER (WHERE traffic_level = 'HIGH'), 0.0) AS "HIGH",
       coalesce(avg(total_emissions) FILTER (WHERE traffic_level = 'SEVERE'), 0.0) AS "SEVERE"
FROM b WHERE delay_bucket IS NOT NULL GROUP BY 1
""")


def emissions_by_traffic_level(em: DataFrame) -> DataFrame:
    """Rides and mean emissions for each traffic level, as stored; rides without a level are left out."""
    return (em.where(F.col("traffic_level").isNotNull()).groupBy("traffic_level")
            .agg(F.count(F.lit(1)).alias("rides"), F.avg("total_emissions").alias("avg_emissions")))


EMISSIONS_BY_TRAFFIC_LEVEL_SQL = _em("""
SELECT traffic_level, count(*) AS rides, avg(total_emissions) AS avg_emissions
FROM em WHERE traffic_level IS NOT NULL GROUP BY 1
""")


def emissions_by_vehicle_type(em: DataFrame) -> DataFrame:
    """Rides, total and mean emissions of each powertrain, and its share of all emissions in percent."""
    by_type = em.groupBy("vehicle_emissions_type").agg(
        F.count(F.lit(1)).alias("rides"), F.coalesce(F.sum("total_emissions"), F.lit(0.0)).alias("total_emissions"),
        F.avg("total_emissions").alias("avg_emissions"))
    everything = F.sum("total_emissions").over(Window.partitionBy(F.lit(0)))  # at most four rows
    return by_type.withColumn("share_percent", F.when(everything != 0, 100.0 * F.col("total_emissions") / everything))


EMISSIONS_BY_VEHICLE_TYPE_SQL = _em("""
SELECT vehicle_emissions_type, count(*) AS rides, coalesce(sum(total_emissions), 0.0) AS total_emissions,
       avg(total_emissions) AS avg_emissions,
       100.0 * coalesce(sum(total_emissions), 0.0) / nullif((SELECT sum(total_emissions) FROM em), 0) AS share_percent
FROM em GROUP BY 1
""")


def delay_emissions_fit(em: DataFrame) -> DataFrame:
    """How emissions depend on traffic delay: Pearson correlation and least-squares line over all rides, in one row.

    Without two different delays there is no line; without two different emissions there is no correlation.
    """
    x, y = F.col("estimated_delay_minutes").cast("double"), F.col("total_emissions")
    delays_differ, emissions_differ = F.min(x) != F.max(x), F.min(y) != F.max(y)
    return em.where(x.isNotNull() & y.isNotNull()).agg(
        F.count(F.lit(1)).alias("rides"), F.when(delays_differ & emissions_differ, F.corr(x, y)).alias("correlation"),
        F.when(delays_differ, F.regr_slope(y, x)).alias("slope"),
        F.when(delays_differ, F.regr_intercept(y, x)).alias("intercept"))


DELAY_EMISSIONS_FIT_SQL = _em("""
SELECT count(*) AS rides, corr(total_emissions, estimated_delay_minutes) AS correlation,
       regr_slope(total_emissions, estimated_delay_minutes) AS slope,
       regr_intercept(total_emissions, estimated_delay_minutes) AS intercept
FROM em WHERE estimated_delay_minutes IS NOT NULL AND total_emissions IS NOT NULL
""")


def emission_hotspots(em: DataFrame, cell: float = 0.01) -> DataFrame:
    """Emissions summed per pickup grid cell of ``cell`` degrees."""
    rows = em.where(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
    return (rows.groupBy(F.floor(F.col("pickup_latitude") / F.lit(float(cell))).cast("bigint").alias("lat_cell"),
                         F.floor(F.col("pickup_longitude") / F.lit(float(cell))).cast("bigint").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.coalesce(F.sum("total_emissions"), F.lit(0.0)).alias("total_emissions")))


EMISSION_HOTSPOTS_SQL = _em("""
SELECT floor(pickup_latitude / 0.01)::BIGINT AS lat_cell, floor(pickup_longitude / 0.01)::BIGINT AS lon_cell,
       count(*) AS rides, coalesce(sum(total_emissions), 0.0) AS total_emissions
FROM em WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL GROUP BY 1, 2
""")


def emission_spike_rides(em: DataFrame, p: float = 0.95) -> DataFrame:
    """Rows strictly above the interpolated ``p`` quantile of emissions (null as 0)."""
    v = em.select(F.coalesce("total_emissions", F.lit(0.0)).alias("v"))
    q = exact_quantiles(v, "v", [p], ["threshold"])
    return attach_scalars(v, q).agg(
        F.first("threshold").alias("threshold"),
        F.count_if(F.col("v") > F.col("threshold")).alias("spike_rides"))


EMISSION_SPIKE_RIDES_SQL = _em("""
, v AS (SELECT coalesce(total_emissions, 0.0) AS v FROM em),
q AS (SELECT quantile_cont(v, 0.95) AS threshold FROM v)
SELECT q.threshold, (SELECT count(*) FROM v WHERE v.v > q.threshold) AS spike_rides FROM q
""")


def emission_sessions(em: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Activity sessions on one global timeline, split where the gap exceeds ``gap_minutes``."""
    gap_us = gap_minutes * 60 * 1_000_000
    rows = em.select("ride_id", "timestamp", "total_emissions",
                     F.floor(epoch_micros("timestamp") / F.lit(gap_us)).alias("_bucket"))
    buckets = rows.groupBy("_bucket").agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    w = Window.orderBy("_bucket")  # one row per non-empty bucket: bounded by the calendar
    prev_hi = F.lag("_hi").over(w)
    brk = F.when(prev_hi.isNull() | ((epoch_micros("_lo") - epoch_micros(prev_hi)) > gap_us), 1).otherwise(0)
    sid = (buckets.withColumn("_brk", brk)
           .withColumn("session_id", (F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
                       .cast("bigint"))
           .select("_bucket", "session_id"))
    return (rows.join(broadcast_if_small(sid), "_bucket")
            .groupBy("session_id").agg(
                F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
                F.count_distinct("ride_id").alias("rides"),
                F.coalesce(F.sum("total_emissions"), F.lit(0.0)).alias("total_emissions")))


EMISSION_SESSIONS_SQL = _em("""
, o AS (SELECT *, CASE WHEN lag("timestamp") OVER (ORDER BY "timestamp") IS NULL
                         OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (ORDER BY "timestamp")) > 300000000
                       THEN 1 ELSE 0 END AS brk FROM em),
s AS (SELECT *, sum(brk) OVER (ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS sid FROM o)
SELECT sid::BIGINT AS session_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(DISTINCT ride_id) AS rides, coalesce(sum(total_emissions), 0.0) AS total_emissions
FROM s GROUP BY sid
""")


def emission_spike_sessions(sessions: DataFrame, p: float = 0.95) -> DataFrame:
    """Sessions whose total emissions are at or above the interpolated ``p`` quantile."""
    q = exact_quantiles(sessions, "total_emissions", [p], ["_threshold"])
    return (attach_scalars(sessions, q).where(F.col("total_emissions") >= F.col("_threshold"))
            .select("session_id", "session_start", "session_end", "rides", "total_emissions"))


EMISSION_SPIKE_SESSIONS_SQL = (EMISSION_SESSIONS_SQL.replace("SELECT sid::BIGINT AS session_id", ", ss AS (SELECT sid::BIGINT AS session_id", 1)
                               + """)
SELECT * FROM ss WHERE total_emissions >= (SELECT quantile_cont(total_emissions, 0.95) FROM ss)
""")


def emission_filter_domains(em: DataFrame) -> DataFrame:
    """Date range and sorted distinct powertrains and traffic levels offered as filters."""
    dates = em.agg(F.min(F.to_date("timestamp")).alias("min_date"), F.max(F.to_date("timestamp")).alias("max_date"))

    def distinct_sorted(c, name):
        vals = em.where(F.col(c).isNotNull()).select(c).distinct()
        return vals.agg(F.sort_array(F.collect_list(c)).alias(name))

    return (dates.join(distinct_sorted("vehicle_emissions_type", "powertrains"), how="left", on=F.lit(True))
            .join(distinct_sorted("traffic_level", "traffic_levels"), how="left", on=F.lit(True)))


EMISSION_FILTER_DOMAINS_SQL = _em("""
SELECT min("timestamp"::DATE) AS min_date, max("timestamp"::DATE) AS max_date,
       coalesce(list_sort(list(DISTINCT vehicle_emissions_type) FILTER (WHERE vehicle_emissions_type IS NOT NULL)), [])
         AS powertrains,
       coalesce(list_sort(list(DISTINCT traffic_level) FILTER (WHERE traffic_level IS NOT NULL)), []) AS traffic_levels
FROM em
""")

# Inclusive pickup boxes (latitude range, longitude range) of the named areas.
AREA_BOXES = {
    "Downtown": ((40.40, 40.43), (-3.71, -3.68)),
    "Airport": ((40.46, 40.50), (-3.57, -3.54)),
    "Business District": ((40.42, 40.45), (-3.69, -3.67)),
}


def _in_area(name: str) -> F.Column:
    (la0, la1), (lo0, lo1) = AREA_BOXES[name]
    return (F.col("pickup_latitude").between(la0, la1) & F.col("pickup_longitude").between(lo0, lo1))


def filter_rides(em: DataFrame, date_range=("All", "All"), powertrain: str = "All",
                 traffic_level: str = "All", area: str = "All") -> DataFrame:
    """The emissions page filters; each parameter set to All is disabled."""
    out = em
    lo, hi = date_range if date_range else ("All", "All")
    if lo != "All" and lo is not None:
        out = out.where(F.to_date("timestamp") >= F.lit(lo).cast("date"))
    if hi != "All" and hi is not None:
        out = out.where(F.to_date("timestamp") <= F.lit(hi).cast("date"))
    if powertrain != "All":
        out = out.where(F.col("vehicle_emissions_type") == powertrain)
    if traffic_level != "All":
        out = out.where(F.coalesce(F.col("traffic_level"), F.lit("Unknown")) == traffic_level)
    if area != "All":
        coords = F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
        if area == "Suburbs":
            any_box = _in_area("Downtown") | _in_area("Airport") | _in_area("Business District")
            out = out.where(coords & ~any_box)
        else:
            out = out.where(coords & _in_area(area))
    return out


EXPORT_COLUMNS = ["ride_id", "timestamp", "total_emissions", "vehicle_emissions_type", "traffic_level"]


def export_emissions_csv(em: DataFrame, path: str, **filters) -> DataFrame:
    """Write the filtered emission rows as one CSV file set with a header; return them read back."""
    rows = filter_rides(em, **filters).select(*EXPORT_COLUMNS)
    rows.write.mode("errorifexists").option("header", True).csv(path)
    schema = "ride_id string, timestamp timestamp, total_emissions double, vehicle_emissions_type string, traffic_level string"
    return em.sparkSession.read.schema(schema).option("header", True).csv(path)


EXPORT_EMISSIONS_CSV_SQL = _em("""
SELECT ride_id, "timestamp", total_emissions, vehicle_emissions_type, traffic_level FROM em
""")
