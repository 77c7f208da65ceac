"""Business rules of the ride platform applied to observed rides.

Trip geometry, zone tagging, the fare formula, the expected-rating rule, the
national holiday calendar and the demand, traffic and surge models are written
as column expressions, so each rule is a projection or a small aggregate over
the ride table.  Fixed rule tables (zones, factors) are attached as one-row
arrays when their estimated size is small; weather and venue windows, which
grow with the event feed, are matched to time points by a bucketed range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import ASSIGNED, COMPLETED, REQUESTED, dense_grid, is_type
from ridepulse.functions.stats import attach_scalars, broadcast_if_small
from ridepulse.operators.specials import parse_event_time

EARTH_RADIUS_KM = 6371.0

# ---------------------------------------------------------------- geometry


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2.0 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial bearing from point 1 to point 2, degrees clockwise from north, in [0, 360)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2) - F.radians(lon1)
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    b = F.pmod(F.degrees(F.atan2(y, x)) + 360.0, F.lit(360.0))
    return F.when(b >= 360.0, b - 360.0).otherwise(b)


def _distinct_of_type(events: DataFrame, etype: str) -> DataFrame:
    return events.where(is_type(etype)).dropDuplicates(["event_id"])


def trip_geometry(events: DataFrame) -> DataFrame:
    """Haversine km and initial bearing from pickup to dropoff for every distinct request."""
    r = _distinct_of_type(events, REQUESTED)
    a, b, c, d = (F.col("pickup_location.latitude"), F.col("pickup_location.longitude"),
                  F.col("dropoff_location.latitude"), F.col("dropoff_location.longitude"))
    ok = a.isNotNull() & b.isNotNull() & c.isNotNull() & d.isNotNull()
    return r.select("event_id", "ride_id", F.when(ok, haversine_km(a, b, c, d)).alias("haversine_km"),
                    F.when(ok, bearing_deg(a, b, c, d)).alias("bearing_deg"))


TRIP_GEOMETRY_SQL = """
WITH r AS (SELECT DISTINCT ON (event_id) event_id, ride_id, radians(pickup_location.latitude) AS p1,
                  radians(pickup_location.longitude) AS l1, radians(dropoff_location.latitude) AS p2,
                  radians(dropoff_location.longitude) AS l2
           FROM ride_events WHERE event_type = 'RIDE_REQUESTED'),
c AS (SELECT *, pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2) AS a,
             degrees(atan2(sin(l2 - l1) * cos(p2), cos(p1) * sin(p2) - sin(p1) * cos(p2) * cos(l2 - l1))) AS b FROM r)
SELECT event_id, ride_id, CASE WHEN a IS NOT NULL THEN 2 * 6371.0 * asin(least(sqrt(a), 1.0)) END AS haversine_km,
       CASE WHEN ((b + 360.0) % 360.0) >= 360.0 THEN ((b + 360.0) % 360.0) - 360.0 ELSE (b + 360.0) % 360.0 END
         AS bearing_deg
FROM c
"""


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``: the first zone (popularity desc, key asc) whose circle holds the point."""
    zs = zones.select("key", F.col("center")[0].alias("clat"), F.col("center")[1].alias("clon"), "radius",
                      "popularity")
    arr = broadcast_if_small(zs.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("popularity")).alias("_p"), F.col("key"), "clat", "clon", "radius"))).alias("_zones")))

    def first_zone(point):
        lat, lon = F.col(f"{point}.latitude"), F.col(f"{point}.longitude")
        hit = F.filter("_zones", lambda z: haversine_km(lat, lon, z["clat"], z["clon"]) <= z["radius"])
        return F.when(lat.isNotNull() & lon.isNotNull(), F.try_element_at(hit, F.lit(1))["key"])

    return trips.join(arr, how="left", on=F.lit(True)).withColumns({
        "pickup_zone": first_zone("pickup_location"), "dropoff_zone": first_zone("dropoff_location")}).drop("_zones")


def assign_zones(events: DataFrame, zones: DataFrame) -> DataFrame:
    """City zones of pickup and dropoff for every distinct request."""
    return with_zones(_distinct_of_type(events, REQUESTED), zones).select(
        "event_id", "ride_id", "pickup_zone", "dropoff_zone")


def _hav_sql(lat, lon):
    return (f"2 * 6371.0 * asin(least(sqrt(pow(sin((radians(z.center[1]) - radians({lat})) / 2), 2) + "
            f"cos(radians({lat})) * cos(radians(z.center[1])) * "
            f"pow(sin((radians(z.center[2]) - radians({lon})) / 2), 2)), 1.0))")


ASSIGN_ZONES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (event_id) event_id, ride_id, pickup_location.latitude AS plat,
                  pickup_location.longitude AS plon, dropoff_location.latitude AS dlat,
                  dropoff_location.longitude AS dlon FROM ride_events WHERE event_type = 'RIDE_REQUESTED'),
p AS (SELECT * FROM (SELECT r.event_id, z.key AS k,
                            row_number() OVER (PARTITION BY r.event_id ORDER BY z.popularity DESC, z.key) AS rn
                     FROM r, zones z WHERE {_hav_sql('r.plat', 'r.plon')} <= z.radius) WHERE rn = 1),
d AS (SELECT * FROM (SELECT r.event_id, z.key AS k,
                            row_number() OVER (PARTITION BY r.event_id ORDER BY z.popularity DESC, z.key) AS rn
                     FROM r, zones z WHERE {_hav_sql('r.dlat', 'r.dlon')} <= z.radius) WHERE rn = 1)
SELECT r.event_id, r.ride_id, p.k AS pickup_zone, d.k AS dropoff_zone
FROM r LEFT JOIN p USING (event_id) LEFT JOIN d USING (event_id)
"""


# ---------------------------------------------------------------- fares and ratings

# Price factor of each vehicle class in the fare formula (others: 1.0).
VEHICLE_PRICE_FACTORS = {"Economy": 1.0, "Comfort": 1.5, "Premium": 2.2, "XL": 1.8}


def expected_fare(km: Column, vehicle_type: Column, surge: Column) -> Column:
    """(5 + 1.2 km) x class factor x surge, rounded to cents."""
    factor = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in VEHICLE_PRICE_FACTORS.items()
                                                       for x in (F.lit(k), F.lit(v))]), vehicle_type), F.lit(1.0))
    return F.round((5.0 + 1.2 * km) * factor * surge, 2)


def fare_audit(events: DataFrame) -> DataFrame:
    """Charged fare of each distinct completed event against the fare formula."""
    c = _distinct_of_type(events, COMPLETED)
    km = F.col("ride_details.distance_km").cast("double")
    surge = F.col("ride_details.surge_multiplier").cast("double")
    vt = F.col("ride_details.vehicle_type")
    exp = F.when(vt.isNull(), expected_fare(km, F.lit("none"), surge)).otherwise(expected_fare(km, vt, surge))
    total = F.col("ride_details.total_fare").cast("double")
    return c.select("event_id", "ride_id", vt.alias("vehicle_type"), exp.alias("expected_fare"),
                    total.alias("total_fare"), (total - exp).alias("fare_gap"))


FARE_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT ON (event_id) event_id, ride_id, ride_details.vehicle_type AS vehicle_type,
                  ride_details.distance_km::DOUBLE AS km, ride_details.surge_multiplier::DOUBLE AS surge,
                  ride_details.total_fare::DOUBLE AS total_fare
           FROM ride_events WHERE event_type = 'RIDE_COMPLETED'),
e AS (SELECT *, round((5 + 1.2 * km) * CASE vehicle_type WHEN 'Economy' THEN 1.0 WHEN 'Comfort' THEN 1.5
                 WHEN 'Premium' THEN 2.2 WHEN 'XL' THEN 1.8 ELSE 1.0 END * surge, 2) AS expected_fare FROM c)
SELECT event_id, ride_id, vehicle_type, expected_fare, total_fare, total_fare - expected_fare AS fare_gap FROM e
"""

# Rating penalty of each traffic level in the expected-rating rule.
TRAFFIC_RATING_PENALTIES = {"MEDIUM": 0.5, "HIGH": 1.0, "SEVERE": 1.5}


def expected_rating(events: DataFrame, drivers_dynamic: DataFrame) -> DataFrame:
    """The rating a completed ride should earn from delay, traffic, surge and driver rating."""
    c = _distinct_of_type(events, COMPLETED)
    d = broadcast_if_small(drivers_dynamic.select("driver_id", F.round(F.col("rating").cast("double"), 1)
                                                  .alias("_drating")))
    j = c.join(d, "driver_id", "left")
    act = F.col("ride_details.actual_duration_minutes").cast("double")
    est = F.col("ride_details.estimated_duration_minutes").cast("double")
    ratio = F.when(est.isNotNull() & act.isNotNull() & (est != 0), act / est)
    r = F.lit(5.0) - F.when(ratio > 1.3, 1.0).when(ratio > 1.1, 0.5).otherwise(0.0)
    lvl = F.col("traffic_conditions.traffic_level")
    pen = F.lit(0.0)
    for k, v in TRAFFIC_RATING_PENALTIES.items():
        pen = F.when(lvl == k, F.lit(v)).otherwise(pen)
    r = r - pen
    surge = F.coalesce(F.round(F.col("ride_details.surge_multiplier").cast("double"), 1), F.lit(1.0))
    r = r - 0.5 * (surge - 1.0) + F.coalesce((F.col("_drating") - 4.5) / 2.0, F.lit(0.0))
    clipped = F.least(F.greatest(r, F.lit(1.0)), F.lit(5.0))
    return j.select("event_id", "ride_id", "driver_id", (F.bround(clipped * 2.0, 0) / 2.0).alias("expected_rating"))


EXPECTED_RATING_SQL = """
WITH c AS (SELECT DISTINCT ON (event_id) * FROM ride_events WHERE event_type = 'RIDE_COMPLETED'),
j AS (SELECT c.event_id, c.ride_id, c.driver_id,
             ride_details.actual_duration_minutes::DOUBLE / nullif(ride_details.estimated_duration_minutes::DOUBLE, 0) AS ratio,
             traffic_conditions.traffic_level AS lvl,
             coalesce(round(ride_details.surge_multiplier::DOUBLE, 1), 1.0) AS surge,
             round(d.rating::DOUBLE, 1) AS dr
      FROM c LEFT JOIN drivers_dynamic d ON c.driver_id = d.driver_id),
r AS (SELECT *, 5.0 - CASE WHEN ratio > 1.3 THEN 1.0 WHEN ratio > 1.1 THEN 0.5 ELSE 0.0 END
                    - CASE lvl WHEN 'MEDIUM' THEN 0.5 WHEN 'HIGH' THEN 1.0 WHEN 'SEVERE' THEN 1.5 ELSE 0.0 END
                    - 0.5 * (surge - 1.0) + coalesce((dr - 4.5) / 2.0, 0.0) AS raw FROM j)
SELECT event_id, ride_id, driver_id, round_even(least(greatest(raw, 1.0), 5.0) * 2.0, 0) / 2.0 AS expected_rating FROM r
"""

# ---------------------------------------------------------------- calendar

# National holidays on fixed dates, as (month, day).
FIXED_HOLIDAYS = [(1, 1), (1, 6), (3, 19), (5, 1), (7, 25), (8, 15), (10, 12), (11, 1), (12, 6), (12, 8),
                  (12, 24), (12, 25), (12, 31)]
# Movable holidays as offsets in days from Western Easter Sunday.
EASTER_OFFSETS = [-3, -2, 60]


def easter_sunday(year: Column) -> Column:
    """Western (Gregorian) Easter Sunday of ``year`` by the anonymous Gregorian computus."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    month = F.floor((h + l_ - 7 * m + 114) / 31).cast("int")
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(y, month, day)


def is_holiday(date: Column) -> Column:
    md = F.struct(F.month(date).alias("m"), F.dayofmonth(date).alias("d"))
    fixed = F.lit(False)
    for mo, dy in FIXED_HOLIDAYS:
        fixed = fixed | ((md["m"] == mo) & (md["d"] == dy))
    easter = easter_sunday(F.year(date))
    movable = F.lit(False)
    for off in EASTER_OFFSETS:
        movable = movable | (date == F.date_add(easter, off))
    return fixed | movable


def day_type_of(date: Column) -> Column:
    """holiday, friday, weekend or weekday, first match wins."""
    wd = F.weekday(date)
    return (F.when(is_holiday(date), "holiday").when(wd == 4, "friday").when(wd >= 5, "weekend")
            .otherwise("weekday"))


def day_type(events: DataFrame) -> DataFrame:
    """Each UTC date with ride activity, its row count and its day type."""
    per = events.groupBy(F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("events"))
    return per.withColumn("day_type", day_type_of(F.col("date")))


DAY_TYPE_SQL = """
WITH d AS (SELECT "timestamp"::DATE AS date, count(*) AS events FROM ride_events GROUP BY 1),
y AS (SELECT *, year(date) AS yr FROM d),
e AS (SELECT *, yr % 19 AS a, yr // 100 AS b, yr % 100 AS c FROM y),
e2 AS (SELECT *, (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h FROM e),
e3 AS (SELECT *, (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l FROM e2),
e4 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e3),
es AS (SELECT *, make_date(yr::BIGINT, ((h + l - 7 * m + 114) // 31)::BIGINT, (((h + l - 7 * m + 114) % 31) + 1)::BIGINT) AS easter FROM e4)
SELECT date, events, CASE
  WHEN (month(date), day(date)) IN ((1, 1), (1, 6), (3, 19), (5, 1), (7, 25), (8, 15), (10, 12), (11, 1),
                                    (12, 6), (12, 8), (12, 24), (12, 25), (12, 31))
       OR date IN (easter - 3, easter - 2, easter + 60) THEN 'holiday'
  WHEN isodow(date) = 5 THEN 'friday'
  WHEN isodow(date) >= 6 THEN 'weekend'
  ELSE 'weekday' END AS day_type
FROM es
"""


# ---------------------------------------------------------------- demand, traffic and surge

#: Traffic factor of a venue event over its ride activity window, where the event names none.
VENUE_TRAFFIC = {"concert": 1.8, "sports": 2.2}


def with_base_factor(points: DataFrame, t: str, factors: DataFrame, model: str, day_type: Column, name: str) -> DataFrame:
    """Add ``name``: the product of the model's hour, weekday and month factors at the time ``t``.

    ``factors`` has ``model, kind, day_type, number, factor``; hours are looked up by ``day_type``.  A factor that the
    table lacks is 1.
    """
    own, out, product = factors.where(F.col("model") == model), points.withColumn("_kind", day_type), F.lit(1.0)
    for kind, number in (("hour", F.hour(t)), ("weekday", F.weekday(t)), ("month", F.month(t))):
        table = own.where(F.col("kind") == kind).groupBy(F.col("number").alias(f"_{kind}"), F.col("day_type").alias("_of")).agg(
            F.first("factor").alias(f"_{kind}_factor"))
        if kind == "hour":
            table = table.withColumnRenamed("_of", "_kind")
        out = out.withColumn(f"_{kind}", number.cast("long")).join(
            broadcast_if_small(table.drop("_of")), [f"_{kind}", "_kind"] if kind == "hour" else f"_{kind}", "left")
        product = product * F.coalesce(f"_{kind}_factor", F.lit(1.0))
    return out.withColumn(name, product).drop("_kind", *[f"_{kind}{end}" for kind in ("hour", "weekday", "month") for end in ("", "_factor")])


def _event_windows(specials: DataFrame) -> DataFrame:
    """``kind, s, e, f``: the windows of special events that modify demand or traffic, with their factors.

    Weather events span their own time and have a factor for demand and one for traffic.  Venue events span arrivals
    to departures and slow traffic.
    """
    w = specials.select(
        "type", parse_event_time("event_start").alias("s"), parse_event_time("event_end").alias("e"), "demand_factor", "traffic_factor",
        parse_event_time("arrivals_start").alias("a"), parse_event_time("departures_end").alias("d"))
    weather = w.where(F.col("type") == "weather")
    usual = F.try_element_at(F.create_map(*[F.lit(x) for pair in VENUE_TRAFFIC.items() for x in pair]), F.col("type"))
    venues = w.where(F.col("type").isin(list(VENUE_TRAFFIC))).select(
        F.lit("traffic").alias("kind"), F.col("a").alias("s"), F.col("d").alias("e"), F.coalesce("traffic_factor", usual).alias("f"))
    for kind in ("demand", "traffic"):
        venues = venues.unionByName(weather.select(F.lit(kind).alias("kind"), "s", "e", F.col(f"{kind}_factor").alias("f")))
    return venues.withColumn("f", F.col("f").cast("double"))


def _covering_product(points: DataFrame, t: str, windows: DataFrame, kind: str, name: str,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Add ``name``: the product of factors of ``kind`` windows with s <= t <= e (1.0 when none).

    A range join done as an equi-join: each window is sent to the time buckets
    it overlaps (clipped to the buckets of the points), matched with the points
    of those buckets and checked exactly, then multiplied per point.  Work grows
    with the matches, never with points x windows, and no list of windows is
    gathered into one row.  ``t`` must identify a point (one row per value).
    """
    p = points.select(F.col(t).alias("_t")).where(F.col("_t").isNotNull()).withColumn(
        "_bk", F.floor(F.unix_seconds("_t") / bucket_seconds))
    span = p.agg(F.min("_bk").alias("_lo"), F.max("_bk").alias("_hi"))
    win = (windows.where((F.col("kind") == kind) & F.col("s").isNotNull() & F.col("e").isNotNull()
                         & F.col("f").isNotNull() & (F.col("s") <= F.col("e")))
           .select("s", "e", "f"))
    first = F.greatest(F.floor(F.unix_seconds("s") / bucket_seconds), F.col("_lo"))
    last = F.least(F.floor(F.unix_seconds("e") / bucket_seconds), F.col("_hi"))
    # span is a single row; the windows are the side that grows.
    spread = (win.join(F.broadcast(span), how="inner", on=F.lit(True)).where(first <= last)
              .select("s", "e", "f", F.explode(F.sequence(first, last)).alias("_bk")))
    hits = (p.join(spread, "_bk").where((F.col("s") <= F.col("_t")) & (F.col("_t") <= F.col("e")))
            .groupBy("_t").agg(F.product("f").alias(name)))
    out = points.join(hits.withColumnRenamed("_t", t), t, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(1.0)).cast("double"))


def _activity_hours(events: DataFrame) -> DataFrame:
    b = events.agg(F.date_trunc("hour", F.min("timestamp")).alias("lo"),
                   F.date_trunc("hour", F.max("timestamp")).alias("hi"))
    return dense_grid(b, "lo", "hi", "hour", "hour_start")


def _with_demand(points: DataFrame, t: str, specials: DataFrame, factors: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add the day type, the base demand and the demand under the weather that covers the time ``t``."""
    typed = points.withColumn("day_type", day_type_of(F.to_date(t)))
    based = with_base_factor(typed, t, factors, "demand", F.col("day_type"), "base_multiplier")
    covered = _covering_product(based, t, _event_windows(specials), "demand", "_weather", bucket_seconds)
    return covered.withColumn("demand_multiplier", F.col("base_multiplier") * F.col("_weather")).drop("_weather")


def demand_index(events: DataFrame, specials: DataFrame, factors: DataFrame) -> DataFrame:
    """Expected demand multiplier of every hour of the ride activity range.

    City-wide weather events covering the hour multiply it by their demand factor;
    venue events are area-specific and leave the city-wide index unchanged.
    """
    return _with_demand(_activity_hours(events), "hour_start", specials, factors).select(
        "hour_start", "day_type", "base_multiplier", "demand_multiplier")


def demand_forecast(events: DataFrame, specials: DataFrame, factors: DataFrame, base_demand: float = 100.0,
                    granularity_minutes: int = 60) -> DataFrame:
    """Expected rides per interval from the mean demand at four evenly spaced times, beside observed requests.

    ``base_demand`` is the number of rides in an hour of multiplier 1; intervals must divide an hour.
    """
    if not 0 < granularity_minutes <= 60 or 60 % granularity_minutes:
        raise ValueError("granularity_minutes must divide 60")
    step = granularity_minutes * 60
    interval = lambda t: F.timestamp_seconds(F.floor(F.unix_seconds(t) / step) * step)
    span = events.agg(interval(F.min("timestamp")).alias("_first"), interval(F.max("timestamp")).alias("_last"))
    starts = F.explode(F.array(*[F.timestamp_seconds(F.unix_seconds("_hour") + s) for s in range(0, 3600, step)]))
    hours = dense_grid(span.select(*[F.date_trunc("hour", c).alias(c) for c in span.columns]), "_first", "_last", "hour", "_hour")
    grid = attach_scalars(hours.select(starts.alias("interval_start")), span).where("interval_start between _first and _last").select("interval_start")
    quarters = F.explode(F.array(*[F.timestamp_seconds(F.unix_seconds("interval_start") + i * step // 4) for i in range(4)]))
    samples = _with_demand(grid.select("interval_start", quarters.alias("_t")), "_t", specials, factors, max(1, step // 4))
    per = samples.groupBy("interval_start").agg(F.avg("demand_multiplier").alias("avg_multiplier"))
    expected = F.floor(F.lit(base_demand) * F.col("avg_multiplier") * (granularity_minutes / 60.0)).cast("bigint")
    observed = events.where(is_type(REQUESTED)).groupBy(interval("timestamp").alias("interval_start")).agg(F.count(F.lit(1)).alias("observed_requests"))
    return (per.select("interval_start", "avg_multiplier", expected.alias("expected_rides"))
            .join(observed, "interval_start", "left")
            .select("interval_start", "avg_multiplier", "expected_rides",
                    F.coalesce("observed_requests", F.lit(0)).cast("bigint").alias("observed_requests")))


def traffic_descriptor(level: Column) -> Column:
    return (F.when(level < 0.3, "LOW").when(level < 0.6, "MEDIUM").when(level < 0.8, "HIGH").otherwise("SEVERE"))


def traffic_index(events: DataFrame, specials: DataFrame, factors: DataFrame) -> DataFrame:
    """Traffic level of every activity hour with its descriptor and trip delay factor.

    level = hourly level x weekday factor x the factor of every weather and venue event covering the hour, clipped to
    0.05 .. 1.
    """
    hours = _covering_product(_activity_hours(events), "hour_start", _event_windows(specials), "traffic", "_events")
    kind = F.when(F.weekday("hour_start") >= 5, "weekend").otherwise("weekday")
    based = with_base_factor(hours, "hour_start", factors, "traffic", kind, "_base")
    level = F.least(F.greatest(F.col("_base") * F.col("_events"), F.lit(0.05)), F.lit(1.0))
    return based.select("hour_start", level.alias("traffic_level"), traffic_descriptor(level).alias("traffic_descriptor"),
                        (1.0 + 1.5 * level).alias("delay_factor"))


def surge_pricing(events: DataFrame, specials: DataFrame, drivers_static: DataFrame, factors: DataFrame) -> DataFrame:
    """Surge each hour should carry: 1 + clip(demand - 1 + 0.5 / free drivers, 0, 2), 3.0 with none free.

    free = fleet size minus distinct drivers assigned in the hour.  Every hour of the ride activity range has a
    row; an hour without assignments has no busy drivers.
    """
    fleet = drivers_static.agg(F.count(F.lit(1)).alias("fleet"))
    busy = (events.where(is_type(ASSIGNED) & F.col("driver_id").isNotNull())
            .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
            .agg(F.count_distinct("driver_id").alias("busy_drivers")))
    hours = _activity_hours(events).join(busy, "hour_start", "left").fillna(0, ["busy_drivers"])
    j = attach_scalars(_with_demand(hours, "hour_start", specials, factors), fleet)
    free = F.col("fleet") - F.col("busy_drivers")
    raw = 1.0 + F.least(F.lit(2.0), F.greatest(F.lit(0.0), (F.col("demand_multiplier") - 1.0) + 0.5 / free.cast("double")))
    surge = F.when(free <= 0, F.lit(3.0)).otherwise(F.round(raw, 1))
    return j.select(F.col("hour_start").alias("window_start"), (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "demand_multiplier", "busy_drivers", free.alias("free_drivers"), surge.alias("surge_multiplier"))


# ---------------------------------------------------------------- vehicles

# Make and model keywords of each vehicle class, in rule order (first match wins).
VEHICLE_CLASS_KEYWORDS = [
    ("Premium", ["bmw", "mercedes", "audi", "lexus"]),
    ("XL", ["sienna", "odyssey", "suburban", "explorer"]),
    ("Comfort", ["camry", "accord", "passat", "mazda"]),
]


def vehicle_class_of(vehicle: Column) -> Column:
    low = F.lower(vehicle)
    expr = None
    for cls, words in VEHICLE_CLASS_KEYWORDS:
        cond = None
        for w in words:
            c = F.coalesce(low.contains(w), F.lit(False))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, cls) if expr is None else expr.when(cond, cls)
    return expr.otherwise("Economy")


def vehicle_class(drivers_static: DataFrame) -> DataFrame:
    return drivers_static.select("driver_id", vehicle_class_of(F.col("vehicle")).alias("vehicle_class"))


VEHICLE_CLASS_SQL = """
SELECT driver_id, CASE
  WHEN contains(lower(vehicle), 'bmw') OR contains(lower(vehicle), 'mercedes') OR contains(lower(vehicle), 'audi')
       OR contains(lower(vehicle), 'lexus') THEN 'Premium'
  WHEN contains(lower(vehicle), 'sienna') OR contains(lower(vehicle), 'odyssey') OR contains(lower(vehicle), 'suburban')
       OR contains(lower(vehicle), 'explorer') THEN 'XL'
  WHEN contains(lower(vehicle), 'camry') OR contains(lower(vehicle), 'accord') OR contains(lower(vehicle), 'passat')
       OR contains(lower(vehicle), 'mazda') THEN 'Comfort'
  ELSE 'Economy' END AS vehicle_class
FROM drivers_static
"""
