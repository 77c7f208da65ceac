"""One row per ride, and what whole rides tell about city zones and venues.

Each table reads the ride events once and shuffles them by ride; repeated event
rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import ASSIGNED, CANCEL_TYPES, COMPLETED, PAID, REQUESTED, STARTED, is_type
from ridepulse.functions.stats import broadcast_if_small
from ridepulse.operators.rules import ASSIGN_ZONES_SQL, with_zones
from ridepulse.operators.specials import INGEST_SPECIAL_EVENTS_SQL, flatten_specials
from ridepulse.operators.venues import PROXIMITY_BOX

OUTSIDE = "outside"


def ride_facts(events: DataFrame) -> DataFrame:
    """Timeline, outcome, fare and ratings of each ride; later events overrule earlier ones, null values never do."""
    when = F.struct("timestamp", "event_id")
    first = lambda etype: F.min(F.when(is_type(etype), F.col("timestamp")))
    latest = lambda path: F.max_by(F.col(path), F.when(F.col(path).isNotNull(), when))
    has = lambda *types: F.coalesce(F.bool_or(is_type(*types)), F.lit(False))
    status = (F.when(has(COMPLETED), "completed").when(has(*CANCEL_TYPES), "cancelled")
              .when(has(STARTED), "active").otherwise("pending"))
    return events.groupBy("ride_id").agg(
        F.min_by("user_id", when).alias("user_id"), latest("driver_id").alias("driver_id"), status.alias("status"),
        first(REQUESTED).alias("requested_at"), first(ASSIGNED).alias("assigned_at"), first(STARTED).alias("started_at"),
        first(COMPLETED).alias("completed_at"), first(PAID).alias("paid_at"),
        *[latest(f"ride_details.{c}").alias(c) for c in ("distance_km", "actual_duration_minutes", "surge_multiplier", "total_fare")],
        *[latest(f"ratings.{c}").alias(c) for c in ("user_to_driver_rating", "driver_to_user_rating")])


def _first_sql(etype: str) -> str:
    return f"min(\"timestamp\") FILTER (WHERE event_type = '{etype}')"


def _latest_sql(path: str) -> str:
    return f'first({path} ORDER BY "timestamp" DESC, event_id DESC) FILTER (WHERE {path} IS NOT NULL)'


RIDE_FACTS_SQL = f"""
SELECT ride_id, first(user_id ORDER BY "timestamp", event_id) AS user_id, {_latest_sql('driver_id')} AS driver_id,
       CASE WHEN bool_or(event_type = 'RIDE_COMPLETED') THEN 'completed'
            WHEN bool_or(event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) THEN 'cancelled'
            WHEN bool_or(event_type = 'RIDE_STARTED') THEN 'active' ELSE 'pending' END AS status,
       {_first_sql(REQUESTED)} AS requested_at, {_first_sql(ASSIGNED)} AS assigned_at, {_first_sql(STARTED)} AS started_at,
       {_first_sql(COMPLETED)} AS completed_at, {_first_sql(PAID)} AS paid_at,
       {_latest_sql('ride_details.distance_km')} AS distance_km,
       {_latest_sql('ride_details.actual_duration_minutes')} AS actual_duration_minutes,
       {_latest_sql('ride_details.surge_multiplier')} AS surge_multiplier,
       {_latest_sql('ride_details.total_fare')} AS total_fare,
       {_latest_sql('ratings.user_to_driver_rating')} AS user_to_driver_rating,
       {_latest_sql('ratings.driver_to_user_rating')} AS driver_to_user_rating
FROM ride_events GROUP BY ride_id
"""


def zone_flows(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Requested, completed and cancelled rides, revenue and mean duration for each pair of pickup and dropoff zone.

    A ride belongs to the zones of its earliest request; points in no zone are ``outside``.
    """
    slim = events.where(is_type(REQUESTED, COMPLETED, *CANCEL_TYPES)).select(
        "ride_id", "event_id", "event_type", "timestamp", "pickup_location", "dropoff_location",
        F.col("ride_details.total_fare").cast("double").alias("fare"), F.col("ride_details.actual_duration_minutes").alias("minutes"))
    # Dealt out by ride, so that dropping repeats and grouping need no further shuffle.
    once = slim.repartition("ride_id").dropDuplicates(["ride_id", "event_id"])
    done = lambda c: F.when(is_type(COMPLETED), F.col(c))
    per_ride = once.groupBy("ride_id").agg(
        F.min_by(F.struct("pickup_location", "dropoff_location"),
                 F.when(is_type(REQUESTED), F.struct("timestamp", "event_id"))).alias("trip"),
        F.bool_or(is_type(REQUESTED)).alias("requested"), F.bool_or(is_type(COMPLETED)).alias("completed"),
        F.bool_or(is_type(*CANCEL_TYPES)).alias("cancelled"), F.sum(done("fare")).alias("fare"),
        F.sum(done("minutes")).alias("minutes"), F.count(done("minutes")).alias("timed"))
    tagged = with_zones(per_ride.where("requested").select("*", "trip.*"), zones)
    return tagged.groupBy(*[F.coalesce(z, F.lit(OUTSIDE)).alias(z) for z in ("pickup_zone", "dropoff_zone")]).agg(
        F.count("*").alias("requested_rides"), F.count_if("completed").alias("completed_rides"),
        F.count_if(F.col("cancelled") & ~F.col("completed")).alias("cancelled_rides"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("revenue"),
        F.when(F.sum("timed") > 0, F.sum("minutes") / F.sum("timed")).alias("avg_duration_minutes"))


ZONE_FLOWS_SQL = """
WITH z AS (""" + ASSIGN_ZONES_SQL + """),
q AS (SELECT ride_id, first(event_id ORDER BY "timestamp", event_id) AS event_id FROM ride_events
      WHERE event_type = 'RIDE_REQUESTED' GROUP BY 1),
e AS (SELECT DISTINCT ON (event_id) * FROM ride_events),
f AS (SELECT ride_id, bool_or(event_type = 'RIDE_COMPLETED') AS completed,
             bool_or(event_type IN ('RIDE_CANCELED_BY_USER', 'RIDE_CANCELED_BY_DRIVER')) AS cancelled,
             sum(ride_details.total_fare::DOUBLE) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS fare,
             sum(ride_details.actual_duration_minutes) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS minutes,
             count(ride_details.actual_duration_minutes) FILTER (WHERE event_type = 'RIDE_COMPLETED') AS timed
      FROM e GROUP BY 1)
SELECT coalesce(pickup_zone, 'outside') AS pickup_zone, coalesce(dropoff_zone, 'outside') AS dropoff_zone,
       count(*) AS requested_rides, count(*) FILTER (WHERE completed) AS completed_rides,
       count(*) FILTER (WHERE cancelled AND NOT completed) AS cancelled_rides, coalesce(sum(fare), 0) AS revenue,
       sum(minutes) / nullif(sum(timed), 0) AS avg_duration_minutes
FROM q JOIN z USING (event_id) JOIN f ON f.ride_id = q.ride_id GROUP BY 1, 2
"""


def _cells(low: Column, high: Column, width: float) -> Column:
    """The numbers of all cells of this width that the range touches; none for an empty or unknown range."""
    return F.when(low <= high, F.sequence(F.floor(low / width), F.floor(high / width)))


def special_event_impact(events: DataFrame, specials: DataFrame, half: tuple[float, float] = PROXIMITY_BOX) -> DataFrame:
    """Rides seen at each venue during its arrivals and departures, beside the volumes expected there.

    Venues and rides meet in cells of place and day, so a ride is compared with the venues around it on its day only.
    """
    day, sizes = 86_400.0, [2 * h for h in half]
    flat = flatten_specials(specials).distinct()
    flat = flat.withColumn("venue_key", F.sha2(F.to_json(F.struct(*flat.columns)), 256))
    lat, lon = F.col("venue_latitude").cast("double"), F.col("venue_longitude").cast("double")
    legs = F.explode(F.array(*[F.struct(F.lit(leg).alias("leg"), F.col(f"{leg}_start").alias("since"), F.col(f"{leg}_end").alias("until"))
                               for leg in ("arrivals", "departures")]))
    windows = flat.select("venue_key", lat.alias("v_lat"), lon.alias("v_lon"), legs.alias("w")).select("venue_key", "v_lat", "v_lon", "w.*")
    for name, low, high, width in (
            ("lat_cell", F.col("v_lat") - half[0], F.col("v_lat") + half[0], sizes[0]),
            ("lon_cell", F.col("v_lon") - half[1], F.col("v_lon") + half[1], sizes[1]),
            ("day", F.unix_seconds("since"), F.unix_seconds("until"), day)):
        windows = windows.withColumn(name, F.explode(_cells(low, high, width)))
    arrives = is_type(COMPLETED)
    point = lambda axis: F.when(arrives, F.col(f"dropoff_location.{axis}")).otherwise(F.col(f"pickup_location.{axis}")).cast("double")
    rides = events.where(is_type(COMPLETED, STARTED)).select(
        "ride_id", "timestamp", F.when(arrives, "arrivals").otherwise("departures").alias("leg"),
        point("latitude").alias("lat"), point("longitude").alias("lon")).where("lat is not null and lon is not null")
    rides = rides.withColumns({"lat_cell": F.floor(F.col("lat") / sizes[0]), "lon_cell": F.floor(F.col("lon") / sizes[1]),
                               "day": F.floor(F.unix_seconds("timestamp") / day)})
    near = (F.col("lat").between(F.col("v_lat") - half[0], F.col("v_lat") + half[0])
            & F.col("lon").between(F.col("v_lon") - half[1], F.col("v_lon") + half[1])
            & F.col("timestamp").between(F.col("since"), F.col("until")))
    seen = (rides.join(broadcast_if_small(windows), ["leg", "lat_cell", "lon_cell", "day"]).where(near)
            .select("venue_key", "leg", "ride_id").distinct().groupBy("venue_key")
            .agg(*[F.count(F.when(F.col("leg") == leg, F.col("ride_id"))).alias(f"n_{leg}") for leg in ("arrivals", "departures")]))
    known = lambda leg: lat.isNotNull() & lon.isNotNull() & F.col(f"{leg}_start").isNotNull() & F.col(f"{leg}_end").isNotNull()
    columns = ["event_name", "event_type", "venue_zone", "arrivals_start"]
    for leg, one in (("arrivals", "arrival"), ("departures", "departure")):
        expected, observed = F.col(f"{one}_rides"), F.when(known(leg), F.coalesce(f"n_{leg}", F.lit(0)))
        columns += [expected.alias(f"expected_{leg}"), observed.alias(f"observed_{leg}"),
                    F.when(expected != 0, observed / expected).alias(f"{one}_ratio")]
    return flat.join(seen, "venue_key", "left").select(*columns)


def _observed_sql(leg: str, etype: str, point: str) -> str:
    return f"""CASE WHEN venue_latitude IS NOT NULL AND venue_longitude IS NOT NULL AND {leg}_start IS NOT NULL AND {leg}_end IS NOT NULL
       THEN (SELECT count(DISTINCT ride_id) FROM ride_events r WHERE event_type = '{etype}'
             AND r.{point}.latitude::DOUBLE BETWEEN venue_latitude::DOUBLE - 0.00449 AND venue_latitude::DOUBLE + 0.00449
             AND r.{point}.longitude::DOUBLE BETWEEN venue_longitude::DOUBLE - 0.0059 AND venue_longitude::DOUBLE + 0.0059
             AND r."timestamp" BETWEEN {leg}_start AND {leg}_end) END AS observed_{leg}"""


SPECIAL_EVENT_IMPACT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({INGEST_SPECIAL_EVENTS_SQL})),
o AS (SELECT *, {_observed_sql('arrivals', COMPLETED, 'dropoff_location')},
             {_observed_sql('departures', STARTED, 'pickup_location')} FROM v)
SELECT event_name, event_type, venue_zone, arrivals_start, arrival_rides AS expected_arrivals, observed_arrivals,
       observed_arrivals / nullif(arrival_rides, 0) AS arrival_ratio, departure_rides AS expected_departures,
       observed_departures, observed_departures / nullif(departure_rides, 0) AS departure_ratio
FROM o
"""
