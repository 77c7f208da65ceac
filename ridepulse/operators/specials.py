"""Special events (concerts and matches): the flat venue table and its reports.

The feed is small and does not grow with ride volume, but every report is a
plain DataFrame job, so it runs unchanged on a feed of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VENUE_TYPES = ["concert", "sports"]
TIME_COLUMNS = ["event_start", "event_end", "arrivals_start", "arrivals_end", "departures_start",
                "departures_end"]


def parse_event_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with a space or a T between date and time, as UTC; else null."""
    c = F.col(c) if isinstance(c, str) else c
    spaced = F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    ok = spaced.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(ok, F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ss")))


def flatten_specials(specials: DataFrame) -> DataFrame:
    """Venue events only, as the 16-column flat table with parsed times."""
    v = "venue_location"
    return specials.where(F.col("type").isin(VENUE_TYPES)).select(
        F.col("type").alias("event_type"), F.col("name").alias("event_name"), "venue_zone",
        F.col(f"{v}.latitude").alias("venue_latitude"), F.col(f"{v}.longitude").alias("venue_longitude"),
        F.col(f"{v}.address").alias("venue_address"), F.col(f"{v}.city").alias("venue_city"),
        *[parse_event_time(c).alias(c) for c in TIME_COLUMNS],
        "arrival_rides", "departure_rides", "estimated_attendees")


_TS_TEMPLATE = ("CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}$') "
           "THEN try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS {c}")

INGEST_SPECIAL_EVENTS_SQL = (
    "SELECT type AS event_type, name AS event_name, venue_zone, venue_location.latitude AS venue_latitude, "
    "venue_location.longitude AS venue_longitude, venue_location.address AS venue_address, "
    "venue_location.city AS venue_city, "
    + ", ".join(_TS_TEMPLATE.format(c=c) for c in TIME_COLUMNS)
    + ", arrival_rides, departure_rides, estimated_attendees FROM special_events "
      "WHERE type IN ('concert', 'sports')")


def _sp(body: str) -> str:
    return "WITH sp AS (" + INGEST_SPECIAL_EVENTS_SQL + ")\n" + body


def _as_of(as_of) -> Column:
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def specials_active(flat: DataFrame, as_of=None) -> DataFrame:
    """Events whose ride activity window (arrivals start .. departures end) covers ``as_of``."""
    t = _as_of(as_of)
    return flat.agg(F.count_if(t.between(F.col("arrivals_start"), F.col("departures_end"))).alias("active_events"))


SPECIALS_ACTIVE_SQL = _sp("""
SELECT count(*) FILTER (WHERE now()::TIMESTAMP BETWEEN arrivals_start AND departures_end) AS active_events FROM sp
""")


def specials_starting_soon(flat: DataFrame, as_of=None, within: str = "1 HOUR") -> DataFrame:
    """Events starting between ``as_of`` and ``as_of`` plus ``within``, both included."""
    t = _as_of(as_of)
    return flat.where(F.col("event_start").between(t, t + F.expr(f"INTERVAL {within}"))).select(
        "event_name", "event_start", "venue_zone")


SPECIALS_STARTING_SOON_SQL = _sp("""
SELECT event_name, event_start, venue_zone FROM sp
WHERE event_start BETWEEN now()::TIMESTAMP AND now()::TIMESTAMP + INTERVAL 1 HOUR
""")


def specials_ending_soon(flat: DataFrame, as_of=None, within: str = "1 HOUR") -> DataFrame:
    """Events ending between ``as_of`` and ``as_of`` plus ``within``, both included."""
    t = _as_of(as_of)
    return flat.where(F.col("event_end").between(t, t + F.expr(f"INTERVAL {within}"))).select(
        "event_name", "event_end", "venue_zone")


SPECIALS_ENDING_SOON_SQL = _sp("""
SELECT event_name, event_end, venue_zone FROM sp
WHERE event_end BETWEEN now()::TIMESTAMP AND now()::TIMESTAMP + INTERVAL 1 HOUR
""")


def specials_ride_volumes(flat: DataFrame) -> DataFrame:
    return flat.select("event_name", "arrival_rides", "departure_rides")


SPECIALS_RIDE_VOLUMES_SQL = _sp("SELECT event_name, arrival_rides, departure_rides FROM sp")


def specials_attendees_by_zone(flat: DataFrame) -> DataFrame:
    return flat.groupBy("venue_zone").agg(F.avg("estimated_attendees").cast("double").alias("avg_attendees"))


SPECIALS_ATTENDEES_BY_ZONE_SQL = _sp(
    "SELECT venue_zone, avg(estimated_attendees)::DOUBLE AS avg_attendees FROM sp GROUP BY venue_zone")


def specials_conversion(flat: DataFrame) -> DataFrame:
    """arrival_rides / estimated_attendees for events with attendees above 0."""
    return flat.where(F.col("estimated_attendees") > 0).select(
        "event_name", (F.col("arrival_rides").cast("double") / F.col("estimated_attendees").cast("double"))
        .alias("conversion"))


SPECIALS_CONVERSION_SQL = _sp(
    "SELECT event_name, arrival_rides::DOUBLE / estimated_attendees AS conversion FROM sp "
    "WHERE estimated_attendees > 0")


def specials_by_type(flat: DataFrame) -> DataFrame:
    return flat.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


SPECIALS_BY_TYPE_SQL = _sp("SELECT event_type, count(*) AS events FROM sp GROUP BY 1")


def specials_duration(flat: DataFrame) -> DataFrame:
    """Mean event_end - event_start in seconds per type, over events with both times."""
    secs = (F.unix_micros("event_end") - F.unix_micros("event_start")) / F.lit(1_000_000.0)
    return (flat.where(F.col("event_start").isNotNull() & F.col("event_end").isNotNull())
            .groupBy("event_type").agg(F.avg(secs).alias("avg_duration_seconds")))


SPECIALS_DURATION_SQL = _sp("""
SELECT event_type, avg((epoch_us(event_end) - epoch_us(event_start)) / 1e6) AS avg_duration_seconds
FROM sp WHERE event_start IS NOT NULL AND event_end IS NOT NULL GROUP BY 1
""")


def specials_timeline(flat: DataFrame) -> DataFrame:
    """Arrival and departure windows, ordered by arrivals_start (nulls last)."""
    return (flat.select("event_name", "arrivals_start", "arrivals_end", "departures_start", "departures_end")
            .orderBy(F.col("arrivals_start").asc_nulls_last()))


SPECIALS_TIMELINE_SQL = _sp("""
SELECT event_name, arrivals_start, arrivals_end, departures_start, departures_end FROM sp
ORDER BY arrivals_start ASC NULLS LAST
""")
