"""Venue relations of ride events: leaving or coming to concerts and matches.

Spatial matching is a grid-cell equi-join, not a nested loop.  Every venue box
is registered in each grid cell it overlaps (cells are one box wide, so a box
touches at most a few cells), and the cell table holds, per cell, the small
array of venues registered there.  A ride row then picks up the arrays of its
pickup cell and of its dropoff cell with two equi-joins on the cell key and
tests the exact boxes with array functions.  No ride row is multiplied, nothing
is collected to the driver, and the cell table is broadcast only when its
estimated size is small (otherwise it is an ordinary shuffled join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import time_features
from ridepulse.functions.stats import broadcast_if_small
from ridepulse.operators.specials import VENUE_TYPES, parse_event_time

# Half-widths of the venue box used by the stream enrichment and the batch
# direction tagging (degrees of latitude and longitude).
RELATION_BOX = (0.004949, 0.00059)
# Half-widths of the wider box of the per-venue proximity report.
PROXIMITY_BOX = (0.00449, 0.0059)


def venues(specials: DataFrame, distinct: bool = False) -> DataFrame:
    """Venue events with coordinates, numbered by arrivals_start (nulls first), then name."""
    v = specials.where(F.col("type").isin(VENUE_TYPES) & F.col("venue_location.latitude").isNotNull()
                       & F.col("venue_location.longitude").isNotNull())
    if distinct:
        v = v.distinct()
    v = v.select(F.col("type").alias("v_type"), F.col("name").alias("v_name"),
                 F.col("venue_location.latitude").cast("double").alias("v_lat"),
                 F.col("venue_location.longitude").cast("double").alias("v_lon"),
                 parse_event_time("arrivals_start").alias("v_arrivals"))
    # The venue feed is a small dimension; this window orders venues, never rides.
    w = Window.orderBy(F.col("v_arrivals").asc_nulls_first(), F.col("v_name"), F.col("v_type"),
                       F.col("v_lat"), F.col("v_lon"))
    return v.withColumn("v_order", F.row_number().over(w))


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("bigint")


def venue_cells(v: DataFrame, half: tuple[float, float], fields: list[str]) -> DataFrame:
    """(lat_cell, lon_cell) -> array of venue structs whose box overlaps that cell."""
    dlat, dlon = half
    clat, clon = 2 * dlat, 2 * dlon
    rec = F.struct(*[F.col(f) for f in fields])
    cells = v.select(
        rec.alias("venue"),
        F.explode(F.sequence(_cell(F.col("v_lat") - dlat, clat), _cell(F.col("v_lat") + dlat, clat))).alias("lat_cell"),
        F.sequence(_cell(F.col("v_lon") - dlon, clon), _cell(F.col("v_lon") + dlon, clon)).alias("_lons"))
    cells = cells.select("venue", "lat_cell", F.explode("_lons").alias("lon_cell"))
    return cells.groupBy("lat_cell", "lon_cell").agg(F.collect_list("venue").alias("venues"))


def _attach_candidates(rows: DataFrame, cells: DataFrame, half: tuple[float, float]) -> DataFrame:
    """Add ``_cand``: venues registered in the pickup cell or the dropoff cell of each row."""
    dlat, dlon = half
    clat, clon = 2 * dlat, 2 * dlon
    cells = broadcast_if_small(cells)
    pc = cells.select(F.col("lat_cell").alias("_plc"), F.col("lon_cell").alias("_ploc"),
                      F.col("venues").alias("_pv"))
    dc = cells.select(F.col("lat_cell").alias("_dlc"), F.col("lon_cell").alias("_dloc"),
                      F.col("venues").alias("_dv"))
    r = rows.withColumns({
        "_plc": _cell(F.col("_plat"), clat), "_ploc": _cell(F.col("_plon"), clon),
        "_dlc": _cell(F.col("_dlat"), clat), "_dloc": _cell(F.col("_dlon"), clon)})
    r = r.join(pc, ["_plc", "_ploc"], "left").join(dc, ["_dlc", "_dloc"], "left")
    empty = F.array().cast(pc.schema["_pv"].dataType)
    cand = F.array_distinct(F.concat(F.coalesce("_pv", empty), F.coalesce("_dv", empty)))
    return r.withColumn("_cand", cand).drop("_plc", "_ploc", "_dlc", "_dloc", "_pv", "_dv")


def _inside(lat: Column, lon: Column, v: Column, half: tuple[float, float]) -> Column:
    dlat, dlon = half
    return F.coalesce(lat.between(v["v_lat"] - dlat, v["v_lat"] + dlat)
                      & lon.between(v["v_lon"] - dlon, v["v_lon"] + dlon), F.lit(False))


def _p_in(x: Column, half: tuple[float, float]) -> Column:
    return _inside(F.col("_plat"), F.col("_plon"), x, half)


def _d_in(x: Column, half: tuple[float, float]) -> Column:
    return _inside(F.col("_dlat"), F.col("_dlon"), x, half)


def _endpoints(events: DataFrame) -> DataFrame:
    return events.withColumns({
        "_plat": F.col("pickup_location.latitude"), "_plon": F.col("pickup_location.longitude"),
        "_dlat": F.col("dropoff_location.latitude"), "_dlon": F.col("dropoff_location.longitude")})


def event_relation(events: DataFrame, specials: DataFrame, half: tuple[float, float] = RELATION_BOX) -> DataFrame:
    """Add event_relation (from_event / to_event / none) and event_name to every row.

    Per venue, only the pickup inside gives from_event and only the dropoff
    inside gives to_event; the last venue (in arrivals order) with a relation wins.
    """
    v = venues(specials)
    cells = venue_cells(v, half, ["v_order", "v_name", "v_lat", "v_lon"])
    r = _attach_candidates(_endpoints(events), cells, half)
    complete = (F.col("_plat").isNotNull() & F.col("_plon").isNotNull() & F.col("_dlat").isNotNull()
                & F.col("_dlon").isNotNull())
    rel = F.transform("_cand", lambda x: F.struct(
        x["v_order"].alias("o"), x["v_name"].alias("n"),
        F.when(_p_in(x, half) & ~_d_in(x, half), "from_event")
        .when(_d_in(x, half) & ~_p_in(x, half), "to_event").alias("r")))
    best = F.when(complete, F.array_max(F.filter(rel, lambda s: s["r"].isNotNull())))
    return (r.withColumn("_best", best)
            .withColumn("event_relation", F.coalesce(F.col("_best.r"), F.lit("none")))
            .withColumn("event_name", F.col("_best.n"))
            .drop("_best", "_cand", "_plat", "_plon", "_dlat", "_dlon"))


def enrich_ride_events(events: DataFrame, specials: DataFrame) -> DataFrame:
    """Calendar parts (day_of_week 1 = Sunday) and the venue relation of every ride row."""
    slim = events.select("event_id", "ride_id", "timestamp", "pickup_location", "dropoff_location")
    rel = event_relation(slim, specials)
    return time_features(rel).select("event_id", "ride_id", "timestamp", "month", "day", "hour", "day_of_week",
                                     "day_of_year", "is_weekend", "event_relation", "event_name")


_VENUES_SQL = """
v AS (SELECT type AS v_type, name AS v_name, venue_location.latitude::DOUBLE AS v_lat,
             venue_location.longitude::DOUBLE AS v_lon,
             CASE WHEN regexp_matches(arrivals_start, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
                  THEN try_strptime(replace(arrivals_start, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS v_arr
      FROM special_events WHERE type IN ('concert', 'sports') AND venue_location.latitude IS NOT NULL
        AND venue_location.longitude IS NOT NULL),
vo AS (SELECT *, row_number() OVER (ORDER BY v_arr ASC NULLS FIRST, v_name, v_type, v_lat, v_lon) AS v_order FROM v)"""

ENRICH_RIDE_EVENTS_SQL = """
WITH""" + _VENUES_SQL + """,
e AS (SELECT row_number() OVER () AS rid, event_id, ride_id, "timestamp", pickup_location.latitude AS plat,
             pickup_location.longitude AS plon, dropoff_location.latitude AS dlat, dropoff_location.longitude AS dlon
      FROM ride_events),
m AS (SELECT e.rid, vo.v_order, vo.v_name,
             plat IS NOT NULL AND plon IS NOT NULL AND dlat IS NOT NULL AND dlon IS NOT NULL AS complete,
             coalesce(plat BETWEEN v_lat - 0.004949 AND v_lat + 0.004949 AND plon BETWEEN v_lon - 0.00059 AND v_lon + 0.00059, false) AS pin,
             coalesce(dlat BETWEEN v_lat - 0.004949 AND v_lat + 0.004949 AND dlon BETWEEN v_lon - 0.00059 AND v_lon + 0.00059, false) AS din
      FROM e, vo),
b AS (SELECT rid, arg_max(CASE WHEN pin THEN 'from_event' ELSE 'to_event' END, v_order) AS rel, arg_max(v_name, v_order) AS nm
      FROM m WHERE pin <> din AND complete GROUP BY rid)
SELECT event_id, ride_id, "timestamp", month("timestamp")::INTEGER AS month, day("timestamp")::INTEGER AS day,
       hour("timestamp")::INTEGER AS hour, (dayofweek("timestamp") + 1)::INTEGER AS day_of_week,
       dayofyear("timestamp")::INTEGER AS day_of_year,
       CASE WHEN dayofweek("timestamp") IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       coalesce(b.rel, 'none') AS event_relation, b.nm AS event_name
FROM e LEFT JOIN b USING (rid)
"""


def with_venue_direction(events: DataFrame, specials: DataFrame,
                         half: tuple[float, float] = RELATION_BOX) -> DataFrame:
    """Add ``direction`` (leaving / coming) and ``event_name`` (the venue type) to every row.

    Venues are deduplicated and reduced to the last venue of each event type in
    arrivals order; types are taken in the order of their first venue, and the
    first type whose box holds the pickup (leaving) or else the dropoff (coming)
    wins.  A null endpoint is outside every box.
    """
    v = venues(specials, distinct=True)
    per_type = v.groupBy("v_type").agg(
        F.max_by(F.struct("v_lat", "v_lon"), "v_order").alias("_last"), F.min("v_order").alias("t_order"))
    kept = per_type.select("v_type", "t_order", F.col("_last.v_lat").alias("v_lat"),
                           F.col("_last.v_lon").alias("v_lon"))
    cells = venue_cells(kept, half, ["t_order", "v_type", "v_lat", "v_lon"])
    r = _attach_candidates(_endpoints(events), cells, half)
    tagged = F.transform("_cand", lambda x: F.struct(
        x["t_order"].alias("o"), x["v_type"].alias("n"),
        F.when(_p_in(x, half), "leaving").when(_d_in(x, half), "coming").alias("d")))
    first = F.array_min(F.filter(tagged, lambda s: s["d"].isNotNull()))
    return (r.withColumn("_f", first)
            .withColumn("direction", F.col("_f.d")).withColumn("event_name", F.col("_f.n"))
            .drop("_f", "_cand", "_plat", "_plon", "_dlat", "_dlon"))


def venue_direction(events: DataFrame, specials: DataFrame, half: tuple[float, float] = RELATION_BOX) -> DataFrame:
    """leaving / coming per row from the last venue of each event type (first type wins)."""
    slim = events.select("event_id", "pickup_location", "dropoff_location")
    return with_venue_direction(slim, specials, half).select("event_id", "direction", "event_name")


VENUE_DIRECTION_SQL = """
WITH""" + _VENUES_SQL.replace("FROM special_events WHERE", "FROM (SELECT DISTINCT * FROM special_events) WHERE") + """,
k AS (SELECT v_type, arg_max(v_lat, v_order) AS v_lat, arg_max(v_lon, v_order) AS v_lon, min(v_order) AS t_order
      FROM vo GROUP BY v_type),
e AS (SELECT row_number() OVER () AS rid, event_id, pickup_location.latitude AS plat,
             pickup_location.longitude AS plon, dropoff_location.latitude AS dlat, dropoff_location.longitude AS dlon
      FROM ride_events),
m AS (SELECT e.rid, k.t_order, k.v_type,
             coalesce(plat BETWEEN v_lat - 0.004949 AND v_lat + 0.004949 AND plon BETWEEN v_lon - 0.00059 AND v_lon + 0.00059, false) AS pin,
             coalesce(dlat BETWEEN v_lat - 0.004949 AND v_lat + 0.004949 AND dlon BETWEEN v_lon - 0.00059 AND v_lon + 0.00059, false) AS din
      FROM e, k),
b AS (SELECT rid, arg_min(CASE WHEN pin THEN 'leaving' ELSE 'coming' END, t_order) AS direction,
             arg_min(v_type, t_order) AS event_name FROM m WHERE pin OR din GROUP BY rid)
SELECT event_id, b.direction, b.event_name FROM e LEFT JOIN b USING (rid)
"""


def venue_proximity(events: DataFrame, specials: DataFrame, half: tuple[float, float] = PROXIMITY_BOX) -> DataFrame:
    """One row per (venue, ride row) whose wide box holds the pickup (leaving) or else the dropoff (coming)."""
    v = venues(specials, distinct=True)
    cells = venue_cells(v, half, ["v_order", "v_name", "v_lat", "v_lon"])
    r = _attach_candidates(_endpoints(events.select("event_id", "pickup_location", "dropoff_location")), cells, half)
    hits = F.filter(F.transform("_cand", lambda x: F.struct(
        x["v_name"].alias("n"), F.when(_p_in(x, half), "leaving").when(_d_in(x, half), "coming").alias("d"))),
        lambda s: s["d"].isNotNull())
    return r.select("event_id", F.explode(hits).alias("_h")).select(
        F.col("_h.n").alias("event_name"), "event_id", F.col("_h.d").alias("direction"))


VENUE_PROXIMITY_SQL = """
WITH v AS (SELECT type, name, venue_location.latitude::DOUBLE AS v_lat, venue_location.longitude::DOUBLE AS v_lon,
                  arrivals_start
           FROM (SELECT DISTINCT * FROM special_events)
           WHERE type IN ('concert', 'sports') AND venue_location.latitude IS NOT NULL
             AND venue_location.longitude IS NOT NULL),
e AS (SELECT event_id, pickup_location.latitude AS plat, pickup_location.longitude AS plon,
             dropoff_location.latitude AS dlat, dropoff_location.longitude AS dlon FROM ride_events),
m AS (SELECT v.name AS event_name, e.event_id,
             coalesce(plat BETWEEN v_lat - 0.00449 AND v_lat + 0.00449 AND plon BETWEEN v_lon - 0.0059 AND v_lon + 0.0059, false) AS pin,
             coalesce(dlat BETWEEN v_lat - 0.00449 AND v_lat + 0.00449 AND dlon BETWEEN v_lon - 0.0059 AND v_lon + 0.0059, false) AS din
      FROM e, v)
SELECT event_name, event_id, CASE WHEN pin THEN 'leaving' ELSE 'coming' END AS direction FROM m WHERE pin OR din
"""
