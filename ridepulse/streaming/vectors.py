"""User vectors: per user and 10-second event-time window, ride activity statistics.

The same function serves batch and streaming input.  On a stream it applies
the 20-second watermark and is meant for append mode; the profile join comes
after the aggregation, so it touches one row per window instead of one per
event, and the profile table is broadcast only when its estimated size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.stats import broadcast_if_small
from ridepulse.streaming.windows import DEFAULT_WATERMARK, with_watermark

VECTOR_COLUMNS = ["user_id", "window_start", "window_end", "total_rides", "avg_distance_km", "max_distance_km",
                  "avg_pickup_latitude", "avg_pickup_longitude", "avg_dropoff_latitude", "avg_dropoff_longitude",
                  "distance_variance", "hour_variance", "age", "gender", "signup_date"]


def _flat_or_nested(df: DataFrame) -> dict:
    if "distance_km" in df.columns:
        return {"distance": F.col("distance_km"), "plat": F.col("pickup_latitude"),
                "plon": F.col("pickup_longitude"), "dlat": F.col("dropoff_latitude"),
                "dlon": F.col("dropoff_longitude")}
    return {"distance": F.col("ride_details.distance_km"), "plat": F.col("pickup_location.latitude"),
            "plon": F.col("pickup_location.longitude"), "dlat": F.col("dropoff_location.latitude"),
            "dlon": F.col("dropoff_location.longitude")}


def user_vectors(events: DataFrame, users_static: DataFrame, window: str = "10 seconds",
                 watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """One row per (user, window) holding events; accepts nested or flat ride rows."""
    c = _flat_or_nested(events)
    src = with_watermark(events.select("user_id", "timestamp", c["distance"].alias("_dist"),
                                       c["plat"].alias("_plat"), c["plon"].alias("_plon"),
                                       c["dlat"].alias("_dlat"), c["dlon"].alias("_dlon")), watermark)
    d = F.col("_dist").cast("double")
    agg = src.groupBy("user_id", F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.avg(d).alias("avg_distance_km"), F.max("_dist").alias("max_distance_km"),
        F.avg("_plat").alias("avg_pickup_latitude"), F.avg("_plon").alias("avg_pickup_longitude"),
        F.avg("_dlat").alias("avg_dropoff_latitude"), F.avg("_dlon").alias("avg_dropoff_longitude"),
        F.var_samp(d).alias("distance_variance"),
        F.var_samp(F.hour("timestamp").cast("double")).alias("hour_variance"))
    agg = agg.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     *[c for c in VECTOR_COLUMNS[3:12]])
    profiles = broadcast_if_small(users_static.select("user_id", "age", "gender", "signup_date"))
    return agg.join(profiles, "user_id", "left").select(*VECTOR_COLUMNS)


USER_VECTORS_SQL = """
WITH a AS (SELECT user_id, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start, count(*) AS total_rides,
                  avg(ride_details.distance_km::DOUBLE) AS avg_distance_km, max(ride_details.distance_km) AS max_distance_km,
                  avg(pickup_location.latitude) AS avg_pickup_latitude, avg(pickup_location.longitude) AS avg_pickup_longitude,
                  avg(dropoff_location.latitude) AS avg_dropoff_latitude, avg(dropoff_location.longitude) AS avg_dropoff_longitude,
                  var_samp(ride_details.distance_km::DOUBLE) AS distance_variance,
                  var_samp(hour("timestamp")::DOUBLE) AS hour_variance
           FROM ride_events GROUP BY 1, 2)
SELECT a.user_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, total_rides, avg_distance_km,
       max_distance_km, avg_pickup_latitude, avg_pickup_longitude, avg_dropoff_latitude, avg_dropoff_longitude,
       distance_variance, hour_variance, u.age, u.gender, u.signup_date
FROM a LEFT JOIN users_static u ON a.user_id = u.user_id
"""


def user_vectors_health(vectors: DataFrame) -> DataFrame:
    """Row count of the user vectors table and rows without the user's age."""
    return vectors.agg(F.count(F.lit(1)).alias("vector_rows"), F.count_if(F.col("age").isNull()).alias("null_age_rows"))


USER_VECTORS_HEALTH_SQL = ("WITH uv AS (" + USER_VECTORS_SQL + ")\n"
                           "SELECT count(*) AS vector_rows, count(*) FILTER (WHERE age IS NULL) AS null_age_rows FROM uv")


def latest_user_vectors(vectors: DataFrame) -> DataFrame:
    """One row per user: the vector of its latest window."""
    latest = vectors.groupBy("user_id").agg(F.max_by(F.struct(*VECTOR_COLUMNS[1:]), "window_start").alias("_v"))
    return latest.select("user_id", *[F.col(f"_v.{c}").alias(c) for c in VECTOR_COLUMNS[1:]])


def merge_latest(snapshot: DataFrame | None, new_vectors: DataFrame) -> DataFrame:
    """Merge new windows into the per-user snapshot; any order or grouping gives the same result."""
    both = new_vectors.select(*VECTOR_COLUMNS) if snapshot is None else \
        snapshot.select(*VECTOR_COLUMNS).unionByName(new_vectors.select(*VECTOR_COLUMNS))
    return latest_user_vectors(both)


LATEST_USER_VECTORS_SQL = ("WITH uv AS (" + USER_VECTORS_SQL + ")\n"
                           "SELECT * FROM uv QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY window_start DESC) = 1")
