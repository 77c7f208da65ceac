"""Dashboard refreshes: every figure of a page recomputed from the ride files in one job.

The ride files are reduced to a few small tables first, each written once: all
figures of a page come from these.  The refresh melts them into one long table
``(figure, key, metric, value)``, and the caller caches or serves a single result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.columns import weekday_index, weekday_name
from ridepulse.operators import emissions, lifecycle, operations
from ridepulse.session import saved_table

LONG_COLUMNS = ["figure", "key", "metric", "value"]


def melt(df: DataFrame, figure: str, keys: list[str]) -> DataFrame:
    """(figure, key, metric, value) rows of every numeric column of ``df``."""
    numeric = [f.name for f in df.schema.fields if f.name not in keys and isinstance(
        f.dataType, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType))]
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric])
    return df.select(F.lit(figure).alias("figure"), key.alias("key"), F.inline(pairs)).select(*LONG_COLUMNS)


def operations_figures(events: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Each figure with its key columns, from one table per ride, one per minute, and one per ride and driver."""
    rides = saved_table(lifecycle.ride_facts(events), "dashboard", "rides")
    minutes = saved_table(operations.minute_load(events), "dashboard", "minutes")
    parts = saved_table(operations.driver_parts(events), "dashboard", "drivers")

    def requests_per(key: Column, name: str) -> DataFrame:
        return minutes.groupBy(key.alias(name)).agg(F.sum("requests").alias("requests")).where("requests > 0")

    requested = rides.select(F.explode("request_hours").alias("hour_start")).groupBy("hour_start").agg(F.count(F.lit(1)).alias("requests"))
    ratios = minutes.where("c_ratio > 0").select("minute", (F.col("s_ratio") / F.col("c_ratio")).alias("minute_ratio"))
    hour, weekday = F.hour("minute"), weekday_index("minute")
    named = weekday_name(F.col("weekday_index")).alias("weekday_name")
    return {
        "kpis": (lifecycle.ride_kpis(events, rides), []),
        "status_counts": (lifecycle.ride_status_counts(events, rides), []),
        "ride_metrics": (lifecycle.ride_metrics(events, rides), []),
        "hourly_requests": (operations.dense_hours(requested), ["hour_start"]),
        "hourly_request_stats": (operations.hour_stats(requests_per(F.date_trunc("hour", "minute"), "hour_start")), []),
        "hour_of_day": (minutes.groupBy(hour.alias("hour")).agg(F.sum("events").alias("events"), F.sum("requests").alias("requests")), ["hour"]),
        "weekday_requests": (requests_per(weekday, "weekday_index").select("weekday_index", named, "requests"), ["weekday_name"]),
        "peak_hours": (operations.top_three(requests_per(hour, "hour"), "hour", ["hour"]), ["rank", "hour"]),
        "busiest_days": (operations.top_three(requests_per(weekday, "weekday_index"), "weekday_index", ["weekday_index"])
                         .select("rank", named, "requests"), ["rank", "weekday_name"]),
        "response_time": (lifecycle.driver_response_time(events, rides), []),
        "trip_duration": (lifecycle.ride_duration(events, rides), []),
        "tier_summary": (operations.driver_tier_summary(events, parts, rides), ["tier"]),
        "efficiency": (lifecycle.efficiency_summary(events, rides), []),
        "rolling_efficiency": (operations.rolling_means(ratios), ["minute"]),
    }


def operations_dashboard_refresh(events: DataFrame) -> DataFrame:
    """Every operations figure of the ride files, as one long table."""
    parts = [melt(df, name, keys) for name, (df, keys) in operations_figures(events).items()]
    return reduce(DataFrame.unionByName, parts)


def emissions_figures(em: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "totals": (emissions.emission_totals(em), []),
        "peak_offpeak": (emissions.peak_offpeak_emissions(em), []),
        "hour_of_day": (emissions.emissions_by_hour_of_day(em), ["hour"]),
        "weekday": (emissions.emissions_by_weekday(em), ["weekday_name"]),
        "daily_average": (emissions.avg_daily_emissions(em), ["weekday_name"]),
        "hourly_per_ride": (emissions.hourly_emissions_per_ride(em), ["hour_start"]),
        "traffic_delay": (emissions.traffic_delay_pivot(em), ["delay_bucket"]),
        "hotspots": (emissions.emission_hotspots(em), ["lat_cell", "lon_cell"]),
        "spike_rides": (emissions.emission_spike_rides(em), []),
    }


def emissions_dashboard_refresh(em: DataFrame, date_range=("All", "All"), powertrain: str = "All",
                                traffic_level: str = "All", area: str = "All") -> DataFrame:
    """Every carbon footprint figure for the chosen filters, as one long table."""
    rows = emissions.filter_rides(em, date_range=date_range, powertrain=powertrain, traffic_level=traffic_level,
                                  area=area)
    rows = saved_table(rows, "dashboard", "emissions")
    parts = [melt(df, name, keys) for name, (df, keys) in emissions_figures(rows).items()]
    return reduce(DataFrame.unionByName, parts)
