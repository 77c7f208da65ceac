"""Column expressions shared by the operators.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.sources.schemas import LOCATION_PREFIXES, RIDE_EVENT

# Full English weekday names, Monday first (weekday index 0 .. 6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

REQUESTED = "RIDE_REQUESTED"
ASSIGNED = "DRIVER_ASSIGNED"
ARRIVED = "DRIVER_ARRIVED"
STARTED = "RIDE_STARTED"
COMPLETED = "RIDE_COMPLETED"
PAID = "PAYMENT_COMPLETED"
USER_RATED = "USER_RATED_DRIVER"
DRIVER_RATED = "DRIVER_RATED_USER"
CANCELED_BY_USER = "RIDE_CANCELED_BY_USER"
CANCELED_BY_DRIVER = "RIDE_CANCELED_BY_DRIVER"
CANCEL_TYPES = [CANCELED_BY_USER, CANCELED_BY_DRIVER]


def col(path: str) -> Column:
    return F.col(path)


def dbl(c) -> Column:
    """Widen a column (single precision included) to double."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def is_type(*types: str) -> Column:
    et = F.col("event_type")
    return et == types[0] if len(types) == 1 else et.isin(list(types))


def weekday_index(ts) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(ts)


def weekday_name(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), (index + 1).cast("int"))


def epoch_micros(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts)


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, with fractions."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1_000_000.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null (no ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(c, digits)


def efficiency_ratio() -> Column:
    """actual / estimated minutes of a completed ride, null unless both exist and estimate > 0."""
    act = F.col("ride_details.actual_duration_minutes")
    est = F.col("ride_details.estimated_duration_minutes")
    return F.when(is_type(COMPLETED) & act.isNotNull() & est.isNotNull() & (est > 0),
                  act.cast("double") / est.cast("double"))


def flatten_rides(events: DataFrame) -> DataFrame:
    """Nested ride events to the 40-column flat ride table.

    Location leaves take pickup_, dropoff_ or driver_ prefixes; a null record
    gives nulls in all its columns.
    """
    cols = []
    for field in RIDE_EVENT.fields:
        if hasattr(field.dataType, "fields"):
            prefix = LOCATION_PREFIXES.get(field.name, "")
            for leaf in field.dataType.fields:
                cols.append(F.col(f"{field.name}.{leaf.name}").alias(prefix + leaf.name))
        else:
            cols.append(F.col(field.name))
    return events.select(*cols)


def time_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Calendar parts used by the stream enrichment: day_of_week is 1 = Sunday."""
    t = F.col(ts)
    dow = F.dayofweek(t)
    return df.withColumns({
        "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t),
        "day_of_week": dow, "day_of_year": F.dayofyear(t),
        "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0),
    })


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Calendar parts used by the pandas-style analytics: weekday is 0 = Monday."""
    t = F.col(ts)
    return df.withColumns({
        "hour": F.hour(t), "date": F.to_date(t),
        "weekday": weekday_index(t), "day_name": weekday_name(weekday_index(t)),
    })


def hour_spine(lo: Column, hi: Column, step: str = "1 hour") -> Column:
    """Array of timestamps from lo to hi, both included, one per step."""
    return F.sequence(lo, hi, F.expr(f"INTERVAL {step}"))


def in_box(lat: Column, lon: Column, clat: Column, clon: Column, dlat: float, dlon: float) -> Column:
    """Inclusive box test; false (never null) when any coordinate is null."""
    inside = (lat.between(clat - dlat, clat + dlat)) & (lon.between(clon - dlon, clon + dlon))
    return F.coalesce(inside, F.lit(False))


def dense_grid(bounds: DataFrame, lo: str, hi: str, unit: str, name: str) -> DataFrame:
    """Every ``unit`` ('day', 'hour' or 'minute') from ``lo`` to ``hi`` of a one-row frame.

    The grid is built in two levels - days first, then the units of each day - so
    no single array grows with the length of the time range.  ``lo`` and ``hi``
    must already be truncated to ``unit``; a null bound gives no rows.
    """
    day = F.expr("INTERVAL 1 DAY")
    days = (bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
            .select(F.explode(F.sequence(F.date_trunc("day", F.col(lo)), F.date_trunc("day", F.col(hi)),
                                         day)).alias("_day"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi")))
    if unit == "day":
        return days.select(F.col("_day").alias(name))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    first = F.greatest(F.col("_day"), F.col("_lo"))
    last = F.least(F.col("_day") + day - step, F.col("_hi"))
    return days.select(F.explode(F.sequence(first, last, step)).alias(name))
