"""Build small ride tables for tests from compact row descriptions.

All people, places and events built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ridepulse.sources.schemas import (
    DRIVERS_DYNAMIC, DRIVERS_STATIC, RIDE_EVENT, SPECIAL_EVENT, USERS_STATIC,
)

T0 = dt.datetime(2026, 3, 16, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ride_row(event_id, ride_id, event_type, seconds, user_id="U1", driver_id=None, pickup=None, dropoff=None,
             distance=None, est=None, act=None, vehicle_type=None, surge=None, fare=None, utd=None, dtu=None,
             traffic=None, delay=None, speed=None):
    def loc(p):
        return None if p is None else (p[0], p[1], "1 Test Street", "Testville")

    details = None
    if any(v is not None for v in (distance, est, act, vehicle_type, surge, fare)):
        details = (distance, est, act, vehicle_type, fare, surge, fare)
    ratings = None if utd is None and dtu is None else (utd, dtu, None, None)
    traffic_rec = None if traffic is None and delay is None else (traffic, delay)
    driver_loc = None if speed is None else (40.4, -3.7, 0.0, speed)
    ts = seconds if isinstance(seconds, dt.datetime) else at(seconds)
    return (event_id, ride_id, event_type, ts, user_id, driver_id, loc(pickup), loc(dropoff), details, None,
            ratings, None, traffic_rec, driver_loc, "1.0", "iOS", "S-test")


def rides(spark, rows):
    return spark.createDataFrame(rows, RIDE_EVENT)


def drivers_static(spark, rows):
    """rows: (driver_id, vehicle, vehicle_type, powertrain)."""
    full = [(d, "Test", "Driver", 30, "Female", "000", "t@example.com", "LIC-1", v, "2020-01-01", vt, p)
            for d, v, vt, p in rows]
    return spark.createDataFrame(full, DRIVERS_STATIC)


def drivers_dynamic(spark, rows):
    """rows: (driver_id, rating, no_of_rides, cancellation_rate)."""
    full = [(d, r, n, c, 1000.0, 100.0, T0) for d, r, n, c in rows]
    return spark.createDataFrame(full, DRIVERS_DYNAMIC)


def users_static(spark, rows):
    """rows: (user_id, age, gender, signup_date)."""
    full = [(u, "Test", "User", a, g, "u@example.com", "000", s, "Testville") for u, a, g, s in rows]
    return spark.createDataFrame(full, USERS_STATIC)


def venue(name, etype, lat, lon, arrivals_start="2026-03-16 10:00:00", zone="centre"):
    row = [None] * len(SPECIAL_EVENT.fields)
    names = SPECIAL_EVENT.fieldNames()
    row[names.index("type")] = etype
    row[names.index("name")] = name
    row[names.index("venue_zone")] = zone
    row[names.index("venue_location")] = (lat, lon, "Stadium Road", "Testville")
    row[names.index("arrivals_start")] = arrivals_start
    return tuple(row)


def specials(spark, rows):
    return spark.createDataFrame(rows, SPECIAL_EVENT)
