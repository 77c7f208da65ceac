"""Tables of whole rides against values worked out by hand; all rides and venues are made up for the tests."""

from __future__ import annotations

from builders import at, ride_row, rides, specials, venue
from ridepulse.operators import trips
from ridepulse.sources.schemas import SPECIAL_EVENT

STADIUM, AWAY = (40.45, -3.69), (40.40, -3.60)


def test_ride_facts_take_the_latest_known_value(spark):
    rows = [ride_row("e1", "R1", "RIDE_REQUESTED", 0, surge=1.0), ride_row("e2", "R1", "DRIVER_ASSIGNED", 60, driver_id="D1"),
            ride_row("e3", "R1", "DRIVER_ASSIGNED", 90, driver_id="D2"), ride_row("e4", "R1", "RIDE_CANCELED_BY_USER", 120, surge=2.0),
            ride_row("e5", "R2", "RIDE_STARTED", 5)]
    got = {r.ride_id: r for r in trips.ride_facts(rides(spark, rows + rows[:2])).collect()}
    assert (got["R1"].status, got["R1"].driver_id, got["R1"].surge_multiplier) == ("cancelled", "D2", 2.0)
    assert (got["R1"].requested_at, got["R1"].assigned_at, got["R1"].completed_at) == (at(0), at(60), None)
    assert (got["R2"].status, got["R2"].driver_id) == ("active", None)


def test_special_event_impact_counts_rides_of_its_windows(spark):
    def event(name, **fields):
        row = dict(zip(SPECIAL_EVENT.fieldNames(), venue(name, "concert", *STADIUM, arrivals_start=None), strict=True))
        return tuple((row | fields).values())

    # Arrivals last until the second day, so they touch two days.
    timed = event("Match", arrivals_start="2026-03-16 12:00:00", arrivals_end="2026-03-17 01:00:00", arrival_rides=4,
                  departures_start="2026-03-17 02:00:00", departures_end="2026-03-17 03:00:00", departure_rides=0)
    rows = [ride_row("a", "R1", "RIDE_COMPLETED", 0, pickup=AWAY, dropoff=STADIUM),
            ride_row("b", "R2", "RIDE_COMPLETED", 13 * 3600, pickup=AWAY, dropoff=STADIUM),
            ride_row("c", "R3", "RIDE_COMPLETED", 13 * 3600 + 1, pickup=AWAY, dropoff=STADIUM),
            ride_row("d", "R4", "RIDE_COMPLETED", 60, pickup=STADIUM, dropoff=AWAY),
            ride_row("e", "R5", "RIDE_STARTED", 14 * 3600, pickup=STADIUM, dropoff=AWAY)]
    got = {r.event_name: r for r in trips.special_event_impact(
        rides(spark, rows + rows[:1]), specials(spark, [timed, timed, event("Untimed", arrival_rides=3)])).collect()}
    assert (got["Match"].observed_arrivals, got["Match"].arrival_ratio) == (2, 0.5)
    assert (got["Match"].observed_departures, got["Match"].departure_ratio) == (1, None)
    assert (got["Untimed"].observed_arrivals, got["Untimed"].arrival_ratio) == (None, None)
