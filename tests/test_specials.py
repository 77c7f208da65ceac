"""Special events at a fixed moment; the events are made up."""

from __future__ import annotations

from builders import specials, venue

from ridepulse.operators import specials as reports
from ridepulse.sources.schemas import SPECIAL_EVENT

NAMES = SPECIAL_EVENT.fieldNames()


def event(name, **times):
    row = list(venue(name, "concert", 40.0, -3.0, arrivals_start=None))
    for column, hour in times.items():
        row[NAMES.index(column)] = f"2026-03-16 {hour}"
    return tuple(row)


def test_reports_at_a_fixed_moment(spark):
    noon = "2026-03-16 12:00:00"
    flat = reports.flatten_specials(specials(spark, [
        event("now", event_start="12:00:00", event_end="13:00:00", arrivals_start="12:00:00", departures_end="14:00:00"),
        event("soon", event_start="13:00:00", event_end="15:00:00", arrivals_start="12:00:01", departures_end="16:00:00"),
        event("over", event_start="11:59:59", event_end="12:00:00", arrivals_start="10:00:00", departures_end="12:00:00"),
        event("later", event_start="13:00:01", event_end="13:00:01", arrivals_start="13:00:00", departures_end="13:30:00"),
        event("no times")]))
    assert reports.specials_active(flat, noon).first().active_events == 2
    assert {r.event_name for r in reports.specials_starting_soon(flat, noon).collect()} == {"now", "soon"}
    assert {r.event_name for r in reports.specials_ending_soon(flat, noon).collect()} == {"now", "over"}
    assert [r.event_name for r in reports.specials_starting_soon(flat, noon, within="2 HOURS").orderBy("event_start").collect()] == ["now", "soon", "later"]
