"""User and ride features of a few made-up rides, with values computed by hand."""

from __future__ import annotations

import pytest
from builders import at, ride_row, rides, specials, users_static, venue

from ridepulse.operators import outliers

ARENA, HOME, FAR = (40.0, -3.0), (40.5, -3.5), (41.0, -4.0)
SATURDAY = 5 * 86_400


@pytest.fixture(scope="module")
def events(spark):
    return rides(spark, [
        ride_row("E1", "R1", "RIDE_REQUESTED", at(0), pickup=ARENA, dropoff=HOME, distance=2.0),
        ride_row("E2", "R2", "RIDE_REQUESTED", at(3600), pickup=HOME, dropoff=ARENA, distance=4.0),
        ride_row("E3", "R3", "RIDE_REQUESTED", at(SATURDAY + 3600), pickup=FAR, dropoff=FAR),
        ride_row("E4", "R4", "RIDE_REQUESTED", at(60), user_id="U2", distance=1.0),
    ])


@pytest.fixture(scope="module")
def venues(spark):
    return specials(spark, [venue("Arena", "concert", *ARENA)])


def test_outlier_features_and_table(spark):
    full = ride_row("E1", "R1", "RIDE_COMPLETED", at(0), pickup=ARENA, dropoff=HOME, distance=7.5, est=10, act=12, traffic="High",
                    delay=5, speed=30.0)
    bare = ride_row("E2", "R2", "RIDE_COMPLETED", at(3600))
    events = rides(spark, [full, full, bare, ride_row("E3", "R1", "RIDE_STARTED", at(0))])
    got = {r.event_id: r.features for r in outliers.outlier_features(events, outliers.fit_traffic_codes(events)).collect()}
    assert got == {"E1": [40.0, -3.0, 40.5, -3.5, 0, 7.5, 10, 12, 5, 30, 3, 16, 12, 0], "E2": [-100.0] * 10 + [3, 16, 13, 0]}
