"""Hand-computed cases at the boundaries of each rule, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import at, drivers_dynamic, drivers_static, ride_row, rides, specials, users_static, venue
from ridepulse.operators import emissions, lifecycle, operations, outliers, rules, venues
from ridepulse.plans import jobs
from ridepulse.sources.schemas import RIDE_EVENT, SPECIAL_EVENT
from ridepulse.streaming import vectors, windows


@pytest.fixture(scope="module")
def four_rides(spark):
    # requested only; assigned and started; completed; cancelled by the user before assignment
    rows = [
        ride_row("a_0", "A", "RIDE_REQUESTED", 0),
        ride_row("b_0", "B", "RIDE_REQUESTED", 0), ride_row("b_1", "B", "DRIVER_ASSIGNED", 10, driver_id="D1"),
        ride_row("b_2", "B", "RIDE_STARTED", 100, driver_id="D1"),
        ride_row("c_0", "C", "RIDE_REQUESTED", 0), ride_row("c_1", "C", "DRIVER_ASSIGNED", 20, driver_id="D1"),
        ride_row("c_2", "C", "DRIVER_ARRIVED", 60, driver_id="D1"),
        ride_row("c_3", "C", "RIDE_STARTED", 120, driver_id="D1"),
        ride_row("c_4", "C", "RIDE_COMPLETED", 720, driver_id="D1", distance=10.0, est=10, act=10),
        ride_row("d_0", "D", "RIDE_REQUESTED", 0), ride_row("d_1", "D", "RIDE_CANCELED_BY_USER", 30),
    ]
    return rides(spark, rows)


def test_status_sets(four_rides):
    r = lifecycle.ride_status_counts(four_rides).first()
    assert (r.pending, r.active, r.completed, r.cancelled) == (2, 1, 1, 1)
    assert lifecycle.acceptance_rate(four_rides).first().acceptance_rate == 0.5
    assert lifecycle.cancellation_rate(four_rides).first().cancellation_rate == 0.25
    assert lifecycle.ride_metrics(four_rides).first().acceptance_ratio == 75.0


def test_pair_gaps_and_wait(four_rides):
    r = lifecycle.driver_response_time(four_rides).first()
    assert (r.pairs, r.avg_response_seconds) == (2, 15.0)
    d = lifecycle.ride_duration(four_rides).first()
    assert (d.pairs, d.avg_trip_minutes) == (1, 10.0)
    w = lifecycle.pickup_wait_time(four_rides).first()
    assert w.starts_matched == 2 and w.avg_wait_minutes == pytest.approx((100 + 120) / 2 / 60)


def test_double_assignment_multiplies_pairs(spark):
    df = rides(spark, [ride_row("x_0", "X", "RIDE_REQUESTED", 0),
                       ride_row("x_1", "X", "DRIVER_ASSIGNED", 10, driver_id="D1"),
                       ride_row("x_2", "X", "DRIVER_ASSIGNED", 30, driver_id="D2")])
    r = lifecycle.driver_response_time(df).first()
    assert (r.pairs, r.avg_response_seconds) == (2, 20.0)


def test_satisfaction_example(spark):
    # mean rating 4, mean ratio 1.5, cancellation 0.25 -> 0.6
    rows = [ride_row(f"r{i}_0", f"R{i}", "RIDE_REQUESTED", 0) for i in range(4)]
    rows += [ride_row("r0_1", "R0", "RIDE_CANCELED_BY_USER", 5)]
    rows += [ride_row("r1_1", "R1", "RIDE_COMPLETED", 50, est=10, act=15),
             ride_row("r1_2", "R1", "USER_RATED_DRIVER", 60, utd=4.0)]
    r = lifecycle.satisfaction_score(rides(spark, rows)).first()
    assert r.satisfaction == pytest.approx(0.6)


def test_rating_tiers(spark):
    rows = [ride_row(f"e{i}", f"R{i}", "USER_RATED_DRIVER", i, driver_id=d, utd=v)
            for i, (d, v) in enumerate([("G", 4.5), ("S", 4.0), ("B", 3.99)])]
    got = {r.driver_id: r.tier for r in operations.driver_rating_tier(rides(spark, rows)).collect()}
    assert got == {"G": "Gold", "S": "Silver", "B": "Bronze"}


def test_venue_relation_last_wins_and_direction_first_wins(spark):
    sp = specials(spark, [venue("First Show", "concert", 40.0, -3.0, "2026-03-16 10:00:00"),
                          venue("Second Match", "sports", 40.0, -3.0, "2026-03-16 11:00:00")])
    ev = rides(spark, [ride_row("p_0", "P", "RIDE_REQUESTED", 0, pickup=(40.0, -3.0), dropoff=(41.0, -3.0)),
                       ride_row("q_0", "Q", "RIDE_REQUESTED", 0, pickup=(40.0, -3.0), dropoff=None)])
    rel = {r.event_id: (r.event_relation, r.event_name) for r in venues.enrich_ride_events(ev, sp).collect()}
    assert rel["p_0"] == ("from_event", "Second Match")
    assert rel["q_0"] == ("none", None)
    d = {r.event_id: (r.direction, r.event_name) for r in venues.venue_direction(ev, sp).collect()}
    assert d["p_0"] == ("leaving", "concert")
    assert d["q_0"] == ("leaving", "concert")


def test_venue_box_bounds_are_inclusive(spark):
    sp = specials(spark, [venue("Edge", "concert", 40.0, -3.0)])
    lat = 40.0 + 0.004949
    ev = rides(spark, [ride_row("e_0", "E", "RIDE_REQUESTED", 0, pickup=(41.0, -3.0), dropoff=(lat, -3.0)),
                       ride_row("f_0", "F", "RIDE_REQUESTED", 0, pickup=(41.0, -3.0), dropoff=(lat + 1e-4, -3.0))])
    rel = {r.event_id: r.event_relation for r in venues.enrich_ride_events(ev, sp).collect()}
    assert rel == {"e_0": "to_event", "f_0": "none"}


def test_emission_factors(spark):
    ds = drivers_static(spark, [("E", "Nissan Leaf 2021 (Electric)", "Economy", "electric"),
                                ("H", "Toyota Prius 2020 (Hybrid)", "Economy", "hybrid"),
                                ("G", "Seat Leon 2019 (Gas)", "Premium", "gas")])
    ev = rides(spark, [ride_row(f"{d}_0", f"R{d}", "RIDE_COMPLETED", 0, driver_id=d, distance=10.0,
                                vehicle_type="Premium") for d in ("E", "H", "G", "X")])
    got = {r.driver_id: r.total_emissions for r in emissions.ride_emissions(ev, ds).collect()}
    assert got == {"E": 1240.0, "H": 1620.0, "G": 2180.0, "X": 1800.0}
    kg = {r.event_id: r.emissions_kg_co2 for r in emissions.ride_emissions_by_class(ev, ds).collect()}
    assert kg["G_0"] == pytest.approx(1.5)


def test_delay_buckets(spark):
    df = spark.createDataFrame([(-1,), (0,), (10,), (60,), (None,)], "d int")
    got = [r.b for r in df.select(emissions.delay_bucket("d").alias("b")).collect()]
    assert got == [None, "0-10", "10-20", "60+", None]


def test_rolling_mean_of_minute_means(spark):
    rows = [ride_row("a", "A", "RIDE_COMPLETED", 0, est=10, act=10),
            ride_row("b", "B", "RIDE_COMPLETED", 1, est=10, act=30),
            ride_row("c", "C", "RIDE_COMPLETED", 120, est=10, act=40)]
    out = operations.rolling_efficiency(rides(spark, rows)).orderBy("minute").collect()
    assert [r.rolling_ratio for r in out] == [2.0, 2.0, 3.0]
    assert [r.minute_ratio for r in out] == [2.0, None, 4.0]


def test_global_sessions_split_over_five_minutes(spark):
    em = spark.createDataFrame([("r1", at(0), 1.0), ("r2", at(300), 1.0), ("r3", at(600.001), None)],
                               "ride_id string, timestamp timestamp, total_emissions double")
    s = emissions.emission_sessions(em).orderBy("session_id").collect()
    assert [(r.session_id, r.rides, r.total_emissions) for r in s] == [(0, 2, 2.0), (1, 1, 0.0)]


def test_equal_values_spikes(spark):
    em = spark.createDataFrame([(f"r{i}", at(i * 1000), 5.0) for i in range(6)],
                               "ride_id string, timestamp timestamp, total_emissions double")
    assert emissions.emission_spike_rides(em).first().spike_rides == 0
    sessions = emissions.emission_sessions(em)
    assert emissions.emission_spike_sessions(sessions).count() == sessions.count()


def test_iqr_example(spark):
    rows = [ride_row(f"e{i}", f"R{i}", "RIDE_COMPLETED", i, fare=v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])]
    got = {r.event_id: r.is_outlier for r in outliers.outliers_iqr(rides(spark, rows)).collect()}
    assert [k for k, v in got.items() if v] == ["e4"]


def test_user_vectors_edge_rows(spark):
    ev = rides(spark, [ride_row("a", "A", "RIDE_REQUESTED", 0, user_id="U1", distance=1.0),
                       ride_row("b", "B", "RIDE_REQUESTED", 0, user_id="U9", distance=2.0)])
    us = users_static(spark, [("U1", 30, "Female", "2024-01-01")])
    got = {r.user_id: r for r in vectors.user_vectors(ev, us).collect()}
    assert got["U1"].distance_variance is None and got["U1"].age == 30
    assert got["U9"].age is None


def test_holidays_2025(spark):
    days = spark.range(0, 365).select(F.date_add(F.lit(dt.date(2025, 1, 1)), F.col("id").cast("int")).alias("d"))
    hol = [r.d for r in days.where(rules.is_holiday(F.col("d"))).collect()]
    assert len(hol) == 16
    assert {dt.date(2025, 4, 17), dt.date(2025, 4, 18), dt.date(2025, 6, 19)} <= set(hol)


def test_expected_rating_rule(spark):
    dd = drivers_dynamic(spark, [("D1", 4.9, 100, 0.0)])
    ev = rides(spark, [ride_row("c", "C", "RIDE_COMPLETED", 0, driver_id="D1", est=10, act=12, surge=1.5,
                                traffic="HIGH")])
    # 5 - 0.5 (ratio 1.2) - 1 (HIGH) - 0.25 (surge 1.5) + 0.2 (rating 4.9) = 3.45 -> 3.5
    assert rules.expected_rating(ev, dd).first().expected_rating == 3.5


def test_trip_geometry_identical_and_null(spark):
    ev = rides(spark, [ride_row("a", "A", "RIDE_REQUESTED", 0, pickup=(40.0, -3.0), dropoff=(40.0, -3.0)),
                       ride_row("b", "B", "RIDE_REQUESTED", 0, pickup=(40.0, -3.0), dropoff=None),
                       ride_row("c", "C", "RIDE_REQUESTED", 0, pickup=(40.0, -3.0), dropoff=(41.0, -3.0))])
    got = {r.event_id: (r.haversine_km, r.bearing_deg) for r in rules.trip_geometry(ev).collect()}
    assert got["a"] == (0.0, 0.0) and got["b"] == (None, None)
    assert got["c"][0] == pytest.approx(111.19, rel=1e-3) and got["c"][1] == pytest.approx(0.0, abs=1e-9)


def test_windows_on_empty_input(spark):
    empty = spark.createDataFrame([], RIDE_EVENT)
    assert windows.window_requests(empty).count() == 0
    assert lifecycle.ride_status_counts(empty).first().pending == 0
    assert lifecycle.driver_response_time(empty).first().avg_response_seconds is None
    assert emissions.emission_totals(emissions.ride_emissions(empty, drivers_static(spark, []))).first().total_grams == 0
    assert operations.hourly_requests_dense(empty).count() == 0
    assert venues.enrich_ride_events(empty, spark.createDataFrame([], SPECIAL_EVENT)).count() == 0


def test_sessions_merge_exact_gap(spark):
    ev = rides(spark, [ride_row("a", "R", "RIDE_REQUESTED", 0), ride_row("b", "R", "DRIVER_ASSIGNED", 120),
                       ride_row("c", "R", "DRIVER_ARRIVED", 240.001)])
    s = windows.ride_sessions(ev).orderBy("session_start").collect()
    assert [r.events for r in s] == [2, 1]
    assert s[0].session_end == at(240)


def test_read_rides_tolerant_fills_and_nulls(spark, tmp_path):
    from ridepulse.sources.avro import FLAT_RIDE
    from ridepulse.sources.tables import read_rides_tolerant

    # Made-up flat ride rows: one lacks most columns, one has an unparseable fare.
    path = tmp_path / "rides.json"
    path.write_text('[{"ride_id": "r1", "event_type": "RIDE_COMPLETED", "total_fare": "12.5"},'
                    ' {"ride_id": "r2", "total_fare": "n/a", "timestamp": "2024-03-01 10:00:00"}]')
    out = read_rides_tolerant(spark, str(tmp_path / "*.json"), FLAT_RIDE)
    assert out.schema.simpleString() == FLAT_RIDE.simpleString()
    rows = {r.ride_id: r for r in out.collect()}
    assert rows["r1"].total_fare == 12.5 and rows["r2"].total_fare is None
    assert rows["r1"].pickup_latitude == 40.0 and rows["r1"].pickup_longitude == -3.0
    assert rows["r1"].traffic_level == "MEDIUM"
    # The column exists in the folder, so a row without it stays null; a folder
    # without the column gets the default time.
    assert rows["r1"].timestamp is None and str(rows["r2"].timestamp) == "2024-03-01 10:00:00"
    (tmp_path / "only").mkdir()
    (tmp_path / "only" / "r.json").write_text('[{"ride_id": "r3"}]')
    only = read_rides_tolerant(spark, str(tmp_path / "only" / "*.json"), FLAT_RIDE).collect()
    assert str(only[0].timestamp) == "2023-01-01 00:00:00" and only[0].traffic_level == "MEDIUM"


def test_covering_product_equals_brute_force(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    points = [base + dt.timedelta(minutes=15 * i) for i in range(200)]
    windows = []
    for _ in range(60):
        s = base + dt.timedelta(minutes=rng.randrange(-600, 3600))
        e = s + dt.timedelta(minutes=rng.randrange(-30, 900))
        windows.append(("weather", s, e, round(rng.uniform(0.5, 2.0), 3), "rain"))
    # Odd rows: null bounds, null factor, a window ending before it starts,
    # one covering the whole range, one outside it, a venue window (other kind)
    # and bounds exactly on points.
    windows += [("weather", None, points[5], 3.0, None), ("weather", points[5], None, 3.0, None),
                ("weather", points[3], points[9], None, None), ("weather", points[9], points[3], 5.0, None),
                ("weather", dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1), 1.5, None),
                ("weather", dt.datetime(1990, 1, 1), dt.datetime(1990, 2, 1), 9.0, None),
                ("venue", points[0], points[-1], 7.0, "concert"),
                ("weather", points[10], points[10], 2.5, None)]
    pts = spark.createDataFrame([(p, i) for i, p in enumerate(points)], "t timestamp, i int")
    win = spark.createDataFrame(windows, "kind string, s timestamp, e timestamp, f double, weather_type string")
    got = {r.i: r.factor for r in rules._covering_product(pts, "t", win, "weather", "factor", 3600).collect()}
    for i, p in enumerate(points):
        want = 1.0
        for kind, s, e, f, _ in windows:
            if kind == "weather" and s is not None and e is not None and f is not None and s <= p <= e:
                want *= f
        assert got[i] == pytest.approx(want, rel=1e-12), i


def test_weather_and_venue_windows_scale_demand_and_traffic(spark):
    # A made-up rain spell (13:00-15:00) and concert (arrivals 16:00 to departures 17:00).
    names = SPECIAL_EVENT.fieldNames()
    weather = [None] * len(names)
    weather[names.index("type")] = "weather"
    weather[names.index("weather_type")] = "rain"
    weather[names.index("event_start")] = "2026-03-16 13:00:00"
    weather[names.index("event_end")] = "2026-03-16 15:00:00"
    weather[names.index("demand_factor")] = 1.5
    weather[names.index("traffic_factor")] = 1.25
    concert = list(venue("Made-up Concert", "concert", 40.0, -3.0, arrivals_start="2026-03-16 16:00:00"))
    concert[names.index("departures_end")] = "2026-03-16T17:00:00"
    ev = rides(spark, [ride_row("e1", "r1", "RIDE_REQUESTED", 0), ride_row("e2", "r2", "RIDE_REQUESTED", 5 * 3600)])
    with_events = specials(spark, [tuple(weather), tuple(concert)])
    # A Monday in March; other days, hours and months have factors that must not count.
    rows = [("demand", "hour", kind, h, h / 10) for h in range(24) for kind in ("weekday", "weekend")] + [
        ("demand", "weekday", "all", 0, 1.1), ("demand", "weekday", "all", 1, 9.0), ("demand", "month", "all", 3, 0.5),
        ("traffic", "hour", "weekday", 13, 0.4), ("traffic", "hour", "weekday", 16, 0.3), ("traffic", "weekday", "all", 0, 0.9)]
    factors = spark.createDataFrame(rows, "model string, kind string, day_type string, number long, factor double")
    demand = {r.hour_start.hour: r for r in rules.demand_index(ev, with_events, factors).collect()}
    assert sorted(demand) == [12, 13, 14, 15, 16, 17]
    for h, r in demand.items():
        assert r.base_multiplier == pytest.approx(h / 10 * 1.1 * 0.5)
        assert r.demand_multiplier == pytest.approx(r.base_multiplier * (1.5 if 13 <= h <= 15 else 1.0))
    traffic = {r.hour_start.hour: r.traffic_level for r in rules.traffic_index(ev, with_events, factors).collect()}
    assert traffic[13] == pytest.approx(0.4 * 0.9 * 1.25) and traffic[16] == pytest.approx(0.3 * 0.9 * 1.8)
    assert traffic[12] == pytest.approx(0.9) and traffic[14] == 1.0
    forecast = rules.demand_forecast(ev, with_events, factors, base_demand=200, granularity_minutes=30).orderBy("interval_start").collect()
    assert [(r.interval_start.hour, r.interval_start.minute) for r in forecast] == [(h, m) for h in range(12, 17) for m in (0, 30)] + [(17, 0)]
    assert [r.observed_requests for r in forecast] == [1] + [0] * 9 + [1]
    assert forecast[0].expected_rides == int(200 * 1.2 * 1.1 * 0.5 / 2)
    # The rain ends at 15:00, which is the first of four times in that half hour.
    assert forecast[6].avg_multiplier == pytest.approx(1.5 * 1.1 * 0.5 * (1.5 + 3) / 4)


def test_jobs_count_hours_in_utc_whatever_the_session_says(spark, sf0001):
    expected = sorted(jobs.counts_by_hour_of_day(spark, sf0001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(jobs.counts_by_hour_of_day(spark, sf0001).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
