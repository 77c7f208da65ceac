"""Jobs without a fixed SQL statement, checked against direct Python computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import lifecycle, operations
from ridepulse.plans import dashboards
from ridepulse.sources import avro
from ridepulse.sources.tables import RideTables
from ridepulse.streaming import consumer


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_late_event_audit_equals_running_max(spark, request, which):
    data_dir = request.getfixturevalue(which)
    decoded = avro.decode_ride_messages(RideTables(spark, data_dir).ride_messages)
    got = {(r.partition, r.offset): r.lateness_seconds for r in consumer.late_event_audit(decoded).collect()}
    # Broker order; a record without broker time sorts first.
    recs = sorted(((r.broker_timestamp is not None, r.broker_timestamp or 0), r.partition, r.offset, r.timestamp)
                  for r in decoded.where("decode_error IS NULL").collect())
    want = {}
    prior = None
    for _broker, part, off, event_time in recs:
        if prior is not None and event_time is not None:
            lateness = (prior - event_time).total_seconds()
            if lateness > 20:
                want[(part, off)] = lateness
        if event_time is not None:
            prior = event_time if prior is None else max(prior, event_time)
    assert want and got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_dashboard_refresh_equals_the_single_figures(spark, sf001):
    events = RideTables(spark, sf001).ride_events
    got = {(r.figure, r.key, r.metric): r.value for r in dashboards.operations_dashboard_refresh(events).collect()}
    single = {
        "kpis": (lifecycle.ride_kpis, []), "status_counts": (lifecycle.ride_status_counts, []),
        "ride_metrics": (lifecycle.ride_metrics, []), "hourly_requests": (operations.hourly_requests_dense, ["hour_start"]),
        "hourly_request_stats": (operations.hourly_request_stats, []), "hour_of_day": (operations.counts_by_hour_of_day, ["hour"]),
        "weekday_requests": (operations.requests_by_weekday, ["weekday_name"]), "peak_hours": (operations.peak_hours, ["rank", "hour"]),
        "busiest_days": (operations.busiest_days, ["rank", "weekday_name"]), "response_time": (lifecycle.driver_response_time, []),
        "trip_duration": (lifecycle.ride_duration, []), "tier_summary": (operations.driver_tier_summary, ["tier"]),
        "efficiency": (lifecycle.efficiency_summary, []), "rolling_efficiency": (operations.rolling_efficiency, ["minute"])}
    want = {}
    for name, (figure, keys) in single.items():
        rows = {(r.figure, r.key, r.metric): r.value for r in dashboards.melt(figure(events), name, keys).collect()}
        assert rows, name
        want |= rows
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == (None if value is None else pytest.approx(value, nan_ok=True)), key


def _late_brute_force(rows, delay=20):
    want, prior = {}, None
    for _broker, part, off, event_time in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if prior is not None and (prior - event_time).total_seconds() > delay:
            want[(part, off)] = (prior - event_time).total_seconds()
        prior = event_time if prior is None else max(prior, event_time)
    return want


def test_late_event_audit_spreads_a_burst(spark):
    import datetime as dt
    import random

    # Made-up topic records: every record reaches the broker in the same second.
    rng = random.Random(3)
    burst = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(burst, p, o, burst - dt.timedelta(seconds=rng.randrange(0, 90))) for p in range(3) for o in range(400)]
    decoded = spark.createDataFrame(
        [(b, p, o, f"e{p}-{o}", t, None) for b, p, o, t in rows],
        "broker_timestamp timestamp, partition int, offset long, event_id string, timestamp timestamp, "
        "decode_error string")
    got = {(r.partition, r.offset): r.lateness_seconds
           for r in consumer.late_event_audit(decoded, ranges=4).collect()}
    want = _late_brute_force(rows)
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())
    spread = decoded.repartitionByRange(4, "broker_timestamp", "partition", "offset")
    assert spread.select(F.spark_partition_id()).distinct().count() > 1
