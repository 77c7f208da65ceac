"""Inputs that once went wrong: long topics, impossible timestamps, idle hours and ``file:`` paths."""

from __future__ import annotations

import datetime as dt
import random

from builders import drivers_static, ride_row, rides, specials
from ridepulse.operators import rules
from ridepulse.sources import avro
from ridepulse.sources.tables import RideTables, scan_glob, scan_json
from ridepulse.streaming import consumer


def test_late_event_audit_of_a_long_topic(spark):
    # Made-up records, enough of them that range boundaries are drawn from a sample.
    rng = random.Random(1)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(60_000):
        broker = start + dt.timedelta(seconds=i // 3)
        late = rng.randrange(3600) if rng.random() < 0.01 else rng.randrange(5)
        rows.append((broker, i % 4, i, f"e{i}", broker - dt.timedelta(seconds=late), None))
    decoded = spark.createDataFrame(rows, "broker_timestamp timestamp, partition int, offset long, event_id string, "
                                          "timestamp timestamp, decode_error string").repartition(16)
    want, prior = set(), None
    for _, part, offset, _, event_time, _ in sorted(rows, key=lambda r: r[:3]):
        if prior and (prior - event_time).total_seconds() > 20:
            want.add((part, offset))
        prior = max(prior or event_time, event_time)
    got = [(r.partition, r.offset) for r in consumer.late_event_audit(decoded, ranges=8).collect()]
    assert len(got) == len(want) and set(got) == want


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if byte < 0x80:
            return (value >> 1) ^ -(value & 1), at


def test_impossible_timestamp_is_quarantined_alone(spark, sf0001):
    topic = RideTables(spark, sf0001).ride_messages
    good = {(r.partition, r.offset) for r in avro.decode_ride_messages(topic).where("decode_error IS NULL").collect()}
    row = next(r for r in topic.collect() if (r.partition, r.offset) in good)
    at = 0
    for _ in range(2):  # two strings: event and ride id
        size, at = _varint(row.value, at)
        at += size
    _, at = _varint(row.value, at)  # the event type
    _, end = _varint(row.value, at)
    number, far = 1 << 63, b""  # 2**62 milliseconds in zigzag form
    while number > 0x7F:
        far, number = far + bytes([number & 0x7F | 0x80]), number >> 7
    spoilt = bytes(row.value[:at]) + far + bytes([number]) + bytes(row.value[end:])
    rows = [(bytes(row.value), 0, 1, row.timestamp), (spoilt, 0, 2, row.timestamp)]
    out = avro.decode_ride_messages(spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp"))
    errors = {r.offset: r.decode_error for r in out.collect()}
    assert errors == {1: None, 2: "timestamp out of range"}


def test_surge_covers_hours_without_assignments(spark):
    events = rides(spark, [ride_row("e1", "R1", "RIDE_REQUESTED", 0), ride_row("e2", "R1", "DRIVER_ASSIGNED", 60, driver_id="D1"),
                           ride_row("e3", "R2", "RIDE_REQUESTED", 3 * 3600)])
    fleet = drivers_static(spark, [("D1", "Test Car", "Economy", "gas"), ("D2", "Test Car", "Economy", "gas")])
    factors = spark.createDataFrame([("demand", "hour", "weekday", h, 2.5) for h in (12, 13)], "model string, kind string, day_type string, number long, factor double")
    rows = rules.surge_pricing(events, specials(spark, []), fleet, factors).orderBy("window_start").collect()
    assert [r.surge_multiplier for r in rows] == [3.0, 2.8, 1.3, 1.3]
    assert [(r.busy_drivers, r.free_drivers) for r in rows] == [(1, 1), (0, 2), (0, 2), (0, 2)]
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)


def test_file_uris_and_wildcards_find_all_rows(spark, sf0001):
    plain = spark.read.parquet(f"{sf0001}/zones.parquet").count()
    assert plain and scan_glob(spark, f"file:{sf0001}/zone*.parquet").count() == plain
    assert scan_glob(spark, f"file://{sf0001}/none*.parquet", fallback=f"{sf0001}/zones.parquet").count() == plain
    assert scan_json(spark, f"file:{sf0001}/none.json", "a int").count() == 0
