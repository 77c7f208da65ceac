"""Streams equal batch on closed windows, survive a restart, and the topic codec round-trips."""

from __future__ import annotations

import os
import struct
import tempfile

import datum_rows
import pytest
from pyspark.sql import functions as F

from ridepulse.functions.columns import flatten_rides
from ridepulse.plans import jobs
from ridepulse.sources import avro, sinks
from ridepulse.sources.kafka import parquet_stream, topic_file_source
from ridepulse.sources.schemas import RIDE_EVENT
from ridepulse.sources.tables import RideTables, table_path
from ridepulse.streaming import consumer, vectors, windows


def _run_to_memory(df, name, mode="append"):
    q = df.writeStream.format("memory").queryName(name).outputMode(mode).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def test_window_stream_equals_batch_on_closed_windows(spark, sf001):
    path = table_path(sf001, "ride_events")
    stream = parquet_stream(spark, path, RIDE_EVENT)
    q = _run_to_memory(windows.window_requests(stream, watermark="1 day"), "w_requests")
    got = spark.table("w_requests")
    batch = windows.window_requests(RideTables(spark, sf001).ride_events)
    # the stream read the table in one micro-batch, so no row was late; only still-open windows are missing
    assert got.exceptAll(batch).count() == 0
    missing = batch.exceptAll(got)
    latest_end = batch.agg(F.max("window_end")).first()[0]
    assert missing.where(F.col("window_end") < latest_end - F.expr("INTERVAL 2 DAYS")).count() == 0
    assert q.lastProgress is not None


def test_session_stream_matches_batch(spark, sf001):
    stream = parquet_stream(spark, table_path(sf001, "ride_events"), RIDE_EVENT)
    _run_to_memory(windows.ride_sessions(stream, watermark="1 day"), "r_sessions")
    got = spark.table("r_sessions")
    batch = windows.ride_sessions(RideTables(spark, sf001).ride_events)
    assert got.exceptAll(batch).count() == 0


def test_ingest_restart_neither_loses_nor_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = consumer.ConsumerPaths(root)
    source = table_path(sf001, "ride_messages")
    consumer.start_rides_ingest(topic_file_source(spark, source), paths).awaitTermination()
    first = consumer.read_flat_rides(spark, paths).count()
    # a second run from the same checkpoint finds nothing new
    consumer.start_rides_ingest(topic_file_source(spark, source), paths).awaitTermination()
    rows = consumer.read_flat_rides(spark, paths)
    assert rows.count() == first
    msgs = RideTables(spark, sf001).ride_messages
    decoded = avro.decode_ride_messages(msgs)
    assert first == decoded.where("decode_error IS NULL").count()
    assert consumer.read_quarantine(spark, paths).count() == decoded.where("decode_error IS NOT NULL").count()


def test_codec_round_trip_and_strictness(spark, sf001):
    ev = RideTables(spark, sf001).ride_events
    enc = avro.encode_ride_events(ev).where("encode_error IS NULL")
    msgs = enc.select("value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                      F.current_timestamp().alias("timestamp"))
    back = avro.decode_ride_messages(msgs).where("decode_error IS NULL").select(*avro.FLAT_RIDE.fieldNames())
    flat = flatten_rides(sinks.valid_ride_events(ev))
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0
    sample = enc.first().value
    with pytest.raises(datum_rows.DecodeError):
        datum_rows.decode_datum(sample[:-3])
    with pytest.raises(datum_rows.DecodeError):
        datum_rows.decode_datum(sample + b"\x00")


def test_codec_values_exact():
    row = {"event_id": "e_1", "ride_id": "R-1", "event_type": "DRIVER_RATED_USER", "timestamp": 1_700_000_000_123,
           "user_id": "U1", "driver_id": None, "pickup_location": None,
           "dropoff_location": {"latitude": 40.5, "longitude": -3.25, "address": None, "city": "Ciudad"},
           "ride_details": {"distance_km": struct.unpack("<f", struct.pack("<f", 1.1))[0],
                            "estimated_duration_minutes": -7, "actual_duration_minutes": None,
                            "vehicle_type": "XL", "base_fare": None, "surge_multiplier": 1.5, "total_fare": None},
           "payment_info": None, "ratings": {"user_to_driver_rating": 5.0, "driver_to_user_rating": None,
                                             "user_comment": "ÿ comentário", "driver_comment": None},
           "cancellation_info": None, "traffic_conditions": None, "driver_location": None,
           "app_version": "1", "platform": "Web", "session_id": "S"}
    flat = datum_rows.decode_datum(avro.encode_ride_event(row))
    names = avro.FLAT_RIDE.fieldNames()
    d = dict(zip(names, flat))
    assert d["event_type"] == "DRIVER_RATED_USER" and d["timestamp"] == 1_700_000_000_123
    assert d["pickup_latitude"] is None and d["dropoff_city"] == "Ciudad"
    assert d["estimated_duration_minutes"] == -7 and d["user_comment"] == "ÿ comentário"
    with pytest.raises(ValueError):
        avro.encode_ride_event(dict(row, event_type="RIDE_CANCELED_BY_SYSTEM"))


def _flat_batch(rows: list[dict]):
    import pyarrow as pa

    cols = {}
    for name, kind, _nullable, leaves in avro.LAYOUT:
        if kind == "record":
            cols[f"{name}__null"] = pa.array([r[name] is None for r in rows])
            for leaf, lkind, _opt in leaves:
                t = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(),
                     "double": pa.float64()}[lkind]
                cols[f"{name}__{leaf}"] = pa.array([None if r[name] is None else r[name].get(leaf) for r in rows],
                                                   type=t)
        else:
            cols[name] = pa.array([r[name] for r in rows], type=pa.int64() if name == "timestamp" else pa.string())
    return pa.RecordBatch.from_pydict(cols)


def test_batch_encoder_equals_row_encoder():
    # Made-up ride events, including rows that do not fit the schema.
    base = {"event_id": "e_1", "ride_id": "R-1", "event_type": "RIDE_REQUESTED", "timestamp": 1_700_000_000_123,
            "user_id": "U1", "driver_id": "D9",
            "pickup_location": {"latitude": 40.5, "longitude": -3.25, "address": "Calle 1", "city": "Madrid"},
            "dropoff_location": None,
            "ride_details": {"distance_km": 2.5, "estimated_duration_minutes": -7, "actual_duration_minutes": 2 ** 31 - 1,
                             "vehicle_type": "", "base_fare": None, "surge_multiplier": 1.5, "total_fare": 1e30},
            "payment_info": None, "ratings": {"user_to_driver_rating": 5.0, "driver_to_user_rating": None,
                                              "user_comment": "ÿ comentário 🚗", "driver_comment": None},
            "cancellation_info": None, "traffic_conditions": {"traffic_level": "LOW", "estimated_delay_minutes": 0},
            "driver_location": {"latitude": -90.0, "longitude": 180.0, "heading": None, "speed_kmh": -0.0},
            "app_version": "1", "platform": "Web", "session_id": "S"}
    rows = [base,
            dict(base, driver_id=None, timestamp=-5, event_type="DRIVER_RATED_USER"),
            dict(base, timestamp=None, event_type="NOT_A_TYPE"),
            dict(base, event_type="NOT_A_TYPE", user_id=None),
            dict(base, pickup_location=dict(base["pickup_location"], city=None), event_type=None),
            dict(base, session_id=None),
            dict(base, ride_details=None, ratings=None, traffic_conditions=None, driver_location=None,
                 timestamp=2 ** 62)]
    values, errors = avro.encode_ride_batch(_flat_batch(rows))
    for row, value, error in zip(rows, values.to_pylist(), errors.to_pylist()):
        try:
            if row["timestamp"] is None:
                raise ValueError("timestamp is required")
            want, want_err = avro.encode_ride_event(row), None
        except ValueError as ex:
            want, want_err = None, str(ex)
        assert (value, error) == (want, want_err)
    assert [e is None for e in errors.to_pylist()] == [True, True, False, False, False, False, True]


def test_user_vectors_stream_subset_of_batch(spark, sf001):
    t = RideTables(spark, sf001)
    stream = parquet_stream(spark, table_path(sf001, "ride_events"), RIDE_EVENT)
    _run_to_memory(vectors.user_vectors(stream, t.users_static), "uv_stream")
    got = spark.table("uv_stream")
    batch = vectors.user_vectors(t.ride_events, t.users_static)
    assert got.count() > 0
    assert got.exceptAll(batch).count() == 0


def test_latest_snapshot_merge_is_order_free(spark, sf001):
    t = RideTables(spark, sf001)
    uv = vectors.user_vectors(t.ride_events, t.users_static)
    a, b = uv.where(F.hash("user_id", "window_start") % 2 == 0), uv.where(F.hash("user_id", "window_start") % 2 != 0)
    one = vectors.merge_latest(vectors.merge_latest(None, a), b)
    two = vectors.merge_latest(vectors.merge_latest(None, b), a)
    whole = vectors.latest_user_vectors(uv)
    assert one.exceptAll(whole).count() == 0 and two.exceptAll(whole).count() == 0
    root = os.path.join(tempfile.mkdtemp(prefix="snap-"), "latest")
    sinks.write_snapshot(one, root)
    sinks.write_snapshot(vectors.merge_latest(sinks.read_snapshot(spark, root), b), root)
    assert sinks.read_snapshot(spark, root).exceptAll(whole).count() == 0


def test_consumer_runs_every_query(spark, sf0001):
    out = jobs.ride_stream_consumer(spark, sf0001)
    assert out.count() > 0
    assert not spark.streams.active


def test_generic_sinks_and_json_to_avro(spark, sf001):
    from ridepulse.sources.schemas import RIDE_EVENT_SYMBOLS, USERS_STATIC
    from ridepulse.sources.tables import conform_columns

    root = tempfile.mkdtemp(prefix="sinks-")
    stream = parquet_stream(spark, table_path(sf001, "ride_events"), RIDE_EVENT)
    w = windows.window_requests(stream, watermark="1 day")
    q = consumer.write_stream_to_memory(w, "mem_requests", os.path.join(root, "ck1"), output_mode="update")
    q.processAllAvailable()
    q.stop()
    assert spark.table("mem_requests").count() > 0
    mq = consumer.write_stream_mirrored(stream.select("event_id"), "mirror", [os.path.join(root, "a"),
                                                                           os.path.join(root, "b")],
                                        os.path.join(root, "ck2"))
    mq.processAllAvailable()
    mq.stop()
    n = RideTables(spark, sf001).ride_events.count()
    assert spark.read.parquet(os.path.join(root, "a")).count() == n == spark.read.parquet(os.path.join(root, "b")).count()
    users = RideTables(spark, sf001).users_static
    users.write.json(os.path.join(root, "users_json"))
    schema = '{"type": "record", "name": "User", "fields": [' + ", ".join(
        f'{{"name": "{f.name}", "type": ["null", "{"int" if f.name == "age" else "string"}"]}}'
        for f in USERS_STATIC.fields) + "]}"
    back = sinks.json_to_avro(spark, os.path.join(root, "users_json"), USERS_STATIC, schema,
                              os.path.join(root, "users_avro"), json_lines=True)
    assert back.count() == users.count()
    assert back.exceptAll(users).count() == 0
    # A JSON array file, as the generator writes it (made-up rows for the test).
    os.makedirs(os.path.join(root, "array_json"))
    with open(os.path.join(root, "array_json", "users.json"), "w") as fh:
        fh.write('[{"user_id": "u1", "age": 30}, {"user_id": "u2", "age": null}, {"user_id": "u3"}]')
    arr = sinks.json_to_avro(spark, os.path.join(root, "array_json"), USERS_STATIC, schema,
                             os.path.join(root, "array_avro"))
    assert sorted(r.user_id for r in arr.collect()) == ["u1", "u2", "u3"]
    conformed = conform_columns(users, {"platform": "Web"}, {"signup_date": "date"})
    assert "platform" in conformed.columns and dict(conformed.dtypes)["signup_date"] == "date"
    assert len(RIDE_EVENT_SYMBOLS) == 10


def test_file_uris_give_the_same_rows(spark, sf0001):
    for job in (jobs.ingest_ride_messages, jobs.ride_stream_consumer):
        plain, uri = job(spark, sf0001), job(spark, f"file:{sf0001}")
        assert plain.count() == uri.count() > 0
        assert plain.exceptAll(uri).count() == 0


@pytest.fixture
def ride_feed(spark, sf0001, tmp_path):
    """A folder to which rows of ride events can be added as (user, second); the rides are made up."""
    empty = RideTables(spark, sf0001).ride_events.limit(0)
    folder = str(tmp_path / "feed")
    empty.write.parquet(folder)

    def add(*rows):
        times = spark.createDataFrame([(u, s) for u, s in rows], "user_id string, second long")
        events = times.select("user_id", F.timestamp_seconds(F.col("second") + 1_700_000_000).alias("timestamp"))
        empty.unionByName(events, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(folder)
        return parquet_stream(spark, folder, RIDE_EVENT)
    return add


def test_late_rows_are_counted_in_full(spark, sf0001, tmp_path, ride_feed):
    users = RideTables(spark, sf0001).users_static
    paths = consumer.ConsumerPaths(str(tmp_path / "out"))
    with consumer.late_rows(spark) as late:
        query = consumer.start_user_vectors(ride_feed(("a", 0), ("b", 300)), users, paths)
        query.awaitTermination()
        for second in (5, 6):
            # Both rows are older than the watermark, and each run of the query drops one.
            query = consumer.start_user_vectors(ride_feed(("a", second), ("b", 300 + second)), users, paths)
            query.awaitTermination()
        assert late.of(query) == 2
    assert [(r.user_id, r.total_rides) for r in consumer.read_user_vectors(spark, paths).collect()] == [("a", 1)]


def test_latest_snapshot_survives_restarts_and_replays(spark, sf0001, tmp_path, ride_feed):
    users = RideTables(spark, sf0001).users_static
    paths = consumer.ConsumerPaths(str(tmp_path / "out"))
    latest = lambda: sorted((r.user_id, r.window_start.second, r.total_rides) for r in sinks.read_snapshot(spark, paths.latest).collect())
    for rows in ([("a", 0), ("b", 1), ("a", 100)], [("a", 200), ("c", 201), ("c", 202)], [("z", 10_000)]):
        consumer.start_latest_vectors(ride_feed(*rows), users, paths).awaitTermination()
    closed = spark.read.parquet(str(tmp_path / "feed")).where("user_id != 'z'")
    expected = sorted((r.user_id, r.window_start.second, r.total_rides) for r in vectors.latest_user_vectors(vectors.user_vectors(closed, users)).collect())
    assert latest() == expected and len(expected) == 3
    versions = sinks.snapshot_versions(spark, paths.latest)
    consumer.merge_batch(vectors.user_vectors(closed, users), 0, paths.latest)
    assert sinks.snapshot_versions(spark, paths.latest) == versions and latest() == expected


def test_vector_streams_equal_the_batch(spark, sf0001):
    t = RideTables(spark, sf0001)
    batch = vectors.user_vectors(t.ride_events, t.users_static)
    for got, want in ((jobs.user_vectors(spark, sf0001), batch), (jobs.latest_user_vectors(spark, sf0001), vectors.latest_user_vectors(batch)),
                      (jobs.latest_user_vectors(spark, sf0001), vectors.latest_user_vectors(batch))):
        keys = ["user_id", "window_start", "window_end", "total_rides", "max_distance_km", "age", "signup_date"]
        assert got.count() == want.count() > 0
        assert got.select(keys).exceptAll(want.select(keys)).count() == 0
