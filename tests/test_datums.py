"""The batch reader of topic records against a reader of single values, on sound, cut and random bytes."""

from __future__ import annotations

import random

import datum_rows
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridepulse.plans import jobs
from ridepulse.sources import avro
from ridepulse.sources.datums import read_datums
from ridepulse.sources.schemas import RIDE_EVENT_SYMBOLS


def one_by_one(values, layout):
    for value in values:
        try:
            yield datum_rows.decode_datum(value, layout)
        except datum_rows.DecodeError:
            yield None


@pytest.mark.parametrize("table, layout", [("ride_messages", avro.LAYOUT), ("special_messages", avro.SPECIAL_LAYOUT)])
def test_reads_what_the_row_reader_reads(sf001, table, layout):
    rng = random.Random(8)
    sound = pq.read_table(f"{sf001}/{table}.parquet", columns=["value"])["value"].to_pylist()[:400]
    values = [*sound, None, b"", b"\x00"]
    for value in filter(None, sound):
        cut = rng.randrange(len(value) + 1)
        at = rng.randrange(len(value))
        values += [value[:cut], value + b"\x00", value[:at] + bytes([rng.randrange(256)]) + value[at + 1:],
                   value[:at] + b"\xff" * rng.randrange(1, 12) + value[at:], rng.randbytes(rng.randrange(1, 80))]
    expected = list(one_by_one(values, layout))
    columns, errors = read_datums(pa.array(values, pa.binary()), layout, tuple(RIDE_EVENT_SYMBOLS))
    assert [e is None for e in errors] == [row is not None for row in expected]
    wanted = [[None if row is None else row[i] for row in expected] for i in range(len(columns))]
    # Random floats may be NaN, which is equal to nothing, so their text is compared.
    assert all(str(w) == str(c.to_pylist()) for w, c in zip(wanted, columns, strict=True))
    assert sum(e is None for e in errors) >= 0.9 * len(sound)


def test_parts_of_a_batch_and_empty_batches():
    datum = avro.SPECIAL_LAYOUT[:1]
    values = pa.array([b"\x02a", None, b"\x04bc", b"\x06de"], pa.binary())
    columns, errors = read_datums(values.slice(1, 3), datum)
    assert columns[0].to_pylist() == [None, "bc", None] and list(errors) == ["null value", None, "bad string length"]
    assert len(read_datums(values.slice(0, 0), datum)[0][0]) == 0


def test_special_messages_table(spark, sf001):
    rows = jobs.ingest_special_messages(spark, sf001).collect()
    values = pq.read_table(f"{sf001}/special_messages.parquet", columns=["value"])["value"].to_pylist()
    sound = [row for row in one_by_one(values, avro.SPECIAL_LAYOUT) if row]
    texts = lambda r: (r.event_type, r.event_name, r.venue_zone, r.venue_latitude, r.venue_longitude, r.venue_address, r.venue_city,
                       r.arrival_rides, r.departure_rides, r.estimated_attendees)
    assert sorted(map(texts, rows)) == sorted((*row[:7], *row[13:]) for row in sound)
    times = sorted(str(r.event_start) for r in rows)
    assert times == sorted(row[7].replace("T", " ") if row[7][:1] == "2" else "None" for row in sound)
