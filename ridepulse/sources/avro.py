"""Headerless Avro datums of the ride and special event schemas, encoded and decoded on executors.

Spark's own ``from_avro`` / ``to_avro`` need the spark-avro package on the
classpath, which plain Spark does not ship.  The codec below runs inside
``mapInArrow`` tasks instead, one Arrow batch at a time, so the work is spread
over all executors like any other projection, and works on whole columns with
numpy.  It knows strings, enums, whole numbers, floats, doubles and records,
which is all that the topics carry.

Decoding is strict: a datum must be consumed exactly, with no bytes left over,
union branches must be valid and text must be valid UTF-8.  Anything else is
reported as an error so that the caller can quarantine the record.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.operators.specials import TIME_COLUMNS, parse_event_time
from ridepulse.session import ship_package
from ridepulse.sources.datums import NULL_RECORD, NULL_SCALAR, read_datums
from ridepulse.sources.schemas import LOCATION_PREFIXES, RIDE_EVENT, RIDE_EVENT_SYMBOLS

# Leaves that the schema declares without a null branch; every other leaf is nullable.
REQUIRED_LEAVES = {
    "pickup_location": {"latitude", "longitude", "city"},
    "dropoff_location": {"latitude", "longitude", "city"},
    "driver_location": {"latitude", "longitude"},
}


def _layout():
    kinds = {T.StringType: "string", T.IntegerType: "int", T.LongType: "long", T.FloatType: "float",
             T.DoubleType: "double"}
    fields = []
    for f in RIDE_EVENT.fields:
        if isinstance(f.dataType, T.StructType):
            leaves = []
            for leaf in f.dataType.fields:
                opt = leaf.name not in REQUIRED_LEAVES.get(f.name, set())
                leaves.append((leaf.name, kinds[type(leaf.dataType)], opt))
            fields.append((f.name, "record", True, leaves))
        elif f.name == "event_type":
            fields.append((f.name, "enum", False, None))
        elif f.name == "timestamp":
            fields.append((f.name, "long", False, None))
        else:
            fields.append((f.name, "string", f.name == "driver_id", None))
    return fields


LAYOUT = _layout()


def _write_long(v: int, buf: bytearray) -> None:
    z = (v << 1) ^ (v >> 63)
    while True:
        if z & ~0x7F:
            buf.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            buf.append(z)
            return


def _write_scalar(kind: str, v, buf: bytearray) -> None:
    if kind in ("long", "int"):
        _write_long(int(v), buf)
    elif kind == "string":
        data = v.encode("utf-8")
        _write_long(len(data), buf)
        buf += data
    elif kind == "float":
        buf += struct.pack("<f", v)
    elif kind == "double":
        buf += struct.pack("<d", v)


def encode_ride_event(row: dict) -> bytes:
    """Encode one nested ride event (timestamp in epoch millis); raise ValueError if it does not fit."""
    buf = bytearray()
    for name, kind, nullable, leaves in LAYOUT:
        v = row.get(name)
        if kind == "record":
            if v is None:
                _write_long(NULL_RECORD, buf)
                continue
            _write_long(1 - NULL_RECORD, buf)
            for leaf, lkind, lopt in leaves:
                x = v.get(leaf)
                if lopt:
                    if x is None:
                        _write_long(NULL_SCALAR, buf)
                        continue
                    _write_long(1 - NULL_SCALAR, buf)
                elif x is None:
                    raise ValueError(f"{name}.{leaf} is required")
                _write_scalar(lkind, x, buf)
        elif kind == "enum":
            if v not in RIDE_EVENT_SYMBOLS:
                raise ValueError(f"event_type {v!r} is not a schema symbol")
            _write_long(RIDE_EVENT_SYMBOLS.index(v), buf)
        else:
            if nullable:
                if v is None:
                    _write_long(NULL_SCALAR, buf)
                    continue
                _write_long(1 - NULL_SCALAR, buf)
            elif v is None:
                raise ValueError(f"{name} is required")
            _write_scalar(kind, v, buf)
    return bytes(buf)


# ---------------------------------------------------------------- Spark side

def flat_ride_schema() -> T.StructType:
    fields = []
    for f in RIDE_EVENT.fields:
        if isinstance(f.dataType, T.StructType):
            prefix = LOCATION_PREFIXES.get(f.name, "")
            fields += [T.StructField(prefix + leaf.name, leaf.dataType) for leaf in f.dataType.fields]
        else:
            fields.append(T.StructField(f.name, f.dataType))
    return T.StructType(fields)


FLAT_RIDE = flat_ride_schema()


def _arrow_type(dt):
    return {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
            T.FloatType: pa.float32(), T.DoubleType: pa.float64(), T.BinaryType: pa.binary(),
            T.TimestampType: pa.timestamp("us", tz="UTC")}[type(dt)]


#: Milliseconds of the first and last instant that a timestamp column can hold (years 1 to 9999).
TIMESTAMP_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
COORDINATES = [
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("broker_timestamp", T.TimestampType()), T.StructField("raw_value", T.BinaryType()),
    T.StructField("decode_error", T.StringType()),
]


def decode_messages(messages: DataFrame, layout: list[tuple], flat: T.StructType, symbols: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records (batch or stream) to the columns ``flat`` plus the record's coordinates.

    ``decode_error`` is null for rows that decoded completely; otherwise the flat columns are null and ``raw_value``
    keeps the bytes for the quarantine table.  Long fields of timestamp columns hold epoch milliseconds.
    """
    ship_package(messages.sparkSession)
    schema = T.StructType([*flat.fields, *COORDINATES])
    types, names = [_arrow_type(f.dataType) for f in schema.fields], schema.fieldNames()

    def run(batches):
        for batch in batches:
            values = batch.column("value")
            columns, errors = read_datums(values, layout, symbols)
            for i, kind in enumerate(types[:len(columns)]):
                if pa.types.is_timestamp(kind):
                    millis = columns[i]
                    wrong = pc.fill_null(pc.or_(pc.less(millis, TIMESTAMP_RANGE[0]), pc.greater(millis, TIMESTAMP_RANGE[1])), False)
                    errors[wrong.to_numpy(zero_copy_only=False)] = "timestamp out of range"
                    columns[i] = pc.multiply(pc.if_else(wrong, pa.scalar(None, pa.int64()), millis), 1000).cast(kind)
            good = pa.array(np.equal(errors, None).astype(bool))
            columns = [pc.if_else(good, c, pa.scalar(None, c.type)) for c in columns]
            raw = pc.if_else(good, pa.scalar(None, values.type), values)
            columns += [batch.column("partition"), batch.column("offset"), batch.column("timestamp"), raw, pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types, strict=True)], names=names)

    return messages.select("value", "partition", "offset", "timestamp").mapInArrow(run, schema)


def decode_ride_messages(messages: DataFrame) -> DataFrame:
    """Flat ride rows of topic records; see ``decode_messages``."""
    return decode_messages(messages, LAYOUT, FLAT_RIDE, tuple(RIDE_EVENT_SYMBOLS))


#: The special event datum: no field may be null, and times are text.
SPECIAL_LAYOUT = [
    *[(name, "string", False, None) for name in ("type", "name", "venue_zone")],
    ("venue_location", "record", False, [("latitude", "float", False), ("longitude", "float", False), ("address", "string", False), ("city", "string", False)]),
    *[(name, "string", False, None) for name in TIME_COLUMNS],
    *[(name, "int", False, None) for name in ("arrival_rides", "departure_rides", "estimated_attendees")],
]
_FLAT_SPECIAL_TEXT = T.StructType([
    *[T.StructField(name, T.StringType()) for name in ("event_type", "event_name", "venue_zone")],
    T.StructField("venue_latitude", T.FloatType()), T.StructField("venue_longitude", T.FloatType()),
    *[T.StructField(name, T.StringType()) for name in ("venue_address", "venue_city", *TIME_COLUMNS)],
    *[T.StructField(name, T.IntegerType()) for name in ("arrival_rides", "departure_rides", "estimated_attendees")],
])
FLAT_SPECIAL = T.StructType([T.StructField(f.name, T.TimestampType() if f.name in TIME_COLUMNS else f.dataType) for f in _FLAT_SPECIAL_TEXT.fields])


def decode_special_messages(messages: DataFrame) -> DataFrame:
    """Flat venue event rows of topic records, with times that can't be read as null; see ``decode_messages``."""
    decoded = decode_messages(messages, SPECIAL_LAYOUT, _FLAT_SPECIAL_TEXT)
    return decoded.withColumns({c: parse_event_time(c) for c in TIME_COLUMNS})


def _zigzag_varints(v: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Avro long encoding of a whole column: (bytes per row, concatenated bytes); absent rows get none."""
    v = v.astype(np.int64)
    z = ((v << 1) ^ (v >> 63)).view(np.uint64)
    n = np.ones(len(z), dtype=np.int64)
    for k in range(1, 10):
        n += (z >> np.uint64(7 * k)) != 0
    n = np.where(present, n, 0)
    mat = np.empty((len(z), 10), dtype=np.uint8)
    for k in range(10):
        low = ((z >> np.uint64(7 * k)) & np.uint64(0x7F)).astype(np.uint8)
        mat[:, k] = low | np.where(n > k + 1, 0x80, 0).astype(np.uint8)
    return n, mat[np.arange(10)[None, :] < n[:, None]]


def _const_byte(byte: int, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = present.astype(np.int64)
    return n, np.full(int(n.sum()), byte, dtype=np.uint8)


def _fixed_width(col: pa.Array, dtype, width: int, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Little-endian IEEE bytes of the present rows (Avro float / double)."""
    vals = col.fill_null(0).to_numpy(zero_copy_only=False).astype(dtype)
    n = np.where(present, width, 0).astype(np.int64)
    return n, vals[present].astype(dtype.newbyteorder("<")).view(np.uint8)


def _utf8_pieces(col: pa.Array, present: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Length varint and UTF-8 bytes of the present rows (Avro string)."""
    import pyarrow.compute as pc

    filled = pc.if_else(pa.array(present), col.fill_null(""), pa.scalar("", pa.string())).cast(pa.large_binary())
    filled = filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled
    offs = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data_buf = filled.buffers()[2]
    data = (np.frombuffer(data_buf, dtype=np.uint8)[offs[0]:offs[-1]] if data_buf is not None
            else np.zeros(0, dtype=np.uint8))
    lengths = np.diff(offs)
    return [_zigzag_varints(lengths, present), (lengths, data)]


def _scalar_pieces(kind: str, col: pa.Array, present: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    if kind in ("long", "int"):
        return [_zigzag_varints(col.fill_null(0).to_numpy(zero_copy_only=False), present)]
    if kind == "float":
        return [_fixed_width(col, np.dtype(np.float32), 4, present)]
    if kind == "double":
        return [_fixed_width(col, np.dtype(np.float64), 8, present)]
    return _utf8_pieces(col, present)


def _join_rows(pieces: list[tuple[np.ndarray, np.ndarray]], n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate, row by row, the pieces of every field: (row offsets, bytes)."""
    lens = np.stack([p[0] for p in pieces]) if pieces else np.zeros((0, n_rows), dtype=np.int64)
    row_off = np.zeros(n_rows + 1, dtype=np.int64)
    np.cumsum(lens.sum(axis=0), out=row_off[1:])
    starts = row_off[:-1][None, :] + np.cumsum(lens, axis=0) - lens
    out = np.empty(int(row_off[-1]), dtype=np.uint8)
    for (n, data), start in zip(pieces, starts):
        if len(data) == 0:
            continue
        piece_off = np.cumsum(n) - n
        out[np.repeat(start - piece_off, n) + np.arange(len(data))] = data
    return row_off, out


def encode_ride_batch(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Encode a batch of flat ride columns to datums, column at a time: (value, encode_error).

    Produces the same bytes and errors as ``encode_ride_event`` row by row; a row
    that does not fit the schema gets a null value and the first error in field
    order (a missing timestamp first of all).
    """
    n_rows = batch.num_rows
    pieces: list[tuple[np.ndarray, np.ndarray]] = []
    err = np.full(n_rows, None, dtype=object)
    checks: list[tuple[np.ndarray, object]] = []
    everyone = np.ones(n_rows, dtype=bool)

    def valid(name):
        return np.asarray(batch.column(name).is_valid())

    for name, kind, nullable, leaves in LAYOUT:
        if kind == "record":
            rec = ~batch.column(f"{name}__null").fill_null(True).to_numpy(zero_copy_only=False).astype(bool)
            pieces.append(_const_byte(0x02, rec))
            pieces.append(_const_byte(0x00, ~rec))
            for leaf, lkind, lopt in leaves:
                col = batch.column(f"{name}__{leaf}")
                has = valid(f"{name}__{leaf}")
                if lopt:
                    pieces.append(_const_byte(0x00, rec & has))
                    pieces.append(_const_byte(0x02, rec & ~has))
                else:
                    checks.append((rec & ~has, f"{name}.{leaf} is required"))
                pieces += _scalar_pieces(lkind, col, rec & has)
        elif kind == "enum":
            import pyarrow.compute as pc

            col = batch.column(name)
            idx = pc.index_in(col, value_set=pa.array(RIDE_EVENT_SYMBOLS))
            ok = np.asarray(idx.is_valid())
            bad = np.flatnonzero(~ok)
            if len(bad):
                names = col.take(pa.array(bad)).to_pylist()
                msgs = np.full(n_rows, None, dtype=object)
                msgs[bad] = [f"event_type {v!r} is not a schema symbol" for v in names]
                checks.append((~ok, msgs))
            pieces.append(_zigzag_varints(idx.fill_null(0).to_numpy(zero_copy_only=False), everyone))
        else:
            col = batch.column(name)
            has = valid(name)
            if nullable:
                pieces.append(_const_byte(0x00, has))
                pieces.append(_const_byte(0x02, ~has))
            elif name != "timestamp":
                checks.append((~has, f"{name} is required"))
            pieces += _scalar_pieces(kind, col, has)
    checks.append((~valid("timestamp"), "timestamp is required"))
    # Assign later checks first so that the first failure in field order stays;
    # the timestamp check, applied last, overrides them all.
    for failed, msg in reversed(checks[:-1]):
        err[failed] = msg if isinstance(msg, str) else msg[failed]
    err[checks[-1][0]] = checks[-1][1]
    row_off, data = _join_rows(pieces, n_rows)
    if row_off[-1] < 2 ** 31:
        values = pa.Array.from_buffers(pa.binary(), n_rows, [None, pa.py_buffer(row_off.astype(np.int32)),
                                                             pa.py_buffer(data)])
    else:
        values = pa.Array.from_buffers(pa.large_binary(), n_rows, [None, pa.py_buffer(row_off),
                                                                   pa.py_buffer(data)]).cast(pa.binary())
    failed = np.array([e is not None for e in err], dtype=bool)
    if failed.any():
        import pyarrow.compute as pc

        values = pc.if_else(pa.array(~failed), values, pa.scalar(None, pa.binary()))
    return values, pa.array(err.tolist(), type=pa.string())


def _encode_batches(batches):
    """Encode Arrow batches of flat columns (record null flags included) to datums."""
    for batch in batches:
        values, errors = encode_ride_batch(batch)
        yield pa.RecordBatch.from_arrays([batch.column("ride_id"), values, errors],
                                         names=["ride_id", "value", "encode_error"])


ENCODED = T.StructType([T.StructField("ride_id", T.StringType()), T.StructField("value", T.BinaryType()),
                        T.StructField("encode_error", T.StringType())])


def encode_ride_events(events: DataFrame) -> DataFrame:
    """Encode nested ride events to (ride_id, value, encode_error); the timestamp goes as epoch millis."""
    cols = []
    for f in RIDE_EVENT.fields:
        if isinstance(f.dataType, T.StructType):
            cols.append(F.col(f.name).isNull().alias(f"{f.name}__null"))
            cols += [F.col(f"{f.name}.{leaf.name}").alias(f"{f.name}__{leaf.name}") for leaf in f.dataType.fields]
        elif f.name == "timestamp":
            cols.append(F.unix_millis(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    ship_package(events.sparkSession)
    src = events.select(*cols)
    return src.mapInArrow(_encode_batches, ENCODED)
