"""Avro datums read one value after another, to compare the batch reader with."""

from __future__ import annotations

import struct

from ridepulse.sources import avro


class DecodeError(ValueError):
    pass


def _read_long(b: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    n = len(b)
    while True:
        if pos >= n:
            raise DecodeError("truncated varint")
        byte = b[pos]
        pos += 1
        result |= (byte & 0x7F) << shift
        if not byte & 0x80:
            break
        shift += 7
        if shift > 63:
            raise DecodeError("varint too long")
    return (result >> 1) ^ -(result & 1), pos


def _read_scalar(kind: str, b: bytes, pos: int):
    if kind in ("long", "int"):
        v, pos = _read_long(b, pos)
        if kind == "int" and not -(1 << 31) <= v < (1 << 31):
            raise DecodeError("int out of range")
        return v, pos
    if kind == "string":
        n, pos = _read_long(b, pos)
        if n < 0 or pos + n > len(b):
            raise DecodeError("bad string length")
        try:
            return b[pos:pos + n].decode("utf-8"), pos + n
        except UnicodeDecodeError as e:
            raise DecodeError("invalid utf-8") from e
    if kind == "float":
        if pos + 4 > len(b):
            raise DecodeError("truncated float")
        return struct.unpack_from("<f", b, pos)[0], pos + 4
    if kind == "double":
        if pos + 8 > len(b):
            raise DecodeError("truncated double")
        return struct.unpack_from("<d", b, pos)[0], pos + 8
    raise DecodeError(kind)


def _read_branch(b: bytes, pos: int, null_branch: int) -> tuple[bool, int]:
    idx, pos = _read_long(b, pos)
    if idx not in (0, 1):
        raise DecodeError("bad union branch")
    return idx == null_branch, pos


def decode_datum(b: bytes, layout: list[tuple] = avro.LAYOUT) -> list:
    """The flat values of one datum (epoch millis for a timestamp)."""
    if b is None:
        raise DecodeError("null value")
    out = []
    pos = 0
    for name, kind, nullable, leaves in layout:
        if kind == "record":
            is_null, pos = _read_branch(b, pos, 0) if nullable else (False, pos)
            if is_null:
                out.extend([None] * len(leaves))
                continue
            for _leaf, lkind, lopt in leaves:
                if lopt:
                    is_null, pos = _read_branch(b, pos, 1)
                    if is_null:
                        out.append(None)
                        continue
                v, pos = _read_scalar(lkind, b, pos)
                out.append(v)
        elif kind == "enum":
            idx, pos = _read_long(b, pos)
            if not 0 <= idx < len(avro.RIDE_EVENT_SYMBOLS):
                raise DecodeError("bad enum index")
            out.append(avro.RIDE_EVENT_SYMBOLS[idx])
        else:
            if nullable:
                is_null, pos = _read_branch(b, pos, 1)
                if is_null:
                    out.append(None)
                    continue
            v, pos = _read_scalar(kind, b, pos)
            out.append(v)
    if pos != len(b):
        raise DecodeError("bytes left over")
    return out
