"""Headerless Avro datums read a whole batch at a time, field by field, for any fixed schema.

Every row keeps its own place in its bytes.  A field is read for all rows at
once with numpy: rows that still have bytes to a number take part in its next
step, the others are done.  A row that breaks the schema drops out with its
reason, and the rest of the batch goes on.

A layout lists the fields in wire order as ``(name, kind, nullable, leaves)``.
Records hold their leaves as ``(name, kind, nullable)``.  A nullable record has
null as the first branch of its union, a nullable scalar as the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NULL_RECORD, NULL_SCALAR = 0, 1
ARROW = {"string": pa.string(), "enum": pa.string(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64()}


class DatumBatch:
    """The values of one batch, each with the place up to which it has been read."""

    def __init__(self, values: pa.Array) -> None:
        values = values.cast(pa.large_binary())
        offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:values.offset + len(values) + 1]
        raw = values.buffers()[2]
        self.data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(1, np.uint8)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.errors = np.full(len(values), None, dtype=object)
        self.good = values.is_valid().to_numpy(zero_copy_only=False)
        self.errors[~self.good] = "null value"

    def fail(self, rows: np.ndarray, reason: str) -> None:
        self.errors[rows], self.good[rows] = reason, False

    def numbers(self, rows: np.ndarray) -> np.ndarray:
        """A whole number of variable length for each of ``rows``, in an array over all rows."""
        value, more = np.zeros(len(self.at), dtype=np.uint64), rows
        for step in range(10):
            ended = self.at[more] >= self.end[more]
            self.fail(more[ended], "truncated number")
            more = more[~ended]
            byte = self.data[self.at[more]].astype(np.uint64)
            self.at[more] += 1
            value[more] |= (byte & np.uint64(0x7F)) << np.uint64(7 * step)
            if step == 9:
                self.fail(more[byte > 1], "number out of range")
            more = more[byte >= 0x80]
            if not len(more):
                break
        # Signs alternate: 0, -1, 1, -2, ...
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def still(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.good[rows]]

    def present(self, rows: np.ndarray, null_branch: int) -> np.ndarray:
        """The rows whose union holds a value."""
        branch = self.numbers(rows)
        self.fail(rows[self.good[rows] & ~np.isin(branch[rows], (0, 1))], "bad union branch")
        rows = self.still(rows)
        return rows[branch[rows] != null_branch]

    def strings(self, rows: np.ndarray) -> pa.Array:
        sizes = self.numbers(rows)
        rows = self.still(rows)
        self.fail(rows[(sizes[rows] < 0) | (sizes[rows] > self.end[rows] - self.at[rows])], "bad string length")
        rows = self.still(rows)
        taken = np.zeros(len(self.at), dtype=np.int64)
        taken[rows] = sizes[rows]
        bounds = np.concatenate(([0], np.cumsum(taken)))
        raw = self.data[np.arange(bounds[-1]) + np.repeat(self.at - bounds[:-1], taken)]
        self.at[rows] += sizes[rows]
        texts = pa.Array.from_buffers(pa.large_binary(), len(taken), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            read = [_text(raw[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            self.fail(np.array([i for i, t in enumerate(read) if t is None]), "invalid UTF-8")
            return pa.array(read, pa.string())

    def fixed(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        """A float or double in little-endian bytes."""
        kind = np.dtype(dtype)
        self.fail(rows[self.end[rows] - self.at[rows] < kind.itemsize], "truncated number")
        rows, out = self.still(rows), np.zeros(len(self.at), dtype=kind)
        out[rows] = self.data[self.at[rows][:, None] + np.arange(kind.itemsize)].view(kind)[:, 0]
        self.at[rows] += kind.itemsize
        return out

    def column(self, rows: np.ndarray, kind: str, symbols: tuple[str, ...]) -> pa.Array:
        """One field of ``rows`` as a column over all rows, null for the others."""
        if kind == "string":
            values = self.strings(rows)
        elif kind in ("float", "double"):
            values = pa.array(self.fixed(rows, "<f4" if kind == "float" else "<f8"))
        else:
            numbers = self.numbers(rows)
            low, high = {"int": (-(1 << 31), (1 << 31) - 1), "enum": (0, len(symbols) - 1), "long": (None, None)}[kind]
            if low is not None:
                self.fail(rows[self.good[rows] & ((numbers[rows] < low) | (numbers[rows] > high))], f"{kind} out of range")
                numbers = np.clip(numbers, low, high)
            values = pa.array(symbols).take(pa.array(numbers)) if kind == "enum" else pa.array(numbers, ARROW[kind])
        there = np.zeros(len(self.at), dtype=bool)
        there[rows] = True
        return pc.if_else(pa.array(there), values, pa.scalar(None, ARROW[kind]))


def _text(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None


def read_datums(values: pa.Array, layout: list[tuple], symbols: tuple[str, ...] = ()) -> tuple[list[pa.Array], np.ndarray]:
    """A column for each scalar and each leaf of the layout, and the reason why a row has no values (else None).

    A value must be used up exactly.  ``symbols`` are those of the enum fields.
    """
    batch, columns = DatumBatch(values), []
    for _, kind, nullable, leaves in layout:
        rows = np.flatnonzero(batch.good)
        if nullable:
            rows = batch.present(rows, NULL_RECORD if kind == "record" else NULL_SCALAR)
        for _, leaf_kind, leaf_nullable in leaves if kind == "record" else [(None, kind, False)]:
            rows = batch.still(rows)
            columns.append(batch.column(batch.present(rows, NULL_SCALAR) if leaf_nullable else rows, leaf_kind, symbols))
    batch.fail(np.flatnonzero(batch.good & (batch.at != batch.end)), "bytes left over")
    good = pa.array(batch.good)
    return [pc.if_else(good, c, pa.scalar(None, c.type)) for c in columns], batch.errors
