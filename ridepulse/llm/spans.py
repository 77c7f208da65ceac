"""Typed character spans and their compact text form, shared by the scanners."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A span is its kind and its start and end in characters (code points), end exclusive.
SPAN = "struct<kind:string,start:int,end:int>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Distinct spans by start, then by their kind's place in ``kinds``."""
    place = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(place, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(F.array_distinct(keyed))


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans in order, joined by commas; empty without spans."""
    return F.array_join(F.transform(in_order(spans, kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
