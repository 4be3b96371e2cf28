"""Spans found in texts: kind, start and end in characters, end exclusive."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

Span = tuple[str, int, int]
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def span_array(found: list[list[Span]]) -> pa.Array:
    """One list of spans for each row, as an Arrow column."""
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], _ARROW)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
