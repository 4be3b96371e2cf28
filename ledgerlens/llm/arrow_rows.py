"""Rows in and out of Arrow batches, for operators that read sorted rows as a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS_AT_ONCE = 500
BATCH_BYTES = 1 << 22


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches in order; only a few are Python objects at a time."""
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, ROWS_AT_ONCE).columns))


def write_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows as batches of a few megabytes; one row may be longer."""
    long = [i for i, kind in enumerate(schema.types) if kind in (pa.string(), pa.binary())]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + sum(len(row[i]) for i in long if row[i] is not None)
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), schema.types)], schema=schema)
