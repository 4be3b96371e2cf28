"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in the order of their key, and a keyed permutation of
``0 .. n-1`` gives each row its place in the shuffled order: a Feistel network
permutes the next power of four, and places beyond the last row are sent
through it again until they fall inside (cycle walking).  Place p lies in shard
p mod shards, at slot p div shards.  Shard and slot of any row number, and the
row number at any shard and slot, can be computed without the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlens.llm.text_arrays import constants, mix
from ledgerlens.operators.ranking import rank_rows

ROUNDS = 6


class Permutation:
    """Keyed permutation of ``0 .. n-1``."""

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = constants(ROUNDS, seed + 1)

    def _pass(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ (mix(right + key) & self.mask)
        return (left << self.half) | right

    def _pass_back(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left + key) & self.mask), left
        return (left << self.half) | right

    def _walk(self, x: np.ndarray, step) -> np.ndarray:
        out = step(np.asarray(x, np.uint64))
        while (beyond := out >= np.uint64(self.n)).any():
            out[beyond] = step(out[beyond])
        return out.astype(np.int64)

    def place(self, row: np.ndarray) -> np.ndarray:
        """Place of each row number in the shuffled order."""
        return self._walk(row, self._pass)

    def row(self, place: np.ndarray) -> np.ndarray:
        """Row number at each place of the shuffled order."""
        return self._walk(place, self._pass_back)


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number`` (long, from 0), ``shard`` (int) and ``slot``
    (long, gapless from 0 in each shard).

    Shard sizes differ by one row at most.  Rows are numbered by ``key``, null
    first, then by a hash of the whole row; equal rows take consecutive numbers
    in any order.  The same rows and seed always give the same shards.  Columns
    of the three new names are replaced.  An empty table stays empty.  Pass only
    the columns that are needed: they are sorted and written once.
    """
    rows = rows.drop("row_number", "shard", "slot")
    # Packed into one column, the rows' own columns can't clash with those that number them.
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"))
    ranked = rank_rows(packed, [F.col("_row")[key].asc_nulls_first(), F.xxhash64("_row")], "row_number")
    ranked = ranked.withColumn("row_number", F.col("row_number") - 1)
    order = Permutation(rows.count(), seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = order.place(batch.column("row_number").to_numpy(zero_copy_only=False))
            yield (batch.append_column("shard", pa.array((at % shards).astype(np.int32)))
                   .append_column("slot", pa.array(at // shards)))

    placed = ranked.mapInArrow(place, StructType([*ranked.schema.fields, StructField("shard", IntegerType()),
                                                  StructField("slot", LongType())]))
    return placed.select("row_number", "_row.*", "shard", "slot")
