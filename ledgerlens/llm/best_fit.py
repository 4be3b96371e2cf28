"""Packing of tokenised documents into as few training sequences as best-fit decreasing needs.

Longest first, each piece goes into the open sequence with the least room that still
holds it.  A segment tree over the amounts of free room finds that sequence in
logarithmic time.  Pieces of equal length are interchangeable, so the whole
corpus is planned from one number per length: how many pieces have it.  The plan is
a list of runs of pieces that go into consecutive sequences at the same place; its size
depends on the sequence length and not on the corpus.  Every piece then looks up its
own place by its number among all pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.word_tokens import ids_column, tokenized
from ledgerlens.session import stage

LENGTH = 2048


class FreeRoom:
    """Segment tree over amounts of free room from 0 to ``most``, which says for each range
    whether a sequence with such room is open."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.any = [False] * (2 * self.size)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.size
        self.any[at] = is_open
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest open amount of at least ``least``."""
        at = least + self.size
        while not self.any[at]:
            while at & 1:  # The last of its parent: nothing further right below it.
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.size


def plan(pieces: dict[int, int], length: int = LENGTH) -> np.ndarray:
    """Best-fit decreasing for ``pieces[n]`` pieces of each length n.

    Pieces count as numbered from 0, longest first.  A row (first, each, sequence,
    offset, size) puts the pieces from ``first`` to the next row's into sequences from
    ``sequence`` on, ``each`` to a sequence, one behind the other from ``offset``.
    """
    free, open_runs, rows = FreeRoom(length), defaultdict(list), []
    placed = sequences = 0

    def give(room: int, first: int, count: int) -> None:
        if room and count:
            open_runs[room].append((first, count))
            free.mark(room, True)

    for size in sorted(pieces, reverse=True):
        left = pieces[size]
        while left:
            room = free.tightest(size)
            if room is None:
                room, first, count = length, sequences, -(-left // (length // size))
                sequences += count
            else:
                first, count = open_runs[room].pop()
                free.mark(room, bool(open_runs[room]))
            # What is left of the tightest sequence is tighter still, so it takes all it can.
            each = room // size
            taken = min(left, each * count)
            rows.append((placed, each, first, length - room, size))
            full, rest = divmod(taken, each)
            give(room - each * size, first, full)
            give(room - rest * size, first + full, 1 if rest else 0)
            give(room, first + full + (1 if rest else 0), count - full - (1 if rest else 0))
            placed, left = placed + taken, left - taken
    return np.array(rows, np.int64).reshape(-1, 5)


def _pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """All pieces with their ids, and ``nth``: how many of that length come before in ``part``."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            for ids, begins, rows in tokenized(batch, tokenizer, end_id):
                sizes = np.diff(begins)
                number = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * length
                held = np.minimum(length, sizes[doc] - start)
                nth = pd.Series(held).groupby(held).cumcount().to_numpy() + seen[held]
                seen += np.bincount(held, minlength=length + 1)
                data = ids_column(ids, np.append(begins[doc] + start, begins[-1]))
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(held), data,
                     pa.array(np.full(len(doc), part, np.int32)), pa.array(nth)], ["id", "piece", "start", "length", "ids", "part", "nth"])

    schema = source.select("id").schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids", "binary"), ("part", "integer"), ("nth", "long")):
        schema = schema.add(name, kind)
    return source.mapInArrow(run, schema)


def pack_best_fit(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Pack all documents; only those longer than a sequence are cut.

    Returns per piece: the document's id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset``.  A null or empty text is its end token alone.  Repeated rows and null
    ids are packed like any other row, and other columns are ignored.  No rows give no
    pieces.  ``tokenizer`` is the path of a tokenizers file on every executor.

    One row per length reaches the driver.  The ids are written once to the
    checkpoint folder and stay where they are while their places are worked out, as long
    as the counts per partition and length are small enough for Spark to broadcast.
    """
    pieces = stage(_pieces(docs, id_col, text_col, tokenizer, length, end_id), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stage(counts.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")), "piece-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan(total, length)
    number = np.bincount([*total], [*total.values()], minlength=length + 1).astype(np.int64)
    longer = number.sum() - np.cumsum(number)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        number = longer[size.to_numpy()] + nth.to_numpy()
        row = runs[np.searchsorted(runs[:, 0], number, "right") - 1]
        nth, within = np.divmod(number - row[:, 0], row[:, 1])
        return pd.DataFrame({"sequence_id": row[:, 2] + nth, "offset": row[:, 3] + within * row[:, 4]})

    placed = pieces.join(counts.drop("n"), ["part", "length"]).withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
