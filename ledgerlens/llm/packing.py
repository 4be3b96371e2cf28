"""Packing of tokenised documents into training sequences along a Hilbert curve.

A document's token counts are hashed into a vector and projected to three
coordinates; its place on the Hilbert curve through those coordinates is its
sort key, so documents with similar words lie close together.  The documents are
joined end to end in that order and cut every ``length`` tokens: neighbours share
a sequence, and only the very last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.text_arrays import U64, constants, mix
from ledgerlens.llm.word_tokens import ids_column, tokenized
from ledgerlens.session import stage

LENGTH = 2048
DIMENSIONS, BITS, HASHED = 3, 16, 256


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative integer coordinates
    under ``2**bits`` (Skilling's transformation to Gray-coded, transposed form)."""
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, n):
        x[i] = x[i] ^ x[i - 1]
    fix = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        fix ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | (((x[i] ^ fix) >> level) & 1)
    return key


def _curve_key(ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Place on the curve of each document, whose ids begin at ``begins``."""
    n = len(begins) - 1
    bins = (mix(constants(1, 5) + np.arange(1 << 16, dtype=U64)) % U64(HASHED)).astype(np.int64)
    directions = np.where(constants(HASHED * DIMENSIONS, 9) & U64(1), 1.0, -1.0).reshape(HASHED, DIMENSIONS)
    document = np.repeat(np.arange(n), np.diff(begins))
    vectors = np.sqrt(np.bincount(document * HASHED + bins[ids & 0xFFFF], minlength=n * HASHED).reshape(n, HASHED))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # A unit vector's projections stay within 16, the root of HASHED.
    return hilbert_key(np.clip((vectors @ directions + 16) * ((1 << BITS) / 32), 0, (1 << BITS) - 1).astype(np.int64))


def tokenize(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int) -> DataFrame:
    """Each row's id, ``_ids`` (with ``end_id`` at the end), ``_tokens`` and curve ``_key``."""
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, begins, rows in tokenized(batch, tokenizer, end_id):
                yield pa.RecordBatch.from_arrays(
                    [rows, ids_column(ids, begins), pa.array(np.diff(begins)), pa.array(_curve_key(ids, begins))],
                    ["_id", "_ids", "_tokens", "_key"])

    schema = source.select("_id").schema.add("_ids", "binary").add("_tokens", "long").add("_key", "long")
    return source.mapInArrow(run, schema)


def running_start(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``_start``: the sum of ``size`` over all rows before, in ``order``.

    Each range-sorted partition adds up its own rows; the totals of the partitions,
    one row each, are broadcast.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumns({"_part": F.spark_partition_id(), "_within": F.lit(0).cast("long")}))
    at, last = placed.columns.index(size), len(placed.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch.column(at).to_numpy(zero_copy_only=False)
            ends = before + np.cumsum(sizes)
            yield batch.set_column(last, "_within", pa.array(ends - sizes, pa.int64()))
            before = int(ends[-1]) if len(ends) else before

    fixed = stage(placed.mapInArrow(run, placed.schema), "running-totals")
    totals = [(r["_part"], r["_sum"]) for r in
              fixed.groupBy("_part").agg(F.sum(size).alias("_sum")).orderBy("_part").collect()]
    starts = np.cumsum([0] + [t for _, t in totals]).tolist()
    before = rows.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(totals, starts)], "_part int, _before long")
    return (fixed.join(F.broadcast(before), "_part").withColumn("_start", F.col("_before") + F.col("_within"))
            .drop("_part", "_before", "_within"))


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = LENGTH, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces and give each its place in a sequence.

    Returns per piece: the document's id, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit, as training
    loaders map them), ``doc_tokens``, ``sequence_id`` and ``offset``.  Every
    sequence but the last is full.  A null or empty text is its end token alone.
    Repeated rows and null ids are packed like any other row.  No rows give no
    pieces.  ``tokenizer`` is the path of a tokenizers file on every executor.
    """
    tokens = tokenize(docs, id_col, text_col, tokenizer, end_id)
    tokens = stage(tokens.withColumn("_row", F.monotonically_increasing_id()), "token-ids")
    starts = running_start(tokens.select("_key", "_row", "_tokens"), ["_key", "_row"], "_tokens").select("_row", "_start")
    placed = tokens.select("_row", "_id", "_ids").join(starts.hint("shuffle_hash"), "_row").select("_id", "_ids", "_start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, rows = [], []
            for i, (data, first) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                total, at = len(data) // 4, 0
                while at < total:
                    sequence, offset = divmod(first + at, length)
                    n = min(length - offset, total - at)
                    rows.append((at, n, data[4 * at:4 * (at + n)], total, sequence, offset))
                    source.append(i)
                    at += n
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array([r[j] for r in rows], kind) for j, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *columns], names)

    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = docs.select(id_col).schema.add("start", "long").add("length", "long").add("ids", "binary")
    return placed.mapInArrow(run, schema.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long"))
