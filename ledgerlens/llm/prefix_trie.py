"""Trie of conversations: which ones begin with the same turns, and what sharing saves.

A node stands for a sequence of first turns and is identified by a chained 128-bit hash
of their roles and texts.  Its members are the conversations that begin with it.
Totals over subtrees come from :mod:`ledgerlens.llm.tree_totals`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.arrow_rows import read_rows, write_rows
from ledgerlens.llm.tree_totals import subtree_totals
from ledgerlens.session import stage

ROOT = bytes(16)


def _path(conv: int | None, turns: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes of one conversation from the root down: conv, depth, id, parent, bytes
    of the last text, and whether the conversation ends there."""
    depth, node, parent, size = 0, ROOT, None, 0
    for _, _, role, text in turns:
        if text is None:
            continue
        yield conv, depth, node, parent, size, False
        data = text.encode("utf-8", "surrogatepass")
        key = hashlib.blake2b(node + role.encode("utf-8", "surrogatepass") + b"\0" + data, digest_size=16).digest()
        depth, node, parent, size = depth + 1, key, node, len(data)
    yield conv, depth, node, parent, size, True


def memberships(conversations: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """Each conversation with every node it belongs to, from the root to its last turn.

    Returns ``conv``, ``depth``, ``id``, ``parent`` (null for the root), ``size`` (bytes of
    the node's last text) and ``ends`` (whether the conversation has no more turns).
    ``ids`` may name further conversations, which have no turns.  Conversations are
    read in order as streams of which only the last hash is kept.
    """
    texts = [F.coalesce(c, F.lit("")) for c in (role, text)]
    rows = conversations.select(F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), texts[0].alias("role"), texts[1].alias("text"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conv).cast("long").alias("conv")), allowMissingColumns=True)
    kinds = [("conv", pa.int64()), ("depth", pa.int64()), ("id", pa.binary()), ("parent", pa.binary()), ("size", pa.int64()), ("ends", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = (node for key, turns in groupby(read_rows(batches), itemgetter(0)) for node in _path(key, turns))
        yield from write_rows(nodes, pa.schema(kinds))

    return rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").mapInArrow(
        run, "conv long, depth long, id binary, parent binary, size long, ends boolean")


def ids_sha256(members: DataFrame) -> DataFrame:
    """SHA-256 of each ``id``'s ``conv`` numbers, ascending and joined by commas.

    Numbers are sorted and joined in all partitions at once.  The hash has to see them
    in order, but then reads long strings instead of rows.  Null numbers are left out.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = ((key, [conv for _, conv in rows]) for key, rows in groupby(read_rows([batch]), itemgetter(0)))
            yield from write_rows(((key, run[0], ",".join(map(str, run))) for key, run in runs),
                                  pa.schema([("id", pa.binary()), ("first", pa.int64()), ("numbers", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed(rows: Iterable[tuple]) -> str:
            sha, joint = hashlib.sha256(), ""
            for _, _, numbers in rows:
                sha.update(f"{joint}{numbers}".encode())
                joint = ","
            return sha.hexdigest()

        yield from write_rows(((key, hashed(rows)) for key, rows in groupby(read_rows(batches), itemgetter(0))),
                              pa.schema([("id", pa.binary()), ("sha256", pa.string())]))

    joined = (members.select("id", "conv").where("conv IS NOT NULL").repartitionByRange(parts, "id", "conv")
              .sortWithinPartitions("id", "conv").mapInArrow(join, "id binary, first long, numbers string"))
    return joined.repartition("id").sortWithinPartitions("id", "first").mapInArrow(digest, "id binary, sha256 string")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Returns ``conv_id`` (the smallest member's), ``depth``, ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included),
    ``saved_tokens`` (bytes that the subtree's texts take once and not once per member) and
    ``ends_sha256`` (of the ids of members without further turns).

    Turns are taken in the order of ``turn``, null first, on ties by role and text.  A null
    role or text counts as empty; null ids form one conversation, which counts but has
    no place in the hashes.  ``ids`` may name conversations without turns.  Other
    columns are ignored.  Without any conversation there are no nodes.
    """
    members = stage(memberships(conversations, ids, conv, turn, role, text), "trie-members")
    nodes = members.groupBy("id").agg(F.first("parent").alias("parent"), F.min("conv").alias("conv_id"), F.first("depth").alias("depth"),
                                      F.first("size").alias("size"), F.count(F.lit(1)).alias("n_convs"))
    children = nodes.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stage(nodes.join(children, "id", "left").fillna(0, ["n_children"]), "trie-nodes")
    own = nodes.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"]), "id").join(above, "parent", "left")
            .join(ids_sha256(members.where("ends")), "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
