"""Exact Jaccard self-join of documents on word n-grams, reported as components.

Documents with equal shingle sets are one node.  The join partitions similar
nodes into groups, stores each group's token union, and compares a query with
the members of a group only if the union holds enough of the query's tokens:
a member with Jaccard similarity t shares at least t times the query's size.

* Candidates: nodes that share one of 26 MinHash bands of four values.  A pair of
  similarity 0.8 shares none with a probability of about one in a million, more
  similar pairs much less.
* First pass: every node queries one node that it shares bands with: the one among
  those in the middle of its bands, where most copies meet.  That joins most copies
  in as many queries as there are nodes, however large their group is.  Nodes that
  share too few bands with it to be likely copies leave it to the second pass.
* Second pass: nodes that met at the same middle form groups of about 128.  Where a
  band still holds nodes of different components, its nodes query all its groups,
  so no link between components is lost.

Sets are only rebuilt and moved for nodes with candidates.  They are stored by node, as
both passes look them up by node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ledgerlens.operators.components import components
from ledgerlens.llm.membership import bitmap_of, may_contain
from ledgerlens.llm.text_arrays import U64, chunks, constants, mix, shingle_sets, words
from ledgerlens.session import BucketedStage, stage

BANDS, ROWS = 26, 4
#: Nodes in a group, and least shingles of queries that one task takes on together.
GROUP, SHARE = 128, 16_000


def _fingerprint(tokens: np.ndarray) -> int:
    return int(mix(tokens + U64(len(tokens))).sum(dtype=U64).view(np.int64))


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each (non-empty) set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), BANDS), U64)
    for i, mask in enumerate(constants(BANDS * ROWS, 11)):
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + np.minimum.reduceat(flat ^ mask, starts) + U64(i))
    return keys.view(np.int64)


def _sets_of(column: pa.Array, k: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first, _, texts in chunks(column.to_pylist()):
        yield first, shingle_sets(words(texts, lower=True), k)


def describe(docs: DataFrame, id_col: str, text_col: str, k: int = 5) -> DataFrame:
    """For each row: ``_id``, ``_row`` (hash of id and text), ``_n`` (shingles),
    ``_node`` (fingerprint of the set; null without words) and ``_bands``."""
    source = docs.select(F.col(id_col).alias("_id"), _row(id_col, text_col), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets_of(batch.column(2), k):
                full = [s for s in sets if len(s)]
                bands = iter(_band_keys(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), batch.column(1).slice(first, len(sets)),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["_id", "_row", "_n", "_node", "_bands"])

    long = [StructField(n, LongType()) for n in ("_row", "_n", "_node")]
    return source.mapInArrow(run, StructType([source.schema["_id"], *long, StructField("_bands", ArrayType(LongType()))]))


def _row(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col)).alias("_row")


def _sets(docs: DataFrame, id_col: str, text_col: str, k: int, rows: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose ``_row`` is in ``rows``: ``_node``, ``_set``.
    Repeated rows and a few others may come along, which does no harm."""
    found = may_contain(docs.select(_row(id_col, text_col), F.col(text_col).alias("_text")), F.col("_row"),
                        bitmap_of(rows, "_row")).where("_maybe").select("_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets_of(batch.column(0), k):
                sets = [s for s in sets if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_fingerprint(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["_node", "_set"])

    return found.mapInArrow(run, StructType([StructField("_node", LongType()), StructField("_set", BinaryType())]))


class _Group:
    """Members of a group with their token union, sorted, and who has each token."""

    def __init__(self, nodes: list[int], roots: list[int], sets: list[np.ndarray]):
        self.nodes, self.roots, self.sizes = np.array(nodes), np.array(roots), np.array([*map(len, sets)])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        tokens, self.owner = tokens[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        self.union, self.ends = tokens[first], np.append(first, len(tokens))

    def links(self, root: int, tokens: np.ndarray, percent: int) -> list[int]:
        """A member similar to ``tokens`` from each component but ``root``."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if 100 * len(at) < percent * len(tokens):
            return []
        many = self.ends[at + 1] - self.ends[at]
        places = np.arange(many.sum()) + np.repeat(self.ends[at] - np.cumsum(many) + many, many)
        common = np.bincount(self.owner[places], minlength=len(self.nodes))
        near = np.flatnonzero((100 * common >= percent * (len(tokens) + self.sizes - common)) & (self.roots != root))
        return self.nodes[near[np.unique(self.roots[near], return_index=True)[1]]].tolist()


def open_groups(members: DataFrame, queries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare queries with the groups they name: links ``a``, ``b``.

    Both hold ``_group``, ``_node``, ``_n`` and the component ``_root`` so far.  A
    group's queries are shared out over several tasks when they outweigh its
    members, each with all members.  A query is linked with one member of each
    other component, which is enough to join them.
    """
    weight = members.groupBy("_group").agg(F.greatest(F.sum("_n"), F.lit(SHARE)).alias("_weight"))
    shares = (queries.groupBy("_group").agg(F.sum("_n").alias("_asked")).join(weight, "_group")
              .select("_group", F.ceil(F.col("_asked") / F.col("_weight")).cast("int").alias("_shares")))
    share = F.pmod(F.xxhash64("_node"), F.col("_shares")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    placed = stage(queries.join(shares, "_group").select("_group", share.alias("_share"), F.lit(1).alias("_role"), "_node", "_root")
                   .unionByName(members.join(shares, "_group").select(
                       "_group", every.alias("_share"), F.lit(0).alias("_role"), "_node", "_root")), "group-queries")
    keys = ["_group", "_share"]
    filled = (placed.join(sets, "_node").repartition(*keys).sortWithinPartitions(*keys, "_role")
              .select(*keys, "_role", "_node", "_root", "_set"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, group = None, ([], [], []), None
        for batch in batches:
            links: list[tuple[int, int]] = []
            for g, part, role, node, root, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (g, part):
                    key, held, group = (g, part), ([], [], []), None
                tokens = np.frombuffer(data, U64)
                if role == 0:
                    for column, value in zip(held, (node, root, tokens)):
                        column.append(value)
                elif held[0]:
                    group = group or _Group(*held)
                    links += [(node, other) for other in group.links(root, tokens, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return filled.mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      k: int = 5, percent: int = 80) -> DataFrame:
    """For each row its id, ``n_shingles`` and ``component_id``.

    Rows are linked if their sets of ``k``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest id reachable by links.  A text of fewer words counts as one shingle.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Null ids are passed over when the smallest is taken.  Repeated rows are linked.
    """
    known = stage(describe(docs, id_col, text_col, k), "shingle-signatures")
    nodes = known.where("_node is not null").groupBy("_node").agg(
        F.min("_row").alias("_row"), F.max("_n").alias("_n"), F.min("_id").alias("_least"))
    nodes = stage(nodes, "shingle-nodes")
    bands = known.where("_node is not null").select("_node", F.posexplode("_bands").alias("_i", "_key"))
    bands = bands.select(F.xxhash64("_i", "_key").alias("_band"), "_node")
    # Most bands have one node; a count of each tells which rows are worth moving.
    sizes = nodes.select("_node", "_n")
    often = bitmap_of(bands.groupBy("_band").count().where("count > 1"), "_band")
    held = stage(may_contain(bands, F.col("_band"), often).where("_maybe").select("_band", "_node").distinct(), "band-nodes")
    crowd = stage(held.groupBy("_band").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1"), "band-sizes")
    meeting = stage(held.join(crowd, "_band").groupBy("_node").agg(F.sum("_size").alias("_met")), "meetings")
    middle = stage(held.join(meeting, "_node").groupBy("_band").agg(
        F.max_by("_node", F.struct("_met", "_node")).alias("_middle")), "band-middles")
    votes = held.join(middle, "_band").where("_node != _middle").groupBy("_node", "_middle").agg(F.count(F.lit(1)).alias("_votes"))
    best = votes.groupBy("_node").agg(F.max_by("_middle", F.struct("_votes", "_middle")).alias("_group"), F.max("_votes").alias("_votes"))
    queries = stage(best.join(sizes, "_node").withColumn("_root", F.col("_node")), "first-queries")
    sets = _sets(docs, id_col, text_col, k, meeting.join(nodes, "_node").select("_row"))
    # Half the bands that a pair at the threshold shares on average; few similar pairs share less.
    likely = queries.where(F.col("_votes") >= BANDS * (percent / 100) ** ROWS / 2)
    alone = likely.select(F.col("_group").alias("_node")).distinct().join(sizes, "_node").select(
        F.col("_node").alias("_group"), "_node", "_n", F.col("_node").alias("_root"))
    with BucketedStage(sets.repartition("_node"), "shingle_sets", "_node") as stored:
        links = stage(open_groups(alone, likely, stored, percent), "similar-links")
        links = links.unionByName(_links_between(held, meeting.join(sizes, "_node"), queries, components(links), stored, percent))
        roots = components(links).withColumnRenamed("id", "_node")
    joined = nodes.select("_node", "_least").join(roots, "_node").groupBy("root").agg(F.min("_least").alias("_all"))
    lowest = stage(nodes.join(roots, "_node", "left").join(joined, "root", "left")
                   .select("_node", F.coalesce("_all", "_least").alias("_lowest")), "component-ids")
    return known.join(lowest, "_node", "left").select(
        F.col("_id").alias(id_col), F.col("_n").alias("n_shingles"), F.coalesce("_lowest", "_id").alias("component_id"))


def _links_between(held: DataFrame, nodes: DataFrame, first: DataFrame, roots: DataFrame, sets: DataFrame,
                   percent: int) -> DataFrame:
    """Links between different components that still share a band."""
    roots = roots.select(F.col("id").alias("_node"), F.col("root").alias("_found"))
    own = stage(nodes.join(first.select("_node", "_group"), "_node", "left").join(roots, "_node", "left").select(
        "_node", "_n", F.coalesce("_group", "_node").alias("_middle"), F.coalesce("_found", "_node").alias("_root")), "node-roots")
    blocks = stage(own.groupBy("_middle").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("_blocks")), "group-blocks")
    placed = stage(own.join(blocks, "_middle").select(
        "_node", "_n", "_root", F.xxhash64("_middle", F.pmod(F.xxhash64("_node"), F.col("_blocks"))).alias("_group")), "group-members")
    there = stage(held.join(placed, "_node"), "band-groups")
    mixed = (there.groupBy("_band").agg(F.min("_root").alias("_low"), F.max("_root").alias("_high"),
                                        F.collect_set("_group").alias("_groups"))
             .where("_low != _high").select("_band", "_groups"))
    # Of two groups, the nodes of the lower one ask.
    asked = F.array_distinct(F.flatten(F.collect_set("_groups")))
    queries = (there.join(stage(mixed, "open-bands"), "_band").groupBy("_node", "_n", "_root", F.col("_group").alias("_own"))
               .agg(asked.alias("_groups")).select("_node", "_n", "_root", "_own", F.explode("_groups").alias("_group"))
               .where("_group >= _own").select("_group", "_node", "_n", "_root"))
    return open_groups(placed, stage(queries, "group-asks"), sets, percent)
