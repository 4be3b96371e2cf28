"""Removal of repeated and nearly repeated lines, in DataFrame operations only.

Equal lines share a hash.  Nearly equal ones are found by MinHash over shingles
of nine characters: signatures of 20 minima, ten overlapping bands of four, an
exact Jaccard comparison of the full shingle sets, and a distributed union-find.
Of each component the first line, by document id and position, stays.

Signatures and comparisons use all shingles, so short and repetitive lines are found
like others.  Line texts are only moved for candidate pairs.

Thousands of edited copies of one line share most bands though few are similar to
each other.  Each band is therefore compared with one line only, its centre: as a rule
the unedited one, even where an edit took that line itself out of the band.  Two lines of
the band that are similar to each other, but not both to the centre, share some of what
sets them apart from it; so all others are only compared if they share a shingle from
their smallest hashes that the centre lacks, and if short outlines of their shingle sets,
which tell how much these differ at least, don't rule the pair out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.operators.components import components
from ledgerlens.llm.membership import bitmap_of, may_contain
from ledgerlens.llm.text_arrays import constants
from ledgerlens.session import stage

SHINGLE = 9
SIMILARITY = 0.8
#: Signature positions of each band: the columns and the diagonals of a grid of
#: 4 x 5 positions.  Two bands share one position at most.
BANDS = [[5 * row + (column + slant * row) % 5 for row in range(4)] for slant in (0, 1) for column in range(5)]
#: Shingles of a line that its band's centre lacks, by which it is compared again.
KEYS = 12
#: Longs in the outline of a shingle set.
OUTLINE = 16
#: Shingles in a part of a long line, and those that one row takes on together.
BLOCK, STEP = 512, 16


def _utf16(line: str) -> Column:
    return F.encode(line, "UTF-16BE")


def _shingle(at: Column) -> Column:
    """Hash of the shingle at position ``at`` of the UTF-16 bytes ``_b``."""
    return F.xxhash64(F.substring(F.col("_b"), 2 * at - 1, F.lit(2 * SHINGLE)))


def _lines(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """Every line that is long enough to compare, with its position and hash."""
    lines = docs.select(*keep, F.posexplode(F.split(text_col, "\n")).alias("_pos", "_line"))
    return lines.where(_comparable(F.col("_line"))).withColumn("_h", F.xxhash64("_line"))


def _comparable(line: Column) -> Column:
    return (F.length(line) >= SHINGLE) & (F.trim(line) != "")


def signatures(docs: DataFrame, text_col: str) -> DataFrame:
    """Band keys of every distinct line: ``_h``, the array ``_bands``, ``_seen``, which grows
    with how often the line occurs, and ``_once``: whether it occurs only once."""
    last = (F.octet_length("_b") / 2 - (SHINGLE - 1)).cast("int")
    starts = lambda step: F.explode(F.sequence(F.lit(1), last, F.lit(step)))
    cut = lambda count: F.substring(F.col("_b"), 2 * F.col("_at") - 1, F.lit(2 * (count + SHINGLE - 1))).alias("_b")
    # Long lines are cut twice, as each row that unfolds from a line copies it.
    parts = _lines(docs, text_col).select("_h", _utf16("_line").alias("_b"), F.lit(True).alias("_first"))
    for step in (BLOCK, STEP):
        parts = parts.select("_h", "_b", "_first", starts(step).alias("_at")).select(
            "_h", cut(step), (F.col("_first") & (F.col("_at") == 1)).alias("_first"))
    # The last part may be shorter; its last shingle then counts several times.
    values = parts.select("_h", "_first", *[_shingle(F.least(F.lit(i + 1), last)).alias(f"_x{i}") for i in range(STEP)])
    # Each minimum orders the shingles by other bits of their hashes, and flips some of these.
    mixed = lambda i, j, flip: F.shiftleft(f"_x{i}", 2 * j).bitwiseXOR(F.lit(flip))
    flips = constants(20, 3).view("int64").tolist()
    minima = values.groupBy("_h").agg(F.count(F.lit(1)).alias("_seen"), F.count_if("_first").alias("_firsts"), *[
        F.min(F.least(*[mixed(i, j, flip) for i in range(STEP)])).alias(f"_m{j}") for j, flip in enumerate(flips)])
    return minima.select("_h", "_seen", (F.col("_firsts") == 1).alias("_once"), F.array(*[F.xxhash64(F.lit(n), *[f"_m{j}" for j in band])
                                         for n, band in enumerate(BANDS)]).alias("_bands"))


def similar_lines(docs: DataFrame, text_col: str, similarity: float = SIMILARITY,
                  signed: DataFrame | None = None) -> DataFrame:
    """Links between similar different lines: hashes ``a`` and ``b``.  ``signed`` holds the
    stored ``signatures`` of ``docs``, if there are any yet.

    First, the lines of each band are compared with its centre, so a group of
    thousands gives thousands of links, not millions.  Lines that are then in another
    component than the most frequent line of a band are compared with that, too.  At last,
    all lines are compared that share a key (see the head of this module) but no component.
    """
    if signed is None:
        signed = stage(signatures(docs, text_col), "line-signatures")
    bands = signed.select("_h", "_seen", F.explode("_bands").alias("_band"))
    # Most bands have one line; a count of each tells which rows are worth moving.
    often = bitmap_of(bands.groupBy("_band").count().where("count > 1"), "_band")
    bands = stage(may_contain(bands, F.col("_band"), often).where("_maybe").select("_band", "_h", "_seen"), "line-bands")
    top = stage(bands.groupBy("_band").agg(F.max(F.struct("_seen", "_h")).alias("_top")), "frequent-lines")
    ranked = stage(bands.join(top, "_band").select("_band", "_h", "_top"), "ranked-lines")
    within = lambda lines: lines.where("_h != _other").select("_h", "_other").distinct()
    pairs = stage(within(ranked.join(_centres(ranked), "_top")), "line-pairs")
    wanted = bitmap_of(pairs.select(F.explode(F.array("_h", "_other")).alias("_h")), "_h")
    texts = stage(may_contain(_lines(docs, text_col), F.col("_h"), wanted).where("_maybe")
                  .groupBy("_h").agg(F.first("_line").alias("_line")), "candidate-lines")

    apart = lambda one, other: F.slice(F.sort_array(F.array_except(one, other)), 1, KEYS)
    tested = stage(_compare(texts, pairs, lambda one, other: F.struct(
        _alike(one, other, similarity).alias("alike"), apart(one, other).alias("keys"))), "compared-lines")
    links = tested.where("_found.alike").select(F.col("_h").alias("a"), F.col("_other").alias("b"))
    keyed = tested.select("_h", "_other", F.explode("_found.keys").alias("_key")).select("_h", F.xxhash64("_other", "_key").alias("_band"))
    often = bitmap_of(keyed.groupBy("_band").count().where("count > 1"), "_band")
    keyed = stage(may_contain(keyed, F.col("_band"), often).where("_maybe").select("_band", "_h"), "keyed-lines")
    tested, roots = _pairs(tested), stage(components(links), "line-components")

    root = lambda line: roots.select(F.col("id").alias(line), F.col("root").alias(line + "_root"))
    near = (within(ranked.select("_h", F.col("_top._h").alias("_other"))).join(root("_h"), "_h", "left")
            .join(root("_other"), "_other", "left").where("coalesce(_h_root, _h) != coalesce(_other_root, _other)"))
    for last in (False, True):
        found = _apart(texts, keyed, roots, similarity) if last else near
        pairs = stage(_pairs(found).join(tested, ["_h", "_other"], "left_anti"), "line-pairs")
        found = stage(_compare(texts, pairs, lambda one, other: _alike(one, other, similarity)), "similar-lines")
        more = found.where("_found").select(F.col("_h").alias("a"), F.col("_other").alias("b"))
        tested, links = tested.unionByName(pairs), links.unionByName(more)
        if not last and not more.isEmpty():
            roots = stage(components(links), "line-components")
    return links


def _centres(ranked: DataFrame) -> DataFrame:
    """For the most frequent line ``_top`` of a band, the line ``_other`` with which all lines
    of the band are compared: the most frequent one that shares any band with ``_top``."""
    above = ranked.groupBy("_h").agg(F.max("_top")["_h"].alias("_other"))
    tops = ranked.select("_top", F.col("_top._h").alias("_h")).distinct()
    return stage(tops.join(above, "_h").select("_top", "_other"), "band-centres")


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("_h", "_other").alias("_h"), F.greatest("_h", "_other").alias("_other")).distinct()


def _apart(texts: DataFrame, bands: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Lines ``_h`` and ``_other`` that share a band but no component, and may be similar."""
    there = stage(bands.join(roots.withColumnRenamed("id", "_h"), "_h", "left")
                  .select("_band", "_h", F.coalesce("root", "_h").alias("_root")), "band-lines")
    parts = there.groupBy("_band", "_root").agg(F.count(F.lit(1)).alias("_n"))
    # The lines of a band's largest component needn't ask: the others ask them.
    mixed = parts.groupBy("_band").agg(F.max_by("_root", F.struct("_n", "_root")).alias("_main"),
                                       F.count(F.lit(1)).alias("_parts")).where("_parts > 1")
    there = stage(there.join(mixed, "_band").select("_band", "_h", "_root", "_main"), "open-lines")
    there = stage(there.join(_outlines(texts.join(there, "_h", "left_semi")), "_h"), "outlined-lines")
    asking = there.where("_root != _main").select("_band", *[F.col(c).alias(c + "_own") for c in ("_h", "_root", "_size", "_bits")])
    differ = sum((F.bit_count(F.col("_bits")[i].bitwiseXOR(F.col("_bits_own")[i])) for i in range(OUTLINE)), F.lit(0))
    sizes = F.col("_size") + F.col("_size_own")
    # Sets with a share s of their union in common differ in (1 - s) / (1 + s) of their summed sizes.
    may = (F.col("_root") != F.col("_root_own")) & ((1 + similarity) * differ <= (1 - similarity) * sizes + 1e-6)
    return asking.join(there, "_band").where(may).select(F.col("_h_own").alias("_h"), F.col("_h").alias("_other"))


def _outlines(texts: DataFrame) -> DataFrame:
    """Number of shingles ``_size`` of each line, and ``_bits``: whether the number of those
    that fall on a bit is odd.  Two sets differ in as many shingles as bits, or more."""
    shingles = texts.select("_h", F.explode(_shingle_set(F.col("_line"))).alias("_x"))
    bit = F.expr("shiftleft(1L, cast(shiftright(_x, 8) & 63 as int))")
    bits = [F.coalesce(F.bit_xor(F.when(F.pmod("_x", F.lit(OUTLINE)) == i, bit)), F.lit(0).cast("long")) for i in range(OUTLINE)]
    return shingles.groupBy("_h").agg(F.count(F.lit(1)).alias("_size"), F.array(*bits).alias("_bits"))


def _compare(texts: DataFrame, pairs: DataFrame, rule: Callable[[Column, Column], Column]) -> DataFrame:
    """The pairs with ``_found``: what ``rule`` says of their full shingle sets."""
    both = (pairs.join(texts, "_h")
            .join(texts.select(F.col("_h").alias("_other"), F.col("_line").alias("_text")), "_other"))
    # As columns of their own, the sets are built once, and compared by compiled code.
    sets = both.select("_h", "_other", _shingle_set(F.col("_line")).alias("_one"), _shingle_set(F.col("_text")).alias("_two"))
    return sets.select("_h", "_other", rule(F.col("_one"), F.col("_two")).alias("_found"))


def _shingle_set(line: Column) -> Column:
    """Hashes of the different shingles of ``line``, counted in whole characters."""
    places = F.sequence(F.lit(1), F.greatest(4 * (F.length(line) - SHINGLE) + 1, F.lit(1)), F.lit(4))
    hashes = lambda b: F.transform(places, lambda at: F.xxhash64(F.substring(b, at, F.lit(4 * SHINGLE))))
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), hashes)[0])


def _alike(one: Column, other: Column, similarity: float) -> Column:
    common = F.size(F.array_intersect(one, other))
    return common >= similarity * (F.size(one) + F.size(other) - common)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only one line left of every group of similar lines.

    All columns and rows stay; a document may end up with an empty text.  Adds
    ``lines_removed`` (int), replacing a column of that name.  Lines are parted
    by line feeds.  Blank lines and lines under nine characters always stay.  A
    null text stays null.  Rows repeated as a whole keep the same lines; a null
    id counts as smallest.
    """
    names = [c for c in docs.columns if c != "lines_removed"]
    quoted = [F.col(f"`{c}`") for c in names]
    # Packed into one column, the rows' own columns can't clash with those used here.
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    packed = docs.select(F.struct(*quoted).alias("_doc"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), row.alias("_row"))
    signed = stage(signatures(packed, "_text"), "line-signatures")
    links = stage(components(similar_lines(packed, "_text", similarity, signed)), "line-groups")
    # Most lines occur once and have no similar one.  They stay, so only the others are moved.
    shared = bitmap_of(signed.where("not _once").select("_h").unionByName(links.select(F.col("id").alias("_h"))), "_h")
    found = stage(may_contain(_lines(packed, "_text", F.col("_id"), F.col("_row")), F.col("_h"), shared)
                  .where("_maybe").select("_h", "_id", "_row", "_pos"), "shared-lines")
    group = F.coalesce("root", "_h")
    kept = (found.join(links.withColumnRenamed("id", "_h"), "_h", "left")
            .groupBy(group.alias("_group")).agg(F.min(F.struct("_id", "_row", "_pos")).alias("_keep")))
    places = (found.select("_row", "_pos", F.lit(None).cast("int").alias("_stays"))
              .unionByName(kept.select("_keep._row", "_keep._pos", F.col("_keep._pos").alias("_stays"))))
    lost = F.array_except(F.collect_set("_pos"), F.collect_set("_stays"))
    lost = stage(places.groupBy("_row").agg(F.sort_array(lost).alias("_lost")).where("size(_lost) > 0"), "lost-lines")
    # Texts that lose no line stay where they are.
    marked = may_contain(packed, F.col("_row"), bitmap_of(lost, "_row"), name="_loses")
    whole = marked.where("not _loses").select("_doc.*", F.lit(0).alias("lines_removed"))
    stays = F.expr("""flatten(transform(_lost, (p, j) -> concat(
        array_repeat(true, p - if(j = 0, 0, _lost[j - 1] + 1)), array(false))))""")
    joined = marked.where("_loses").join(lost, "_row", "left").withColumn("_lines", F.split("_text", "\n"))
    # Bound as the element of an array, the flags are made once, not for every line.
    left = F.transform(F.array(stays), lambda flags: F.filter(
        "_lines", lambda line, i: F.coalesce(F.get(flags, i), F.lit(True))))[0]
    cut = joined.withColumn("_left", left).select(
        *[F.array_join("_left", "\n").alias(c) if c == text_col else F.col("_doc")[c].alias(c) for c in names],
        F.coalesce(F.size("_lines") - F.size("_left"), F.lit(0)).alias("lines_removed"))
    return whole.unionByName(cut)
