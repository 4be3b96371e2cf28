"""Sampled segmentations of texts into SentencePiece pieces, and their decoding.

The pieces that match a text form a lattice.  Going forward, the total weight of
all paths to each position is added up; going backward from the end, each piece is
drawn in proportion to the weight of the paths through it.  The draws depend on the
seed, the row's key and the position only, so a row is always cut in the same way.

No piece crosses the start of a word, so the lattice of a text is that of its words
in a row: forward weights are computed once for each different word, and all words
of a batch are sampled together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerlens.llm.text_arrays import U64, constants, mix

WORD = re.compile(r"\n+| *[^ \n]+| +")
#: Characters whose words are sampled together.
TOGETHER = 1 << 18
#: Rows turned into Python texts at once.
ROWS = 500
_FILTER = 1 << 20


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64)


class _Substrings:
    """Hashes of all substrings of one length at a time (polynomials modulo 2**64)."""

    def __init__(self, points: np.ndarray, base: int):
        up, down = (np.full(len(points) + 1, b, U64) for b in (base, pow(base, -1, 1 << 64)))
        up[0] = down[0] = 1
        self.sums = np.concatenate([np.zeros(1, U64), np.cumsum((points + U64(1)) * np.cumprod(up)[:-1])])
        self.down = np.cumprod(down)

    def ending(self, size: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Of the substring of ``size`` characters that ends at each place, from ``size - 1`` on."""
        if isinstance(at, slice):
            return (self.sums[size:] - self.sums[:len(self.sums) - size]) * self.down[:len(self.sums) - size] + U64(size)
        return (self.sums[at + 1] - self.sums[at + 1 - size]) * self.down[at + 1 - size] + U64(size)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * U64(0xD6E8FEB86659FD93)) >> U64(44)).astype(np.int64)


class PieceLattice:
    """Samples and decodes with the pieces of the SentencePiece model at ``path``.

    The model orders its pieces by merge rank r.  A piece weighs ``1 / (r + 2)`` to
    the power of ``sharpness``: the larger, the closer samples are to the best path.
    A character without a piece is written as its UTF-8 bytes.
    """

    BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.text, self.byte, pieces = [b""] * len(model), {}, {}
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(piece[1:-1], 16)] = i
                self.text[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace("▁", " ")
                self.text[i] = piece.encode()
                if WORD.fullmatch(piece):
                    pieces[piece] = i
        self.size = np.array([*map(len, self.text)], np.int64)
        self.start, self.bytes = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(self.text), np.uint8)
        self.longest = max(map(len, pieces))
        # Every path to a position covers as many characters, so a factor for each of them changes no odds.
        self.scale = 100.0 ** sharpness
        ids = np.array([*pieces.values()])
        sizes = np.array([*map(len, pieces)])
        ranks = np.array([-model.get_score(i) for i in pieces.values()])
        last = np.cumsum(sizes) - 1
        first, second = np.zeros(len(ids), U64), np.zeros(len(ids), U64)
        for table, base in ((first, self.BASES[0]), (second, self.BASES[1])):
            substrings = _Substrings(_points("".join(pieces)), base)
            for size in np.unique(sizes):
                table[sizes == size] = substrings.ending(int(size), last[sizes == size])
        order = np.argsort(first)
        self.first, self.second, self.ids = first[order], second[order], ids[order].astype(np.int32)
        self.weights = ((ranks + 2) ** -sharpness * self.scale ** sizes)[order]
        self.rare = (len(model) + 2.0) ** -sharpness * self.scale
        self.filter = np.zeros(_FILTER, bool)
        self.filter[_bucket(self.first)] = True

    def _match(self, points: np.ndarray, into: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that end at each character: ids and weights by their length less 1
        and the character's cell.  An id of -1 - c stands for the bytes of character c."""
        ids = np.zeros((self.longest, len(points)), np.int32)
        weights = np.zeros((self.longest, len(points)))
        one, two = (_Substrings(points, b) for b in self.BASES)
        for size in range(1, min(self.longest, len(points)) + 1):
            hashes = one.ending(size)
            likely = np.flatnonzero(self.filter[_bucket(hashes)] & (into[size - 1:] >= size - 1))
            at = np.minimum(np.searchsorted(self.first, hashes[likely]), len(self.first) - 1)
            right = self.first[at] == hashes[likely]
            ends, at = likely[right] + size - 1, at[right]
            right = self.second[at] == two.ending(size, ends)
            where, at = cell[ends[right]], at[right]
            ids[size - 1, where], weights[size - 1, where] = self.ids[at], self.weights[at]
        bare = np.flatnonzero(weights[0, cell] == 0)
        ids[0, cell[bare]], weights[0, cell[bare]] = -1 - points[bare].astype(np.int32), self.rare
        return ids, weights

    def _forward(self, weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """For each cell, cumulative odds of the lengths of the piece that ends there.

        ``columns[i]:columns[i+1]`` are the cells of the i-th characters, longest word
        first, so one step extends the paths of all words that are long enough.
        """
        odds = np.zeros(weights.shape, np.float32)
        totals = [np.ones(columns[1] if len(columns) > 1 else 0)]
        for first, last in zip(columns[:-1], columns[1:]):
            so_far = np.zeros(last - first)
            for size, total in enumerate(reversed(totals)):
                so_far = so_far + total[:last - first] * weights[size, first:last]
                odds[size, first:last] = so_far
            odds[:len(totals), first:last] /= so_far
            odds[len(totals):, first:last] = 1
            totals = [*totals[-(self.longest - 1):], so_far]
            if so_far.min() < 1e-20 or so_far.max() > 1e20:
                totals = [t[:last - first] / so_far for t in totals]
        return odds

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin (one entry more than
        texts).  Like the model's own encoding, a text begins with a space."""
        split = [WORD.findall(" " + t) for t in texts]
        index: dict[str, int] = {}
        code = np.array([index.setdefault(w, len(index)) for ws in split for w in ws])
        length = np.fromiter(map(len, index), np.int64, len(index))
        rank = np.empty(len(index), np.int64)
        rank[np.argsort(-length, kind="stable")] = np.arange(len(index))
        into = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        columns = np.concatenate([[0], np.cumsum(np.bincount(into))])
        ids, weights = self._match(_points("".join(index)), into, columns[into] + np.repeat(rank, length))
        odds = np.ascontiguousarray(self._forward(weights, columns).T)

        counts = np.array([len(ws) for ws in split])
        ends = np.cumsum(length[code])
        text = np.repeat(np.arange(len(texts)), counts)
        before = np.concatenate([[0], ends])[np.cumsum(counts) - counts]
        place = ends - length[code] - before[text]
        seeds = mix(seeds.astype(U64))[text]
        steps, active, at = [], np.arange(len(code)), length[code]
        drawn = np.zeros(len(code), np.int64)
        while len(active):
            random = mix(seeds[active] + (place[active] + at).astype(U64) * constants(1)[0]) >> U64(41)
            cell = columns[at - 1] + rank[code[active]]
            size = (odds[cell] <= (random.astype(np.float32) / np.float32(1 << 23))[:, None]).sum(axis=1)
            steps.append((active, ids[size, cell]))
            drawn[active] += 1
            at = at - size - 1
            active, at = active[at > 0], at[at > 0]
        out, last = np.empty(drawn.sum(), np.int64), np.cumsum(drawn) - 1
        for back, (who, found) in enumerate(steps):
            out[last[who] - back] = found
        return self._spelled(out, np.concatenate([[0], np.cumsum(np.bincount(text, drawn, len(texts)).astype(int))]))

    def _spelled(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with characters that have no piece written as bytes."""
        bare = np.flatnonzero(ids < 0)
        chars, which = np.unique(ids[bare], return_inverse=True)
        spelled = [[self.byte[b] for b in chr(-1 - c).encode("utf-8", "surrogatepass")] for c in chars.tolist()]
        held = np.array([*map(len, spelled)], np.int64)[which]
        sizes = np.ones(len(ids), np.int64)
        sizes[bare] = held
        ends = np.cumsum(sizes)
        out = np.repeat(ids, sizes).astype(np.int32)
        for n in range(held.max(initial=0)):
            byte = np.array([x[n] if n < len(x) else 0 for x in spelled], np.int32)[which]
            out[(ends[bare] - held + n)[held > n]] = byte[held > n]
        return out, np.concatenate([[0], ends])[begins]

    def spell(self, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
        """The texts that were cut into ``ids``, as UTF-8, without their first space."""
        sizes = self.size[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.start[ids] - ends[:-1], sizes)]
        full = np.diff(begins) > 0
        data = np.delete(data, ends[begins[:-1][full]])
        offsets = ends[begins] - np.concatenate([[0], np.cumsum(full)])
        return pa.Array.from_buffers(pa.string(), len(full), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


@lru_cache(maxsize=1)
def _lattice(path: str, sharpness: float = 1.0) -> PieceLattice:
    """The model of this worker process, read once for all its tasks."""
    return PieceLattice(path, sharpness)


def _runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, total = 0, 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= TOGETHER:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _with_nulls(array: pa.Array, missing: pa.Array) -> pa.Array:
    return pc.if_else(missing, pa.scalar(None, array.type), array)


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
           seed: int = 0, sharpness: float = 1.0, decoded: bool = False) -> DataFrame:
    """Each row's id, text and ``pieces``, an array of piece ids drawn for its id.

    ``model`` is the path of a SentencePiece model on every executor.  A null text
    has null pieces; an empty one is a single space piece.  Rows with equal id and
    text are cut alike; a null id is a key like any other.  ``decoded`` adds a column of
    that name with the text that the pieces spell, as :func:`decode` does, in the same pass.
    """
    source = docs.select(F.col(id_col), F.col(text_col), F.xxhash64(F.lit(seed), F.col(id_col)).alias("_seed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, sharpness)
        for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
            texts, seeds = [t or "" for t in rows.column(1).to_pylist()], rows.column(2).to_numpy()
            for first, end in _runs(texts):
                ids, begins = lattice.sample(texts[first:end], seeds[first:end])
                cut = rows.slice(first, end - first)
                missing = cut.column(1).is_null()
                columns = [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids))]
                if decoded:
                    columns.append(lattice.spell(ids, begins))
                yield pa.RecordBatch.from_arrays([cut.column(0), cut.column(1), *[_with_nulls(c, missing) for c in columns]], names)

    schema = docs.select(id_col, text_col).schema.add("pieces", ArrayType(IntegerType()))
    if decoded:
        schema = schema.add("decoded", "string")
    names = schema.names
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with ``decoded``: the text that its pieces spell; null for null pieces."""
    encoded = encoded.drop("decoded")
    place = encoded.columns.index(pieces_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, 1.0)
        for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
            pieces = rows.column(place)
            sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
            texts = lattice.spell(pc.list_flatten(pieces).to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]))
            yield rows.append_column("decoded", _with_nulls(texts, pieces.is_null()))

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
