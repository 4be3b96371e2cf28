"""Word and shingle hashes of many texts at once, as numpy arrays.

Words are maximal runs of bytes other than space and tab to carriage return
(0x09-0x0D).  In UTF-8 those bytes never occur inside another character, so the
words are the same as on characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finisher)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def constants(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=U64) + U64(seed) * U64(1 << 32)) * U64(_BASE))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n + 1:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n + 1, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"], _powers["down"]


def chunks(texts: Sequence[str | None], size: int = 1 << 20) -> Iterator[tuple[int, int, list[bytes]]]:
    """Consecutive runs of texts of about ``size`` bytes: (first, end, UTF-8 texts).
    A null text counts as empty; lone surrogates are kept as they are."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        held.append(data)
        total += len(data)
        if total >= size:
            yield first, i + 1, held
            first, held, total = i + 1, [], 0
    if held:
        yield first, first + len(held), held


@dataclass
class Words:
    """The words of a run of texts.

    ``data`` is every text followed by a line feed; ``first[i]:first[i+1]`` are
    the words of text i, ``starts`` and ``ends`` their bytes in ``data``.
    """

    data: np.ndarray
    text_start: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words(texts: list[bytes], lower: bool) -> Words:
    """Find and hash all words; ``lower`` folds A-Z to a-z first."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if lower:
        data = _LOWER[data]
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_start = np.concatenate([[0], np.cumsum(sizes)])
    space = _SPACE[data]
    turn = np.flatnonzero(np.diff(np.concatenate([[True], space]).view(np.int8)))
    starts, ends = turn[::2], turn[1::2]
    up, down = _power(len(data))
    total = np.concatenate([np.zeros(1, U64), np.cumsum((data.astype(U64) + U64(1)) * up[:len(data)], dtype=U64)])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U64))
    return Words(data, text_start, starts, ends, np.searchsorted(starts, text_start), hashes)


def windows(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words that lies within one text, and where
    each text's runs begin (one entry more than texts)."""
    n = len(w.hashes) - k + 1
    counts = np.maximum(np.diff(w.first) - (k - 1), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0:
        return np.zeros(0, U64), offsets
    total = np.zeros(n, U64)
    for j, c in enumerate(constants(k, 7)):
        total += w.hashes[j:j + n] * (c | U64(1))
    at = np.arange(offsets[-1]) + np.repeat(w.first[:-1] - offsets[:-1], counts)
    return mix(total[at]), offsets


def shingle_sets(w: Words, k: int = 5) -> list[np.ndarray]:
    """Each text's set of ``k``-word shingles, as sorted distinct hashes.  A text
    of fewer words has its whole word sequence as one; a text without words none."""
    hashes, offsets = windows(w, k)
    sets = []
    for i in range(len(offsets) - 1):
        if offsets[i + 1] > offsets[i]:
            own = np.sort(hashes[offsets[i]:offsets[i + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            few = w.hashes[w.first[i]:w.first[i + 1]]
            whole = (few * (constants(len(few), 7) | U64(1))).sum(dtype=U64) + U64(len(few))
            sets.append(mix(np.array([whole], U64)) if len(few) else few)
    return sets
