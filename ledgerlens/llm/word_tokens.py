"""Token ids of whole texts, for tokenizers that work word by word.

Such tokenizers never join characters across white space, nor letters with punctuation,
as those that end every word with a marker.  The words of many texts are found and
grouped as numpy arrays; only words that this worker has not met go through the
tokenizer.  The ids are the same as for the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerlens.llm.text_arrays import U64, chunks, constants, mix

#: Words whose tokens a worker remembers before it starts anew; each takes some 200 bytes.
REMEMBERED = 250_000
#: Bytes of text whose words are looked up together.  The arrays for it take up to 30 times as much.
RUN = 1 << 20
#: Lower-case Latin letters, as words have them once they are split.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: ASCII punctuation other than an apostrophe, which can belong to the letters after it.
_STOP = np.zeros(256, bool)
_STOP[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
#: The lowest n bytes of a 64-bit number, for n up to 8.
_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], U64)


def _split(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of UTF-8 bytes as (bytes, starts, ends).

    A word of Latin letters, with or without punctuation after them, becomes lower case
    and is cut before its punctuation.  All others stay as they are.
    """
    turn = np.flatnonzero(np.diff(_SPACE[data].view(np.int8), prepend=1, append=1))
    starts, ends = turn[::2], turn[1::2]
    # From 0xC3 on, two bytes make up a letter, except for the signs of times and division.
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[~np.isin(data[accented + 1], (0x97, 0xB7))]
    letter = _LETTER[data]
    letter[accented] = letter[accented + 1] = True
    letters, stops = (np.concatenate([[0], np.cumsum(flags, dtype=np.int64)]) for flags in (letter, _STOP[data]))
    cut = starts + letters[ends] - letters[starts]
    plain = (cut > starts) & (letters[cut] - letters[starts] == cut - starts) & (stops[ends] - stops[cut] == ends - cut)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[plain]] = 1
    inside[cut[plain]] = -1
    upper = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data >= 65) & (data <= 90)
    high = accented[(data[accented + 1] < 0x9F) & (np.cumsum(inside, dtype=np.int8)[accented] > 0)] + 1
    data = data + 32 * upper.astype(np.uint8)
    data[high] += 32
    more = np.flatnonzero(plain & (cut < ends))
    return data, np.insert(starts, more + 1, cut[more]), np.insert(ends, more, cut[more])


def _group(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word such that only equal words share one, and for each number a
    word that has it.

    Words of up to 16 bytes are compared as two 64-bit numbers; each longer one has a
    number of its own.  ``data`` must go on for 16 bytes after the last word.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    head = eight[starts] & _BYTES[np.minimum(sizes, 8)]
    tail = eight[starts + 8] & _BYTES[np.clip(sizes - 8, 0, 8)]
    numbers, found = pd.factorize(head ^ mix(tail + constants(1)))
    example = np.empty(len(found), np.int64)
    example[numbers[::-1]] = np.arange(len(starts))[::-1]
    of = example[numbers]
    alone = np.flatnonzero((sizes > 16) | (head != head[of]) | (tail != tail[of]) | (sizes != sizes[of]))
    numbers[alone] = len(example) + np.arange(len(alone))
    return numbers, np.concatenate([example, alone])


class WordTokenizer:
    """A tokenizers file, with the words that it has already been asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        accented = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(accented))
        #: How the vocabulary spells letters that take two bytes.
        self.spelling = str.maketrans(dict(zip(accented, (s for s, _ in spelled))))

    def encode(self, texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of texts in order: the first one's index, the ids of the run (32-bit, one text
        after another) and where each text's ids begin (one entry more than texts).  A
        null text has none."""
        for first, _, run in chunks(texts, RUN):
            yield first, *self._encode(run)

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        data, starts, ends = _split(np.frombuffer(b"\n".join([*texts, b" " * 16]), np.uint8))
        raw = data.tobytes()
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(begins), np.int64)
        numbers, examples = _group(data, starts, ends)
        ids = self._look_up([raw[a:b] for a, b in zip(starts[examples].tolist(), ends[examples].tolist())])
        held = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        each = held[numbers]
        after = np.cumsum(each)
        # Where a word's ids lie among those of all distinct words, less its place in the result.
        shift = (np.cumsum(held) - held)[numbers] - (after - each)
        flat = np.frombuffer(b"".join(ids), "<u4")[np.arange(after[-1]) + np.repeat(shift, each)]
        return flat, np.concatenate([[0], after])[np.searchsorted(starts, begins)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [w for w in words if w not in self.known]
        texts = [w.decode("utf-8", "surrogatepass") for w in new]
        letters = [LETTERS.fullmatch(t) is not None for t in texts]
        for learn, plain in ((self._letter_ids, True), (self._word_ids, False)):
            own = [i for i, x in enumerate(letters) if x == plain]
            self.known.update(zip([new[i] for i in own], learn([texts[i] for i in own])))
        return [self.known[w] for w in words]

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), 10_000):
            for found in self.tokenizer.encode_batch(words[i:i + 10_000], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def _letter_ids(self, words: list[str]) -> Iterator[bytes]:
        """Lower-case letters need no normalisation and go straight to the vocabulary."""
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            yield array("I", [t.id for t in tokenize(word.translate(self.spelling))]).tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, which keeps its words from task to task."""
    return WordTokenizer(path)


def tokenized(batch: pa.RecordBatch, tokenizer: str, end_id: int, rows: int = 2000) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Runs of the batch's texts (its second column): their ids, each text's with ``end_id``
    behind them, where each text's begin, and their rows' first column."""
    for at in range(0, len(batch), rows):
        part = batch.slice(at, rows)
        for first, ids, begins in word_tokenizer(tokenizer).encode(part.column(1).to_pylist()):
            n = len(begins) - 1
            yield np.insert(ids, begins[1:], end_id), begins + np.arange(n + 1), part.column(0).slice(first, n)


def ids_column(ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Little-endian 32-bit ids cut at ``begins`` (which holds the end, too) as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, pa.py_buffer(begins.astype(np.int32) * 4), pa.py_buffer(ids)])
