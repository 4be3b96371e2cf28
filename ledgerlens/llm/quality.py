"""Quality rules for documents, by divergence from their language.

Two histograms of a document, of its character classes and of its language's
most common words, are compared with those of all other documents in that language,
by Jensen-Shannon divergence.  A small language gives a less certain reference, so it
allows more divergence, and its character classes are blended with those of all languages.  Ordinary prose stays close to its language;
tables, shouting, symbol noise and word repetition do not.  Texts under a
minimum length say too little and are not judged by it.  Two plain rules, on
length and on repeated word windows, come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.exact_dedup import lower_ascii
from ledgerlens.llm.text_arrays import Words, chunks, windows, words

#: Classes of UTF-8 bytes; bytes of other letters count as lower-case letters do
#: in languages with few of them, so they are a class of their own.
CLASSES = {"lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789",
           "space": " \t\n\r\v\f", "stop": ".,;:?'\"()-", "loud": "!"}
SYMBOLS = "#*$%&|<>"
_CLASS = np.full(256, len(CLASSES) + 1, np.int64)
_CLASS[128:] = len(CLASSES) + 2
for _i, _members in enumerate([*CLASSES.values(), SYMBOLS]):
    _CLASS[[ord(c) for c in _members]] = _i
N_CLASSES = len(CLASSES) + 3
_LETTER = np.isin(_CLASS, [0, 1, len(CLASSES) + 2])
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])

COMMON_WORDS = 50
#: A text with fewer words isn't judged by divergence.
MIN_WORDS = 40
#: Words of all languages that are blended into the character classes of each.
BLENDED = 1000
#: Largest divergences (0 to 1) that a kept text may have.  A text of n words may
#: have SLACK / n more, since short texts stray further by chance, and as much again
#: for the n words of the language's other texts.
MAX_CLASS_DIVERGENCE, MAX_WORD_DIVERGENCE, SLACK = 0.08, 0.2, 2
#: Fewest words, and most words (percent) in repeated windows of five.
LEAST_WORDS, MAX_REPEATED = 10, 20


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits of each row of counts ``p`` from the counts ``q``."""
    p = p / np.maximum(p.sum(-1, keepdims=True), 1)
    q = q / np.maximum(q.sum(-1, keepdims=True), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        each = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return each.sum(-1) / 2


def class_counts(w: Words) -> np.ndarray:
    """Bytes of each class in each text, without the line feed added at its end."""
    n = len(w.text_start) - 1
    text = np.repeat(np.arange(n), np.diff(w.text_start))
    counts = np.bincount(text * N_CLASSES + _CLASS[w.data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    counts[:, 3] -= 1
    return counts


def letterless(w: Words) -> np.ndarray:
    """For each word whether it has no letter, such as a number or a row of symbols."""
    letters = np.concatenate([[0], np.cumsum(_LETTER[w.data])])
    return letters[w.ends] == letters[w.starts]


def _plain_counts(w: Words, texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts that need no reference: see :func:`score`."""
    n = len(texts)
    sums = lambda flags: np.add.reduceat(np.concatenate([flags.astype(np.int64), [0]]), w.text_start[:-1]) if n else np.zeros(0)
    continued = (w.data & 0xC0) == 0x80
    letters = np.concatenate([[0], np.cumsum(~continued)])
    chars = np.concatenate([[0], np.cumsum(letters[w.ends] - letters[w.starts])])
    repeated = np.zeros(len(w.hashes) + 1, np.int64)
    runs, offsets = windows(w, 5)
    lines = np.zeros(n, np.int64)
    for i in range(n):
        own = runs[offsets[i]:offsets[i + 1]]
        if len(own) > 1:
            _, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
            at = np.flatnonzero(counts[inverse] > 1) + w.first[i]
            np.add.at(repeated, at, 1)
            np.add.at(repeated, at + 5, -1)
        if b"\n" in texts[i]:
            held = [line for line in texts[i].split(b"\n") if line.strip(b" \t\n\r\v\f")]
            lines[i] = len(held) - len(set(held))
    inside = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])
    return {"n_words": np.diff(w.first), "word_chars": chars[w.first[1:]] - chars[w.first[:-1]],
            "n_symbols": sums(_SYMBOL[w.data]), "n_dup_lines": lines,
            "n_repeat_words": inside[w.first[1:]] - inside[w.first[:-1]]}


def language_references(docs: DataFrame, text_col: str, lang_col: str) -> dict[str | None, dict]:
    """For each language: bytes per class, words in all and without letters, and its most
    common words with letters and their counts, over all documents.  A null language is
    one of its own.

    One row per language reaches the driver.  Word counts come from a sketch of
    fixed size, which is exact to well under a thousandth of all words.
    """
    source = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, end, texts in chunks(batch["text"].tolist()):
                w = words(texts, lower=False)
                rows = pd.DataFrame(class_counts(w), columns=[f"c{i}" for i in range(N_CLASSES)])
                rows["words"] = np.diff(w.first)
                rows["letterless"] = np.diff(np.concatenate([[0], np.cumsum(letterless(w))])[w.first])
                rows["lang"] = batch["lang"].to_numpy()[first:end]
                yield rows.groupby("lang", dropna=False, as_index=False).sum()[["lang", *rows.columns[:-1]]]

    names = [*(f"c{i}" for i in range(N_CLASSES)), "words", "letterless"]
    classes = source.mapInPandas(run, "lang string, " + ", ".join(f"{n} long" for n in names)).groupBy("lang").agg(
        *[F.sum(n).alias(n) for n in names])
    common = (source.select("lang", F.explode(F.split(lower_ascii(F.col("text")), "[ \\t-\\r]+")).alias("word"))
              .where(F.col("word").rlike(r"[a-z\x{80}-\x{10FFFF}]"))
              .groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, 10000)").alias("top")))
    tops = {r["lang"]: {x["item"]: x["count"] for x in r["top"]} for r in common.collect()}
    return {r["lang"]: {"classes": [r[f"c{i}"] for i in range(N_CLASSES)], "words": r["words"], "letterless": r["letterless"],
                        "common": tops.get(r["lang"], {})}
            for r in classes.collect()}


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, divergences and verdict for each row.

    Returns the id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in five-word windows that the text has more than once), ``base_failed``,
    ``class_divergence`` and ``word_divergence`` (null if not judged) and ``kept``.
    Only short texts and those without any others to compare with are not judged.
    A null or empty text has no words and fails; repeated rows each get a verdict.
    """
    references = language_references(docs, text_col, lang_col)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).cast("string").alias("_lang"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return _scored(source, id_col, references, counts)


def _word_counts(w: Words, i: int, order: np.ndarray, hashes: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Text i's counts of common words, of all other words, and of words without letters."""
    own, bare = w.hashes[w.first[i]:w.first[i + 1]], plain[w.first[i]:w.first[i + 1]]
    at = np.zeros(len(own), np.int64)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        at = np.where(hashes[at] == own, order[at], len(hashes))
    return np.bincount(np.where(bare, len(hashes) + 1, at), minlength=len(hashes) + 2)


def _scored(source: DataFrame, id_col: str, references: dict, counts: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        everything = np.sum([r["classes"] for r in references.values()], 0)
        total = sum(r["words"] for r in references.values())
        for lang, r in references.items():
            w = words([x.encode("utf-8", "surrogatepass") for x in r["common"]], lower=True)
            order = np.argsort(w.hashes)
            tally = [*r["common"].values()]
            tally = np.array([*tally, max(r["words"] - r["letterless"] - sum(tally), 0), r["letterless"]], float)
            known[lang] = order, w.hashes[order], tally, np.array(r["classes"], float), r["words"]
        for batch in batches:
            langs = batch.column(2).to_pylist()
            for first, end, texts in chunks(batch.column(1).to_pylist()):
                w = words(texts, lower=False)
                found = _plain_counts(w, texts)
                folded, classes = words(texts, lower=True), class_counts(w)
                by_class, by_word = np.full(len(texts), np.nan), np.full(len(texts), np.nan)
                slack, bare = SLACK / np.maximum(found["n_words"], 1), letterless(folded)
                for i in np.flatnonzero(found["n_words"] >= MIN_WORDS):
                    order, hashes, tally, own, size = known[langs[first + i]]
                    others, elsewhere = size - found["n_words"][i], total - found["n_words"][i]
                    slack[i] += SLACK / max(others, 1)
                    if elsewhere:
                        by_class[i] = divergence(classes[i], own - classes[i] + (everything - classes[i]) * (BLENDED / elsewhere))
                    if others:
                        here = _word_counts(folded, i, order, hashes, bare)
                        by_word[i] = divergence(here, np.maximum(tally - here, 0))
                failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED * found["n_words"])
                kept = ~failed & ~(by_class > MAX_CLASS_DIVERGENCE + slack) & ~(by_word > MAX_WORD_DIVERGENCE + slack)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *[pa.array(found[c].astype(np.int64)) for c in counts],
                     pa.array(failed), pa.array(by_class, from_pandas=True), pa.array(by_word, from_pandas=True), pa.array(kept)],
                    ["_id", *counts, "base_failed", "class_divergence", "word_divergence", "kept"])

    schema = source.select(F.col("_id").alias(id_col)).schema
    for c in counts:
        schema = schema.add(c, "long")
    for c, kind in (("base_failed", "boolean"), ("class_divergence", "double"), ("word_divergence", "double"), ("kept", "boolean")):
        schema = schema.add(c, kind)
    return source.mapInArrow(run, schema)
