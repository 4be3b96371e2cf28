"""Personal data in texts: strict patterns, and likely spans chosen by boosted trees.

Strict patterns with checks (domain, octets, check digit, digit count) find the
certain cases.  Broad generators also propose every span that looks like a number
to reach or pay someone with, or like a mail address, written-out ones included;
proposals may overlap.  Boosted trees judge them by format and context.

The trees learn from the whole corpus.  Certain phone numbers and mail addresses are
rewritten without the sign that gives them away, as people write them too: these are
the positive cases.  All other proposals are unlabelled, as some of them are personal.
On the third of the documents that the trees did not see, the chance that nine in ten
positive cases reach tells how likely each unlabelled one is personal, and a threshold
with the wanted precision follows for each generator.  Cases stay spread over the
cluster; only sums over all of them are collected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.boosting import BoostedTrees, precise_threshold
from ledgerlens.llm.spans import SPANS, Span, span_array
from ledgerlens.session import stage

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds of spans that only the trees accept.
KINDS = (*BASE_KINDS, "address", "number")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A sign or word for "at" with a domain behind it, and the name that may stand before it.
AT_DOMAIN = re.compile(r"(?:@| ?[\[(]at[\])] ?| at )[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{2,63})+", re.I)
NAME = re.compile(r"[\w.%+-]{1,64}$")
NUMBER = re.compile(r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,}")
HINTS = re.compile(r"(?i)mail|contact|phone|tel|call|fax|mobile|card|visa|iban|account|address|\bip\b|host")
#: Share of accepted spans that must be right.
PRECISION = 0.8
#: Upper ends of the bins of every feature.  All features count something, mostly little.
EDGES = np.array([*range(16), 18, 21, 25, 30, 36, 43, 52, 62, 75, 90, 110, 150, 250, 500, 1000])


def _octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def valid_card(digits: str) -> bool:
    """13 to 19 digits whose check digit is right (Luhn)."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, sign and domain; found from the sign, so long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at)
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def certain(text: str) -> list[Span]:
    """Spans that pass a strict pattern and its check, by kind and start."""
    spans = [("email", *s) for s in _emails(text)] if "@" in text else []
    if "." in text:
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() < 40 and valid_card(re.sub("[ -]", "", m[0]))]
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def proposals(text: str) -> list[Span]:
    """Every span that a generator proposes."""
    found = [("number", *m.span()) for m in NUMBER.finditer(text)]
    for m in AT_DOMAIN.finditer(text):
        if name := NAME.search(text, max(0, m.start() - 64), m.start()):
            found.append(("address", name.start(), m.end()))
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span, and what stands around it.  Signs that give other contacts away
    don't count, as texts that leave out one often leave out all."""
    span, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 30]
    groups = re.findall(r"[0-9]+", span)
    digits = sum(map(len, groups))
    return [
        float(kind == "address"), len(span), digits, len(groups), max(map(len, groups), default=0),
        len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0, *(span.count(c) for c in "@+(.-/ "),
        sum(map(str.isalpha, span)), float(before[-1:].isalnum()), float(after[:1].isalnum()),
        sum(map(str.isdigit, before)), sum(map(str.isdigit, after)), sum(map(str.isalpha, before)),
        float(bool(HINTS.search(before))), sum(not c.isalnum() and c not in " @.+" for c in before + after),
    ]


def unmarked(text: str, span: Span) -> Iterator[tuple[str, list[float]]]:
    """Generator and features of a certain phone number or mail address, had it been
    written without its plus or at sign."""
    kind, start, end = span
    before, found, after = text[max(0, start - 64):start], text[start:end], text[end:end + 64]
    forms: list[str] = []
    if kind == "phone":
        forms = [found[1:], re.sub(r"^[0-9]{1,3}[ .-]+", "", found[1:])]
    elif kind == "email":
        name, host = found.split("@")
        forms = [f"{name} at {host.replace('.', ' dot ')}", f"{name} [at] {host}"]
    for form in dict.fromkeys(forms):
        here = (kind, len(before), len(before) + len(form))
        changed = before + form + after
        for other in proposals(changed):
            if other[0] == ("number" if kind == "phone" else "address") and _overlaps(other, [here]):
                yield other[0], features(changed, *other)


def _threshold(chance: np.ndarray, known: np.ndarray, count: np.ndarray, precision: float) -> float:
    """Least chance at which to accept a proposal; above 1 if the trees can't tell
    positive cases from the others.  The chances are in ascending order."""
    reached = np.cumsum(count[known])
    typical = float(chance[known][np.searchsorted(reached, 0.1 * reached[-1])]) if known.any() else 0.0
    if typical < 0.5:
        return 2.0
    # Nine in ten positive cases have this chance; unlabelled ones that have it too count as personal.
    odds = lambda p: p / np.maximum(1 - p, 1e-9)
    personal = np.minimum(1, odds(chance[~known]) / odds(typical))
    return min(typical, precise_threshold(chance[~known], personal, precision, count[~known]))


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(start < span[2] and span[1] < end for _, start, end in others)


def learning_cases(docs: DataFrame, id_col: str, text_col: str, trees: BoostedTrees) -> DataFrame:
    """The cases of all documents: binned features ``bins``, ``kind`` of generator,
    whether they are ``sure`` and ``held_out``, and how many ``n`` are equal in all that."""
    source = docs.where(F.col(text_col).rlike("[0-9@]| at ")).select(
        F.pmod(F.xxhash64(id_col), F.lit(3)) == 0, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = [], []
            for held_out, text in zip(*(c.to_pylist() for c in batch.columns)):
                sure = certain(text)
                found = [(kind, True, v) for s in sure for kind, v in unmarked(text, s)]
                found += [(s[0], False, features(text, *s)) for s in proposals(text) if not _overlaps(s, sure)]
                rows += [(kind, known, held_out) for kind, known, _ in found]
                values += [v for *_, v in found]
            if rows:
                bins = [b.tobytes() for b in trees.binned(np.array(values)).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([pa.array(bins, pa.binary()), *map(pa.array, zip(*rows))],
                                                 ["bins", "kind", "sure", "held_out"])

    cases = source.mapInArrow(run, "bins binary, kind string, sure boolean, held_out boolean")
    return cases.groupBy(*cases.columns).agg(F.count(F.lit(1)).alias("n"))


def _bins(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _totals(cases: DataFrame, trees: BoostedTrees) -> np.ndarray:
    """``trees.totals`` over all ``cases``."""
    shape = (3, 2 ** trees.level, len(trees.edges), trees.bins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            if len(batch):
                truth, n = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (1, 2))
                sums += trees.totals(_bins(batch.column(0)), truth, n)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    found = (cases.select("bins", "sure", "n").mapInArrow(run, "cell long, total long")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    sums = np.zeros(shape, np.int64)
    sums.ravel()[found["cell"].to_numpy(int)] = found["total"]
    return sums


def _chances(cases: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Number of ``cases`` by kind, label and chance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                chance = pa.array(_rounded(trees.binned_chance(_bins(batch.column(0)))))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], chance], ["kind", "sure", "n", "chance"])

    return (cases.select("bins", "kind", "sure", "n").mapInArrow(run, "kind string, sure boolean, n long, chance double")
            .groupBy("kind", "sure", "chance").agg(F.sum("n").alias("n")))


def _rounded(chance: np.ndarray) -> np.ndarray:
    """Few different values, so that a count of each stays small."""
    return np.round(chance, 4)


def train(docs: DataFrame, id_col: str, text_col: str,
          precision: float = PRECISION) -> tuple[BoostedTrees, dict[str, float]] | None:
    """Trees and a threshold for each generator, learnt from all documents; None if
    there are under ten positive or unlabelled cases."""
    trees = BoostedTrees()
    trees.edges = [EDGES] * len(features("", "number", 0, 0))
    cases = stage(learning_cases(docs, id_col, text_col, trees), "contact-cases")
    seen, unseen = cases.where("not held_out"), cases.where("held_out")
    sure, other = seen.agg(*[F.coalesce(F.sum(F.when(F.col("sure") == known, F.col("n"))), F.lit(0)) for known in (True, False)]).first()
    if min(sure, other) < 10:
        return None
    trees.learn(sure / (sure + other), lambda: _totals(seen, trees))
    found = _chances(unseen, trees).toPandas().sort_values("chance")
    limits = {}
    for kind in KINDS[len(BASE_KINDS):]:
        own = found[found["kind"] == kind]
        limits[kind] = _threshold(own["chance"].to_numpy(float), own["sure"].to_numpy(bool), own["n"].to_numpy(float), precision)
    return trees, limits


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       precision: float = PRECISION) -> DataFrame:
    """Each row's id and ``spans``: an array of (kind, start, end) in characters, end
    exclusive, by kind as in ``KINDS``, then start.

    A proposal that the trees accept is added unless it overlaps a certain span or
    an added one.  A null text counts as empty; repeated rows and null ids are
    searched like any other.  Without enough cases to learn from, only certain
    spans are returned.
    """
    model = train(docs, id_col, text_col, precision)
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [certain(t) if t else [] for t in texts]
            if model:
                trees, thresholds = model
                doubtful = [(i, s) for i, t in enumerate(texts) if t for s in proposals(t) if not _overlaps(s, found[i])]
                if doubtful:
                    chances = _rounded(trees.chance(np.array([features(texts[i], *s) for i, s in doubtful])))
                    for (i, span), chance in zip(doubtful, chances):
                        if chance >= thresholds[span[0]] and not _overlaps(span, found[i]):
                            found[i].append(span)
            spans = span_array([sorted(f, key=lambda s: (KINDS.index(s[0]), s[1])) for f in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], [id_col, "spans"])

    return source.mapInArrow(run, docs.select(id_col).schema.add("spans", SPANS))
