import random

import numpy as np

from ledgerlens.llm.boosting import BoostedTrees, precise_threshold
from ledgerlens.llm.personal_data import certain, find_personal_data, valid_card

from .conftest import prose


def test_certain_spans():
    # Addresses and numbers are made up for the test.
    text = "é a.b@c.example x@y 1.2.3.4 1.2.3.400 4111 1111-1111 1111 4111111111111112 +1 (202) 555-0101 +12"
    assert [(k, text[a:b]) for k, a, b in certain(text)] == [
        ("email", "a.b@c.example"), ("ip", "1.2.3.4"), ("phone", "+1 (202) 555-0101")]
    assert [k for k, _, _ in certain("pay 4111 1111-1111 1111 now")] == ["card"]
    assert valid_card("4111111111111111") and not valid_card("4111111111111112") and not valid_card("0" * 12)


def test_trees_learn_and_calibrate():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) & (x[:, 1] > -0.5)).astype(float)
    trees = BoostedTrees().fit(x[:2000], y[:2000])
    chance = trees.chance(x[2000:])
    assert ((chance > 0.5) == (y[2000:] > 0)).mean() > 0.97
    limit = precise_threshold(chance, y[2000:], 0.99)
    assert y[2000:][chance >= limit].mean() >= 0.99 and (chance >= limit).sum() > 600
    assert precise_threshold(np.array([0.9, 0.8]), np.array([0.0, 0.0]), 0.9) > 1


def test_likely_spans_are_added(spark):
    """Phone numbers with a plus sign are certain; the same form without it is learnt."""
    rng = random.Random(2)
    phone = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows = [(i, f"{prose(5, i)} call {'+1 ' if i % 20 else ''}{phone()} {prose(5, i)} no {rng.randint(10**9, 10**12)} ") for i in range(600)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), precision=0.5).collect()
    assert all(any(s.kind == "phone" for s in r.spans) for r in got if r.doc_id % 20)


def test_plain_numbers_and_written_out_addresses_are_found(spark):
    """Texts made up for the test: most contacts have their plus or at sign, some don't.
    Order numbers, times and places after "at" are no personal data."""
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    rows, plain = [], {}
    for i in range(1200):
        name, host = prose(1, i), prose(1, 7000 + i)
        phone = f"({digits(3)}) {digits(3)}-{digits(4)}"
        open_phone, open_mail = i % 20 == 0, i % 20 == 7
        written = f"{name} at {host} dot example" if open_mail else f"{name}@{host}.example"
        contact = f"call {phone if open_phone else '+1 ' + phone} or mail {written} today"
        if open_phone or open_mail:
            plain[i] = phone if open_phone else written
        rows.append((i, f"{prose(8, i)} {contact} {prose(8, -i)} order {digits(12)} of 2024-03-{digits(1)}1 10.{digits(2)}.{digits(2)} {prose(6, i)}"))
    texts = dict(rows)
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind in ("number", "address")]
             for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for first in (0, 7):
        wanted = {i: span for i, span in plain.items() if i % 20 == first}
        assert sum(any(span in s for s in found[i]) for i, span in wanted.items()) >= 0.9 * len(wanted)
    right = sum(len(found[i]) for i in plain)
    assert right >= 0.8 * sum(map(len, found.values()))


def test_trees_learn_from_every_document(spark):
    """Texts made up for the test: few of many documents hold a phone number, and all of
    these are needed to learn what one looks like without its plus sign."""
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    phone = lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"
    rows = [(i, f"order {digits(12)} of today") for i in range(40_000)]
    for i in range(0, 40_000, 2_500):
        rows[i] = (i, f"call +1 {phone()} today")
    plain = {i: phone() for i in range(7, 40_000, 5_000)}
    for i, number in plain.items():
        rows[i] = (i, f"call {number} today")
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), precision=0.5)
    added = {r.doc_id: [rows[r.doc_id][1][s.start:s.end] for s in r.spans] for r in found.where("exists(spans, s -> s.kind = 'number')").collect()}
    assert {i: [span.strip() for span in spans] for i, spans in added.items()} == {i: [number] for i, number in plain.items()}


def test_odd_rows(docs):
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(docs.limit(0)).count() == 0
