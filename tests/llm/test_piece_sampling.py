import os
from collections import Counter

import numpy as np

from ledgerlens.llm.piece_sampling import PieceLattice, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def paths(lattice, text):
    """Every segmentation of ``text`` with its weight."""
    if not text:
        return [((), 1.0)]
    found = []
    for i, spelled in enumerate(lattice.text):
        if spelled and text.startswith(spelled.decode("utf-8", "ignore") or "\0") and i in set(lattice.ids.tolist()):
            weight = lattice.weights[lattice.ids.tolist().index(i)]
            found += [((i, *rest), weight * more) for rest, more in paths(lattice, text[len(spelled.decode()):])]
    return found


def test_draws_follow_the_weights_of_whole_paths():
    lattice = PieceLattice(PATH)
    every = dict(paths(lattice, " that"))
    draws = 20_000
    ids, begins = lattice.sample(["that"] * draws, np.arange(draws))
    found = Counter(tuple(x.tolist()) for x in np.split(ids, begins[1:-1]))
    assert set(found) <= set(every)
    total = sum(every.values())
    for path, weight in every.items():
        share = weight / total
        assert abs(found[path] / draws - share) < 5 * (share / draws) ** 0.5 + 1e-4


def test_round_trip_and_repeatability(docs):
    got = decode(encode(docs, PATH, seed=2), PATH).collect()
    assert all(r.decoded == r.text for r in got) and any(r.text is None for r in got)
    again = encode(docs.repartition(3), PATH, seed=2).collect()
    assert sorted(str(r.pieces) for r in got) == sorted(str(r.pieces) for r in again)
    assert encode(docs.limit(0), PATH).count() == 0


def test_any_character_comes_back(spark):
    """NUL, characters without a piece and a long run without spaces; decoded in the same pass, too."""
    texts = ["a\0b", "\0", "\0" * 3 + " x", "\x7f\x80\u07ff\uffff", "𐀀 " * 5 + "𝔘é", "x" * 30_000, " ", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.decoded for r in encode(rows, PATH, decoded=True).orderBy("doc_id").collect()] == texts
    assert [r.decoded for r in decode(encode(rows, PATH), PATH).orderBy("doc_id").collect()] == texts
