import itertools
import os

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.packing import hilbert_key, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_has_one_place(docs):
    pieces = pack(docs, PATH, length=64).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for r in docs.collect())
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    at, whole, texts = 0, b"", []
    for p in pieces:
        assert 64 * p.sequence_id + p.offset == at and p.offset + p.length <= 64 and len(p.ids) == 4 * p.length == 4 * len(p.ids) // 4
        at, whole = at + p.length, whole + bytes(p.ids)
        if p.start + p.length == p.doc_tokens:
            texts.append(whole)
            whole = b""
    assert sorted(texts) == expected
    assert pack(docs.limit(0), PATH).count() == 0
