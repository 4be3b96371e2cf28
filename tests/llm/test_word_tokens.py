import os
import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm import word_tokens
from ledgerlens.llm.word_tokens import WordTokenizer

from .conftest import prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded(tokenizer, texts):
    return [ids[a:b].tobytes() for _, ids, begins in tokenizer.encode(texts) for a, b in zip(begins[:-1], begins[1:])]


def whole(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_words_have_the_ids_of_the_whole_text():
    texts = ["It's DON'T a<|endoftext|>b <|ENDOFTEXT|> x<y abc,'s", "a.b c-d _x_ (y) q!?\n[z]{w}~ 12ab", "", None, "H\u0331 a\u0301. A\u030a", "\0 a\0",
             "Éa été, ÜBER ß ñ. İx café 中文字 ÷×. É× ÞÞ! STRASSE\u00df", "\ta\rb\x1cc  d\xa0e", "x" * 5000 + " pneumonoultramicroscopic. " * 3, "abcdefgh abcdefghi abcdefgh"]
    assert encoded(WordTokenizer(PATH), texts) == whole(texts)
    assert encoded(WordTokenizer(PATH), []) == [] and encoded(WordTokenizer(PATH), [None, " "]) == [b"", b""]


def test_random_characters(monkeypatch):
    rng = random.Random(6)
    monkeypatch.setattr(word_tokens, "REMEMBERED", 50)
    texts = ["".join(rng.choice("aAbZzéÉÿ×÷ß '.,!<|>1\n\u0301中") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    assert encoded(WordTokenizer(PATH), texts) == whole(texts)


def test_many_texts_take_little_memory():
    """Workers share their machine, so what they need must not grow with the texts of a batch."""
    texts = [prose(2000, i) for i in range(20)] * 40
    assert sum(map(len, texts)) > 8 << 20
    tokenizer = WordTokenizer(PATH)
    tracemalloc.start()
    try:
        assert sum(len(begins) - 1 for _, _, begins in tokenizer.encode(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
