import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.best_fit import FreeRoom, pack_best_fit, plan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def places(runs, n):
    for number in range(n):
        first, each, sequence, offset, size = [r for r in runs.tolist() if r[0] <= number][-1]
        yield sequence + (number - first) // each, offset + (number - first) % each * size, size


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for _ in range(150):
        length = rng.choice([1, 7, 20, 64])
        sizes = sorted((rng.randint(1, rng.choice([length, max(1, length // 3)])) for _ in range(rng.randint(0, 60))), reverse=True)
        rooms = []
        for size in sizes:
            fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
            if fitting:
                rooms[min(fitting)[1]] -= size
            else:
                rooms.append(length - size)
        found = {}
        for sequence, offset, size in places(plan(Counter(sizes), length), len(sizes)):
            found.setdefault(sequence, []).append((offset, size))
        ends = []
        for own in found.values():
            at = 0
            for offset, size in sorted(own):
                assert offset == at
                at += size
            ends.append(length - at)
        assert sorted(ends) == sorted(rooms) and sorted(s for own in found.values() for _, s in own)[::-1] == sizes


def test_tightest_room():
    free, held = FreeRoom(50), set()
    rng = random.Random(1)
    for _ in range(500):
        room = rng.randint(1, 50)
        held ^= {room}
        free.mark(room, room in held)
        least = rng.randint(1, 50)
        assert free.tightest(least) == min((r for r in held if r >= least), default=None)


def test_every_token_has_one_place(docs):
    found = pack_best_fit(docs.repartition(3), PATH, length=64).collect()
    tokenizer = Tokenizer.from_file(PATH)
    texts = [np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for r in docs.collect()]
    cut = [(i, 64 * i, t[256 * i:256 * (i + 1)]) for t in texts for i in range(-(-len(t) // 256))]
    assert sorted((r.piece, r.start, bytes(r.ids)) for r in found) == sorted(cut)
    assert all(len(r.ids) == 4 * r.length for r in found)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
        assert sum(n for _, n in own) <= 64
    assert len(sequences) == len(set(np.array([*places(plan(Counter(len(c[2]) // 4 for c in cut), 64), len(cut))])[:, 0]))
    assert pack_best_fit(docs.limit(0), PATH).count() == 0
