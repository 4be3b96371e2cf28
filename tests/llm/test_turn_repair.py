"""Conversations here are made up for the tests."""

import hashlib
import itertools
import random

from ledgerlens.llm import turn_repair
from ledgerlens.llm.turn_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, Turn, repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, step string"


def cheapest(turns):
    """Least (cost, letters) over all ways to edit the turns with few inserts."""
    best = (99, "")
    for own in itertools.product("KRD", repeat=len(turns)):
        for gaps in itertools.product(range(4), repeat=len(turns) + 1):
            if sum(gaps) > 4:
                continue
            letters = "I" * gaps[0] + "".join(o + "I" * g for o, g in zip(own, gaps[1:]))
            cost, roles, at = 0, [], iter(turns)
            for letter in letters:
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter]
                if letter == "I":
                    roles.append("ua")
                    continue
                turn = next(at)
                if letter != "D":
                    cost += 3 * (turn.fault == TRUNCATED) + 99 * (turn.fault in (BLANK, DUPLICATE))
                    roles.append(turn.role[:1] if letter == "K" else "ua")
            n = len(roles)
            wanted = "s" * (n % 2) + "ua" * (n // 2)
            if n != 1 and all(r and w in r for r, w in zip(roles, wanted)):
                best = min(best, (cost, letters))
    return best


def test_repairs_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(250):
        turns = [Turn(rng.choice(["user", "assistant", "system", "tool", ""]), f"t{i}.", rng.choice([SOUND, SOUND, TRUNCATED, BLANK, DUPLICATE]))
                 for i in range(rng.randint(0, 4))]
        edits = list(repair(turns))
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == cheapest(turns)
        roles = [e.role for e in edits if e.letter != "D"]
        assert roles == (["system"] if len(roles) % 2 else []) + ["user", "assistant"] * (len(roles) // 2)


def test_memory_follows_undecided_turns(monkeypatch):
    """Edits leave the tree while a long conversation is still being read."""
    live = [0, 0]

    class Counted(turn_repair._Node):
        def __init__(self, *args):
            super().__init__(*args)
            live[0] += 1
            live[1] = max(live)

        def __del__(self):
            live[0] -= 1

    monkeypatch.setattr(turn_repair, "_Node", Counted)
    rng = random.Random(1)
    turns = (Turn(["user", "assistant"][(i + (rng.random() < 0.1)) % 2], "x.", SOUND) for i in range(20_000))
    assert sum(1 for _ in repair(turns)) >= 20_000
    assert live[1] < 200


def rows(spark):
    return spark.createDataFrame([
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
        (2, 0, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 3, "assistant", "cut sho", "x"),
        (3, None, None, None, None), (3, 2, "user", " \n", None), (4, None, "assistant", "é🎉.", None), (4, 1, "user", "é.", None),
        (None, 1, "user", "Any?", None), (5, 7, "user", "w " * 50_000, None)], SCHEMA)


def test_report_of_odd_rows(spark):
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(rows(spark)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello!"))
    assert got[2] == (2, 0, 1, 1, 1, 7, "KDK", sha("user:Hi.\nassistant:cut sho"))
    assert got[3] == (0, 2, 0, 0, 1, 8, "DD", sha(""))
    assert got[4] == (0, 0, 0, 0, 0, 6, "IKKI", sha("user:\nassistant:é🎉.\nuser:é.\nassistant:"))
    assert got[None][5:7] == (3, "KI") and got[5][5:7] == (4, "D")
    assert repair_report(rows(spark).limit(0)).count() == 0


def test_edits_give_the_reported_conversation(spark):
    reports = {r.conv_id: r for r in repair_report(rows(spark)).collect()}
    found = repaired_turns(rows(spark))
    assert found.columns == ["conv_id", "step", "edit", "role", "text"]
    edits = sorted(found.collect(), key=lambda r: (r.conv_id or -1, r.step))
    for key, own in itertools.groupby(edits, lambda r: r.conv_id):
        own = list(own)
        assert "".join(r.edit for r in own) == reports[key].audit
        text = "\n".join(f"{r.role}:{r.text}" for r in own if r.role)
        assert hashlib.sha256(text.encode()).hexdigest() == reports[key].repaired_sha256
