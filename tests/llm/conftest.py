import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, _row string"


def prose(n, seed):
    """Invented text of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("ta re mo li su ven dor kel".split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for these tests: copies, near copies, odd and missing values, and
    columns whose names clash with those that operators add."""
    base = prose(120, 1)
    words = base.split()
    texts = [base, base, base.upper(), " ".join(words[:60] + ["changed"] + words[61:]), " ".join(words[:40] + prose(80, 2).split()),
             None, "", " \n\t ", "one two", "one  TWO", "é🎉 ▁ x\n\n  y", "w" * 70_000, prose(3000, 3), prose(50, 4) + "\n" + prose(30, 5),
             prose(30, 5) + "\n" + prose(30, 6)]
    rows = [(i, t, "en" if i % 5 else None, "web", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)], SCHEMA)
