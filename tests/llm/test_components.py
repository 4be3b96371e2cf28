import random

from ledgerlens.operators.components import components


def test_components_of_a_random_graph(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 560)] + [(900, i) for i in range(600, 700)]
    root = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    got = components(spark.createDataFrame([*links, (None, 4)], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(root.items())
