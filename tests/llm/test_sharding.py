import numpy as np
import pytest

from ledgerlens.llm.sharding import Permutation, assign_shards


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_and_its_inverse(n):
    order = Permutation(n, seed=4)
    places = order.place(np.arange(n))
    assert sorted(places) == list(range(n)) and (order.row(places) == np.arange(n)).all()


def test_shards_are_even_gapless_and_repeatable(docs):
    got = assign_shards(docs.drop("text"), "doc_id", 4, seed=1).collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    again = assign_shards(docs.drop("text").repartition(5), "doc_id", 4, seed=1).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert assign_shards(docs.limit(0), "doc_id", 4).count() == 0


def test_columns_named_like_internal_ones_stay(spark):
    rows = spark.createDataFrame([(i, i * 10, str(i)) for i in range(50)], "id long, _part long, _pos string")
    got = assign_shards(rows, "id", 4).collect()
    assert all(r["_part"] == 10 * r["id"] and r["_pos"] == str(r["id"]) for r in got) and len(got) == 50
