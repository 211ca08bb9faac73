import random

import numpy as np
import pytest

from riverbed.llm import exact_search
from riverbed.llm.exact_search import Postings, search, whole_number_vectors

SPARSE = "id bigint, terms array<int>, weights array<bigint>, block int, asks string"


def _sparse(spark, rows):
    return spark.createDataFrame([(i, list(held), list(held.values()), 1, "x") for i, held in rows], SPARSE).repartition(3)


def _expected(queries, rows, k):
    found = []
    for query_id, asked in queries:
        scores = sorted((-sum(w * held.get(t, 0) for t, w in asked.items()), i) for i, held in rows if i != query_id)
        found += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "LEAST_BLOCK_ROWS", 20)
    monkeypatch.setattr(exact_search, "BLOCK_WEIGHTS", 100)  # several blocks of queries as well
    pick = random.Random(5)
    rows = [(i, {t: pick.randint(-3, 3) for t in pick.sample(range(12), pick.randint(0, 9))}) for i in range(150)]
    queries = [*rows[::7], (1000, {}), (1001, {99: 4, 1: 2**40})]
    got = search(_sparse(spark, queries), _sparse(spark, rows), k=4)
    assert sorted(map(tuple, got.collect())) == _expected(queries, rows, 4)


def test_few_repeated_and_missing_rows(spark):
    rows = _sparse(spark, [(1, {0: 2}), (2, {0: 3}), (2, {0: 3})])
    nulls = spark.createDataFrame([(None, [0], [9], 1, "x"), (7, None, [9], 1, "x")], SPARSE)
    got = search(rows.where("id = 1").union(nulls), rows.union(nulls), k=5)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 6), (1, 2, 2, 6)]
    assert search(rows.limit(0), rows, k=5).collect() == []
    assert search(rows, rows.limit(0), k=5).collect() == []


def test_vectors_become_whole_numbers(spark):
    rows = [(1, [0.5, -0.001, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("-inf")]), (6, [])]
    got = whole_number_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert {row["id"]: (row["terms"], row["weights"]) for row in got.collect()} == {1: ([0, 1], [128, -1]), 6: ([], [])}


@pytest.mark.parametrize("largest", [9, 2**30, 2**55])  # sums that doubles hold, then sums and weights that they don't
def test_terms_of_most_rows_are_added_up_at_once(largest):
    pick = random.Random(2)
    rows = [{t: pick.randint(-largest, largest) for t in range(12) if pick.random() < (0.9 if t < 8 else 0.1)} for _ in range(60)]
    terms, weights = (np.array([x for held in rows for x in part(held)]) for part in (dict.keys, dict.values))
    postings = Postings(np.arange(60), np.array([*map(len, rows)]), terms, weights)
    assert sorted(postings._common) == ([] if largest == 2**55 else [*range(8)])
    for asked in [*rows[:9], {}, {3: 1, 99: 5}]:
        asked = {t: w % 2**31 - 2**30 if largest == 2**30 else w % 10 for t, w in asked.items()}
        want = [sum(w * held.get(t, 0) for t, w in asked.items()) for held in rows]
        assert postings.scores([*asked], [*asked.values()]).tolist() == want
