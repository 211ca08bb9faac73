"""Key operators against plain-Python brute force on random rows with nulls and repeats."""

import random

from pyspark.sql import functions as F

from riverbed.operators.keys import latest_per_key, latest_with_ties, least_row_per_key, rank_at_most, top_k_per_group


def _rows(seed, n=400):
    rnd = random.Random(seed)

    def maybe(v):
        return None if rnd.random() < 0.15 else v

    rows = [(rnd.randint(0, 9), maybe(rnd.randint(0, 5)), maybe(rnd.choice("abc")), maybe(rnd.randint(0, 3))) for _ in range(n)]
    return rows + rows[:40]


def _key(v):
    return (v is not None, v)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(map(_key, r)))


def test_least_row_per_key(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k int, a int, b string, c int")
    got = _sorted(tuple(r) for r in least_row_per_key(df, ["k"]).collect())
    want = {}
    for r in rows:
        cur = want.get(r[0])
        if cur is None or tuple(map(_key, r[1:])) < tuple(map(_key, cur[1:])):
            want[r[0]] = r
    assert got == _sorted(want.values())


def test_latest_per_key_takes_greatest_order(spark):
    rows = [(k, a, b, c, i) for i, (k, a, b, c) in enumerate(_rows(2))]
    df = spark.createDataFrame(rows, "k int, a int, b string, c int, pos int")
    got = {r["k"]: r["pos"] for r in latest_per_key(df, ["k"], ["a", "pos"]).collect()}
    want = {}
    for r in rows:
        cur = want.get(r[0])
        if cur is None or (_key(r[1]), r[4]) > (_key(cur[1]), cur[4]):
            want[r[0]] = r
    assert got == {k: v[4] for k, v in want.items()}


def test_latest_with_ties_keeps_every_row_at_the_maximum(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k int, a int, b string, c int")
    got = _sorted(tuple(r) for r in latest_with_ties(df, "k", "a").collect())
    best = {}
    for k, a, _, _ in rows:
        if a is not None:
            best[k] = max(best.get(k, a), a)
    assert got == _sorted(r for r in rows if r[1] is not None and r[1] == best[r[0]])


def test_top_k_per_group_with_and_without_ties(spark):
    rows = [(k, a) for k, a, _, _ in _rows(4) if a is not None]
    df = spark.createDataFrame(rows, "k int, a int")
    unique = top_k_per_group(df, ["k"], [F.desc("a")], 3).collect()
    assert all(n <= 3 for n in __import__("collections").Counter(r["k"] for r in unique).values())
    tied = sorted(tuple(r)[:2] for r in top_k_per_group(df, ["k"], [F.desc("a")], 3, ties=True).collect())
    want = []
    for k in {r[0] for r in rows}:
        values = [a for kk, a in rows if kk == k]
        want += [(k, a) for a in values if sum(1 for b in values if b > a) < 3]
    assert tied == sorted(want)


def test_rank_at_most_matches_rank(spark):
    values = [5, 9, 9, 7, 3, 9, 1, 7]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = sorted(r["v"] for r in rank_at_most(df, "v", 4).collect())
    assert got == sorted(v for v in values if sum(1 for w in values if w > v) < 4)


def test_least_row_per_key_with_unique_repeated_and_null_keys(spark):
    rows = [(1, 5, "x"), (2, 3, "y"), (2, 1, "z"), (2, 1, "z"), (None, 7, "n"), (None, None, "m"), (3, None, None)]
    df = spark.createDataFrame(rows, "k int, a int, b string")
    want = [(1, 5, "x"), (2, 1, "z"), (None, None, "m"), (3, None, None)]
    unique = least_row_per_key(df, ["k"])
    planned = unique._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1
    assert _sorted(tuple(r) for r in unique.collect()) == _sorted(want)
