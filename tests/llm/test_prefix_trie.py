import hashlib
import random

import pytest

from riverbed.llm import prefix_trie as module
from riverbed.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, node int, shard string"


def _frame(spark, conversations):
    rows = [(c, t, role, text, 1, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")


def _expected(conversations):
    whole = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in conversations.items()}
    members = {}
    for c, turns in whole.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    rows = []
    for path, convs in members.items():
        below = [other for other in members if other[: len(path)] == path]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(map(str, sorted(c for c in convs if whole[c] == path)))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(other) == len(path) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("shard", [4, 4_096])
def test_equals_a_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", shard)
    pick = random.Random(3)
    # Made-up turns: few texts, so that many conversations begin alike.
    turn = lambda: (pick.choice(["user", "bot", None]), pick.choice(["hé", "ho", "", None]))
    conversations = {c * 7: [turn() for _ in range(pick.randint(0, 4))] for c in range(80)}
    conversations |= {1_000 + c: [("user", "hi")] * 3 for c in range(30)}  # copies in several shards
    got = prefix_trie(*_frame(spark, conversations)).collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == _expected(conversations)


def test_order_of_turns_and_missing_ids(spark):
    rows = [(1, 2, "b", "c", 1, "x"), (1, None, "a", "first", 1, "x"), (1, 2, "a", "b", 1, "x"), (None, 0, "a", "?", 1, "x")]
    turns = spark.createDataFrame(rows, TURNS)
    got = prefix_trie(turns.union(turns.where("conv_id = 1").selectExpr("2", "turn", "role", "text", "1", "'y'")))
    assert sorted((r["depth"], r["n_convs"], r["saved_tokens"]) for r in got.collect()) == [(0, 2, 7), (1, 2, 7), (2, 2, 2), (3, 2, 1)]


def test_long_conversation_and_empty_table(spark):
    turns, _ = _frame(spark, {5: [("user", "word")] * 3_000})
    got = prefix_trie(turns)
    assert got.count() == 3_001 and got.where("n_leaves = 1").count() == 3_001
    assert prefix_trie(turns.limit(0)).collect() == []
