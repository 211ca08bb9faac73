"""Near-duplicate documents and vectors against a comparison of all pairs. All inputs are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riverbed.llm import embeddings, minhash


def components(n, links):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, size):
    words = text.translate({c: c + 32 for c in range(65, 91)}).split(" ") if text else []
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("group", [4_000, 15])
def test_documents_match_all_pairs(documents, monkeypatch, group):
    monkeypatch.setattr(minhash, "GROUP_DOCUMENTS", group)
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = ["", "a", "A", "a b c", "a b c"]
    for family in range(12):
        base = chance.choices(vocabulary, k=chance.randint(4, 120))
        for _ in range(40 if family == 0 else 6):
            copy = list(base)
            for _ in range(chance.randint(0, 1 + len(base) // 25)):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [shingles(text, 4) for text in texts]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = components(len(sets), links)
    got = {r["doc_id"]: r for r in minhash.near_duplicates(documents(texts), 4).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i]["kept"] == (want[i] == i) for i in got)


def in_one_group(monkeypatch, size):
    """Lets all documents share their only index key, so that no other group can make up for a lost link."""
    signatures = minhash._signatures
    monkeypatch.setattr(minhash, "_signatures", lambda *args: signatures(*args).withColumn("keys", F.array(F.lit(7).cast("long"))))
    monkeypatch.setattr(minhash, "GROUP_DOCUMENTS", size)


def test_links_to_the_first_document_reach_across_blocks(documents, monkeypatch):
    in_one_group(monkeypatch, 2)
    # Each of the first four texts shares over 80 percent with its neighbours in this order only: 0, 1, 3, 2.
    places = [0, 10, 30, 20, *range(1_000, 2_200, 100)]
    texts = [" ".join(f"w{i}" for i in range(place, place + 100)) for place in places]
    rows = minhash.near_duplicates(documents(texts), 1).collect()
    assert [r["component_id"] for r in sorted(rows)] == [0, 0, 0, 0, *range(4, 16)]


def test_groups_without_links_stay_bounded(documents, monkeypatch):
    in_one_group(monkeypatch, 16)
    links, largest = minhash._links, []

    def measured(docs, groups, size):
        largest.append(groups.groupBy("hub", "block").count().agg(F.max("count")).first()[0])
        return links(docs, groups, size)

    monkeypatch.setattr(minhash, "_links", measured)
    texts = [f"a b c d e f x{i} y{i} z{i}" for i in range(98)] + ["a b c d e f x97 y97 z97 end"]
    rows = minhash.near_duplicates(documents(texts), 1).collect()
    assert [r["component_id"] for r in sorted(rows)] == [*range(98), 97]
    assert len(largest) == 2 and max(largest) <= 2 * 16


def test_documents_odd_rows(documents):
    rows = [(4, None), (None, "x y z"), (6, "x y z"), (9, "x\ty\x0bZ"), (8, "")]
    got = sorted(map(str, minhash.near_duplicates(documents(rows)).select("doc_id", "component_id", "kept").collect()))
    assert got == sorted(
        f"Row(doc_id={a}, component_id={b}, kept={c})"
        for a, b, c in [(4, 4, True), (None, None, True), (6, 6, True), (9, 6, False), (8, 8, True)]
    )
    assert minhash.near_duplicates(documents(rows).where("false")).count() == 0


@pytest.mark.parametrize("block", [2_048, 20])
def test_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
    monkeypatch.setattr(embeddings, "GROUP_VECTORS", 32)
    chance = np.random.default_rng(4)
    centres = chance.standard_normal((30, 16))
    rows = np.concatenate([centres[chance.integers(0, 30, 250)] + 0.25 * chance.standard_normal((250, 16)), centres[:5], centres[:5]])
    rows = rows.astype(np.float32)
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    values = [(i, [float(x) for x in row], 1) for i, row in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    values += [(1000 + i, vector, 1) for i, vector in enumerate(odd)]
    frame = spark.createDataFrame(values, "vec_id bigint, embedding array<float>, n_links int")
    got = {r["vec_id"]: r for r in embeddings.near_vectors(frame).collect()}
    assert len(got) == len(values)
    n_links = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (n_links <= linked.sum(axis=1)).all()
    assert n_links.sum() >= 0.99 * linked.sum()
    want = components(len(rows), np.argwhere(linked).tolist())
    assert np.mean([got[i]["component_id"] == want[i] for i in range(len(rows))]) >= 0.99
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1000, 1006))


def test_vectors_of_common_lengths_never_meet(spark):
    rows = [(i, [1.0 + i % 2] * size) for i, size in enumerate([512, 512, 1536, 1536, 512 + 1024 * 2])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2), (4, 0, 4)]


def test_vectors_that_no_cosine_is_defined_for_are_linked_with_nothing(spark):
    same = [1.0, -0.0, 2.0]
    odd = [None, [], [0.0, -0.0, 0.0], [1.0, None, 2.0], [1.0, float("inf"), 2.0], [1.0, float("nan"), 2.0], [1.0, 2.0]]
    rows = [(0, same), (1, same), (None, same), *enumerate(odd, 2), (9, [1e300, 0.0, 2e300])]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(1)).collect()
    linked = {0: (2, 0, True), 1: (2, 0, False), 9: (2, 0, False)}
    want = [(i, *linked.get(i, (0, i, True))) for i in (None, *range(10))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_codes_and_vectors_are_whole_columns():
    rows = pa.table({"vec_id": [5, None, 7, 8], "vector": pa.array([[3, 4], [3, 4], None, [6, 8]], pa.list_(pa.float32()))})
    coded = pa.Table.from_batches(embeddings._coded("<f4", planes=3, tables=2)(iter(rows.to_batches())))
    assert coded["vec_id"].to_pylist() == [5, 8] and coded["size"].to_pylist() == [2, 2]
    assert [np.frombuffer(vector, "<f4").tolist() for vector in coded["vector"].to_pylist()] == [[3, 4], [6, 8]]
    assert coded["codes"][0] == coded["codes"][1] and len(coded["codes"][0]) == 2
    assert np.allclose(embeddings._units(np.array([[3, 4], [6, 8]], "<f4")), [0.6, 0.8])
