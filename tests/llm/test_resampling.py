import hashlib
import math
import re
import zlib

import pytest

from riverbed.llm.resampling import nth_largest, resample_to_target

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


def _expected(docs, target, longest, percent):
    corpus = [f for _, text in docs for f in _features(text, longest)[1]]
    wanted = [f for text in target for f in _features(text, longest)[1]]
    share = lambda found, b: (found.count(b) + 1) / (len(found) + 50)
    gain = {b: math.floor(1000 * math.log(share(wanted, b) / share(corpus, b)) + 1e-9) for b in range(50)}
    rows = {}
    for doc_id, text in docs:
        n_words, features = _features(text, longest)
        weight = sum(map(gain.get, features))
        uniform = (int(hashlib.sha256(f"9:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[doc_id] = [n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    order = sorted((d for d in rows if rows[d][0] >= 20), key=lambda d: (-rows[d][3], d))
    for rank, doc_id in enumerate(order[: len(order) * percent // 100], 1):
        rows[doc_id][4] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_plain_draw(spark, documents, longest):
    texts = [" ".join(f"Wort{i * j % 17}é-{j % 5}" for j in range(i)) for i in range(60)]
    docs = [*enumerate(texts), (60, None), (61, ""), (62, "x" * 200 + " " + "Y" * 64 + " z" * 30)]
    target = ["wort3é 1 wort4é", None, "z z z"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample_to_target(documents(docs), frame, percent=40, seed=9, buckets=50, longest=longest)
    assert {row["doc_id"]: tuple(row)[1:] for row in got.collect()} == _expected(docs, target, longest, 40)


def test_repeated_rows_fill_the_last_place_once(spark, documents):
    docs = documents([(1, "a " * 30)] * 9 + [(None, "a " * 30)])
    got = resample_to_target(docs, docs.limit(0), percent=50).collect()
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]


def test_empty_table(documents):
    docs = documents([(1, "a")]).limit(0)
    assert resample_to_target(docs, docs).collect() == []


def test_nth_largest_counts_ties_and_extremes(spark):
    values = [-(2**63), -5, 3, 3, 3, 2**63 - 1, None]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert [nth_largest(rows, "v", n) for n in range(1, 8)] == [2**63 - 1, 3, 3, 3, -5, -(2**63), None]
