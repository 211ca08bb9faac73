"""Quality measures against plain Python, and the whole pipeline on odd rows. Made-up texts stand beside the tables'."""

import os
import re

import numpy as np
import pytest

import corpus_pipeline
from riverbed.llm.mixing import mix_sources
from riverbed.llm.quality import BUCKETS, bucket_ratios, judge_documents
from riverbed.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"


def measures(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures(documents):
    texts = ["", None, "a b c a b c", "é ü  b\n\n x\n x\nx\n", "#a *b* |\t|<x>\x0b&", "a a a a", "one two three " * 30, "x " * 60 + "\n\r\n"]
    texts += [" ".join(f"w{i * j % 97}" for i in range(70)) for j in range(1, 20)]
    rows = {r["doc_id"]: r for r in judge_documents(documents(texts), np.zeros(BUCKETS)).collect()}
    for i, text in enumerate(texts):
        want = measures(text)
        assert tuple(rows[i][1:6]) == want
        assert rows[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) == (not rows[i]["kept"])


def test_unlike_the_trusted_documents_is_rejected(documents):
    good = [" ".join(f"w{i * j % 89}" for i in range(80)) for j in range(1, 40)]
    bad = [" ".join(f"W{i * j % 89}!!" for i in range(80)) for j in range(1, 40)]
    docs = documents(good + bad)
    ratios = bucket_ratios(docs, docs.where("doc_id < 20"))
    assert {r["doc_id"] for r in judge_documents(docs, ratios).where("kept").collect()} == set(range(len(good)))
    assert not bucket_ratios(docs, docs.where("false")).any()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns, name
        docs = after
    pieces = corpus_pipeline.run(spark, root)
    assert 0 < pieces.select("doc_id").distinct().count() == docs.count() < read_table(spark, root, "documents").count()


def test_sequences_follow_the_mixture(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    slots = mix_sources(docs, block_chars=2_000).select("doc_id", "slot").collect()
    assert len({row["slot"] for row in slots}) > 20
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(corpus_pipeline, "mix_sources", lambda docs: mix_sources(docs, block_chars=2_000))
        with_ids = corpus_pipeline.packed_sequences(spark, docs, "").select("doc_id", "sequence_id").distinct().collect()
    slot_of = {row["doc_id"]: row["slot"] for row in slots}
    by_task = {}
    for row in with_ids:
        by_task.setdefault(row["sequence_id"] >> 33, []).append(slot_of[row["doc_id"]])
    ranges = [(min(found), max(found)) for _, found in sorted(by_task.items())]
    assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:]))


def test_repeated_rows_are_removed(spark, documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents([(1, text), (1, text), (2, "other " + text[:40]), (None, "x"), (None, "x")])
    assert sorted(str(r["doc_id"]) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()) == ["1", "2", "None", "None"]
