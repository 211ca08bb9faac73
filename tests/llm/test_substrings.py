"""Removal of repeated passages against a direct count of all windows. All texts are made up."""

import random

import pytest

from riverbed.llm.substrings import SketchSize, remove_repeats


def brute_force(rows, window):
    seen, out = {}, {}
    for doc_id, text in sorted({row for row in rows if row[1] is not None}):
        words = text.split(" ") if text else []
        for start in range(len(words) - window + 1):
            seen.setdefault(tuple(words[start : start + window]), (doc_id, start))
    for doc_id, text in rows:
        words = text.split(" ") if text else []
        covered = set()
        for start in range(len(words) - window + 1):
            if seen[tuple(words[start : start + window])] < (doc_id, start):
                covered |= set(range(start, start + window))
        out[doc_id] = " ".join(w for i, w in enumerate(words) if i not in covered), len(words), len(covered)
    return out


def test_matches_a_direct_count(documents):
    chance = random.Random(5)
    passages = [" ".join(chance.choices("abcdefgh", k=chance.randint(5, 60))) for _ in range(12)]
    rows = [" ".join(chance.choices(passages, k=chance.randint(1, 5))) for _ in range(80)]
    rows += ["", "a", "a " * 59 + "a", "a b " * 40 + "a", rows[0], rows[3] + " z"]
    rows = list(enumerate(rows))
    for window in (20, 6):
        got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(documents(rows), window).collect()}
        assert got == brute_force(rows, window)


def test_the_sketch_changes_no_result(documents):
    chance = random.Random(8)
    passages = [" ".join(chance.choices("abcdefgh", k=30)) for _ in range(8)]
    rows = list(enumerate(" ".join(chance.choices(passages, k=3)) for _ in range(40)))
    want = brute_force(rows, 20)
    assert any(removed for *_, removed in want.values())
    for size in (SketchSize(3, 0, 3), SketchSize(4, 2, 3), SketchSize(20, 1)):  # eight counters let nearly all windows pass
        got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(documents(rows), sketch=size).collect()}
        assert got == want


def test_the_sketch_grows_with_the_texts(documents, monkeypatch):
    monkeypatch.setattr("riverbed.llm.substrings.SEGMENT_BITS", 21)
    assert SketchSize.for_texts(documents([(1, None), (2, "")])) == SketchSize(20)
    assert SketchSize.for_texts(documents([(i, "x" * 4_000_000) for i in range(8)])) == SketchSize(21, 1)


def test_odd_rows(documents):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text), (5, text), (None, text), (7, None), (9, text + " tail"), (8, "  é\t\tx\x0b")]
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["document"]["kept"]) for r in remove_repeats(documents(rows)).collect())
    assert got == [("5", 30, 0, True)] * 2 + [("7", 0, 0, True), ("8", 3, 0, True), ("9", 31, 30, True), ("None", 30, 0, True)]
    assert remove_repeats(documents(rows).where("false")).count() == 0


@pytest.mark.parametrize("texts", [["one short text"], ["", None, "a b"], ["x " * 19, "x " * 10]])
def test_partitions_without_a_window(documents, texts):
    got = remove_repeats(documents(texts).coalesce(1)).collect()
    assert [r["n_removed"] for r in got] == [0] * len(texts)


def test_two_texts_for_one_id_are_refused(documents):
    with pytest.raises(Exception, match="doc_id 5 has several texts"):
        remove_repeats(documents([(5, "a b c"), (5, "b a c"), (6, "a")])).collect()
