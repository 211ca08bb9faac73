"""Language-model scores: exact word scores, and better ones for texts held out. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from riverbed.llm import lm_scoring


@pytest.mark.parametrize("frequent", [4_000_000, 40])
def test_scores(documents, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm_scoring, "SEGMENT_BYTES", 64 * frequent)  # several passes over the pairs too
    chance = random.Random(8)
    follow = {i: chance.sample(range(200), 4) for i in range(200)}

    def text():
        word, out = chance.randrange(200), []
        for _ in range(chance.randint(1, 80)):
            out.append(f"W{word}" if chance.random() < 0.1 else f"w{word}")
            word = chance.choice(follow[word])
        return " ".join(out)

    train, held = [text() for _ in range(400)], [text() for _ in range(60)] + ["", "never seen", None]
    counts = Counter(word for x in train for word in [*x.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    rows = {r["doc_id"]: r for r in lm_scoring.score_texts(documents(held), documents(train)).collect()}
    for i, x in enumerate(held):
        tokens = [*(x or "").lower().split(), None]
        assert rows[i]["n_tokens"] == len(tokens) and rows[i]["train_tokens"] == n
        assert rows[i]["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    gain = sum(rows[i]["score"] - rows[i]["base_score"] for i in range(60))
    assert gain > 200


@pytest.mark.parametrize("frequent", [4_000_000, 8])
def test_pairs_count_however_rare(documents, monkeypatch, frequent):
    """The filter is so wide here that it errs in no pair, and small counts are not rounded."""
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm_scoring, "ENTRY_BITS", 4_000)
    train = ["a b a b c d", "a b e f", "c d g", "h i", "a b c d"]
    held = ["h i", "e f", "b c d", "a x h", "", "h i"]
    words, pairs, trust = Counter(), Counter(), {}
    for text in train:
        tokens = [*text.split(), None]
        words.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    kind = lambda word: 1 + int(math.log2(words[word])) if words[word] else 0
    for k in {kind(word) for word in words}:
        of_kind = [n for (before, _), n in pairs.items() if kind(before) == k]
        trust[k] = min(max(sum(n - 1 for n in of_kind) / sum(of_kind), 0.001), 0.999)
    rows = {r["doc_id"]: r for r in lm_scoring.score_texts(documents(held), documents(train)).collect()}
    for i, text in enumerate(held):
        want, tokens = 0, [*text.split(), None]
        for before, word in zip([None, *tokens], tokens):
            pair = pairs[before, word]
            share = trust[kind(before)] if words[before] else 0
            alone = (words[word] + 1) / (words.total() + len(words) + 1)
            want += math.log10(share * pair / max(words[before], 1) + (1 - share) * alone)
        assert rows[i]["score"] == pytest.approx(want)


def test_scores_do_not_depend_on_the_size_of_the_word_table(documents, monkeypatch):
    chance = random.Random(3)
    texts = [" ".join(f"w{int(chance.paretovariate(0.7))}" for _ in range(chance.randint(0, 60))) for _ in range(300)]
    docs, training = documents(texts), documents(texts[:250])
    scores = []
    for frequent in (4_000_000, 300, 20):
        monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
        scores.append({r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, training).collect()})
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_rounded_counts_stay_near_the_exact_ones():
    chance = np.random.default_rng(6)
    pairs = np.unique(chance.integers(0, 2**64, 60_000, dtype=np.uint64) & ~np.uint64(15) | np.uint64(1))
    known, counts = pairs[::2], chance.zipf(1.6, len(pairs[::2])).clip(max=10**9)
    segment = lm_scoring.PairCounts(0, 1, [lm_scoring._filter(known, counts)])
    ratio = segment.counts(known) / counts
    assert (ratio > 0.74).all()  # never lower than rounding makes it
    assert (ratio < 1.35).mean() > 0.95 and (ratio[counts > 3] < 1.35).mean() > 0.95
    assert (segment.counts(pairs[1::2]) == 0).mean() > 0.95


def test_repeated_rows_are_scored_each(documents):
    docs = documents([(1, "a b"), (1, "a b"), (1, "b"), (None, "a")])
    rows = lm_scoring.score_texts(docs, docs).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in rows) == [("1", 2), ("1", 3), ("1", 3), ("None", 2)]
    assert len({r["score"] for r in rows if r["n_tokens"] == 3}) == 1


def test_no_training_texts(documents):
    rows = lm_scoring.score_texts(documents(["a b", None]), documents(["x"]).where("false")).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["base_score"]) for r in rows) == [(1, 0, 0.0), (3, 0, 0.0)]
