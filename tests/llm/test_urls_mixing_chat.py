"""URL rules and lists, source mixing, and chat rendering. All URLs, texts and dialogues are made up."""

import random

import pytest

from riverbed.llm import mixing, url_filter
from riverbed.llm.chat import rotate_perspectives


def test_url_verdicts(spark):
    urls = {
        "http://A.example.ORG/x?q#f": ("a.example.org", "/x", "org/", "allow"),
        "https://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://m.example.org/en/12": ("m.example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "x://y.org": ("y.org", "", None, "allow"),
        "x://z.com/de/?://": ("z.com", "/de/", "com/de/", "block"),
        "http://www.bad.net/a/?utm_source=1&b=2&a=1": ("www.bad.net", "/a/", None, "block"),
        "http://bad.net/a?a=2": ("bad.net", "/a", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(urls)], "page_id bigint, url string, rule string, bits int")
    pages = pages.union(pages)
    listed = spark.createDataFrame([("https://bad.net/a?a=1&b=2#top",), (None,), ("http://bad.net/a?a=1&b=2",)], "url string")
    got = sorted(map(tuple, url_filter.judge_urls(pages, listed).collect()), key=str)
    assert got == sorted([(i, *want) for i, want in enumerate(urls.values())] * 2, key=str)
    assert {r["verdict"] for r in url_filter.judge_urls(pages, listed.where("false")).where("rule is null").collect()} == {"allow"}


@pytest.mark.parametrize("blocks", [1, 1 << 18])
def test_listed_urls_are_found_whatever_the_filter(spark, monkeypatch, blocks):
    monkeypatch.setattr(url_filter, "BLOCKS", blocks)
    pages = spark.range(3000).selectExpr("id as page_id", "concat('http://h', id % 7, '.net/', id) as url")
    listed = pages.where("page_id % 3 = 0").select("url")
    got = url_filter.judge_urls(pages, listed).where("verdict = 'block'")
    assert got.count() == 1000 and got.where("page_id % 3 <> 0").isEmpty()


def test_schedule_stays_within_one_block():
    chance = random.Random(6)
    for _ in range(40):
        weights = {f"s{i}": chance.random() ** 4 + 1e-6 for i in range(chance.randint(1, 25))}
        shares = mixing.whole_shares(weights, 500)
        assert sum(shares.values()) == 500 and min(shares.values()) >= 1
        done = dict.fromkeys(shares, 0)
        for slot, (name, block) in enumerate(mixing.fair_schedule(shares), 1):
            assert block == done[name]
            done[name] += 1
            assert all(abs(done[n] * 500 - shares[n] * slot) < 500 for n in shares)


def test_every_document_gets_a_slot(spark):
    rows = [(i, "x" * (i % 50), "ab"[i % 3 == 0] if i % 10 else None, 5) for i in range(900)] + [(3, None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int")
    got = mixing.mix_sources(docs, {"a": 3, "b": 1}, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    assert all(r["release"] <= r["slot"] < r["deadline"] and r["document"]["slot"] == 5 for r in got)
    owners = {}
    for r in got:
        assert owners.setdefault(r["slot"], (r["source"], r["block"])) == (r["source"], r["block"])
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_each_participant_sees_the_dialogue(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi"), (1, 2, "bo", None), (1, 3, None, "?"), (2, 0, "system", "x"), (None, 0, "ana", "y")]
    turns = spark.createDataFrame([(*row, "z") for row in rows], "conv_id bigint, turn bigint, role string, text string, speaker string")
    got = rotate_perspectives(turns).orderBy("conv_id", "perspective", "turn").collect()
    text = lambda conv, who: "".join(r["text"] for r in got if (r["conv_id"], r["perspective"]) == (conv, who))
    learned = lambda conv, who: [r["text"][r["mask_start"] :][: r["mask_length"]] for r in got if (r["conv_id"], r["perspective"]) == (conv, who) and r["learned"]]
    assert text(1, "ana") == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo\n<|im_end|>\n<|im_start|>user name=unknown\n?<|im_end|>\n"
    )
    assert learned(1, "ana") == ["Hi<|im_end|>"] and learned(1, "bo") == ["<|im_end|>"] and learned(None, "ana") == ["y<|im_end|>"]
    assert len(got) == 9
