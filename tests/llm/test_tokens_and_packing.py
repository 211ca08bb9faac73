"""Tokenising by pieces, packing and token files: exact round trips. All texts are made up."""

import multiprocessing
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from riverbed.llm import packing, token_files, tokens
from riverbed.llm.tokens import TextEncoder, text_encoder, tokenizer_definition

TEXTS = [
    "", " ", None, "a", "Ab cd, ef's  x", "a   b\n\n c\t d \n", " lead", "trail  ", "nb  sp   em", "é ́x",
    "<|endoftext|> <|startoftext|>x", "a<|endoftext|>b <|ENDOFTEXT|> c", "Σ <|endoftext|>", "日本語 テキスト　次", "x" * 3000, "don't\r\n  stop 12 345", "\x1c a\x85 b", "İstanbul ΣΑΣ Σ", "Σ xİ, İ.",
]


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_pieces_give_the_ids_of_whole_texts(name):
    definition = tokenizer_definition(name)
    whole = Tokenizer.from_str(definition)
    chance = random.Random(1)
    parts = ["a", "b,", " ", "  ", "\n", "\t", " ", "Wörd", "'s", "12", "\r\n", "...", "é"]
    texts = TEXTS + ["".join(chance.choices(parts, k=30)) for _ in range(500)]
    want = [np.array(whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert text_encoder(definition).encode(texts) == want


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_repeated_words_are_looked_up_once(name, monkeypatch):
    encoder, asked = TextEncoder(tokenizer_definition(name)), []
    look_up = encoder._spaced.look_up
    monkeypatch.setattr(encoder._spaced, "look_up", lambda words: asked.extend(words) or look_up(words))
    first, *others = encoder.encode(["the cat saw the other cat and the dog"] * 300)
    assert first and set(others) == {first}
    assert len(asked) == len(set(asked)) <= 8


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_a_word_is_kept_once_whatever_marks_follow(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 100)
    encoder, asked = TextEncoder(tokenizer_definition(name)), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: asked.extend(texts) or whole(texts))
    words = [a + b + "ik" for a in "bdfgklmn" for b in "aeiou"]
    first = encoder.encode(["so " + " ".join(words)])
    asked.clear()
    for mark in ",.;!?":
        encoder.encode(["so " + " ".join(word + mark for word in words)])
    assert encoder.encode(["so " + " ".join(words)]) == first
    assert sorted(asked) == sorted(",.;!?")  # the marks alone
    many = " ".join(a + b for a in words for b in words[:9])  # more than are kept
    assert encoder.encode(["so " + many]) == whole(["so " + many])
    assert encoder.encode(["so " + " ".join(words)]) == first


def test_words_around_a_line_end_are_encoded_many_at_a_time(monkeypatch):
    encoder, asked = TextEncoder(tokenizer_definition(packing.TOKENIZER)), []
    whole = encoder._whole
    text = "so " + " ".join(f"{a}{b}ik.\n{b}{a}o" for a in "bdfgklmn" for b in "aeiou")
    monkeypatch.setattr(encoder, "_whole", lambda texts: asked.extend(texts) or whole(texts))
    assert encoder.encode([text]) == whole([text])
    assert len(asked) <= 3


def _encode_much(definition, used):
    def megabytes():
        resident, shared = map(int, Path("/proc/self/statm").read_text().split()[1:3])
        return (resident - shared) * os.sysconf("SC_PAGE_SIZE") / 1e6

    encoder, chance = TextEncoder(definition), random.Random(4)
    words = ["".join(chance.choices("abcdeiou", k=6)) for _ in range(20_000)]
    texts = [" ".join(chance.choices(words, k=3_000)) for _ in range(800)]
    before = megabytes()
    encoder.encode(texts)
    used.put(megabytes() - before)


def test_an_encoder_keeps_little_memory_after_its_texts():
    context = multiprocessing.get_context("spawn")  # a process whose memory no other test has used
    used = context.Queue()
    process = context.Process(target=_encode_much, args=(tokenizer_definition(packing.TOKENIZER), used))
    process.start()
    assert used.get(timeout=300) < 60  # of 17 MB of text
    process.join()


def test_packing_places_every_token_once(documents):
    chance = random.Random(2)
    texts = TEXTS + [" ".join(chance.choices(["one", "two", "three"], k=chance.choice([3, 30, 200]))) for _ in range(300)]
    definition = tokenizer_definition(packing.TOKENIZER)
    rows = packing.pack_documents(documents(texts), definition, capacity=64).toPandas()
    ids = text_encoder(definition).encode(texts)
    for doc_id, pieces in rows.sort_values(["doc_id", "piece"]).groupby("doc_id"):
        whole = ids[doc_id] + bytes(4)
        assert pieces["piece"].tolist() == list(range(len(pieces)))
        assert len(pieces) == -(-len(whole) // 4 // 64)
        at = 0
        for piece in pieces.itertuples():
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(whole[4 * at : 4 * (at + piece.length)])
            at += piece.length
        assert at == len(whole) // 4
    assert set(rows["doc_id"]) == set(range(len(texts)))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all()
        assert sequence["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 64 + 3


def test_open_sequences_stay_bounded():
    fit = packing.BestFit(10, 2)
    assert [fit.place(n) for n in (6, 7, 4, 8, 3, 2)] == [(0, 0), (1, 0), (0, 6), (2, 0), (1, 7), (2, 8)]
    assert fit.place(6) == (3, 0) and fit.place(7) == (4, 0) and fit.place(8) == (5, 0)  # 4, the fullest, has closed
    assert fit.place(3) == (3, 6)


def test_token_files_round_trip(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 300)
    chance = random.Random(3)
    texts = TEXTS + [" ".join(chance.choices(["the", "of", "zebra", "quark"], [50, 20, 2, 1], k=chance.randint(0, 400))) for _ in range(60)]
    definition = tokenizer_definition(token_files.TOKENIZER)
    token_files.write_token_files(documents(texts), str(tmp_path / "files"), definition)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect())
    ids = [x + (2).to_bytes(4, "little") for x in text_encoder(definition).encode(texts)]
    assert [(r["doc_id"], bytes(r["ids"])) for r in rows] == list(enumerate(ids))
    assert [r["start"] for r in rows] == [sum(len(x) // 4 for x in ids[:i]) for i in range(len(ids))]
    token_files.write_token_files(documents(texts).where("false"), str(tmp_path / "empty"), definition)
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_code_lengths_are_optimal_within_the_limit():
    assert token_files.code_lengths(np.array([5, 0, 9, 12, 13, 16, 45])).tolist() == [4, 0, 4, 3, 3, 3, 1]
    lengths = token_files.code_lengths(2 ** np.arange(20), 6)
    assert lengths.max() <= 6 and (2.0 ** -lengths.astype(float)).sum() == 1
    book = token_files.Codebook(lengths)
    ids = np.random.default_rng(1).integers(0, 20, 5_000)
    words, offsets = book.encode(ids)
    assert (book.decode(words, offsets, len(ids)) == ids).all()
