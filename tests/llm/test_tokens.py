"""Packed sequences and token files hold exactly the ids that the tokenizer gives for whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tokenizers import Tokenizer

from slotwise.llm import tokens
from slotwise.llm.packing import pack_documents
from slotwise.llm.token_files import read_token_files, write_token_files
from slotwise.llm.tokens import text_encoder
from slotwise.session import new_run_dir

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [None, "", " ", "one", "It's  a\n \ttest, isn't it?  ", "naïve Straße 12ab3!!! ΑΣ. <|endoftext|>", "the the " * 3000, "x\u00a0 y \x1cz",
         "ÀÉÎÕÜ àéîõüÿß µm ªº ÿ× Łódź ÑandÚ. é9 ÆØÅ,", "a<|endoftext|>b  <|startoftext|> c <|endoftext|>", "<|endoftext|>", "<|EndOfText|> <|endoftext|"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(alphabet=" \n\t\u00a0aAbé'.,!19Σ\x1c", max_size=14) | st.text(max_size=8), max_size=4))
def test_encoder_equals_whole_texts(name, texts):
    plain = Tokenizer.from_file(path(name))
    for names_as_text in (False, True):
        plain.encode_special_tokens = names_as_text
        ids, ends = text_encoder(path(name), names_as_text).encode(pa.array([*texts, *TEXTS], pa.string()))
        for i, text in enumerate([*texts, *TEXTS]):
            assert ids[ends[i]:ends[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 2)
    encoder = tokens.TextEncoder(path(FILES[0]))
    for text in ["a b c d e.", "e. d, c a", "f g a a. h", "a b c d e."]:
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(FILES[0], text)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i // 2 if i < 4 else i, t) for i, t in enumerate(TEXTS * 9)] + [(None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def expected(docs, name: str, end: int) -> list[tuple]:
    plain = Tokenizer.from_file(path(name))
    return sorted(((r.doc_id, tuple([*plain.encode(r.text or "", add_special_tokens=False).ids, end])) for r in docs.collect()), key=str)


def test_packing_keeps_every_id_once(docs):
    pieces = [r.asDict() | {"ids": np.frombuffer(r.token_ids, "<u4").tolist()} for r in pack_documents(
        docs, path(FILES[0]), 1, open_windows=3).collect()]
    windows: dict = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append(p)
    lengths = []
    for own in windows.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += len(p["ids"])
        lengths.append(at)
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 2048 for n in lengths) <= 11
    # Rows that share an id cannot be told apart by it, so their ids are compared as a whole.
    total: dict = {}
    for doc, ids in expected(docs, FILES[0], 1):
        total.setdefault(doc, []).extend(ids)
    for p in pieces:
        for x in p["ids"]:
            total[p["doc_id"]].remove(x)
    assert not any(total.values())


def test_token_files_round_trip(spark, docs):
    folder = new_run_dir(spark, "tokens")
    parts = write_token_files(docs, folder, path(FILES[1]), 2)
    rows = read_token_files(spark, folder, parts).collect()
    assert sorted(((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in rows), key=str) == expected(docs, FILES[1], 2)
    at = 0
    ordered = sorted(rows, key=lambda r: r.start)
    for r in ordered:
        assert r.start == at
        at += len(r.token_ids) // 4
    ids = [r.doc_id for r in ordered]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, extra int")
    assert pack_documents(none, path(FILES[0]), 1).count() == 0
    folder = new_run_dir(spark, "tokens")
    assert read_token_files(spark, folder, write_token_files(none, folder, path(FILES[1]), 2)).count() == 0
