"""Prefix BPE against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from larkspur.llm import prefix_bpe
from larkspur.llm.bpe import tokenizer_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return prefix_bpe.RankedVocabulary.read(PATH)


@pytest.fixture(scope="module")
def ranks():
    with open(PATH, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_text(rng: random.Random, most: int = 60) -> str:
    """Invented text of signs that split and merge in many ways."""
    signs = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "a", "the", "tion", "é", "漢字", "1", "23", "!", "?!", "　",
             "😀", "ing", "x" * 9, "<|endoftext|>", "\r\n"]
    return "".join(rng.choices(signs, k=rng.randint(0, most)))


def test_every_prefix_of_a_word_has_its_encodings_last_token(vocabulary, ranks):
    whole = tiktoken.Encoding("whole", pat_str=r"(?s:.)+", mergeable_ranks=ranks, special_tokens={})
    rng, pieces = random.Random(1), sorted(ranks)
    words = ["".join(rng.choices("aeinrst ", k=30)).encode() for _ in range(40)]
    words += [b"".join(rng.choices(pieces, k=3)).decode(errors="ignore").encode() or b"x" for _ in range(200)]
    bounds = np.cumsum([0, *map(len, words)])
    last = vocabulary.last_tokens(np.frombuffer(b"".join(words), np.uint8), bounds)
    for word, start in zip(words, bounds.tolist()):
        for end in range(1, len(word) + 1):
            try:
                text = word[:end].decode()
            except UnicodeDecodeError:
                continue
            assert last[start + end - 1] == whole.encode_ordinary(text)[-1]


def test_tokens_equal_the_library(spark, vocabulary, library):
    rng = random.Random(2)
    texts = [made_up_text(rng) for _ in range(400)] + ["", None, "word " * 30000, "z" * 4000, " " * 300]
    rows = [(i, text, 7, "x") for i, text in enumerate(texts)] + [(None, "no id", 7, "x")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    got = prefix_bpe.encode_by_prefixes(documents, vocabulary).collect()
    assert len(got) == len(rows) and sum(r["doc_id"] is None for r in got) == 2
    for row in got:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert row["text"] == text and row["ids"] == library.encode_ordinary(text)
        assert row["n_tokens"] == len(row["ids"]) and len(row["last_tokens"]) == len(text.encode())
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for row in prefix_bpe.token_digests(documents.where("doc_id is not null"), vocabulary).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))


def test_edits_equal_encoding_again(vocabulary):
    rng = random.Random(3)
    for _ in range(600):
        text, added = made_up_text(rng).encode(), made_up_text(rng, 3).encode()
        leads = [i for i in range(len(text) + 1) if i == len(text) or text[i] & 0xC0 != 0x80]
        start, stop = sorted(rng.choices(leads, k=2)) if rng.random() < 0.7 else [len(text)] * 2
        encode = lambda data: prefix_bpe.encode_texts(
            np.frombuffer(data, np.uint8), np.array([0, len(data)]), vocabulary, prefixes=True).last
        new, last = prefix_bpe.edit_text(text, encode(text), start, stop, added, vocabulary)
        assert new == text[:start] + added + text[stop:]
        assert last.tolist() == encode(new).tolist(), (text, start, stop, added)


def test_an_edit_leaves_far_words_alone(vocabulary, monkeypatch):
    text = ("some plain words, " * 5000).encode()
    last = prefix_bpe.encode_texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), vocabulary, True).last
    sizes, found = [], prefix_bpe.RankedVocabulary.last_tokens
    monkeypatch.setattr(prefix_bpe.RankedVocabulary, "last_tokens",
                        lambda self, data, *rest: sizes.append(len(data)) or found(self, data, *rest))
    prefix_bpe.edit_text(text, last, 40000, 40003, b"new", vocabulary)
    prefix_bpe.edit_text(text, last, len(text), len(text), b" and more", vocabulary)
    assert len(sizes) == 2 and max(sizes) < 40


def test_edited_documents(spark, vocabulary, library):
    texts = ["The quick brown fox", "漢字 and more", "", None]
    encoded = prefix_bpe.encode_by_prefixes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    edits = spark.createDataFrame([(0, 4, 5, "slow"), (0, None, None, "es run"), (1, 1, 1, None), (2, 9, 9, "new"),
                                   (3, None, None, None)], "doc_id long, start int, removed int, added string")
    got = prefix_bpe.edit_documents(encoded.join(edits, "doc_id"), vocabulary).collect()
    expected = ["The slow brown fox", "The quick brown foxes run", "漢 and more", "new", ""]
    assert sorted(r["text"] for r in got) == sorted(expected)
    assert all(r["ids"] == library.encode_ordinary(r["text"]) for r in got)


def test_an_empty_table(spark, vocabulary):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    encoded = prefix_bpe.encode_by_prefixes(nothing, vocabulary)
    assert encoded.collect() == prefix_bpe.token_digests(nothing, vocabulary).collect() == []
    edits = encoded.select("*", F.lit(0).alias("start"), F.lit(0).alias("removed"), F.lit("x").alias("added"))
    assert prefix_bpe.edit_documents(edits, vocabulary).collect() == []
