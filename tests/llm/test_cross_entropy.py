"""The cross-entropy difference against dictionaries of counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from larkspur.llm import cross_entropy

SCHEMA = "doc_id long, text string, target int, words int, block int"


def plain_scores(rows, targets):
    """Losses per word of both models, each without the document's own words."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) for _, text, *_ in rows]
    kinds = len({w for own in words for w in own}) + 2
    pairs = [list(zip(["<edge>", *own], [*own, "<edge>"])) for own in words]
    marked = [doc_id in targets for doc_id, *_ in rows]
    totals = [sum(len(p) for p, m in zip(pairs, marked) if m or not only) for only in (True, False)]
    scores = []
    for own, mark in zip(pairs, marked):
        result = []
        for only, scale in ((True, 1.0), (False, totals[0] / totals[1] or 1.0)):
            rest = [p for p, m in zip(pairs, marked) if (m or not only)]
            pair, word = Counter(x for p in rest for x in p), Counter(x[1] for p in rest for x in p)
            total = sum(word.values())
            if mark or not only:
                pair, word, total = pair - Counter(own), word - Counter(x[1] for x in own), total - len(own)
            # As many texts start as end, so words count alike on both sides of a pair.
            loss = 0.0
            for left, right in own:
                alone = (word[right] * scale + 1) / (total * scale + kinds)
                loss -= math.log((pair[left, right] * scale + cross_entropy.PRIOR * alone)
                                 / (word[left] * scale + cross_entropy.PRIOR))
            result.append(loss / len(own))
        scores.append(result)
    return scores


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(i, " ".join(rng.choices("a b c D é ff gg".split() if i % 3 else "a x y z".split(),
                                     k=rng.choice([1, 5, 60]))), 0, 0, 0) for i in range(60)]
    return [*made, made[3], (100, None, 0, 0, 0), (101, "", 0, 0, 0), (102, " \n", 0, 0, 0),
            (None, "a b c", 0, 0, 0), (103, "b " * 4000, 0, 0, 0)]


@pytest.mark.parametrize("block_words", [100, cross_entropy.BLOCK_WORDS])
def test_scores_equal_plain_counts(spark, rows, monkeypatch, block_words):
    monkeypatch.setattr(cross_entropy, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(cross_entropy, "PAIRS_PER_TASK", 50 * block_words)
    targets = set(range(0, 60, 3))
    got = cross_entropy.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(
        [(i, 1) for i in [*targets, 0, None]], "doc_id long, text int")).collect()
    assert len(got) == len(rows)
    order = lambda pairs: sorted(pairs, key=lambda p: (p[0] is None, p[0] or 0))
    for (_, mine), (_, plain) in zip(order([(r["doc_id"], r) for r in got]), order(
            zip([r[0] for r in rows], plain_scores(rows, targets)))):
        assert [mine["target_loss"], mine["background_loss"]] == pytest.approx(plain, abs=1e-9)
        assert mine["score"] == pytest.approx(plain[0] - plain[1], abs=1e-9)


def test_every_word_is_told_apart_in_a_large_vocabulary(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(70_000)]
    made = [(i, " ".join(rng.sample(words, 60_000 if i else 70_000)), 0, 0, 0) for i in range(3)]
    made.append((3, " ".join(words[:50] + words[-50:]), 0, 0, 0))
    got = cross_entropy.score_documents(spark.createDataFrame(made, SCHEMA), spark.createDataFrame(
        [(1,), (3,)], "doc_id long")).orderBy("doc_id").collect()
    for mine, plain in zip(got, plain_scores(made, {1, 3}), strict=True):
        assert [mine["target_loss"], mine["background_loss"]] == pytest.approx(plain, abs=1e-9)


def test_target_like_texts_score_lower(spark, rows):
    got = cross_entropy.score_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        [(i,) for i in range(0, 30, 3)], "doc_id long")).where("doc_id between 30 and 59 and n_words > 4").collect()
    alike = [r["score"] for r in got if r["doc_id"] % 3 == 0]
    assert max(alike) < min(r["score"] for r in got if r["doc_id"] % 3)


def test_no_documents_and_no_targets(spark, rows):
    none = spark.createDataFrame([], "doc_id long")
    assert cross_entropy.score_documents(spark.createDataFrame([], SCHEMA), none).collect() == []
    got = cross_entropy.score_documents(spark.createDataFrame(rows, SCHEMA), none).collect()
    assert len(got) == len(rows) and all(math.isfinite(r["score"]) for r in got)
