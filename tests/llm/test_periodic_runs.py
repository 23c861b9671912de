"""Periodic run detection against a search over every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from larkspur.llm.periodic_runs import LEAST_WORDS, REPEATS, collapse_runs, find_runs, run_report


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Runs found by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(LEAST_WORDS, REPEATS * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rng: random.Random, size: int) -> list[int]:
    """Invented word numbers: noise, and blocks repeated up to eight times."""
    kinds, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < size:
        words += [rng.randrange(kinds) for _ in range(rng.randint(0, 20))]
        period = rng.choice([1, 2, 5, 7, 8, 9, 15, 16, 17, 31, 33, 60])
        block = [0] * (period - 1) + [1] if rng.random() < 0.3 else [rng.randrange(kinds) for _ in range(period)]
        words += (block * 8)[:rng.randint(period, 8 * period)]
    return words[:size]


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_those_of_every_period(seed):
    rng = random.Random(seed)
    texts = [made_up_words(rng, rng.choice([0, 1, 6, 40, 100, 400])) for _ in range(4)]
    bounds = np.cumsum([0, *map(len, texts)])
    got = find_runs(np.array(sum(texts, []), dtype=np.int64), bounds)
    expected = [(s + a, n, p) for a, words in zip(bounds.tolist(), texts) for s, n, p in every_run(words)]
    assert [tuple(run) for run in got.tolist()] == expected


def test_a_sequence_without_cubes_has_no_run():
    # Thue-Morse words defeat polynomial hashes; no block stands in them three times running.
    words = np.array([i.bit_count() % 2 for i in range(1 << 14)])
    assert not len(find_runs(words, np.array([0, len(words)])))


def test_collapsed_texts_keep_the_first_period(spark):
    texts = ["x " + "a b  c\n" * 5 + "y", "A a " * 3, "no no no no no", "no no no no no no", "", None, " \t ",
             "é漢 " * 9, "word " * 60000]
    rows = [(i, text, 5, "x") for i, text in enumerate(texts)] + [(None, "z " * 7, 5, "x")] * 2
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string"))
    assert got.columns == ["doc_id", "n_words", "runs", "collapsed"]
    by_id = {r["doc_id"]: r for r in got.collect() if r["doc_id"] is not None}
    assert [by_id[i]["collapsed"] for i in range(9)] == [
        "x a b c y", "A a A a A a", "no no no no no", "no", "", "", "", "é漢", "word"]
    assert [tuple(run) for run in by_id[0]["runs"]] == [(1, 15, 3)] and by_id[8]["n_words"] == 60000
    assert got.where("doc_id is null and collapsed = 'z'").count() == 2


def test_report_names_the_longest_run(spark):
    text = "p q " * 4 + "- " + "r " * 8 + "- " + "s t " * 3
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(1, text), (2, "plain words"), (3, None)]
    got = {r["doc_id"]: tuple(r)[1:] for r in run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kept = re.sub("(p q )+", "p q ", re.sub("(r )+", "r ", text)).strip()
    assert got == {1: (2, 0, 8, 2, 4000, sha("0,8,2\n9,8,1\n"), sha(kept)),
                   2: (0, None, None, None, None, sha(""), sha("plain words")),
                   3: (0, None, None, None, None, sha(""), sha(""))}


def test_an_empty_table_has_no_runs(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
