from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators.naive_bayes import WordCountBayes, score_without_itself
from larkspur.plans import moderation as M
from larkspur.plans import text as P
from oracle import assert_same, duckdb_over

SQL_CASES = [
    (M.inbox_spam_senders, M.INBOX_SPAM_SENDERS_SQL),
    (M.inbox_flag_reasons, M.INBOX_FLAG_REASONS_SQL),
    (M.spam_label_review, M.SPAM_LABEL_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moderation_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert assert_same(job(spark, base), duckdb_over(base), sql) > 0


def test_leaving_one_out_equals_a_fit_on_the_others(spark):
    # Made-up messages for the test; the second and third are copies.
    rows = [(1, 0, ["see", "you"]), (2, 1, ["win", "win", "cash"]), (3, 1, ["win", "win", "cash"]), (4, 0, []),
            (5, 0, ["win", "see"]), (6, 1, ["only", "here"])]
    frame = lambda some: spark.createDataFrame(some, "id int, label int, tokens array<string>")
    got = {r["id"]: r for r in score_without_itself(frame(rows), ["id"]).collect()}
    assert set(got) == {row[0] for row in rows}
    for row in rows:
        model = WordCountBayes().fit(frame([other for other in rows if other != row]))
        wanted = model.transform(frame([row]), ["id"]).first()
        assert got[row[0]]["score_0"] == pytest.approx(wanted["score_0"])
        assert got[row[0]]["score_1"] == pytest.approx(wanted["score_1"])
        assert got[row[0]]["prediction"] == wanted["prediction"]
    with pytest.raises(ValueError, match="only one"):
        score_without_itself(frame(rows[:2] + rows[3:5]), ["id"])


def plain_features(text: str, tokens: list[str], words: list[str]) -> list[float]:
    runs = [len(run) for run in re.findall("[A-Z]+", text)]
    return ([1.0] + [100 * tokens.count(w) / max(len(tokens), 1) for w in words]
            + [100 * text.count(mark) / max(len(text), 1) for mark in ";([!$#"]
            + [sum(runs) / max(len(runs), 1), max(runs, default=0), sum(runs)])


def test_message_features_by_hand(spark):
    # Made-up messages for the test.
    rows = [("WIN £££ (now)! A;b", ["win", "now", "ab"]), ("", []), ("🐋🐋#$", []), ("[see] See", ["see", "see"])]
    words = ["see", "win"]
    df = spark.createDataFrame(rows, "text string, tokens array<string>")
    got = [r[0] for r in df.select(M.message_features(F.col("text"), F.col("tokens"), words)).collect()]
    assert [pytest.approx(plain_features(*row, words)) for row in rows] == got


def test_both_filters_on_the_same_messages(spark, sf_small):
    got = {(r["model"], r["split"]): r for r in M.spam_classifier_comparison(spark, sf_small).collect()}
    con = duckdb_over(sf_small)
    bayes = con.execute(f"SELECT * FROM ({P.NB_METRICS_SQL}) m WHERE denominator = 'documents'").fetchall()
    assert len(got) == 4 and len(bayes) == 2
    for _, split, *numbers in bayes:
        assert list(got["bayes", split])[2:] == pytest.approx(numbers)

    # The same optimum by Newton's method.
    rows = con.execute(f"""SELECT c.text, t.tokens, c.label, s.split FROM ({P.SMS_CORPUS_SQL}) c
                           JOIN ({P.CLEAN_TOKENS_SQL}) t USING (line_no)
                           JOIN ({P.SMS_TRAIN_TEST_SPLIT_SQL}) s USING (line_no)""").fetchall()
    counts = Counter(token for _, tokens, _, split in rows if split == "train" for token in tokens)
    words = sorted(counts, key=lambda w: (-counts[w], w))[:48]
    x = np.array([plain_features(text, tokens, words) for text, tokens, _, _ in rows])
    y, train = np.array([r[2] for r in rows]), np.array([r[3] == "train" for r in rows])
    penalty, w = np.diag([0.0] + [0.0625] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    loss = lambda w: np.logaddexp(0, x[train] @ w).sum() - y[train] @ (x[train] @ w) + w @ penalty @ w / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x[train] @ w, -500, 500)))
        slope = x[train].T @ (p - y[train]) + penalty @ w
        step = np.linalg.solve((x[train].T * (p * (1 - p))) @ x[train] + penalty + 1e-12 * np.eye(len(w)), slope)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-9:
            size /= 2
        w = w - size * step
    z = x @ w
    for split, own in (("train", train), ("test", ~train)):
        unsure = int((np.abs(z[own]) < 1e-3).sum())
        row = got["logistic", split]
        assert row["n"] == own.sum()
        assert abs(row["tp"] - int(((z >= 0) & (y == 1) & own).sum())) <= unsure
        assert abs(row["tn"] - int(((z < 0) & (y == 0) & own).sum())) <= unsure
