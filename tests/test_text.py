from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from larkspur.functions.text import clean_tokens
from larkspur.operators.naive_bayes import WordCountBayes
from larkspur.plans import text as P
from oracle import assert_same, duckdb_over

SQL_CASES = [
    (P.sms_corpus, P.SMS_CORPUS_SQL),
    (P.sms_label_audit, P.SMS_LABEL_AUDIT_SQL),
    (P.clean_tokens, P.CLEAN_TOKENS_SQL),
    (P.sms_train_test_split, P.SMS_TRAIN_TEST_SPLIT_SQL),
    (P.approx_split_sample, P.APPROX_SPLIT_SAMPLE_SQL),
    (P.class_term_counts, P.CLASS_TERM_COUNTS_SQL),
    (P.class_priors, P.CLASS_PRIORS_SQL),
    (P.nb_weights, P.NB_WEIGHTS_SQL),
    (P.nb_weights_token_denominator, P.NB_WEIGHTS_TOKEN_DENOMINATOR_SQL),
    (P.nb_predict, P.NB_PREDICT_SQL),
    (P.nb_predict_token_denominator, P.NB_PREDICT_TOKEN_DENOMINATOR_SQL),
    (P.nb_metrics, P.NB_METRICS_SQL),
    (P.nb_smoothing_sweep, P.NB_SMOOTHING_SWEEP_SQL),
    (P.spam_filter_study, P.SPAM_FILTER_STUDY_SQL),
    (P.inbox_classification, P.INBOX_CLASSIFICATION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_job_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duckdb_over(base), sql)


# Made-up messages for the test, covering punctuation, accents and odd spaces.
TOKEN_CASES = [
    ("WIN £100, now!", ["win", "100", "now"]),
    ("don't re-send", ["dont", "resend"]),
    ("a_b^c", ["a_b^c"]),
    ("Café", ["caf"]),
    ("a b", ["a", "b"]),
    ("!!!", []),
    ("", []),
    (None, []),
]


def test_tokens_by_hand(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "text string")
    got = [r[0] for r in df.select(clean_tokens(F.col("text"))).collect()]
    assert got == [toks for _, toks in TOKEN_CASES]


def test_naive_bayes_scores_by_hand(spark):
    # Made-up training and scoring messages for the test.
    train = spark.createDataFrame(
        [(0, ["see", "you", "now"]), (0, ["see", "you", "soon"]), (1, ["win", "cash", "win", "now"])],
        "label int, tokens array<string>")
    docs = spark.createDataFrame(
        [(1, ["win", "cash"]), (2, ["see", "you"]), (3, ["now"]), (4, ["zzz"]), (5, []),
         (6, ["zzz"] * 100)], "id int, tokens array<string>")
    expected = {
        "documents": {1: (-20.214439, -15.464169, 1), 2: (-14.125394, -20.906587, 0),
                      3: (-7.912057, -8.604704, 0), 4: (-10.309952, -11.002600, 0),
                      5: (-0.405465, -1.098612, 0), 6: (-990.854170, -991.497355, 0)},
        "tokens": {1: (-8.784775, -3.313477, 1), 2: (-2.695730, -8.755895, 0),
                   3: (-2.197225, -2.529358, 0), 4: (-4.595120, -4.927254, 0),
                   5: (-0.405465, -1.098612, 0)},
    }
    for denominator, rows in expected.items():
        model = WordCountBayes(alpha=0.1, denominator=denominator).fit(train)
        got = {r["id"]: r for r in model.transform(docs, ["id"]).collect()}
        for i, (s0, s1, pred) in rows.items():
            assert got[i]["score_0"] == pytest.approx(s0, abs=1e-5)
            assert got[i]["score_1"] == pytest.approx(s1, abs=1e-5)
            assert got[i]["prediction"] == pred


def test_fit_rejects_a_missing_class(spark):
    train = spark.createDataFrame([(0, ["a"])], "label int, tokens array<string>")
    with pytest.raises(ValueError, match="class 1"):
        WordCountBayes().fit(train)


def test_vocabulary_estimate_within_five_percent(spark, sf_small):
    approx = {r["label"]: r["n_tokens"] for r in P.vocabulary_size_approx(spark, sf_small).collect()}
    toks = P.tokenized(spark, sf_small).select("label", F.explode("tokens").alias("t"))
    exact = {r["label"]: r["n"] for r in toks.groupBy("label").agg(F.count_distinct("t").alias("n")).collect()}
    exact[None] = toks.select("t").distinct().count()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_missing_tab_is_rejected(spark, tmp_path):
    from larkspur.sources.messages import parse_labelled

    lines = spark.createDataFrame([(1, "ham\thello"), (2, "no tab here")], "line_no long, line string")
    with pytest.raises(Exception, match="without a tab"):
        parse_labelled(lines).collect()


def test_stop_words_go_with_and_without_their_apostrophes(spark, tmp_path):
    from larkspur.plans import text

    # Made up for the test.
    lines = [(1, "ham\tDon't stop, I'm here the the whale whale"), (2, "spam\tcan't"), (3, "ham\t")]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(str(tmp_path / "sms_lines.parquet"))
    got = {r["line_no"]: r["tokens"] for r in text.tokens_without_stop_words(spark, str(tmp_path)).collect()}
    assert got == {1: ["stop", "whale", "whale"], 2: [], 3: []}


def test_work_folder_needs_no_setting_and_respects_a_given_one(spark):
    from larkspur.session import fresh_path, work_dir

    assert work_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert fresh_path(spark, "x").startswith(work_dir(spark)) and fresh_path(spark, "x") != fresh_path(spark, "x")
