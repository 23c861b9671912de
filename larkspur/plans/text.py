"""Message classification jobs: parse the labelled file, clean and tokenise,
split, fit word-count Naive Bayes, score, evaluate and sweep the smoothing.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds ``sms_lines`` (and
``inbox_messages`` for the inbox jobs) as Parquet.  The ``*_SQL`` constants
state exact results in plain SQL; the test-suite runs them in DuckDB.
"""

from __future__ import annotations

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.hashing import seeded_hash
from larkspur.functions.text import DELETE_PATTERN, TOKEN_PATTERN, clean_tokens as tokens_of
from larkspur.operators.joins import skew_safe_join
from larkspur.operators.metrics import classification_metrics
from larkspur.operators.naive_bayes import (DEFAULT_ALPHA, WordCountBayes, WordCountBayesModel,
                                            class_priors as priors_of, term_counts)
from larkspur.operators.splits import approx_split, exact_split, round_half_up_share
from larkspur.plans.sales import write_table
from larkspur.session import fresh_path, materialize
from larkspur.sources.messages import parse_labelled, raw_label, read_inbox, read_sms_lines

SPLIT_SEED = 200
SWEEP_ALPHAS = [2.0 ** i for i in range(-5, 1)]
STUDY_ALPHAS = [DEFAULT_ALPHA] + SWEEP_ALPHAS

# ---------------------------------------------------------------- SQL ------

SMS_CORPUS_SQL = """
SELECT line_no,
       CAST(CASE WHEN split_part(line, chr(9), 1) = 'ham' THEN 0 ELSE 1 END AS INTEGER) AS label,
       split_part(line, chr(9), 2) AS text
FROM sms_lines
"""

SMS_LABEL_AUDIT_SQL = """
SELECT split_part(line, chr(9), 1) AS raw_label,
       CAST(CASE WHEN split_part(line, chr(9), 1) = 'ham' THEN 0 ELSE 1 END AS INTEGER) AS label,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM sms_lines GROUP BY 1, 2
"""

_RE2_DELETE = DELETE_PATTERN
_RE2_TOKEN = TOKEN_PATTERN


def _tokens_sql(text: str) -> str:
    return (f"regexp_extract_all(regexp_replace(lower(COALESCE({text}, '')), '{_RE2_DELETE}', '', 'g'),"
            f" '{_RE2_TOKEN}')")


CLEAN_TOKENS_SQL = f"""
SELECT line_no, label, {_tokens_sql('text')} AS tokens FROM ({SMS_CORPUS_SQL}) c
"""

SMS_TRAIN_TEST_SPLIT_SQL = """
WITH hashed AS (
  SELECT line_no, CAST(('0x' || substr(md5('200:' || line_no), 1, 15)) AS BIGINT) AS h
  FROM sms_lines),
ranked AS (SELECT line_no, row_number() OVER (ORDER BY h, line_no) - 1 AS pos,
                  COUNT(*) OVER () AS n FROM hashed)
SELECT line_no, CASE WHEN pos < (8 * n + 5) // 10 THEN 'train' ELSE 'test' END AS split
FROM ranked
"""

APPROX_SPLIT_SAMPLE_SQL = """
SELECT line_no,
       CASE WHEN CAST(('0x' || substr(md5('200:' || line_no), 1, 15)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM sms_lines
"""

_LABELLED_SQL = f"""
SELECT t.line_no, t.label, t.tokens, s.split
FROM ({CLEAN_TOKENS_SQL}) t JOIN ({SMS_TRAIN_TEST_SPLIT_SQL}) s USING (line_no)
"""

CLASS_TERM_COUNTS_SQL = f"""
SELECT label, token, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT label, unnest(tokens) AS token FROM ({_LABELLED_SQL}) d WHERE split = 'train') o
GROUP BY label, token
"""

CLASS_PRIORS_SQL = f"""
SELECT label, CAST(COUNT(*) AS BIGINT) AS n_docs, COUNT(*) / SUM(COUNT(*)) OVER () AS prior
FROM ({_LABELLED_SQL}) d WHERE split = 'train' GROUP BY label
"""

_MODEL_SQL = f"""
counts AS (
  SELECT token, SUM(CASE WHEN label = 0 THEN n ELSE 0 END) AS n0,
         SUM(CASE WHEN label = 1 THEN n ELSE 0 END) AS n1
  FROM ({CLASS_TERM_COUNTS_SQL}) c GROUP BY token),
consts AS (
  SELECT SUM(CASE WHEN label = 0 THEN n_docs END) AS docs0,
         SUM(CASE WHEN label = 1 THEN n_docs END) AS docs1,
         (SELECT SUM(n0) FROM counts) AS tok0, (SELECT SUM(n1) FROM counts) AS tok1,
         (SELECT COUNT(*) FROM counts) AS vocab
  FROM ({CLASS_PRIORS_SQL}) p)
"""


def _denominators_sql(denominator: str, alpha: str) -> tuple[str, str]:
    if denominator == "documents":
        return f"(docs0 + 20000 * {alpha})", f"(docs1 + 20000 * {alpha})"
    return f"(tok0 + vocab * {alpha})", f"(tok1 + vocab * {alpha})"


def _weights_sql(denominator: str) -> str:
    d0, d1 = _denominators_sql(denominator, "0.1")
    return f"""
WITH {_MODEL_SQL}
SELECT 0 AS label, token, ln((n0 + 0.1) / {d0}) AS weight FROM counts, consts
UNION ALL SELECT 1, token, ln((n1 + 0.1) / {d1}) FROM counts, consts
UNION ALL SELECT 0, NULL, ln(0.1 / {d0}) FROM consts
UNION ALL SELECT 1, NULL, ln(0.1 / {d1}) FROM consts
"""


NB_WEIGHTS_SQL = _weights_sql("documents")
NB_WEIGHTS_TOKEN_DENOMINATOR_SQL = _weights_sql("tokens")


def _scores_sql(docs_sql: str, keys: str, alphas: list[float], denominators: list[str]) -> str:
    """Scores of every row of ``docs_sql`` (with ``tokens``) for each alpha and
    denominator, summing the per-token weights as the model defines them."""
    alpha_rows = ", ".join(f"({a!r})" for a in alphas)
    den_rows = ", ".join(f"('{d}')" for d in denominators)
    key_list = [k.strip() for k in keys.split(",")]
    o_keys = ", ".join(f"o.{k}" for k in key_list)
    d_keys = ", ".join(f"d.{k}" for k in key_list)
    on_keys = " AND ".join(f"s.{k} = d.{k}" for k in key_list)
    return f"""
WITH {_MODEL_SQL},
docs AS ({docs_sql}),
grid AS (SELECT * FROM (VALUES {alpha_rows}) a(alpha), (VALUES {den_rows}) d(denominator)),
dens AS (
  SELECT g.alpha, g.denominator,
         CASE WHEN g.denominator = 'documents' THEN docs0 + 20000 * g.alpha
              ELSE tok0 + vocab * g.alpha END AS d0,
         CASE WHEN g.denominator = 'documents' THEN docs1 + 20000 * g.alpha
              ELSE tok1 + vocab * g.alpha END AS d1,
         ln(docs0 / (docs0 + docs1)) AS lp0, ln(docs1 / (docs0 + docs1)) AS lp1
  FROM grid g, consts),
occ AS (SELECT {keys}, unnest(tokens) AS token FROM docs),
occn AS (SELECT o.*, COALESCE(c.n0, 0) AS n0, COALESCE(c.n1, 0) AS n1
         FROM occ o LEFT JOIN counts c USING (token)),
sums AS (
  SELECT {o_keys}, g.alpha, g.denominator,
         SUM(ln((o.n0 + g.alpha) / g.d0)) AS s0, SUM(ln((o.n1 + g.alpha) / g.d1)) AS s1
  FROM occn o, dens g GROUP BY ALL),
scored AS (
  SELECT {d_keys}, g.alpha, g.denominator,
         g.lp0 + COALESCE(s.s0, 0) AS score_0, g.lp1 + COALESCE(s.s1, 0) AS score_1
  FROM docs d CROSS JOIN dens g
  LEFT JOIN sums s ON {on_keys} AND s.alpha = g.alpha AND s.denominator = g.denominator)
SELECT *, CAST(CASE WHEN score_0 > score_1 THEN 0 ELSE 1 END AS INTEGER) AS prediction
FROM scored
"""


def _predict_sql(denominator: str) -> str:
    test = f"SELECT line_no, label, tokens FROM ({_LABELLED_SQL}) l WHERE split = 'test'"
    return f"""
SELECT line_no, label, score_0, score_1, prediction
FROM ({_scores_sql(test, 'line_no, label', [DEFAULT_ALPHA], [denominator])}) s
"""


NB_PREDICT_SQL = _predict_sql("documents")
NB_PREDICT_TOKEN_DENOMINATOR_SQL = _predict_sql("tokens")


def _metrics_sql(alphas: list[float], denominators: list[str], by: str) -> str:
    docs = f"SELECT line_no, label, split, tokens FROM ({_LABELLED_SQL}) l"
    scores = _scores_sql(docs, "line_no, label, split", alphas, denominators)
    return f"""
WITH c AS (
  SELECT {by}, split, CAST(COUNT(*) AS BIGINT) AS n,
         CAST(SUM(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(SUM(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(SUM(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(SUM(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM ({scores}) s GROUP BY {by}, split),
r AS (
  SELECT *, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c)
SELECT {by}, split, n, tp, tn, fp, fn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
       END AS fscore
FROM r
"""


NB_METRICS_SQL = _metrics_sql([DEFAULT_ALPHA], ["documents", "tokens"], "denominator")
NB_SMOOTHING_SWEEP_SQL = _metrics_sql(SWEEP_ALPHAS, ["documents"], "alpha")
SPAM_FILTER_STUDY_SQL = _metrics_sql(STUDY_ALPHAS, ["documents"], "alpha")

SPAM_REPEAT_LEAKAGE_SQL = f"""
WITH data AS (
  SELECT t.line_no, t.label, s.split, array_to_string(t.tokens, ' ') AS words
  FROM ({CLEAN_TOKENS_SQL}) t JOIN ({SMS_TRAIN_TEST_SPLIT_SQL}) s USING (line_no)),
marked AS (
  SELECT d.label, p.prediction, d.words IN (SELECT words FROM data WHERE split = 'train') AS seen
  FROM data d JOIN ({NB_PREDICT_SQL}) p USING (line_no)),
counted AS (
  SELECT g.seen, COUNT(m.seen) AS n, COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM (VALUES (true), (false)) g(seen) LEFT JOIN marked m ON m.seen = g.seen GROUP BY g.seen),
shares AS (
  SELECT *, (tp + tn) / NULLIF(n, 0) AS accuracy, tp / NULLIF(tp + fp, 0) AS precision,
         tp / NULLIF(tp + fn, 0) AS recall FROM counted)
SELECT seen AS seen_in_training, n, tp, tn, fp, fn, accuracy, precision, recall,
       2 * precision * recall / NULLIF(precision + recall, 0) AS fscore FROM shares
"""

INBOX_CLASSIFICATION_SQL = f"""
SELECT msg_id, score_0, score_1, prediction
FROM ({_scores_sql(
    f"SELECT msg_id, {_tokens_sql('body')} AS tokens FROM (SELECT DISTINCT msg_id, body FROM inbox_messages) m",
    'msg_id', [DEFAULT_ALPHA], ['documents'])}) s
"""

# --------------------------------------------------------------- jobs ------


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, label, text)`` of the labelled message table."""
    return parse_labelled(read_sms_lines(spark, f"{base_dir.rstrip('/')}/sms_lines.parquet"))


def tokenized(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, label, tokens)``."""
    return corpus(spark, base_dir).select("line_no", "label", tokens_of(F.col("text")).alias("tokens"))


def split_lines(lines: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``split`` by the seeded hash of ``line_no``: exactly round(0.8 n)
    training rows, or (``exact=False``) hash mod 100 < 80 with no shuffle."""
    hashed = lines.withColumn("_h", seeded_hash(SPLIT_SEED, "line_no"))
    if not exact:
        return approx_split(hashed, "_h").drop("_h")
    first = round_half_up_share(F.col("_n"), 8)
    return exact_split(hashed, "_h", ["line_no"], first).drop("_h", "_pos", "_n")


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenised messages with their ``split``."""
    return split_lines(tokenized(spark, base_dir))


def fit(spark: SparkSession, base_dir: str, denominator: str = "documents") -> tuple[WordCountBayesModel, DataFrame]:
    """Fit on the training split; returns the model and the split corpus."""
    data = labelled(spark, base_dir)
    model = WordCountBayes(denominator=denominator).fit(data.where(F.col("split") == "train"))
    return model, data


def sms_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed labelled lines."""
    return corpus(spark, base_dir)


def sms_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw label spelling, its class and how many lines carry it."""
    lines = read_sms_lines(spark, f"{base_dir.rstrip('/')}/sms_lines.parquet")
    raw = raw_label(F.col("line"))
    return (lines.groupBy(raw.alias("raw_label"))
            .agg(F.count("*").alias("lines"))
            .select("raw_label",
                    F.when(F.col("raw_label") == "ham", 0).otherwise(1).cast("int").alias("label"),
                    "lines"))


def clean_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned word tokens of every message."""
    return tokenized(spark, base_dir)


def tokens_without_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens with Spark's English stop-word list removed, other repeats kept.

    Cleaning turns ``don't`` into ``dont``, so the list is cleaned alike."""
    listed = StopWordsRemover.loadDefaultStopWords("english")
    cleaned = [re.sub(r"[^a-z0-9]", "", word) for word in listed]
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=cleaned)
    return (remover.transform(tokenized(spark, base_dir))
            .select("line_no", "label", F.col("kept").alias("tokens")))


def sms_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact, repeatable 80/20 split of the labelled lines."""
    lines = read_sms_lines(spark, f"{base_dir.rstrip('/')}/sms_lines.parquet").select("line_no")
    return split_lines(lines)


def approx_split_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle-free, approximately 80/20 split of the labelled lines."""
    lines = read_sms_lines(spark, f"{base_dir.rstrip('/')}/sms_lines.parquet").select("line_no")
    return split_lines(lines, exact=False)


def class_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token occurrences per class over the training messages."""
    return term_counts(labelled(spark, base_dir).where(F.col("split") == "train"))


def class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training documents per class and the class priors."""
    return priors_of(labelled(spark, base_dir).where(F.col("split") == "train"))


def nb_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log weights with the document-count denominator, vocabulary 20,000."""
    model, _ = fit(spark, base_dir)
    return model.weights()


def nb_weights_token_denominator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log weights with the token-count denominator and observed vocabulary."""
    model, _ = fit(spark, base_dir, "tokens")
    return model.weights()


def _predict(spark: SparkSession, base_dir: str, denominator: str) -> DataFrame:
    model, data = fit(spark, base_dir, denominator)
    test = data.where(F.col("split") == "test")
    return model.transform(test, ["line_no", "label"])


def nb_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and classes of the held-out messages (document denominator)."""
    return _predict(spark, base_dir, "documents")


def nb_predict_token_denominator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and classes of the held-out messages (token denominator)."""
    return _predict(spark, base_dir, "tokens")


def _sweep(spark: SparkSession, base_dir: str, alphas: list[float], denominators: list[str],
           by: str) -> DataFrame:
    model, data = fit(spark, base_dir)
    scored = model.transform(data, ["line_no", "label", "split"], alphas=alphas,
                             denominators=denominators)
    if "alpha" not in scored.columns:
        scored = scored.withColumn("alpha", F.lit(alphas[0])).withColumn(
            "denominator", F.lit(denominators[0]))
    metrics = classification_metrics(scored, by=[by, "split"])
    return metrics.select(by, "split", "n", "tp", "tn", "fp", "fn", "accuracy", "precision",
                          "recall", "fscore")


def nb_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and scores on both splits under both denominators."""
    return _sweep(spark, base_dir, [DEFAULT_ALPHA], ["documents", "tokens"], "denominator")


def nb_smoothing_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and F-score for smoothing 2^-5 .. 1 on both splits."""
    return _sweep(spark, base_dir, SWEEP_ALPHAS, ["documents"], "alpha")


def spam_repeat_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality on held-out messages whose token list also stands in the training
    split, and on those that are new."""
    model, data = fit(spark, base_dir)
    data = materialize(data.withColumn("_words", F.array_join("tokens", " ")))  # tokens hold no blanks
    test = data.where(F.col("split") == "test")
    trained = data.where(F.col("split") == "train").select("_words").distinct().withColumn("_seen", F.lit(True))
    marked = skew_safe_join(test.select("line_no", "_words"), trained, "_words", how="left")
    scored = model.transform(test, ["line_no", "label"]).join(marked, "line_no").withColumn(
        "seen_in_training", F.coalesce("_seen", F.lit(False)))
    both = spark.range(2).select((F.col("id") == 1).alias("seen_in_training"))
    return both.join(classification_metrics(scored, by=["seen_in_training"]), "seen_in_training", "left").fillna(
        0, ["n", "tp", "tn", "fp", "fn"])


def spam_filter_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole message job: parse, clean, split, fit, evaluate at the
    default smoothing and sweep 2^-5 .. 1, on both splits."""
    return _sweep(spark, base_dir, STUDY_ALPHAS, ["documents"], "alpha")


def inbox_tokens(spark: SparkSession, base_dir: str, *keep: str) -> DataFrame:
    """One row per distinct inbox message with its tokens (null body = empty)
    and the columns of ``keep``."""
    inbox = read_inbox(spark, f"{base_dir.rstrip('/')}/inbox_messages.parquet")
    return (inbox.select("msg_id", "body", *keep).dropDuplicates(["msg_id"])
            .select("msg_id", *keep, tokens_of(F.col("body")).alias("tokens")))


def inbox_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify the inbox with the model fitted on the labelled training split
    and write the predictions as a table."""
    model, _ = fit(spark, base_dir)
    scored = model.transform(inbox_tokens(spark, base_dir), ["msg_id"])
    return write_table(scored, fresh_path(spark, "inbox_classification"))


def vocabulary_size_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct tokens per class and overall."""
    tokens = tokenized(spark, base_dir).select("label", F.explode("tokens").alias("token"))
    return (tokens.rollup("label")
            .agg(F.approx_count_distinct("token", 0.01).cast("double").alias("n_tokens"))
            .select(F.col("label").cast("int").alias("label"), "n_tokens"))
