"""Jobs for the people who look after the spam filter: who sends spam, why a
message was flagged, which labels look wrong, and whether another kind of
filter would do better.

Every job takes ``(spark, base_dir)`` like :mod:`larkspur.plans.text`, whose
model and tokens they use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.text import clean_tokens as tokens_of
from larkspur.operators.logistic import predict as logistic_predict
from larkspur.operators.metrics import classification_metrics
from larkspur.operators.naive_bayes import WordCountBayes, score_without_itself
from larkspur.plans import text as P
from larkspur.plans.logistic import lbfgs_weights
from larkspur.session import materialize
from larkspur.sources.messages import raw_label, read_sms_lines

FEATURE_WORDS = 48
FEATURE_MARKS = [";", "(", "[", "!", "$", "#"]

# ---------------------------------------------------------------- SQL ------

INBOX_SPAM_SENDERS_SQL = f"""
SELECT m.sender, COUNT(*) AS messages, CAST(SUM(p.prediction) AS BIGINT) AS spam_messages,
       SUM(p.prediction) / COUNT(*) AS spam_share
FROM (SELECT DISTINCT msg_id, sender FROM inbox_messages) m
JOIN ({P.INBOX_CLASSIFICATION_SQL}) p USING (msg_id)
GROUP BY m.sender
"""

INBOX_FLAG_REASONS_SQL = f"""
WITH w AS ({P.NB_WEIGHTS_SQL}),
ratios AS (SELECT token, SUM(CASE WHEN label = 1 THEN weight ELSE -weight END) AS ratio FROM w GROUP BY token),
words AS (
  SELECT msg_id, unnest({P._tokens_sql('body')}) AS token
  FROM (SELECT DISTINCT msg_id, body FROM inbox_messages) m
  WHERE msg_id IN (SELECT msg_id FROM ({P.INBOX_CLASSIFICATION_SQL}) p WHERE prediction = 1)),
counted AS (SELECT msg_id, token, COUNT(*) AS occurrences FROM words GROUP BY ALL),
weighed AS (
  SELECT c.*, round(occurrences * COALESCE(r.ratio, (SELECT ratio FROM ratios WHERE token IS NULL)), 6) AS contribution
  FROM counted c LEFT JOIN ratios r ON c.token = r.token)
SELECT msg_id, token,
       CAST(row_number() OVER (PARTITION BY msg_id ORDER BY contribution DESC, token) AS INTEGER) AS rank,
       occurrences, contribution
FROM weighed WHERE contribution > 0
"""

SPAM_LABEL_REVIEW_SQL = f"""
WITH docs AS ({P.CLEAN_TOKENS_SQL}),
words AS (
  SELECT line_no, label, token, COUNT(*) AS tf
  FROM (SELECT line_no, label, unnest(tokens) AS token FROM docs) o GROUP BY ALL),
counts AS (
  SELECT token, SUM(CASE WHEN label = 0 THEN tf ELSE 0 END) AS n0, SUM(CASE WHEN label = 1 THEN tf ELSE 0 END) AS n1
  FROM words GROUP BY token),
sizes AS (
  SELECT line_no, label, (SELECT COUNT(*) FROM docs WHERE label = 0) - (1 - label) AS d0,
         (SELECT COUNT(*) FROM docs WHERE label = 1) - label AS d1
  FROM docs),
sums AS (
  SELECT line_no, SUM(tf * ln((n0 - (1 - w.label) * tf + 0.1) / (d0 + 2000))) AS s0,
         SUM(tf * ln((n1 - w.label * tf + 0.1) / (d1 + 2000))) AS s1
  FROM words w JOIN counts USING (token) JOIN sizes USING (line_no) GROUP BY line_no),
scored AS (
  SELECT line_no, label, ln(d0 / (d0 + d1)) + COALESCE(s0, 0) AS score_0,
         ln(d1 / (d0 + d1)) + COALESCE(s1, 0) AS score_1
  FROM sizes LEFT JOIN sums USING (line_no))
SELECT line_no, split_part(line, chr(9), 1) AS raw_label, label, split_part(line, chr(9), 2) AS text, score_0,
       score_1, CAST(1 - label AS INTEGER) AS prediction
FROM scored JOIN sms_lines USING (line_no) WHERE label = CASE WHEN score_0 > score_1 THEN 1 ELSE 0 END
"""

# --------------------------------------------------------------- jobs ------


def inbox_spam_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of every inbox sender, and how many of them the filter flags.
    Redelivered copies count once; messages without a sender form one row."""
    model, _ = P.fit(spark, base_dir)
    scored = model.transform(P.inbox_tokens(spark, base_dir, "sender"), ["msg_id", "sender"])
    return (scored.groupBy("sender")
            .agg(F.count("*").alias("messages"), F.sum("prediction").alias("spam_messages"))
            .withColumn("spam_share", F.col("spam_messages") / F.col("messages")))


def inbox_flag_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every flagged inbox message the words that speak for spam, strongest
    first."""
    model, _ = P.fit(spark, base_dir)
    inbox = materialize(P.inbox_tokens(spark, base_dir))
    flagged = model.transform(inbox, ["msg_id"]).where("prediction = 1").select("msg_id")
    reasons = (model.evidence(inbox.join(flagged, "msg_id", "left_semi"), ["msg_id"])
               .withColumn("contribution", F.round("contribution", 6)).where("contribution > 0"))
    strongest = Window.partitionBy("msg_id").orderBy(F.desc("contribution"), "token")
    return reasons.select("msg_id", "token", F.row_number().over(strongest).alias("rank"), "occurrences",
                          "contribution")


def spam_label_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose label disagrees with the filter trained on all other lines."""
    scored = score_without_itself(P.tokenized(spark, base_dir), ["line_no"]).where("prediction != label")
    lines = read_sms_lines(spark, f"{base_dir.rstrip('/')}/sms_lines.parquet")
    return lines.join(scored, "line_no").select(
        "line_no", raw_label(F.col("line")).alias("raw_label"), "label",
        F.split("line", "\t", 3).getItem(1).alias("text"), "score_0", "score_1", "prediction")


def message_features(text: Column, tokens: Column, words: list[str]) -> Column:
    """Numbers that describe a message, the intercept first: the percentage of
    its tokens that each of ``words`` makes up, the percentage of its characters
    that each of ``FEATURE_MARKS`` makes up, and the average, longest and total
    length of its runs of capitals."""
    share = lambda part, whole: F.coalesce(F.try_divide(100.0 * part, whole), F.lit(0.0))
    listed = F.array(*[F.lit(word) for word in words]).cast("array<string>")
    of_words = F.transform(listed, lambda word: share(
        F.size(F.filter(tokens, lambda token: token == word)), F.size(tokens)))
    of_marks = [share(F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit(""))), F.length(text))
                for mark in FEATURE_MARKS]
    runs = F.transform(F.regexp_extract_all(text, F.lit("[A-Z]+"), F.lit(0)), F.length)
    total = F.aggregate(runs, F.lit(0), lambda a, b: a + b).cast("double")
    longest = F.coalesce(F.array_max(runs), F.lit(0)).cast("double")
    average = F.coalesce(F.try_divide(total, F.size(runs)), F.lit(0.0))
    return F.concat(F.array(F.lit(1.0)), of_words, F.array(*of_marks, average, longest, total))


def spam_classifier_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-count Naive Bayes and logistic regression on the same messages:
    confusion counts and scores of both, on both splits."""
    lines = P.corpus(spark, base_dir).withColumn("tokens", tokens_of(F.col("text")))
    data = materialize(P.split_lines(lines))
    bayes = WordCountBayes().fit(data.where("split = 'train'"))
    frequent = bayes.counts.orderBy(F.desc(F.col("n0") + F.col("n1")), "token").limit(FEATURE_WORDS).collect()
    features = message_features(F.col("text"), F.col("tokens"), [r["token"] for r in frequent])
    design = materialize(data.select("split", F.col("line_no").alias("row_id"), features.alias("features"),
                                     F.col("label").cast("double").alias("label")))
    width = 1 + len(frequent) + len(FEATURE_MARKS) + 3
    scored = {"bayes": bayes.transform(data, ["line_no", "label", "split"]),
              "logistic": logistic_predict(design, lbfgs_weights(design, width))}
    parts = [classification_metrics(rows, by=["split"]).select(
        F.lit(name).alias("model"), "split", "n", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "fscore")
        for name, rows in scored.items()]
    return parts[0].unionByName(parts[1])
