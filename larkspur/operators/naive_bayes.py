"""Word-count Naive Bayes for two classes, fitted and scored as Spark jobs.

Sufficient statistics are the token occurrence counts per class ``n(t, c)``
(one row per vocabulary token: ``token, n0, n1``), the documents per class
``N_c``, the token occurrences per class ``T_c`` and the vocabulary size ``V``.
With smoothing ``alpha`` a token's class weight is

    w(t, c) = ln((n(t, c) + alpha) / D_c)

where the denominator ``D_c`` is either ``N_c + vocab_size * alpha``
(``denominator="documents"``, counting documents, with a fixed vocabulary
size of 20,000 by default) or ``T_c + V * alpha`` (``denominator="tokens"``,
the multinomial model).  A document scores

    score_c = ln(N_c / N) + sum over its token occurrences of w(t, c)

and is class 0 when ``score_0 > score_1``, else class 1 (ties go to 1).  Log
scores are compared directly, so long messages never underflow.

Scoring rewrites the sum as ``sum ln(n(t, c) + alpha) - L * ln(D_c)`` with
``L`` the message's token count.  One pass over the exploded tokens then
yields the scores for every smoothing value and both denominators at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.joins import skew_safe_join

DEFAULT_ALPHA = 0.1
DEFAULT_VOCAB_SIZE = 20000
DENOMINATORS = ("documents", "tokens")


def term_counts(docs: DataFrame, label: str = "label", tokens: str = "tokens") -> DataFrame:
    """``(label, token, n)``: occurrences of each token per class, repeats
    within a message included.  Partial aggregation before the shuffle keeps a
    common token from concentrating its raw occurrences in one task."""
    return (docs.select(F.col(label).alias("label"), F.explode(tokens).alias("token"))
            .groupBy("label", "token").agg(F.count("*").alias("n")))


def class_priors(docs: DataFrame, label: str = "label") -> DataFrame:
    """``(label, n_docs, prior)`` for classes 0 and 1; the job fails with a
    clear error when a class has no documents."""
    spark = docs.sparkSession
    counts = docs.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n_docs"))
    classes = spark.range(2).select(F.col("id").cast("int").alias("label"))
    total = F.sum("n_docs").over(Window.partitionBy())
    checked = F.when(F.col("n_docs").isNull(), F.raise_error(
        F.concat(F.lit("cannot fit Naive Bayes: no training documents of class "),
                 F.col("label").cast("string"))))
    return (classes.join(counts, "label", "left")
            .select("label", F.coalesce(checked, F.col("n_docs")).cast("long").alias("n_docs"))
            .withColumn("prior", F.col("n_docs") / total))


def wide_counts(counts: DataFrame) -> DataFrame:
    """One row per vocabulary token: ``token, n0, n1`` (0 when absent)."""
    return counts.groupBy("token").agg(
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n"))), F.lit(0)).cast("long").alias("n0"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("n"))), F.lit(0)).cast("long").alias("n1"))


@dataclass
class WordCountBayesModel:
    """A fitted model: the vocabulary counts plus five class constants."""

    counts: DataFrame
    n_docs: tuple[int, int]
    n_tokens: tuple[int, int]
    vocabulary: int
    alpha: float = DEFAULT_ALPHA
    denominator: str = "documents"
    vocab_size: int = DEFAULT_VOCAB_SIZE

    def log_priors(self) -> tuple[float, float]:
        total = self.n_docs[0] + self.n_docs[1]
        return math.log(self.n_docs[0] / total), math.log(self.n_docs[1] / total)

    def log_denominators(self, alpha: float, denominator: str) -> tuple[float, float]:
        if denominator == "documents":
            return tuple(math.log(n + self.vocab_size * alpha) for n in self.n_docs)
        if denominator == "tokens":
            return tuple(math.log(t + self.vocabulary * alpha) for t in self.n_tokens)
        raise ValueError(f"denominator must be one of {DENOMINATORS}")

    def weights(self, alpha: float | None = None, denominator: str | None = None) -> DataFrame:
        """``(label, token, weight)`` per vocabulary token and class, plus a
        row per class with a null token holding the weight of unseen tokens."""
        alpha = self.alpha if alpha is None else alpha
        denominator = denominator or self.denominator
        d0, d1 = self.log_denominators(alpha, denominator)
        per_class = F.explode(F.array(
            F.struct(F.lit(0).alias("label"), (F.log(F.col("n0") + alpha) - d0).alias("weight")),
            F.struct(F.lit(1).alias("label"), (F.log(F.col("n1") + alpha) - d1).alias("weight"))))
        seen = self.counts.select("token", per_class.alias("w")).select(
            F.col("w.label").alias("label"), "token", F.col("w.weight").alias("weight"))
        spark = self.counts.sparkSession
        unseen = spark.createDataFrame(
            [(0, None, math.log(alpha) - d0), (1, None, math.log(alpha) - d1)],
            "label int, token string, weight double")
        return seen.unionByName(unseen)

    def transform(self, docs: DataFrame, keys: list[str], tokens: str = "tokens",
                  alphas: list[float] | None = None,
                  denominators: list[str] | None = None) -> DataFrame:
        """Score every row of ``docs`` (identified by ``keys``).

        Returns ``keys + [score_0, score_1, prediction]``; when several
        ``alphas`` or ``denominators`` are asked for, also ``alpha`` and
        ``denominator`` columns, one row per document and combination.  Rows
        without tokens are kept and decided by the priors."""
        alphas = alphas or [self.alpha]
        denominators = denominators or [self.denominator]
        occurrences = occurrences_of(docs, keys, tokens)
        # Logarithms are taken once per word of the vocabulary.
        terms = {f"_t{c}_{i}": (F.log(F.col(f"n{c}") + a), math.log(a))
                 for i, a in enumerate(alphas) for c in (0, 1)}
        weights = self.counts.select("token", *[seen.alias(name) for name, (seen, _) in terms.items()])
        joined = skew_safe_join(occurrences, weights, "token", how="left")
        per_doc = joined.groupBy(*keys).agg(
            F.sum("_tf").alias("_len"),
            *[F.sum(F.col("_tf") * F.coalesce(name, F.lit(unseen))).alias(name.replace("_t", "_s"))
              for name, (_, unseen) in terms.items()])

        lp0, lp1 = self.log_priors()
        combos = []
        for i, a in enumerate(alphas):
            for d in denominators:
                ld0, ld1 = self.log_denominators(a, d)
                combos.append(F.struct(
                    F.lit(a).alias("alpha"), F.lit(d).alias("denominator"),
                    (F.lit(lp0) + F.col(f"_s0_{i}") - F.col("_len") * ld0).alias("score_0"),
                    (F.lit(lp1) + F.col(f"_s1_{i}") - F.col("_len") * ld1).alias("score_1")))
        scored = per_doc.select(*keys, F.explode(F.array(*combos)).alias("_c")).select(
            *keys, "_c.alpha", "_c.denominator", "_c.score_0", "_c.score_1")
        scored = scored.withColumn("prediction", predict_from_scores(F.col("score_0"),
                                                                     F.col("score_1")))
        if len(alphas) == 1 and len(denominators) == 1:
            scored = scored.drop("alpha", "denominator")
        return scored

    def evidence(self, docs: DataFrame, keys: list[str], tokens: str = "tokens") -> DataFrame:
        """``keys``, ``token``, ``occurrences`` and ``contribution`` for every
        document and word of it: how much the word, all its occurrences
        together, speaks for class 1 against class 0."""
        d0, d1 = self.log_denominators(self.alpha, self.denominator)
        ratio = F.log(F.col("n1") + self.alpha) - F.log(F.col("n0") + self.alpha)
        weights = self.counts.select("token", ratio.alias("_ratio"))
        words = occurrences_of(docs, keys, tokens).where(F.col("token").isNotNull())
        weight = F.coalesce("_ratio", F.lit(0.0)) + (d0 - d1)
        return skew_safe_join(words, weights, "token", how="left").select(
            *keys, "token", F.col("_tf").alias("occurrences"), (F.col("_tf") * weight).alias("contribution"))


def occurrences_of(docs: DataFrame, keys: list[str], tokens: str = "tokens") -> DataFrame:
    """``keys``, ``token`` and its count ``_tf`` per document; a document without
    tokens keeps one row with a null token.

    Documents are shuffled once, by key, before their tokens are spread out;
    this grouping and a later one by key stay within their partitions."""
    return (docs.select(*keys, tokens).repartition(*keys)
            .select(*keys, F.explode_outer(tokens).alias("token"))
            .groupBy(*keys, "token").agg(F.count("token").alias("_tf")))


def predict_from_scores(score_0: Column, score_1: Column) -> Column:
    """Class 0 when its log score is strictly larger, else class 1."""
    return F.when(score_0 > score_1, F.lit(0)).otherwise(F.lit(1)).cast("int")


def score_without_itself(docs: DataFrame, keys: list[str], label: str = "label", tokens: str = "tokens",
                         alpha: float = DEFAULT_ALPHA, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Score every labelled document by the model of all others: ``keys``, the
    label, ``score_0``, ``score_1`` and ``prediction``.

    One model is fitted over all documents; each document's own tokens and its
    place among the priors are then taken off its class.  Each class needs two
    documents."""
    model = WordCountBayes(alpha=alpha, vocab_size=vocab_size).fit(docs, label, tokens)
    if min(model.n_docs) < 2:
        raise ValueError(f"cannot leave a document out: a class has only one of {sum(model.n_docs)} documents")
    joined = skew_safe_join(occurrences_of(docs, [*keys, label], tokens), model.counts, "token", how="left")
    own = [(F.col(label) == c).cast("long") for c in (0, 1)]
    sums = joined.groupBy(*keys, label).agg(F.sum("_tf").alias("_len"), *[
        F.sum(F.when(F.col("_tf") > 0, F.col("_tf") * F.log(F.col(f"n{c}") - own[c] * F.col("_tf") + alpha))
              .otherwise(0.0)).alias(f"_s{c}") for c in (0, 1)])
    others = [F.lit(model.n_docs[c]) - own[c] for c in (0, 1)]
    scores = [(F.log(others[c] / (sum(model.n_docs) - 1)) + F.col(f"_s{c}")
               - F.col("_len") * F.log(others[c] + vocab_size * alpha)).alias(f"score_{c}") for c in (0, 1)]
    return sums.select(*keys, label, *scores).withColumn(
        "prediction", predict_from_scores(F.col("score_0"), F.col("score_1")))


@dataclass
class WordCountBayes:
    """Estimator for :class:`WordCountBayesModel`."""

    alpha: float = DEFAULT_ALPHA
    denominator: str = "documents"
    vocab_size: int = DEFAULT_VOCAB_SIZE

    def fit(self, train: DataFrame, label: str = "label", tokens: str = "tokens") -> WordCountBayesModel:
        """Count tokens and documents of the training rows.

        The vocabulary counts are written once with a reliable checkpoint
        (they are scored against more than once); only the five class
        constants reach the driver."""
        from larkspur.session import materialize

        counts = materialize(wide_counts(term_counts(train, label, tokens)))
        docs = train.groupBy(F.col(label).alias("label")).count().collect()
        n_docs = {int(r["label"]): int(r["count"]) for r in docs}
        for c in (0, 1):
            if n_docs.get(c, 0) == 0:
                raise ValueError(f"cannot fit Naive Bayes: no training documents of class {c}")
        totals = counts.agg(F.sum("n0"), F.sum("n1"), F.count("*")).first()
        return WordCountBayesModel(
            counts=counts, n_docs=(n_docs[0], n_docs[1]),
            n_tokens=(int(totals[0] or 0), int(totals[1] or 0)), vocabulary=int(totals[2]),
            alpha=self.alpha, denominator=self.denominator, vocab_size=self.vocab_size)
