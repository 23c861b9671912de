"""larkspur: retail sales, message classification and logistic regression on Spark.

The package rebuilds three batch modelling workflows as Spark jobs:

* sales: join order exports into an item-level fact, roll it up into a monthly
  panel, rank states and categories, and fit, tune and compare tree regressors;
* text: parse labelled messages, clean and tokenise them, fit and evaluate a
  word-count Naive Bayes classifier and sweep its smoothing;
* logistic: fit logistic regression by full-batch gradient ascent, with and
  without an L2 penalty, and trace or sweep its accuracy.

Subpackages:

``sources``    readers for the input tables and model persistence
``functions``  column expressions (text cleaning, split hashes, sigmoid, ...)
``operators``  DataFrame -> DataFrame building blocks and estimators
``plans``      whole jobs, one function per named query, taking (spark, base_dir)
``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
