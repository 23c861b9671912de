"""The monthly panel as a regression data set: codes, holdout and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.hashing import seeded_hash
from larkspur.operators.encoding import apply_codes, code_dictionary
from larkspur.operators.sales import CATEGORY, PANEL_KEYS, STATE
from larkspur.operators.splits import ceil_share, contiguous_folds, exact_split

HOLDOUT_SEED = 42
FOLDS = 30
FEATURES = ["year", "month", "state_code", "category_code"]
TARGET = "monthly_sales"


def panel_dictionary(panel: DataFrame) -> DataFrame:
    """Codes of the panel's states and English categories."""
    return code_dictionary(panel, [STATE, CATEGORY])


def encode_panel(panel: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Panel rows with ``state_code`` and ``category_code`` added (the
    original labels are kept for joining back)."""
    dictionary = dictionary if dictionary is not None else panel_dictionary(panel)
    return apply_codes(panel, dictionary, [STATE, CATEGORY]).withColumnRenamed(
        STATE + "_code", "state_code").withColumnRenamed(CATEGORY + "_code", "category_code")


def holdout(panel: DataFrame, seed: int = HOLDOUT_SEED, test_tenths: int = 2) -> DataFrame:
    """Add ``split``: the last ceil(test_tenths/10 * n) rows in hash order are
    ``test``.  Also keeps ``_pos`` (position in hash order) and ``_n``."""
    hashed = panel.withColumn("_h", seeded_hash(seed, *PANEL_KEYS))
    n = F.col("_n")
    return exact_split(hashed, "_h", PANEL_KEYS, n - ceil_share(n, test_tenths)).drop("_h")


def with_folds(split_panel: DataFrame, k: int = FOLDS, test_tenths: int = 2) -> DataFrame:
    """Training rows of :func:`holdout` with ``fold`` (0..k-1): contiguous runs
    of the hash order, the first ``n mod k`` folds one row larger."""
    n = F.col("_n")
    n_train = n - ceil_share(n, test_tenths)
    return (split_panel.where(F.col("split") == "train")
            .withColumn("fold", contiguous_folds(F.col("_pos"), n_train, k)))
