"""Structured Streaming versions of the incremental jobs.

All four jobs follow one pattern.  A file stream is read with a fixed
schema; a stateful operator (aggregation or de-duplication) keeps its state
in the query's checkpoint, so a stopped query resumes where it left off
without losing or re-counting input.  Each micro-batch writes the rows it
changed to its own folder ``<table>/batch=<id>`` (overwritten if the batch is
replayed, so replays are harmless), and the current table is read back as the
row of the newest batch for every key.  No job rewrites the whole table per
batch, and no event-time watermark is used, so late rows are never dropped.

Every whole job takes ``(spark, base_dir)`` and an optional ``state_dir``,
runs the stream over everything that arrived since its last run there, and
returns the resulting table.  An input file counts once: one replaced under its
old name is not read again, so new rows belong in new files.  The ``start_*``
functions are the reusable parts: they take explicit source, table and
checkpoint paths and a trigger.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.text import clean_tokens
from larkspur.operators import sales as S
from larkspur.operators.joins import stream_join
from larkspur.operators.naive_bayes import WordCountBayesModel
from larkspur.session import work_dir
from larkspur.sources.messages import INBOX_SCHEMA, SMS_LINES_SCHEMA, parse_labelled
from larkspur.sources.retail import ORDER_LINES_SCHEMA, PURCHASES_SCHEMA, RetailTables, read_retail

PURCHASES_CURRENT_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date, order_estimated_delivery_date, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
      FROM purchases) p
WHERE rn = 1
"""

def as_glob(path: str) -> str:
    """A glob matching exactly ``path``: a file stream source takes a folder
    or a glob, and the glob form also accepts a single file."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with a fixed schema over a file, a folder of
    files or a glob; ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(as_glob(path))


def batch_folder_writer(table_path: str):
    """foreachBatch function writing each micro-batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
    return write


def read_current(spark: SparkSession, table_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest written row of every key."""
    df = spark.read.parquet(table_path)
    newest = F.max_by(F.struct(*values), F.col("batch"))
    return df.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                                     for v in values])


def _start(df: DataFrame, table_path: str, checkpoint: str, mode: str,
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_folder_writer(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def state_paths(spark: SparkSession, job: str, base_dir: str, state_dir: str | None) -> tuple[str, str]:
    """Paths of a job's table and checkpoint.  A later run with the same
    ``state_dir`` resumes there; by default each job and input has a folder in
    the session's work folder, so it resumes within the session."""
    if state_dir is None:
        state_dir = f"{work_dir(spark)}/larkspur/streams/{hashlib.sha256(base_dir.encode()).hexdigest()}"
    root = f"{state_dir.rstrip('/')}/{job}"
    return f"{root}/table", f"{root}/checkpoint"


# ------------------------------------------------------------ sales -------

def panel_orders(t: RetailTables) -> DataFrame:
    """Order versions with a buyer state: ``order_id, year, month, state``."""
    return (S.order_buyers(t).where(F.col(S.STATE).isNotNull())
            .select("order_id", "year", "month", S.STATE))


def start_monthly_sales(lines: DataFrame, t: RetailTables, table_path: str, checkpoint: str,
                        available_now: bool = True,
                        orders: DataFrame | None = None) -> StreamingQuery:
    """Keep the monthly panel current as order lines arrive.

    Each line is joined to the (static) product categories and to the order
    and buyer rows of its order (``orders``, by default :func:`panel_orders`),
    then summed per panel key in the checkpointed state; the sums are exact
    decimals.  Callers may pass ``orders`` persisted so micro-batches do not
    recompute that join; tables too large to keep should instead be stored
    bucketed by ``order_id``, so each micro-batch shuffles only its own lines."""
    orders = panel_orders(t) if orders is None else orders
    sold = stream_join(lines.select("order_id", "order_item_id", "product_id", "price"), S.product_categories(t),
                       "product_id", dim_bytes=S.product_categories_bytes(t))
    enriched = sold.join(orders, "order_id", "inner")
    panel = (enriched.groupBy(*S.PANEL_KEYS)
             .agg(F.coalesce(F.sum(S.cents("price")), F.lit(0).cast(S.MONEY)).alias("monthly_sales")))
    return _start(panel, table_path, checkpoint, "update", available_now)


def monthly_sales_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The monthly panel, maintained from ``order_lines`` read as a stream."""
    base = base_dir.rstrip("/")
    t = read_retail(spark, base)
    lines = read_stream(spark, f"{base}/order_lines.parquet", ORDER_LINES_SCHEMA)
    table, checkpoint = state_paths(spark, "monthly_sales", base, state_dir)
    orders = panel_orders(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _run(start_monthly_sales(lines, t, table, checkpoint, orders=orders))
    finally:
        orders.unpersist()
    current = read_current(spark, table, S.PANEL_KEYS, ["monthly_sales"])
    return current.withColumn("monthly_sales", F.col("monthly_sales").cast("double"))


# -------------------------------------------------------- purchases -------

PURCHASE_VALUES = [f.name for f in PURCHASES_SCHEMA.fields if f.name != "order_id"]


def start_purchases_current(purchases: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Upsert order records: per order the row with the latest ``ingested_at``
    (exact repeats collapse; ties between different rows break on the other
    columns, so the choice never depends on arrival order)."""
    ordered = ["ingested_at"] + [c for c in PURCHASE_VALUES if c != "ingested_at"]
    latest = (purchases.groupBy("order_id")
              .agg(F.max(F.struct(*ordered)).alias("_r"))
              .select("order_id", *[F.col(f"_r.{c}").alias(c) for c in PURCHASE_VALUES]))
    return _start(latest, table_path, checkpoint, "update", available_now)


def purchases_current(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """One current row per order, ``purchases`` read as a stream."""
    base = base_dir.rstrip("/")
    table, checkpoint = state_paths(spark, "purchases_current", base, state_dir)
    purchases = read_stream(spark, f"{base}/purchases.parquet", PURCHASES_SCHEMA)
    _run(start_purchases_current(purchases, table, checkpoint))
    current = read_current(spark, table, ["order_id"], PURCHASE_VALUES)
    return current.select("order_id", *[c for c in PURCHASE_VALUES])


# ------------------------------------------------------------ inbox -------

def start_inbox_scoring(inbox: DataFrame, model: WordCountBayesModel, table_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each message id once: redeliveries are dropped by the stream's
    de-duplication state, and each micro-batch is scored as a batch job."""
    unique = inbox.select("msg_id", "body").dropDuplicates(["msg_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("msg_id", clean_tokens(F.col("body")).alias("tokens"))
        model.transform(docs, ["msg_id"]).write.mode("overwrite").parquet(
            f"{table_path}/batch={batch_id}")

    writer = (unique.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(score))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    return writer.start()


def inbox_scoring_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Inbox predictions, ``inbox_messages`` read as a stream and scored with
    the model fitted on the labelled training split."""
    from larkspur.plans.text import fit

    base = base_dir.rstrip("/")
    model, _ = fit(spark, base)
    table, checkpoint = state_paths(spark, "inbox_scoring", base, state_dir)
    inbox = read_stream(spark, f"{base}/inbox_messages.parquet", INBOX_SCHEMA)
    _run(start_inbox_scoring(inbox, model, table, checkpoint))
    return read_current(spark, table, ["msg_id"], ["score_0", "score_1", "prediction"])


# ------------------------------------------------------------ terms -------

def start_term_counts(lines: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Token occurrences per class, plus lines per class under a null token."""
    docs = parse_labelled(lines).select("label", clean_tokens(F.col("text")).alias("tokens"))
    keyed = docs.select("label", F.explode(F.array_prepend(
        F.transform("tokens", lambda t: t.cast("string")), F.lit(None).cast("string"))).alias("token"))
    counts = keyed.groupBy("label", "token").agg(F.count("*").alias("n"))
    return _start(counts, table_path, checkpoint, "update", available_now)


def term_counts_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-class token and line counts, ``sms_lines`` read as a stream."""
    base = base_dir.rstrip("/")
    table, checkpoint = state_paths(spark, "term_counts", base, state_dir)
    _run(start_term_counts(read_stream(spark, f"{base}/sms_lines.parquet", SMS_LINES_SCHEMA), table,
                           checkpoint))
    return read_current(spark, table, ["label", "token"], ["n"])


def _term_counts_sql() -> str:
    from larkspur.plans.text import CLEAN_TOKENS_SQL

    return f"""
SELECT label, token, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT label, unnest(tokens) AS token FROM ({CLEAN_TOKENS_SQL}) t) o
GROUP BY label, token
UNION ALL
SELECT label, CAST(NULL AS VARCHAR) AS token, CAST(COUNT(*) AS BIGINT) AS n
FROM ({CLEAN_TOKENS_SQL}) t GROUP BY label
"""


TERM_COUNTS_STREAM_SQL = _term_counts_sql()
