"""Readers for the five retail tables of the sales workflow.

Each table is read with an explicit schema holding only the columns the jobs
use, so Parquet scans prune everything else and no types are inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_approved_at", T.TimestampNTZType()),
    T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

BUYERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
])

CATEGORY_NAMES_SCHEMA = T.StructType([
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_category_name_english", T.StringType()),
])

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "buyers": BUYERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "category_names": CATEGORY_NAMES_SCHEMA,
}


@dataclass(frozen=True)
class RetailTables:
    """The five inputs of the sales workflow."""

    purchases: DataFrame
    buyers: DataFrame
    order_lines: DataFrame
    products: DataFrame
    category_names: DataFrame


# Comma-separated files that lose nothing: an empty field is null and a quoted one
# an empty text, blanks count, quotes are doubled, only a line feed ends a record.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
ROWS_PER_FILE = 5_000_000
# What the reader takes an empty field for; a code point that no text may hold, so
# that quoted empty texts differ from it.
NULL_MARK = "\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header, of bounded length."""
    df.write.options(**CSV_OPTIONS, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a record of the CSV files spans several lines: then some line
    holds an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path, lineSep="\n").where(quotes % 2 == 1).isEmpty()


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read one table with a fixed schema.

    ``fmt`` is ``parquet`` or ``csv``; CSV files carry a header and follow
    ``CSV_OPTIONS``.  Large files are split between tasks, unless a text of the
    table holds a line break: then each file is read by one task.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, nullValue=NULL_MARK, emptyValue="",
                              multiLine=_has_line_breaks(spark, path)).csv(path)
    return reader.format(fmt).load(path)


def read_retail(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> RetailTables:
    """Read ``purchases``, ``buyers``, ``order_lines``, ``products`` and
    ``category_names`` from ``base_dir`` (one ``<name>.<fmt>`` each)."""
    base = base_dir.rstrip("/")
    tables = {name: read_table(spark, f"{base}/{name}.{fmt}", schema, fmt)
              for name, schema in SCHEMAS.items()}
    return RetailTables(**tables)
