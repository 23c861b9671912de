"""Readers for labelled and unlabelled short messages.

A labelled line is ``<label><TAB><message>``.  The raw label is the text
before the first tab; the message is what follows, up to a second tab or the
end, so a stray third field is dropped.  Exactly ``ham`` is class 0 and every
other spelling (``Ham``, ``ham ``, ``SPAM``, ...) is class 1.  A line without
a tab is rejected when the data is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.sources.keys import content_keys, numbered_copies

SMS_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

INBOX_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("sender", T.StringType()),
    T.StructField("body", T.StringType()),
])


def raw_label(line: Column) -> Column:
    """The text before the first tab, exactly as stored."""
    return F.substring_index(line, "\t", 1)


def binary_label(raw: Column) -> Column:
    """0 for exactly ``ham``, 1 for anything else."""
    return F.when(raw == "ham", F.lit(0)).otherwise(F.lit(1)).cast("int")


def checked_line(line: Column, line_no: Column) -> Column:
    """``line`` itself, failing the job if it holds no tab."""
    return F.when(F.instr(line, "\t") > 0, line).otherwise(
        F.raise_error(F.concat(F.lit("labelled line without a tab: line "),
                               line_no.cast("string"))))


def parse_labelled(lines: DataFrame, line_col: str = "line", key_col: str = "line_no",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``(line_no, label, text)`` from raw labelled lines, and the columns of ``keep``."""
    line = checked_line(F.col(line_col), F.col(key_col))
    return lines.select(F.col(key_col).alias("line_no"),
                        binary_label(raw_label(line)).alias("label"),
                        F.split(line, "\t", 3).getItem(1).alias("text"), *keep)


def read_sms_lines(spark: SparkSession, path: str) -> DataFrame:
    """The labelled message table: ``line_no`` and the raw ``line``."""
    return spark.read.schema(SMS_LINES_SCHEMA).parquet(path)


def read_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain ``label<TAB>message`` text file as ``(line_no, line)``.

    Only a line feed ends a line; a carriage return belongs to it.  Text files
    carry no key, so ``line_no`` is a hash of the line and, where lines repeat,
    of the repeat's number: the same on every cluster."""
    return content_keys(_text_lines(spark, path), "line_no")


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_labelled_text`, with the repeat's number (from 1) in
    ``number`` in place of the hash."""
    return numbered_copies(_text_lines(spark, path), "number")


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the column ``line`` as text files, each row one line; a line feed
    within a row becomes a blank."""
    lines.select(F.translate("line", "\n", " ")).write.text(path, lineSep="\n")


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Unlabelled messages: ``msg_id``, ``received_at``, ``sender``, ``body``."""
    return spark.read.schema(INBOX_SCHEMA).parquet(path)
