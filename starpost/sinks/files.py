"""File sinks.

Writers refuse an existing output folder unless told otherwise, so a rerun
never silently replaces results.  ``single_file=True`` shuffles the finished
rows into one task just before writing (``repartition(1)``), so all upstream
work keeps its parallelism; use it only for outputs meant to be one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.schemas import RATED_PRODUCT

# CSV dialect shared by our writer and reader: every field double-quoted, a quote
# inside a field escaped with a backslash, nothing trimmed.  The empty string is
# a value ("" stays ""); a null is written as the NUL character, which no text
# field holds.
NULL_TOKEN = "\u0000"
#: Column that divides a table into accepted and rejected rows.
OUTCOME = "outcome"
CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": "\\",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": NULL_TOKEN,
}
CSV_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": "\\",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "nullValue": NULL_TOKEN,
}


def _shape(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def write_text_lines(df: DataFrame, path: str, col: str = "line", single_file: bool = True,
                     mode: str = "errorifexists") -> None:
    """Write one text line per row (no quoting, no escaping)."""
    _shape(df.select(col), single_file).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write headerless, fully quoted CSV that ``read_csv`` reads back exactly."""
    _shape(df, single_file).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def csv_line(cols: list[str]) -> Column:
    """The line that ``write_csv`` writes for a row of ``cols``."""
    return F.to_csv(F.struct(*cols), CSV_WRITE_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema=RATED_PRODUCT) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder as ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append rejected rows (with their reason) to a parquet quarantine table."""
    df.write.mode("append").parquet(path)


def split_rows(df: DataFrame, accepted: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, with accepted and other rows in folders of their own under ``path``, and return both parts.

    So a job that parses its input for results and rejects parses it once; reading one part never touches the other."""
    parted = df.withColumn(OUTCOME, outcome(accepted))
    parted.write.partitionBy(OUTCOME).parquet(path)
    return read_split(df.sparkSession.read.schema(parted.schema).parquet(path))


def outcome(accepted: Column) -> Column:
    return F.when(accepted, "accepted").otherwise("rejected")


def read_split(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted and the rejected rows of a table that is divided by outcome."""
    return tuple(stored.where(F.col(OUTCOME) == which).drop(OUTCOME) for which in ("accepted", "rejected"))
