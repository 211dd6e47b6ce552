"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and pack documents.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  All stages but the last return documents with the
same columns; the last returns where their words lie in training sequences.
Rows without an id pass all filters but the first, and rows that share an id
are dropped together.  Empty tables pass through all stages as empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.llm.decontamination import leaks
from starpost.llm.near_duplicates import near_duplicates
from starpost.llm.packing import pack
from starpost.llm.secret_scan import free_name, ledger_folder, redacted, with_findings
from starpost.llm.toxicity import learn_severity, without_toxic
from starpost.session import stage

#: Least similarity of near-duplicates, in hundredths.
SIMILAR = 80


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    return documents.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, judged by a model learned from the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return without_toxic(documents, learn_severity(documents, labels))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id."""
    return _without(documents, near_duplicates(documents, SIMILAR).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return _without(documents, leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` brought up to date."""
    found = free_name(documents, "_secrets")
    clean = with_findings(documents, ledger_folder(spark), into=found)
    clean = clean.withColumn("text", redacted(F.col("text"), F.col(found)))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size(found) > 0, F.length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return clean.select(*documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' words in training sequences."""
    return pack(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``; each stage's result is written and read again."""
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        kept = stage(step(spark, kept, folder), "corpus", name.replace(" ", "-"))
    return kept
