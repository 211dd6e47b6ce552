"""The corpus operators applied to whole stored tables, one function per job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.llm.decontamination import leaks
from starpost.llm.importance import importance_sample
from starpost.llm.language import learn_profiles, predict_languages
from starpost.llm.near_duplicates import near_duplicates
from starpost.llm.packing import pack_sized, sizes
from starpost.llm.secret_scan import BASE_RULES, ledger_folder, span_list, with_findings
from starpost.llm.sharding import shard
from starpost.llm.tokens import token_counts
from starpost.llm.toxicity import grade_severity, learn_severity
from starpost.llm.urls import Rule, judge_pages
from starpost.llm.vector_codes import compress
from starpost.llm.word_model import score_texts
from starpost.session import stage

#: Least similarity, in hundredths, of documents that may not share a training sequence.
SIMILAR = 80

ADDRESS_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's words lie in training sequences; near-duplicates never share one."""
    # Ids can be missing or repeated, so a row is known by its place in the stored files.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    documents = read(spark, folder, "documents").select("doc_id", "text", "source", place.alias("row"))
    groups = near_duplicates(documents.select(F.col("row").alias("doc_id"), "text"), SIMILAR)
    clusters = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("cluster"))
    return pack_sized(stage(sizes(documents, "row").join(clusters, "row", "left"), "packed-sequences", "sized"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, by id, is kept out of the profiles."""
    documents = read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    profiles = learn_profiles(documents.where(~held_out))
    return (predict_languages(documents, profiles)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all spans."""
    found = with_findings(read(spark, folder, "documents").select("doc_id", "text"), ledger_folder(spark))
    base = F.filter("findings", lambda f: f["place"] < len(BASE_RULES))
    kinds = F.col("findings.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"))


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    documents = read(spark, folder, "documents")
    return grade_severity(documents, learn_severity(documents, read(spark, folder, "labels")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is accepted, and by which rule."""
    return judge_pages(read(spark, folder, "pages"), ADDRESS_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document represents it."""
    return near_duplicates(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for shards of nearly equal bytes."""
    return shard(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document; the environment variable TOKENIZER_DIR names the tokenizers' folder."""
    return token_counts(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, with the error of all vectors of its label and a digest of the codebooks."""
    codes, codebooks = compress(read(spark, folder, "embeddings"))
    codes = stage(codes, "vector-codes", "codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the twentieth that is drawn by it."""
    return importance_sample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents, by id, is kept out of the learning."""
    documents = read(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    return score_texts(documents, documents.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
