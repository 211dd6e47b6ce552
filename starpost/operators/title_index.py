"""A stored index of titles, so that a search reads only the titles near its hits.

Titles lie sorted in blocks, and every run of three characters lists the blocks that hold it.  A search looks up the
runs that its term can't do without, reads the blocks that hold all of them, and compares the titles there with the
term itself.  So it finds what a scan of all titles finds; a term without such a run reads all blocks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starpost.operators.ratings import search_like, search_regex
from starpost.operators.title_search import RUN, character_runs
from starpost.schemas import RATED_PRODUCT
from starpost.session import stage


def store_titles(rated: DataFrame, path: str, blocks: int | None = None) -> None:
    """Index the rated products ``rated`` in the new folder ``path``; products without a title are left out.

    More ``blocks`` make searches read less and the lists of runs longer.  By default there are four for each of the
    session's shuffle partitions."""
    blocks = blocks or 4 * int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = RATED_PRODUCT.names
    # Sorting reads its input twice, so that is computed beforehand.
    named = stage(rated.where(F.col("name").isNotNull()).select(*columns), "title_index")
    # The hash divides a title that very many products share.
    (named.repartitionByRange(blocks, F.lower("name"), F.xxhash64(*columns)).withColumn("block", F.spark_partition_id())
     .write.partitionBy("block").parquet(f"{path}/titles"))
    held = _titles(rated.sparkSession, path).select(F.explode(character_runs(F.lower("name"), RUN)).alias("run"), "block")
    (held.groupBy("run").agg(F.sort_array(F.collect_set("block")).alias("blocks"))
     .repartitionByRange("run").sortWithinPartitions("run").write.parquet(f"{path}/runs"))


def _titles(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*RATED_PRODUCT.fields, StructField("block", IntegerType())])
    return spark.read.schema(schema).parquet(f"{path}/titles")


def like_literals(term: str) -> list[str]:
    """Texts that every title LIKE ``%term%`` holds."""
    return [] if "\\" in term else re.split("[%_]", term)


def regex_literals(term: str) -> list[str]:
    """Texts that every match of the regular expression ``term`` holds, as far as they are plain to see.

    Groups, repeated characters and wildcards are passed over; classes, escapes and flags are not looked into."""
    if re.search(r"[\\\[\]{}]|\(\?", term):
        return []
    gap = "\0"
    groups = 1
    while groups:
        term, groups = re.subn(r"\([^()]*\)", gap, term)
    term = re.sub(r"[.^$]", gap, re.sub(r"(?s).[*+?]+", gap, term))
    return [] if re.search(r"[()|*+?]", term) else term.split(gap)


def search_titles(spark: SparkSession, path: str, term: str, mode: str = "regex") -> DataFrame:
    """Rated products in the index under ``path`` whose title matches ``term``; ``mode`` is ``regex`` or ``like``.

    Both compare as ``operators.ratings.search_regex`` and ``search_like`` do."""
    literals, search = {"regex": (regex_literals, search_regex), "like": (like_literals, search_like)}[mode]
    runs = {text[i:i + RUN] for text in literals(term.lower()) for i in range(len(text) - RUN + 1)}
    titles = _titles(spark, path)
    if runs:
        listed = spark.read.schema("run string, blocks array<int>").parquet(f"{path}/runs").where(F.col("run").isin(*runs))
        blocks = (listed.select(F.explode("blocks").alias("block")).groupBy("block").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") == len(runs)).select("block"))
        titles = titles.where(F.col("block").isin([row.block for row in blocks.collect()]))  # as many as blocks at most
    return search(titles, term).select(*RATED_PRODUCT.names)
