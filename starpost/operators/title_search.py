"""Search the titles of a whole catalog for many terms at once, without comparing each term with each title.

Titles are listed under every run of up to three characters that they hold.  A term of that length has its answer
there; a longer one is compared only with the titles listed under its rarest run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the longest runs that titles are listed under.
RUN = 3


def character_runs(text: Column, length: int) -> Column:
    """Distinct runs of ``length`` characters."""
    starts = F.when(F.char_length(text) >= length, F.sequence(F.lit(1), F.char_length(text) - (length - 1)))
    return F.array_distinct(F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                                        lambda at: F.substring(text, at, F.lit(length))))


def match_totals(terms: DataFrame, titles: DataFrame, measures: list[str]) -> DataFrame:
    """Every distinct ``term`` with the number of ``titles`` that contain it and the sums of their ``measures``.

    ``titles`` has ``name`` and the measures; case is ignored, and a term without matches has nulls.  Null and empty
    terms are left out, and null names match nothing."""
    totals = [F.sum(c).alias(c) for c in ("titles", *measures)]
    terms = terms.select(F.lower("term").alias("term")).where("term != ''").distinct()
    # Equal titles are one text to search.
    texts = (titles.where(F.col("name").isNotNull()).withColumn("titles", F.lit(1).cast("long"))
             .groupBy(F.lower("name").alias("name")).agg(*totals))

    every_run = F.concat(*(character_runs(F.col("name"), n) for n in range(1, RUN + 1)))
    by_run = (texts.select(F.explode(every_run).alias("run"), "titles", *measures)
              .groupBy("run").agg(F.count(F.lit(1)).alias("texts"), *totals))
    short = by_run.withColumnRenamed("run", "term").select("term", "titles", *measures)

    # A run that no title holds rules its term out, so only terms with all their runs go on.
    longer = terms.where(F.char_length("term") > RUN).select("term", character_runs(F.col("term"), RUN).alias("runs"))
    rarest = (longer.select("term", F.size("runs").alias("wanted"), F.explode("runs").alias("run"))
              .join(by_run.select("run", "texts"), "run")
              .groupBy("term").agg(F.min_by("run", F.struct("texts", "run")).alias("run"),
                                   (F.count(F.lit(1)) == F.first("wanted")).alias("possible"))
              .where("possible").select("term", "run"))
    listed = texts.select("name", "titles", *measures, F.explode(character_runs(F.col("name"), RUN)).alias("run"))
    long = listed.join(rarest, "run").where(F.contains("name", "term")).groupBy("term").agg(*totals)
    return terms.join(short.where(F.char_length("term") <= RUN).unionByName(long), "term", "left")
