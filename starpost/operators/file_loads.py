"""Review files loaded one after another into running totals per product.

A table of loads has three parts: ``files`` and ``changes`` with a folder for each run, and ``totals`` (see
``sinks.buckets``).  A run counts once its totals are merged, so one cut short is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpost.sinks.buckets import bucket_sink, last_merge, read_buckets
from starpost.sources.reviews import valid_reviews

_TOTALS = "prod_id string, reviews long, stars double"
_CHANGES = "file_name string, prod_id string, new_reviews long, reviews long, old_rating double, rating double, stars double"


def load_review_files(lines: DataFrame, table: str) -> DataFrame:
    """Load the files of ``lines`` that ``table`` doesn't hold yet, in the order of their names.

    Only the lines of new files are parsed, all of them in one pass.  Returns a row for each file ever loaded and
    product it had reviews for: how many were new, how many there are now, and the mean rating before and after."""
    spark = lines.sparkSession
    last = last_merge(spark, f"{table}/totals")
    spark.createDataFrame([], "file_name string").write.mode("ignore").parquet(f"{table}/files/run=-1")
    spark.createDataFrame([], _CHANGES).write.mode("ignore").parquet(f"{table}/changes/run=-1")
    held = spark.read.schema("file_name string, run long").parquet(f"{table}/files").where(F.col("run") <= last)
    names = lines.select("file_name").distinct().join(held, "file_name", "left_anti")
    new = [row.file_name for row in names.collect()]  # as many as there are new files
    if new:
        last += 1
        counts = (valid_reviews(lines.where(F.col("file_name").isin(new)), ["file_name", "asin", "overall"])
                  .groupBy("file_name", F.col("asin").alias("prod_id"))
                  .agg(F.count(F.lit(1)).alias("new_reviews"), F.sum("overall").alias("new_stars")))
        so_far = Window.partitionBy("prod_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
        totals = read_buckets(spark, f"{table}/totals", _TOTALS)
        n, s = F.col("reviews"), F.col("stars")
        (counts.join(totals, "prod_id", "left")
         .withColumn("reviews", F.coalesce(n, F.lit(0)) + F.sum("new_reviews").over(so_far))
         .withColumn("stars", F.coalesce(s, F.lit(0.0)) + F.sum("new_stars").over(so_far))
         .withColumn("old_rating", F.when(n > F.col("new_reviews"), (s - F.col("new_stars")) / (n - F.col("new_reviews"))))
         .withColumn("rating", s / n).drop("new_stars").write.mode("overwrite").parquet(f"{table}/changes/run={last}"))
        spark.createDataFrame([(name,) for name in new], "file_name string").write.mode("overwrite").parquet(
            f"{table}/files/run={last}")
        changed = spark.read.schema(_CHANGES).parquet(f"{table}/changes/run={last}").groupBy("prod_id").agg(
            F.max("reviews").alias("reviews"), F.max_by("stars", "file_name").alias("stars"))
        bucket_sink(f"{table}/totals", ["prod_id"])(changed, last)
    return (spark.read.schema(f"{_CHANGES}, run long").parquet(f"{table}/changes").where(F.col("run") <= last)
            .select("file_name", "prod_id", "new_reviews", "reviews", "old_rating", "rating"))
