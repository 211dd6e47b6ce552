"""A table with one row per key that a stream keeps up to date by rewriting only what changed.

Rows lie in buckets by a hash of their key, and each bucket has two folders that take turns.  A trigger merges its
changed rows into the folder that isn't in use and then stores, as one small file, which folder of each bucket counts.
A write cut short therefore leaves the table as it was, and a trigger that touches one key rewrites one bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PLACES = "batch long, bucket int, turn int"


def _places(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The last merged batch (-1: none) and the folder that counts for each bucket."""
    spark.createDataFrame([], _PLACES).write.mode("ignore").parquet(f"{path}/places_0")
    stored = spark.read.schema(_PLACES).parquet(f"{path}/places_*").collect()  # two rows a bucket at most
    last = max((row.batch for row in stored), default=-1)
    return last, {row.bucket: row.turn for row in stored if row.batch == last and row.bucket is not None}


def last_merge(spark: SparkSession, path: str) -> int:
    """Number of the last batch merged into the table under ``path``, -1 if there is none."""
    return _places(spark, path)[0]


def _read(spark: SparkSession, path: str, schema: StructType | str, places: dict[int, int]) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/rows/_bucket={b}/_turn={t}" for b, t in sorted(places.items())))


def read_buckets(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table under ``path`` as of its last complete merge."""
    return _read(spark, path, schema, _places(spark, path)[1])


def bucket_sink(path: str, keys: list[str], buckets: int = 32) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for update-mode output: its rows replace those with the same ``keys`` under ``path``.

    Null keys are equal to each other.  A batch that was merged before its query stopped isn't merged again.  One task
    merges one bucket, so ``buckets`` should grow with the table; a table keeps the number that it began with."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, places = _places(spark, path)
        if last == batch_id:
            return
        if last > batch_id:
            raise ValueError(f"{path} holds batch {last}, so it belongs to another checkpoint than batch {batch_id}")
        values = [c for c in batch.columns if c not in keys]
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        batch.persist()
        touched = [row[0] for row in batch.select(bucket).distinct().collect()]
        held = _read(spark, path, batch.schema, {b: places[b] for b in touched if b in places})
        places |= {b: 1 - places.get(b, 1) for b in touched}
        if touched:
            # Grouping by bucket and key needs no shuffle beyond that by bucket.
            (held.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
             .withColumn("_bucket", bucket).repartition("_bucket")
             .groupBy("_bucket", *keys).agg(F.max_by(F.struct(*values), "_new").alias("_values"))
             .select(*keys, *(F.col("_values")[v].alias(v) for v in values), "_bucket",
                     F.col("_bucket").isin([b for b in touched if places[b]]).cast("int").alias("_turn"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_bucket", "_turn").parquet(f"{path}/rows"))
        batch.unpersist()
        stored = [(batch_id, b, t) for b, t in places.items()] or [(batch_id, None, None)]
        spark.createDataFrame(stored, _PLACES).coalesce(1).write.mode("overwrite").parquet(f"{path}/places_{batch_id % 2}")
    return write
