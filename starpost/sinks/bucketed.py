"""Tables stored in buckets of a join key, so that later joins on it need no shuffle.

Spark joins two such tables bucket by bucket if both have the same number of buckets.  The folder holds plain Parquet
files; how they are divided is known to the session's catalog only, so another session names it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = 256) -> DataFrame:
    """Store ``df`` in the new folder ``path`` in ``buckets`` by ``key``, one file each, and return the stored table."""
    name = _new_name()
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def read_bucketed(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 256) -> DataFrame:
    """A table that ``write_bucketed`` stored, also in another session; ``key`` and ``buckets`` must be those it was given."""
    name = _new_name()
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({_quoted(key)}) SORTED BY ({_quoted(key)}) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def _new_name() -> str:
    return f"bucketed_{uuid.uuid4().hex}"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
