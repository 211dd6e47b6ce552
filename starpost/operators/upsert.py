"""Keyed upserts into versioned parquet tables (copy-on-write merge).

A table is a folder of numbered versions ``v00000``, ``v00001``, ...; the highest
complete version (one with ``_SUCCESS``) is current.  An upsert unions the
current version with the incoming rows, keeps one winner per key by a
deterministic order, and writes the next version.  Because the winner rule is
total, rerunning an upsert with the same input yields the same rows.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{5})$")


def _versions(spark: SparkSession, table_dir: str, complete_only: bool = True) -> list[int]:
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and (not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current version of a versioned table, or None when it has none."""
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"v{versions[-1]:05d}"))


def upsert(spark: SparkSession, table_dir: str, incoming: DataFrame, keys: list[str],
           order: list[Column]) -> DataFrame:
    """Merge ``incoming`` into the table by ``keys``; per key the row with the
    greatest ``order`` (a list of columns compared left to right) wins.
    Returns the new current version."""
    versions = _versions(spark, table_dir)
    current = read_current(spark, table_dir)
    rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    cols = rows.columns
    payload = F.struct(*[F.col(c) for c in cols])
    rank_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    merged = (rows.groupBy(*keys).agg(F.max_by(payload, rank_key).alias("_w"))
              .select(*[F.col(f"_w.{c}").alias(c) for c in cols]))
    # A write that died half-way leaves a version folder without _SUCCESS; it is
    # never read, and the next write takes a fresh number after it.
    every = _versions(spark, table_dir, complete_only=False)
    nxt = (every[-1] + 1) if every else 0
    target = os.path.join(table_dir, f"v{nxt:05d}")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
