"""Shards of nearly equal bytes by sampled splitters.

Records are ordered by a hash of their text.  A sample of keys, drawn in
proportion to record sizes, gives quantiles that cut the order into ranges of
similar size.  A key that fills more than one range shows as repeated
boundaries, and its records are dealt over those ranges.  Running sums within
each range, on top of the exact sizes of the ranges before it, then place
every record on the scale of all bytes, which is cut into equal shards.
Everything runs as SQL functions; only boundaries and totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starpost.session import stage

#: Ranges per shard at least, and records per range on average at most.
RANGES_PER_SHARD, RANGE_ROWS = 8, 1_000_000
#: Sampled keys per range.
SAMPLED_PER_RANGE = 50
#: Bytes that a record takes besides its text.
OVERHEAD = 8


def _place(bounds: Column, n: int, key: Column, upto: bool) -> Column:
    """How many of ``n`` sorted bounds lie below ``key`` (or are equal, with ``upto``), by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(n.bit_length()))))
    passed = (lambda b: b <= key) if upto else (lambda b: b < key)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        passed(F.get(bounds, at + step - 1)), at + step).otherwise(at))


def shard(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Deal all rows into ``shards`` shards whose bytes differ by about one record at most.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus ``OVERHEAD``), ``text_crc32``, ``shard`` and ``slot`` (place within the
    shard, from 0).  Records with equal texts lie together, unless they take
    more room than the largest record.  Null texts have no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("key"),
        F.monotonically_increasing_id().alias("row")), "sharding", "rows")
    n, total, largest = rows.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    ranges = max(shards * RANGES_PER_SHARD, (n or 0) // RANGE_ROWS)
    chance = F.col("size") * (ranges * SAMPLED_PER_RANGE / (total or 1))
    drawn = rows.where(F.pmod(F.xxhash64("key", "row"), F.lit(1 << 30)) < chance * (1 << 30))
    quantiles = [k / ranges for k in range(1, ranges)]
    bounds = drawn.agg(F.percentile_approx("key", quantiles, 20 * ranges)).first()[0] or [0]

    splitters = F.lit(bounds).cast("array<bigint>")
    after, before = (_place(splitters, len(bounds), F.col("key"), upto) for upto in (True, False))
    ranged = (rows.withColumn("after", after).withColumn("before", before)
              .withColumn("range", F.col("after") - F.when(F.col("after") - F.col("before") > 1, F.pmod(
                  F.xxhash64("row"), F.col("after") - F.col("before"))).otherwise(0)))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))

    in_order = Window.partitionBy("range").orderBy("key", "row")
    alike = Window.partitionBy("range", "key")
    placed = (ranged.withColumn("upto", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("number", F.row_number().over(in_order))
              .withColumn("together", F.sum("size").over(alike))
              .withColumn("start", F.min(F.col("upto") - F.col("size")).over(alike))
              .join(F.broadcast(offsets), "range"))
    whole = F.col("together") <= (largest or 0)
    middle = F.when(whole, F.col("start") + F.col("together") / 2).otherwise(F.col("upto") - F.col("size") / 2)
    placed = stage(placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("number")).alias("number"),
        F.least(F.floor((F.col("bytes_before") + middle) * shards / (total or 1)), F.lit(shards - 1)).cast("int")
        .alias("shard")), "sharding", "placed")
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")))
