"""Approximate aggregates with bounded memory per group.

* distinct counts: DataSketches HLL (``hll_sketch_agg``), which stays in a
  compact list mode for small groups, so millions of small products cost
  little, and merges across partitions before the shuffle;
* medians: ``percentile_approx`` (Greenwald-Khanna style summary) with rank
  error 1/accuracy;
* most frequent keys: a frequent-items summary per group of keys, then exact
  counts of the few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.operators.ratings import first_ranked


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str, lg_config_k: int = 12) -> DataFrame:
    """key, estimated distinct non-null ``value`` count (relative error ~1.6% at k=12)."""
    return df.groupBy(key).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)), F.lit(0))
        .cast("bigint").alias(out))


def approx_median_per_key(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """key, exact row count ``reviews`` and an approximate median of ``value``
    (an actual value whose rank is within n/accuracy of the middle)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx(F.col(value), 0.5, accuracy).alias("median"))


def frequent_candidates(df: DataFrame, key: str, k: int, groups: int = 16, tracked: int = 10_000) -> DataFrame:
    """At most ``groups * (k + 1)`` keys, among which are the ``k`` most frequent ones but for a small error.

    Keys are spread over ``groups`` by hash.  Each group keeps a mergeable summary of its frequent items, whose size is
    bounded by ``tracked``.  A key may be missing only if it is ahead of the chosen ones by less than 3.5 / 16,384 of
    all rows.  If all keys are about equally rare a summary names none, so each group adds its smallest key."""
    name = "`" + key.replace("`", "``") + "`"
    return (df.where(F.col(name).isNotNull()).groupBy(F.pmod(F.xxhash64(name), F.lit(groups)).alias("part"))
            .agg(F.expr(f"approx_top_k({name}, {k}, {tracked})").alias("top"), F.min(name).alias("one"))
            .select(F.explode(F.array_distinct(F.array_append(F.col("top.item"), F.col("one")))).alias(key)))


def top_counts(df: DataFrame, key: str, k: int) -> DataFrame:
    """About the k most frequent keys with their exact counts, ranked 1..k (ties by key), in bounded memory.

    A first pass finds candidates (``frequent_candidates``) and a second counts only those, so neither keeps nor
    shuffles a row for every key."""
    candidates = frequent_candidates(df, key, k)
    counts = (df.join(F.broadcast(candidates), key, "left_semi")  # at most 16 * (k + 1) keys
              .groupBy(key).agg(F.count(F.lit(1)).alias("count_est")))
    return first_ranked(counts, k, [F.desc("count_est"), F.asc(key)])
