"""Time-window counts and per-window rankings.

Windows are [start, start + length) with starts on multiples of the slide
since the epoch, exactly Spark's ``window()``.  ``window_counts`` and
``pane_counts`` work on batch and streaming input; sliding counts from panes and
rankings need the finished counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_counts(df: DataFrame, time_col: str, length: str, slide: str, keys: list[Column | str],
                  watermark: str | None = None) -> DataFrame:
    """window_start, window_end, keys..., count of rows per sliding window and key."""
    src = df.withWatermark(time_col, watermark) if watermark else df
    w = F.window(F.col(time_col), length, slide)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    agg = src.groupBy(w.alias("w"), *key_cols).agg(F.count(F.lit(1)).alias("count"))
    names = [c for c in agg.columns if c not in ("w", "count")]
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *names, "count")


def pane_counts(df: DataFrame, time_col: str, pane_seconds: int, keys: list[str]) -> DataFrame:
    """pane_start, keys..., count of rows per pane (a window that doesn't overlap others) and key."""
    return (df.groupBy(F.window(time_col, f"{pane_seconds} seconds").alias("pane"), *keys)
            .agg(F.count(F.lit(1)).alias("count")).select(F.col("pane.start").alias("pane_start"), *keys, "count"))


def sliding_counts(panes: DataFrame, keys: list[str], length_seconds: int, slide_seconds: int,
                   zeros: bool = False) -> DataFrame:
    """window_start, window_end, keys..., count of sliding windows, from counts of panes as long as the slide.

    A pane adds its count to the first window that reaches it and takes it away from the first that has left it
    behind; the running sum of these changes is the count of every window in between.  So the work grows with the
    panes and the result, whatever the windows' length.  Pane counts may come in parts, as several batches log them.

    Windows without rows are left out.  With ``zeros``, a key stays listed with count 0 from its first window up to
    the latest window of any key."""
    if length_seconds % slide_seconds:
        raise ValueError("a window's length must be a multiple of its slide")
    starts = panes.select(F.unix_seconds("pane_start").alias("_start"), *keys, "count")
    changes = (starts.select(*keys, F.inline(F.array(
                   F.struct((F.col("_start") + slide_seconds).alias("_end"), F.col("count").alias("_change")),
                   F.struct((F.col("_start") + length_seconds + slide_seconds).alias("_end"), (-F.col("count")).alias("_change")))))
               .groupBy(*keys, "_end").agg(F.sum("_change").alias("_change")))
    by_end = Window.partitionBy(*keys).orderBy("_end")
    after = F.lead("_end").over(by_end)
    if zeros:
        latest = starts.agg(F.max("_start")).first()[0]
        after = F.coalesce(after, F.lit((latest or 0) + length_seconds + slide_seconds))
    steps = changes.select(*keys, "_end", F.sum("_change").over(by_end).alias("count"), after.alias("_after"))
    listed = steps.where(F.col("_end") < F.col("_after"))
    if not zeros:
        listed = listed.where(F.col("count") > 0)
    ends = F.sequence("_end", F.col("_after") - slide_seconds, F.lit(slide_seconds))
    return (listed.select(*keys, "count", F.explode(ends).alias("_end"))
            .select(F.timestamp_seconds(F.col("_end") - length_seconds).alias("window_start"),
                    F.timestamp_seconds("_end").alias("window_end"), *keys, "count"))


def top_per_window(counts: DataFrame, window_col: str, key: str, k: int) -> DataFrame:
    """Rank keys within each window by count descending, then key ascending; keep
    ranks 1..k.  Catalyst plans the ``row_number() <= k`` filter as a
    WindowGroupLimit, so each task keeps only k rows per window before the sort."""
    w = Window.partitionBy(window_col).orderBy(F.desc("count"), F.asc(key))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags of a text: '#' followed by a maximal run of
    Unicode letters, decimal digits or underscores."""
    tags = F.regexp_extract_all(text, F.lit(r"(?U)#([\p{L}\p{Nd}_]+)"), 1)
    return F.array_distinct(F.transform(tags, lambda t: F.lower(t)))
