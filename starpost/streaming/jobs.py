"""Streaming jobs: the same operators as batch, run incrementally with state.

Each ``*_job`` function takes a streaming DataFrame (posts or topic records),
starts the query with its checkpoint and sink, and returns the query.  Finite
replays pass ``available_now=True`` and get back a stopped query whose sink
holds the final result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starpost.operators import posts as P
from starpost.operators import windows as W
from starpost.sinks.buckets import bucket_sink, read_buckets
from starpost.sinks.files import OUTCOME, outcome, read_split
from starpost.streaming import runner

WINDOW = ["window_start", "window_end"]


def watched_names(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Arrival time and screen name of watched authors' posts."""
    return P.authored_by_watched(posts, watchlist).select("ts", F.col("user.screen_name").alias("screen_name"))


def pane_counts_job(rows: DataFrame, time_col: str, pane_seconds: int, keys: list[str], log: str, checkpoint: str,
                    also=None, available_now: bool = True, trigger_interval: str = "30 seconds", wait: bool = True):
    """Count the rows of a stream in panes of ``pane_seconds``.

    Every micro-batch adds its own counts to the ``log``; ``also`` is called with each batch afterwards.  The log
    serves windows of any length that slide by a pane: see ``runner.read_panes`` and ``windows.sliding_counts``."""
    count = runner.pane_sink(log, lambda batch: W.pane_counts(batch, time_col, pane_seconds, keys))

    def write(batch, batch_id):
        batch.persist()
        count(batch, batch_id)
        also(batch, batch_id)
        batch.unpersist()

    return runner.run(rows, checkpoint, "append", foreach_batch=write if also else count, available_now=available_now,
                      trigger_interval=trigger_interval, wait=wait)


def event_time_counts_job(rows: DataFrame, time_col: str, length: str, slide: str, keys: list[str], allowed: str,
                          checkpoint: str, out: str, available_now: bool = True, trigger_interval: str = "30 seconds"):
    """Count rows in windows of the time when they happened, and append each window to ``out`` once it is closed.

    Spark closes a window, and forgets its state, when the latest time seen has passed its end by ``allowed``.  Rows
    for closed windows are dropped.  ``open_windows`` reads those that were still open when the job stopped."""
    counts = W.window_counts(rows, time_col, length, slide, keys, watermark=allowed)
    return append_job(counts, checkpoint, out, available_now, trigger_interval)


def open_windows(spark: SparkSession, checkpoint: str, keys: list[str]) -> DataFrame:
    """Windows that a stopped ``event_time_counts_job`` keeps in its state, with their counts so far."""
    state = counts_in_state(spark, checkpoint, ["window", *keys])
    return state.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "count")


def counts_in_state(spark: SparkSession, checkpoint: str, keys: list[str]) -> DataFrame:
    """Counts that a stopped counting job keeps in its state, by the ``keys`` of its grouping, in their order.

    So a final report needs no other output of the job than its checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    parts = state.schema["key"].dataType.names
    return state.select(*(F.col(f"key.`{part}`").alias(name) for part, name in zip(parts, keys, strict=True)), "value.count")


def running_counts(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """Count per payload since the start; never expires."""
    return payloads.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def running_counts_job(payloads: DataFrame, keys: list[str], checkpoint: str, table: str, also=None,
                       available_now: bool = True, trigger_interval: str = "60 seconds"):
    """Running counts in ``table`` (see ``sinks.buckets``); every trigger merges the payloads whose counts changed.

    ``also`` is called afterwards with all payloads and their counts."""
    counts = running_counts(payloads, keys)
    merge = bucket_sink(table, keys)

    def write(batch, batch_id):
        merge(batch, batch_id)
        if also:
            also(read_buckets(batch.sparkSession, table, counts.schema), batch_id)

    return runner.run(counts, checkpoint, "update", foreach_batch=write, available_now=available_now,
                      trigger_interval=trigger_interval)


def append_job(rows: DataFrame, checkpoint: str, path: str, available_now: bool = True,
               trigger_interval: str = "30 seconds"):
    """Append rows to a parquet folder (exactly-once through the file sink's log)."""
    return runner.run(rows, checkpoint, "append", sink_format="parquet", sink_options={"path": path},
                      available_now=available_now, trigger_interval=trigger_interval)


def split_job(rows: DataFrame, accepted: Column, checkpoint: str, path: str, available_now: bool = True,
              trigger_interval: str = "30 seconds"):
    """Append the rows of a stream to ``path``, with accepted and rejected ones in folders of their own.

    So each record is parsed once; ``accepted_stream`` goes on with those that passed."""
    return runner.run(rows.withColumn(OUTCOME, outcome(accepted)), checkpoint, "append", sink_format="parquet",
                      sink_options={"path": path}, available_now=available_now, trigger_interval=trigger_interval,
                      partition_by=[OUTCOME])


def accepted_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream of the accepted rows that a ``split_job`` writes to ``path``."""
    return read_split(spark.readStream.schema(StructType([*schema.fields, StructField(OUTCOME, StringType())])).parquet(path))[0]
