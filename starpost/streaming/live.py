"""Counts of what arrived lately, kept by key in state and brought down to zero by timers.

A live listing must change also when nothing arrives: a name whose posts have left the window is listed with 0.  Spark
wakes the key's state for that when its oldest rows leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from starpost.sinks.buckets import bucket_sink
from starpost.streaming import runner

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RecentCount(StatefulProcessor):
    """Count of a key's rows in the window that ends with the current pane; state is one number per pane.

    Emits the count with the window's end whenever rows arrive or leave.  A key without rows in the window keeps no state."""

    def __init__(self, keys: list[str], length_ms: int, slide_ms: int):
        self.result = Row(*keys, "window_end", "count")
        self.length, self.slide = length_ms, slide_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.panes = handle.getMapState("panes", "start long", "count long")

    def _current(self, key: tuple, now: int) -> Row:
        total = 0
        for (start,), (count,) in list(self.panes.iterator()):
            if start + self.length <= now:
                self.panes.removeKey((start,))
            else:
                total += count
        end = now - now % self.slide + self.slide
        return self.result(*key, pd.Timestamp(end, unit="ms", tz="UTC").to_pydatetime(), total)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        start = now - now % self.slide
        arrived = sum(row["count"] for row in rows)
        before = self.panes.getValue((start,))[0] if self.panes.containsKey((start,)) else 0
        self.panes.updateValue((start,), (before + arrived,))
        self.handle.registerTimer(start + self.length)
        yield self._current(key, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self._current(key, timerValues.getCurrentProcessingTimeInMs())


def _counted(keys: list[str]):
    """Count each task's rows before the shuffle, so that a busy key sends a few rows only."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby(keys, dropna=False).size().reset_index(name="count")
    return count


def recent_counts(rows: DataFrame, keys: list[str], length_seconds: int, slide_seconds: int) -> DataFrame:
    """Stream of keys..., window_end, count: how many rows of each key arrived in the current window, on every change.

    Windows are by the time of the trigger that reads a row, and slide by ``slide_seconds``."""
    if length_seconds % slide_seconds:
        raise ValueError("a window's length must be a multiple of its slide")
    rows = rows.select(*keys)
    counted = StructType([*rows.schema.fields, StructField("count", LongType())])
    result = StructType([*rows.schema.fields, StructField("window_end", TimestampType()), StructField("count", LongType())])
    return rows.mapInPandas(_counted(keys), counted).groupBy(*keys).transformWithState(
        RecentCount(keys, length_seconds * 1000, slide_seconds * 1000), result, "Update", "ProcessingTime")


def recent_counts_job(rows: DataFrame, keys: list[str], length_seconds: int, slide_seconds: int, checkpoint: str,
                      table: str, also=None, trigger_interval: str = "30 seconds"):
    """Keep the ``recent_counts`` of a live stream in ``table`` (see ``sinks.buckets``); returns the running query.

    ``also`` is called with each trigger's changes.  Keys stay listed with 0 once their rows have left the window."""
    merge = bucket_sink(table, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows that arrive and rows that leave in one trigger both report the same count.
        changes = batch.distinct().persist()
        merge(changes, batch_id)
        if also:
            also(changes, batch_id)
        changes.unpersist()

    # Timers need the RocksDB state store; a query keeps the store that it was started with.
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return runner.run(recent_counts(rows, keys, length_seconds, slide_seconds), checkpoint, "update",
                          foreach_batch=write, available_now=False, trigger_interval=trigger_interval)
    finally:
        conf.set(STATE_STORE, before)
