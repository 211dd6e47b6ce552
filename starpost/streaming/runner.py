"""Start, drain and stop streaming queries; log and snapshot sinks."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch"


def run(stream: DataFrame, checkpoint: str, output_mode: str,
        foreach_batch: Callable[[DataFrame, int], None] | None = None,
        sink_format: str | None = None, sink_options: dict | None = None,
        available_now: bool = True, trigger_interval: str | None = None,
        query_name: str | None = None, timeout_seconds: float | None = None,
        wait: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Run ``stream`` with its state in ``checkpoint``.

    ``available_now`` processes everything present and returns once the
    query has stopped (with ``wait=False`` it returns at once; pass the query
    to ``finish``).  Otherwise the query is started with a processing-time
    trigger (``trigger_interval``) and returned still running.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif sink_format:
        writer = writer.format(sink_format)
        for k, v in (sink_options or {}).items():
            writer = writer.option(k, v)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        return finish(query, timeout_seconds) if wait else query
    return writer.trigger(processingTime=trigger_interval or "30 seconds").start()


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a drained replay to stop and surface its failure, if any."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def partial_sink(path: str, combine: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that logs ``combine`` of each micro-batch, such as its counts, in a folder of its own.

    Readers combine the log again, so a row counts in whichever batch it
    arrives, however late, and no state has to expire.  A retried batch replaces its folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        combine(batch).write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))
    return write


def pane_sink(path: str, combine: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that logs ``combine`` of each micro-batch, its counts by ``pane_start``, in folders by hour.

    Readers add up what several batches logged for a pane, so a row counts however late it arrives.  A retried batch
    replaces its own files.  Whoever wants a few panes reads the folders of their hours only."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (combine(batch).withColumn("hour", F.floor(F.unix_seconds("pane_start") / 3600)).withColumn(BATCH_COL, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", BATCH_COL).parquet(path))
    return write


def read_panes(spark: SparkSession, path: str, keys: str, first_second: int | None = None,
               last_second: int | None = None) -> DataFrame:
    """``pane_start``, the key columns (``keys`` declares them) and ``count`` as logged by ``pane_sink``.

    With ``first_second`` and ``last_second`` (since 1970; the log must have a pane of that last hour), only panes
    that start between them are read, from the folders of their hours."""
    reader = spark.read.schema(f"pane_start timestamp, {keys}, count long, hour long, {BATCH_COL} long")
    if first_second is None:
        return reader.parquet(path).drop("hour", BATCH_COL)
    hours = ",".join(str(h) for h in range(first_second // 3600, last_second // 3600 + 1))
    return (reader.option("basePath", path).parquet(f"{path}/hour={{{hours}}}").drop("hour", BATCH_COL)
            .where(F.unix_seconds("pane_start").between(first_second, last_second)))


def snapshot_sink(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete-mode output: every trigger replaces the snapshot under ``path``.

    Triggers take turns writing to two folders, and each is marked complete only after its last row.  A write cut
    short therefore never harms the snapshot before it.  Read with ``read_json_snapshot`` or
    from the folder that ``complete_snapshot`` names."""
    def write(batch: DataFrame, batch_id: int) -> None:
        turn = batch_id % 2
        batch.write.mode("overwrite").format(fmt).save(os.path.join(path, f"snapshot_{turn}"))
        mark = batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(turn).alias("turn"))
        mark.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, f"complete_{turn}"))
    return write


def complete_snapshot(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete snapshot under ``path``."""
    marks = spark.read.schema("batch long, turn int").parquet(os.path.join(path, "complete_*"))
    return os.path.join(path, f"snapshot_{marks.agg(F.max_by('turn', 'batch')).first()[0]}")


def read_json_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete JSON snapshot, read with a declared schema; malformed lines are dropped."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(complete_snapshot(spark, path))


def run_for(query: StreamingQuery, seconds: float | None) -> StreamingQuery:
    """Let a live query run for ``seconds`` (None: until it has read everything
    delivered so far), then stop it between triggers so its sinks hold a complete result."""
    if seconds is None:
        query.processAllAvailable()
    else:
        query.awaitTermination(seconds)
    while query.isActive:
        if not query.status["isTriggerActive"]:
            query.stop()
        time.sleep(0.05)
    return query


def print_top(order: list, n: int = 10) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that prints the first ``n`` rows of each trigger's result by ``order``."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- trigger {batch_id}")
        batch.orderBy(*order).show(n, truncate=False)
    return show
