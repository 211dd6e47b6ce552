"""Message sinks: Kafka when a broker is available, or a folder acting as a topic.

Messages are rows of ``timestamp, key, value`` with binary key and value, the
shape Kafka's writer takes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, value: F.Column, time_col: str = "ts") -> DataFrame:
    """timestamp, key (null), value (UTF-8 bytes of ``value``)."""
    return df.select(F.col(time_col).alias("timestamp"),
                     F.lit(None).cast("binary").alias("key"),
                     F.encode(value, "UTF-8").alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Batch-publish messages to a Kafka topic (needs the Kafka connector)."""
    (messages.select("key", "value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def publish_folder(messages: DataFrame, topics_root: str, topic: str) -> str:
    """Append messages to ``<topics_root>/<topic>`` as parquet; returns the path."""
    path = os.path.join(topics_root, topic)
    messages.write.mode("append").parquet(path)
    return path
