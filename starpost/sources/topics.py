"""Message-queue records (Kafka-shaped rows: topic, partition, offset, key,
value, timestamp, timestampType).

Author records carry a bare UTF-8 screen name.  Retweet and reply records
carry a dict written either as JSON or as a Python literal; both encodings of
one payload decode to the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.functions import pyliteral as L

PAYLOAD_KEYS = ["idTweet", "screenName", "textTweet"]


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Stream of one Kafka topic (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def utf8_text(value_col: str = "value"):
    """The value as text when its bytes are valid UTF-8, else null."""
    raw = F.col(value_col).cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def author_records(records: DataFrame) -> DataFrame:
    """Author-topic records with ``valid`` (bytes are UTF-8) and ``screen_name``."""
    text = utf8_text()
    return records.where(F.col("topic") == "authors").select(
        "*", text.isNotNull().alias("valid"), text.alias("screen_name"))


def decode_payloads(records: DataFrame) -> DataFrame:
    """Add ``decoded``, ``error``, ``post_id``, ``screen_name``, ``text`` to each record.

    post_id is idTweet as exact decimal text (an integer) or as is (a string);
    screen_name and text are screenName / textTweet when they are strings.
    """
    text = utf8_text()
    staged = records.withColumn("_t", text)
    d = L.dict_fields(F.col("_t"), PAYLOAD_KEYS, allow_json=True)
    staged = staged.withColumn("_d", F.when(F.col("_t").isNotNull(), d))
    dc = F.col("_d")
    decoded = F.coalesce(dc["decoded"], F.lit(False))
    error = F.when(F.col("_t").isNull(), "invalid_utf8").otherwise(dc["error"])
    return staged.select(
        *records.columns,
        decoded.alias("decoded"),
        error.alias("error"),
        L.id_text_field(dc, "idTweet").alias("post_id"),
        L.string_field(dc, "screenName").alias("screen_name"),
        L.string_field(dc, "textTweet").alias("text"),
    )
