"""Declared schemas of the input tables and of the records built from them.

Nothing is inferred: every reader passes one of these, so a file that drifts
fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("screen_name", T.StringType()),
])

RETWEETED_STATUS = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
])

# Raw post documents as delivered by the social stream (one row per delivery).
POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("user", USER),
    T.StructField("text", T.StringType()),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_screen_name", T.StringType()),
    T.StructField("in_reply_to_user_id_str", T.StringType()),
    T.StructField("lang", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
    T.StructField("followers", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("added_ts", T.TimestampType()),
])

POST_TEXTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_ts", T.TimestampType()),
])

RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Message-queue records, shaped like the Kafka source's rows.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TABLES = {
    "posts": POSTS,
    "accounts": ACCOUNTS,
    "watchlist": WATCHLIST,
    "post_texts": POST_TEXTS,
    "review_lines": RAW_LINES,
    "catalog_lines": RAW_LINES,
    "export_lines": EXPORT_LINES,
    "topic_records": TOPIC_RECORDS,
}

# Typed rows of a rated-products CSV file.
RATED_PRODUCT = T.StructType([
    T.StructField("prod_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

MEAN_RATING = T.StructType([
    T.StructField("prod_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])
