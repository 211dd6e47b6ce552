"""Batch jobs over the post table: extraction, messages, validation and account views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.operators import posts as P
from starpost.operators.responses import audience_overlap
from starpost.operators.upsert import upsert
from starpost.session import stage, work_path
from starpost.sinks import files as K
from starpost.sinks import topics as M
from starpost.sources.tables import read_table


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "posts")


def posts_follow_filter(spark: SparkSession, base: str) -> DataFrame:
    return P.follow_filter(_posts(spark, base), read_table(spark, base, "watchlist"))


def watched_author_posts(spark: SparkSession, base: str) -> DataFrame:
    return P.watched_author_posts(_posts(spark, base), read_table(spark, base, "watchlist"))


def retweet_extract(spark: SparkSession, base: str) -> DataFrame:
    return P.retweets(_posts(spark, base))


def reply_extract(spark: SparkSession, base: str) -> DataFrame:
    return P.replies(_posts(spark, base))


def _publish(spark: SparkSession, messages: DataFrame, topic: str) -> DataFrame:
    path = M.publish_folder(messages, work_path(spark, f"topic_{topic}"), topic)
    return spark.read.parquet(path)


def author_messages(spark: SparkSession, base: str) -> DataFrame:
    """One message per watched-author post; value is the bare UTF-8 screen name."""
    kept = P.authored_by_watched(_posts(spark, base), read_table(spark, base, "watchlist"))
    return _publish(spark, M.to_messages(kept, F.col("user.screen_name")), "authors")


def retweet_messages(spark: SparkSession, base: str) -> DataFrame:
    """One JSON message per retweet: screenName, idTweet (string), textTweet."""
    rt = P.retweets(_posts(spark, base))
    body = F.to_json(F.struct(F.col("screen_name").alias("screenName"), F.col("post_id").alias("idTweet"),
                              F.col("text").alias("textTweet")), {"ignoreNullFields": "false"})
    return _publish(spark, M.to_messages(rt, body), "retweets")


def reply_messages(spark: SparkSession, base: str) -> DataFrame:
    """One JSON message per reply: idTweet (JSON integer, exact) and screenName."""
    rp = _posts(spark, base).where(F.col("in_reply_to_status_id").isNotNull())
    body = F.to_json(F.struct(F.col("in_reply_to_status_id").alias("idTweet"),
                              F.col("in_reply_to_screen_name").alias("screenName")),
                     {"ignoreNullFields": "false"})
    return _publish(spark, M.to_messages(rp, body), "replies")


def post_document_validation(spark: SparkSession, base: str) -> DataFrame:
    """Rows per document class; notices and incomplete documents are quarantined."""
    classified = P.classify_documents(_posts(spark, base))
    bad = classified.where(F.col("class").isin("notice", "missing_author", "missing_created_at"))
    K.write_quarantine(bad, os.path.join(work_path(spark, "post_document_validation"), "quarantine"))
    return classified.groupBy("class").agg(F.count(F.lit(1)).alias("rows"))


def screen_name_changes(spark: SparkSession, base: str) -> DataFrame:
    return P.screen_name_changes(_posts(spark, base))


def account_profile_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the latest stream screen names into a versioned account table,
    which keeps all columns of the accounts."""
    accounts = read_table(spark, base, "accounts")
    merged = P.account_profile_merge(accounts, _posts(spark, base))
    table = os.path.join(work_path(spark, "account_profile_merge"), "accounts")
    order = [F.col("last_seen_ts").isNotNull(), F.col("last_seen_ts")]
    return upsert(spark, table, merged, ["account_id"], order).select(
        "account_id", "screen_name", "last_seen_ts", "changed")


def account_reach(spark: SparkSession, base: str) -> DataFrame:
    return P.account_reach(read_table(spark, base, "accounts"), _posts(spark, base))


def deleted_posts_purge(spark: SparkSession, base: str) -> DataFrame:
    """Write the stored posts anew without deleted ones and their retweets, and list what was kept."""
    kept = stage(P.without_deleted(_posts(spark, base), read_table(spark, base, "post_texts")), "deleted_posts_purge", "posts")
    return kept.select("id", "ts", F.col("user.id_str").alias("author_id"), "text",
                       F.col("retweeted_status.id_str").alias("retweeted_id"))


def watched_audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How far every two watched accounts share the accounts that retweet or reply to them."""
    return audience_overlap(_posts(spark, base), read_table(spark, base, "watchlist"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

WATCHED_IDS_CTE = """
WITH w AS (SELECT DISTINCT CAST(account_id AS VARCHAR) AS a FROM watchlist WHERE account_id IS NOT NULL)
"""

KEPT_POSTS_SQL = """
WITH gone AS (SELECT CAST(post_id AS VARCHAR) AS g FROM post_texts WHERE text IS NULL AND post_id IS NOT NULL)
SELECT id, ts, "user".id_str AS author_id, text, retweeted_status.id_str AS retweeted_id
FROM posts
WHERE coalesce(CAST(id AS VARCHAR) NOT IN (SELECT g FROM gone), true)
  AND coalesce(retweeted_status.id_str NOT IN (SELECT g FROM gone), true)
"""

WATCHED_AUTHOR_POSTS_SQL = WATCHED_IDS_CTE + """
SELECT ts, id, "user".id_str AS author_id, "user".screen_name AS screen_name
FROM posts
WHERE "user".id_str IS NOT NULL AND "user".screen_name IS NOT NULL AND created_at IS NOT NULL
  AND "user".id_str IN (SELECT a FROM w)
"""

FOLLOWED_POSTS_SQL = WATCHED_IDS_CTE + """
SELECT id, ts, "user".id_str AS author_id,
       CASE WHEN "user".id_str IN (SELECT a FROM w) THEN 'author'
            WHEN retweeted_status."user".id_str IN (SELECT a FROM w) THEN 'retweet'
            ELSE 'reply' END AS involvement
FROM posts
WHERE "user".id_str IN (SELECT a FROM w)
   OR retweeted_status."user".id_str IN (SELECT a FROM w)
   OR in_reply_to_user_id_str IN (SELECT a FROM w)
"""

RETWEET_ORIGINALS_SQL = """
SELECT ts, retweeted_status.id_str AS post_id, retweeted_status."user".screen_name AS screen_name,
       coalesce(retweeted_status.extended_tweet.full_text, retweeted_status."text") AS "text"
FROM posts WHERE retweeted_status IS NOT NULL AND retweeted_status.id_str IS NOT NULL
"""

REPLY_PARENTS_SQL = """
SELECT ts, CAST(in_reply_to_status_id AS VARCHAR) AS post_id, in_reply_to_screen_name AS screen_name
FROM posts WHERE in_reply_to_status_id IS NOT NULL
"""

DOCUMENT_CLASS_COUNTS_SQL = """
SELECT class, count(*) AS "rows" FROM (
  SELECT CASE WHEN id IS NULL AND "user" IS NULL THEN 'notice'
              WHEN "user" IS NULL OR "user".id_str IS NULL OR "user".screen_name IS NULL THEN 'missing_author'
              WHEN created_at IS NULL THEN 'missing_created_at'
              WHEN retweeted_status IS NOT NULL THEN 'retweet'
              WHEN in_reply_to_status_id IS NOT NULL THEN 'reply'
              ELSE 'post' END AS class
  FROM posts) GROUP BY class
"""

SCREEN_NAME_HISTORY_SQL = """
WITH n AS (
  SELECT "user".id_str AS author_id, "user".screen_name AS screen_name, ts FROM posts
  WHERE "user".id_str IS NOT NULL AND "user".screen_name IS NOT NULL),
per AS (
  SELECT author_id, screen_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS posts FROM n GROUP BY ALL)
SELECT * FROM per WHERE author_id IN (SELECT author_id FROM per GROUP BY author_id HAVING count(*) >= 2)
"""

ACCOUNT_REACH_SQL = """
WITH w AS (SELECT "user".id_str AS k, count(*) AS c FROM posts GROUP BY 1),
r AS (SELECT retweeted_status."user".id_str AS k, count(*) AS c FROM posts GROUP BY 1),
q AS (SELECT in_reply_to_user_id_str AS k, count(*) AS c FROM posts GROUP BY 1)
SELECT a.account_id, a.screen_name, coalesce(w.c, 0) AS posts_written, coalesce(r.c, 0) AS retweets_received,
       coalesce(q.c, 0) AS replies_received
FROM accounts a
LEFT JOIN w ON w.k = CAST(a.account_id AS VARCHAR)
LEFT JOIN r ON r.k = CAST(a.account_id AS VARCHAR)
LEFT JOIN q ON q.k = CAST(a.account_id AS VARCHAR)
"""

LATEST_SCREEN_NAME_SQL = """
WITH n AS (
  SELECT "user".id_str AS k, "user".screen_name AS nm, ts,
         row_number() OVER (PARTITION BY "user".id_str ORDER BY ts DESC, id DESC NULLS LAST, "user".screen_name DESC) AS rn
  FROM posts WHERE "user".id_str IS NOT NULL AND "user".screen_name IS NOT NULL),
l AS (SELECT k, nm, ts FROM n WHERE rn = 1)
SELECT a.account_id, coalesce(l.nm, a.screen_name) AS screen_name, l.ts AS last_seen_ts,
       coalesce(l.nm, a.screen_name) IS DISTINCT FROM a.screen_name AS changed
FROM accounts a LEFT JOIN l ON l.k = CAST(a.account_id AS VARCHAR)
"""

AUDIENCE_OVERLAP_SQL = """
WITH r AS (SELECT "user".id_str AS m, unnest([retweeted_status."user".id_str, in_reply_to_user_id_str]) AS w FROM posts),
audience AS (SELECT DISTINCT account_id AS w, m FROM r JOIN watchlist ON r.w = CAST(account_id AS VARCHAR) WHERE m <> r.w),
pairs AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM watchlist a JOIN watchlist b ON a.account_id < b.account_id),
counts AS (
  SELECT a, b, (SELECT count(*) FROM audience WHERE w = a) AS n_a, (SELECT count(*) FROM audience WHERE w = b) AS n_b,
         (SELECT count(*) FROM audience x JOIN audience y USING (m) WHERE x.w = a AND y.w = b) AS n FROM pairs)
SELECT a AS account_a, b AS account_b, n_a AS audience_a, n_b AS audience_b, n AS shared,
       n / nullif(n_a + n_b - n, 0) AS overlap
FROM counts
"""
