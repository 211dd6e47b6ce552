"""Extraction from raw post documents (batch or streaming DataFrames).

Posts carry the author in ``user``, the original of a retweet in
``retweeted_status`` and the parent of a reply in ``in_reply_to_*``.  Every
function here is a projection, a filter or a join with a small static table,
so it runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def watched_ids(watchlist: DataFrame) -> DataFrame:
    """Distinct decimal texts of the watched account ids, as ``watched_id``."""
    return (watchlist.where(F.col("account_id").isNotNull())
            .select(F.col("account_id").cast("string").alias("watched_id")).distinct())


def has_author(posts: DataFrame) -> Column:
    """Author id, screen name and creation time are all present."""
    return (F.col("user.id_str").isNotNull() & F.col("user.screen_name").isNotNull()
            & F.col("created_at").isNotNull())


def authored_by_watched(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Posts with a complete author that a watched account wrote (retweets and
    replies included), via a semi-join with the checked-size watch list."""
    ids = watched_ids(watchlist)
    return (posts.where(has_author(posts))
            .join(ids, F.col("user.id_str") == F.col("watched_id"), "left_semi"))


def watched_author_posts(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """ts, id, author_id, screen_name of every watched-author post."""
    return authored_by_watched(posts, watchlist).select(
        "ts", "id", F.col("user.id_str").alias("author_id"), F.col("user.screen_name").alias("screen_name"))


def follow_filter(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Posts involving a watched account as author, retweeted author or
    replied-to author, with ``involvement`` naming the first that applies."""
    ids = watched_ids(watchlist)
    a = ids.select(F.col("watched_id").alias("_a"))
    r = ids.select(F.col("watched_id").alias("_r"))
    p = ids.select(F.col("watched_id").alias("_p"))
    joined = (posts
              .join(a, F.col("user.id_str") == F.col("_a"), "left")
              .join(r, F.col("retweeted_status.user.id_str") == F.col("_r"), "left")
              .join(p, F.col("in_reply_to_user_id_str") == F.col("_p"), "left"))
    involvement = (F.when(F.col("_a").isNotNull(), "author")
                   .when(F.col("_r").isNotNull(), "retweet")
                   .when(F.col("_p").isNotNull(), "reply"))
    return (joined.withColumn("involvement", involvement)
            .where(F.col("involvement").isNotNull())
            .select("id", "ts", F.col("user.id_str").alias("author_id"), "involvement"))


def without_deleted(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """``posts`` without those deleted at the source and without retweets that carry them.

    ``texts`` has a row with a null text for each deleted post.  Posts that it doesn't know stay, and so do replies."""
    gone = texts.where(F.col("text").isNull()).select(F.col("post_id").cast("string").alias("gone")).distinct()
    return (posts.join(gone, F.col("id").cast("string") == F.col("gone"), "left_anti")
            .join(gone, F.col("retweeted_status.id_str") == F.col("gone"), "left_anti"))


def is_retweet() -> Column:
    return F.col("retweeted_status").isNotNull() & F.col("retweeted_status.id_str").isNotNull()


def retweet_text() -> Column:
    """Full text of the original when present, else its (possibly cut) text."""
    return F.coalesce(F.col("retweeted_status.extended_tweet.full_text"), F.col("retweeted_status.text"))


def retweets(posts: DataFrame) -> DataFrame:
    """ts, post_id, screen_name, text of the original post of every retweet."""
    return posts.where(is_retweet()).select(
        "ts",
        F.col("retweeted_status.id_str").alias("post_id"),
        F.col("retweeted_status.user.screen_name").alias("screen_name"),
        retweet_text().alias("text"))


def replies(posts: DataFrame) -> DataFrame:
    """ts, post_id (parent id as exact decimal text), screen_name of every reply."""
    return posts.where(F.col("in_reply_to_status_id").isNotNull()).select(
        "ts",
        F.col("in_reply_to_status_id").cast("string").alias("post_id"),
        F.col("in_reply_to_screen_name").alias("screen_name"))


def classify_documents(posts: DataFrame) -> DataFrame:
    """Add ``class``: notice, missing_author, missing_created_at, retweet, reply or post."""
    cls = (F.when(F.col("id").isNull() & F.col("user").isNull(), "notice")
           .when(F.col("user").isNull() | F.col("user.id_str").isNull() | F.col("user.screen_name").isNull(),
                 "missing_author")
           .when(F.col("created_at").isNull(), "missing_created_at")
           .when(F.col("retweeted_status").isNotNull(), "retweet")
           .when(F.col("in_reply_to_status_id").isNotNull(), "reply")
           .otherwise("post"))
    return posts.withColumn("class", cls)


def screen_name_changes(posts: DataFrame) -> DataFrame:
    """Accounts seen under two or more screen names: one row per (author, name)
    with first and last time seen and the number of posts."""
    named = posts.where(F.col("user.id_str").isNotNull() & F.col("user.screen_name").isNotNull())
    per_name = named.groupBy(F.col("user.id_str").alias("author_id"),
                             F.col("user.screen_name").alias("screen_name")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("posts"))
    multi = (per_name.groupBy("author_id").agg(F.count(F.lit(1)).alias("_names"))
             .where(F.col("_names") >= 2).select("author_id"))
    return per_name.join(multi, "author_id", "left_semi")


def latest_screen_names(posts: DataFrame) -> DataFrame:
    """author_id, screen_name, last_seen_ts: the name on each account's latest
    post (ties: larger post id, then larger name)."""
    named = posts.where(F.col("user.id_str").isNotNull() & F.col("user.screen_name").isNotNull())
    order = F.struct("ts", F.col("id").alias("pid"), F.col("user.screen_name").alias("nm"))
    return named.groupBy(F.col("user.id_str").alias("author_id")).agg(
        F.max_by(F.col("user.screen_name"), order).alias("screen_name"),
        F.max("ts").alias("last_seen_ts"))


def account_profile_merge(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """All account columns, with screen_name as seen latest in the stream (else the
    stored one), last_seen_ts and ``changed``."""
    latest = latest_screen_names(posts)
    joined = accounts.withColumnRenamed("screen_name", "_old").join(
        latest, F.col("account_id").cast("string") == F.col("author_id"), "left")
    name = F.coalesce(F.col("screen_name"), F.col("_old"))
    others = [c for c in accounts.columns if c not in ("account_id", "screen_name")]
    return joined.select("account_id", name.alias("screen_name"), *others, "last_seen_ts",
                         (~name.eqNullSafe(F.col("_old"))).alias("changed"))


def account_reach(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Per account: posts written, retweets and replies received (zero when none).

    The three counts come from one pass: each post emits up to three
    (account, kind) pairs, which are pre-aggregated before the shuffle."""
    pairs = posts.select(F.explode(F.array(
        F.struct(F.col("user.id_str").alias("a"), F.lit(0).alias("k")),
        F.struct(F.col("retweeted_status.user.id_str").alias("a"), F.lit(1).alias("k")),
        F.struct(F.col("in_reply_to_user_id_str").alias("a"), F.lit(2).alias("k")))).alias("p"))
    counts = (pairs.where(F.col("p.a").isNotNull())
              .groupBy(F.col("p.a").alias("a"))
              .agg(F.count_if(F.col("p.k") == 0).alias("posts_written"),
                   F.count_if(F.col("p.k") == 1).alias("retweets_received"),
                   F.count_if(F.col("p.k") == 2).alias("replies_received")))
    joined = accounts.select("account_id", "screen_name").join(
        counts, F.col("account_id").cast("string") == F.col("a"), "left")
    return joined.select("account_id", "screen_name",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("posts_written", "retweets_received", "replies_received")])
