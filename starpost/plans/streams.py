"""Streaming jobs over the post stream and the message topics.

Each function replays the stored input as a stream (``availableNow``), keeps
its state in a checkpoint under the session's checkpoint folder, writes the
sink the job is meant to write, and returns the final result read back from
that sink.  The same job functions serve live sources when called with
``available_now=False``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.operators import posts as P
from starpost.operators import ratings as R
from starpost.operators import windows as W
from starpost.operators.responses import early_responses, response_marks
from starpost.session import work_path
from starpost.sinks import files as K
from starpost.sinks.buckets import read_buckets
from starpost.sources import topics as TP
from starpost.sources.tables import read_table, read_table_stream
from starpost.streaming import jobs, runner
from starpost.streaming.live import recent_counts_job


def _post_stream(spark: SparkSession, base: str) -> DataFrame:
    return read_table_stream(spark, base, "posts")


def _paths(spark: SparkSession, job: str) -> tuple[str, str, str]:
    root = work_path(spark, job)
    return root, os.path.join(root, "checkpoint"), os.path.join(root, "out")


# ---------------------------------------------------------------- sliding author counts

#: Seconds by which windows slide, and so the length of the panes that they are made of.
SLIDE = 30
ONE_MINUTE = ("60 seconds", f"{SLIDE} seconds")


def _log_author_panes(spark: SparkSession, base: str, log: str, checkpoint: str, also=None) -> DataFrame:
    """Log the watched authors' posts by pane, and return the log; windows of any length are read from it."""
    rows = jobs.watched_names(_post_stream(spark, base), read_table(spark, base, "watchlist"))
    jobs.pane_counts_job(rows, "ts", SLIDE, ["screen_name"], log, checkpoint, also=also)
    return runner.read_panes(spark, log, "screen_name string")


def author_activity_1m(spark: SparkSession, base: str) -> DataFrame:
    """Posts of each watched author in 60 s windows that slide by 30 s."""
    _, ckpt, out = _paths(spark, "author_activity_1m")
    return W.sliding_counts(_log_author_panes(spark, base, out, ckpt), ["screen_name"], 60, SLIDE)


def author_activity_10m(spark: SparkSession, base: str) -> DataFrame:
    """Posts of each watched author in 10-minute windows that slide by 30 s."""
    _, ckpt, out = _paths(spark, "author_activity_10m")
    return W.sliding_counts(_log_author_panes(spark, base, out, ckpt), ["screen_name"], 600, SLIDE)


def author_activity_10m_with_zeros(spark: SparkSession, base: str) -> DataFrame:
    """10-minute counts in which an author stays listed with 0 once no post is left in the window."""
    _, ckpt, out = _paths(spark, "author_activity_10m_with_zeros")
    return W.sliding_counts(_log_author_panes(spark, base, out, ckpt), ["screen_name"], 600, SLIDE, zeros=True)


def author_activity_live(posts_stream: DataFrame, watchlist: DataFrame, root: str, length_seconds: int = 600,
                         slide_seconds: int = SLIDE, trigger_interval: str = "30 seconds"):
    """Start the live listing of watched authors in the table ``root``/counts, and return the running query.

    Posts count from when they are read, and an author stays listed with 0 once none is left in the window, also if no
    other post arrives.  Each trigger prints ten of the authors whose counts changed.  Read the table with
    ``read_buckets`` and ``LIVE_COUNTS``."""
    rows = jobs.watched_names(posts_stream, watchlist)
    return recent_counts_job(rows, ["screen_name"], length_seconds, slide_seconds, os.path.join(root, "checkpoint"),
                             os.path.join(root, "counts"), also=runner.print_top([F.desc("count"), "screen_name"]),
                             trigger_interval=trigger_interval)


LIVE_COUNTS = "screen_name string, window_end timestamp, count long"


def latest_window_counts(spark: SparkSession, log: str, batch: DataFrame, length_seconds: int) -> DataFrame | None:
    """Counts by screen name in the newest window that ``batch`` touched, with what earlier batches logged for it.

    Only the window's own panes are read from the log, so a trigger costs the same however old the log is."""
    last = batch.agg(F.max(F.unix_seconds("ts"))).first()[0]
    if last is None:
        return None
    last -= last % SLIDE
    panes = runner.read_panes(spark, log, "screen_name string", last + SLIDE - length_seconds, last)
    return panes.groupBy("screen_name").agg(F.sum("count").alias("count"))


def author_activity_top10_per_window(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per 60 s window the k most active watched authors (count descending,
    then name).  Each trigger prints the top k of the window that begins with its newest post's pane or the one before."""
    _, ckpt, out = _paths(spark, "author_activity_top10")

    def show(batch: DataFrame, batch_id: int) -> None:
        counts = latest_window_counts(spark, out, batch, 60)
        if counts is not None:
            print(f"-- trigger {batch_id}: top {k} of the newest minute")
            counts.orderBy(F.desc("count"), "screen_name").show(k, truncate=False)

    counts = W.sliding_counts(_log_author_panes(spark, base, out, ckpt, also=show), ["screen_name"], 60, SLIDE)
    return W.top_per_window(counts, "window_end", "screen_name", k).select("window_end", "rank", "screen_name", "count")


def created_time(text: F.Column) -> F.Column:
    """Parse 'Mon Mar 02 14:00:07 +0000 2026'; the weekday is redundant and skipped."""
    return F.try_to_timestamp(F.substring(text, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))


def event_time_author_counts(posts_stream: DataFrame, watchlist: DataFrame, root: str,
                             allowed: str = "10 minutes") -> DataFrame:
    """Watched-author counts over 60 s windows of creation time (parsed from ``created_at``).

    A post that arrives after its windows were closed, ``allowed`` behind the newest creation time, is dropped.  The
    result holds the closed windows and those still open at the end.  Calling again with the same ``root`` resumes."""
    rows = P.authored_by_watched(posts_stream, watchlist).select(
        created_time(F.col("created_at")).alias("event_ts"), F.col("user.screen_name").alias("screen_name"))
    closed, checkpoint = os.path.join(root, "closed"), os.path.join(root, "checkpoint")
    jobs.event_time_counts_job(rows, "event_ts", *ONE_MINUTE, ["screen_name"], allowed, checkpoint, closed)
    spark = posts_stream.sparkSession
    schema = "window_start timestamp, window_end timestamp, screen_name string, count long"
    return spark.read.schema(schema).parquet(closed).unionByName(jobs.open_windows(spark, checkpoint, ["screen_name"]))


def approx_distinct_authors_per_window(spark: SparkSession, base: str, precision: int = 13) -> DataFrame:
    """Estimated distinct authors per 60 s window sliding by 30 s.  Every batch logs a
    sketch per window, and the sketches are merged on read; 2**13 registers err by about 1%."""
    _, ckpt, out = _paths(spark, "approx_distinct_authors")

    def sketches(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("ts", *ONE_MINUTE).alias("w"))
                .agg(F.hll_sketch_agg("user.id_str", precision).alias("authors"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "authors"))

    runner.run(_post_stream(spark, base).where(F.col("user.id_str").isNotNull()), ckpt, "append",
               foreach_batch=runner.partial_sink(out, sketches))
    return spark.read.parquet(out).groupBy(*jobs.WINDOW).agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_est"))


def hashtag_trends_10m(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k hashtags per 10-minute tumbling window; a post counts once per tag."""
    _, ckpt, out = _paths(spark, "hashtag_trends_10m")
    tags = _post_stream(spark, base).select("ts", F.explode(W.hashtags(F.col("text"))).alias("tag"))
    jobs.pane_counts_job(tags, "ts", 600, ["tag"], out, ckpt)
    final = (runner.read_panes(spark, out, "tag string").groupBy(F.col("pane_start").alias("window_start"), "tag")
             .agg(F.sum("count").alias("count")))
    return W.top_per_window(final, "window_start", "tag", k).select("window_start", "rank", "tag", "count")


def retweet_velocity_5m(spark: SparkSession, base: str) -> DataFrame:
    """Retweets of each original post per 5-minute tumbling window."""
    _, ckpt, out = _paths(spark, "retweet_velocity_5m")
    jobs.pane_counts_job(P.retweets(_post_stream(spark, base)), "ts", 300, ["post_id"], out, ckpt)
    return (runner.read_panes(spark, out, "post_id string").groupBy("pane_start", "post_id").agg(F.sum("count").alias("count"))
            .select(F.col("pane_start").alias("window_start"),
                    (F.col("pane_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"), "post_id", "count"))


# ---------------------------------------------------------------- running counts

RETWEET_KEYS = ["post_id", "screen_name", "text"]
REPLY_KEYS = ["post_id", "screen_name"]
RETWEET_COUNTS = "post_id string, screen_name string, text string, count long"
REPLY_COUNTS = "post_id string, screen_name string, count long"


def retweet_counts_job(spark: SparkSession, posts_stream: DataFrame, checkpoint: str, table: str) -> DataFrame:
    """Run the retweet running counts on ``posts_stream`` and return their table."""
    jobs.running_counts_job(P.retweets(posts_stream).select(*RETWEET_KEYS), RETWEET_KEYS, checkpoint, table)
    return read_buckets(spark, table, RETWEET_COUNTS)


def retweet_running_counts(spark: SparkSession, base: str) -> DataFrame:
    root, ckpt, out = _paths(spark, "retweet_running_counts")
    return retweet_counts_job(spark, _post_stream(spark, base), ckpt, out)


def retweet_ranking_job(posts_stream: DataFrame, root: str, trigger_interval: str = "60 seconds",
                        run_seconds: float | None = 1800) -> DataFrame:
    """Run the retweet counts live for ``run_seconds``, then return every payload ranked by its count.

    Each trigger brings the table under ``root`` up to date and prints the ten highest counts.  With ``run_seconds=None``
    the query stops once it has read everything delivered so far.  Calling again with the same ``root`` resumes."""
    order = [F.desc("count"), *_nulls_first(RETWEET_KEYS)]
    table = os.path.join(root, "counts")
    query = jobs.running_counts_job(
        P.retweets(posts_stream).select(*RETWEET_KEYS), RETWEET_KEYS, os.path.join(root, "checkpoint"), table,
        also=runner.print_top(order), available_now=False, trigger_interval=trigger_interval)
    runner.run_for(query, run_seconds)
    return R.ranked(read_buckets(posts_stream.sparkSession, table, RETWEET_COUNTS), order).select(
        "rank", *RETWEET_KEYS, "count")


def retweet_live_ranking(spark: SparkSession, base: str) -> DataFrame:
    """The live retweet job over the stored posts, stopped when all are counted."""
    return retweet_ranking_job(_post_stream(spark, base), work_path(spark, "retweet_live_ranking"),
                               trigger_interval="1 second", run_seconds=None)


def reply_counts_job(spark: SparkSession, posts_stream: DataFrame, checkpoint: str, table: str) -> DataFrame:
    jobs.running_counts_job(P.replies(posts_stream).select(*REPLY_KEYS), REPLY_KEYS, checkpoint, table)
    return read_buckets(spark, table, REPLY_COUNTS)


def reply_running_counts(spark: SparkSession, base: str) -> DataFrame:
    root, ckpt, out = _paths(spark, "reply_running_counts")
    return reply_counts_job(spark, _post_stream(spark, base), ckpt, out)


def _nulls_first(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def top_payloads(snapshot: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Ranks 1..k by count descending, then each key ascending with nulls first."""
    order = [F.desc("count")] + _nulls_first(keys)
    return R.first_ranked(snapshot, k, order).select("rank", *keys, "count")


def attach_texts(top: DataFrame, post_texts: DataFrame) -> DataFrame:
    """Add ``text`` from the post-text table for the chosen rows only.

    ``top`` is a bounded top-k result, so the text table is filtered by a
    broadcast of its ids and isn't shuffled.  A missing id or a null text gives
    a null ``text``."""
    ids = top.select(F.col("post_id").try_cast("bigint").alias("post_id")).distinct()
    hits = (post_texts.join(F.broadcast(ids), "post_id", "left_semi")
            .select(F.col("post_id").cast("string").alias("_pid"), F.col("text")))
    return top.join(hits, top["post_id"] == hits["_pid"], "left").drop("_pid")


def top_retweeted_posts(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most retweeted payloads; the stream is stopped before the snapshot
    (which stores counts) is read from the job's own folder."""
    snap = retweet_running_counts(spark, base)
    return top_payloads(snap, RETWEET_KEYS, k).select("rank", "post_id", "screen_name", "text", "count")


def top_replied_posts_with_text(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    snap = reply_running_counts(spark, base)
    top = top_payloads(snap, REPLY_KEYS, k)
    return attach_texts(top, read_table(spark, base, "post_texts")).select(
        "rank", "post_id", "screen_name", "count", "text")


# ---------------------------------------------------------------- dedup, sessions, joins

def dedup_posts_job(posts: DataFrame, root: str, table: str) -> DataFrame:
    """Deduplicate the post stream into the new folder ``table`` and return it: one row per post id with its first
    arrival time, that row's author and the number of copies.

    Each micro-batch logs one row per id it holds, and the table combines the log, so no id is emitted twice,
    late copies count, and no state grows with the ids.  Calling again with the same ``root`` resumes from its
    checkpoint and reads new deliveries only."""
    # Among copies that arrived at the same instant, one that names its author comes first.
    first = F.struct("ts", F.col("user.id_str").isNull().alias("no_author"), F.col("user.id_str").alias("author_id"))

    def arrivals(batch: DataFrame) -> DataFrame:
        return batch.groupBy("id").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))

    log = os.path.join(root, "arrivals")
    runner.run(posts.where(F.col("id").isNotNull()), os.path.join(root, "checkpoint"), "append",
               foreach_batch=runner.partial_sink(log, arrivals))
    merged = posts.sparkSession.read.parquet(log).groupBy("id").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"))
    merged.select("id", F.col("first.ts").alias("first_ts"), F.col("first.author_id").alias("author_id"),
                  "copies").write.parquet(table)
    return posts.sparkSession.read.parquet(table)


def post_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """One row per post id, however often and in whatever order it was delivered."""
    root = work_path(spark, "post_dedup_stream")
    return dedup_posts_job(_post_stream(spark, base), root, os.path.join(root, "posts"))


def log_responses(posts: DataFrame, root: str, available_now: bool = True) -> DataFrame:
    """Log what a post stream says about arrivals, replies and retweets, and return the log for ``early_responses``.

    Each micro-batch logs its own marks and readers combine them, so delivery in another order or in other batches gives
    the same result.  Calling again with the same ``root`` resumes.  With ``available_now=False`` the stream goes on, and the
    log can be read at any time, also to report posts whose time ran out while nothing arrived."""
    log = os.path.join(root, "marks")
    runner.run(posts, os.path.join(root, "checkpoint"), "append", foreach_batch=runner.partial_sink(log, response_marks),
               available_now=available_now)
    schema = "post_id long, ts timestamp, arrivals long, replies long, retweets long"
    posts.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(log, f"{runner.BATCH_COL}=-1"))
    return posts.sparkSession.read.schema(schema).parquet(log)


def post_early_response(spark: SparkSession, base: str) -> DataFrame:
    """Replies and retweets that each post draws in its first 30 minutes in the stream."""
    return early_responses(log_responses(_post_stream(spark, base), work_path(spark, "post_early_response")))


def busy_parents(posts: DataFrame, share: int = 1000) -> list[int]:
    """Ids of posts that drew more than one in ``share`` of all replies, so never more than ``share`` ids."""
    replies = posts.where(F.col("in_reply_to_status_id").isNotNull())
    counts = replies.groupBy("in_reply_to_status_id").agg(F.count(F.lit(1)).alias("n"))
    total = replies.count()
    return [r[0] for r in counts.where(F.col("n") * share > total).collect()]


def reply_parent_join(posts: DataFrame, busy: list[int], within: str = "30 minutes", lateness: str = "10 minutes",
                      salt_buckets: int = 8) -> DataFrame:
    """Stream-stream join of replies to parents that arrived at most ``within``
    before them.  State is kept for the interval plus ``lateness``.  Rows that a
    later trigger delivers further behind the newest one find no partner.

    The replies to ``busy`` parents are spread over ``salt_buckets`` tasks, and only those parents are copied to each."""
    def bucket(parent: str, spread: F.Column) -> F.Column:
        return F.when(F.col(parent).isin(busy), spread) if busy else F.lit(None)

    replies = (posts.where(F.col("in_reply_to_status_id").isNotNull())
               .select(F.col("id").alias("reply_id"), F.col("in_reply_to_status_id").alias("rp_parent"),
                       F.col("ts").alias("reply_ts"),
                       F.coalesce(bucket("in_reply_to_status_id", F.pmod(F.xxhash64("id", "ts"), F.lit(salt_buckets))),
                                  F.lit(0)).cast("long").alias("rp_salt"))
               .withWatermark("reply_ts", lateness))
    every = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    parents = (posts.where(F.col("id").isNotNull())
               .select(F.col("id").alias("parent_id"), F.col("ts").alias("parent_ts"),
                       F.explode(F.coalesce(bucket("id", every), F.array(F.lit(0))).cast("array<bigint>")).alias("p_salt"))
               .withWatermark("parent_ts", lateness))
    cond = ((F.col("rp_parent") == F.col("parent_id"))
            & (F.col("rp_salt") == F.col("p_salt"))
            & (F.col("reply_ts") >= F.col("parent_ts"))
            & (F.col("reply_ts") <= F.col("parent_ts") + F.expr(f"INTERVAL {within}")))
    return replies.join(parents, cond, "inner").select(
        "reply_id", "parent_id", "reply_ts", "parent_ts",
        ((F.unix_micros("reply_ts") - F.unix_micros("parent_ts")) / F.lit(1_000_000.0)).alias("delay_seconds"))


def reply_parent_stream_join(spark: SparkSession, base: str) -> DataFrame:
    """Each reply with its parent post, when the parent arrived in the 30 minutes before it."""
    _, ckpt, out = _paths(spark, "reply_parent_stream_join")
    busy = busy_parents(read_table(spark, base, "posts"))
    jobs.append_job(reply_parent_join(_post_stream(spark, base), busy), ckpt, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- topics

def _topic_stream(spark: SparkSession, base: str) -> DataFrame:
    return read_table_stream(spark, base, "topic_records")


def _accepted_records(spark: SparkSession, records: DataFrame, accepted: str, root: str) -> DataFrame:
    """Stream of the ``records`` whose column ``accepted`` is true; the others keep their raw value under ``root``.

    Records are decoded once: the first query writes both kinds, and the caller's query goes on from there."""
    raw = F.when(~F.col(accepted), F.col("value"))
    path = os.path.join(root, "records")
    split = records.withColumn("value", raw)
    jobs.split_job(split, F.col(accepted), os.path.join(root, "checkpoint_records"), path)
    return jobs.accepted_stream(spark, path, split.schema)


def topic_author_activity_1m(spark: SparkSession, base: str) -> DataFrame:
    """60 s sliding counts of screen names from the author topic, on record time.
    Records whose value is not UTF-8 are set aside."""
    root, ckpt, out = _paths(spark, "topic_author_activity_1m")
    good = _accepted_records(spark, TP.author_records(_topic_stream(spark, base)), "valid", root)
    jobs.pane_counts_job(good, "timestamp", SLIDE, ["screen_name"], out, ckpt)
    return W.sliding_counts(runner.read_panes(spark, out, "screen_name string"), ["screen_name"], 60, SLIDE)


def topic_message_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed payload rows of retweet and reply records; undecodable records are
    set aside with their coordinates and raw value."""
    recs = read_table(spark, base, "topic_records").where(F.col("topic").isin("retweets", "replies"))
    value = F.when(~F.col("decoded"), F.col("value"))  # kept only where it is rejected
    decoded, _ = K.split_rows(TP.decode_payloads(recs).withColumn("value", value), F.col("decoded"),
                              os.path.join(work_path(spark, "topic_message_decode"), "records"))
    text = F.when(F.col("topic") == "replies", F.lit(None).cast("string")).otherwise(F.col("text"))
    return decoded.select("topic", "partition", "offset", "timestamp", "post_id", "screen_name", text.alias("text"))


def _topic_payloads(spark: SparkSession, base: str, topic: str, root: str) -> DataFrame:
    recs = _topic_stream(spark, base).where(F.col("topic") == topic)
    return _accepted_records(spark, TP.decode_payloads(recs), "decoded", root)


def topic_retweet_top5(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    root, ckpt, out = _paths(spark, "topic_retweet_top5")
    payloads = _topic_payloads(spark, base, "retweets", root).select(*RETWEET_KEYS)
    jobs.running_counts_job(payloads, RETWEET_KEYS, ckpt, out)
    return top_payloads(read_buckets(spark, out, RETWEET_COUNTS), RETWEET_KEYS, k).select("rank", "post_id", "screen_name", "text", "count")


def topic_reply_top5_with_text(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    root, ckpt, out = _paths(spark, "topic_reply_top5")
    payloads = _topic_payloads(spark, base, "replies", root).select(*REPLY_KEYS)
    jobs.running_counts_job(payloads, REPLY_KEYS, ckpt, out)
    top = top_payloads(read_buckets(spark, out, REPLY_COUNTS), REPLY_KEYS, k)
    return attach_texts(top, read_table(spark, base, "post_texts")).select(
        "rank", "post_id", "screen_name", "count", "text")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)
# Window starts are whole multiples of the slide; a row at time t lies in the
# windows starting at floor(t / slide) * slide - i * slide for i < length / slide.

def _watched_window_counts_sql(length_s: int, slide_s: int = 30) -> str:
    n = length_s // slide_s
    return f"""
WITH w AS (SELECT DISTINCT CAST(account_id AS VARCHAR) AS a FROM watchlist WHERE account_id IS NOT NULL),
k AS (
  SELECT ts, "user".screen_name AS screen_name FROM posts
  WHERE "user".id_str IS NOT NULL AND "user".screen_name IS NOT NULL AND created_at IS NOT NULL
    AND "user".id_str IN (SELECT a FROM w)),
e AS (SELECT screen_name, (epoch_us(ts) // {slide_s * 1_000_000}) * {slide_s * 1_000_000} - i * {slide_s * 1_000_000} AS s
      FROM k, range(0, {n}) r(i))
SELECT to_timestamp(s // 1000000) AS window_start, to_timestamp(s // 1000000 + {length_s}) AS window_end,
       screen_name, count(*) AS count
FROM e GROUP BY ALL
"""


WATCHED_AUTHOR_COUNTS_1M_SQL = _watched_window_counts_sql(60)
WATCHED_AUTHOR_COUNTS_10M_SQL = _watched_window_counts_sql(600)

RETWEET_PAYLOAD_COUNTS_SQL = """
SELECT retweeted_status.id_str AS post_id, retweeted_status."user".screen_name AS screen_name,
       coalesce(retweeted_status.extended_tweet.full_text, retweeted_status."text") AS "text", count(*) AS count
FROM posts WHERE retweeted_status IS NOT NULL AND retweeted_status.id_str IS NOT NULL
GROUP BY ALL
"""

RETWEET_RANKING_SQL = "WITH c AS (" + RETWEET_PAYLOAD_COUNTS_SQL + """)
SELECT row_number() OVER (ORDER BY count DESC, post_id ASC NULLS FIRST, screen_name ASC NULLS FIRST,
                                   "text" ASC NULLS FIRST) AS rank, post_id, screen_name, "text", count FROM c
"""

TOP5_RETWEETED_SQL = "WITH c AS (" + RETWEET_PAYLOAD_COUNTS_SQL + """)
SELECT CAST(rank AS INTEGER) AS rank, post_id, screen_name, "text", count FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, post_id ASC NULLS FIRST, screen_name ASC NULLS FIRST,
                                        "text" ASC NULLS FIRST) AS rank FROM c)
WHERE rank <= 5
"""

REPLY_PAYLOAD_COUNTS_SQL = """
SELECT CAST(in_reply_to_status_id AS VARCHAR) AS post_id, in_reply_to_screen_name AS screen_name, count(*) AS count
FROM posts WHERE in_reply_to_status_id IS NOT NULL GROUP BY ALL
"""

TOP5_REPLIED_WITH_TEXT_SQL = "WITH c AS (" + REPLY_PAYLOAD_COUNTS_SQL + """),
top AS (SELECT *, row_number() OVER (ORDER BY count DESC, post_id ASC NULLS FIRST, screen_name ASC NULLS FIRST) AS rank
        FROM c)
SELECT CAST(t.rank AS INTEGER) AS rank, t.post_id, t.screen_name, t.count, x."text" AS "text"
FROM top t LEFT JOIN post_texts x ON CAST(x.post_id AS VARCHAR) = t.post_id
WHERE t.rank <= 5
"""

RETWEETS_PER_5M_SQL = """
WITH r AS (SELECT (epoch_us(ts) // 300000000) * 300 AS s, retweeted_status.id_str AS post_id FROM posts
           WHERE retweeted_status IS NOT NULL AND retweeted_status.id_str IS NOT NULL)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 300) AS window_end, post_id, count(*) AS count
FROM r GROUP BY ALL
"""

FIRST_ARRIVALS_SQL = """
SELECT id, min(ts) AS first_ts, arg_min({'a': "user".id_str}, (ts, "user".id_str IS NULL)).a AS author_id,
       count(*) AS copies
FROM posts WHERE id IS NOT NULL GROUP BY id
"""

REPLY_PARENT_PAIRS_SQL = """
SELECT r.id AS reply_id, p.id AS parent_id, r.ts AS reply_ts, p.ts AS parent_ts,
       (epoch_us(r.ts) - epoch_us(p.ts)) / 1000000.0 AS delay_seconds
FROM posts r JOIN posts p
  ON p.id = r.in_reply_to_status_id AND r.ts >= p.ts AND r.ts <= p.ts + INTERVAL 30 MINUTE
WHERE r.in_reply_to_status_id IS NOT NULL AND p.id IS NOT NULL
"""

WATCHED_AUTHOR_TOP10_PER_WINDOW_SQL = "WITH c AS (" + WATCHED_AUTHOR_COUNTS_1M_SQL + """)
SELECT window_end, CAST(rank AS INTEGER) AS rank, screen_name, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, screen_name) AS rank FROM c)
WHERE rank <= 10
"""

WATCHED_AUTHOR_COUNTS_10M_WITH_ZEROS_SQL = "WITH c AS (" + WATCHED_AUTHOR_COUNTS_10M_SQL + """),
ends AS (SELECT screen_name, epoch_us(window_end) // 1000000 AS e, count FROM c),
first_end AS (SELECT screen_name, min(e) AS f FROM ends GROUP BY screen_name),
grid AS (SELECT screen_name, unnest(range(f, (SELECT max(e) FROM ends) + 30, 30)) AS e FROM first_end)
SELECT to_timestamp(g.e - 600) AS window_start, to_timestamp(g.e) AS window_end, g.screen_name,
       coalesce(n.count, 0) AS count
FROM grid g LEFT JOIN ends n ON n.screen_name = g.screen_name AND n.e = g.e
"""

HASHTAG_TOP10_PER_10M_SQL = r"""
WITH t AS (
  SELECT ts, list_distinct(list_transform(regexp_extract_all("text", '#([\p{L}\p{N}_]+)', 1), lambda x: lower(x))) AS tags
  FROM posts WHERE "text" IS NOT NULL),
e AS (SELECT (epoch_us(ts) // 600000000) * 600 AS s, unnest(tags) AS tag FROM t),
c AS (SELECT s, tag, count(*) AS count FROM e GROUP BY ALL)
SELECT to_timestamp(s) AS window_start, CAST(rank AS INTEGER) AS rank, tag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY count DESC, tag) AS rank FROM c)
WHERE rank <= 10
"""

EARLY_RESPONSES_SQL = """
WITH a AS (SELECT id, min(ts) AS arrived_ts FROM posts WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT CAST(in_reply_to_status_id AS VARCHAR) AS post, ts, 1 AS reply, 0 AS retweet FROM posts
      UNION ALL SELECT retweeted_status.id_str, ts, 0, 1 FROM posts)
SELECT id AS post_id, arrived_ts, CAST(coalesce(sum(reply), 0) AS BIGINT) AS replies,
       CAST(coalesce(sum(retweet), 0) AS BIGINT) AS retweets, min(ts) AS first_response_ts
FROM a LEFT JOIN r ON post = CAST(id AS VARCHAR) AND ts BETWEEN arrived_ts AND arrived_ts + INTERVAL 30 MINUTES
GROUP BY id, arrived_ts
"""
