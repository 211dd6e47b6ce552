"""What posts set off: early replies and retweets, and the audiences of watched accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def response_marks(posts: DataFrame) -> DataFrame:
    """Numbers of arrivals, replies and retweets of each post at each time, as post_id, ts, arrivals, replies, retweets.

    Marks of several deliveries can be put together in any order."""
    retweeted = F.col("retweeted_status.id_str")
    number = retweeted.try_cast("bigint")
    about = {"arrivals": F.col("id"), "replies": F.col("in_reply_to_status_id"),
             "retweets": F.when(number.cast("string") == retweeted, number)}
    marks = F.array(*(F.struct(post.alias("post_id"), F.lit(kind).alias("kind")) for kind, post in about.items()))
    return (posts.select("ts", F.explode(marks).alias("mark")).where(F.col("mark.post_id").isNotNull())
            .groupBy(F.col("mark.post_id").alias("post_id"), "ts")
            .agg(*(F.count_if(F.col("mark.kind") == kind).alias(kind) for kind in about)))


def early_responses(marks: DataFrame, minutes: int = 30, as_of: datetime | None = None) -> DataFrame:
    """Replies and retweets that each post drew in its first ``minutes``, with the time of the first of them.

    Posts that drew none have zeros and no time.  With ``as_of``, only posts whose minutes were over by then are
    reported, whether or not anything arrived since.  ``marks`` are those of ``response_marks``."""
    length = minutes * 60
    arrived = marks.where(F.col("arrivals") > 0).groupBy("post_id").agg(F.min("ts").alias("arrived_ts"))
    end = F.col("arrived_ts") + F.make_dt_interval(mins=F.lit(minutes))
    if as_of is not None:
        arrived = arrived.where(end < F.lit(as_of))
    # A post's first minutes touch two cells of that length, and a busy post is spread over as many tasks as it has cells.
    cell = F.floor(F.unix_seconds("arrived_ts") / length)
    spread = arrived.select("post_id", "arrived_ts", F.explode(F.array(cell, cell + 1)).alias("cell"))
    drawn = (marks.where(F.col("replies") + F.col("retweets") > 0)
             .select("post_id", F.floor(F.unix_seconds("ts") / length).alias("cell"), "ts", "replies", "retweets"))
    early = F.col("ts").between(F.col("arrived_ts"), end)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(early, F.col(name))), F.lit(0)).alias(name)

    return (spread.join(drawn, ["post_id", "cell"], "left").groupBy("post_id", "arrived_ts")
            .agg(total("replies"), total("retweets"), F.min(F.when(early, F.col("ts"))).alias("first_response_ts")))


def _pairs(items: Column) -> Column:
    """Every two elements of a sorted array, the smaller one first."""
    return F.flatten(F.transform(items, lambda a, i: F.transform(
        F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("account_a"), b.alias("account_b")))))


def audience_overlap(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For every two watched accounts, how many accounts retweet or reply to each and to both.

    Members are first counted by the set of watched accounts that they respond to, so pairs are made for each set and not
    for each member.  The watch list is short by nature; its pairs are the result."""
    watched = watchlist.select("account_id").distinct()
    to = F.explode(F.array("retweeted_status.user.id_str", "in_reply_to_user_id_str")).alias("to")
    responses = posts.select(F.col("user.id_str").alias("member"), to).where(F.col("member") != F.col("to")).distinct()
    sets = (responses.join(watched, F.col("to") == F.col("account_id").cast("string"))
            .groupBy("member").agg(F.sort_array(F.collect_set("account_id")).alias("accounts"))
            .groupBy("accounts").agg(F.count(F.lit(1)).alias("members")))
    sizes = sets.select(F.explode("accounts").alias("account"), "members").groupBy("account").agg(F.sum("members").alias("size"))
    shared = (sets.select(F.explode(_pairs(F.col("accounts"))).alias("pair"), "members").groupBy("pair.account_a", "pair.account_b")
              .agg(F.sum("members").alias("shared")))
    pairs = watched.agg(F.sort_array(F.collect_set("account_id")).alias("all")).select(F.inline(_pairs(F.col("all"))))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("account").alias(f"account_{side}"), F.col("size").alias(f"audience_{side}")),
                           f"account_{side}", "left")
    a, b, both = (F.coalesce(c, F.lit(0)) for c in ("audience_a", "audience_b", "shared"))
    return pairs.join(shared, ["account_a", "account_b"], "left").select(
        "account_a", "account_b", a.alias("audience_a"), b.alias("audience_b"), both.alias("shared"),
        F.try_divide(both, a + b - both).alias("overlap"))
