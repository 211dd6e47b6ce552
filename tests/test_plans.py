"""Physical-plan checks: the operators Spark picks for the jobs' key steps."""

from pyspark.sql import functions as F

from starpost.operators import posts as P
from starpost.operators import ratings as R
from starpost.operators import windows as W
from starpost.plans import ratings as PR
from starpost.sources import reviews as V
from starpost.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_typing_stays_in_the_jvm(spark, sf001):
    p = plan(R.mean_ratings(V.review_keys(read_table(spark, sf001, "review_lines"))))
    assert "EvalPython" not in p
    assert "partial_avg" in p
    assert "ReadSchema: struct<line:string>" in p or "struct<line:string>" in p


def test_untitled_drop_is_an_inner_join(spark, sf001):
    rated = R.rated_products(PR.entries_from(spark, sf001), PR.means_from(spark, sf001), "drop")
    p = plan(rated)
    assert "FullOuter" not in p and "Inner" in p


def test_top_k_has_no_global_sort(spark, sf001):
    rated = R.rated_products(PR.entries_from(spark, sf001), PR.means_from(spark, sf001), "drop")
    p = plan(R.first_ranked(R.search_like(rated, "widget"), 20, [F.asc("prod_id")]))
    assert "TakeOrderedAndProject" in p
    assert "rangepartitioning" not in p.lower()


def test_per_window_top_k_limits_each_window(spark):
    counts = spark.createDataFrame([(1, "a", 3), (1, "b", 2)], "window_end int, screen_name string, count bigint")
    p = plan(W.top_per_window(counts, "window_end", "screen_name", 10))
    assert "WindowGroupLimit" in p


def test_watch_list_is_broadcast_and_filters_reach_the_scan(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    p = plan(P.watched_author_posts(posts, read_table(spark, sf001, "watchlist")))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "PushedFilters: [IsNotNull(user.id_str)" in p or "IsNotNull(created_at)" in p
    p = plan(P.replies(read_table(spark, sf001, "posts")))
    assert "PushedFilters: [IsNotNull(in_reply_to_status_id)]" in p
    assert "lang" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_parsed_lines_are_parsed_once(spark, sf001):
    p = plan(V.valid_reviews(read_table(spark, sf001, "review_lines")))
    assert p.count("parseJson") == 1
