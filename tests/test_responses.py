"""Early responses to posts, shared audiences, and reviewers who move in step."""

import datetime
import itertools
import random
import re
from collections import defaultdict

import pytest

from starpost.operators import responses as S
from starpost.operators import reviews as R
from starpost.plans import posts, reviews, streams
from tests.util import assert_same, duck, rows

POST = "id long, ts timestamp, in_reply_to_status_id long, retweeted_status struct<id_str string>"
NOON = datetime.datetime(2026, 3, 2, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (streams.post_early_response, streams.EARLY_RESPONSES_SQL),
    (posts.watched_audience_overlap, posts.AUDIENCE_OVERLAP_SQL),
    (reviews.reviewers_in_step, reviews.REVIEWERS_IN_STEP_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_expected_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql)


def at(minutes):
    return NOON + datetime.timedelta(minutes=minutes)


def test_batches_and_their_order_do_not_matter(spark, tmp_path):
    big = 2 ** 53 + 1
    data = [(1, at(0), None, None), (1, at(9), None, None), (2, at(30), 1, None), (3, at(31), 1, None), (big, at(5), None, ("1",)),
            (4, at(6), big, None), (5, at(7), None, (str(big),)), (6, at(8), None, ("01",)), (None, at(8), None, ("x",)), (7, at(-1), 1, None)]
    want = {1: (1, 1, at(5)), big: (1, 1, at(6))}
    inbox = str(tmp_path / "posts")
    spark.createDataFrame(data[:0], POST).write.parquet(inbox)
    for part in (data[6:], data[3:6], data[:3]):  # the responses come first
        spark.createDataFrame(part, POST).write.mode("append").parquet(inbox)
        log = streams.log_responses(spark.readStream.schema(POST).parquet(inbox), str(tmp_path / "work"))
    got = {r.post_id: tuple(r)[2:] for r in S.early_responses(log).collect()}
    assert got == {i: want.get(i, (0, 0, None)) for i in (1, 2, 3, 4, 5, 6, 7, big)}
    over = S.early_responses(log, as_of=at(35.5)).collect()
    assert {r.post_id for r in over} == {1, 7, big}  # their time is over though nothing arrived since


def test_audiences_without_members(spark):
    posts_ = spark.createDataFrame([], "user struct<id_str string>, retweeted_status struct<user struct<id_str string>>, "
                                       "in_reply_to_user_id_str string")
    watched = spark.createDataFrame([(3,), (1,), (1,), (2,)], "account_id long")
    got = S.audience_overlap(posts_, watched)
    assert rows(got.collect()) == [(1, 2, 0, 0, 0, None), (1, 3, 0, 0, 0, None), (2, 3, 0, 0, 0, None)]
    assert S.audience_overlap(posts_, watched.limit(0)).collect() == []


def in_step(data, days, least):
    met = defaultdict(set)
    for (a, p, s), (b, q, t) in itertools.product(data, data):
        if None not in (a, b, s, t) and a < b and p == q and abs(s - t) <= days * 86_400:
            met[a, b].add(p)
    return [(*pair, len(products)) for pair, products in met.items() if len(products) >= least]


@pytest.mark.parametrize("days,least", [(7, 2), (1, 1), (3, 4)])
def test_reviewers_in_step_equal_all_pairs(spark, days, least):
    """Made-up reviews: a product that nearly everybody rated, busy reviewers, times before 1970 and far ahead, missing values."""
    draw = random.Random(days)
    data = [(f"r{draw.randrange(25)}", f"p{min(draw.randrange(14), draw.randrange(14))}", draw.randrange(-20, 20) * 43_200)
            for _ in range(300)]
    data += [("r1", "far", 10 ** 17), ("r2", "far", 10 ** 17 + days * 86_400), ("r3", "far", 10 ** 17 + days * 86_400 + 1),
             (None, "p1", 0), ("r1", "p1", None)] + data[:20]
    df = spark.createDataFrame(data, "reviewer_id string, asin string, review_seconds long")
    assert rows(R.reviewers_in_step(df, days, least).collect()) == rows(in_step(set(data), days, least))
    assert R.reviewers_in_step(df.limit(0), days, least).collect() == []


def test_meetings_on_a_popular_product_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "COMPARISONS_PER_TASK", 100)
    data = [(f"r{i:02}", asin, i * 3_600) for i in range(60) for asin in ("hit", f"rare{i % 20}")]
    pairs = R.reviewers_in_step(spark.createDataFrame(data, "reviewer_id string, asin string, review_seconds long"))
    assert rows(pairs.collect()) == rows(in_step(set(data), 7, 2))
    plan = pairs._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(a#\d+, b#\d+, (\d+)\)", plan).group(1) == "76"  # 7,560 comparisons


def test_pairs_who_meet_on_too_few_products_are_dropped_before_grouping(spark):
    """Made-up reviews, some of them by reviewers who come back to a product."""
    data = [("a", "x", 0), ("a", "x", 90), ("b", "x", 50), ("b", "x", 95), ("a", "y", 0), ("b", "y", 9), ("c", "x", 7), ("c", "x", 8)]
    pairs = R.reviewers_in_step(spark.createDataFrame(data, "reviewer_id string, asin string, review_seconds long"))
    assert rows(pairs.collect()) == [("a", "b", 2)]
    assert not re.search(r"HashAggregate\(keys=\[a#\d+, b#\d+, product", pairs._jdf.queryExecution().toString())
