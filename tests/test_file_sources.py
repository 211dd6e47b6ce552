"""Raw file sources: review files as lines, raw JSON post documents, JSON snapshots."""

import datetime as dt
import json

from pyspark.sql import functions as F

from starpost.operators import ratings as R
from starpost.sources import reviews as V
from starpost.sources.tables import parse_post_documents, read_line_files
from starpost.streaming.runner import read_json_snapshot, snapshot_sink


def test_review_files_to_means(spark, tmp_path):
    d = tmp_path / "reviews"
    d.mkdir()
    (d / "a.json").write_text('{"asin": "A1", "overall": 5.0}\n{"asin": "A1", "overall": 4}\n\nnot json\n')
    (d / "b.json").write_text('{"asin": "A2", "overall": 3.0}\n')
    lines = read_line_files(spark, str(d))
    assert lines.select("line_id").distinct().count() == 5
    means = {r.prod_id: r.rating for r in R.mean_ratings(V.review_keys(lines)).collect()}
    assert means == {"A1": 4.5, "A2": 3.0}


def test_raw_post_documents(spark):
    # A made-up raw document with an id above 2^53.
    doc = {"id": 9007199254740993, "created_at": "Mon Mar 02 14:00:07 +0000 2026",
           "user": {"id_str": "1", "screen_name": "alpha"}, "in_reply_to_status_id": 9007199254740995,
           "unknown": {"x": 1}}
    raw = spark.createDataFrame([(json.dumps(doc), dt.datetime(2026, 3, 2, 14, 0, 8))], "value string, timestamp timestamp")
    r = parse_post_documents(raw).collect()[0]
    assert r.id == 9007199254740993 and r.in_reply_to_status_id == 9007199254740995
    assert r.user.screen_name == "alpha" and r.retweeted_status is None and r.ts == dt.datetime(2026, 3, 2, 14, 0, 8)


def test_json_snapshot_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("1", "a", 2), ("2", None, 1)], "post_id string, screen_name string, count bigint")
    path = str(tmp_path / "snap")
    snapshot_sink(path, "json")(df, 0)
    snapshot_sink(path, "json")(df.where(F.col("post_id") == "1"), 1)
    schema = "post_id string, screen_name string, count bigint"
    assert [tuple(r) for r in read_json_snapshot(spark, path, schema).collect()] == [("1", "a", 2)]
    # The next write is cut short: the last complete snapshot still counts.
    df.write.mode("overwrite").json(path + "/snapshot_0")
    assert [tuple(r) for r in read_json_snapshot(spark, path, schema).collect()] == [("1", "a", 2)]


def test_file_chain_entry_points(spark, tmp_path):
    from starpost.plans import ratings as P
    (tmp_path / "reviews").mkdir()
    (tmp_path / "reviews" / "r.json").write_text(
        '{"asin": "A1", "overall": 5}\n{"asin": "A1", "overall": 4.0}\n{"asin": "A2", "overall": 2}\n{"asin": "A3"}\n')
    (tmp_path / "meta").mkdir()
    # Made-up catalog lines in Python literal syntax.
    (tmp_path / "meta" / "m.json").write_text(
        "{'asin': 'A1', 'title': 'Blue cable, 2 m'}\n{'asin': 'A2'}\n{'asin': 'A4', 'title': 'Hub'}\n")
    means = P.mean_rating_files(spark, str(tmp_path / "reviews"), str(tmp_path / "avg"), str(tmp_path / "bad"))
    assert sorted(map(tuple, means.collect())) == [("A1", 4.5), ("A2", 2.0)]
    rejected = spark.read.parquet(str(tmp_path / "bad")).where("outcome = 'rejected'")
    assert [(r.line, r.status) for r in rejected.collect()] == [('{"asin": "A3"}', "missing_overall")]
    rated = P.rated_products_files(spark, str(tmp_path / "meta"), str(tmp_path / "avg"), str(tmp_path / "rated"))
    assert sorted(map(tuple, rated.collect())) == [("A1", "Blue cable, 2 m", 4.5), ("A2", "", 2.0)]
    hits = P.title_search_files(spark, "BLUE (cable|hub)", str(tmp_path / "rated"))
    assert [r.prod_id for r in hits.collect()] == ["A1"]
    like = P.title_search_files(spark, "", str(tmp_path / "rated"), mode="like")
    assert [(r.rank, r.prod_id) for r in like.collect()] == [(1, "A1"), (2, "A2")]
    import pytest
    with pytest.raises(Exception):
        P.mean_rating_files(spark, str(tmp_path / "reviews"), str(tmp_path / "avg"))


def test_table_stream_reads_a_table_folder(spark, sf0001, tmp_path):
    from starpost.plans.streams import retweet_counts_job
    from starpost.sources.tables import read_table, read_table_stream
    base = tmp_path / "tables"
    read_table(spark, sf0001, "posts").write.parquet(str(base / "posts.parquet"))
    from_folder = retweet_counts_job(spark, read_table_stream(spark, str(base), "posts"),
                                     str(tmp_path / "c1"), str(tmp_path / "s1"))
    from_file = retweet_counts_job(spark, read_table_stream(spark, sf0001, "posts"),
                                   str(tmp_path / "c2"), str(tmp_path / "s2"))
    assert sorted(map(tuple, from_folder.collect()), key=repr) == sorted(map(tuple, from_file.collect()), key=repr)
    assert from_file.count() > 0
