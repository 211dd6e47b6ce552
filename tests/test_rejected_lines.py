"""Jobs decode only what they need and copy only what they reject.  Input lines are made up for these tests."""

import glob

from starpost.plans import ratings
from starpost.sinks.files import read_csv
from starpost.sources import reviews as V

REVIEWS = ['{"asin": "A1", "overall": 4.0}', '{"asin": "A2", "overall": 2}', "no json", " "]
CATALOG = ["{'asin': 'A1', 'title': 'one\\ntwo, \"three\"'}", "{'asin': 'A2', 'title': ''}", "no literal"]


def tables(spark, folder):
    for name, texts in (("review_lines", REVIEWS), ("catalog_lines", CATALOG)):
        rows = [(i, "f", text) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, "line_id long, file_name string, line string").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_votes_per_star_never_decode_review_texts(spark, sf0001):
    plan = ratings.helpfulness_by_star(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "$.helpful" in plan and "reviewText" not in plan and "$.summary" not in plan


def test_only_rejected_lines_are_set_aside(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ratings, "work_path", lambda spark, job: f"{tmp_path}/work-{job}")
    base = tables(spark, tmp_path / "in")
    assert {r.asin for r in ratings.review_scan_typed(spark, base).collect()} == {"A1", "A2"}
    assert {r.prod_id for r in ratings.catalog_parse(spark, base).collect()} == {"A1", "A2"}
    for job, line, reason, status in (("review_scan_typed", "no json", "bad_json", "status"),
                                      ("catalog_parse", "no literal", "not_a_literal", "reason")):
        assert glob.glob(f"{tmp_path}/work-{job}/*") == [f"{tmp_path}/work-{job}/lines"]
        kept = spark.read.parquet(f"{tmp_path}/work-{job}/lines")
        assert [tuple(r) for r in kept.where("outcome = 'rejected'").select("line", status).collect()] == [(line, reason)]
        assert [r.line for r in kept.where("outcome = 'accepted'").select("line").collect()] == [None, None]


def test_one_pass_gives_reviews_and_rejects(spark, tmp_path):
    lines = spark.read.parquet(f"{tables(spark, tmp_path / 'in')}/review_lines.parquet")
    plan = V.review_outcomes(lines, ["asin", "overall"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    reviews, rejects = ratings.reviews_and_rejects(lines, str(tmp_path / "split"), ["asin", "overall"])
    assert sorted((r.line_id, r.asin, r.overall) for r in reviews.collect()) == [(0, "A1", 4.0), (1, "A2", 2.0)]
    assert [tuple(r) for r in rejects.collect()] == [(2, "f", "bad_json", "no json")]
    assert "PartitionFilters: [isnotnull(outcome" in reviews._jdf.queryExecution().executedPlan().toString()


def test_csv_export_has_one_line_per_product(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ratings, "work_path", lambda spark, job: f"{tmp_path}/work-{job}")
    lines = [r.line for r in ratings.rated_products_csv_export(spark, tables(spark, tmp_path / "in")).collect()]
    assert len(lines) == 2
    expected = [("A1", 'one\ntwo, "three"', 4.0), ("A2", "", 2.0)]
    out = f"{tmp_path}/work-rated_products_csv_export/prodname_avg_rating"
    assert sorted(map(tuple, read_csv(spark, out).collect())) == expected
