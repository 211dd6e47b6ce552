"""Odd input lines, each beside a good one: all are made up for these tests."""

from starpost.functions.pyliteral import dict_fields
from starpost.sinks.files import read_csv, write_csv
from starpost.sources.reviews import classify_review_lines

GOOD = '{"asin": "A1", "overall": 5.0, "unixReviewTime": 1400000000}'


def lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")


def test_text_after_a_review_makes_it_invalid(spark):
    odd = [GOOD, GOOD + GOOD, GOOD + " junk }", GOOD + ',"end",{}', "[" + GOOD + "]", GOOD[:-1]]
    got = {r.line_id: r.status for r in classify_review_lines(lines(spark, *odd)).collect()}
    assert got == {0: "valid", 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json"}


def test_impossible_review_times_become_null(spark):
    odd = [GOOD, GOOD.replace("1400000000", "9000000000000000000")]
    got = {r.line_id: (r.status, r.review_ts is None) for r in classify_review_lines(lines(spark, *odd)).collect()}
    assert got == {0: ("valid", False), 1: ("valid", True)}


def test_surrogate_escapes_decode(spark):
    df = lines(spark, r"{'title': 'a 😀'}", r"{'title': 'b \ud83d'}", "{'title': 'c'}")
    got = df.select("line_id", dict_fields("line", ["title"]).alias("d")).select("line_id", "d.*").toPandas()
    texts = got.astype(str).agg(" ".join, axis=1)
    assert "a \U0001f600" in texts[0] and "b �" in texts[1] and "c" in texts[2]


def test_line_ends_in_titles_survive_csv(spark, tmp_path):
    rows = [("A1", "one\rtwo", 4.0), ("A2", "one\ntwo", 3.0), ("A3", "one\r\ntwo", 2.0), ("A4", "plain", 1.0)]
    write_csv(spark.createDataFrame(rows, "prod_id string, name string, rating double"), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out")).collect())) == rows
