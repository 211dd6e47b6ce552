"""Review and catalog decoding, mean ratings, joins and title search on small built inputs."""

import pytest
from pyspark.sql import functions as F

from starpost.operators import ratings as R
from starpost.sources import catalog as C
from starpost.sources import reviews as V

REVIEW_LINES = [
    '{"asin": "A1", "overall": 5.0, "note": "ignored"}',
    '{"asin": "A1", "overall": 4.0}',
    '  {"asin": "A1", "overall": 4}\t',
    '{"asin": "A2", "overall": 3.0}',
    '{"asin": "A3", "overall": 1.0}',
    '{"asin": "A3", "overall": 2.0}',
    '{"asin": "A4", "overall": 5.0}',
    '{"asin": "A9", "overall": 2.0}',
    "",
    '{"asin": "A1"}',
    '{"asin": "A1", "overall": "5"}',
    '{"asin": null, "overall": 3}',
    '{"asin": 7, "overall": 3}',
    '{"asin": "A1", "overall": 4',
    "[1, 2]",
]

# Made-up catalog lines in Python literal syntax, including the escapes and
# keywords a JSON parser rejects.
CATALOG_LINES = [
    "{'asin': 'A1', 'title': 'USB Cable', 'tags': [['x']]}",
    "{'asin': 'A2', 'title': 'Cable, HDMI'}",
    "{'asin': 'A3'}",
    "{'asin': 'A4', 'title': 'Kid\\'s 7\" Планшет', 'sale': True}",
    "{'asin': 'A5', 'title': 'Unrated\\xa0hub'}",
    "{'title': 'No id'}",
    "{u'asin': u'A6', 'title': None, 'price': 12}",
    "{'asin': 'A7', 'title': 'cut off",
    "{'asin': 'A8', 'title': true}",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, "f", line) for i, line in enumerate(lines)],
                                 "line_id bigint, file_name string, line string")


@pytest.fixture(scope="module")
def reviews(spark):
    return lines_df(spark, REVIEW_LINES)


@pytest.fixture(scope="module")
def catalog(spark):
    return lines_df(spark, CATALOG_LINES)


def test_review_statuses(reviews):
    got = [r.status for r in V.classify_review_lines(reviews).orderBy("line_id").collect()]
    assert got == ["valid"] * 8 + ["blank", "missing_overall", "bad_overall", "missing_asin", "bad_asin",
                                   "bad_json", "bad_json"]


def test_mean_ratings(reviews):
    means = {r.prod_id: r.rating for r in R.mean_ratings(V.review_keys(reviews)).collect()}
    assert means == {"A1": 13 / 3, "A2": 3.0, "A3": 1.5, "A4": 5.0, "A9": 2.0}


def test_catalog_decoding(catalog):
    rows = {r.line_id: r for r in C.decode_catalog_lines(catalog).collect()}
    assert [i for i, r in rows.items() if not r.decoded] == [8, 9]
    assert rows[4].name == "Kid's 7\" Планшет"
    assert rows[5].name == "Unrated hub"
    assert rows[3].name is None and rows[3].prod_id == "A3"
    assert rows[6].prod_id is None
    assert rows[7].prod_id == "A6" and rows[7].name is None and rows[7].price == 12.0


def test_join_variants(reviews, catalog):
    means = R.mean_ratings(V.review_keys(reviews))
    entries = C.catalog_entries(catalog)
    keep = sorted((r.prod_id, r.name) for r in R.rated_products(entries, means, "keep").collect())
    drop = sorted(r.prod_id for r in R.rated_products(entries, means, "drop").collect())
    full = R.catalog_rating_full_join(entries, means).collect()
    assert keep == [("A1", "USB Cable"), ("A2", "Cable, HDMI"), ("A3", ""), ("A4", "Kid's 7\" Планшет")]
    assert drop == ["A1", "A2", "A4"]
    ids = sorted((r.prod_id for r in full), key=lambda x: (x is None, x))
    assert ids == ["A1", "A2", "A3", "A4", "A5", "A6", "A9", None]


@pytest.mark.parametrize("term,regex,like", [
    ("CABLE", ["A1", "A2"], ["A1", "A2"]),
    ("ПЛАНШЕТ", ["A4"], ["A4"]),
    ("^cable", ["A2"], []),
    ("u_b", [], ["A1"]),
    ("\\D", ["A4"], None),
    ("\\w{7}", ["A4"], None),
    ("", ["A1", "A2", "A3", "A4"], ["A1", "A2", "A3", "A4"]),
])
def test_search(reviews, catalog, term, regex, like):
    rated = R.rated_products(C.catalog_entries(catalog), R.mean_ratings(V.review_keys(reviews)), "keep")
    assert sorted(r.prod_id for r in R.search_regex(rated, term).collect()) == regex
    if like is None:
        with pytest.raises(Exception):
            R.search_like(rated, term).collect()
    else:
        assert sorted(r.prod_id for r in R.search_like(rated, term).collect()) == like


def test_failfast_mean_rejects_bad_lines(spark, tmp_path):
    from starpost.plans import ratings as P
    folder = tmp_path / "tables"
    lines_df(spark, REVIEW_LINES).write.parquet(str(folder / "review_lines.parquet"))
    with pytest.raises(Exception, match="invalid review line"):
        P.review_mean_rating_failfast(spark, str(folder)).collect()
    good = tmp_path / "good"
    lines_df(spark, REVIEW_LINES[:9]).write.parquet(str(good / "review_lines.parquet"))
    got = {r.prod_id: r.rating for r in P.review_mean_rating_failfast(spark, str(good)).collect()}
    assert got["A1"] == 13 / 3


def test_literal_decoding_matches_python(spark, sf0001):
    """Brute force: every catalog line decoded with ast.literal_eval on the driver."""
    import ast

    from starpost.sources.tables import read_table
    lines = read_table(spark, sf0001, "catalog_lines")
    got = {r.line_id: (r.prod_id, r.name) for r in C.catalog_entries(lines).collect()}
    want = {}
    for r in lines.collect():
        try:
            d = ast.literal_eval(r.line.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
        if isinstance(d, dict):
            a, t = d.get("asin"), d.get("title")
            want[r.line_id] = (a if isinstance(a, str) else None, t if isinstance(t, str) else None)
    assert got == want


def test_review_validity_matches_python(spark, sf0001):
    """Brute force: the valid lines and values agree with Python's json module."""
    import json

    from starpost.sources.tables import read_table
    lines = read_table(spark, sf0001, "review_lines")
    got = {(r.asin, r.overall) for r in V.valid_reviews(lines).select("asin", "overall").collect()}
    want = set()
    for r in lines.collect():
        try:
            d = json.loads(r.line.strip())
        except ValueError:
            continue
        if (isinstance(d, dict) and isinstance(d.get("asin"), str) and isinstance(d.get("overall"), (int, float))
                and not isinstance(d.get("overall"), bool)):
            want.add((d["asin"], float(d["overall"])))
    assert got == want
