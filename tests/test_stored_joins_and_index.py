"""Stored structures that spare work: a title index that reads few blocks, and tables that join without a shuffle."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starpost.operators import ratings as R
from starpost.operators import title_index as I
from starpost.plans import ratings
from starpost.sinks.bucketed import read_bucketed, write_bucketed
from tests import brute as B
from tests.util import rows

REGEX = ["cable", "blue (cable|hub)", "CABLE.*black", "colou?r", "(abc)?def", "usb|hub", r"\d+ pack", "[ab]lue", "^blue", "hub$", "a",
         "", "zzzz", "blue  +", "(?i)hub", "((x)|y)hub", "кабель", ".", "cab.e", "50%", "x{2}"]
LIKE = ["widget", "blue%hub", "b_ue", "%", "", "ab", "zzzz", "CABLE", r"50\%", "кабель"]


@pytest.fixture(scope="module")
def indexed(spark, sf001, tmp_path_factory):
    """Rated products with their index of 16 blocks."""
    rated = ratings.rated_for_search(spark, sf001, "keep").persist()
    odd = spark.createDataFrame([("n", None, 1.0), ("p", "50% off, colr", 2.0), (None, "xx\nhub", None)] + [("s", "same Hub", 3.0)] * 40,
                                "prod_id string, name string, rating double")
    rated = rated.union(odd)
    path = str(tmp_path_factory.mktemp("index") / "titles")
    I.store_titles(rated, path, blocks=16)
    return rated, path


@pytest.mark.parametrize("mode,term", [("regex", t) for t in REGEX] + [("like", t) for t in LIKE])
def test_index_finds_what_a_scan_finds(spark, indexed, mode, term):
    rated, path = indexed
    scan = {"regex": R.search_regex, "like": R.search_like}[mode](rated, term)
    assert rows(I.search_titles(spark, path, term, mode).collect()) == rows(scan.collect())


def test_selective_terms_read_few_blocks(spark, indexed):
    rated, path = indexed
    longest = max((r.name for r in rated.select("name").collect() if r.name and "\\" not in r.name), key=len)
    read = I.search_titles(spark, path, longest, "like")
    assert len(read.inputFiles()) >= 16  # the files before pruning
    blocks = read._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "block" in blocks and blocks.count(",") <= 3


def test_empty_index(spark, indexed, tmp_path):
    I.store_titles(indexed[0].limit(0), str(tmp_path / "none"))
    assert I.search_titles(spark, str(tmp_path / "none"), "cable").collect() == []
    assert I.search_titles(spark, str(tmp_path / "none"), "").collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text("ab.*+?()|^$", max_size=10), st.text("ab", max_size=12))
def test_required_texts_are_in_every_match(pattern, text):
    try:
        found = B.java_regex_to_python(pattern).search(text)
    except Exception:  # not a regular expression
        return
    if found:
        assert all(piece in text for piece in I.regex_literals(pattern))


def test_indexed_search_job(spark, sf001):
    got = ratings.title_search_indexed(spark, sf001)
    assert rows(got.collect()) == rows(ratings.title_search_regex(spark, sf001).collect())


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_join_without_a_shuffle(spark, sf001, tmp_path):
    entries, means = ratings.store_for_joins(spark, sf001, str(tmp_path), buckets=8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for join in (R.rated_products, R.catalog_rating_full_join):
            stored = join(entries, means)
            fresh = join(ratings.entries_from(spark, sf001), ratings.means_from(spark, sf001))
            assert "Exchange" not in plan(stored) and "Exchange" in plan(fresh)
            assert rows(stored.collect()) == rows(fresh.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_bucketed_table_is_named_again_and_never_replaced(spark, tmp_path):
    path = str(tmp_path / "it's a table")
    df = spark.createDataFrame([(None, 1), ("a", 2), ("a", 2), ("", 3)], "`a key` string, n int")
    write_bucketed(df, path, "a key", 4)
    again = read_bucketed(spark, path, df.schema, "a key", 4)
    assert rows(again.collect()) == rows(df.collect())
    assert "Exchange" not in plan(again.groupBy("a key").count())
    with pytest.raises(Exception, match="(?i)exist|empty"):
        write_bucketed(df, path, "a key", 4)
    assert again.count() == 4
