"""Jobs that follow reviews over time, search them or load them by file equal plain-Python versions."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import regex
from pyspark.sql import functions as F

from starpost.operators import reviews as R
from starpost.operators.file_loads import load_review_files
from starpost.operators.sketches import top_counts
from starpost.plans import posts, reviews
from tests import brute as B
from tests.util import assert_same, duck, rows


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def shifts(data):
    """Best division of (product, seconds, stars) rows, in exact fractions."""
    by_product = defaultdict(list)
    for product, seconds, stars in data:
        by_product[product].append((seconds, Fraction(stars)))
    for product, each in by_product.items():
        best = None
        for t in sorted({s for s, _ in each})[1:]:
            a, b = [x for s, x in each if s < t], [x for s, x in each if s >= t]
            m1, m2 = sum(a) / len(a), sum(b) / len(b)
            gain = Fraction(len(a) * len(b), len(each)) * (m1 - m2) ** 2
            if best is None or gain > best[-1]:
                best = (product, t, len(a), len(b), m1, m2, gain)
        if best:
            yield (*best[:4], *map(float, best[4:]))


def integer(value):
    return isinstance(value, int) and not isinstance(value, bool)


def test_rating_shifts(spark, base):
    data = [(d["asin"], d["unixReviewTime"], d["overall"]) for _, _, d in B.valid_reviews(base) if integer(d.get("unixReviewTime"))]
    assert rows(reviews.product_rating_shift(spark, base).collect()) == rows(shifts(data))


def test_rating_shifts_of_odd_products(spark):
    """Constant ratings, times before 1970 and far ahead, equal gains, products with a single time or none."""
    data = [("same", t, 4.1) for t in (-5, 3, 10 ** 8, 10 ** 15)] + [("once", 7, 1.0)] * 2 + [
        ("tie", 1, 1.0), ("tie", 2, 5.0), ("tie", 3, 1.0)] + [("long", 10 ** 7 * i, float(i > 40)) for i in range(60)]
    df = spark.createDataFrame([*data, ("none", None, 2.0)], "asin string, review_seconds long, overall double")
    assert rows(R.rating_shifts(df).collect()) == rows(shifts(data))
    assert R.rating_shifts(df.limit(0)).collect() == []


def test_retention(spark, base):
    assert_same(reviews.reviewer_retention(spark, base), duck(base), reviews.REVIEWER_RETENTION_SQL)


def scores(data, phrase):
    """BM25 over (line, product, text) rows."""
    def split(text):
        return [w.lower() for w in regex.findall(r"\p{L}+", text)]
    texts = [(i, a, Counter(split(t))) for i, a, t in data]
    mean = sum(sum(c.values()) for _, _, c in texts) / max(len(texts), 1)
    total = defaultdict(float)
    for w in set(split(phrase)):
        n = sum(w in c for _, _, c in texts)
        for i, a, c in texts:
            if w in c:
                total[i, a] += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * c[w] / (
                    c[w] + 0.3 + 0.9 * sum(c.values()) / mean)
    ordered = sorted(((-round(s, 9), i, a) for (i, a), s in total.items()))
    return [(rank, i, a, -s) for rank, (s, i, a) in enumerate(ordered, 1)]


@pytest.mark.parametrize("phrase", ["broken battery", "BATTERY, broken battery!", "the", "5 %", ""])
def test_search(spark, base, phrase):
    data = [(i, d["asin"], " ".join(d[k] for k in ("summary", "reviewText") if isinstance(d.get(k), str)))
            for i, _, d in B.valid_reviews(base)]
    assert rows(reviews.review_search_ranked(spark, base, phrase).collect()) == rows(scores(data, phrase)[:20])


def changes(data):
    """Rows per file and product over (file, product, stars) reviews, with files in the order of their names."""
    held = defaultdict(list)
    for name in sorted({f for f, _, _ in data}, key=str.encode):
        new = defaultdict(list)
        for f, a, s in data:
            if f == name:
                new[a].append(s)
        for a, stars in new.items():
            old = sum(held[a]) / len(held[a]) if held[a] else None
            held[a] += stars
            yield name, a, len(stars), len(held[a]), old, sum(held[a]) / len(held[a])


def test_changes_by_file(spark, base):
    data = [(f, d["asin"], d["overall"]) for _, f, d in B.valid_reviews(base)]
    assert rows(reviews.rating_changes_by_file(spark, base).collect()) == rows(changes(data))


def test_later_runs_load_new_files_only(spark, tmp_path):
    data = [(f, a, s) for f in "abcd" for a, s in ((f, 1), ("p", ord(f) % 5), ("p", 2.5))]
    lines = spark.createDataFrame([(i, f, json.dumps({"asin": a, "overall": s})) for i, (f, a, s) in enumerate(data)]
                                  + [(99, "e", "no review")], "line_id long, file_name string, line string")
    table = str(tmp_path / "loads")
    load_review_files(lines.where("file_name < 'c'"), table)
    # A run that stopped before its totals were merged leaves changes behind that don't count.
    spark.createDataFrame([("z",)], "file_name string").write.parquet(f"{table}/files/run=1")
    unreadable = F.when(F.col("file_name") < "c", F.raise_error(F.lit("read again"))).otherwise(F.col("line"))
    got = load_review_files(lines.withColumn("line", unreadable), table)
    assert rows(got.collect()) == rows(changes(data))
    assert rows(load_review_files(lines, table).collect()) == rows(changes(data))


def test_purge(spark, base):
    assert_same(posts.deleted_posts_purge(spark, base), duck(base), posts.KEPT_POSTS_SQL)


@pytest.mark.parametrize("keys", [
    "id", "id % 3", "if(id % 3 = 0, -1, id)", "cast(sqrt(id) as long)", "nullif(id % 40000, 7)"])
def test_top_counts_keep_their_bounds(spark, keys):
    """Flat, few, one hot, skewed and missing keys; there are more of most than the summaries hold."""
    n = 400_000
    df = spark.range(n).select(F.expr(f"cast({keys} as string)").alias("key"))
    true = {r.key: r["count"] for r in df.where("key is not null").groupBy("key").count().collect()}
    got = top_counts(df, "key", 10).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, min(10, len(true)) + 1)) and len({r.key for r in got}) == len(got)
    tenth = sorted(true.values(), reverse=True)[:10][-1]
    assert all(r.count_est == true[r.key] >= tenth - 0.002 * n for r in got)
