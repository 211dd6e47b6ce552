"""Many-term title search against a comparison of each term with each title."""

import random
import re

import pytest

from starpost.operators.title_search import match_totals
from starpost.plans.products import hashtag_product_search
from tests import brute as B


def test_totals_equal_comparing_all(spark):
    draw = random.Random(5)
    # Made-up titles and terms of a few letters, so that short runs repeat and overlap.
    def text(most):
        return "".join(draw.choice("abÄß_% 𝒳") for _ in range(draw.randint(0, most)))
    titles = [(text(14), draw.randint(0, 9)) for _ in range(300)] + [(None, 1), ("", 1), ("aaaa" * 50, 1)] + [("Äba_ß", 2)] * 3
    terms = {text(6) for _ in range(200)} | {None, "", "aaaaa", "not listed", "ÄBA_"}
    got = match_totals(spark.createDataFrame([(t,) for t in terms], "term string"),
                       spark.createDataFrame(titles, "name string, n long"), ["n"]).collect()
    want = []
    for term in {t.lower() for t in terms if t}:
        hits = [n for name, n in titles if name is not None and term in name.lower()]
        want.append((term, len(hits) or None, sum(hits) if hits else None))
    B.same_rows([tuple(r) for r in got], want)


def test_no_terms_or_no_titles(spark):
    terms, titles = spark.createDataFrame([("abcd",)], "term string"), spark.createDataFrame([("abcd",)], "name string")
    assert match_totals(terms.limit(0), titles, []).collect() == []
    assert [tuple(r) for r in match_totals(terms, titles.limit(0), []).collect()] == [("abcd", None)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hashtag_product_search(spark, data_root, name):
    folder = f"{data_root}/{name}"
    posts = {}
    for row in B.table(folder, "posts"):
        for tag in {t.lower() for t in re.findall(r"#(\w+)", row["text"] or "")}:
            posts[tag] = posts.get(tag, 0) + 1
    latest = {a: t for _, a, t, _ in sorted(B.catalog_entries(folder), key=lambda e: e[0]) if a is not None}
    stars = {}
    for _, _, review in B.valid_reviews(folder):
        stars.setdefault(review["asin"], []).append(review["overall"])
    want = []
    for tag, n in posts.items():
        hits = [stars[a] for a, t in latest.items() if t is not None and a in stars and tag in t.lower()]
        given = [s for product in hits for s in product]
        want.append((tag, n, len(hits), len(given), sum(given) / len(given) if given else None))
    assert want
    B.same_rows([tuple(r) for r in hashtag_product_search(spark, folder).collect()], want)
