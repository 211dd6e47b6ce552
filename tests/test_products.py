"""Product comparisons equal plain-Python versions on the stored tables and on small made-up lines."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from starpost.plans import products as P
from tests import brute as B
from tests.util import rows

FOLDERS = ["sf0.001", "odd", "made_up"]
CATALOG = [  # made up: lists of other types, repeated items, prices that are no prices
    "{'asin': 'A', 'title': 'a', 'price': 49.99, 'related': {'also_bought': ['B', 'B', 7, 'A', 'Z']}}",
    "{'asin': 'B', 'title': 'b', 'price': 50, 'related': {'also_bought': ('C',)}}",
    "{'asin': 'C', 'price': 1e999, 'related': ['B']}",
    "{'asin': 'D', 'title': 'd', 'price': True, 'related': {'also_bought': ['A']}}",
    "{'asin': 'D', 'title': 'd', 'price': -1e-20}",
    "{'asin': 'D', 'title': None, 'price': -1e-20}",
    "{'asin': 'D', 'title': '', 'price': -1e-20}",
    "{'asin': 'D', 'title': 'd'}", "{'title': 'no id'}", "no literal"]
REVIEWS = [
    '{"asin": "A", "overall": 5, "reviewerID": "u", "summary": "Stra\\u00dfe, GOOD good", "reviewText": "\\u0130x it\'s"}',
    '{"asin": "B", "overall": 1.5, "reviewerID": "u", "summary": "good", "reviewText": 5}',
    '{"asin": "B", "overall": 1.5, "reviewerID": "v"}', '{"asin": "Z", "overall": 3, "reviewerID": "v", "summary": "so"}',
    '{"asin": "A", "overall": 4, "reviewerID": "v"}', '{"asin": "A", "overall": 4, "reviewerID": "v"}',
    '{"asin": "C", "overall": 2}', "no json"]


@pytest.fixture(scope="module", params=FOLDERS)
def base(request, spark, data_root, tmp_path_factory):
    if request.param != "made_up":
        return f"{data_root}/{request.param}"
    folder = tmp_path_factory.mktemp("products")
    for name, texts in (("review_lines", REVIEWS), ("catalog_lines", CATALOG)):
        lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file_name string, line string")
        lines.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def price_of(entry):
    price = entry.get("price")
    number = isinstance(price, (int, float)) and not isinstance(price, bool) and math.isfinite(price)
    return float(price) if number else None


def current(base):
    return {a: d for _, a, _, d in sorted(B.catalog_entries(base), key=lambda e: e[0]) if a is not None}


def test_also_bought_pairs(spark, base):
    pairs, raters = set(), defaultdict(set)
    for a, d in current(base).items():
        related = d.get("related")
        listed = related.get("also_bought") if isinstance(related, dict) else None
        for other in listed if isinstance(listed, list) else []:
            if isinstance(other, str) and other != a:
                pairs.add(tuple(sorted((a, other), key=str.encode)))
    for _, _, d in B.valid_reviews(base):
        if isinstance(d.get("reviewerID"), str):
            raters[d["asin"]].add(d["reviewerID"])
    want = [(a, b, len(raters[a] & raters[b])) for a, b in pairs]
    assert rows(P.also_bought_pairs(spark, base).collect()) == rows(want)


def test_price_rating_bands(spark, base):
    stars, bands = defaultdict(list), defaultdict(list)
    for _, _, d in B.valid_reviews(base):
        stars[d["asin"]].append(d["overall"])
    for a, d in current(base).items():
        price = price_of(d)
        bands[None if price is None else math.floor(price / 50) * 50.0].append(stars[a])
    want = [(low, None if low is None else low + 50, len(each), sum(map(len, each)),
             sum(map(sum, each)) / sum(map(len, each)) if any(each) else None) for low, each in bands.items()]
    assert rows(P.price_rating_bands(spark, base).collect()) == rows(want)


def test_catalog_history(spark, base):
    versions = defaultdict(list)
    for i, a, name, d in sorted(B.catalog_entries(base), key=lambda e: e[0]):
        if a is not None and (not versions[a] or versions[a][-1][:2] != (name, price_of(d))):
            versions[a].append((name, price_of(d), i))
    want = [(a, k + 1, name, price, i, held[k + 1][2] if k + 1 < len(held) else None)
            for a, held in versions.items() for k, (name, price, i) in enumerate(held)]
    assert rows(P.catalog_history(spark, base).collect()) == rows(want)


def test_review_words_by_star(spark, base):
    low, high, totals = Counter(), Counter(), Counter()
    for _, _, d in B.valid_reviews(base):
        if d["overall"] == 3:
            continue
        texts = [d.get(k) for k in ("summary", "reviewText") if isinstance(d.get(k), str)]
        side = low if d["overall"] < 3 else high
        side.update({w.lower() for t in texts for w in regex.findall(r"\p{L}+", t)})
        totals[side is low] += 1
    want = [(w, low[w], high[w], (low[w] + .5) / (totals[True] - low[w] + .5) / ((high[w] + .5) / (totals[False] - high[w] + .5)))
            for w in low.keys() | high.keys()]
    assert rows(P.review_words_by_star(spark, base).collect()) == rows(want)


def test_product_rating_adjusted(spark, base):
    data = [(d["asin"], d["reviewerID"], d["overall"]) for _, _, d in B.valid_reviews(base)
            if isinstance(d.get("reviewerID"), str)]
    columns = {key: i for i, key in enumerate(dict.fromkeys([("p", p) for p, _, _ in data] + [("u", u) for _, u, _ in data]))}
    y, m = np.array([s for _, _, s in data], float), np.mean([s for _, _, s in data])
    normal, right = 5.0 * np.eye(len(columns)), np.zeros(len(columns))
    for (p, u, _), off in zip(data, y - m):
        both = [columns["p", p], columns["u", u]]
        normal[np.ix_(both, both)] += 1
        right[both] += off
    offsets = np.linalg.solve(normal, right)
    got = {r.prod_id: r for r in P.product_rating_adjusted(spark, base).collect()}
    assert {("p", p) for p in got} == {k for k in columns if k[0] == "p"}
    for p, r in got.items():
        mine = [s for q, _, s in data if q == p]
        assert r.reviews == len(mine) and r.rating == pytest.approx(np.mean(mine))
        assert r.adjusted == pytest.approx(m + offsets[columns["p", p]], rel=1e-5)
