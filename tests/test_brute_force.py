"""Rating and catalog jobs without expected-result SQL, checked against plain-Python models."""

import csv
import io
import statistics

import pytest

from starpost.plans import ratings as P
from tests import brute as B

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_catalog_parse(spark, folder):
    got = [tuple(r) for r in P.catalog_parse(spark, folder).collect()]
    B.same_rows(got, [(i, a, t) for i, a, t, _ in B.catalog_entries(folder)])


def test_rated_products_variants(spark, folder):
    keep = [tuple(r) for r in P.rated_products_keep_untitled(spark, folder).collect()]
    drop = [tuple(r) for r in P.rated_products_drop_untitled(spark, folder).collect()]
    chain = [tuple(r) for r in P.ratings_chain_files(spark, folder).collect()]
    B.same_rows(keep, B.rated(folder, True))
    B.same_rows(drop, B.rated(folder, False))
    assert sorted(chain, key=repr) == sorted(drop, key=repr)


def test_full_join(spark, folder):
    m = B.means(folder)
    entries = B.catalog_entries(folder)
    want = []
    matched = set()
    for _, a, t, _ in entries:
        if a is not None and a in m:
            want.append((a, t, m[a]))
            matched.add(a)
        else:
            want.append((a, t, None))
    want += [(a, None, r) for a, r in m.items() if a not in matched]
    got = [tuple(r) for r in P.catalog_rating_full_join(spark, folder).collect()]
    B.same_rows(got, want)


def test_searches_and_report(spark, folder):
    pat = B.java_regex_to_python("blue (cable|hub)")
    hits = [r for r in B.rated(folder, True) if pat.search(r[1].lower())]
    B.same_rows([tuple(r) for r in P.title_search_regex(spark, folder).collect()], hits)
    lines = sorted(f"ProdId: {a}, Name: {n}, Rating: {r!r}" for a, n, r in hits)
    assert sorted(r.line for r in P.title_search_report(spark, folder).collect()) == lines
    like = sorted(r for r in B.rated(folder, False) if "widget" in r[1].lower())[:20]
    got = [tuple(r) for r in P.title_search_like_first20(spark, folder).orderBy("rank").collect()]
    assert [g[0] for g in got] == list(range(1, len(like) + 1))
    assert [g[1:] for g in got] == like


def test_text_and_csv_exports(spark, folder):
    m = B.means(folder)
    assert sorted(r.line for r in P.mean_rating_text_export(spark, folder).collect()) == sorted(
        f"{a},{v!r}" for a, v in m.items())
    lines = [r.line for r in P.rated_products_csv_export(spark, folder).collect()]
    back = [next(csv.reader(io.StringIO(s), escapechar="\\", doublequote=False)) for s in lines]
    B.same_rows([(a, n, float(r)) for a, n, r in back], B.rated(folder, False))


def test_catalog_tables(spark, folder):
    entries = [e for e in B.catalog_entries(folder) if e[1] is not None]
    latest = {}
    for i, a, t, d in sorted(entries):
        p = d.get("price")
        price = float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else None
        latest[a] = (a, t, price, i)
    B.same_rows([tuple(r) for r in P.catalog_current_upsert(spark, folder).collect()], list(latest.values()))
    by = {}
    for i, a, t, _ in entries:
        by.setdefault(a, []).append((i, t))
    want = [(a, len(v), len({t for _, t in v}), max(v)[1]) for a, v in by.items() if len({t for _, t in v}) >= 2]
    B.same_rows([tuple(r) for r in P.catalog_title_conflicts(spark, folder).collect()], want)
    counts = {}
    for _, _, d in B.valid_reviews(folder):
        counts[d["asin"]] = counts.get(d["asin"], 0) + 1
    cat = {a for _, a, _, _ in entries}
    want = [(a, "no_catalog", n) for a, n in counts.items() if a not in cat] + [
        (a, "no_reviews", 0) for a in cat if a not in counts]
    B.same_rows([tuple(r) for r in P.catalog_coverage_gaps(spark, folder).collect()], want)


def test_review_summaries(spark, folder):
    per = {}
    for i, _, d in B.valid_reviews(folder):
        per.setdefault(d["asin"], []).append((float(d["overall"]), d.get("reviewerID")))
    want = []
    for a, v in per.items():
        xs = [x for x, _ in v]
        want.append((a, len(xs), sum(xs) / len(xs), min(xs), max(xs),
                     statistics.stdev(xs) if len(xs) > 1 else None,
                     len({r for _, r in v if isinstance(r, str)})))
    B.same_rows([tuple(r) for r in P.product_rating_summary(spark, folder).collect()], want)
    entries = {}
    for i, a, t, _ in sorted(B.catalog_entries(folder), key=lambda e: e[0]):
        if a is not None:
            entries[a] = t
    ranked = sorted(((-sum(x for x, _ in v) / len(v), -len(v), a) for a, v in per.items() if len(v) >= 5))[:10]
    want = [(k + 1, a, entries.get(a), -r, -n) for k, (r, n, a) in enumerate(ranked)]
    got = [tuple(r) for r in P.top_rated_products(spark, folder).orderBy("rank").collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(B.close(g[3], w[3]) and g[4] == w[4] for g, w in zip(got, want))


def test_review_scan_and_upsert(spark, folder):
    import datetime as dt
    rows = B.valid_reviews(folder)

    def ts(d):
        u = d.get("unixReviewTime")
        ok = isinstance(u, int) and not isinstance(u, bool)
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=u) if ok else None

    def s(d, k):
        return d.get(k) if isinstance(d.get(k), str) else None

    def helpful(d):
        h = d.get("helpful")
        if isinstance(h, list) and len(h) == 2 and all(isinstance(x, int) and not isinstance(x, bool) for x in h):
            return h[0], h[1]
        return None, None

    want = [(i, f, d["asin"], float(d["overall"]), s(d, "reviewerID"), *helpful(d), ts(d), s(d, "summary"),
             s(d, "reviewText")) for i, f, d in rows]
    got = [tuple(r) for r in P.review_scan_typed(spark, folder).collect()]
    B.same_rows([g[:7] + (g[7].replace(tzinfo=None) if g[7] else None,) + g[8:] for g in got], want)
    best = {}
    for i, _, d in rows:
        r = s(d, "reviewerID")
        if r is None:
            continue
        key = (ts(d) is not None, ts(d) or dt.datetime.min, i)
        cur = best.get((r, d["asin"]))
        if cur is None or key > cur[0]:
            best[(r, d["asin"])] = (key, (r, d["asin"], float(d["overall"]), ts(d), i))
    got = [tuple(r) for r in P.review_upsert_latest(spark, folder).collect()]
    B.same_rows([g[:3] + (g[3].replace(tzinfo=None) if g[3] else None, g[4]) for g in got],
                [v for _, v in best.values()])


def test_category_ratings(spark, folder):
    latest = {}
    for i, a, _, d in sorted(B.catalog_entries(folder), key=lambda e: e[0]):
        if a is not None:
            latest[a] = d.get("categories")
    per = {}
    for _, _, d in B.valid_reviews(folder):
        n, s = per.get(d["asin"], (0, 0.0))
        per[d["asin"]] = (n + 1, s + float(d["overall"]))
    acc = {}
    for a, cats in latest.items():
        if a not in per or not isinstance(cats, list):
            continue
        for path in {" > ".join(x for x in p if x is not None) for p in cats if isinstance(p, list)}:
            k, n, s = acc.get(path, (0, 0, 0.0))
            acc[path] = (k + 1, n + per[a][0], s + per[a][1])
    want = [(c, k, n, s / n) for c, (k, n, s) in acc.items()]
    B.same_rows([tuple(r) for r in P.catalog_category_ratings(spark, folder).collect()], want)
