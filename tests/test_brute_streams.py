"""Stream and topic jobs without expected-result SQL, checked against plain-Python models."""

import ast
import collections
import datetime as dt
import json
import re

import pytest
from starpost.plans import posts as PP
from starpost.plans import streams as S
from tests import brute as B

FOLDERS = ["sf0.01", "odd"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def micros(t):
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def watched_rows(folder):
    ids = {str(w["account_id"]) for w in B.table(folder, "watchlist") if w["account_id"] is not None}
    return [p for p in B.table(folder, "posts")
            if p["user"] and p["user"]["id_str"] in ids and p["user"]["screen_name"] is not None
            and p["created_at"] is not None]


def window_counts(items, length, slide):
    c = collections.Counter()
    for t, k in items:
        us = micros(t)
        first = us // (slide * 10**6) * slide * 10**6
        for i in range(length // slide):
            c[(first - i * slide * 10**6, k)] += 1
    return c


def test_zero_fill_and_top10(spark, folder):
    items = [(p["ts"], p["user"]["screen_name"]) for p in watched_rows(folder)]
    c = window_counts(items, 600, 30)
    last_end = max(s for s, _ in c) + 600 * 10**6
    first_end = {}
    for s, k in c:
        first_end[k] = min(first_end.get(k, s + 600 * 10**6), s + 600 * 10**6)
    want = set()
    for k, e in first_end.items():
        while e <= last_end:
            want.add((e - 600 * 10**6, k, c.get((e - 600 * 10**6, k), 0)))
            e += 30 * 10**6
    got = {(micros(r.window_start), r.screen_name, r["count"]) for r in S.author_activity_10m_with_zeros(spark, folder).collect()}
    assert got == want
    c1 = window_counts(items, 60, 30)
    per = collections.defaultdict(list)
    for (s, k), n in c1.items():
        per[s + 60 * 10**6].append((-n, k.encode("utf-8"), k, n))
    want = {(e, i + 1, k, n) for e, v in per.items() for i, (_, _, k, n) in enumerate(sorted(v)[:10])}
    got = {(micros(r.window_end), r.rank, r.screen_name, r["count"]) for r in S.author_activity_top10_per_window(spark, folder).collect()}
    assert got == want


def test_hashtags(spark, folder):
    tag = re.compile(r"#(\w+)")
    c = collections.Counter()
    for p in B.table(folder, "posts"):
        if p["text"] is None:
            continue
        s = micros(p["ts"]) // (600 * 10**6) * 600 * 10**6
        for t in {m.lower() for m in tag.findall(p["text"])}:
            c[(s, t)] += 1
    per = collections.defaultdict(list)
    for (s, t), n in c.items():
        per[s].append((-n, t.encode("utf-8"), t, n))
    want = {(s, i + 1, t, n) for s, v in per.items() for i, (_, _, t, n) in enumerate(sorted(v)[:10])}
    got = {(micros(r.window_start), r.rank, r.tag, r["count"]) for r in S.hashtag_trends_10m(spark, folder).collect()}
    assert got == want


def test_distinct_authors_estimate(spark, folder):
    sets = collections.defaultdict(set)
    for p in B.table(folder, "posts"):
        if p["user"] and p["user"]["id_str"] is not None:
            us = micros(p["ts"]) // (30 * 10**6) * 30 * 10**6
            for i in range(2):
                sets[us - i * 30 * 10**6].add(p["user"]["id_str"])
    got = {micros(r.window_start): r.authors_est for r in S.approx_distinct_authors_per_window(spark, folder).collect()}
    assert set(got) == set(sets)
    assert all(abs(got[s] - len(v)) <= 0.05 * len(v) + 1 for s, v in sets.items())


def decode_topic(v):
    try:
        s = v.decode("utf-8")
    except UnicodeDecodeError:
        return None
    for parse in (json.loads, ast.literal_eval):
        try:
            d = parse(s.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
        if isinstance(d, dict):
            return d
    return None


def payload(d):
    i = d.get("idTweet")
    pid = str(i) if isinstance(i, (int, str)) and not isinstance(i, bool) else None
    name = d.get("screenName") if isinstance(d.get("screenName"), str) else None
    text = d.get("textTweet") if isinstance(d.get("textTweet"), str) else None
    return pid, name, text


def test_topics(spark, folder):
    recs = B.table(folder, "topic_records")
    want = []
    for r in recs:
        if r["topic"] not in ("retweets", "replies"):
            continue
        d = decode_topic(r["value"])
        if d is None:
            continue
        pid, name, text = payload(d)
        want.append((r["topic"], r["partition"], r["offset"], pid, name, None if r["topic"] == "replies" else text))
    got = [(r.topic, r.partition, r.offset, r.post_id, r.screen_name, r.text) for r in S.topic_message_decode(spark, folder).collect()]
    B.same_rows(got, want)
    rt = collections.Counter(w[3:6] for w in want if w[0] == "retweets")
    key = lambda kv: (-kv[1],) + tuple((x is not None, (x or "").encode("utf-8")) for x in kv[0])
    top = sorted(rt.items(), key=key)[:5]
    got = [(r.post_id, r.screen_name, r.text, r["count"]) for r in S.topic_retweet_top5(spark, folder).orderBy("rank").collect()]
    assert got == [k + (n,) for k, n in top]
    texts = {str(t["post_id"]): t["text"] for t in B.table(folder, "post_texts")}
    rp = collections.Counter(w[3:5] for w in want if w[0] == "replies")
    top = sorted(rp.items(), key=key)[:5]
    got = [(r.post_id, r.screen_name, r["count"], r.text) for r in S.topic_reply_top5_with_text(spark, folder).orderBy("rank").collect()]
    assert got == [k + (n, texts.get(k[0])) for k, n in top]
    authors = []
    for r in recs:
        if r["topic"] == "authors":
            try:
                authors.append((r["timestamp"], r["value"].decode("utf-8")))
            except UnicodeDecodeError:
                pass
    c = window_counts(authors, 60, 30)
    got = {(micros(r.window_start), r.screen_name): r["count"] for r in S.topic_author_activity_1m(spark, folder).collect()}
    assert got == dict(c)


def test_author_messages(spark, folder):
    want = sorted((micros(p["ts"]), p["user"]["screen_name"].encode("utf-8")) for p in watched_rows(folder))
    got = sorted((micros(r.timestamp), bytes(r.value)) for r in PP.author_messages(spark, folder).collect())
    assert got == want
