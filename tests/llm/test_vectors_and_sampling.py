"""Vector codes and importance resampling against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from starpost.llm.importance import BUCKETS, importance_sample
from starpost.llm.queries import benchmark_like_documents, vector_codes
from starpost.llm.vector_codes import compress, nearest, spread_pivots

EMBEDDINGS = "vec_id long, embedding array<float>, label int, code string, components string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by evaluating every distance."""
    kept = sorted((i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[k * width:(k + 1) * width]) for k in range(parts)] for i, v in kept}
    books = [[cut[i][k] for i, _ in kept[:entries]] for k in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[assign(v[k], book)[1]].append(v[k])
            books[k] = [tuple(sum(c) // len(members[e]) for c in zip(*members[e])) if members[e] else entry
                        for e, entry in enumerate(book)]
    found = {i: [assign(v[k], books[k]) for k in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def made_up_vectors(n, seed=1, width=32):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    return [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], rng.choice([None, 1, 2]), "x", "y") for i in range(n)]


def test_codes_equal_brute_force(spark):
    rows = made_up_vectors(500)
    rows += [(600 + k, rows[0][1], 1, "x", "y") for k in range(80)]  # copies tie everywhere
    rows += [(700, None, 1, "", ""), (701, [1.0] * 31 + [None], 1, "", ""), (702, [float("nan")] * 32, 1, "", ""),
             (703, [float("-inf")] * 32, 2, "", ""), (704, [], 2, "", "")]
    codes, books = compress(spark.createDataFrame(rows, EMBEDDINGS))
    want, want_books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert [[tuple(e) for e in book] for book in books.tolist()] == want_books


def test_vectors_of_other_lengths_and_sizes(spark):
    far = [3e38] * 16 + [-3e38] * 16
    rows = [*made_up_vectors(3), (5, far, 1, "", ""), (5, far, 1, "", ""), (6, [0.5] * 16, 1, "", ""), (None, [0.1] * 32, 1, "", "")]
    codes, books = compress(spark.createDataFrame(rows, EMBEDDINGS))
    got = codes.collect()
    assert sorted(str(r.vec_id) for r in got) == ["0", "1", "2", "5", "5", "None"]
    assert all(r.error >= 0 for r in got) and books.shape[1] == 6
    assert compress(spark.createDataFrame([], EMBEDDINGS)).codes.collect() == []


def test_nearest_evaluates_ties_and_far_pivots():
    rng = np.random.default_rng(3)
    entries = rng.integers(-5, 5, (64, 4))  # many equal entries
    parts = rng.integers(-9, 9, (3000, 4))
    pivots = spread_pivots(entries)
    far = np.sqrt(((parts[:, None] - pivots[None]) ** 2).sum(axis=2)).astype(np.float32)
    index, distance = nearest(parts, far, entries, pivots)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_stored_vectors(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, books = plain_codes(rows)
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    by_label = Counter()
    for i, _, label in rows:
        if i in want:
            by_label[label] += want[i][1]
    labels = {i: label for i, _, label in rows}
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes(spark, sf0001).collect()}
    assert got == {i: (code, error, by_label[labels[i]], digest) for i, (code, error) in want.items()}


# ------------------------------------------------------------ importance resampling

def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_sample(docs, target):
    """Expected rows by id, for unique ids."""
    def bucket(run):
        return zlib.crc32(run.encode()) % BUCKETS

    every = Counter(bucket(f) for _, text in docs for f in runs(text)[0])
    wanted = Counter(bucket(f) for text in target for f in runs(text)[0])
    s_all, t_all = sum(every.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + BUCKETS) / ((every[b] + 1) * (t_all + BUCKETS))))
            for b in range(BUCKETS)]
    out, able = {}, []
    for i, text in docs:
        found, n_words = runs(text)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:5 * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(r) for i, r in out.items()}


def result(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


def test_sample_equals_plain_version(spark):
    rng = random.Random(4)
    words = ["heron", "Pike", "É漢", "a1b", "reed", "otter's", "mud-flat", "x y"]
    docs = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.choice([0, 5, 19, 20, 60])))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " \x00-- "), (403, "long " * 300_000), (404, "w" * 450_000 + " end"), (405, docs[7][1])]
    target = ["The heron, the heron and a pike", None, "reed otter's mud-flat"]
    got = importance_sample(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, buckets string, rank int"),
                            spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string"))
    assert result(got) == plain_sample(docs, target)


def test_sample_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a")], "doc_id long, text string")
    got = importance_sample(docs, docs.limit(0))
    assert sorted((str(r.doc_id), r.n_features, r["rank"]) for r in got.collect()) == [("1", 6, None), ("1", 6, None), ("None", 1, None)]
    assert importance_sample(docs.limit(0), docs).collect() == []


def test_stored_documents_like_the_benchmark(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    assert result(benchmark_like_documents(spark, sf0001)) == plain_sample(docs, target)
