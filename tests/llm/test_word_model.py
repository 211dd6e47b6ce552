"""The word model against plain word counts, and its accuracy on texts that it hasn't seen."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starpost.llm.queries import document_scores
from starpost.llm.word_model import CLASSES, SLOTS, Weights, log_probabilities, score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_counts(docs, training):
    """n_tokens, n_known, train_tokens and base_score of each text, in order."""
    seen = Counter(t for text in training for t in tokens(text))
    n = sum(seen.values())
    return [(len(own), sum(t in seen for t in own), n, sum(math.log10((seen[t] + 1) / (n + len(seen) + 1)) for t in own))
            for own in map(tokens, docs)]


def test_counts_equal_plain_version(spark):
    rng = random.Random(2)
    words = ["Heron", "pike", "É漢", "a\x1cb", "reed,", "otter"]
    texts = [rng.choice([" ", "\n\t"]).join(rng.choices(words, k=rng.choice([0, 1, 9, 80]))) for _ in range(60)]
    texts += [None, "", " \t ", "new words here", "here " * 200_000, texts[5]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, words string")
    got = sorted(score_texts(docs, docs.where("doc_id < 60")).collect())
    want = plain_counts(texts, texts[:60])
    assert [tuple(r)[:4] for r in got] == [(i, *w[:3]) for i, w in enumerate(want)]
    assert [r.base_score for r in got] == pytest.approx([w[3] for w in want])
    assert all(r.score < 0 for r in got)
    assert got[5].score == pytest.approx(got[65].score)  # what stands around a text doesn't matter


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    got = score_texts(docs, docs.limit(0)).collect()
    assert len(got) == 3 and {(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == {(3, 0, 0, 0.0)}
    assert score_texts(docs.limit(0), docs).collect() == []


def test_choices_are_a_distribution():
    rng = np.random.default_rng(1)
    weights = Weights(*(rng.normal(size=w.shape).astype(np.float32) for w in Weights.zero()))
    before = rng.integers(1 << 60, size=3, dtype=np.uint64)
    codes = np.array([[*before, word] for word in range(CLASSES * SLOTS)], np.uint64).ravel()
    chances = 10 ** log_probabilities(codes, np.arange(0, len(codes), 4), weights)[3::4]
    assert chances.sum() == pytest.approx(1, abs=1e-4)


def test_context_helps_on_texts_not_seen(spark, sf0001):
    rows = document_scores(spark, sf0001).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    want = dict(zip(docs, plain_counts(docs.values(), [t for i, t in docs.items() if not held_out[i]])))
    assert {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {
        i: (held_out[i], *w[:3]) for i, w in want.items()}
    assert [r.base_score for r in rows] == pytest.approx([want[r.doc_id][3] for r in rows])
    unseen = [r for r in rows if r.held_out]
    n = sum(r.n_tokens for r in unseen)
    gain = (sum(r.score for r in unseen) - sum(r.base_score for r in unseen)) / n
    print("gain in log10 a token", gain)
    assert gain > 0.05
