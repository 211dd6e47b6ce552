"""The n-gram classifier equals a pipeline of Spark ML's own stages, and counts the n-grams of many texts at once."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler

from starpost.operators import ngrams

FEATURES = 1 << 10
# Made-up words and odd characters: an emoji, a zero, letters that lower-casing changes in number, no text at all.
WORDS = (["Haus", "gehen", "Straße", "😀"], ["maison", "ÉTÉ", "aller", "\0"], ["дом", "ИДТИ", "かく", "İĞ"])


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(4)
    rows = [(float(i % 3), " ".join(draw.choices(WORDS[i % 3] + WORDS[0], k=i % 7))) for i in range(200)]
    return spark.createDataFrame([*rows, (1.0, "a"), (2.0, "\0"), (0.0, "a\0")], "label double, doc string").repartition(3).localCheckpoint()


def spark_ml(num_features):
    stages = [RegexTokenizer(inputCol="doc", outputCol="g1", pattern="", minTokenLength=1)]
    stages += [NGram(n=n, inputCol="g1", outputCol=f"g{n}") for n in (2, 3)]
    stages += [HashingTF(inputCol=f"g{n}", outputCol=f"tf{n}", numFeatures=num_features) for n in (1, 2, 3)]
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=["tf1", "tf2", "tf3"], outputCol="features"), NaiveBayes(smoothing=0.5)])


def test_model_and_labels_equal_spark_ml(texts, monkeypatch, tmp_path):
    monkeypatch.setattr(ngrams, "CHARS_PER_BLOCK", 100)
    expected = spark_ml(FEATURES).fit(texts)
    model = ngrams.fit_char_ngrams(texts, str(tmp_path / "model"), FEATURES)
    for got in (model, NaiveBayesModel.load(str(tmp_path / "model"))):
        assert np.allclose(got.theta.toArray(), expected.stages[-1].theta.toArray(), rtol=1e-12)
        assert np.allclose(got.pi.toArray(), expected.stages[-1].pi.toArray(), rtol=1e-12)
    labelled = expected.transform(texts).select("prediction", ngrams.label_by_ngrams(model, "doc").alias("label")).collect()
    assert len({r.label for r in labelled}) == 3 and all(r.prediction == r.label for r in labelled)


def test_a_repeated_ngram_is_hashed_once(monkeypatch):
    hashed, buckets = [], ngrams.buckets
    monkeypatch.setattr(ngrams, "buckets", lambda grams, *rest: hashed.append(len(grams)) or buckets(grams, *rest))
    features, places = ngrams.char_ngrams(pd.Series(["abcabcabc", "", "cab"] * 100), FEATURES)
    assert hashed == [3, 3, 3]
    assert len(features) == 100 * (9 + 8 + 7 + 3 + 2 + 1) and places.max() == 299 and 1 not in places
