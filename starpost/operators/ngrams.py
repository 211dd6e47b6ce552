"""Naive Bayes classifier of texts by their character 1-3 grams.

N-grams are counted for many texts at once, and only the counts of each label
are shuffled.  They are hashed like Spark ML's ``HashingTF`` does it, so the
model size doesn't depend on the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (1, 2, 3)
CHARS_PER_BLOCK = 500_000  # texts whose n-grams are in memory at the same time; a longer text is a block of its own


def blocks(docs: pd.Series) -> Iterator[pd.Series]:
    for _, block in docs.groupby((docs.str.len().cumsum() // CHARS_PER_BLOCK).to_numpy()):
        yield block


def buckets(grams: np.ndarray, length: int, num_features: int) -> np.ndarray:
    """Bucket of each n-gram, given as 16 bits a character: murmur3 of its characters with spaces between."""
    chars = np.full((len(grams), 2 * length - 1), ord(" "), np.uint32)
    for k in range(length):
        chars[:, 2 * k] = grams >> 16 * k & 0xFFFF
    size = (1 + (chars > 0x7F) + (chars > 0x7FF)).sum(axis=1).astype(np.uint32)
    utf8 = np.char.encode(chars.view(f"U{2 * length - 1}")[:, 0], "utf-8").astype("S12")

    def turn(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint32(bits) | x >> np.uint32(32 - bits)

    h = np.full(len(grams), 42, np.uint32)
    for k, word in enumerate(utf8.view("<u4").reshape(-1, 3).T, 1):
        h ^= turn(word * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
        h = np.where(4 * k <= size, turn(h, 13) * np.uint32(5) + np.uint32(0xE6546B64), h)
    h ^= size
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return (h ^ h >> np.uint32(16)).view(np.int32).astype(np.int64) % num_features


def char_ngrams(docs: pd.Series, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every n-gram in ``docs``, and the place of its text among them.

    Each length has ``num_features`` features of its own.  An emoji, like any character that UTF-16 writes in two
    units, counts as two question marks."""
    encoded = [doc.encode("utf-16-le") for doc in docs]
    units = np.frombuffer(b"".join(encoded), "<u2").astype(np.int64)
    units[units & 0xF800 == 0xD800] = ord("?")
    text = np.repeat(np.arange(len(encoded)), [len(e) // 2 for e in encoded])
    features, texts = [], []
    for length in LENGTHS:
        starts = np.flatnonzero(text[:len(text) - length + 1] == text[length - 1:])
        which, grams = pd.factorize(sum(units[starts + k] << 16 * k for k in range(length)))
        features.append((buckets(grams, length, num_features) + (length - 1) * num_features)[which])
        texts.append(text[starts])
    return np.concatenate(features), np.concatenate(texts)


def fit_char_ngrams(train: DataFrame, path: str | None = None, num_features: int = 1 << 16,
                    smoothing: float = 0.5) -> NaiveBayesModel:
    """Multinomial naive Bayes of ``label`` (0, 1, ...) by the n-grams of ``doc``, saved to ``path`` if given."""
    size = len(LENGTHS) * num_features

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {}
        for batch in batches:
            for docs in blocks(batch["doc"]):
                features, texts = char_ngrams(docs, num_features)
                labels = batch["label"].to_numpy()[docs.index][texts]
                for label in np.unique(labels):
                    counts[label] = counts.get(label, 0) + np.bincount(features[labels == label], minlength=size)
        for label, n in counts.items():
            found = np.flatnonzero(n)
            yield pd.DataFrame({"label": label, "feature": found, "n": n[found]})

    @F.udf(VectorUDT())
    def vector(pairs):
        return Vectors.sparse(size, sorted((feature, mean) for feature, mean in pairs))

    # One row a label, the mean of its texts, counts as often as it has texts.
    texts = train.groupBy("label").agg(F.count(F.lit(1)).cast("double").alias("texts"))
    counts = (train.select("label", F.lower("doc").alias("doc")).mapInPandas(count, "label double, feature int, n long")
              .groupBy("label", "feature").agg(F.sum("n").alias("n")))
    rows = (texts.join(counts, "label", "left").groupBy("label", "texts")
            .agg(F.collect_list(F.when(F.col("feature").isNotNull(), F.struct("feature", F.col("n") / F.col("texts")))).alias("means"))
            .select("label", "texts", vector("means").alias("features")).persist())  # NaiveBayes reads them twice
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing, weightCol="texts").fit(rows)
    rows.unpersist()
    if path:
        model.write().overwrite().save(path)
    return model


def label_by_ngrams(model: NaiveBayesModel, doc: Column | str) -> Column:
    """The most likely label of each text by a model of ``fit_char_ngrams``."""
    prior, weights = model.pi.toArray(), model.theta.toArray()

    @F.pandas_udf("double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [np.empty(0)]
            for docs in blocks(batch):
                features, texts = char_ngrams(docs, weights.shape[1] // len(LENGTHS))
                scores = [p + np.bincount(texts, w[features], len(docs)) for p, w in zip(prior, weights)]
                found.append(np.argmax(scores, axis=0).astype(float))
            yield pd.Series(np.concatenate(found))

    return label(F.lower(doc))
