"""Severity of toxic language by cumulative-link ordinal regression.

A document's features are its words and their first letters.  One weight per
feature is shared by all grades, and ordered thresholds separate the grades:
P(grade > k) = sigmoid(sum of weights - threshold k).  The expected severity
is the sum of these probabilities.  Weights are never negative, so a long
harmless text can't outweigh an insult.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.llm.words import Remembered, by_size
from starpost.session import stage

#: Labelled documents from which the model is fitted, at most: toxic ones and others.
TOXIC_SAMPLE, OTHER_SAMPLE = 6_000, 12_000
#: Letters of a word's start that count as features of their own.
STARTS = (4, 5, 6)
#: A feature is telling when at least this many toxic documents hold it, and toxic ones this many times as often.
LEAST_DOCUMENTS, LEAST_LIFT = 3, 5
#: Telling features from which a toxic document's grade rises to 2 and to 3.
GRADE_STEPS = (3, 6)

_EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„«»¡¿…–—"

class Severity(NamedTuple):
    weights: dict[int, float]
    thresholds: np.ndarray


def _features(word: str) -> tuple[int, ...]:
    core = word.strip(_EDGES)
    own = {core, *(f"{core[:n]}*" for n in STARTS if len(core) >= n)} - {""}
    return tuple(xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) >> 1 for x in own)


def _found(text: str | None, features_of: Remembered) -> set[int]:
    found: set[int] = set()
    for features in map(features_of.__getitem__, set((text or "").lower().split())):
        if features:
            found.update(features)
    return found


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features_of = Remembered(_features)
    for batch in by_size(batches, "text"):
        found = [list(_found(text, features_of)) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int64()))], ["toxic", "features"])


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 400,
                shrink: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of a cumulative-link model by projected gradient steps.

    ``rows`` and ``columns`` list the features present; ``grades`` run from 0.
    ``shrink`` keeps features at zero that too few documents speak for.
    """
    top = int(grades.max(initial=0))
    weights, thresholds = np.zeros(n_features), 2.0 + np.arange(top)
    moved, size = np.zeros(n_features + top), np.full(n_features + top, 1e-8)
    n, at = len(grades), np.arange(len(grades))
    for step in range(steps):
        score = np.bincount(rows, weights[columns], n)
        above = np.column_stack([np.ones(n), 1 / (1 + np.exp(thresholds - score[:, None])), np.zeros(n)])
        slopes = above * (1 - above)
        share = np.maximum(above[at, grades] - above[at, grades + 1], 1e-9)
        pull = (slopes[at, grades] - slopes[at, grades + 1]) / share  # of the log-likelihood, by the score
        gradient = np.concatenate([np.bincount(columns, pull[rows], n_features) - shrink, np.zeros(top)])
        for k in range(1, top + 1):
            gradient[n_features + k - 1] = (np.sum(slopes[:, k] * (grades == k - 1) / share)
                                            - np.sum(slopes[:, k] * (grades == k) / share))
        moved = 0.9 * moved + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient ** 2
        rate = 0.1 * moved / (1 - 0.9 ** (step + 1)) / np.sqrt(size / (1 - 0.99 ** (step + 1)))
        weights = np.maximum(weights + rate[:n_features], 0)
        thresholds = np.maximum.accumulate(thresholds + rate[n_features:])
    return weights, thresholds


def learn_severity(documents: DataFrame, labels: DataFrame) -> Severity:
    """Fit the model to ``documents`` (doc_id, text) labelled by ``labels`` (doc_id, toxic: 0 or 1).

    Uses at most ``TOXIC_SAMPLE`` and ``OTHER_SAMPLE`` labelled documents,
    chosen by a hash of the id.  Labels only say whether a document is toxic,
    so its grade comes from the number of telling features it holds.
    """
    marked = (labels.where("toxic is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    by_hash = marked.orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = by_hash.where("toxic = 1").limit(TOXIC_SAMPLE).union(by_hash.where("toxic = 0").limit(OTHER_SAMPLE))
    found = stage(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
                  .mapInArrow(_training_features, "toxic int, features array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "toxicity", "features")
    rows = found.select("row", "toxic").orderBy("row").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    n_toxic, n_other = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    held = found.select("row", "toxic", F.explode("features").alias("feature"))
    telling = (held.groupBy("feature").agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
               .where((F.col("in_toxic") >= LEAST_DOCUMENTS)
                      & (F.col("in_toxic") / n_toxic >= LEAST_LIFT * (F.col("in_all") - F.col("in_toxic")) / n_other)))
    pairs = held.join(telling, "feature").select("row", "feature").toArrow()
    at = np.searchsorted(rows["row"].to_numpy(), pairs["row"].to_numpy())
    names, columns = np.unique(pairs["feature"].to_numpy(), return_inverse=True)
    grades = np.where(toxic, 1 + sum((np.bincount(at, minlength=len(toxic)) >= step).astype(int)
                                     for step in GRADE_STEPS), 0)
    if not toxic.any() or not len(names):
        return Severity({}, np.array([np.inf]))
    weights, thresholds = fit_ordinal(at, columns, grades, len(names))
    return Severity({int(names[i]): float(weights[i]) for i in np.flatnonzero(weights > 1e-3)}, thresholds)


def expected_severity(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(np.minimum(thresholds - np.asarray(score)[:, None], 700)))).sum(axis=1)


def _scores(model: Severity) -> Callable[[list[str | None]], np.ndarray]:
    """A function that sums the weights found in each text."""
    features_of = Remembered(lambda word: tuple(f for f in _features(word) if f in model.weights))

    def scores(texts: list[str | None]) -> np.ndarray:
        return np.array([sum(map(model.weights.__getitem__, _found(text, features_of))) for text in texts], float)
    return scores


def grade_severity(documents: DataFrame, model: Severity) -> DataFrame:
    """Expected severity of every row's whole text, from 0 (harmless) to the highest grade.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``severity``, ``grade`` (severity rounded) and ``toxic`` (any
    grade above 0 is likelier than grade 0).  Null and empty texts hold no
    features, and a model without toxic examples finds nothing toxic.
    """
    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scores(model)
        for batch in by_size(batches, "text"):
            score = scores(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(expected_severity(score, model.thresholds)),
                 pa.array(score >= model.thresholds[0])], ["doc_id", "severity", "toxic"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(graded, "doc_id long, severity double, toxic boolean")
            .select("doc_id", "severity", F.round("severity").cast("int").alias("grade"), "toxic"))


def without_toxic(documents: DataFrame, model: Severity) -> DataFrame:
    """The rows, with all their columns, whose text is not toxic."""
    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scores(model)
        for batch in by_size(batches, "text"):
            yield batch.filter(pa.array(scores(batch["text"].to_pylist()) < model.thresholds[0]))

    return documents.mapInArrow(harmless, documents.schema)
