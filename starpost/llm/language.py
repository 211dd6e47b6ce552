"""Language of documents by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters, a
word's edge counts as a letter) in order.  A document's own most frequent
n-grams are compared with each profile: the distance sums how many places each
n-gram is out of place, and an n-gram that the profile lacks counts as a full
profile's length.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpost.llm.words import by_size

#: N-grams in a profile.
PROFILE_SIZE = 400
#: Documents per language from which a profile is learned, about.
TRAINING_DOCUMENTS = 2_000
#: Prediction for texts without letters.
UNDETERMINED = "und"

_CODE_POINTS = 0x110000


class Profiles(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # every n-gram of any profile, sorted
    ranks: np.ndarray  # language x n-gram; -1 where the profile lacks it; the last column stands for unknown n-grams


class Letters:
    """Maps code points to lower-case letters, and everything else to 0; learned as characters appear."""

    def __init__(self):
        self.table = np.full(_CODE_POINTS, -1, np.int64)

    def __call__(self, text: str | None) -> np.ndarray:
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.table[points]
        if (letters < 0).any():
            for point in np.unique(points[letters < 0]).tolist():
                char = chr(point)
                self.table[point] = ord(char.lower()[0]) if char.isalpha() else 0
            letters = self.table[points]
        return letters


@cache
def letters_of_worker() -> Letters:
    """One mapping for all tasks that a worker runs; it is the largest array here."""
    return Letters()


def gram_counts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a text, sorted, with their counts; word edges are single zeros."""
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edged = np.concatenate([[0], letters, [0]])
    edged = edged[np.concatenate([[True], (edged[1:] != 0) | (edged[:-1] != 0)])]
    pairs = (edged[:-1] << 21) | edged[1:]
    triples = (pairs[:-1] << 21) | edged[2:]
    return np.unique(np.concatenate([edged[edged != 0], pairs, triples[edged[1:-1] != 0]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller code."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fold = letters_of_worker()
    for batch in by_size(batches, "text"):
        languages = np.array(batch["lang"].to_pylist(), dtype=object)
        for language in set(languages.tolist()):
            rows = pa.array(np.flatnonzero(languages == language))
            text = "\n".join(t for t in batch["text"].take(rows).to_pylist() if t)
            grams, counts = gram_counts(fold(text))
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> Profiles:
    """Profiles from rows with ``doc_id``, ``text`` and ``lang``.

    Learns from about ``documents_per_language`` documents of each language,
    chosen by a hash of the id; rows without a language are ignored.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    shares = labelled.groupBy("lang").agg((F.lit(float(documents_per_language)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    counts = (labelled.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")
              .mapInArrow(_training_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE)
              .toPandas())
    languages = sorted(ranked["lang"].unique())
    grams = np.unique(ranked["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams) + 1), -1)
    ranks[np.searchsorted(languages, ranked["lang"]), np.searchsorted(grams, ranked["gram"])] = ranked["rank"] - 1
    return Profiles(languages, grams, ranks)


def nearest(own: np.ndarray, profiles: Profiles) -> tuple[str, float]:
    """Language whose profile is least out of place, and how near it is (1: the same order)."""
    at = np.searchsorted(profiles.grams, own)
    at[profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != own] = len(profiles.grams)
    ranks = profiles.ranks[:, at]
    distances = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
    best = int(distances.argmin())
    return profiles.languages[best], 1 - float(distances[best]) / (PROFILE_SIZE * len(own))


def _predictions(profiles: Profiles) -> Callable:
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = letters_of_worker()
        for batch in by_size(batches, "text"):
            found = []
            for text in batch["text"].to_pylist():
                own = most_frequent(*gram_counts(fold(text)))
                found.append(nearest(own, profiles) if len(own) and profiles.languages else (UNDETERMINED, 0.0))
            languages, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])
    return predicted


def predict_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """Language of every row's whole text; only ``text`` is used, ``doc_id`` passes through.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).  Null texts and
    texts without letters are ``und`` with score 0, as is every text when no
    profile was learned.  Between equally near languages the first by name
    wins.
    """
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_predictions(profiles), "doc_id long, lang_pred string, score double"))
