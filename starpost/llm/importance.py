"""Draw the documents that are most like a target text collection, by importance resampling.

An untrained pre-tokeniser splits lower-cased texts into words.  Runs of one to
three words are features; a checksum deals them into buckets.  Comparing how
often a bucket occurs in the target and in all documents gives its gain, and a
document's weight is the sum of its features' gains.  Random noise from a hash
of the id, added to the weights, turns the highest scores into a random draw
without replacement in proportion to the weights.

Only the bucket counts, whose number is fixed, reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starpost.llm.words import by_size
from starpost.operators.ratings import ranked
from starpost.session import stage

BUCKETS = 10_000
LONGEST_RUN = 3
#: Words that a document needs to be drawn, and hundredths of such documents that are drawn.
LEAST_WORDS, DRAWN = 20, 5

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Characters split at once.
_PIECE_CHARS = 200_000


class FeatureBuckets:
    """Buckets of all features of a text, repeats included, and its number of words."""

    def __init__(self):
        from tokenizers import PreTokenizedString, Regex
        from tokenizers.pre_tokenizers import Split

        self.splittable = PreTokenizedString
        self.splitter = Split(Regex(WORD), behavior="removed", invert=True)

    def words(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = _BETWEEN_WORDS.search(text, start + _PIECE_CHARS)
            end = cut.start() if cut else len(text)
            piece = self.splittable(text[start:end])
            self.splitter.pre_tokenize(piece)
            for word, _, _ in piece.get_splits("original", "byte"):
                yield word
            start = end

    def __call__(self, text: str | None) -> tuple[np.ndarray, int]:
        # Words are joined by one space, so each run of words lies between two offsets.
        joined = " ".join(self.words((text or "").encode().lower().decode())).encode()
        if not joined:
            return np.zeros(0, np.uint16), 0
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
        sums = []
        for run in range(LONGEST_RUN):
            sums += map(crc32, map(joined.__getitem__, map(slice, starts, ends[run:])))
        return (np.array(sums, np.int64) % BUCKETS).astype(np.uint16), len(starts)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buckets = FeatureBuckets()
    for batch in by_size(batches, "text", 1_000_000):
        found = [buckets(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([n for _, n in found], pa.int64()), pa.array([f.tobytes() for f, _ in found], pa.binary())],
            ["doc_id", "n_words", "buckets"])


def features(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of every feature (``buckets``, two bytes each) of each text."""
    return texts.select("doc_id", "text").mapInArrow(_features, "doc_id long, n_words long, buckets binary")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for found in batch["buckets"]:
            counts += np.bincount(np.frombuffer(found.as_py(), np.uint16), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(featured: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in (featured.select("buckets").mapInArrow(_counted, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket: a thousand times the log ratio of its smoothed shares in the target and everywhere."""
    s, t = everywhere.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weights(gains: np.ndarray):
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_py(), np.uint16) for f in batch["buckets"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array([len(f) for f in found], pa.int64()),
                 pa.array([int(gains[f].sum()) for f in found], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])
    return weighed


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for the same id and seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0 ** 32)))


def importance_sample(documents: DataFrame, target: DataFrame, drawn: int = DRAWN, seed: int = 42) -> DataFrame:
    """Weigh all documents by their likeness to ``target`` and draw ``drawn`` hundredths of them.

    ``documents`` needs ``doc_id`` (integer) and ``text``, ``target`` needs
    ``text``; other columns are ignored.  Returns a row per document:
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1, 2, ...
    by falling score among those drawn, ties to the smaller id; null for the
    rest).  Only documents with ``LEAST_WORDS`` words or more are drawn.  Null
    and empty texts have no features and weigh 0.  Repeated rows count and are
    ranked each; a null id has the noise of an empty text and comes first in
    a tie.  Without a target text, gains compare with an even spread.
    """
    featured = stage(features(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), "importance", "features")
    wanted = features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(featured), bucket_counts(wanted))
    weighed = (featured.mapInArrow(_weights(gains), "doc_id long, n_words long, n_features long, weight long")
               .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    # Texts that can't be drawn come last, so that the places of the others are their ranks.
    placed = ranked(weighed.withColumn("long_enough", F.col("n_words") >= LEAST_WORDS),
                    [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")])
    draws = placed.where("long_enough").count() * drawn // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("long_enough") & (F.col("rank") <= draws), F.col("rank")).alias("rank"))
