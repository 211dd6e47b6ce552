"""Log-probabilities of texts under a hashed maximum-entropy language model.

The probability of a word has three factors: its class (words that end alike),
its slot within the class (by a hash of the word), and its share of the counts
in that slot.  The first two are softmax distributions over hashed features of
the words before: n-grams, skips, and classes of earlier words.

Training is distributed.  Every task learns from its own share of the texts by
gradient steps: each step raises the weights of what occurred and lowers those
of a draw from the model, which is the exact gradient on average and touches
few weights.  The tasks return their weights, and Spark combines them.

The weights have a fixed size.  The word counts grow with the texts and stay in
a table: those of the most frequent words are sent to all tasks, and Spark joins
the others to the few words that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.llm.words import by_size, mixed, word_hashes, word_places
from starpost.session import stage

CLASSES = SLOTS = 32
#: Rows of hashed features, for classes and for slots within a class.
ROWS = (2 ** 15, 2 ** 16)
#: Bytes of text that one task learns from, on average.
SHARE_BYTES = 32_000_000
#: Counts of words that make up more than one in so many tokens are sent to all tasks, so never more counts than this.
FREQUENT = 2 ** 20

#: A weight moves by one over how often it moved before, plus this.  So it grows with the logarithm of its moves,
#: and sums of a few weights can't overflow when they are exponentiated.
_CAUTION = 10.0
#: Uses from which on tasks that know a feature average its weights rather than add them.
_SELDOM = 100.0
_POSITIONS = 4096
_BLOCK_ROWS = 2048
#: Code of the end of a text.
END = np.uint64(0)
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"')"))
#: Rows of weights on their way from the tasks that learned them.
_SHARED = "place long, start long, share long, uses binary, values binary"
_SHARED_COLUMNS = ["place", "start", "share", "uses", "values"]
_ALL = np.ones(CLASSES, np.float32)
_ODD = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)


def _choices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word, and slot in its class."""
    return (codes % np.uint64(CLASSES)).astype(np.intp), (codes // np.uint64(CLASSES) % np.uint64(SLOTS)).astype(np.intp)


def coded_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, with ``END`` after each text, and where each text starts.

    A code is a 64-bit hash whose lowest bits hold the class, which depends on
    the last two letters, and the slot.
    """
    words = word_places(texts)
    last = words.stop - 1
    for _ in range(3):
        last -= _PUNCTUATION[words.letters[last]] & (last > words.first)
    before = np.where(last > words.first, words.letters[last - 1], 0).astype(np.uint64)
    ending = mixed(words.letters[last] * np.uint64(256) + before) % np.uint64(CLASSES)
    codes = word_hashes(words) & np.uint64(2 ** 64 - CLASSES) | ending
    starts = np.concatenate([[0], words.upto[:-1] + np.arange(1, len(texts))]).astype(np.int64)
    return np.insert(codes, words.upto, END), starts


class Weights(NamedTuple):
    """Weights of the classes and of the slots, a row for each hashed feature."""
    classes: np.ndarray
    slots: np.ndarray

    @staticmethod
    def zero() -> Weights:
        return Weights(np.zeros((ROWS[0], CLASSES), np.float32), np.zeros((ROWS[1], SLOTS), np.float32))


def _features(before: list[np.ndarray], own: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rows of each word's features for its class and for its slot, from the codes of the words ``before``, last first."""
    last, second, _ = ((codes >> np.uint64(10)).astype(np.uint32) for codes in before)
    last_class, second_class, third_class = ((codes % np.uint64(CLASSES)).astype(np.uint32) for codes in before)

    def rows(value: np.ndarray, which: int, table: int) -> np.ndarray:
        value = (value ^ _ODD[which]) * _ODD[which]
        value ^= value >> np.uint32(15)
        return (value * _ODD[0] >> np.uint32(8) & np.uint32(ROWS[table] - 1)).astype(np.intp)

    within = own.astype(np.uint32)
    return ([rows(last, 0, 0), rows(last * _ODD[1] + second, 1, 0), rows(second, 2, 0), rows(last_class, 3, 0),
             rows(third_class, 4, 0)],
            [rows(last + within * _ODD[3], 1, 1), rows(second_class + (within + np.uint32(1)) * _ODD[4], 2, 1)])


def _scores(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    total = weights.take(rows[0], axis=0)
    for more in rows[1:]:
        total += weights.take(more, axis=0)
    return total


def _blocks(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[slice, tuple, tuple]]:
    """Positions in blocks, with the features' rows and the choices made, for classes and for slots.

    Every text is preceded by ends, so what stands next to it has no influence.
    """
    padded = np.concatenate([np.full(3, END), codes])
    before = [padded[2:-1], padded[1:-2].copy(), padded[:-3].copy()]
    before[1][starts] = before[2][starts] = END
    before[2][np.minimum(starts + 1, len(codes) - 1)] = END
    for first in range(0, len(codes), _POSITIONS):
        at = slice(first, min(first + _POSITIONS, len(codes)))
        own, slot = _choices(codes[at])
        yield at, _features([b[at] for b in before], own), (own, slot)


def log_probabilities(codes: np.ndarray, starts: np.ndarray, weights: Weights) -> np.ndarray:
    """Log10 probability of each word's class and slot, given the words before."""
    out = np.zeros(len(codes))
    for at, features, choices in _blocks(codes, starts):
        for table, rows, choice in zip(weights, features, choices):
            score = _scores(table, rows)
            chosen = score[np.arange(len(choice)), choice]
            out[at] += (chosen - np.log(np.exp(score, out=score) @ _ALL)) / np.log(10)
    return out


def update(weights: Weights, moves: Weights, codes: np.ndarray, starts: np.ndarray, noise: np.ndarray,
           rng: np.random.Generator) -> None:
    """One gradient step for every word; ``moves`` counts how often each weight moved.

    The highest score after adding Gumbel ``noise`` (many rows, used from a
    random one on) is a draw from the model.
    """
    for _, features, choices in _blocks(codes, starts):
        for table, moved, rows, choice in zip(weights, moves, features, choices):
            at = rng.integers(len(noise) - _POSITIONS)
            drawn = (_scores(table, rows) + noise[at:at + len(choice)]).argmax(axis=1)
            differ = np.flatnonzero(drawn != choice)
            for row in rows:
                first = row[differ] * table.shape[1]
                touched = np.concatenate([first + choice[differ], first + drawn[differ]])
                np.add.at(moved.reshape(-1), touched, np.float32(1))
                step = 1 / (moved.reshape(-1)[touched] + np.float32(_CAUTION))
                step[len(differ):] *= -1
                np.add.at(table.reshape(-1), touched, step)


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(1)
    noise = rng.gumbel(size=(8 * _POSITIONS, CLASSES)).astype(np.float32)
    weights, moves = Weights.zero(), Weights.zero()
    for batch in by_size(batches, "text", 1_000_000):
        update(weights, moves, *coded_words(batch["text"].to_pylist()), noise, rng)
    share = TaskContext.get().partitionId()
    for table, (values, moved) in enumerate(zip(weights, moves)):
        uses = moved.sum(axis=1)
        values *= uses[:, None] + np.float32(_SELDOM)
        for start in range(0, len(values), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            if uses[block].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([table]), pa.array([start]), pa.array([share], pa.int64()), pa.array([uses[block].tobytes()]),
                     pa.array([values[block].tobytes()])], _SHARED_COLUMNS)


def _added(blocks: pa.Table) -> pa.Table:
    """Sums of the uses and weighted values that several tasks have for the same rows."""
    sums = (pa.array([sum(np.frombuffer(x.as_py(), np.float32) for x in blocks[c]).tobytes()]) for c in ("uses", "values"))
    return pa.Table.from_arrays([*(blocks[c].slice(0, 1) for c in ("place", "start", "share")), *sums], _SHARED_COLUMNS)


def learn(texts: DataFrame) -> Weights:
    """Weights learned from every text of the column ``text``.

    Where tasks disagree, each weight is their average by use; weights of
    features that few tasks met add up instead, as they would in one task.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(1, size // SHARE_BYTES)
    blocks = texts.select("text").coalesce(shares).mapInArrow(_learned, _SHARED)
    while shares > 1:  # add up at most 64 tables in one task
        shares = -(-shares // 64)
        blocks = (blocks.withColumn("share", F.floor(F.col("share") / 64))
                  .groupBy("place", "start", "share").applyInArrow(_added, _SHARED))
    weights = Weights.zero()
    for place, start, _, uses, values in blocks.collect():
        table, n = weights[place], np.frombuffer(uses, np.float32)[:, None]
        table[start:start + len(n)] = np.frombuffer(values, np.float32).reshape(len(n), -1) / (n + np.float32(_SELDOM))
    return weights


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text", 8_000_000):
        found, n = np.unique(coded_words(batch["text"].to_pylist())[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (as its 64-bit code) and the end occur in all texts."""
    return (texts.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _scored(weights: Weights, frequent: np.ndarray, counts: np.ndarray, slot_logs: np.ndarray):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 1_000_000):
            coded, starts = coded_words(batch["text"].to_pylist())
            sizes = np.diff(starts, append=len(coded))
            own, slot = _choices(coded)
            found, place = np.unique(coded, return_inverse=True)
            at = np.minimum(np.searchsorted(frequent, found), max(len(frequent) - 1, 0))
            known = frequent[at] == found if len(frequent) else np.zeros(len(found), bool)
            logs = np.where(known, np.log10(counts[at] + 1.0), 0.0) if len(frequent) else np.zeros(len(found))
            # Other words, each once per text with how often it occurs there.
            other = np.flatnonzero(~known[place])
            pair, times = np.unique(np.repeat(np.arange(len(sizes)), sizes)[other] * len(found) + place[other], return_counts=True)
            ends = np.searchsorted(pair, np.arange(len(sizes) + 1) * len(found)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(sizes), pa.array(np.add.reduceat(known[place].astype(np.int64), starts)),
                 pa.array(np.add.reduceat(logs[place], starts)),
                 pa.array(np.add.reduceat(log_probabilities(coded, starts, weights) - slot_logs[own, slot], starts)),
                 pa.ListArray.from_arrays(ends, pa.array(found[pair % len(found)].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(times))],
                ["row", "doc_id", "n_tokens", "n_known", "count_logs", "choice_logs", "words", "times"])
    return scored


_SCORED = ("row long, doc_id long, n_tokens long, n_known long, count_logs double, choice_logs double, "
           "words array<long>, times array<long>")


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text of ``documents``, learned from the texts of ``training``.

    ``documents`` needs ``doc_id`` (integer) and ``text``, ``training`` needs
    ``text``; other columns are ignored.  Returns a row per document:
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the
    training texts hold), ``train_tokens`` (all tokens there), ``base_score``
    (by word counts alone) and ``score`` (by the model).  Both scores give a
    word that no training text holds the chance of one that would be found once
    less than the rarest.  Null and empty texts consist of the end.  Repeated
    rows are scored each.  Without training texts, all words are equally new.
    """
    counts = stage(word_counts(training), "word-model", "counts")
    slots = np.zeros((CLASSES, SLOTS), np.int64)
    tokens = words = 0
    for low, n, distinct in (counts.groupBy(F.pmod("word", F.lit(CLASSES * SLOTS)).alias("low"))
                             .agg(F.sum("n"), F.count("*")).collect()):
        slots[low % CLASSES, low // CLASSES] = n + distinct
        tokens, words = tokens + n, words + distinct
    top = counts.where(F.col("n") * FREQUENT > tokens).toPandas()
    codes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    scored = stage(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_scored(learn(training), codes[order], top["n"].to_numpy(np.int64)[order],
                                                  np.log10(slots + 1.0)), _SCORED), "word-model", "scored")
    others = (scored.select("row", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
              .join(counts, "word").groupBy("row")
              .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    all_logs = F.col("count_logs") + F.coalesce("more_logs", F.lit(0.0))
    return (scored.drop("words", "times").join(others, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (all_logs - F.col("n_tokens") * F.log10(F.lit(tokens + words + 1.0))).alias("base_score"),
                    (all_logs + F.col("choice_logs")).alias("score")))
