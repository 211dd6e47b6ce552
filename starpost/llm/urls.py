"""Accept or reject page addresses by listed rules and by character language models.

Rules name a host and the start of a path; the longest that fits decides.  For
other addresses, two smoothed variable-order Markov models of characters, one
of accepted and one of rejected addresses, are compared: the difference of the
log-likelihoods per character must reach a threshold that is calibrated on
addresses kept out of the models.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starpost.llm.words import Remembered, by_size

#: Characters of a window: up to five of context and the next one.
WINDOW = 6
#: Addresses of each kind from which the models are learned, about; a fifth of them calibrate the threshold.
TRAINING_ADDRESSES = 50_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class AddressModel(NamedTuple):
    accepted: dict[str, int]
    rejected: dict[str, int]
    threshold: float


def with_parts(pages: DataFrame) -> DataFrame:
    """``page_id`` with the ``host`` and ``path`` of ``url``; both are empty without ``://``."""
    def part(k):
        return F.coalesce(F.regexp_extract("url", _PARTS, k), F.lit(""))
    return pages.select("page_id", F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"))


def _decided(rules: list[Rule], value: Callable[[Rule], str]) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, else null."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   value(r)) for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _windows(address: str) -> list[str]:
    return [address[max(0, end - WINDOW):end] for end in range(1, len(address) + 1)]


def _likelihood(counts: dict[str, int]) -> Callable[[str], float]:
    """Probability of a window's last character after the others: each context is mixed with the next shorter one,
    the more so the more different characters followed it."""
    seen, kinds = defaultdict(int), defaultdict(int)
    for window, n in counts.items():
        seen[window[:-1]] += n
        kinds[window[:-1]] += 1

    def likelihood(window: str) -> float:
        shorter = likelihood(window[1:]) if len(window) > 1 else 1 / 256
        context = window[:-1]
        if context not in seen:
            return shorter
        return (counts.get(window, 0) + kinds[context] * shorter) / (seen[context] + kinds[context])
    return likelihood


def log_ratio(accepted: dict[str, int], rejected: dict[str, int]) -> Callable[[str], float]:
    """Mean over an address's characters of log P(accepted) - log P(rejected); 0 for an empty one."""
    yes, no = _likelihood(accepted), _likelihood(rejected)
    ratios = Remembered(lambda window: math.log(yes(window) / no(window)))
    return lambda address: sum(map(ratios.__getitem__, _windows(address))) / max(1, len(address))


def _calibrated(accepted: np.ndarray, rejected: np.ndarray) -> float:
    """The threshold with the best mean of both kinds' shares of right verdicts, midway between scores."""
    if not len(accepted) or not len(rejected):
        return -math.inf
    scores = np.unique(np.concatenate([accepted, rejected]))
    cuts = np.concatenate([[scores[0]], (scores[:-1] + scores[1:]) / 2, [np.nextafter(scores[-1], np.inf)]])
    right = (1 - np.searchsorted(np.sort(accepted), cuts) / len(accepted)
             + np.searchsorted(np.sort(rejected), cuts) / len(rejected))
    best = np.flatnonzero(right == right.max())
    return float(cuts[best[len(best) // 2]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often every window and its shorter endings occur, by kind of address."""
    for batch in batches:
        counts: Counter = Counter()
        for address, accepted in zip(batch["address"].to_pylist(), batch["accepted"].to_pylist()):
            counts.update((accepted, w[start:]) for w in _windows(address) for start in range(len(w)))
        kinds, windows = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.bool_()), pa.array(windows, pa.string()),
                                          pa.array(list(counts.values()), pa.int64())], ["accepted", "window", "n"])


def learn_addresses(labelled: DataFrame) -> AddressModel:
    """Models from rows of ``address`` and ``accepted``; about ``TRAINING_ADDRESSES`` of each kind, chosen by hash."""
    sizes = dict(labelled.groupBy("accepted").count().collect())
    share = F.when(F.col("accepted"), TRAINING_ADDRESSES / max(1, sizes.get(True, 0))).otherwise(
        TRAINING_ADDRESSES / max(1, sizes.get(False, 0)))
    drawn = labelled.where(F.pmod(F.xxhash64("address"), F.lit(1_000_000)) < share * 1_000_000)
    kept_out = F.pmod(F.xxhash64(F.lit("calibrate"), "address"), F.lit(5)) == 0
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for row in (drawn.where(~kept_out).mapInArrow(_counted, "accepted boolean, window string, n long")
                .groupBy("accepted", "window").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row.accepted][row.window] = row.n
    ratio = log_ratio(counts[True], counts[False])
    held = drawn.where(kept_out).toPandas()
    scores = held["address"].map(ratio).to_numpy(float)
    accepted = held["accepted"].to_numpy(bool)
    return AddressModel(counts[True], counts[False], _calibrated(scores[accepted], scores[~accepted]))


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict on every page: the longest fitting rule's, else the models'.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  The
    models learn from the addresses (host and path) that the rules decide.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null when none fits),
    ``verdict`` (``allow`` or ``block``) and ``score`` (the log-likelihood
    difference per character).  A page without an address offers no evidence
    and is allowed, as is every page when the rules decide only one way.
    """
    parts = (with_parts(pages).withColumn("rule", _decided(rules, lambda r: r.name))
             .withColumn("decided", _decided(rules, lambda r: r.verdict)))
    model = learn_addresses(parts.where("rule is not null").select(
        F.concat("host", "path").alias("address"), (F.col("decided") == "allow").alias("accepted")))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = log_ratio(model.accepted, model.rejected)
        for batch in by_size(batches, "path"):
            addresses = map(str.__add__, batch["host"].to_pylist(), batch["path"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(ratio, addresses), pa.float64())],
                                             [*batch.schema.names, "score"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    judged = F.when((F.col("score") >= model.threshold) | (F.concat("host", "path") == ""), "allow").otherwise("block")
    return (parts.mapInArrow(scored, f"page_id {page_id}, host string, path string, rule string, decided string, "
                                     "score double")
            .select("page_id", "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"), "score"))
