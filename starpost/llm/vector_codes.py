"""Short codes for vectors: every part of a vector is replaced by its nearest codebook entry.

Components become integers, so all distances and codes are exact.  Each part's
distances to a few fixed pivots are computed once and stored.  A round measures
only the distances between pivots and codebook entries; by the triangle
inequality their difference is a lower bound for the distance between part and
entry.  The entry with the smallest bound is evaluated first, then only those
whose bound doesn't exceed the distance found.

Spark spreads the vectors.  Only codebooks and the sums that renew them, whose
size doesn't depend on the data, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.session import stage

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps per unit of a component.
SCALE = 256
#: Pivots of each part.
PIVOTS = 3
#: Largest integer component.  Farther ones are set to it, so that squared distances fit into 64 bits.
FARTHEST = 2 ** 25

_CHUNK_ROWS = 2048
#: Stored pivot distances have 24 exact bits; the bounds are lowered by what that can change, and by rounding.
_INEXACT, _ROUNDING = 2.0 ** -22, 1e-6


class Compressed(NamedTuple):
    """``codes``: a row per vector with ``code`` and ``error``; ``codebooks``: integers by part, entry and component."""
    codes: DataFrame
    codebooks: np.ndarray


def _distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row of ``parts`` (rows, width) to every pivot (pivots, width)."""
    return np.sqrt(((parts[:, None, :] - pivots[None]) ** 2).sum(axis=2).astype(np.float64))


def spread_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far apart: each next one is the farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part (the lower one in a tie) and its squared distance."""
    between = _distances(pivots, entries)
    bounds = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        near = to_pivots[:, p, None].astype(np.float64)
        np.maximum(bounds, np.abs(near - between[p]) - _INEXACT * near, out=bounds)
    first = bounds.argmin(axis=1)
    best = ((parts - entries[first]) ** 2).sum(axis=1)
    # The first entry's own bound never exceeds its distance, so every row keeps at least one candidate.
    rows, candidates = np.nonzero(bounds <= np.sqrt(best.astype(np.float64))[:, None] + _ROUNDING)
    distance = ((parts[rows] - entries[candidates]) ** 2).sum(axis=1)
    starts = np.searchsorted(rows, np.arange(len(parts)))
    least = np.minimum.reduceat(distance, starts)
    index = np.minimum.reduceat(np.where(distance == least[rows], candidates, len(entries)), starts)
    return index, least


def _integers(batch: pa.RecordBatch) -> np.ndarray:
    return batch["components"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            yield batch.slice(start, _CHUNK_ROWS)


def _with_pivot_distances(pivots: np.ndarray):
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            parts = _integers(batch).reshape(batch.num_rows, len(pivots), -1)
            far = np.concatenate([_distances(parts[:, k], pivots[k]) for k in range(len(pivots))], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32),
                                             pa.array(far.ravel().astype(np.float32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "pivot_distances"])
    return measured


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray):
    """Parts, chosen entries and squared distances of a batch, each by row and part."""
    parts = _integers(batch).reshape(batch.num_rows, len(codebooks), -1)
    far = batch["pivot_distances"].flatten().to_numpy().reshape(batch.num_rows, len(codebooks), -1)
    found = [nearest(parts[:, k], far[:, k], codebooks[k], pivots[k]) for k in range(len(codebooks))]
    return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums(codebooks: np.ndarray, pivots: np.ndarray):
    """Sums of the parts assigned to each codebook entry, one table for a whole task."""
    n_parts, n_entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
        for batch in _chunks(batches):
            parts, index, _ = _assigned(batch, codebooks, pivots)
            slots = (index + np.arange(n_parts) * n_entries).ravel()
            np.add.at(totals, slots, parts.reshape(-1, width))
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(totals[used].ravel()), pa.array(np.repeat(counts[used], width))], ["slot", "at", "total", "n"])
    return summed


def _codes(codebooks: np.ndarray, pivots: np.ndarray, kept: list[str]):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            _, index, distance = _assigned(batch, codebooks, pivots)
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))],
                [*kept, "code", "error"])
    return coded


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Compressed:
    """Learn a codebook of up to 256 ``entries`` for each part position and encode every vector.

    ``vectors`` needs ``vec_id`` (integer), ``embedding`` (array of numbers)
    and ``label`` (integer); other columns are ignored.  The codebooks start
    from the vectors with the smallest ids; each round replaces every entry by
    the rounded-down mean of its parts, and unused entries stay.  The codes
    have ``vec_id``, ``label``, ``code`` (entry of each part, two hexadecimal
    digits) and ``error`` (squared distance, summed over the parts).

    Left out are vectors that are null, empty or hold a null, an infinity or
    a NaN, and those whose length isn't that of the vector with the smallest
    id.  That length must be a multiple of ``parts``.  Repeated rows are
    encoded each.  With fewer vectors than entries, the codebooks are shorter;
    without any, the result is empty.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-FARTHEST), F.least(
        F.lit(FARTHEST), x.cast("double") * SCALE))).cast("int"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    kept = (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    scaled.alias("components")))
    seeds = [r.components for r in kept.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).collect()]
    schema = "vec_id long, label long, code string, error long"
    width = len(seeds[0]) if seeds else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    seeds = [s for s in seeds if len(s) == width]
    codebooks = np.array(seeds, np.int64).reshape(len(seeds), parts, width // parts).transpose(1, 0, 2)
    if not seeds:
        return Compressed(vectors.sparkSession.createDataFrame([], schema), codebooks)

    pivots = np.stack([spread_pivots(part) for part in codebooks])
    measured = stage(kept.where(F.size("components") == width).mapInArrow(
        _with_pivot_distances(pivots), "vec_id long, label long, components array<int>, pivot_distances array<float>"),
        "vector-codes", "measured")
    for _ in range(rounds):
        sums = (measured.mapInArrow(_sums(codebooks, pivots), "slot long, at long, total long, n long")
                .groupBy("slot", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        codebooks = codebooks.copy()
        for slot, at, total, n in sums:
            codebooks[slot // len(seeds), slot % len(seeds), at] = total // n
    return Compressed(measured.mapInArrow(_codes(codebooks, pivots, ["vec_id", "label"]), schema), codebooks)
