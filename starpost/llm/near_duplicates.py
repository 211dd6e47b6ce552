"""Near-duplicate documents by b-bit MinHash.

Every document becomes a set of distinct word shingles.  A sketch keeps, for
each hash function, only the low bits of the smallest hash, packed into a few
words, and hashes of bands of full minima.

1. Documents with equal sets form one class, represented by its smallest id.
2. Classes that share a band fall into one family.  A family contains every
   pair that banding proposes, but no pair is written out.
3. Families are compared in blocks of bounded size.  The packed signatures
   estimate each similarity: the share of equal bit groups, corrected for
   groups that agree by chance.  Promising pairs are confirmed on full sets.
   A block returns only the links that join documents not yet joined.
4. The links' connected components are the groups of near-duplicates.

With 32 bands of 6 minima, a pair of similarity 0.85 misses every band with
probability 3e-7, and one of 0.8 with probability 6e-5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.llm.words import by_size, mixed, shingle_sets
from starpost.operators.graph import star_components
from starpost.session import stage

BANDS, ROWS, BITS = 32, 6, 4
SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
THRESHOLD = 85
#: Documents in one block of a family.
BLOCK_ROWS = 256
#: How far below the threshold an estimate may lie, over four standard deviations.
MARGIN = 0.12

_HASHES = BANDS * ROWS
_GROUP_LOW = np.uint64(0x1111111111111111)
_FACTORS = mixed(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mixed(np.arange(10_001, 10_001 + _HASHES, dtype=np.uint64))
_SKETCH = "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary"


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest hash of each set under each hash function; ``values`` holds the sets end to end."""
    out, hashed = np.empty((_HASHES, len(starts)), np.uint64), np.empty_like(values)
    for k in range(_HASHES):
        np.multiply(values, _FACTORS[k], out=hashed)
        hashed += _OFFSETS[k]
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out.T


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """Low bits of the minima, 16 groups to a 64-bit word."""
    groups = (mixed(least) & np.uint64(2 ** BITS - 1)).reshape(len(least), -1, 64 // BITS)
    return np.bitwise_or.reduce(groups << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for groups that agree by chance."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    agree = 1 - np.bitwise_count(differ & _GROUP_LOW).sum(axis=1, dtype=np.int64) / _HASHES
    return (agree - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text", 400_000):
        sets = shingle_sets(batch["text"].to_pylist(), SHINGLE_WORDS)
        sizes = np.array([len(s) for s in sets])
        bands, signatures, ids = ([None] * len(sets) for _ in range(3))
        full = np.flatnonzero(sizes)
        if len(full):
            values = np.concatenate([sets[i] for i in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            least = minima(values, starts)
            packed = packed_low_bits(least)
            banded = np.zeros((len(full), BANDS), np.uint64)
            for r in range(ROWS):
                banded = mixed(banded * _FACTORS[r] + least[:, r::ROWS])
            banded = mixed(banded + np.arange(BANDS, dtype=np.uint64) * _FACTORS[0]).view(np.int64)
            sums = np.stack([np.add.reduceat(mixed(values), starts), np.add.reduceat(mixed(~values), starts)], axis=1)
            for at, i in enumerate(full):
                bands[i], signatures[i], ids[i] = banded[at], packed[at].tobytes(), sums[at].tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "bands", "signature"])


def _links_within(threshold: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds links enough to join all linked documents of two blocks (or of one)."""
    def links(table: pa.Table) -> pa.Table:
        ids, part = (table[c].to_numpy() for c in ("doc_id", "part"))
        sets = shingle_sets(table["text"].to_pylist(), SHINGLE_WORDS)
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
        sizes = np.array([len(s) for s in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        present = np.zeros(len(numbers), bool)
        across = part.min() != part.max()
        group, found = np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            later = slice(i + 1, None)
            near = estimated_similarity(signatures[i], signatures[later]) >= threshold / 100 - MARGIN
            if across:
                near &= part[later] != part[i]
            rows = np.flatnonzero(near & (group[later] != group[i])) + i + 1
            if not len(rows):
                continue
            own = numbers[starts[i]:starts[i + 1]]
            present[own] = True
            for j in rows:
                if group[j] == group[i]:
                    continue
                both = int(np.count_nonzero(present[numbers[starts[j]:starts[j + 1]]]))
                if 100 * both >= threshold * (sizes[i] + sizes[j] - both):
                    group[group == group[j]] = group[i]
                    found.append((ids[i], ids[j]))
            present[own] = False
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def near_duplicates(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``threshold`` hundredths or more.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Returns a row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for
    that smallest id).  Null, empty and blank texts have no shingles and link
    with nothing.  Rows that repeat an id count as one document.  Rows without
    an id are kept, with a null component.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(docs.mapInArrow(_sketches, _SKETCH), "near-duplicates", "sketches")
    usable = sketches.where("doc_id is not null and set_id is not null")
    classes = stage(usable.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "near-duplicates", "classes")

    banded = (usable.join(classes, "set_id").where("doc_id = first_id")
              .select("doc_id", F.explode("bands").alias("band")))
    shared = stage(banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
                   .where("hub < last").select("band", "hub"), "near-duplicates", "bands")
    met = star_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    families = stage(met.union(met.select("component", "component").distinct()), "near-duplicates", "families")

    also = usable.select("doc_id", "set_id").join(classes, "set_id").where("doc_id <> first_id")
    repeated = (usable.groupBy("doc_id").agg(F.min("set_id").alias("one"), F.max("set_id").alias("other"))
                .where("one <> other").select("doc_id"))
    same_id = also.join(repeated, "doc_id").select("doc_id", "first_id")
    joined = star_components(_links(docs, usable, families, threshold).union(same_id))
    groups = (also.select("doc_id", "first_id").distinct()
              .join(joined.withColumnsRenamed({"node": "first_id", "component": "far"}), "first_id", "left")
              .select("doc_id", F.coalesce("far", "first_id").alias("component"))
              .union(joined.select("node", "component"))
              .groupBy("doc_id").agg(F.min("component").alias("component")))
    return (sketches.join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _links(docs: DataFrame, sketches: DataFrame, families: DataFrame, threshold: int) -> DataFrame:
    """Links between the classes of each family, found block by block."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    members = (families.join(sizes, "component")
               .select(F.col("node").alias("doc_id"), "component", "parts",
                       F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")))
    signed = members.join(sketches.select("doc_id", "signature").dropDuplicates(["doc_id"]), "doc_id")
    blocks = (docs.join(signed, "doc_id")
              .select("doc_id", "text", "signature", "component", "part",
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("doc_id", "text", "signature", "part", "component",
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    return blocks.groupBy("component", "low", "high").applyInArrow(_links_within(threshold), "a long, b long")
