"""Pack documents into training sequences by conflict-constrained best fit.

Documents are dealt into blocks of bounded size by a hash of their id, and
every block is packed on its own, so packing grows with the cluster.  Within a
block, open sequences are ordered by the room they have left.  A document goes
into the tightest one that has room and shares neither its source nor its
duplicate cluster; the search walks on through the successors until it finds
such a sequence.  Each sequence carries two bitmaps for that: the sources and
the clusters it holds.  Documents longer than a sequence are cut into pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a sequence.
CAPACITY = 2048
#: Documents packed together on average.
BLOCK_ROWS = 4096

PLACEMENTS = "doc_id long, piece int, first_word long, n_words int, sequence_id string, position int"


def best_fit(items: Iterable[tuple[int, int, int]], capacity: int) -> list[tuple[int, int]]:
    """Sequence and position of each (size, source, cluster), given in any order; largest first is tightest.

    Sizes lie between 0 and ``capacity``; a source or cluster of -1 is
    unknown and conflicts with nothing.
    """
    order: list[tuple[int, int]] = []  # (room left, sequence), tightest first
    sources: list[int] = []
    clusters: list[int] = []
    holding: Counter = Counter()  # sequences that hold a source, to see at once when all do
    placed = []
    for size, source, cluster in items:
        source_bit, cluster_bit = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        at = bisect_left(order, (size, -1)) if holding[source] < len(sources) or not source_bit else len(order)
        while at < len(order) and (sources[order[at][1]] & source_bit or clusters[order[at][1]] & cluster_bit):
            at += 1
        if at < len(order):
            room, sequence = order.pop(at)
        else:
            room, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        placed.append((sequence, capacity - room))
        sources[sequence] |= source_bit
        clusters[sequence] |= cluster_bit
        holding[source] += 1
        insort(order, (room - size, sequence))
    return placed


def _pack(capacity: int):
    def packed(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["n_words", "doc_id", "cluster", "piece"], ascending=[False, True, True, True])
        numbers = [pd.factorize(block[c])[0] for c in ("source", "cluster")]
        found = best_fit(zip(block.n_words.tolist(), *(n.tolist() for n in numbers)), capacity)
        out = block[["doc_id", "piece", "first_word", "n_words"]].copy()
        out["sequence_id"] = [f"{block.block.iloc[0]}-{sequence}" for sequence, _ in found]
        out["position"] = [position for _, position in found]
        return out
    return packed


def sizes(documents: DataFrame, *also: str) -> DataFrame:
    """What packing needs to know of each document (its number of words instead of the text), and the columns ``also``."""
    words = F.size(F.expr(r"regexp_extract_all(coalesce(text, ''), '\\S+', 0)"))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string"),
                            F.xxhash64("text").alias("same_text"), words.alias("words"), *also)


def pack(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every document's words in sequences of at most ``capacity`` words.

    ``documents`` needs ``doc_id`` (integer), ``text`` and ``source``; other
    columns are ignored.  Documents with equal texts form a duplicate cluster.
    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``first_word``
    (words before it in the text), ``n_words``, ``sequence_id`` and
    ``position`` (words before it in the sequence).  Null and blank texts get
    one piece without words.  Documents without a source conflict only by
    cluster.  Rows that repeat an id are placed each on its own.
    """
    return pack_sized(sizes(documents).withColumn("cluster", F.lit(None)), capacity)


def pack_sized(sized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack`` for documents that ``sizes`` has measured, with their duplicate cluster in the integer column ``cluster``.

    Where it is null, documents with equal texts form a cluster."""
    blocks = max(1, round(sized.count() / BLOCK_ROWS))
    sized = sized.withColumn("cluster", F.coalesce(F.col("cluster").cast("long"), "same_text"))
    pieces = (sized.withColumn("piece", F.explode(F.sequence(
                  F.lit(0), F.greatest(F.ceil(F.col("words") / capacity).cast("int") - 1, F.lit(0)))))
              .select("doc_id", "source", "cluster", "piece",
                      (F.col("piece").cast("long") * capacity).alias("first_word"),
                      F.least(F.lit(capacity), F.col("words") - F.col("piece") * capacity).alias("n_words"),
                      F.pmod(F.xxhash64("doc_id", "same_text", "piece"), F.lit(blocks)).alias("block")))
    return pieces.groupBy("block").applyInPandas(_pack(capacity), PLACEMENTS)
