"""Benchmark items inside documents, also with changed numbers, names or units.

Words become templates: numbers, units after a number and capitalised words
inside a sentence turn into typed placeholders.  Windows of template words are
hashed, and document windows join benchmark windows on the hash.  An item with
fewer words than a window is one window of its own length.  Windows that are
mostly placeholders say little, so they keep their words and match only as they
are.

Along one alignment of a document with an item, enough windows with the item's
own values make a copy, whatever happened to the rest.  Otherwise the replaced
values must map one to one (a value of the item always became the same value),
which tells a re-parameterised question from text of the same shape.  Items too
short for a long run also need enough literal words for that: "who was", before
any name, isn't a question filled in anew.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.llm.words import Remembered, by_size, windows

WINDOW_WORDS = 8
#: Windows that must match along one alignment (13 words in a row), or all that a shorter item has.
LEAST_WINDOWS = 6
#: Literal words that one window of a shorter item needs to be recognised with other values.
LEAST_LITERALS = 6
#: Bits of the filter that spares the join windows which no item has.  Its size doesn't depend on the data.
FILTER_BITS = 2 ** 24

UNITS = frozenset(b"""
    mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal ms s sec min h hr hrs day days week weeks month months year years
    second seconds minute minutes hour hours meter meters metre metres kilometer kilometers kilometre kilometres mile
    miles foot feet inch inches gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon
    gallons percent dollar dollars euro euros cent cents degree degrees mph kmh kb mb gb tb w kw v a hz khz mhz ghz
""".split())
_NUMBER = re.compile(rb"[+-]?[$]?\d[\d.,:/]*%?")
_EDGES = b"!\"#&'()*+,-./:;<=>?@[\\]^_`{|}~$%"

_LITERAL, _NUMBER_WORD, _UNIT, _CAPITALISED, _ENDS_SENTENCE = 0, 1, 2, 3, 4
_PLACEHOLDERS = np.array([0, 11, 22, 33], np.uint64)
_WINDOWS = "position int, width int, hash long, slots array<long>"


def _word_code(word: bytes) -> int:
    """Hash of a word without its punctuation; the lowest bits hold its kind and whether a sentence ends."""
    core = word.strip(_EDGES)
    plain = core.lower()
    if _NUMBER.fullmatch(word.strip(b"!\"'(),.:;?")):
        kind = _NUMBER_WORD
    elif plain in UNITS:
        kind = _UNIT
    else:
        kind = _CAPITALISED if core.decode("utf-8", "replace").istitle() else _LITERAL
    ends = _ENDS_SENTENCE if word.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b":") else 0
    return xxhash.xxh3_64_intdigest(plain) & ~7 | kind | ends


def _templates(text: str | None, codes: Remembered, inside: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template word, placeholder flag and original value of each word of a text.

    The first word starts a sentence, or is read as one ``inside`` a sentence, after a number.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    kind, value = (code & np.uint64(3)).astype(np.int64), code >> np.uint64(3)
    before = np.concatenate([[np.uint64(_NUMBER_WORD if inside else _ENDS_SENTENCE)], code[:-1]])[:len(words)]
    slot = kind == _NUMBER_WORD
    slot |= (kind == _UNIT) & ((before & np.uint64(3)) == _NUMBER_WORD)
    slot |= (kind == _CAPITALISED) & ((before & np.uint64(_ENDS_SENTENCE)) == 0)
    return np.where(slot, _PLACEHOLDERS[kind], value), slot, value


def _template_windows(key: str, widths: list[int] | None = None, known: np.ndarray | None = None) -> Callable:
    """Windows of each text; those with more placeholders than literal words are hashed with their values.

    Documents have windows of all ``widths``, as far as the filter ``known``
    holds them.  Items (without ``widths``) have windows of one width, and the
    first one in both readings of its first word, because a copy may follow
    anything.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Remembered(_word_code)
        for batch in by_size(batches, "text"):
            keys, positions, sizes, hashes, slots = [], [], [], [], []

            def add(at: int, width: int, template: np.ndarray, slot: np.ndarray, value: np.ndarray) -> None:
                hashed = windows(template, width)
                filled = np.concatenate([[0], np.cumsum(slot)])
                dense = 2 * (filled[width:] - filled[:-width]) > width
                if dense.any():
                    hashed = np.where(dense, windows(np.where(slot, template + value, value), width), hashed)
                kept = np.ones(len(hashed), bool)
                if known is not None:
                    bit = hashed % np.uint64(FILTER_BITS)
                    kept = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                for i in np.flatnonzero(kept):
                    keys.append(at)
                    positions.append(i)
                    sizes.append(width)
                    hashes.append(hashed[i])
                    slots.append(value[i:i + width][slot[i:i + width]].astype(np.int64))

            for at, text in enumerate(batch["text"].to_pylist()):
                for inside in (False, True) if widths is None else (False,):
                    words = _templates(text, codes, inside)
                    count = len(words[0])
                    for width in [min(WINDOW_WORDS, count)] if widths is None else widths:
                        if 0 < width <= count:
                            add(at, width, *words)
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(keys, pa.int64())), pa.array(positions, pa.int32()), pa.array(sizes, pa.int32()),
                 pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(slots, pa.list_(pa.int64()))],
                [key, "position", "width", "hash", "slots"])
    return found


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the remainders that the hashes leave."""
    # hash + (hash < 0) * 2^64 has the same remainder, because the filter's size divides 2^64.
    bit = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    parts = (hashes.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts:
        known[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return known


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items, whole or in part, as they are or with other values filled in.

    ``documents`` needs ``doc_id`` (integer) and ``text``, ``benchmark`` needs
    ``item_id`` (integer) and ``text``; other columns are ignored.  Returns a
    row per document and item: ``doc_id``, ``item_id``, ``matched`` (share of
    the item's windows found along the best alignment) and ``changed_values``
    (how many of the item's values were replaced there).  Null or empty texts
    match nothing, rows without an id are ignored, repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    wanted = items.mapInArrow(_template_windows("item_id"), f"item_id long, {_WINDOWS}")
    wanted = wanted.withColumnsRenamed({"position": "item_position", "slots": "item_slots"}).distinct()
    widths = [row.width for row in wanted.select("width").distinct().collect()]
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    seen = docs.mapInArrow(_template_windows("doc_id", widths, _filter_of(wanted)), f"doc_id long, {_WINDOWS}")

    # Windows that are mostly placeholders are found by their values, so they count only for copies.
    dense = 2 * F.size("item_slots") > F.col("width")
    sizes = (wanted.groupBy("item_id", "item_position").agg(F.max(dense).alias("dense"))
             .groupBy("item_id").agg(F.count("*").alias("item_windows"), F.count_if(~F.col("dense")).alias("item_shapes")))
    found = seen.join(wanted, ["width", "hash"]).where(F.size("slots") == F.size("item_slots"))
    aligned = (found.groupBy("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"))
               .agg(F.size(F.collect_set("item_position")).alias("windows"),
                    F.size(F.collect_set(F.when(F.col("slots") == F.col("item_slots"), F.col("item_position")))).alias("copied"),
                    F.size(F.collect_set(F.when(~dense, F.col("item_position")))).alias("shapes"),
                    F.max(F.when(~dense, F.col("width") - F.size("item_slots"))).alias("literals"),
                    F.array_distinct(F.flatten(F.collect_set(
                        F.when(~dense, F.arrays_zip("item_slots", "slots"))))).alias("values")))
    one_to_one = ((F.size("values") == F.size(F.array_distinct("values.item_slots")))
                  & (F.size("values") == F.size(F.array_distinct("values.slots"))))
    copy = F.col("copied") >= F.least(F.lit(LEAST_WINDOWS), "item_windows")
    whole = (F.col("shapes") >= F.col("item_shapes")) & (F.col("literals") >= LEAST_LITERALS)
    refilled = one_to_one & ((F.col("shapes") >= LEAST_WINDOWS) | whole)
    return (aligned.join(sizes, "item_id").where(copy | refilled)
            .select("doc_id", "item_id", (F.col("windows") / F.col("item_windows")).alias("matched"),
                    F.size(F.filter("values", lambda v: v["item_slots"] != v["slots"])).alias("changed_values"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("matched", (-F.col("changed_values")).alias("kept"))).alias("best"))
            .select("doc_id", "item_id", "best.matched", (-F.col("best.kept")).alias("changed_values")))
