"""Words and word shingles of texts as 64-bit hashes, in numpy arrays.

The functions run inside Arrow functions on the executors.  Words are runs of
characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by a worker before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 1_000_000

_FOLD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Words hashed at once; bounds the memory that a long text takes.
_HASHED_AT_ONCE = 100_000


class Remembered(dict):
    """Values of a function of one word, kept for the words met lately."""

    def __init__(self, value_of: Callable):
        super().__init__()
        self.value_of = value_of

    def __missing__(self, word):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.value_of(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that nearby inputs give unrelated outputs."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, in order; of all words when there are fewer."""
    n = len(words)
    if n == 0:
        return words
    width = min(width, n)
    out = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        out = out * _FOLD + words[k:n - width + 1 + k]
    return mixed(out)


class WordPlaces(NamedTuple):
    """Where the words of several texts lie: word k is ``letters[first[k]:stop[k]]``, in lower case.

    ``upto`` tells for each text how many words there are up to its end.
    """
    letters: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    upto: np.ndarray


def word_places(texts: list[str | None]) -> WordPlaces:
    """Find the words of all texts at once."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    letters = _LOWER[np.frombuffer(b" ".join([*encoded, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(~_SPACE[letters], prepend=False, append=False))
    return WordPlaces(letters, edges[::2], edges[1::2], np.searchsorted(edges[::2], np.cumsum([len(e) + 1 for e in encoded])))


def word_hashes(words: WordPlaces) -> np.ndarray:
    """64-bit hash of every word: each byte times a random number for its place in the word, added up and mixed."""
    hashes = np.zeros(len(words.first), np.uint64)
    for start in range(0, len(hashes), _HASHED_AT_ONCE):
        some = slice(start, start + _HASHED_AT_ONCE)
        sizes = words.stop[some] - words.first[some]
        ahead = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(ahead, sizes)
        letters = words.letters[place + np.repeat(words.first[some], sizes)].astype(np.uint64) + np.uint64(1)
        factors = mixed(np.arange(1, sizes.max() + 1, dtype=np.uint64)) | np.uint64(1)
        hashes[some] = mixed(np.add.reduceat(letters * factors[place], ahead))
    return hashes


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Distinct word shingles of each text, sorted."""
    words = word_places(texts)
    hashes = word_hashes(words)
    runs, sets, start = windows(hashes, width), [], 0  # runs that reach into the next text are left out below
    for stop in words.upto.tolist():
        own = np.sort(runs[start:stop - width + 1] if stop - start >= width else windows(hashes[start:stop], width))
        sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
        start = stop
    return sets


def by_size(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of ``column`` or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
