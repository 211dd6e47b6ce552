"""Token counts of texts with a public tokenizer file."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.llm.words import REMEMBERED_WORDS, by_size

#: White space up to the next white space.  A token never reaches from visible text into white space,
#: so a text may be cut there.  U+001C to U+001F are white space to Python, but not to the tokenizer.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Longer pieces are encoded anew each time.
_REMEMBERED_CHARS = 100


class TokenCounter:
    """Counts tokens piece by piece, in batches of the pieces not met lately."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(tokenizer_file)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.lengths: dict[str, int] = {}

    def __call__(self, texts: list[str | None]) -> list[int]:
        if len(self.lengths) > REMEMBERED_WORDS:
            self.lengths.clear()
        pieces = [_PIECE.findall(text or "") for text in texts]
        unseen = list(set().union(*pieces).difference(self.lengths))
        self.lengths.update(zip(unseen, map(len, self.encoder.encode_batch_fast(unseen, add_special_tokens=False))))
        counts = [sum(map(self.lengths.__getitem__, own)) for own in pieces]
        for piece in unseen:
            if len(piece) > _REMEMBERED_CHARS:
                del self.lengths[piece]
        return counts


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Number of tokens of each whole text, without added special tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library
    that every worker can read.  Batches hold about as many bytes each, and
    only the counts leave the encoder.  Returns a row per input row:
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens).  Null texts count as empty.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TokenCounter(tokenizer_file)
        for batch in by_size(batches, "text", 1_000_000):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(count(batch["text"].to_pylist()), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
