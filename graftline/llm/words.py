"""Word counting in Spark, and vectorized tokenization and hashing for batches of texts."""

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, split

from graftline.llm.arrays import (
    expand_counts,
    is_run_start,
    lengths_to_offsets,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps the given ASCII separators to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def utf8_bytes(text_col: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_keeping_whitespace(text_col: str = "text") -> Column:
    """Split text into words, each with its leading whitespace. Trailing whitespace becomes an extra element."""
    return split(text_col, _WORD_END_PATTERN)


class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` spans the word indices ``first[i]:first[i + 1]``."""

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TABLE
    ):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self.starts
        self.first = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def openings(self) -> np.ndarray:
        """Return each word's eight-byte prefix as a zero-padded little-endian integer."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = splitmix64(self.openings())
        long_words = np.flatnonzero(self.lengths > 8)
        long_word_indices, chunk_indices = expand_counts(
            (self.lengths[long_words] - 1) // 8
        )
        word_indices = long_words[long_word_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = self._eight_bytes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(chunks) + offsets.astype(np.uint64)),
        )
        return hashes + self.lengths.astype(np.uint64) * _GOLDEN_RATIO_64

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def combine_hashes(
    ngram_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by its next word."""
    return splitmix64(ngram_hashes * _GOLDEN_RATIO_64 + next_word_hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return values[is_run_start(values)]
