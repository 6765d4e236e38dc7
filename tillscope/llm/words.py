"""Vectorized word splitting and shingling.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillscope.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_byte_buffer,
    concat_ranges,
    splitmix64,
)

# Maps each byte to its case-folded value, or to 0 for word separators.
_CASE_FOLD_TABLE = bytes(
    ord(chr(n).lower()) if chr(n).isalnum() else 0 for n in range(128)
) + bytes(range(128, 256))
_FNV_PRIME = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``numbers`` indexes ``vocabulary``; ``bounds`` holds text offsets."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        data, text_offsets = get_byte_buffer(texts)
        folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        in_word = folded != 0
        after_separator = np.ones(len(data) + 1, bool)
        after_separator[1:] = ~in_word
        after_separator[text_offsets] = True
        starts = np.flatnonzero(in_word & after_separator[:-1])
        before_separator = np.append(~in_word, True)
        before_separator[text_offsets] = True
        lengths = np.flatnonzero(in_word & before_separator[1:]) + 1 - starts
        words = to_binary_array(folded[in_word], lengths_to_offsets(lengths)).view(
            pa.large_string()
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``width``-word shingles in text order, and per-text offsets.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = pd.util.hash_array(vocabulary, categorize=False)[self.numbers]
        padded = np.insert(word_hashes, np.repeat(self.bounds[1:], width - 1), 0)
        window_hashes = np.zeros(max(0, len(padded) - width + 1), np.uint64)
        for offset in range(width):
            window_hashes *= _FNV_PRIME
            window_hashes += padded[offset : offset + len(window_hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = self.bounds[:-1] + np.arange(len(counts)) * (width - 1)
        return splitmix64(
            window_hashes[concat_ranges(starts, counts)]
        ), lengths_to_offsets(counts)
