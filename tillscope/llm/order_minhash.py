"""Order MinHash sketches (Marçais et al., 2019) of texts as sequences of word shingles.

Each shingle is tagged with its occurrence index within its text, so repeats are distinct. For each
of several hash functions, the tagged shingles with the smallest hashes are sampled and hashed
together in text order. Two texts collide on the resulting key only if they contain those shingles
in the same order, so the collision probability tracks edit similarity.
"""

import hashlib
from itertools import pairwise

import numpy as np

from tillscope.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    get_run_offsets,
    splitmix64,
    sum_segments,
)

PARITY_BITS = 1024

_OVERSAMPLING = 6


def hash_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence index within its text."""
    keys = shingles + splitmix64(np.arange(len(offsets) - 1))[get_segment_ids(offsets)]
    order = np.argsort(keys)
    run_offsets = get_run_offsets(keys[order])
    stable_order = np.sort(get_segment_ids(run_offsets) << 32 | order).astype(np.uint32)
    occurrence_indices = np.empty(len(keys), np.uint64)
    occurrence_indices[stable_order] = concat_ranges(0, np.diff(run_offsets))
    return splitmix64(shingles + occurrence_indices)


def compute_sketches(
    occurrence_hashes: np.ndarray, offsets: np.ndarray, num_tables: int, samples: int
) -> np.ndarray:
    """Return ``num_tables`` keys per text. Texts with under ``samples`` shingles use them all."""
    sizes = np.diff(offsets)
    text_ids = get_segment_ids(offsets)
    sample_counts = np.minimum(sizes, samples)
    ranks = concat_ranges(0, sample_counts).astype(np.uint64)
    # Sort only hashes below a per-text threshold, set to admit several times the sample size.
    max_hash = np.iinfo(np.uint64).max
    thresholds = (
        max_hash
        // np.maximum(1, sizes // (_OVERSAMPLING * samples)).astype(np.uint64)[text_ids]
    )

    keys = np.empty((len(sizes), num_tables), np.uint64)
    hashes = np.empty_like(occurrence_hashes)
    shift = max(1, len(sizes).bit_length())
    text_bits = np.arange(len(sizes), dtype=np.uint64) << 64 - shift
    for table, multiplier in enumerate(
        splitmix64(np.arange(num_tables)) | np.uint64(1)
    ):
        is_candidate = (
            np.multiply(occurrence_hashes, multiplier, out=hashes) <= thresholds
        )
        candidates = np.flatnonzero(is_candidate)
        if (
            is_undersampled := np.diff(np.searchsorted(candidates, offsets))
            < sample_counts
        ).any():
            candidates = np.flatnonzero(is_candidate | is_undersampled[text_ids])
        sorted_candidates = candidates[
            np.argsort(text_bits[text_ids[candidates]] | hashes[candidates] >> shift)
        ]
        sample_indices = np.sort(
            sorted_candidates[
                concat_ranges(np.searchsorted(candidates, offsets[:-1]), sample_counts)
            ]
        )
        keys[:, table] = sum_segments(
            splitmix64(hashes[sample_indices] + ranks),
            lengths_to_offsets(sample_counts),
            np.uint64,
        )
    return keys.view(np.int64)


def compute_parity_bitmaps(
    occurrence_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build one bitmap of 64-bit words per text, toggling one bit per shingle occurrence.

    The Hamming distance between two bitmaps is a lower bound on the number of shingle occurrences
    found in only one of the two texts.
    """
    bitmaps = np.zeros((len(offsets) - 1, PARITY_BITS // 64), np.uint64)
    bit_indices = occurrence_hashes % np.uint64(PARITY_BITS)
    word_indices = get_segment_ids(offsets) * bitmaps.shape[1] + (
        bit_indices >> np.uint64(6)
    ).astype(np.int64)
    np.bitwise_xor.at(
        bitmaps.ravel(), word_indices, np.uint64(1) << (bit_indices & np.uint64(63))
    )
    return bitmaps.view(np.int64)


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each text's full shingle sequence."""
    return [
        hashlib.sha256(shingles[start:stop]).digest()[:16]
        for start, stop in pairwise(offsets)
    ]
