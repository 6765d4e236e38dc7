"""Text statistics that separate prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillscope.llm.arrays import (
    get_byte_buffer,
    get_segment_ids,
    matrix_to_list_array,
    get_run_offsets,
    sum_segments,
)
from tillscope.llm.frames import row_key, text_or_empty
from tillscope.llm.tasks import map_texts
from tillscope.llm.words import Words

_SENTENCE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "sentence_marks": _SENTENCE_MARKS.encode(),
    "symbols": bytes(
        sorted(set(string.punctuation.encode()) - set(_SENTENCE_MARKS.encode()))
    ),
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "log_words",
    "brevity",
)

_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 3
# Smoothing terms added to the denominators to prevent extreme ratios for very short texts.
_SPARE_BYTES, _SPARE_WORDS = 50, 10


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return ``row_key`` and a ``features`` vector, in ``FEATURES`` order, for each row.

    Features are computed from the full text only. A null text is treated as empty.
    """
    return map_texts(
        documents.select(row_key(), text_or_empty()),
        lambda texts: [matrix_to_list_array(measure(texts))],
        "features array<float>",
    )


def measure(texts: pa.Array) -> np.ndarray:
    """Compute the feature matrix, with one row of ``FEATURES`` per text.

    All but the last two features are square roots of byte or word ratios, because the first few
    symbols or repetitions are more informative than later ones.
    """
    buffer, byte_offsets = get_byte_buffer(texts)
    raw_bytes = buffer.tobytes()
    byte_counts = [
        sum_segments(
            np.frombuffer(
                raw_bytes.translate(bytes(byte in byte_class for byte in range(256))),
                bool,
            ),
            byte_offsets,
        )
        for byte_class in _BYTE_CLASSES.values()
    ]

    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    sort_keys = _pack_sort_keys(words.numbers, words.bounds)
    repeated_word_counts, top_word_counts = _count_repetitions(sort_keys, words.bounds)
    shingles, shingle_offsets = words.shingles(_PHRASE_WORDS)
    word_counts = [
        sum_segments((word_lengths <= _SHORT_WORD)[words.numbers], words.bounds),
        sum_segments((word_lengths >= _LONG_WORD)[words.numbers], words.bounds),
        sum_segments(np.diff(sort_keys, prepend=-1) == 0, words.bounds),
        repeated_word_counts,
        top_word_counts,
        _count_repetitions(_pack_sort_keys(shingles, shingle_offsets), shingle_offsets)[
            0
        ],
    ]
    smoothed_word_totals = words.counts + _SPARE_WORDS
    return np.column_stack(
        [
            *(
                np.sqrt(count / (np.diff(byte_offsets) + _SPARE_BYTES))
                for count in byte_counts
            ),
            *(np.sqrt(count / smoothed_word_totals) for count in word_counts),
            np.log(smoothed_word_totals),
            _SPARE_WORDS / smoothed_word_totals,
        ]
    ).astype(np.float32)


def _pack_sort_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the text index above each value's low 32 bits, so sorting keeps values grouped by text."""
    return get_segment_ids(offsets) << 32 | values.astype(np.uint32)


def _count_repetitions(
    sort_keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate values and the count of the most frequent value."""
    run_offsets = get_run_offsets(np.sort(sort_keys))
    first_run_idx = np.searchsorted(run_offsets, offsets)
    is_nonempty = np.diff(offsets) > 0
    max_counts = np.zeros(len(is_nonempty), np.int64)
    max_counts[is_nonempty] = np.maximum.reduceat(
        np.diff(run_offsets), first_run_idx[:-1][is_nonempty]
    )
    return np.diff(offsets) - np.diff(first_run_idx), max_counts
