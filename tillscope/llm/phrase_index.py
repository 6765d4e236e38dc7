"""A positional inverted index with phrase and proximity search.

The corpus is indexed in segments of a few megabytes, each by the task that reads it, so indexing
needs no shuffle and posting lists stay short even for the most frequent terms. The index has one
row per segment and term, holding the term's positions in that segment. The row with the empty term
lists the segment's documents.

A search reads only the postings of its query terms. In each segment, candidate start positions are
the positions of a phrase's rarest term minus that term's offset in the phrase. They are intersected
with the offset-adjusted posting lists of the other terms, rarest first.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.arrays import (
    to_binary_array,
    slice_by_weight,
    lengths_to_offsets,
    get_byte_buffer,
    concat_ranges,
)
from tillscope.llm.frames import doc_id, compute_num_groups, text_or_empty
from tillscope.llm.tasks import prepare_executors, iter_text_batches
from tillscope.llm.words import Words
from tillscope.workspace import materialize_as_parquet

SEGMENT_BYTES = 8 << 20
ITEM_BYTES_PER_BLOCK = 4 << 20

_CANDIDATES_PER_BATCH = 500_000
_POSITION_BITS = 32
_INDEX_SCHEMA = (
    "segment bigint, term string, gaps binary, "
    "documents array<struct<doc_id: bigint, n_words: bigint>>"
)
_MATCHES_SCHEMA = (
    "segment bigint, ordinal bigint, doc_id bigint, item_id string, start bigint, end bigint, "
    "exact boolean"
)


class PhraseIndex:
    """An inverted index stored at ``path``. Rows are identified by ``segment`` and ``ordinal``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        prepare_executors(spark)

    def write(self, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> None:
        """Index every word of every document. The path must not already exist.

        A null or empty text has no words, and a text larger than ``segment_bytes`` gets its own
        segment. Rows with a duplicate or null id are indexed separately. Other columns are ignored,
        and empty input produces an empty index.
        """

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                iter_text_batches(batches, segment_bytes), first_segment_id
            ):
                yield _build_inverted_index(segment_id, batch)

        postings = documents.select(doc_id(), text_or_empty()).mapInArrow(
            index_partition, _INDEX_SCHEMA
        )
        postings.write.parquet(self._path, compression="zstd")

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id`` and ``n_words`` for each indexed row."""
        return (
            self._rows()
            .filter(F.col("term") == "")
            .select("segment", F.posexplode("documents"))
            .select("segment", F.col("pos").cast("bigint").alias("ordinal"), "col.*")
        )

    def search(
        self,
        items: DataFrame,
        ngram_size: int,
        slop: int = 0,
        block_bytes: int = ITEM_BYTES_PER_BLOCK,
    ) -> DataFrame:
        """Search for each item's word n-grams. An item shorter than ``ngram_size`` is one phrase.

        Returns one row per matching span: ``segment``, ``ordinal``, ``doc_id``, ``item_id`` as a
        string, and word offsets ``start`` and ``end`` (exclusive). A match is either ``exact`` or a
        proximity match: a minimal span containing the phrase's words in order, with up to ``slop``
        other words between them. An item's overlapping matches of the same type are merged.

        Items with a null id or no words are skipped, and duplicate items count once. Items are
        broadcast in blocks of about ``block_bytes``, with one pass over each block's postings.
        """
        if ngram_size < 1 or slop < 0:
            raise ValueError(
                "a window has at least one word, and the slop cannot be negative"
            )
        items = (
            items.filter(F.col("item_id").isNotNull())
            .select(F.col("item_id").cast("string"), text_or_empty())
            .distinct()
        )
        item_bytes = F.octet_length("item_id") + F.octet_length("text")
        num_blocks = compute_num_groups(
            items.agg(F.sum(item_bytes)).first()[0], block_bytes
        )
        block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
        block_matches = (
            self._search_block(items.filter(block_id == i), ngram_size, slop)
            for i in range(num_blocks)
        )
        return reduce(DataFrame.union, block_matches)

    def _search_block(self, items: DataFrame, ngram_size: int, slop: int) -> DataFrame:
        phrases = _Phrases.of(items.toArrow(), ngram_size)
        terms = pa.table({"term": ["", *phrases.vocabulary.to_pylist()]})
        broadcast_phrases = self._spark.sparkContext.broadcast(phrases)
        try:
            return materialize_as_parquet(
                self._rows()
                .join(F.broadcast(self._spark.createDataFrame(terms)), "term", "semi")
                .groupBy("segment")
                .applyInArrow(
                    lambda segment: _search_segment(
                        segment, broadcast_phrases.value, slop
                    ),
                    _MATCHES_SCHEMA,
                )
            )
        finally:
            broadcast_phrases.unpersist()

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._path)


def _build_inverted_index(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a segment's index rows, sorted by term, with delta-encoded positions."""
    words = Words.of(batch["text"])
    term_order = pc.sort_indices(words.vocabulary).to_numpy()
    row_indices = (np.argsort(term_order) + 1)[words.numbers]
    positions = np.sort(
        row_indices << _POSITION_BITS | np.arange(len(row_indices))
    ).astype("<u4")
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=1))
    deltas = np.diff(positions, prepend=np.uint32(0))
    deltas[offsets[1:-1]] = positions[offsets[1:-1]]

    terms = words.vocabulary.take(term_order).cast(pa.string())
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], words.counts], ["doc_id", "n_words"]
    )
    doc_list_offsets = np.append(0, np.full(len(terms) + 1, len(batch))).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "segment": np.full(len(terms) + 1, segment_id),
            "term": pa.concat_arrays([pa.array([""]), terms]),
            "gaps": to_binary_array(deltas, offsets).cast(pa.binary()),
            "documents": pa.ListArray.from_arrays(doc_list_offsets, documents),
        }
    )


@dataclass(frozen=True)
class _Phrases:
    """A block's distinct n-grams, grouped by length. Each row is an item index, then term ids."""

    item_ids: pa.Array
    vocabulary: pa.Array
    by_length: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Phrases":
        words = Words.of(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, ngram_size)
        by_length = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(words.numbers, length)
            ngram_to_item = np.repeat(item_indices, ngram_counts).astype(np.int32)
            rows = np.column_stack(
                [
                    ngram_to_item,
                    ngrams[concat_ranges(words.bounds[item_indices], ngram_counts)],
                ]
            )
            by_length.append(np.unique(rows, axis=0))
        return cls(items["item_id"].combine_chunks(), words.vocabulary, by_length)


class _Postings:
    """A segment's posting lists as one sorted array of packed (list id, position) keys."""

    def __init__(self, encoded: pa.Array):
        data, byte_offsets = get_byte_buffer(encoded)
        self._bounds = byte_offsets // 4
        self.lengths = np.diff(self._bounds)
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        bases = (np.arange(len(encoded)) << _POSITION_BITS) - prefix_sums[
            self._bounds[:-1]
        ]
        keys = prefix_sums[1:] + np.repeat(bases, self.lengths)
        self._keys = np.concatenate([[-(1 << 62)], keys, [1 << 62]])

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        keys = self._keys[
            concat_ranges(self._bounds[list_ids] + 1, self.lengths[list_ids])
        ]
        return keys & (1 << _POSITION_BITS) - 1

    def next(
        self, list_ids: np.ndarray, positions: np.ndarray, direction: int = 1
    ) -> np.ndarray:
        """Return each list's next position in ``direction``; a far out-of-range value if none."""
        bases = list_ids << _POSITION_BITS
        if direction > 0:
            indices = np.searchsorted(self._keys, bases + positions, "right")
        else:
            indices = np.searchsorted(self._keys, bases + positions) - 1
        return self._keys.take(indices, mode="clip") - bases


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    documents = segment["documents"].combine_chunks().flatten()
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(segment["gaps"].combine_chunks())
    term_to_list_id = (
        pc.index_in(phrases.vocabulary, value_set=segment["term"])
        .fill_null(-1)
        .to_numpy()
    )

    spans = [np.zeros((3, 0), np.int64)]
    for rows in phrases.by_length:
        rows = rows[(term_to_list_id >= 0)[rows[:, 1:]].all(axis=1)]
        item_indices = rows[:, 0].astype(np.int64)
        list_ids = term_to_list_id[rows[:, 1:]].astype(np.int64)
        for batch_slice in slice_by_weight(
            postings.lengths[list_ids].min(axis=1), _CANDIDATES_PER_BATCH
        ):
            phrase_ids, first, last = _find_occurrences(
                postings, list_ids[batch_slice], slop
            )
            within_doc = (
                last < doc_offsets[np.searchsorted(doc_offsets, first, "right")]
            )
            group_keys = 2 * item_indices[batch_slice][phrase_ids] + (
                last - first < list_ids.shape[1]
            )
            spans.append(
                _merge_overlapping_spans(
                    group_keys[within_doc], first[within_doc], last[within_doc] + 1
                )
            )

    group_keys, starts, ends = _merge_overlapping_spans(*np.hstack(spans))
    ordinals = np.searchsorted(doc_offsets, starts, "right") - 1
    return pa.table(
        {
            "segment": np.full(len(group_keys), segment["segment"][0].as_py()),
            "ordinal": ordinals,
            "doc_id": documents.field("doc_id").take(ordinals),
            "item_id": phrases.item_ids.take(group_keys // 2),
            "start": starts - doc_offsets[ordinals],
            "end": ends - doc_offsets[ordinals],
            "exact": group_keys % 2 == 1,
        }
    )


def _find_occurrences(
    postings: _Postings, list_ids: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the ``list_ids`` row index and the first and last position of each phrase match."""
    phrase_length = list_ids.shape[1]
    rarest_offsets, *other_offsets = np.argsort(postings.lengths[list_ids], axis=1).T
    rarest_list_ids = list_ids[np.arange(len(list_ids)), rarest_offsets]
    phrase_ids = np.repeat(np.arange(len(list_ids)), postings.lengths[rarest_list_ids])
    starts = postings.positions(rarest_list_ids) - rarest_offsets[phrase_ids]
    for offsets in other_offsets:
        expected = starts + offsets[phrase_ids]
        actual = postings.next(
            list_ids[phrase_ids, offsets[phrase_ids]], expected - slop - 1
        )
        phrase_ids = phrase_ids[actual <= expected + slop]
        starts = starts[actual <= expected + slop]
    if not slop:
        return phrase_ids, starts, starts + phrase_length - 1

    # Every term is within slop of its expected position. Scan backward from the rarest term to the
    # first, forward to the last, then backward again to verify order and find a minimal span.
    offset = rarest_offsets[phrase_ids]
    cursor = starts + offset
    for direction in (-1, 1, -1):
        scan_start = cursor
        for term_offset in range(phrase_length)[::direction]:
            next_positions = postings.next(
                list_ids[phrase_ids, term_offset], cursor, direction
            )
            cursor = np.where(
                (term_offset - offset) * direction > 0, next_positions, cursor
            )
        within_slop = np.abs(cursor - scan_start) < phrase_length + slop
        phrase_ids = phrase_ids[within_slop]
        scan_start = scan_start[within_slop]
        cursor = cursor[within_slop]
        offset = phrase_length - 1 if direction > 0 else 0
    return phrase_ids, cursor, scan_start


def _merge_overlapping_spans(
    group_keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans with the same group key, returning their keys, starts and ends."""
    starts = np.sort(group_keys << _POSITION_BITS | starts)
    ends = np.sort(group_keys << _POSITION_BITS | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    position_mask = (1 << _POSITION_BITS) - 1
    return np.stack(
        [starts >> _POSITION_BITS, starts & position_mask, ends & position_mask]
    )
