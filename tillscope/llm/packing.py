"""Pack documents into fixed-capacity training sequences with little padding.

Only documents longer than a sequence are split. Chunks are hash-partitioned into bounded-size
groups, so each group reflects the corpus's length distribution, and groups are packed in parallel.
Within a group, chunks longer than a third of the capacity are paired first, since no sequence can
hold three of them. The remaining chunks are packed using best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.llm.arrays import to_binary_array, slice_by_weight, concat_ranges
from tillscope.llm.frames import (
    doc_id,
    compute_num_groups,
    find_skewed_hashes,
    salt_skewed_hashes,
    temp_column_name,
    text_or_empty,
)
from tillscope.llm.tasks import prepare_executors, iter_text_batches
from tillscope.llm.tokenizer import Tokenizer
from tillscope.workspace import materialize_as_parquet

CAPACITY = 4096
PIECES_PER_GROUP = 20_000
TOKENS_PER_GROUP = 16_000_000

_TOKENS_PER_BATCH = 250_000


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_token_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split into chunks of ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian uint32). Only a document's last chunk
    can be shorter than the capacity. A null or empty text yields one chunk with only the EOS token.
    Rows with a duplicate or null id are chunked independently. Other columns are ignored, and
    empty input returns no chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_executors(documents.sparkSession)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            token_ids, doc_offsets = tokenizer.encode(batch["text"], eos_token_id)
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            chunks = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(token_ids, chunk_offsets).cast(pa.binary()),
                }
            )
            yield from (
                chunks[batch_slice]
                for batch_slice in slice_by_weight(
                    np.diff(chunk_offsets), _TOKENS_PER_BATCH
                )
            )

    return documents.select(doc_id(), text_or_empty()).mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    ``chunks`` needs ``doc_id``, ``piece`` and ``length``. Other columns pass through, except that
    any existing assignment is overwritten. Length ties are broken by ``doc_id`` and ``piece``, so
    the result is independent of row order. Each group ends with one or a few partially filled
    sequences, a small overhead for parallel packing given thousands of sequences per group.

    If one id (including null) is skewed enough to fill a group by itself, its chunks are salted
    across all groups. Only then does the result depend on row order.
    """
    prepare_executors(chunks.sparkSession)
    assignment_schema = StructType.fromDDL("sequence_id bigint, offset bigint")
    materialized = materialize_as_parquet(chunks.drop(*assignment_schema.names))
    num_chunks, num_tokens, max_length = materialized.agg(
        F.count("*"), F.sum("length"), F.max("length")
    ).first()
    if num_chunks and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    num_groups = max(
        compute_num_groups(num_chunks, pieces_per_group),
        compute_num_groups(num_tokens, TOKENS_PER_GROUP),
    )
    hash_col = temp_column_name("draw")
    group_col = temp_column_name("group")
    hashed_chunks = materialized.withColumn(hash_col, F.xxhash64("doc_id", "piece"))
    group_fraction = F.greatest(
        F.lit(1 / pieces_per_group), F.col("length") / TOKENS_PER_GROUP
    )
    if (
        num_groups > 1
        and (
            skewed_hashes := find_skewed_hashes(
                hashed_chunks, hash_col, group_fraction, room=1
            )
        )
        is not None
    ):
        hashed_chunks = salt_skewed_hashes(hashed_chunks, skewed_hashes)

    def pack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        order = pc.sort_indices(table, sort_keys).to_numpy()
        assignments = _bin_pack(table["length"].to_numpy()[order].tolist(), capacity)
        sequence_ids, offsets = assignments[
            np.argsort(order)
        ].T  # Unsort to avoid moving token data.
        return (
            table.append_column(
                "sequence_id", [sequence_ids * num_groups + table[group_col][0].as_py()]
            )
            .append_column("offset", [offsets])
            .drop_columns(group_col)
        )

    return (
        hashed_chunks.withColumn(group_col, F.pmod(hash_col, num_groups))
        .drop(hash_col)
        .repartition(num_groups, group_col)
        .groupBy(group_col)
        .applyInArrow(
            pack_group,
            StructType([*materialized.schema, *assignment_schema]).toNullable(),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``ids`` and ordered ``pieces``.

    The offsets in ``pieces`` are the document boundaries needed to build an attention mask.
    """
    metadata_cols = ("offset", "length", "doc_id", "piece")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct(*metadata_cols, "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _bin_pack(lengths: list[int], capacity: int) -> np.ndarray:
    """Return the sequence id and offset of each chunk. ``lengths`` must be sorted descending."""
    assignments = np.zeros((len(lengths), 2), np.int64)
    num_large = sum(3 * length > capacity for length in lengths)
    free_space_index = _FreeSpaceIndex()
    num_sequences = 0

    for first, second in _pair_longest_first(lengths[:num_large], capacity):
        used = lengths[first]
        assignments[first] = num_sequences, 0
        if second is not None:
            assignments[second] = num_sequences, used
            used += lengths[second]
        free_space_index.add(num_sequences, capacity - used)
        num_sequences += 1

    for i in range(num_large, len(lengths)):
        sequence_id, free_space = free_space_index.take_tightest(lengths[i]) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        assignments[i] = sequence_id, capacity - free_space
        free_space_index.add(sequence_id, free_space - lengths[i])
    return assignments


def _pair_longest_first(
    lengths: list[int], capacity: int
) -> Iterator[tuple[int, int | None]]:
    """Greedily pair the longest remaining chunk with the longest one that fits with it, if any."""
    remaining = list(reversed(range(len(lengths))))
    while remaining:
        first = remaining.pop()
        num_candidates = bisect_right(
            remaining, capacity - lengths[first], key=lengths.__getitem__
        )
        yield first, remaining.pop(num_candidates - 1) if num_candidates else None


class _FreeSpaceIndex:
    """Sequences indexed by free space. The number of distinct sizes is bounded by the capacity."""

    def __init__(self):
        self._sizes: list[int] = []
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, free_space: int) -> None:
        if not self._sequences[free_space]:
            insort(self._sizes, free_space)
        self._sequences[free_space].append(sequence_id)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        index = bisect_left(self._sizes, length)
        if index == len(self._sizes):
            return None
        free_space = self._sizes[index]
        if len(self._sequences[free_space]) == 1:
            del self._sizes[index]
        return self._sequences[free_space].pop(), free_space
