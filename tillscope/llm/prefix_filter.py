"""Prefix filtering for set similarity joins: bucket sets by their rarest elements.

With all elements sorted by ascending frequency, the first element that two sets share starts a
suffix of each set that is at least as long as their overlap. A set therefore needs buckets only
for its rarest shared elements, and none if too few of its elements are shared. Elements that occur
in exactly the same sets, such as the shingles of one passage, map to a single bucket.

Frequencies are pre-aggregated per chunk and shuffled as arrays. Even an element that occurs in a
third of all sets produces only one entry per chunk, and elements are never exploded into rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_segment_ids,
    get_run_offsets,
    splitmix64,
)
from tillscope.llm.frames import compute_num_groups
from tillscope.workspace import materialize_as_parquet

ELEMENTS_PER_CHUNK = 1_000_000

_TALLY = ("elements", "holders", "marks")
_TALLY_COLUMNS = ", ".join(f"{name} array<bigint>" for name in _TALLY)


def prefix_buckets(sets: DataFrame) -> DataFrame:
    """Return ``(node, bucket)`` rows from each node's distinct ``elements`` and ``min_overlap``.

    Two nodes are guaranteed to share a bucket if their overlap meets the ``min_overlap`` of both.
    """
    sets = materialize_as_parquet(sets.withColumn("size", F.size("elements")))
    num_chunks = compute_num_groups(
        sets.agg(F.sum("size")).first()[0], ELEMENTS_PER_CHUNK
    )

    def repartition_and_group(table: DataFrame, key: str):
        return table.repartition(num_chunks, key).groupBy(key)

    def group_sets_by_chunk():
        return repartition_and_group(
            sets.withColumn("chunk", F.pmod(F.xxhash64("node"), num_chunks)), "chunk"
        )

    def count_chunk_elements(chunk: pa.Table) -> pa.Table:
        elements, row_idx = _flatten_list_column(chunk, "elements")
        fingerprints = splitmix64(chunk["node"].to_numpy()).view(np.int64)[row_idx]
        *stats, _ = _aggregate_element_counts(
            elements, np.ones_like(elements), fingerprints
        )
        rows = _group_counts_by_key("share", stats[0] % num_chunks, stats)
        return rows.append_column(
            "chunk", [np.full(len(rows), chunk["chunk"][0].as_py())]
        )

    counts = group_sets_by_chunk().applyInArrow(
        count_chunk_elements, f"share bigint, {_TALLY_COLUMNS}, chunk bigint"
    )
    shared = repartition_and_group(counts, "share").applyInArrow(
        _aggregate_shared_counts, f"chunk bigint, {_TALLY_COLUMNS}"
    )
    cogrouped = group_sets_by_chunk().cogroup(
        repartition_and_group(materialize_as_parquet(shared), "chunk")
    )
    return materialize_as_parquet(
        cogrouped.applyInArrow(_select_prefixes, "node bigint, bucket bigint")
    )


def _aggregate_shared_counts(counts: pa.Table) -> pa.Table:
    """Merge partial counts and return, per chunk, totals for its elements in multiple sets."""
    elements, row_idx = _flatten_list_column(counts, "elements")
    _, frequencies, fingerprints, inverse = _aggregate_element_counts(
        *(_flatten_list_column(counts, name)[0] for name in _TALLY)
    )
    is_shared = frequencies[inverse] > 1
    stats = [
        elements[is_shared],
        frequencies[inverse[is_shared]],
        fingerprints[inverse[is_shared]],
    ]
    return _group_counts_by_key(
        "chunk", counts["chunk"].to_numpy()[row_idx[is_shared]], stats
    )


def _select_prefixes(chunk: pa.Table, shared: pa.Table) -> pa.Table:
    shared_elements, frequencies, fingerprints, _ = _aggregate_element_counts(
        *(_flatten_list_column(shared, name)[0] for name in _TALLY)
    )
    elements, row_idx = _flatten_list_column(chunk, "elements")
    element_idx = np.searchsorted(shared_elements, elements)
    is_shared = element_idx < np.searchsorted(shared_elements, elements, "right")
    element_idx = element_idx[is_shared]
    row_idx = row_idx[is_shared]

    buckets = fingerprints[
        element_idx[
            np.lexsort((fingerprints[element_idx], frequencies[element_idx], row_idx))
        ]
    ]
    suffix_lengths = np.searchsorted(row_idx, row_idx, "right") - np.arange(
        len(row_idx)
    )
    in_prefix = suffix_lengths >= chunk["min_overlap"].to_numpy()[row_idx]
    rows = pa.table(
        {"node": chunk["node"].take(row_idx[in_prefix]), "bucket": buckets[in_prefix]}
    )
    return rows.group_by(["node", "bucket"], use_threads=False).aggregate([])


def _aggregate_element_counts(
    elements: np.ndarray, frequencies: np.ndarray, fingerprints: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct elements, their total frequencies and fingerprints, and inverse indices.

    An element's fingerprint is the XOR of the hashes of the nodes that contain it, so it identifies
    that set of nodes.
    """
    distinct, inverse = np.unique(elements, return_inverse=True)
    totals, merged_fingerprints = np.zeros((2, len(distinct)), np.int64)
    np.add.at(totals, inverse, frequencies)
    np.bitwise_xor.at(merged_fingerprints, inverse, fingerprints)
    return [distinct, totals, merged_fingerprints, inverse]


def _flatten_list_column(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    lists = table[column].combine_chunks()
    return lists.flatten().to_numpy(), get_segment_ids(
        lengths_to_offsets(lists.value_lengths().to_numpy())
    )


def _group_counts_by_key(
    key_column: str, keys: np.ndarray, stats: list[np.ndarray]
) -> pa.Table:
    """Return one row per distinct key, with its ``stats`` values collected into list columns."""
    order = np.argsort(keys)
    offsets = get_run_offsets(keys[order])
    list_columns = {
        name: to_list_array(values[order], offsets)
        for name, values in zip(_TALLY, stats)
    }
    return pa.table({key_column: keys[order[offsets[:-1]]], **list_columns})
