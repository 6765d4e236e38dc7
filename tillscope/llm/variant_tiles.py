"""Similarity edges in buckets that no key can split, such as thousands of variants of one text.

A bucket's largest connected component and its remaining members are separately hash-partitioned
into blocks of bounded size. A tile pairs a block of the remaining members with itself or another
block. Each text is therefore shuffled once per tile rather than once per pair, and members of the
largest component are never compared with each other.

Within a tile, exact shingle overlap counts filter out nearly all dissimilar pairs. The remaining
candidates are aligned, most likely first, and only while they are in different components, so a
tile yields fewer edges than it has texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.alignment import within_distance
from tillscope.llm.arrays import lengths_to_offsets, concat_ranges, sum_segments
from tillscope.llm.order_minhash import hash_occurrences
from tillscope.llm.tasks import prepare_executors
from tillscope.llm.words import Words
from tillscope.workspace import materialize_as_parquet

SHINGLES_PER_BLOCK = 250_000

_ROW_WEIGHT = 16


def find_edges_in_tiles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return edges (``first``, ``second``) with the connectivity of all similar in-bucket pairs.

    ``members`` has a ``bucket``, a ``node``, its component's ``root`` and the root of the bucket's
    largest component as ``main``. ``texts`` has one row per ``node``, with its ``text``, its
    ``size`` in shingles and the edit distance ``limit`` used when it is the longer text of a pair.
    """
    prepare_executors(members.sparkSession)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        index_pairs = np.array(
            list(_find_spanning_edges(tile, shingle_words)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            [tile["node"].take(indices) for indices in index_pairs.T],
            ["first", "second"],
        )

    return (
        _assign_tiles(members.join(texts.select("node", "size"), "node"))
        .join(texts.select("node", "limit", "text"), "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_edges, "first bigint, second bigint")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and replicate it to that block's (``low``, ``high``) tiles."""
    is_outside_main = F.col("root") != F.col("main")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("size") + _ROW_WEIGHT)) / SHINGLES_PER_BLOCK
        )

    def hash_to_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_column))

    members = materialize_as_parquet(members)
    block_counts = members.groupBy("bucket").agg(
        count_blocks(is_outside_main).alias("outer"),
        count_blocks(~is_outside_main).alias("inner"),
    )
    block = F.when(is_outside_main, hash_to_block("outer")).otherwise(
        F.col("outer") + hash_to_block("inner")
    )
    num_partners = F.col("outer") + F.when(is_outside_main, F.col("inner")).otherwise(0)
    return (
        members.join(materialize_as_parquet(block_counts), "bucket")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "block", "node", "root")
    )


def _find_spanning_edges(
    tile: pa.Table, shingle_words: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar rows across the tile's blocks, each merging two components."""
    shingles, offsets = Words.of(tile["text"].combine_chunks()).shingles(shingle_words)
    sequences = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    unique_hashes, codes = np.unique(
        hash_occurrences(shingles, offsets), return_inverse=True
    )
    limits = tile["limit"].to_numpy()
    components = tile["root"].to_numpy().copy()
    left_rows, right_rows = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    right_codes = codes[concat_ranges(offsets[right_rows], sizes[right_rows])]
    right_offsets = lengths_to_offsets(sizes[right_rows])

    for left in left_rows:
        in_left = np.zeros(len(unique_hashes), bool)
        in_left[codes[offsets[left] : offsets[left + 1]]] = True
        overlap = sum_segments(in_left[right_codes], right_offsets, np.int32)
        min_edits = np.maximum(sizes[left], sizes[right_rows]) - overlap
        slack = np.maximum(limits[left], limits[right_rows]) - min_edits
        candidates = np.flatnonzero(
            (slack >= 0) & (components[right_rows] != components[left])
        )
        pending = right_rows[candidates[np.argsort(-slack[candidates])]]
        while len(pending):
            right, pending = pending[0], pending[1:]
            limit = int(max(limits[left], limits[right]))
            if within_distance(sequences[left], sequences[right], limit):
                yield left, right
                components[components == components[right]] = components[left]
                pending = pending[components[pending] != components[left]]
