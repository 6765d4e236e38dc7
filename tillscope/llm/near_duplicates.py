"""Classes of near copies under edit similarity, found with Order MinHash.

Two texts are linked if their sequences of word shingles can be turned into each other with edits
to at most ``1 - similarity`` of the longer one. A class is a connected group of such links.

Exact copies become one node first. Nodes that agree on a sketch key share a bucket. No bucket is
expanded into all its pairs:

1. Each member is aligned with one pivot. That settles a group of near copies, however large.
2. Where a bucket still spans several classes, the few members outside its largest class are
   aligned with the members of other classes.
3. A bucket with many such outsiders is crowded, mostly by texts that only share a passage. Its
   members are bucketed anew by their rarest shingles, which separates those texts but cannot
   separate a linked pair. The new buckets go through the first two steps.
4. A bucket that is crowded even then holds variants of one text, many of them just too far from
   the rest. It is settled in tiles of bounded size, which give links and no candidate pairs.

So two texts that share a bucket and are similar always end in one class. The corpus is read twice:
for the sketches, and for the texts of the nodes that share a bucket. All four steps work on those.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm import order_minhash
from tillscope.llm.alignment import within_distance
from tillscope.llm.arrays import to_list_array, slice_by_weight, matrix_to_list_array
from tillscope.llm.components import merge_components, replace_with_roots
from tillscope.llm.frames import (
    broadcast_if_small,
    prefilter_by_keys,
    row_key,
    temp_column_name,
    text_or_empty,
    exclude_keys,
)
from tillscope.llm.prefix_filter import prefix_buckets
from tillscope.llm.tasks import MAX_BATCH_TEXT_BYTES, map_texts
from tillscope.llm.variant_tiles import find_edges_in_tiles
from tillscope.llm.words import Words
from tillscope.workspace import materialize_as_parquet

_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """What counts as a near copy, and how candidates are drawn.

    A pair that has the share ``j`` of its shingles in common, in the same order, agrees on each of
    the ``tables`` keys with a chance of about ``j ** samples``. With the defaults, about one pair
    in 5,000 at the very edge of the similarity is missed, and one in 30 million at ``j = 0.8``.
    ``max_outsiders`` only chooses between two exact ways to finish a bucket.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    tables: int = 24
    samples: int = 3
    max_outsiders: int = 16

    def max_edits(self, size: Column) -> Column:
        """The edits allowed where the longer text has ``size`` shingles."""
        return F.floor(size * (1 - self.similarity) + _EPSILON)


def cluster_near_duplicates(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Per row: ``row_key``, ``doc_id``, ``class_id``, ``class_size`` and ``keep``.

    The class's id is its least ``doc_id``, and ``keep`` is true for one row with that id. Texts of
    any length are compared whole, and case in A to Z and punctuation do not count. A text without
    words, such as a null or empty one, is only a copy of equal texts. Repeated rows are copies.
    Rows with a repeated or null id are classed by their own text, and a null id is kept last.
    Other columns are ignored, and an empty table gives no rows.
    """
    rows = materialize_as_parquet(_sketch_documents(documents, matching))
    described = F.struct("node", "row_key", "size", "sketch", "parity")
    nodes = materialize_as_parquet(
        rows.groupBy("fingerprint")
        .agg(F.min_by(described, "node").alias("first"))
        .select("fingerprint", "first.*")
    )
    keyed = nodes.filter("size > 0").select("node", F.explode("sketch").alias("bucket"))
    buckets = _find_shared_buckets(keyed)
    classes = _PairMatcher(
        documents, nodes.join(buckets, "node", "semi"), matching
    ).classes(buckets)

    copies = rows.select("fingerprint", "row_key", "node").join(
        nodes.select("fingerprint", F.col("node").alias("root")), "fingerprint"
    )
    members = materialize_as_parquet(
        replace_with_roots(copies.drop("fingerprint"), classes, "root")
    )
    precedence = F.struct(F.col("row_key.doc_id").isNull(), "row_key", "node")
    summaries = members.groupBy("root").agg(
        F.min("row_key.doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min_by("node", precedence).alias("kept"),
    )
    keep = (F.col("node") == F.col("kept")).alias("keep")
    return members.join(materialize_as_parquet(summaries), "root").select(
        "row_key", "row_key.doc_id", "class_id", "class_size", keep
    )


def drop_near_duplicates(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """The one kept row of each class, with all its columns."""
    keys = materialize_as_parquet(
        classes.filter("class_size > 1")
        .groupBy("row_key")
        .agg(F.bool_or("keep").alias("some_stay"), F.bool_and("keep").alias("all_stay"))
        .filter("NOT all_stay")
    )
    kept = exclude_keys(documents, row_key(), keys.select("row_key"))
    key = temp_column_name("key")
    repeated = keys.filter("some_stay").select(F.col("row_key").alias(key))
    if repeated.isEmpty():
        return kept
    repeats = documents.join(broadcast_if_small(repeated), row_key() == F.col(key))
    return kept.union(repeats.dropDuplicates([key]).drop(key))


def _find_shared_buckets(keyed: DataFrame) -> DataFrame:
    """Each ``node`` that is not alone in its ``bucket``, with the least one there as ``first``."""
    pivots = (
        keyed.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter("first < last")
    )
    return materialize_as_parquet(
        keyed.join(
            broadcast_if_small(materialize_as_parquet(pivots.drop("last"))), "bucket"
        )
    )


class _PairMatcher:
    """Finds the links between ``nodes``, whose texts it fetches from ``documents`` once."""

    def __init__(self, documents: DataFrame, nodes: DataFrame, matching: MatchConfig):
        self._nodes = materialize_as_parquet(
            nodes.select("node", "row_key", "size", "parity")
        )
        self._texts = materialize_as_parquet(
            documents.select(row_key(), text_or_empty())
            .join(broadcast_if_small(self._nodes.drop("parity")), "row_key")
            .select(
                "node", "size", matching.max_edits(F.col("size")).alias("limit"), "text"
            )
            .distinct()
        )
        self._matching = matching
        self._classes: DataFrame | None = None

    def classes(self, buckets: DataFrame) -> DataFrame | None:
        """The classes that the similar pairs inside these shared buckets form."""
        self._merge(self._links_to_pivots(buckets))
        members = self._unsettled(buckets.select("bucket", "node"))
        is_crowded = F.col("outsiders") > self._matching.max_outsiders
        if not members.filter(is_crowded).isEmpty():
            refined = _find_shared_buckets(
                self._by_rarest_shingles(members.filter(is_crowded))
            )
            self._merge(self._links_to_pivots(refined))
            others = members.filter(~is_crowded).select("bucket", "node")
            members = self._unsettled(others.union(refined.select("bucket", "node")))

        self._merge(
            self._links_of_outsiders(members.filter(~is_crowded)),
            self._links_in_tiles(members.filter(is_crowded)),
        )
        return self._classes

    def _merge(self, *links: DataFrame | None) -> None:
        if found := [some for some in links if some is not None]:
            self._classes = merge_components(
                self._classes, reduce(DataFrame.union, found)
            )

    def _links_to_pivots(self, buckets: DataFrame) -> DataFrame | None:
        """Try each bucket's members against its least node."""
        return self._links(
            buckets.filter("node != first").selectExpr("first", "node AS second")
        )

    def _links_of_outsiders(self, members: DataFrame) -> DataFrame | None:
        """Try each bucket's few outsiders against its members of other classes."""
        outsiders = members.filter("root != main").select("bucket", "node", "root")
        return self._links(
            outsiders.toDF("bucket", "first", "first_root")
            .join(members, "bucket")
            .filter("root = main OR root > first_root")
            .select("first", F.col("node").alias("second"))
        )

    def _links_in_tiles(self, members: DataFrame) -> DataFrame | None:
        """Settle buckets whose outsiders are too many to be paired with every member."""
        if members.isEmpty():
            return None
        texts = prefilter_by_keys(self._texts, members.select("node"))
        return find_edges_in_tiles(members, texts, self._matching.shingle_words)

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """The members of buckets with several classes, with their ``root`` and the bucket's state.

        ``main`` is the bucket's largest class, and ``outsiders`` counts the members of the others.
        """
        members = replace_with_roots(
            members.withColumn("root", F.col("node")), self._classes, "root"
        )
        members = materialize_as_parquet(members)
        buckets = (
            members.groupBy("bucket", "root")
            .count()
            .groupBy("bucket")
            .agg(
                F.max_by("root", "count").alias("main"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
        )
        return materialize_as_parquet(
            members.join(
                materialize_as_parquet(buckets.filter("outsiders > 0")), "bucket"
            )
        )

    def _by_rarest_shingles(self, members: DataFrame) -> DataFrame:
        """New buckets for these members, in which each similar pair of them meets."""
        width = self._matching.shingle_words

        def labelled(texts: pa.Array) -> list[pa.Array]:
            shingles, bounds = Words.of(texts).shingles(width)
            labels = order_minhash.hash_occurrences(shingles, bounds)
            return [to_list_array(labels.view(np.int64), bounds)]

        overlap = (F.col("size") - F.col("limit")).alias("min_overlap")
        wanted = broadcast_if_small(members.select("node"))
        texts = self._texts.join(wanted, "node", "semi").select("node", overlap, "text")
        return prefix_buckets(map_texts(texts, labelled, "elements array<bigint>"))

    def _links(self, pairs: DataFrame) -> DataFrame | None:
        """The pairs that align; ``None`` if sizes and bitmaps alone rule out all of them."""
        pairs = pairs.distinct()
        facts = self._nodes.select("node", "size", "parity")
        for side in ("second", "first"):
            pairs = pairs.join(facts.toDF(side, f"{side}_size", f"{side}_bits"), side)
        flips = F.zip_with(
            "first_bits", "second_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))
        )
        unshared = F.aggregate(flips, F.lit(0), lambda total, more: total + more)
        least_edits = (unshared + F.abs(F.col("first_size") - F.col("second_size"))) / 2
        limit = self._matching.max_edits(F.greatest("first_size", "second_size"))
        pairs = materialize_as_parquet(
            pairs.filter(least_edits <= limit).select(
                "first", "second", limit.alias("limit")
            )
        )
        if pairs.isEmpty():
            return None

        ends = pairs.select(F.explode(F.array("first", "second")).alias("node"))
        texts = prefilter_by_keys(self._texts, ends).select("node", "text")
        # The first node may have very many partners. Joined last, it is skewed in bytes, and split.
        for side in ("second", "first"):
            pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
        width = self._matching.shingle_words
        return pairs.mapInArrow(
            lambda batches: _filter_by_edit_distance(batches, width),
            "first bigint, second bigint",
        )


def _sketch_documents(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Per row: a number as its ``node``, and its text's size in shingles, sketch and digests."""

    def sketch(texts: pa.Array) -> list:
        shingles, bounds = Words.of(texts).shingles(matching.shingle_words)
        labelled = order_minhash.hash_occurrences(shingles, bounds)
        keys = order_minhash.compute_sketches(
            labelled, bounds, matching.tables, matching.samples
        )
        return [
            np.diff(bounds),
            order_minhash.compute_fingerprints(shingles, bounds),
            matrix_to_list_array(keys),
            matrix_to_list_array(
                order_minhash.compute_parity_bitmaps(labelled, bounds)
            ),
        ]

    sketched = map_texts(
        documents.select(row_key(), text_or_empty()),
        sketch,
        "size bigint, fingerprint binary, sketch array<bigint>, parity array<bigint>",
    )
    wordless = F.unhex(F.hex("row_key.text_hash"))
    return sketched.withColumns(
        {
            "fingerprint": F.when(F.col("size") > 0, F.col("fingerprint")).otherwise(
                wordless
            ),
            "node": F.monotonically_increasing_id(),
        }
    )


def _filter_by_edit_distance(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are within their ``limit`` of edits."""

    def sequences(texts: pa.Array) -> list[np.ndarray]:
        distinct = texts.dictionary_encode()
        shingles, bounds = Words.of(distinct.dictionary).shingles(shingle_words)
        return [
            shingles[bounds[n] : bounds[n + 1]] for n in distinct.indices.to_numpy()
        ]

    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[side]).to_numpy()
            for side in ("first_text", "second_text")
        )
        for some in slice_by_weight(sizes, MAX_BATCH_TEXT_BYTES):
            pairs = batch[some]
            firsts = sequences(pairs["first_text"])
            seconds = sequences(pairs["second_text"])
            similar = list(
                map(within_distance, firsts, seconds, pairs["limit"].to_pylist())
            )
            yield pairs.select(["first", "second"]).filter(similar)
