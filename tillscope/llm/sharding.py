"""Shuffling a corpus into equally large shards, in two passes and with SQL expressions alone.

The first pass scatters the rows into buckets by a seeded hash. There are as many buckets as it
takes for each to fit in a task's memory. The second pass puts each bucket through a Fisher-Yates
shuffle and writes it. Laid end to end, the buckets are a uniform shuffle of the whole corpus, and
the shards are equal stretches of it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import sum_or_zero
from tillscope.llm.frames import (
    broadcast_if_small,
    compute_num_groups,
    find_skewed_hashes,
    salt_skewed_hashes,
    text_or_empty,
    with_start_offset,
)
from tillscope.workspace import materialize_as_parquet

BUCKET_BYTES = 16 << 20

_ROW_OVERHEAD_BYTES = 256


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the documents in random order to ``<path>/shard=<n>``, and return what was written.

    All columns are kept as they are, and ``shard`` and ``slot`` are added or replaced. Slots run
    from 0 without gaps, in the order of the files, and the shards' row counts are at most one
    apart. The order follows from the ids and texts, ``seed`` and ``bucket_bytes``, not from the
    input's order or the cluster. A task needs memory of several times ``bucket_bytes``.

    Copies of a text scatter like any other rows, and null or empty texts are rows like any other.
    A text above ``bucket_bytes`` only makes its bucket larger. Rows with a repeated or null id are
    all kept and are scattered by their text. Those equal in both share a bucket, unless they would
    fill it: then they are scattered by their place, and only then does the input's order matter.
    An empty table gives no shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = documents.drop("shard", "slot")
    draw = F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("draw")
    size = (F.octet_length(text_or_empty()).cast("bigint") + _ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    drawn = rows.select(draw, size, F.struct("*").alias("row"))
    sizes = materialize_as_parquet(drawn.drop("row"))
    if (
        hot := find_skewed_hashes(sizes, "draw", F.col("size"), bucket_bytes)
    ) is not None:
        drawn = salt_skewed_hashes(drawn, hot)
        sizes = materialize_as_parquet(drawn.drop("row"))
    count, total_bytes = sizes.agg(F.count("*"), sum_or_zero("size")).first()
    buckets = compute_num_groups(total_bytes, bucket_bytes)
    bucket = F.pmod("draw", buckets).cast("int").alias("bucket")
    starts = materialize_as_parquet(
        with_start_offset(sizes.groupBy(bucket).count(), "bucket", "count")
    )

    scattered = drawn.select("draw", "row", bucket)
    gathered = F.array_sort(
        F.collect_list(F.struct("draw", "row")),
        lambda a, b: F.when(a["draw"] < b["draw"], -1)
        .when(a["draw"] > b["draw"], 1)
        .otherwise(0),
    )
    order = fisher_yates(F.size("records"), F.xxhash64(F.lit(seed), "bucket"))
    shuffled = (
        scattered.repartitionById(buckets, F.col("bucket"))
        .groupBy("bucket")
        .agg(gathered.alias("records"))
        .join(broadcast_if_small(starts), "bucket")
        .select(
            "start",
            F.posexplode(F.transform(order, lambda at: F.col("records")[at]["row"])),
        )
    )

    shard = F.expr(f"(start + pos) * {shards} div {max(count, 1)}")
    shard_start = F.call_function("div", shard * count + shards - 1, F.lit(shards))
    placed = shuffled.select(
        "col.*",
        (F.col("start") + F.col("pos") - shard_start).alias("slot"),
        shard.cast("int").alias("shard"),
    )
    placed.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(placed.schema).parquet(path)


def fisher_yates(size: Column, key: Column) -> Column:
    """The numbers below ``size`` after step i has swapped places i and hash(key, i) mod (i + 1).

    SQL arrays cannot be changed in place, and a copy for each swap would take quadratic time. So
    the swaps are traced backwards instead. Step i moves the number i to its target. What it finds
    there is the number of the last earlier step with that target or, if there was none, whatever
    the target's own step found. One more step per place, after all others, reads the outcome.
    """
    places = F.sequence(F.lit(0), size - 1)
    swaps = F.transform(
        places, lambda step: F.pmod(F.xxhash64(key, step), step + 1).cast("int")
    )
    doublings = F.sequence(F.lit(0), F.ceil(F.log2(size)).cast("int"))

    def outcome(steps: Column) -> Column:
        links = F.transform(
            steps, lambda step: F.nvl2(step["earlier"], step["number"], step["target"])
        )
        ends = F.aggregate(
            doublings, links, lambda to, _: F.transform(to, lambda step: to[step])
        )
        return F.transform(
            F.slice(ends, size + 1, size), lambda end: steps[end]["earlier"]
        )

    return _evaluate_once(_with_earlier_steps(F.concat(swaps, places)), outcome)


def _with_earlier_steps(targets: Column) -> Column:
    """Each step's ``number`` and ``target``, and the last ``earlier`` step with that target."""

    def linked(by_target: Column) -> Column:
        def link(step: Column, at: Column) -> Column:
            before = F.get(by_target, at - 1)
            earlier = F.when(before["target"] == step["target"], before["number"])
            return F.struct(
                step["number"].alias("number"),
                step["target"].alias("target"),
                earlier.alias("earlier"),
            )

        return F.sort_array(F.transform(by_target, link))

    steps = F.transform(
        targets, lambda to, at: F.struct(to.alias("target"), at.alias("number"))
    )
    return _evaluate_once(F.sort_array(steps), linked)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often the lambdas in ``use`` refer to it."""
    return F.transform(F.array(value), use)[0]
