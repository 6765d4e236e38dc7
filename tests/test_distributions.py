"""Tests for quantiles, ranks, histograms and densities, using NumPy as the reference."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, to_pandas
from tillscope import workspace
from tillscope.operators import distributions, profiling
from tillscope.operators.density import estimate_binned_density
from tillscope.operators.quantiles import exact_quantiles
from tillscope.operators.ranking import top_per_group, with_global_row_index
from tillscope.queries import audit
from tillscope.queries import distributions as queries
from tillscope.workspace import create_inline_table


def column(spark, *values):
    return create_inline_table(
        spark, {"group": "int", "x": "double"}, [(0, value) for value in values]
    )


@pytest.fixture(scope="module")
def clusters(medium_data):
    return pd.read_parquet(f"{medium_data}/dim_customer_clusters.parquet")


def get_finite_values(clusters, cluster_no, measure):
    values = clusters.loc[clusters.cluster_no == cluster_no, measure].to_numpy(float)
    return values[np.isfinite(values)]


@pytest.mark.parametrize("broadcast_rows", [10_000, 3])
def test_grouped_quantiles_match_numpy(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(3)
    groups = [
        np.concatenate([rng.lognormal(0, 4, 4000), np.zeros(2000), -rng.random(501)]),
        rng.integers(0, 3, 500).astype(float),
        np.array([-0.0, 0.0, 1e300, -1e300]),
        np.array([7.0]),
    ]
    rows = [
        (group_id, float(x)) for group_id, values in enumerate(groups) for x in values
    ]
    rows += [(0, math.nan), (1, math.inf), (4, None), (None, 1.0)]
    probabilities = {
        "least": 0.0,
        "low": 0.013,
        "median": 0.5,
        "high": 0.75,
        "greatest": 1.0,
    }
    df = create_inline_table(spark, {"group": "int", "x": "double"}, rows)

    actual = collect_sorted_rows(exact_quantiles(df, ["x"], ["group"], probabilities))

    assert [row[:3] for row in actual] == [
        (n, "x", len(values)) for n, values in enumerate(groups)
    ]
    for row, values in zip(actual, groups):
        assert row[3:] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        )


def test_global_row_index_is_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1000).withColumn("tied", F.col("id") % 3)
    ranked_df = with_global_row_index(df, [F.desc("tied"), "id"])
    expected_ids = sorted(range(1000), key=lambda n: (-(n % 3), n))
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(ranked_df, "position", "id") == list(
        enumerate(expected_ids)
    )
    assert set(collect_sorted_rows(ranked_df, "num_rows")) == {(1000,)}
    assert with_global_row_index(df.where("id < 0"), ["id"]).isEmpty()


@pytest.mark.parametrize("limit", [2, 1500])
def test_returns_top_n_rows_per_group(spark, limit):
    df = spark.range(4001).withColumn("alone", F.col("id") == 0)
    top_df = top_per_group(df, ["alone"], [F.desc("id")], limit, rank="rank")
    expected = [(False, rank, 4001 - rank) for rank in range(1, limit + 1)] + [
        (True, 1, 0)
    ]
    assert collect_sorted_rows(top_df, "alone", "rank", "id") == expected


def test_histogram_puts_maximum_in_last_bin_and_constant_in_first(spark):
    def collect_histogram(*values):
        histogram_df = distributions.compute_histogram(
            column(spark, *values), ["x"], bins=2
        )
        return collect_sorted_rows(
            histogram_df, "bin", "bin_low", "bin_high", "num_customers"
        )

    assert collect_histogram(0.0, 5.0, 10.0, None, math.inf) == [
        (1, 0, 5, 1),
        (2, 5, 10, 2),
    ]
    assert collect_histogram(3.0, 3.0) == [(1, 3, 3, 2), (2, 3, 3, 0)]
    assert collect_histogram(math.nan) == []


def test_whiskers_end_at_observed_values_and_fences_are_inclusive(spark):
    def collect_box_stats(*values):
        return collect_sorted_rows(
            distributions.box_stats(column(spark, *values), ["x"], ["group"])
        )

    assert collect_box_stats(1.0, 2.0, 3.0, 4.0, 100.0) == [
        (0, "x", 5, 2, 3, 4, 1, 4, 1)
    ]
    assert collect_box_stats(1.0, 2.0, 3.0, 4.0, 7.0) == [(0, "x", 5, 2, 3, 4, 1, 7, 0)]


def test_describe_numeric_handles_full_constant_single_value_and_null_columns(spark):
    schema = {
        "a.b": "int",
        "flat": "double",
        "once": "double",
        "void": "double",
        "text": "string",
    }
    rows = [(n, 0.1, 5.0 if n == 1 else math.nan, None, "x") for n in (1, 2, 3, 4)]
    assert collect_sorted_rows(
        profiling.describe_numeric(create_inline_table(spark, schema, rows))
    ) == [
        ("a.b", 4, 2.5, pytest.approx(math.sqrt(5 / 3)), 1, 1.75, 2.5, 3.25, 4),
        ("flat", 4, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("once", 1, 5, None, 5, 5, 5, 5, 5),
        ("void", 0, *[None] * 7),
    ]


def test_correlation_is_null_for_constant_and_null_columns(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id + 5000000000 AS id",
        "-2 * id AS falling",
        "0.1D AS flat",
        "double(NULL) AS void",
    )
    actual = collect_sorted_rows(
        profiling.correlations(df).where("left_column = 'id'").drop("left_column")
    )
    assert actual == [
        ("falling", 1000, pytest.approx(-1)),
        ("flat", 1000, None),
        ("id", 1000, 1),
        ("void", 0, None),
    ]


def test_profile_counts_infinity_and_empty_strings_as_non_missing(spark):
    input_df = create_inline_table(
        spark, {"x": "double", "s": "string"}, [(math.nan, ""), (math.inf, "NA")]
    )
    profile_df, empty_profile_df = (
        profiling.profile_columns(df) for df in (input_df, input_df.limit(0))
    )
    assert collect_sorted_rows(profile_df) == [
        ("s", 2, "string", 2, 2),
        ("x", 1, "double", 2, 1),
    ]
    assert (
        collect_sorted_rows(empty_profile_df, "num_rows", "num_filled") == [(0, 0)] * 2
    )


def test_table_profiles_match_pandas(spark, small_data):
    expected = []
    for name in audit.PROFILED_TABLES:
        pdf = pd.read_parquet(f"{small_data}/{name}.parquet")
        expected += [
            (name, c, n, len(pdf), pdf[c].count()) for n, c in enumerate(pdf, 1)
        ]
    assert collect_sorted_rows(
        audit.table_profiles(spark, small_data).drop("data_type")
    ) == sorted(expected)


def test_preview_is_deterministic_and_sorts_null_keys_last(spark):
    df = create_inline_table(
        spark, {"x": "int", "id": "int"}, [(0, None), (2, 1), (1, 1), (0, 2)]
    )
    assert [tuple(row) for row in profiling.preview(df, ["id"], 2).collect()] == [
        (1, 1),
        (2, 1),
    ]


def compute_exact_kde(values, xs):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((xs[:, None] - values) / bandwidth) ** 2) / 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))


def assert_density_close(curve, values):
    curve = curve.sort_values("point")
    xs = np.linspace(values.min(), values.max(), 200)
    assert curve.x.to_numpy() == pytest.approx(xs)
    expected = compute_exact_kde(values, xs)
    assert np.abs(curve.density.to_numpy() - expected).max() <= 0.01 * expected.max()


def test_cluster_densities_are_within_one_percent(spark, medium_data, clusters):
    densities = to_pandas(queries.approx_cluster_density(spark, medium_data))
    curves = densities.groupby(["cluster_no", "measure"])
    assert len(curves) == 2 * clusters.cluster_no.nunique()
    for (cluster_no, measure), curve in curves:
        assert_density_close(curve, get_finite_values(clusters, cluster_no, measure))


def test_density_is_accurate_when_most_values_fall_between_grid_points(spark):
    values = np.append(np.random.default_rng(5).normal(0, 30, 20_000), [-1e5, 1e5])
    assert_density_close(
        to_pandas(estimate_binned_density(column(spark, *values.tolist()), ["x"])),
        values,
    )
    assert estimate_binned_density(column(spark, 1.0, 1.0, None), ["x"]).isEmpty()


def test_approx_quartiles_are_within_rank_tolerance(spark, medium_data, clusters):
    actual = queries.approx_cluster_quartiles(spark, medium_data).collect()
    assert len(actual) == 4 * clusters.cluster_no.nunique()
    for row in actual:
        values = get_finite_values(clusters, row.cluster_no, row.measure)
        assert row.num_values == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for probability, estimate in [
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ]:
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_stratified_sample_is_uniform_deterministic_and_keeps_small_clusters(
    spark, medium_data, clusters
):
    sample = to_pandas(queries.scatter_sample(spark, medium_data))
    valid_customers = clusters[
        np.isfinite(clusters.total_spend) & clusters.recency_days.notna()
    ]
    for cluster_no, population in valid_customers.groupby("cluster_no"):
        cluster_sample = sample[sample.cluster_no == cluster_no]
        assert (
            cluster_sample.customer_id.nunique()
            == len(cluster_sample)
            == min(len(population), 500)
        )
        assert cluster_sample.weight.sum() == pytest.approx(len(population))
        for name in ("total_spend", "recency_days", "customer_id"):
            all_values, sample_values = (
                np.sort(pdf[name]) for pdf in (population, cluster_sample)
            )
            ecdfs = [
                np.searchsorted(values, all_values, "right") / len(values)
                for values in (all_values, sample_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12

    repartitioned_df = spark.read.parquet(
        f"{medium_data}/dim_customer_clusters.parquet"
    ).repartition(5)
    second_sample = to_pandas(distributions.sample_per_cluster(repartitioned_df))
    assert set(second_sample.customer_id) == set(sample.customer_id)
