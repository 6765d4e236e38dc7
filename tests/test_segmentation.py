"""Tests for scaling, k-means and cluster quality against NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_valid_kmeans_clusters,
    filter_complete_rows,
    squared_distance_matrix,
    features_table,
    generate_clustered_customers,
    collect_sorted_rows,
    to_pandas,
    z_score_matrix,
)
from tillscope import workspace
from tillscope.operators import kmeans, segmentation, stored_centres
from tillscope.operators.cluster_quality import cluster_quality
from tillscope.operators.scaling import Scaling, standardize, z_score_names
from tillscope.operators.segment_model import SegmentModel
from tillscope.operators.segmentation import (
    KMeansSweep,
    TooFewPointsError,
    fit_segments,
    with_clusters,
)
from tillscope.operators.stored_centres import StoredCentres
from tillscope.queries import segmentation as queries
from tillscope.schema import CLUSTERS_SCHEMA, FEATURES_SCHEMA, MEASURES
from tillscope.sources.models import load_segment_model, save_segment_model
from tillscope.workspace import create_inline_table

IDENTITY_SCALING = Scaling(list(MEASURES), [0.0] * 4, [1.0] * 4)
INCOMPLETE_ROWS = [
    (-1, 1e9, 0, math.inf, 1),
    (-2, math.nan, 1, 1.0, 1),
    (-3, 1e9, 1, 1.0, None),
]


@pytest.fixture(scope="module")
def customers(medium_data):
    return filter_complete_rows(
        pd.read_parquet(f"{medium_data}/prior_features.parquet")
    )


def test_z_scores_use_population_stddev_of_complete_rows(spark):
    rows = [
        (n, float(n % 2), 7, 0.1, 10 * (n % 2)) for n in range(22)
    ] + INCOMPLETE_ROWS
    scaled_df = standardize(features_table(spark, rows).repartition(7))
    assert collect_sorted_rows(scaled_df, "customer_id", *z_score_names()) == [
        pytest.approx((n, 2 * (n % 2) - 1, 0, 0, 2 * (n % 2) - 1)) for n in range(22)
    ]


@pytest.mark.parametrize("far_centres", [0, 40])
def test_assignment_breaks_ties_by_lowest_cluster_no_and_skips_incomplete_rows(
    spark, far_centres
):
    centroids = {100 + n: [50 + n] * 4 for n in range(far_centres)}
    centroids |= {9: [0, 0, 0, 0], -4: [2, 0, 0, 0]}
    features_df = features_table(
        spark, [(1, 1.0, 0, 0.0, 0), (2, 0.5, 0, 0.0, 1), *INCOMPLETE_ROWS]
    )
    assigned_df = SegmentModel(IDENTITY_SCALING, centroids).assign(features_df)
    expected = [(-4, 1), (9, 1.25), *[(None, None)] * 3]
    assert (
        collect_sorted_rows(assigned_df, "cluster_no", "squared_distance") == expected
    )


def test_model_without_centroids_assigns_null_clusters(spark):
    model = StoredCentres.from_labels(
        create_inline_table(spark, CLUSTERS_SCHEMA, [(1, 1.0, 1, 1.0, 1, None)])
    )
    assigned_df = model.assign(features_table(spark, [(1, 1.0, 1, 1.0, 1)]))
    assert collect_sorted_rows(assigned_df, "cluster_no", "squared_distance") == [
        (None, None)
    ]


def test_latest_saved_model_round_trips_exactly(spark, folder):
    with pytest.raises(FileNotFoundError, match="no model"):
        load_segment_model(spark, folder)
    for model in (
        SegmentModel(IDENTITY_SCALING, {0: [1.0] * 4}),
        SegmentModel(IDENTITY_SCALING, {3: [1 / 3] * 4}),
    ):
        save_segment_model(spark, model, folder)
        assert load_segment_model(spark, folder) == model


def test_sweep_finds_elbow_and_recovers_synthetic_clusters(spark):
    features_df = features_table(
        spark, generate_clustered_customers() + INCOMPLETE_ROWS
    )
    sweep = KMeansSweep(features_df)
    assert sweep.best_count() == 4
    labels = collect_sorted_rows(
        with_clusters(features_df, sweep.model()), "customer_id", "cluster_no"
    )
    assert labels == [
        (customer_id, customer_id // 25 if customer_id >= 0 else None)
        for customer_id in range(-3, 100)
    ]


def test_k_above_distinct_point_count_is_skipped_or_raises(spark):
    features_df = features_table(
        spark, [(n, float(n % 3), 1, 1.0, 1) for n in range(30)] + INCOMPLETE_ROWS
    )
    assert collect_sorted_rows(KMeansSweep(features_df).elbow(), "k") == [(2,), (3,)]
    for insufficient_df in (features_df, features_df.limit(0)):
        with pytest.raises(TooFewPointsError, match="4 distinct customers"):
            fit_segments(insufficient_df)


def test_points_closer_than_grid_resolution_get_separate_clusters(spark):
    spends = [0.0, 0.01, 0.03, 1e6] * 3
    features_df = features_table(
        spark, [(n, spend, 1, 1.0, 1) for n, spend in enumerate(spends)]
    )
    labels = collect_sorted_rows(
        with_clusters(features_df, fit_segments(features_df)),
        "customer_id",
        "cluster_no",
    )
    assert labels == [(customer_id, customer_id % 4) for customer_id in range(12)]


def test_points_identical_after_scaling_count_as_duplicates(spark):
    spends = [0.0, 1e-300, 5.0, 9.0]
    with pytest.raises(TooFewPointsError):
        fit_segments(
            features_table(spark, [(n, x, 1, 1.0, 1) for n, x in enumerate(spends)])
        )


def test_fit_with_few_candidates_produces_valid_clusters(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(kmeans, "CANDIDATES", 100)
    features_df = spark.read.parquet(f"{medium_data}/prior_features.parquet")
    assert_valid_kmeans_clusters(
        to_pandas(with_clusters(features_df, fit_segments(features_df)))
    )


def test_fit_converges_and_ignores_row_order(spark, medium_data, customers):
    result_pdf = customers.merge(
        to_pandas(queries.fit_segment_model(spark, medium_data))
    )
    assert_valid_kmeans_clusters(result_pdf)
    points = pd.DataFrame(z_score_matrix(result_pdf))
    expected_inertia = (
        ((points - points.groupby(result_pdf.cluster_no).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert result_pdf.squared_distance.sum() == pytest.approx(
        expected_inertia, rel=0.01
    )

    shuffled_df = spark.read.parquet(
        f"{medium_data}/prior_features.parquet"
    ).repartition(5)
    refit_pdf = customers[["customer_id"]].merge(
        to_pandas(fit_segments(shuffled_df).assign(shuffled_df))
    )
    assert refit_pdf.cluster_no.tolist() == result_pdf.cluster_no.tolist()
    assert refit_pdf.squared_distance.tolist() == result_pdf.squared_distance.tolist()


def test_elbow_curve_reports_actual_inertia_of_converged_centroids(
    spark, medium_data, customers
):
    curve_pdf = to_pandas(queries.elbow_curve(spark, medium_data))
    points = z_score_matrix(customers)
    assert set(curve_pdf.k) == set(range(2, 10))
    for k, fit_pdf in curve_pdf.sort_values("cluster_no").groupby("k"):
        distances = squared_distance_matrix(points, fit_pdf[z_score_names()].to_numpy())
        labels, inertia = distances.argmin(axis=1), distances.min(axis=1).sum()
        means = np.array(
            [points[labels == cluster_no].mean(axis=0) for cluster_no in range(k)]
        )
        assert fit_pdf.z_total_spend.is_monotonic_increasing
        assert fit_pdf.num_customers.tolist() == np.bincount(labels).tolist()
        assert fit_pdf.inertia.tolist() == pytest.approx([inertia] * k)
        assert (
            squared_distance_matrix(points, means).min(axis=1).sum() >= 0.99 * inertia
        )
    assert curve_pdf.groupby("k").inertia.first().is_monotonic_decreasing


def test_selected_k_produces_valid_clusters(spark, medium_data):
    result_pdf = to_pandas(queries.choose_cluster_count(spark, medium_data))
    (k,) = result_pdf.chosen_k.unique()
    assert_valid_kmeans_clusters(result_pdf, k=k)


def test_every_seed_produces_valid_clusters(spark, medium_data, customers):
    result_pdf = customers.merge(
        to_pandas(queries.segment_stability(spark, medium_data)), how="outer"
    )
    label_columns = ["cluster_42", "cluster_43", "cluster_44"]
    for column in label_columns:
        assert_valid_kmeans_clusters(result_pdf, column)
    assert (result_pdf.stable == (result_pdf[label_columns].nunique(axis=1) == 1)).all()


@pytest.mark.parametrize("broadcast_rows", [10_000, 3])
def test_each_country_is_clustered_independently(
    spark, small_data, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    result_pdf = to_pandas(queries.segments_per_country(spark, small_data))
    assert result_pdf.cluster_no.notna().any()
    for _, country_pdf in result_pdf.groupby("country"):
        if len(filter_complete_rows(country_pdf).drop_duplicates(list(MEASURES))) < 4:
            assert country_pdf.cluster_no.isna().all()
        else:
            assert_valid_kmeans_clusters(country_pdf)


def test_per_market_clusters_match_standalone_fit(spark, small_data):
    domestic_df = spark.read.parquet(f"{small_data}/prior_features.parquet")
    foreign_df = features_table(spark, generate_clustered_customers()).withColumn(
        "market", F.lit("abroad")
    )
    combined_df = domestic_df.withColumn("market", F.lit("home")).unionByName(
        foreign_df
    )
    result_df = segmentation.with_market_clusters(combined_df, ["market"]).where(
        "market = 'home'"
    )
    expected_df = with_clusters(domestic_df, fit_segments(domestic_df))
    assert collect_sorted_rows(result_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_large_market_does_not_affect_other_markets(spark, medium_data):
    features_df = spark.read.parquet(f"{medium_data}/prior_features.parquet")
    features_df = features_df.withColumn("market", F.col("customer_id") % 3)
    synthetic_features = (
        F.pmod(F.xxhash64("id", F.lit(axis)), 1000)
        + F.expr(f"if(id % 4 = {axis}, 1000, 0)")
        for axis in range(4)
    )
    large_market_df = spark.range(400_000).select(
        F.col("id").alias("customer_id"), *synthetic_features, F.lit(9)
    )
    result_df = segmentation.with_market_clusters(
        features_df.union(large_market_df), ["market"]
    ).where("market < 9")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        segmentation.with_market_clusters(features_df, ["market"])
    )


def test_refinement_matches_reference_lloyd_iterations(spark, medium_data, customers):
    points, centroids = z_score_matrix(customers), np.array(
        list(segmentation.STANDARD_CENTRES.values())
    )
    iterations, shift = 0, math.inf
    while shift > 1e-4:
        labels = squared_distance_matrix(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [points[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
        )
        iterations, shift, centroids = (
            iterations + 1,
            ((new_centroids - centroids) ** 2).sum(),
            new_centroids,
        )
    distances = squared_distance_matrix(points, centroids)
    labels = distances.argmin(axis=1)
    sizes = np.bincount(labels)
    inertias = np.bincount(labels, distances.min(axis=1))
    assert collect_sorted_rows(queries.refine_given_centres(spark, medium_data)) == [
        pytest.approx((n, *centroids[n], sizes[n], inertias[n], iterations))
        for n in range(4)
    ]


def test_empty_cluster_centroid_is_unchanged(spark):
    features_df = features_table(
        spark, [(1, 1.0, 0, 0.0, 0), (2, 3.0, 0, 0.0, 0), *INCOMPLETE_ROWS]
    )
    initial_model = SegmentModel(IDENTITY_SCALING, {5: [0.0] * 4, 2: [50.0] * 4})
    model, iterations = segmentation.refine_model(initial_model, features_df)
    assert iterations == 2
    assert collect_sorted_rows(segmentation.describe_centres(model, features_df)) == [
        (2, 50, 50, 50, 50, 0, 0),
        (5, 2, 0, 0, 0, 2, 2),
    ]


def test_model_from_labels_supports_more_clusters_than_broadcast_limit(spark):
    num_clusters = workspace.MAX_BROADCAST_ROWS + 1
    stored_df = create_inline_table(
        spark,
        CLUSTERS_SCHEMA,
        [(n, float(n), 1, 1.0, 1, -n) for n in range(num_clusters)],
    )
    new_customers_df = features_table(
        spark, [(1, 7.2, 1, 1.0, 1), (2, 1e9, 1, 1.0, 1), INCOMPLETE_ROWS[0]]
    )
    assigned_df = StoredCentres.from_labels(stored_df).assign(new_customers_df)
    assert collect_sorted_rows(assigned_df, "customer_id", "cluster_no") == [
        (-1, None),
        (1, -7),
        (2, 1 - num_clusters),
    ]


@pytest.mark.parametrize("per_block", [1000, 1])
def test_cluster_quality_matches_pairwise_reference(
    spark, small_data, monkeypatch, per_block
):
    monkeypatch.setattr(stored_centres, "CENTRES_PER_BLOCK", per_block)
    members_pdf = filter_complete_rows(
        pd.read_parquet(f"{small_data}/dim_customer_clusters.parquet")
    ).dropna()
    points = z_score_matrix(members_pdf)
    labels = members_pdf.cluster_no.to_numpy(int)
    cluster_nos = sorted(set(labels))
    pairwise_distances = squared_distance_matrix(points, points)
    centroids = np.array([points[labels == n].mean(axis=0) for n in cluster_nos])
    centroid_distances = squared_distance_matrix(points, centroids)
    expected = []
    for index, cluster_no in enumerate(cluster_nos):
        in_cluster = labels == cluster_no
        a = pairwise_distances[in_cluster][:, in_cluster].sum(axis=1) / max(
            in_cluster.sum() - 1, 1
        )
        inter_cluster_distances = [
            pairwise_distances[in_cluster][:, labels == n].mean(axis=1)
            for n in cluster_nos
            if n != cluster_no
        ]
        b = np.min(inter_cluster_distances, axis=0)
        silhouette = ((b - a) / np.maximum(a, b)).mean() if in_cluster.sum() > 1 else 0
        num_misassigned = (
            centroid_distances[in_cluster].min(axis=1)
            < centroid_distances[in_cluster, index]
        ).sum()
        inertia = centroid_distances[in_cluster, index].sum()
        expected.append(
            pytest.approx(
                (cluster_no, in_cluster.sum(), inertia, num_misassigned, silhouette)
            )
        )
    assert (
        collect_sorted_rows(queries.stored_cluster_quality(spark, small_data))
        == expected
    )


def test_silhouette_handles_singletons_identical_clusters_and_single_cluster(spark):
    members = [(0.1, 0)] * 3 + [(0.1, 1)] * 7 + [(9.0, 2)]
    rows = [
        (n, spend, 1, 1.0, 1, cluster_no)
        for n, (spend, cluster_no) in enumerate(members)
    ]
    df = create_inline_table(spark, {**FEATURES_SCHEMA, "cluster_no": "int"}, rows)
    assert collect_sorted_rows(cluster_quality(df)) == [
        (0, 3, 0, 0, 0),
        (1, 7, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        cluster_quality(df.where("cluster_no = 1")), "silhouette"
    ) == [(None,)]
    assert cluster_quality(df.limit(0)).isEmpty()
