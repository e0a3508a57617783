"""K-means tests: deterministic steps match a reference, randomised ones meet a baseline cost."""

import numpy as np
import pytest

from blotterflow.plans import clustering
from blotterflow.sinks.model_store import ModelStore
from tests import brute_force, town


def collect_sorted_clusters(clusters_df):
    return clusters_df.toPandas().sort_values("cluster_no")


def saved_centres(data_dir):
    saved = brute_force.load_latest_saved(data_dir, "saved_centres").sort_values(
        "cluster_no"
    )
    return (
        np.array(saved.centre.tolist()),
        saved.n_rows.to_numpy().copy(),
        saved.version_id.max(),
    )


def assert_counts_and_inertia(clusters, points):
    assignments, distances = brute_force.find_nearest_centres(
        points, brute_force.to_feature_matrix(clusters)
    )
    assert (
        clusters.n_rows.tolist()
        == np.bincount(assignments, minlength=len(clusters)).tolist()
    )
    assert clusters.inertia.tolist() == pytest.approx(
        np.bincount(assignments, distances, len(clusters))
    )


def write_labelled_records(output_dir, reports):
    records = [
        report | {"record_id": n, "batch_id": 0} for n, report in enumerate(reports)
    ]
    return town.write_tables(output_dir, labelled_records=records)


def test_minibatch_updates_match_reference(spark, data_dir, folder):
    centres, counts, version = saved_centres(data_dir)
    for _, batch in brute_force.usable(data_dir).groupby("batch_id"):
        points = brute_force.to_feature_matrix(batch)
        assignments, _ = brute_force.find_nearest_centres(points, centres)
        for cluster_no in set(assignments):
            total = counts[cluster_no] * centres[cluster_no] + points[
                assignments == cluster_no
            ].sum(axis=0)
            counts[cluster_no] += (assignments == cluster_no).sum()
            centres[cluster_no] = total / counts[cluster_no]

    clusters = collect_sorted_clusters(
        clustering.minibatch_kmeans_update(spark, data_dir, str(folder))
    )
    assert clusters.n_rows.tolist() == counts.tolist()
    assert brute_force.to_feature_matrix(clusters) == pytest.approx(centres, rel=1e-9)
    assert ModelStore(folder / "models").versions() == [version, version + 1]


def test_refinement_matches_ten_lloyd_iterations(spark, data_dir):
    points = brute_force.to_feature_matrix(brute_force.usable(data_dir))
    centres, _, _ = saved_centres(data_dir)
    for _ in range(10):
        assignments, _ = brute_force.find_nearest_centres(points, centres)
        for cluster_no in set(assignments):
            centres[cluster_no] = points[assignments == cluster_no].mean(axis=0)

    clusters = collect_sorted_clusters(clustering.kmeans_refine(spark, data_dir))
    assert brute_force.to_feature_matrix(clusters) == pytest.approx(centres, rel=1e-9)
    assert_counts_and_inertia(clusters, points)


def test_seeds_are_distinct_input_points_with_low_cost(spark, data_dir):
    points = brute_force.to_feature_matrix(brute_force.usable(data_dir))
    k = brute_force.n_classes(data_dir)
    seeds = collect_sorted_clusters(clustering.kmeans_seed(spark, data_dir))
    centres = brute_force.to_feature_matrix(seeds)

    assert seeds.cluster_no.tolist() == list(range(k))
    assert len(set(map(tuple, centres)) & set(map(tuple, points))) == k
    cost = brute_force.find_nearest_centres(points, centres)[1].sum()
    assert cost <= 1.25 * brute_force.median_seeding_cost(points, k)
    assert seeds.equals(
        collect_sorted_clusters(clustering.kmeans_seed(spark, data_dir))
    )


def test_seeding_selects_isolated_outliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    outliers = [town.generate_report(rng, x=x) for x in (1e4, 1e7)]
    data_dir = write_labelled_records(
        tmp_path, [town.generate_report(rng) for _ in range(3_000)] + outliers
    )
    assert {1e4, 1e7} <= set(
        collect_sorted_clusters(clustering.kmeans_seed(spark, data_dir)).x
    )


def test_seeding_selects_outlier_masked_by_larger_more_distant_cluster(spark, tmp_path):
    rng = np.random.default_rng(0)
    outliers = [town.generate_report(rng, x=x) for x in [1e9] * 30 + [1e5]]
    data_dir = write_labelled_records(
        tmp_path, [town.generate_report(rng) for _ in range(6_000)] + outliers
    )
    assert {1e5, 1e9} <= set(
        collect_sorted_clusters(clustering.kmeans_seed(spark, data_dir)).x
    )


def test_few_distinct_points_all_become_seeds_and_k_search_is_empty(spark, tmp_path):
    rng = np.random.default_rng(0)
    reports = [town.generate_report(rng) for _ in range(3)]
    data_dir = write_labelled_records(tmp_path, reports * 50)
    seeds = collect_sorted_clusters(clustering.kmeans_seed(spark, data_dir))
    assert sorted(seeds.x) == sorted(report["x"] for report in reports)
    assert clustering.cluster_count_search(spark, data_dir).isEmpty()


def test_inertia_decreases_as_k_increases(spark, data_dir):
    points = brute_force.to_feature_matrix(brute_force.usable(data_dir))
    inertia_by_k = {}
    for k, clusters in collect_sorted_clusters(
        clustering.cluster_count_search(spark, data_dir)
    ).groupby("k"):
        assert clusters.cluster_no.tolist() == list(range(k))
        assert_counts_and_inertia(clusters, points)
        inertia_by_k[k] = clusters.inertia.sum()
        assert inertia_by_k[k] <= 0.9 * brute_force.median_seeding_cost(points, k)
    assert inertia_by_k[10] > inertia_by_k[20] > inertia_by_k[39] > inertia_by_k[78]


def test_streaming_kmeans_starts_at_first_batch_with_k_distinct_points(spark, data_dir):
    rows = brute_force.usable(data_dir, "train_lines")
    k = brute_force.n_classes(data_dir)
    first_batch_id = min(
        batch_id
        for batch_id, batch in rows.groupby("batch_id")
        if len(np.unique(brute_force.to_feature_matrix(batch), axis=0)) >= k
    )
    points = brute_force.to_feature_matrix(rows[rows.batch_id >= first_batch_id])
    clusters = collect_sorted_clusters(
        clustering.stream_minibatch_kmeans(spark, data_dir)
    )
    centres = brute_force.to_feature_matrix(clusters)

    assert clusters.cluster_no.tolist() == list(range(k))
    assert clusters.n_rows.sum() == len(points)
    assert np.average(centres, 0, clusters.n_rows) == pytest.approx(
        points.mean(axis=0), rel=1e-9
    )
    cost = brute_force.find_nearest_centres(points, centres)[1].sum()
    assert cost <= 0.9 * brute_force.median_seeding_cost(points, k)
