"""Tests for recommendations, similar foods and ROC curves, using synthetic data and brute-force references."""

import numpy as np
import pytest

from larder import cli
from larder.operators import ranking, roc
from larder.operators.recommendations import rank_recommendations
from larder.queries import advice, features_sql, scores, scores_sql
from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from larder.sources.small_tables import create_local_df
from tests import plain_learning as plain
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    settings,
    write_labelled_foods,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
CLUSTERED_FOOD_SCHEMA = (
    f"fdc_id bigint, description string, {LABEL_COLUMN} int, cluster_name string, "
    "calories_final double, protein double, protein_pct double, protein_per_100cal double"
)


def test_filters_and_ranks_foods_by_goal_and_diet(spark):
    foods = [
        (1, "Bean stew", 0, "Very Low Calorie / High Protein", 100, 9, 36, 9),
        (2, "Baked EGGplant", 1, "Very High Calorie", 900, 9, 4, 1),
        (3, None, 1, "High Calorie", 400, 30, 30, 7.5),
        (4, "No label", 2, "Low Calorie", 50, 5, 40, 10),
        (5, "Neither goal", 3, "High Fat", 300, 9, 12, 3),
        (6, "Too rich", 1, "High Calorie", 901, 9, 4, 1),
        (7, "Too lean", 2, "Low Calorie", 10, 9, 360, 90),
    ]
    ingredients = [
        (1, "beans"),
        (1, None),
        (2, "oil"),
        (3, "rice"),
        (3, "BuckWHEAT"),
        (4, ""),
        (None, "milk"),
    ]
    branded_df = create_local_df(
        spark, ingredients, "fdc_id bigint, ingredients string"
    )
    recommendations_df = rank_recommendations(
        create_local_df(spark, foods, CLUSTERED_FOOD_SCHEMA), branded_df
    )
    expected = {
        ("bulking", "any"): [3, 1, 2],
        ("bulking", "gluten_free"): [1, 2],
        ("bulking", "vegan"): [3, 1],
        ("slimming", "any"): [4, 1],
        ("slimming", "gluten_free"): [1],
        ("slimming", "vegan"): [1],
    }
    expected_rows = [
        (*key, fdc_id, rank)
        for key, ids in expected.items()
        for rank, fdc_id in enumerate(ids, 1)
    ]
    assert_same_rows(
        recommendations_df.select("goal", "diet", "fdc_id", "place"), expected_rows
    )


def test_auc_counts_ties_as_half_and_is_null_without_both_classes(spark):
    rows = [
        ("m", 0, [0.9, 0.1]),
        ("m", 0, [0.5]),
        ("m", 7, [0.5, 0.1]),
        ("m", 7, [0.0]),
        ("m", 7, [-0.0]),
    ]
    curves_df = roc.compute_curves(
        create_local_df(
            spark,
            rows,
            f"model_name string, {LABEL_COLUMN} int, probabilities array<double>",
        )
    )
    auc = 5.5 / 6
    assert_same_rows(
        curves_df.drop("model_name"),
        [
            (0, 1, 0.9, 1, 0, 0.5, 0.0, auc, auc),
            (0, 2, 0.5, 2, 1, 1.0, 1 / 3, auc, auc),
            (0, 3, 0.0, 2, 3, 1.0, 1.0, auc, auc),
            (1, 1, 0.1, 0, 2, None, 1.0, None, auc),
        ],
    )


def test_range_partitioned_roc_curves_match_sql(spark, rough_data, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_PIECE", 10)
    with settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(
            scores.roc_curves(spark, rough_data), scores_sql.ROC_CURVES, rough_data
        )


def get_actual_and_expected_distances(neighbours_df, ids, points):
    """Validate the neighbour lists, then return the actual and brute-force distances by food and rank."""
    k = min(10, len(ids) - 1)
    actual = neighbours_df.toPandas().sort_values(["fdc_id", "place"])
    assert actual.fdc_id.tolist() == np.repeat(ids, k).tolist()
    assert actual.place.tolist() == list(range(1, k + 1)) * len(ids)
    assert actual.equals(actual.sort_values(["fdc_id", "distance", "similar_fdc_id"]))
    assert not actual.duplicated(["fdc_id", "similar_fdc_id"]).any()
    distances = plain.pairwise_distances(points, points) + np.diag(
        np.full(len(ids), np.inf)
    )
    pair_indices = np.searchsorted(ids, actual.fdc_id), np.searchsorted(
        ids, actual.similar_fdc_id
    )
    np.testing.assert_allclose(actual.distance, distances[pair_indices], atol=1e-9)
    return (
        actual.distance.to_numpy().reshape(len(ids), k),
        np.sort(distances, axis=1)[:, :k],
    )


def test_similar_foods_have_high_nearest_neighbour_recall(spark, data):
    foods = (
        run_sql(features_sql.FOODS_WITHOUT_OUTLIERS, data)
        .to_pandas()
        .sort_values("fdc_id")
    )
    points = plain.standardise(plain.to_feature_matrix(foods))
    actual, expected = get_actual_and_expected_distances(
        advice.find_similar_foods(spark, data), foods.fdc_id.to_numpy(), points
    )
    assert (actual <= expected[:, -1:] + 1e-9).mean() > 0.98


def test_empty_input_produces_no_similar_foods(spark, tmp_path):
    data_dir = write_labelled_foods(tmp_path, np.empty((0, len(FEATURE_COLUMNS))), [])
    assert (
        cli.main(["similar", f"{data_dir}/labelled_food.parquet", data_dir, "--exact"])
        == 0
    )
    assert spark.read.parquet(f"{data_dir}/similar_foods.parquet").isEmpty()
