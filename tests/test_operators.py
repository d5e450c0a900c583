"""Tests for scale-oriented operators, using small tables to force their large-data code paths."""

import json
import math
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from larder.operators import evaluation, joins
from larder.operators.features import Scaler, get_feature_columns
from larder.operators.measurements import get_first_units, summarise_measurements
from larder.operators.ranking import with_row_number
from larder.operators.sampling import sample_per_group
from larder.operators.splits import fit_folds, fit_split
from larder.queries import (
    clustering,
    clustering_sql,
    features,
    nutrition,
    nutrition_sql,
    scores,
    scores_sql,
)
from larder.queries.features_sql import LABELLED_FOODS
from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN, SOURCE_COLUMNS
from larder.sources.small_tables import create_local_df
from tests import plain_learning as plain
from tests.helpers import (
    assert_same_rows,
    read_csv_output,
    to_tuples,
    run_sql,
    settings,
    store,
    read_parquet_rows,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Skewed table: half the rows are duplicates with key 1, key 2 is hot but unmatched, and 10% of keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 10 = 1 THEN 2 WHEN id % 10 != 3 THEN id END"
    return spark.range(0, 4000, numPartitions=40).selectExpr(
        f"{key_expr} AS key", "IF(id % 2 = 0, 0, id) AS value"
    )


@pytest.fixture
def keys(spark):
    return (
        spark.range(-2, 4100)
        .where("id != 2")
        .selectExpr("nullif(abs(id), 2) AS key", "id AS name")
    )


def largest_task_share(rows):
    sizes = [
        size
        for _, size in rows.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_fan_out_join_reduces_skew_and_matches_left_join(spark, skewed, keys):
    with settings(spark, SHUFFLE_JOIN_CONF):
        salted = joins.fan_out_join(keys, skewed, ["key"], piece_rows=20)
        unsalted = keys.join(skewed, "key", "left")
        assert_same_rows(salted, unsalted)
        assert largest_task_share(salted) < 0.25 < largest_task_share(unsalted)


def test_semi_join_reduces_skew_and_matches_left_semi_join(spark, skewed, keys):
    with settings(spark, SHUFFLE_JOIN_CONF):
        salted = joins.semi_join(skewed, keys, ["key"], piece_rows=20)
        unsalted = skewed.join(keys, "key", "left_semi")
        assert_same_rows(salted, unsalted)
        assert largest_task_share(salted) < 0.25 < largest_task_share(unsalted)


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_salted_join_distributes_key_skewed_in_multiple_tables(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    first, second, third = (
        spark.range(size).selectExpr(
            f"IF(id < 30, 1, nullif(id % {size // 4}, 3)) AS key", f"id AS value{size}"
        )
        for size in (120, 80, 60)
    )
    tables = zip((first, second, third), ("inner", "left", "left"))
    sides = (
        joins.Side(df, how, joins.count_rows_per_key(df, ["key"])) for df, how in tables
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined = joins.salted_join(["key"], *sides, piece_rows=8)
        assert_same_rows(
            joined, first.join(second, "key", "left").join(third, "key", "left")
        )
        assert largest_task_share(joined) < 0.25


def test_joins_preserve_rows_above_broadcast_limit(skewed, keys, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert_same_rows(
        joins.fan_out_join(keys, skewed, ["key"], piece_rows=20),
        keys.join(skewed, "key", "left"),
    )
    assert_same_rows(joins.broadcast_if_small(keys), keys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_avoids_skew_in_every_shuffle_above_broadcast_limit(
    spark, keys, monkeypatch, how
):
    """Keys 1, 3 and null each account for 30% of the rows, as exact duplicates."""
    key_expr = "CASE id % 10 div 3 WHEN 0 THEN 1 WHEN 1 THEN 3 WHEN 3 THEN id END"
    fact_df = spark.range(0, 4000, numPartitions=40).selectExpr(f"{key_expr} AS key")
    expected = to_tuples(fact_df.join(keys, "key", how))
    original_join = type(fact_df).join
    join_results = []

    def recording_join(left, right, on, how):
        join_results.append(original_join(left, right, on, how))
        return join_results[-1]

    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(type(fact_df), "join", recording_join)
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert_same_rows(
            joins.lookup_join(
                fact_df, keys.repartition(8), ["key"], how, piece_rows=20
            ),
            expected,
        )
        assert max(map(largest_task_share, join_results)) < 0.25


def test_with_row_number_distributes_skewed_group_across_tasks(spark):
    df = spark.range(6_000).selectExpr(
        "IF(id % 3 > 0, 0, id % 50) AS folder", "string(id) AS name"
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        by_range, by_group = (
            with_row_number(df, "folder", "name", "number", limit)
            for limit in (100, 6_000)
        )
        assert_same_rows(by_range, by_group)
        assert (
            largest_task_share(by_range.where("number > 0"))
            < 0.4
            < largest_task_share(by_group.where("number > 0"))
        )


@pytest.mark.parametrize("step", [2, 500, 10_000])
def test_get_first_units_skips_any_number_of_unselected_foods(spark, step):
    nutrient_rows = [
        (0, "Energy", None),
        (1, "Energy", "kJ"),
        (2, "Energy", "KCAL"),
        (3, "Protein", "G"),
    ]
    nutrient = create_local_df(
        spark, nutrient_rows, "id bigint, name string, unit_name string"
    )
    measurements = spark.range(30_000).selectExpr(
        "id", "id DIV 2 AS fdc_id", "IF(id = 0, 3, id % 3) AS nutrient_id"
    )
    selected_ids = range(step, 15_000, step)
    expected_unit = next(
        nutrient_rows[n % 3][2]
        for n in range(30_000)
        if n // 2 in selected_ids and n % 3
    )
    food_ids = create_local_df(spark, zip(selected_ids), "fdc_id bigint")
    summary = summarise_measurements(
        measurements.selectExpr("*", "double(NULL) AS amount"), nutrient
    )
    assert to_tuples(get_first_units(summary, nutrient, food_ids)) == [
        ("calories", expected_unit)
    ]


def create_labelled_df(spark, class_sizes):
    labels = np.repeat(np.arange(len(class_sizes)) * 3, class_sizes).tolist()
    return create_local_df(
        spark, enumerate(labels), f"fdc_id bigint, {LABEL_COLUMN} int"
    )


def count_by_class_and_split(assigned_df, split_column, splits):
    pdf = assigned_df.toPandas()
    return pd.crosstab(pdf[LABEL_COLUMN], pdf[split_column]).reindex(
        columns=splits, fill_value=0
    )


CLASS_SIZES = [[1], [1, 1, 1], [2, 3, 4, 1, 7], [40, 10], [30_000, 5, 1_234]]


@pytest.mark.parametrize("sizes", CLASS_SIZES, ids=str)
def test_split_sizes_are_exact_and_proportional(spark, sizes):
    df = create_labelled_df(spark, sizes)
    counts = count_by_class_and_split(
        fit_split(df).assign(df, "part"), "part", ["train", "validation", "test"]
    )
    assert counts.sum(axis=1).tolist() == sizes
    train_val = counts.train + counts.validation
    for held_out, pool, divisor in [
        (counts.test, train_val + counts.test, 5),
        (counts.validation, train_val, 8),
    ]:
        assert held_out.sum() == math.ceil(pool.sum() / divisor)
        assert (held_out - pool * held_out.sum() / max(pool.sum(), 1)).abs().max() < 1


@pytest.mark.parametrize("sizes", CLASS_SIZES, ids=str)
def test_fold_sizes_differ_by_at_most_one(spark, sizes):
    df = create_labelled_df(spark, sizes)
    counts = count_by_class_and_split(
        fit_folds(df).assign(df, "fold"), "fold", range(5)
    ).to_numpy()
    assert counts.sum(axis=1).tolist() == sizes
    assert np.ptp(counts, axis=1).max() <= 1 and np.ptp(counts.sum(axis=0)) <= 1


def test_split_ignores_id_order_and_keeps_duplicates_together(spark):
    df = spark.range(9_000).selectExpr(
        "least(id, 6000) AS fdc_id", f"0 AS {LABEL_COLUMN}"
    )
    assigned = fit_split(df).assign(df, "part").distinct().toPandas()
    assert assigned.fdc_id.is_unique
    assert assigned[assigned.part == "test"].fdc_id.mean() == pytest.approx(
        3_000, rel=0.06
    )


@pytest.mark.parametrize(
    "query",
    [
        features.stratified_split,
        features.stratified_folds,
        clustering.cluster_sample_foods,
        scores.prediction_error_sample,
    ],
    ids=lambda query: query.__name__,
)
def test_splits_and_samples_are_independent_of_file_layout(
    spark, data, tmp_path, query
):
    for table, copies in (("labelled_food", 1), ("score_log", 2)):
        for part in range(4):
            store(
                tmp_path,
                table,
                (read_parquet_rows(data, table) * copies)[::-1][part::4],
                part=f"part-{part}",
            )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, data))


def test_scaler_is_fitted_on_train_split_only(spark, any_data, tmp_path):
    scaled = features.scale_with_train_statistics(spark, any_data, str(tmp_path))
    split = features.stratified_split(spark, any_data, str(tmp_path))
    assert_same_rows(scaled.select(split.columns), split)
    scaled = scaled.toPandas().sort_values("fdc_id")
    values = plain.to_feature_matrix(plain.read_complete_foods(any_data))
    expected = plain.standardise(values, fitted_on=values[scaled.data_split == "train"])
    assert scaled.filter(like="z_").to_numpy() == pytest.approx(expected)
    assert read_csv_output(tmp_path / "scaled_train_moments.csv").iloc[
        0
    ].tolist() == pytest.approx([0, 1])
    assert read_csv_output(
        tmp_path / "split_sizes.csv"
    ).percentage.tolist() == pytest.approx([70, 20, 10], abs=1)


def test_saved_scaler_preserves_feature_order(spark, small_data, tmp_path):
    features.standardize_features(spark, small_data, str(tmp_path))
    scaler = Scaler(**json.loads((tmp_path / "scaler.json").read_text()))
    values = plain.to_feature_matrix(
        plain.read_complete_foods(small_data, labelled=False)
    )
    assert scaler.features == list(FEATURE_COLUMNS)
    assert [*scaler.means, *scaler.scales] == pytest.approx(
        [*values.mean(axis=0), *values.std(axis=0)]
    )


def test_feature_columns_are_numeric_and_exclude_ids_and_labels(spark):
    schema = f"zinc int, fdc_id bigint, description string, {LABEL_COLUMN} int, pca_1 double, fat double, cluster_name string"
    assert get_feature_columns(create_local_df(spark, [], schema)) == ["zinc", "fat"]


def test_sample_per_group_is_uniform(spark):
    df = spark.range(40_000).selectExpr("id", "id DIV 20 AS batch")
    position_counts = (
        sample_per_group(df, "batch", "id", 5)
        .selectExpr("id % 20 AS place")
        .groupBy("place")
        .count()
    )
    assert [count for _, count in position_counts.collect()] == pytest.approx(
        [500] * 20, rel=0.15
    )


def assert_numbered_sample(sample, population, sample_size):
    """Assert that each group is sampled from the population without replacement and numbered in key order."""
    population_by_group = defaultdict(set)
    sample_by_group = defaultdict(list)
    for group, *row in population:
        population_by_group[group].add(tuple(row))
    for group, row_number, *row in sorted(sample, key=lambda row: row[2]):
        assert row_number == len(sample_by_group[group]) + 1 and tuple(
            row
        ) in population_by_group[group] - set(sample_by_group[group])
        sample_by_group[group].append(tuple(row))
    assert all(
        len(sample_by_group[group]) == min(sample_size, len(rows))
        for group, rows in population_by_group.items()
    )


def test_sampled_foods_belong_to_their_clusters(spark, any_data):
    population_sql = f"""
        SELECT nutritional_cluster, fdc_id, description, cluster_name, {nutrition_sql.COOKING_METHOD}, calories_final,
               protein, fat, carbohydrate, fiber, sodium
        FROM ({LABELLED_FOODS}) JOIN ({clustering_sql.CLUSTER_NAMES}) ON cluster_id = nutritional_cluster"""
    sample = clustering.cluster_sample_foods(spark, any_data)
    assert_numbered_sample(
        to_tuples(sample), to_tuples(run_sql(population_sql, any_data)), 10
    )


def test_sampled_errors_belong_to_their_models(spark, any_data):
    population_sql = f"""
        SELECT model_name, score_id, fdc_id, description, nutritional_cluster, predicted_cluster, confidence
        FROM ({scores_sql.PREDICTIONS}) WHERE NOT is_correct"""
    sample = scores.prediction_error_sample(spark, any_data)
    assert_numbered_sample(
        to_tuples(sample), to_tuples(run_sql(population_sql, any_data)), 100
    )


@pytest.mark.parametrize("scale", [1, 10**12])
def test_model_metrics_match_known_confusion_matrix_at_any_scale(spark, scale):
    cells = [
        ("m", 0, 0, 40 * scale),
        ("m", 0, 7, 10 * scale),
        ("m", 7, 0, 5 * scale),
        ("m", 7, 7, 45 * scale),
    ]
    confusion_df = create_local_df(
        spark,
        cells,
        "model_name string, true_cluster int, predicted_cluster int, count bigint",
    )
    metrics = evaluation.compute_model_metrics(confusion_df).first()
    assert (metrics.accuracy, metrics.kappa, metrics.matthews) == pytest.approx(
        (0.85, 0.7, 3500 / math.sqrt(4950 * 5000))
    )


def test_estimated_medians_are_within_one_percent_rank_error(spark, any_data):
    amounts = (
        run_sql(nutrition_sql.TYPED_AMOUNTS, any_data)
        .to_pandas()
        .dropna(subset=["nutrient_id", "amount"])
    )
    amounts_by_nutrient = {
        nutrient: group.amount for nutrient, group in amounts.groupby("nutrient_id")
    }
    for nutrient, *exact_stats, median in to_tuples(
        nutrition.estimate_nutrient_medians(spark, any_data)
    ):
        values = amounts_by_nutrient.pop(nutrient)
        assert exact_stats == pytest.approx(
            [len(values), values.mean(), values.min(), values.max()]
        )
        assert min((values <= median).mean(), (values >= median).mean()) >= 0.49
    assert not amounts_by_nutrient


def test_distinct_food_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    sizes = {1: 1, 2: 300, 3: 90_000}
    rows = [(1, None, 4, "1"), (2, 1, None, "1")]
    rows += [
        (10 * food + n + 2, food, n, None)
        for n, size in sizes.items()
        for food in range(size)
    ]
    baseline = sorted(
        to_tuples(
            nutrition.estimate_foods_per_nutrient(
                spark, store(tmp_path, "food_nutrient", rows, "a")
            )
        )
    )
    with_duplicates = nutrition.estimate_foods_per_nutrient(
        spark, store(tmp_path, "food_nutrient", rows[::-1], "b")
    )
    assert baseline == [
        (nutrient, size, pytest.approx(size, rel=0.03))
        for nutrient, size in sizes.items()
    ]
    assert_same_rows(
        with_duplicates,
        [(nutrient, 2 * size, estimate) for nutrient, size, estimate in baseline],
    )
