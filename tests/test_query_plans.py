"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from larder.operators.deliveries import cast_measurements
from larder.queries import clustering, deliveries, features, nutrition, scores
from larder.sources.folders import Folder
from larder.sources.tables import read_parquet_table
from tests.helpers import get_executed_plan, settings


@pytest.fixture(autouse=True)
def plans_in_full(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1_000,
        },
    ):
        yield


def test_measurements_are_scanned_once_and_hash_aggregated_before_single_shuffle(
    spark, small_data
):
    plan = get_executed_plan(nutrition.nutrient_wide_table(spark, small_data))
    assert plan.count("food_nutrient.parquet") == 1 and "SortAggregate" not in plan
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(fdc_id.*\n.*HashAggregate.*partial_min_by",
                plan,
            )
        )
        == 1
    )


def test_full_build_scans_measurements_and_filters_foods_once(
    spark, small_data, tmp_path, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = Folder.write_parquet
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        Folder,
        "write_parquet",
        lambda folder, name, df: original_write(folder, name, record_plan(df)),
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    nutrition.build_restaurant_nutrition(spark, small_data, str(tmp_path))
    assert "".join(plans).count("food_nutrient.parquet") == 1
    assert sum("RLIKE(lower(description" in plan for plan in plans) == 1


def test_assign_new_foods_uses_no_python_udfs(spark, small_data):
    assert "Python" not in get_executed_plan(
        clustering.assign_new_foods(spark, small_data)
    )


def test_portion_descriptions_are_limited_to_three_per_food_before_shuffle(
    spark, small_data
):
    plan = get_executed_plan(nutrition.portion_summary(spark, small_data))
    assert re.search(r"WindowGroupLimit .*row_number\(\), 3, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.stratified_split,
        features.stratified_folds,
        features.sequential_outlier_filter,
    ],
)
def test_splits_and_outlier_removal_do_not_shuffle(spark, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    assert "Exchange" not in plan and "description" not in plan
    assert re.search(r"PushedFilters: \[.*LessThan\w*\(potassium", plan)


def test_delivered_files_are_decoded_once_and_repartitioned_by_block(spark, small_data):
    cast_plan = get_executed_plan(
        cast_measurements(read_parquet_table(spark, small_data, "delivered_file"))
    )
    assert cast_plan.count("isValid") == cast_plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(.*block_no", cast_plan)
    assert "EqualTo(file_name,food_nutrient.csv)" in cast_plan
    validation_plan = get_executed_plan(
        deliveries.validate_delivery_loads(spark, small_data)
    )
    assert validation_plan.count("isValid") == validation_plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        deliveries.missing_source_columns,
        deliveries.unreadable_tabular_files,
        deliveries.catalog_run_stats,
    ],
)
def test_filters_do_not_decode_profiled_files_again(spark, small_data, query):
    assert get_executed_plan(query(spark, small_data)).count("isValid") == 1


def test_score_text_and_probability_columns_are_pruned_before_deduplication(
    spark, small_data
):
    plan = get_executed_plan(scores.confusion_matrix(spark, small_data))
    assert "description" not in plan and not re.search(
        r"Exchange .*probabilities", plan
    )
