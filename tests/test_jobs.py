"""Tests for the nutrition, training and validation jobs, the end-to-end pipeline and the CLI."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from larder import cli
from larder.functions.delimited import MISSING_MARKERS
from larder.queries import classification, clustering, features, nutrition_sql
from larder.queries.nutrition import build_nutrition_from_csv_folder
from larder.sources.schemas import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    REQUIRED_TABLES,
    SOURCE_COLUMNS,
)
from larder.sources.tables import read_table
from tests.helpers import (
    FAST_LEARNERS,
    assert_matches_sql,
    assert_same_rows,
    read_csv_output,
    run_concurrently,
    store,
    write_labelled_foods,
    read_parquet_rows,
)
from tests.odd_rows import EDGE_CASE_DELIVERIES


def test_build_writes_nothing_when_required_tables_are_missing_or_empty(
    spark, small_data, tmp_path, capsys
):
    build_args = ["build", str(tmp_path), str(tmp_path / "out")]
    store(tmp_path, "food", read_parquet_rows(small_data, "food"))
    store(tmp_path, "nutrient", [])
    assert cli.main(build_args) == 1
    assert "food_nutrient cannot be read" in capsys.readouterr().err
    store(tmp_path, "food_nutrient", read_parquet_rows(small_data, "food_nutrient"))
    assert cli.main(build_args) == 1
    assert "tables are empty: nutrient" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_single_folder_build_matches_deliveries_build(spark, small_data, tmp_path):
    source_dir = tmp_path / "deliveries" / "repeats"
    source_dir.mkdir(parents=True)
    for name, content in EDGE_CASE_DELIVERIES["repeats"].items():
        (source_dir / name).write_bytes(content)
    assert cli.main(["build", str(source_dir), f"{tmp_path}/alone"]) == 0
    assert (
        cli.main(["build-deliveries", str(source_dir.parent), f"{tmp_path}/among"]) == 0
    )
    standalone_df = read_table(
        spark, f"{tmp_path}/alone/restaurant_foods_nutrition.parquet"
    )
    assert standalone_df.count() == 10
    assert_same_rows(
        standalone_df,
        read_table(spark, f"{tmp_path}/among/delivered_nutrition.parquet").drop(
            "folder"
        ),
    )
    assert (
        cli.main(
            [
                "merge-deliveries",
                f"{small_data}/food.parquet",
                str(source_dir.parent),
                f"{tmp_path}/merged",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["profile", str(source_dir), f"{tmp_path}/profile", "--sample-records", "2"]
        )
        == 0
    )
    sample_path = (
        tmp_path / "profile/samples/folder=repeats/csv/nutrient_SAMPLE_2rows.csv"
    )
    assert pd.read_csv(sample_path).name.tolist() == ["Protein", "Total lipid"]


def test_csv_build_matches_sql_with_missing_markers_as_null(
    spark, rough_data, tmp_path
):
    for table in SOURCE_COLUMNS:
        rows = read_parquet_rows(rough_data, table)
        store(
            tmp_path,
            table,
            (
                {name: v for name, v in row.items() if v not in MISSING_MARKERS}
                for row in rows
            ),
        )
    nutrition_df = build_nutrition_from_csv_folder(
        spark, rough_data, str(tmp_path / "out")
    )
    assert_matches_sql(nutrition_df, nutrition_sql.NUTRITION_TABLE, str(tmp_path))


@pytest.fixture(scope="module")
def full_runs(spark, data, tmp_path_factory):
    """Run both jobs that cross-validate all six learners with default settings, each in an empty output directory."""
    queries = (
        classification.train_and_select_classifier,
        classification.source_to_validated_model,
    )
    output_dirs = {query: tmp_path_factory.mktemp("run") for query in queries}
    return run_concurrently(
        queries,
        lambda query: (
            query(spark, data, str(output_dirs[query])).toPandas(),
            output_dirs[query],
        ),
    )


@pytest.fixture(scope="module")
def trained(full_runs):
    comparison, output_dir = full_runs[
        classification.train_and_select_classifier
    ].result()
    return comparison.set_index("model"), output_dir


def test_end_to_end_pipeline_predicts_its_cluster_labels(full_runs):
    scored, _ = full_runs[classification.source_to_validated_model].result()
    assert (
        len(scored) >= 1_000
        and (scored.predicted_cluster == scored[LABEL_COLUMN]).mean() >= 0.9
    )
    by_features = scored.groupby(list(FEATURE_COLUMNS))[
        [LABEL_COLUMN, "cluster_name", "predicted_cluster", "confidence"]
    ]
    assert (
        by_features.nunique().max().max() == 1
        and scored.confidence.between(1 / 8, 1).all()
    )


def test_first_model_with_best_validation_accuracy_is_tested_and_saved(trained):
    comparison, output_dir = trained
    comparison = comparison.loc[[learner.name for learner in FAST_LEARNERS]]
    best_model = comparison.val_accuracy.idxmax()
    assert (
        comparison.index[comparison.is_best].tolist()
        == comparison.test_accuracy.dropna().index.tolist()
        == [best_model]
    )
    assert (
        comparison.test_accuracy[best_model] > 0.92 and comparison.cv_mean.min() > 0.86
    )
    assert comparison.recall.tolist() == comparison.val_accuracy.tolist()
    assert (
        comparison.overfitting.tolist()
        == (comparison.train_accuracy - comparison.val_accuracy).tolist()
    )
    saved_model = json.loads(
        (output_dir / "best_classifier" / "classifier.json").read_text()
    )
    assert (saved_model["name"], saved_model["scaler"]["features"]) == (
        best_model,
        list(FEATURE_COLUMNS),
    )


def test_training_reports_match_model_comparison(trained):
    comparison, output_dir = trained
    split_sizes = (
        read_csv_output(output_dir / "split_sizes.csv").set_index("data_split").foods
    )
    assert read_csv_output(
        output_dir / "model_comparison.csv"
    ).val_accuracy.is_monotonic_decreasing
    assert read_csv_output(output_dir / "class_balance.csv").imbalanced.all()
    test_results = read_csv_output(output_dir / "test_set_results.csv")
    assert test_results.test_accuracy.item() == pytest.approx(
        comparison.test_accuracy.max()
    )
    for model, row in comparison.iterrows():
        folds = (
            read_csv_output(output_dir / "cross_validation.csv")
            .set_index("model")
            .loc[model]
        )
        assert folds.foods.sum() == split_sizes["train"] and np.ptp(folds.foods) <= 1
        assert (row.cv_mean, row.cv_std) == pytest.approx(
            (folds.accuracy.mean(), folds.accuracy.std(ddof=0))
        )
        confusion = (
            read_csv_output(output_dir / "validation_confusion_matrices.csv")
            .set_index("model_name")
            .loc[model]
        )
        correct_count = confusion["count"][
            confusion.true_cluster == confusion.predicted_cluster
        ].sum()
        assert correct_count / split_sizes["validation"] == pytest.approx(
            row.val_accuracy
        )
        report = read_csv_output(output_dir / "validation_class_reports.csv").set_index(
            ["model_name", "label"]
        )
        assert report.f1_score[model, "weighted avg"] == pytest.approx(row.f1_score)
    for model in ("random_forest", "gradient_boosting", "decision_tree"):
        importances = read_csv_output(output_dir / f"importance_{model}.csv").importance
        assert (
            importances.is_monotonic_decreasing
            and importances.sum() == pytest.approx(1)
        )


def test_validation_writes_reports_for_perfect_model_and_does_not_refit(
    spark, tmp_path
):
    labels = [3, 6] * 30
    data_dir = write_labelled_foods(
        tmp_path, np.outer(labels, np.ones(len(FEATURE_COLUMNS))), labels
    )
    assert (
        classification.validate_saved_model(spark, data_dir, str(tmp_path))
        .where("NOT correct_prediction")
        .isEmpty()
    )
    assert read_csv_output(tmp_path / "misclassification_analysis.csv").empty
    assert read_csv_output(tmp_path / "confusion_matrix.csv")["count"].tolist() == [
        30,
        0,
        0,
        30,
    ]
    write_labelled_foods(
        tmp_path, np.outer(labels, np.ones(len(FEATURE_COLUMNS))), labels[::-1]
    )
    assert (
        classification.validate_saved_model(spark, data_dir, str(tmp_path))
        .where("correct_prediction")
        .isEmpty()
    )


def test_new_food_predictions_mostly_match_cluster_assignments(spark, data):
    classified = (
        classification.classify_new_foods(spark, data)
        .toPandas()
        .set_index("fdc_id")
        .sort_index()
    )
    assigned = (
        clustering.assign_new_foods(spark, data)
        .toPandas()
        .set_index("fdc_id")
        .sort_index()
    )
    is_match = classified.predicted_cluster == assigned[LABEL_COLUMN]
    assert is_match.mean() > 0.85 and classified.cluster_name[is_match].equals(
        assigned.cluster_name[is_match]
    )
    assert classified.low_confidence.equals(classified.confidence < 0.5)
