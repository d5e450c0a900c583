"""Queries that summarise the labelled foods and preprocess them for model training."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from larder.operators import outliers, summaries
from larder.operators.features import (
    Scaler,
    filter_complete_foods,
    filter_labelled_foods,
)
from larder.operators.pca import Components
from larder.operators.splits import TRAIN, fit_folds, fit_split
from larder.plans.clustering import without_outliers
from larder.plans.training import report_split_sizes
from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from larder.sources.scratch import resolve_output_folder
from larder.sources.small_tables import create_local_df
from larder.sources.tables import read_parquet_table


def _read_labelled_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "labelled_food")


def top_food_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most frequent food categories."""
    return summaries.top_categories(_read_labelled_foods(spark, data_dir))


def nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each main nutrient column."""
    return summaries.coverage(_read_labelled_foods(spark, data_dir))


def calorie_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and range of calories."""
    return summaries.calorie_summary(_read_labelled_foods(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foods in each class and flag class imbalance."""
    return summaries.class_sizes(
        filter_labelled_foods(_read_labelled_foods(spark, data_dir))
    )


def sequential_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the complete foods to within three standard deviations of the mean, one feature at a time."""
    inliers_df, _ = without_outliers(_read_labelled_foods(spark, data_dir))
    return inliers_df.selectExpr("fdc_id", *FEATURE_COLUMNS)


def outlier_bounds_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and the input and output row counts for each round of sequential outlier removal."""
    _, bounds = without_outliers(_read_labelled_foods(spark, data_dir))
    return create_local_df(spark, bounds, outliers.BOUNDS_SCHEMA)


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the features of every complete food and save the scaler as ``scaler.json``."""
    foods_df = filter_complete_foods(_read_labelled_foods(spark, data_dir))
    scaler = Scaler.fit(foods_df)
    resolve_output_folder(spark, output_dir).write_text(
        "scaler.json", json.dumps(asdict(scaler), indent=2)
    )
    return scaler.transform(foods_df, ["fdc_id"])


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the labelled foods 70/10/20 into train, validation and test sets, stratified by class."""
    foods_df = filter_labelled_foods(_read_labelled_foods(spark, data_dir))
    split_df = fit_split(foods_df).assign(
        foods_df.select("fdc_id", LABEL_COLUMN), "data_split"
    )
    report_split_sizes(split_df, resolve_output_folder(spark, output_dir))
    return split_df


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled foods to five cross-validation folds, stratified by class."""
    foods_df = filter_labelled_foods(_read_labelled_foods(spark, data_dir))
    return fit_folds(foods_df).assign(foods_df.select("fdc_id", LABEL_COLUMN), "fold")


def scale_with_train_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all splits with a scaler fitted on the training set only, to avoid data leakage."""
    foods_df = filter_labelled_foods(_read_labelled_foods(spark, data_dir))
    foods_df = fit_split(foods_df).assign(foods_df, "data_split")
    train_df = foods_df.where(f"data_split = '{TRAIN}'")
    scaler = Scaler.fit(train_df)
    resolve_output_folder(spark, output_dir).write_report(
        "scaled_train_moments.csv", scaler.overall_moments(train_df)
    )
    return scaler.transform(foods_df, ["fdc_id", LABEL_COLUMN, "data_split"])


def compute_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the nutrient features of every complete food onto the first two principal components."""
    foods_df = filter_complete_foods(_read_labelled_foods(spark, data_dir))
    return (
        Components.fit(foods_df, Scaler.fit(foods_df))
        .project(foods_df)
        .select("fdc_id", LABEL_COLUMN, "pca_1", "pca_2")
    )


def compute_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nutrient loadings and explained variance of the first two principal components."""
    foods_df = filter_complete_foods(_read_labelled_foods(spark, data_dir))
    return Components.fit(foods_df, Scaler.fit(foods_df)).table(spark)
