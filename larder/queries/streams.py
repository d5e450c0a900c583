"""Streaming queries that process all available input and return the resulting sink table.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.queries.classification import get_or_train_classifier
from larder.sources.scratch import resolve_output_folder
from larder.sources.tables import read_source, with_typed_numbers
from larder.streaming import jobs
from larder.streaming.runner import read_stream


def stream_restaurant_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter and label restaurant-style foods as they are published."""
    branded_df = read_source(spark, data_dir, "branded_food")
    return jobs.append_restaurant_foods(
        read_stream(spark, data_dir, "food"),
        branded_df,
        resolve_output_folder(spark, output_dir),
    )


def stream_nutrient_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the first measurement per food and standard nutrient, handling out-of-order arrivals."""
    measurements_df = with_typed_numbers(read_stream(spark, data_dir, "food_nutrient"))
    nutrient_df = read_source(spark, data_dir, "nutrient")
    return jobs.upsert_first_measurements(
        measurements_df, nutrient_df, resolve_output_folder(spark, output_dir)
    )


def stream_delivery_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether each delivery's three required tables are ready, and how long that took."""
    files_df = read_stream(spark, data_dir, "delivered_file")
    return jobs.upsert_delivery_readiness(
        files_df, resolve_output_folder(spark, output_dir)
    )


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily accuracy and confidence for each model in the score log."""
    return jobs.upsert_daily_accuracy(
        read_stream(spark, data_dir, "score_log"),
        resolve_output_folder(spark, output_dir),
    )


def stream_score_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming foods with the saved classifier, training one first if none exists."""
    output_folder = resolve_output_folder(spark, output_dir)
    model = get_or_train_classifier(spark, data_dir, output_folder, hold_out=False)
    return jobs.append_predictions(
        read_stream(spark, data_dir, "labelled_food"), model, output_folder
    )
