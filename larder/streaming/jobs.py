"""Streaming jobs. Each processes all available input, then returns its output table.

No job sets a watermark, so late-arriving foods, files, measurements and scores are never dropped.
"""

from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.learning.classifier import Classifier
from larder.operators.confidence import IS_UNSURE
from larder.operators.evaluation import IS_CORRECT, get_valid_predictions
from larder.operators.features import filter_complete_foods
from larder.operators.foods import get_restaurant_foods, with_cooking_method
from larder.operators.measurements import filter_standard_nutrients
from larder.sources.deliveries import LOADED, open_files
from larder.sources.folders import Folder
from larder.sources.schemas import LABEL_COLUMN, REQUIRED_TABLES
from larder.sources.tables import existing_columns
from larder.streaming.runner import (
    append_to_table,
    merge_into_table,
    upsert_aggregate,
    upsert_deduplicated_sums,
)


def append_restaurant_foods(
    food_stream: DataFrame, branded_food_df: DataFrame, output: Folder
) -> DataFrame:
    """Append incoming restaurant-style foods, with one output row per retained brand row."""
    restaurant_foods_df = with_cooking_method(
        get_restaurant_foods(food_stream, branded_food_df)
    )
    columns = (
        "fdc_id",
        "data_type",
        "description",
        "publication_date",
        "brand_owner",
        "cooking_method",
    )
    return append_to_table(restaurant_foods_df.selectExpr(*columns), output)


def append_predictions(
    food_stream: DataFrame, model_folder: Folder, output: Folder
) -> DataFrame:
    """Score incoming foods that have all features with the classifier in ``model_folder`` and append the results."""
    classifier = Classifier.load(model_folder)
    scored_df = classifier.score(
        filter_complete_foods(food_stream, classifier.scaler.features)
    )
    columns = existing_columns(
        scored_df, ["fdc_id", LABEL_COLUMN, "predicted_cluster", "confidence"]
    )
    return append_to_table(scored_df.selectExpr(*columns), output)


def upsert_first_measurements(
    measurement_stream: DataFrame, nutrient_df: DataFrame, output: Folder
) -> DataFrame:
    """Upsert the valid measurement with the lowest ID for each food and standard nutrient.

    The output table is the only state: a late measurement with a lower ID replaces the existing row on merge.
    """

    def get_first_measurements(df: DataFrame) -> DataFrame:
        agg_exprs = aliased_columns(
            measurement_id="min(measurement_id)",
            amount="min_by(amount, measurement_id)",
        )
        return df.groupBy("fdc_id", "nutrient_category").agg(*agg_exprs)

    valid_df = (
        measurement_stream.where("fdc_id IS NOT NULL AND amount IS NOT NULL")
        .join(filter_standard_nutrients(nutrient_df), "nutrient_id")
        .selectExpr("fdc_id", "nutrient_category", "id AS measurement_id", "amount")
    )
    return merge_into_table(valid_df, ["fdc_id"], get_first_measurements, output)


def upsert_delivery_readiness(file_stream: DataFrame, output: Folder) -> DataFrame:
    """Upsert each delivery's readiness: whether its required tables have loaded and how many minutes that took."""
    is_loaded = f"status = '{LOADED}'"
    agg_exprs = aliased_columns(
        files="count(*)",
        required_loaded=f"int(count_if({is_loaded}))",
        required_records="sum(row_count)",
        wait=f"max(arrived_at) FILTER (WHERE {is_loaded}) - min(arrived_at)",
    )
    readiness_df = (
        open_files(file_stream, REQUIRED_TABLES)
        .groupBy("folder")
        .agg(*agg_exprs)
        .selectExpr("*", f"required_loaded = {len(REQUIRED_TABLES)} AS ready")
        .selectExpr(
            "* EXCEPT (wait)",
            "IF(ready, wait DIV INTERVAL 1 MINUTE, NULL) AS minutes_to_ready",
        )
    )
    return upsert_aggregate(readiness_df, ["folder"], output)


def upsert_daily_accuracy(score_stream: DataFrame, output: Folder) -> DataFrame:
    """Upsert accuracy and confidence metrics per model and scoring date, counting duplicate scores once."""
    keys = ["model_name", "score_date"]
    scores_df = get_valid_predictions(
        score_stream.selectExpr("*", "date(scored_at) AS score_date"),
        keep=["score_date"],
    )
    counters = aliased_columns(
        predictions="1L",
        correct=f"bigint({IS_CORRECT})",
        low_confidence=f"bigint({IS_UNSURE})",
    )
    sums_df = upsert_deduplicated_sums(
        scores_df.select("score_id", *keys, *counters, "confidence"),
        "score_id",
        keys,
        output,
    )
    return sums_df.selectExpr(
        "* EXCEPT (confidence)",
        "correct / predictions AS accuracy",
        "confidence / predictions AS mean_confidence",
    )
