"""Queries that recommend foods and find substitutes for them."""

from pyspark.sql import DataFrame, SparkSession

from larder.learning.cluster_model import ClusterModel
from larder.learning.neighbours import nearest_foods
from larder.operators.features import Scaler
from larder.operators.foods import get_restaurant_food_ids
from larder.plans.advice import publish_recommendations
from larder.plans.clustering import without_outliers
from larder.queries.clustering import read_clustered_foods, load_new_foods
from larder.sources.scratch import resolve_output_folder
from larder.sources.tables import read_source, read_parquet_table


def recommend_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank restaurant-style foods for each goal (bulking, slimming) and diet (any, gluten-free, vegan)."""
    food, branded = (
        read_source(spark, data_dir, table_name)
        for table_name in ("food", "branded_food")
    )
    restaurant_foods = food.join(
        get_restaurant_food_ids(food, branded), "fdc_id", "left_semi"
    ).select("fdc_id", "description")
    model = ClusterModel.from_labels(read_clustered_foods(spark, data_dir))
    clustered_foods = model.assign(
        load_new_foods(spark, data_dir).join(restaurant_foods, "fdc_id")
    )
    return publish_recommendations(
        clustered_foods, branded, resolve_output_folder(spark, output_dir)
    )


def find_similar_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every non-outlier food, based on its twelve standardised nutrients."""
    foods, _ = without_outliers(read_parquet_table(spark, data_dir, "labelled_food"))
    return nearest_foods(foods, Scaler.fit(foods))
