"""Recommendation jobs: rank foods by goal and diet, and find substitutes for any food."""

from pyspark.sql import DataFrame, SparkSession

from larder.learning.cluster_model import ClusterModel
from larder.learning.neighbours import NEIGHBOURS, REACH, nearest_foods
from larder.operators.features import Scaler, filter_complete_foods
from larder.operators.recommendations import rank_recommendations
from larder.plans.clustering import without_outliers
from larder.sources.folders import Folder
from larder.sources.schemas import FEATURE_COLUMNS
from larder.sources.tables import read_job_input, read_source, require_columns

_RANKING_COLUMNS = (
    "fdc_id",
    "description",
    "calories_final",
    "protein",
    "protein_pct",
    "protein_per_100cal",
)


def recommend(
    spark: SparkSession,
    model_dir: str,
    table_path: str,
    source_dir: str,
    output_dir: str,
) -> DataFrame:
    """Rank the foods in a nutrition table using a saved cluster model; ingredients come from the source tables."""
    model = ClusterModel.load(Folder(spark, model_dir))
    table = read_job_input(spark, table_path)
    columns = list(dict.fromkeys([*_RANKING_COLUMNS, *model.scaler.features]))
    require_columns(table, columns)
    foods = (
        filter_complete_foods(table, model.scaler.features).select(columns).distinct()
    )
    return publish_recommendations(
        model.assign(foods),
        read_source(spark, source_dir, "branded_food"),
        Folder(spark, output_dir),
    )


def publish_recommendations(
    clustered_foods: DataFrame, branded_food: DataFrame, output: Folder
) -> DataFrame:
    """Write and return the ranked recommendations, partitioned by goal and diet. A rerun overwrites them."""
    recommendations = rank_recommendations(clustered_foods, branded_food)
    return output.write_parquet(
        "recommendations.parquet", recommendations, ["goal", "diet"]
    ).select(recommendations.columns)


def find_substitutes(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    count: int = NEIGHBOURS,
    exact: bool = False,
) -> DataFrame:
    """Write and return each food's nearest neighbours, using the same outlier filter and feature space as clustering."""
    table = read_job_input(spark, table_path)
    require_columns(table, ["fdc_id", *FEATURE_COLUMNS])
    foods, _ = without_outliers(table.select("fdc_id", *FEATURE_COLUMNS).distinct())
    neighbours = nearest_foods(foods, Scaler.fit(foods), count, 1 if exact else REACH)
    return Folder(spark, output_dir).write_parquet("similar_foods.parquet", neighbours)
