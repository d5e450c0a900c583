"""Batch scoring jobs that apply saved models to a new nutrition table."""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import quoted
from larder.learning.classifier import Classifier
from larder.learning.cluster_model import ClusterModel
from larder.operators.confidence import IS_UNSURE
from larder.operators.features import Scaler, filter_complete_foods
from larder.sources.folders import Folder
from larder.sources.tables import read_job_input, require_columns


def assign_clusters(
    spark: SparkSession, model_dir: str, table_path: str, output_dir: str
) -> DataFrame:
    """Write and return the nearest cluster of each food with complete features, using a saved cluster model."""
    model = ClusterModel.load(Folder(spark, model_dir))
    assignments = model.assign(
        _select_scorable_foods(model.scaler, read_job_input(spark, table_path))
    ).drop(*model.scaler.features)
    return Folder(spark, output_dir).write_parquet(
        "assigned_foods.parquet", assignments
    )


def classify_foods(
    spark: SparkSession, model_dir: str, table_path: str, output_dir: str
) -> DataFrame:
    """Write and return a saved classifier's predictions for foods with complete features, flagging low confidence."""
    classifier = Classifier.load(Folder(spark, model_dir))
    scored = classifier.score(
        _select_scorable_foods(classifier.scaler, read_job_input(spark, table_path))
    )
    predictions = scored.selectExpr(
        "fdc_id", "predicted_cluster", "confidence", f"{IS_UNSURE} AS low_confidence"
    )
    return Folder(spark, output_dir).write_parquet(
        "classified_foods.parquet", predictions
    )


def _select_scorable_foods(scaler: Scaler, df: DataFrame) -> DataFrame:
    require_columns(df, ["fdc_id", *scaler.features])
    return filter_complete_foods(
        df.selectExpr("fdc_id", *map(quoted, scaler.features)), scaler.features
    )
