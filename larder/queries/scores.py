"""Queries that evaluate classifiers from the class probabilities recorded in a score log."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import confidence, evaluation, label_audit, roc
from larder.operators.splits import TEST, VALIDATION
from larder.plans import validation
from larder.sources.schemas import LABEL_COLUMN
from larder.sources.scratch import resolve_output_folder, staged
from larder.sources.tables import read_parquet_table


def _read_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return evaluation.get_unique_predictions(
        read_parquet_table(spark, data_dir, "score_log"), extra_columns
    )


def _load_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_label_pairs(_read_predictions(spark, data_dir))


def validation_metrics_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each model's accuracy, weighted precision, recall and F1, Cohen's kappa and Matthews correlation."""
    return validation.publish_metrics(
        _load_pair_counts(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def per_class_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each model's precision, recall, F1 and support per class, with overall summary rows."""
    return validation.publish_class_report(
        _load_pair_counts(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's full confusion matrix, as raw counts and normalised by true class."""
    return evaluation.build_confusion_matrix(_load_pair_counts(spark, data_dir))


def misclassified_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each model's misclassifications by true and predicted class."""
    return validation.publish_misclassifications(
        _load_pair_counts(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def top_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten most frequent misclassifications and their share of its total errors."""
    return evaluation.get_top_error_patterns(_load_pair_counts(spark, data_dir))


def confidence_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confidence statistics for all, correct and incorrect predictions."""
    return confidence.statistics(
        staged(_read_predictions(spark, data_dir).drop("score_id"))
    )


def confidence_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confidence histograms for all, correct and incorrect predictions."""
    return confidence.histograms(
        staged(_read_predictions(spark, data_dir).drop("score_id"))
    )


def low_confidence_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all logged predictions with confidence below 0.5 and write them as CSV."""
    low_confidence_df = staged(
        validation.low_confidence(
            _read_predictions(spark, data_dir, "fdc_id", "description")
        )
    )
    resolve_output_folder(spark, output_dir).write_csv(
        "low_confidence_predictions.csv", low_confidence_df
    )
    return low_confidence_df


def prediction_error_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish up to 100 incorrect predictions per model for inspection."""
    predictions_df = _read_predictions(spark, data_dir, "fdc_id", "description")
    return validation.publish_error_sample(
        predictions_df, "score_id", resolve_output_folder(spark, output_dir)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by validation accuracy, flag overfitting and report the best model's test accuracy."""
    return evaluation.build_leaderboard(
        _read_predictions(spark, data_dir, "data_split")
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve and AUC for each model and class."""
    valid_scores_df = read_parquet_table(spark, data_dir, "score_log").where(
        evaluation.IS_USABLE_SCORE
    )
    return roc.compute_curves(
        valid_scores_df.select(
            "score_id", "model_name", LABEL_COLUMN, "probabilities"
        ).distinct()
    )


def suspect_logged_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible label errors: validation and test scores where the model confidently predicts a different class."""
    holdout_df = read_parquet_table(spark, data_dir, "score_log").where(
        f"data_split IN ('{VALIDATION}', '{TEST}')"
    )
    scores_df = holdout_df.select(
        "score_id", "model_name", "fdc_id", LABEL_COLUMN, "probabilities"
    ).distinct()
    return label_audit.doubtful_labels(staged(scores_df))
