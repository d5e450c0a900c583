"""Evaluate classifiers from their predictions.

A predictions DataFrame has ``model_name``, the true label ``nutritional_cluster``, ``predicted_cluster``
and ``confidence``. ``count_label_pairs`` aggregates it in one pass to a few rows per model, and the
metrics are computed from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.numbers import INFINITY
from larder.functions.sql import case_when, literal, aliased_columns, rows_of
from larder.operators.splits import TEST, TRAIN, VALIDATION
from larder.sources.schemas import LABEL_COLUMN

TOP_PATTERNS = 10

# Thresholds on train accuracy minus validation accuracy: a model overfits above
# OVERFITTING_MARGIN and generalises well below GOOD_FIT_MARGIN.
OVERFITTING_MARGIN = 0.1
GOOD_FIT_MARGIN = 0.05

# Maps each summary metric's display name to its column in the output of ``compute_model_metrics``.
SUMMARY_METRICS = {
    "Accuracy": "accuracy",
    "Precision": "precision",
    "Recall": "recall",
    "F1-Score": "f1_score",
    "Cohen's Kappa": "kappa",
    "Matthews Correlation": "matthews",
}

IS_CORRECT = f"predicted_cluster = {LABEL_COLUMN}"

# Also rejects empty arrays (min and max are null) and null elements (array_contains returns null).
IS_USABLE_SCORE = f"""{LABEL_COLUMN} IS NOT NULL AND array_min(probabilities) > -{INFINITY}
                      AND array_max(probabilities) < {INFINITY} AND NOT array_contains(probabilities, double('NaN'))"""

_CLASS_METRICS = ("precision", "recall", "f1_score")


def get_valid_predictions(
    score_log_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert logged scores with a true label and finite probabilities to predictions.

    The predicted class is the argmax of the probabilities, with ties going to the lowest index.
    Of the other columns, only ``score_id`` and those in ``keep`` are retained.
    """
    return score_log_df.where(IS_USABLE_SCORE).selectExpr(
        "score_id",
        "model_name",
        *keep,
        LABEL_COLUMN,
        "int(array_position(probabilities, array_max(probabilities))) - 1 AS predicted_cluster",
        "array_max(probabilities) AS confidence",
    )


def get_unique_predictions(
    score_log_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid predictions, deduplicated. Columns are pruned before the shuffle."""
    return get_valid_predictions(score_log_df, keep).distinct()


def count_label_pairs(predictions_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each observed (``true_cluster``, ``predicted_cluster``) pair per model."""
    return predictions_df.groupBy(
        "model_name", *aliased_columns(true_cluster=LABEL_COLUMN), "predicted_cluster"
    ).count()


def compute_class_metrics(pair_counts_df: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 per model and true or predicted class. Undefined metrics are 0."""
    class_rows = rows_of(
        [
            {"cluster": "true_cluster", "support": "count", "predicted": "0L"},
            {"cluster": "predicted_cluster", "support": "0L", "predicted": "count"},
        ]
    )
    return (
        pair_counts_df.repartition("model_name")
        .selectExpr(
            "model_name", class_rows, "true_cluster = predicted_cluster AS is_correct"
        )
        .groupBy("model_name", "cluster")
        .agg(
            *aliased_columns(
                support="sum(support)",
                predicted="sum(predicted)",
                correct="sum(IF(is_correct, support, 0))",
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, predicted), 0) AS precision",
            "coalesce(try_divide(correct, support), 0) AS recall",
            "2 * correct / (support + predicted) AS f1_score",
        )
    )


def compute_model_metrics(pair_counts_df: DataFrame) -> DataFrame:
    """Compute accuracy, weighted and macro precision/recall/F1, Cohen's kappa and Matthews correlation per model."""

    def multiply_decimal(left: str, right: str) -> str:
        """Multiply as decimals, since products of counts overflow 64 bits at about three billion rows."""
        return f"CAST({left} AS DECIMAL(18)) * CAST({right} AS DECIMAL(18))"

    total_squared = multiply_decimal("sum(support)", "sum(support)")
    chance_agreement = f"sum({multiply_decimal('support', 'predicted')})"
    covariance = f"double({multiply_decimal('sum(correct)', 'sum(support)')} - {chance_agreement})"
    true_var, pred_var = (
        f"double({total_squared} - sum({multiply_decimal(n, n)}))"
        for n in ("support", "predicted")
    )
    metric_columns = aliased_columns(
        predictions="sum(support)",
        accuracy="sum(correct) / sum(support)",
        precision="sum(precision * support) / sum(support)",
        recall="sum(correct) / sum(support)",
        f1_score="sum(f1_score * support) / sum(support)",
        **{f"macro_{metric}": f"avg({metric})" for metric in _CLASS_METRICS},
        kappa=f"try_divide({covariance}, double({total_squared} - {chance_agreement}))",
        matthews=f"coalesce(try_divide({covariance}, sqrt({true_var} * {pred_var})), 0)",
    )
    return (
        compute_class_metrics(pair_counts_df).groupBy("model_name").agg(*metric_columns)
    )


def summarise_metrics(pair_counts_df: DataFrame) -> DataFrame:
    """Unpivot each model's six summary metrics into (``metric``, ``value``) rows."""
    metric_rows = rows_of(
        {"metric": literal(name), "value": column}
        for name, column in SUMMARY_METRICS.items()
    )
    return compute_model_metrics(pair_counts_df).selectExpr("model_name", metric_rows)


def format_report_lines(summary_df: DataFrame) -> DataFrame:
    """Format the metrics summary as numbered text lines per model, with values to four decimal places."""
    formatted_value = "IF(value IS NULL, 'undefined', format_string('%.4f', value))"
    return summary_df.selectExpr(
        "model_name",
        f"int(array_position({literal(SUMMARY_METRICS)}, metric)) AS line_no",
        f"concat(model_name, ' - ', metric, ': ', {formatted_value}) AS text",
    )


def build_classification_report(pair_counts_df: DataFrame) -> DataFrame:
    """Build each model's report: class rows, macro and weighted averages, and a row with accuracy in every column."""
    columns = (*_CLASS_METRICS, "support")
    summary_rows = rows_of(
        {"label": literal(label), **dict(zip(columns, values))}
        for label, values in {
            "accuracy": ["accuracy"] * len(columns),
            "macro avg": [
                *(f"macro_{metric}" for metric in _CLASS_METRICS),
                "double(predictions)",
            ],
            "weighted avg": [*_CLASS_METRICS, "double(predictions)"],
        }.items()
    )
    per_class_df = compute_class_metrics(pair_counts_df).selectExpr(
        "model_name", "string(cluster) AS label", *columns
    )
    return per_class_df.unionByName(
        compute_model_metrics(pair_counts_df).selectExpr("model_name", summary_rows)
    )


def build_confusion_matrix(pair_counts_df: DataFrame) -> DataFrame:
    """Return every cell of each model's confusion matrix, including zeros, with its share of the true class."""
    matrices_df = pair_counts_df.groupBy("model_name").agg(
        *aliased_columns(
            classes="array_union(collect_set(true_cluster), collect_set(predicted_cluster))",
            counts="map_from_entries(collect_list(struct(array(true_cluster, predicted_cluster), count)))",
        )
    )
    return (
        matrices_df.selectExpr("*", "explode(classes) AS true_cluster")
        .selectExpr("*", "explode(classes) AS predicted_cluster")
        .selectExpr(
            "model_name",
            "true_cluster",
            "predicted_cluster",
            "coalesce(counts[array(true_cluster, predicted_cluster)], 0) AS count",
        )
        .selectExpr(
            "*",
            "try_divide(count, sum(count) OVER (PARTITION BY model_name, true_cluster)) AS row_share",
        )
    )


def get_misclassifications(pair_counts_df: DataFrame) -> DataFrame:
    """Return the misclassified label pairs, each with its ``percentage`` of the true class."""
    percentage_expr = (
        "100 * count / sum(count) OVER (PARTITION BY model_name, true_cluster)"
    )
    return pair_counts_df.selectExpr("*", f"{percentage_expr} AS percentage").where(
        "true_cluster != predicted_cluster"
    )


def get_top_error_patterns(
    pair_counts_df: DataFrame, top_n: int = TOP_PATTERNS
) -> DataFrame:
    """Return each model's most frequent misclassifications, with their percentage of its total errors."""
    return (
        pair_counts_df.where("true_cluster != predicted_cluster")
        .selectExpr(
            "model_name",
            "true_cluster",
            "predicted_cluster",
            "row_number() OVER (PARTITION BY model_name ORDER BY count DESC, true_cluster, predicted_cluster) AS place",
            "count AS errors",
            "100 * count / sum(count) OVER (PARTITION BY model_name) AS pct_of_errors",
        )
        .where(f"place <= {top_n}")
    )


def diagnose_fit(gap: str) -> str:
    """Return a SQL expression that classifies the train-validation accuracy gap as 'overfitting', 'good' or 'ok'."""
    return case_when(
        [
            (f"{gap} > {literal(OVERFITTING_MARGIN)}", "overfitting"),
            (f"{gap} < {literal(GOOD_FIT_MARGIN)}", "good"),
            (f"{gap} IS NOT NULL", "ok"),
        ]
    )


def build_leaderboard(predictions_df: DataFrame) -> DataFrame:
    """Rank models by accuracy on the validation ``data_split``. Test accuracy is reported only for the best model."""
    accuracy_exprs = {
        name: f"avg(int({IS_CORRECT})) FILTER (WHERE data_split = '{split}')"
        for name, split in {
            "train_accuracy": TRAIN,
            "val_accuracy": VALIDATION,
            "test_accuracy": TEST,
        }.items()
    }
    return (
        predictions_df.groupBy("model_name")
        .agg(*aliased_columns(**accuracy_exprs))
        .where("val_accuracy IS NOT NULL")
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY val_accuracy DESC, model_name) AS place",
            "train_accuracy - val_accuracy AS overfitting",
        )
        .selectExpr(
            "model_name",
            "place",
            "train_accuracy",
            "val_accuracy",
            "overfitting",
            f"{diagnose_fit('overfitting')} AS verdict",
            "IF(place = 1, test_accuracy, NULL) AS test_accuracy",
        )
    )
