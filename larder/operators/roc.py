"""Exact one-vs-rest ROC curves."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from larder.functions.sql import aliased_columns
from larder.operators.joins import broadcast_if_small
from larder.operators.ranking import with_running_totals
from larder.sources.schemas import LABEL_COLUMN
from larder.sources.scratch import staged

_CURVE_KEYS = ["model_name", "class_id"]


def compute_curves(scores: DataFrame) -> DataFrame:
    """Compute the ROC curve and AUC per model and class, with one point per distinct score, highest first.

    ``scores`` has ``model_name``, the true class and ``probabilities``; a row contributes to one curve per array element.
    ``auc`` is the probability that a positive outscores a negative, with ties counting half, and ``macro_auc`` is its
    mean over a model's curves. Rates and AUCs are null when the denominator is zero. Equal scores are aggregated before
    the shuffle, and large curves are range-partitioned so that no single task has to hold one.
    """
    is_positive = f"{LABEL_COLUMN} = class_id"
    threshold_counts = staged(
        scores.selectExpr(
            "model_name",
            LABEL_COLUMN,
            "posexplode(probabilities) AS (class_id, threshold)",
        )
        .groupBy(*_CURVE_KEYS, "threshold")
        .agg(
            *aliased_columns(
                up=f"count_if({is_positive})", across=f"count_if(NOT {is_positive})"
            )
        )
    )
    cumulative_exprs = {
        "point_no": "1",
        "true_positives": "up",
        "false_positives": "across",
    }
    points = staged(
        with_running_totals(
            threshold_counts, _CURVE_KEYS, [desc("threshold")], **cumulative_exprs
        )
    )
    curve_metrics = (
        points.groupBy(_CURVE_KEYS)
        .agg(
            *aliased_columns(
                positives="sum(up)",
                negatives="sum(across)",
                wins="sum(across * (true_positives - up / 2))",
            )
        )
        .selectExpr(
            "* EXCEPT (wins)", "try_divide(wins, double(positives) * negatives) AS auc"
        )
        .selectExpr("*", "avg(auc) OVER (PARTITION BY model_name) AS macro_auc")
    )
    return points.join(broadcast_if_small(curve_metrics), _CURVE_KEYS).selectExpr(
        *_CURVE_KEYS,
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, positives) AS true_positive_rate",
        "try_divide(false_positives, negatives) AS false_positive_rate",
        "auc",
        "macro_auc",
    )
