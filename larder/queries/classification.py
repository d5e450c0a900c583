"""Queries that train, compare, save and apply classifiers that predict the nutritional cluster."""

from pyspark.sql import DataFrame, SparkSession

from larder.learning.boosting import GradientBoosting
from larder.learning.classifier import Classifier
from larder.learning.experiment import Experiment
from larder.learning.forest import DecisionTree, RandomForest
from larder.learning.forest_tuning import ForestGrid, out_of_bag_accuracy
from larder.learning.logistic import LogisticRegression
from larder.learning.network import NeuralNetwork
from larder.learning.permutation import permutation_importance
from larder.learning.svm import SupportVectorMachine
from larder.learning.training_set import Learner
from larder.operators.cluster_reports import with_cluster_name
from larder.operators.confidence import IS_UNSURE
from larder.operators.splits import FOLDS, VALIDATION
from larder.plans.diagnosis import audit_labels, tune_forest
from larder.plans.training import BEST_CLASSIFIER, publish_importances, train_and_select
from larder.plans.validation import validate_classifier
from larder.plans.workflow import Workflow
from larder.queries.clustering import (
    read_clustered_foods,
    read_cluster_names,
    load_new_foods,
)
from larder.sources.folders import Folder
from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from larder.sources.scratch import resolve_output_folder


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 200-tree random forest on the training split and score every labelled food."""
    return _train_and_score(spark, data_dir, RandomForest())


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 150 gradient-boosted trees on the training split and score every labelled food."""
    return _train_and_score(spark, data_dir, GradientBoosting())


def train_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM with an approximate RBF kernel on the training split and score every labelled food."""
    return _train_and_score(spark, data_dir, SupportVectorMachine())


def train_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a neural network with three hidden layers on the training split and score every labelled food."""
    return _train_and_score(spark, data_dir, NeuralNetwork())


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression on the training split and score every labelled food."""
    return _train_and_score(spark, data_dir, LogisticRegression())


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single decision tree on the training split and score every labelled food."""
    return _train_and_score(spark, data_dir, DecisionTree())


def cross_validate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of all six classifiers on each of five stratified folds of the training split."""
    return (
        Experiment.prepare(read_clustered_foods(spark, data_dir))
        .fit(folds=FOLDS, on_all_rows=False)
        .fold_results()
    )


def compute_feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the nutrients by feature importance for each tree-based classifier."""
    fitted = Experiment.prepare(read_clustered_foods(spark, data_dir)).fit(
        [RandomForest(), GradientBoosting(), DecisionTree()]
    )
    return publish_importances(
        fitted.classifiers, resolve_output_folder(spark, output_dir)
    )


def compute_permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nutrients by the drop in validation accuracy when permuted, for a random forest and a kernel SVM."""
    experiment = Experiment.prepare(read_clustered_foods(spark, data_dir))
    fitted = experiment.fit([RandomForest(), SupportVectorMachine()])
    return permutation_importance(fitted.classifiers, experiment.rows_of(VALIDATION))


def compute_forest_out_of_bag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random forest's out-of-bag accuracy on all labelled foods after each of its 200 trees."""
    forest = RandomForest()
    experiment = Experiment.prepare(
        read_clustered_foods(spark, data_dir), hold_out=False
    )
    return out_of_bag_accuracy(
        experiment, ForestGrid(range(1, forest.tree_count + 1), [forest.max_depth])
    )


def tune_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate twenty forest sizes, then test and save the cheapest one that performs close to the best."""
    return tune_forest(
        spark,
        _get_labelled_path(spark, data_dir),
        resolve_output_folder(spark, output_dir).path,
    )


def find_suspect_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find foods whose label disagrees with a random forest's high-confidence out-of-sample prediction."""
    return audit_labels(
        spark,
        _get_labelled_path(spark, data_dir),
        resolve_output_folder(spark, output_dir).path,
    )


def train_and_select_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare six classifiers, then evaluate the best on held-out foods and save it."""
    return train_and_select(
        spark,
        _get_labelled_path(spark, data_dir),
        resolve_output_folder(spark, output_dir).path,
    )


def validate_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every labelled food with a saved classifier, and publish the predictions and validation reports."""
    output = resolve_output_folder(spark, output_dir)
    model_folder = get_or_train_classifier(spark, data_dir, output, hold_out=True)
    return validate_classifier(
        spark, model_folder.path, _get_labelled_path(spark, data_dir), output.path
    ).select(
        "fdc_id",
        "description",
        LABEL_COLUMN,
        "data_split",
        "predicted_cluster",
        "confidence",
        "correct_prediction",
    )


def classify_new_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify newly built foods with a saved classifier, flagging low-confidence predictions."""
    classifier = Classifier.load(
        get_or_train_classifier(
            spark, data_dir, resolve_output_folder(spark, output_dir), hold_out=False
        )
    )
    scored = classifier.score(load_new_foods(spark, data_dir))
    return with_cluster_name(
        scored, read_cluster_names(spark, data_dir), "predicted_cluster"
    ).selectExpr(
        "fdc_id",
        "predicted_cluster",
        "cluster_name",
        "confidence",
        f"{IS_UNSURE} AS low_confidence",
    )


def source_to_validated_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build foods from the source tables, cluster them, and score them with the selected classifier.

    Rerunning with the same ``output_dir`` skips completed stages.
    """
    scored = Workflow(
        spark, data_dir, resolve_output_folder(spark, output_dir).path
    ).run()
    return scored.selectExpr(
        "fdc_id",
        "description",
        "cooking_method",
        *FEATURE_COLUMNS,
        LABEL_COLUMN,
        "cluster_name",
        "predicted_cluster",
        "confidence",
    )


def get_or_train_classifier(
    spark: SparkSession, data_dir: str, output: Folder, hold_out: bool
) -> Folder:
    """Return the folder of the classifier saved under ``output``.

    If none exists yet, fit and save an SVM, since it needs the fewest passes over the data.
    """
    model_folder = output.child(BEST_CLASSIFIER)
    if not Classifier.is_saved(model_folder):
        experiment = Experiment.prepare(
            read_clustered_foods(spark, data_dir), hold_out=hold_out
        )
        experiment.classifier(SupportVectorMachine()).save(model_folder)
    return model_folder


def _get_labelled_path(spark: SparkSession, data_dir: str) -> str:
    return Folder(spark, data_dir).path_of("labelled_food.parquet")


def _train_and_score(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    experiment = Experiment.prepare(read_clustered_foods(spark, data_dir))
    scored = experiment.classifier(learner).score(experiment.foods)
    return scored.select(
        "fdc_id", LABEL_COLUMN, "data_split", "predicted_cluster", "confidence"
    )
