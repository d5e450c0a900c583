"""Training and cross-validating classifiers on one split of a labelled table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from larder.errors import InputError
from larder.functions.sql import literal, aliased_columns
from larder.learning.boosting import GradientBoosting
from larder.learning.classifier import Classifier, predict_all
from larder.learning.forest import DecisionTree, RandomForest
from larder.learning.logistic import LogisticRegression
from larder.learning.network import NeuralNetwork
from larder.learning.passes import point_set
from larder.learning.svm import SupportVectorMachine
from larder.learning.training_set import NO_FOLD, Learner, TrainingSet
from larder.operators.evaluation import IS_CORRECT
from larder.operators.features import Scaler
from larder.operators.sampling import SEED
from larder.operators.splits import TRAIN, Stratification, fit_folds, fit_split
from larder.session import run_concurrently
from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from larder.sources.small_tables import collect_per_class, create_local_df

# Candidate learners with default hyperparameters. Ties go to the one listed first.
LEARNERS = (
    RandomForest(),
    GradientBoosting(),
    SupportVectorMachine(),
    NeuralNetwork(),
    LogisticRegression(),
    DecisionTree(),
)


@dataclass(frozen=True)
class FoldFits:
    """Training rows with their ``fold``, and one fitted classifier per learner and held-out fold."""

    train: DataFrame
    by_left_out: dict[int, list[Classifier]]

    @property
    def classifiers(self) -> list[Classifier]:
        """The classifiers fitted on the full training set."""
        return self.by_left_out[NO_FOLD]

    def held_out(self) -> Iterator[tuple[int, list[Classifier], DataFrame]]:
        """Yield each fold's index, the classifiers trained without it, and its rows."""
        for fold, classifiers in self.by_left_out.items():
            if fold != NO_FOLD:
                yield fold, classifiers, self.train.where(f"fold = {fold}")

    def held_out_probabilities(self, *passthrough_cols: str) -> DataFrame:
        """Return out-of-fold ``probabilities`` per training row and ``model_name``, with ``passthrough_cols``."""
        scored_dfs = (
            fold_df.select(
                *aliased_columns(model_name=literal(clf.name)),
                *passthrough_cols,
                clf.probabilities().alias("probabilities"),
            )
            for _, classifiers, fold_df in self.held_out()
            for clf in classifiers
        )
        return reduce(DataFrame.union, scored_dfs)

    def fold_results(self) -> DataFrame:
        """Return held-out accuracy per learner and fold, with its mean and standard deviation across folds."""
        prediction_dfs = (
            predict_all(classifiers, fold_df)
            for _, classifiers, fold_df in self.held_out()
        )
        return (
            reduce(DataFrame.union, prediction_dfs)
            .groupBy(*aliased_columns(model="model_name"), "fold")
            .agg(*aliased_columns(foods="count(*)", correct=f"count_if({IS_CORRECT})"))
            .selectExpr("*", "correct / foods AS accuracy")
            .selectExpr(
                "*",
                "avg(accuracy) OVER (PARTITION BY model) AS cv_mean",
                "stddev_pop(accuracy) OVER (PARTITION BY model) AS cv_std",
            )
        )


@dataclass(frozen=True)
class Experiment:
    """Labelled foods with their ``data_split``, plus a scaler and classes derived from the training rows only."""

    foods: DataFrame
    split: Stratification
    scaler: Scaler
    classes: list[int]
    seed: int

    @classmethod
    def prepare(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str] = FEATURE_COLUMNS,
        hold_out: bool = True,
        seed: int = SEED,
    ) -> Experiment:
        """Split labelled rows with no missing features 70/10/20, or train on all of them if ``hold_out`` is false."""
        split = (
            fit_split(labelled_df, seed=seed) if hold_out else Stratification([TRAIN])
        )
        foods_df = split.assign(labelled_df, "data_split")
        train_df = foods_df.where(f"data_split = '{TRAIN}'")
        classes = sorted(
            label
            for (label,) in collect_per_class(train_df.select(LABEL_COLUMN).distinct())
        )
        if not classes:
            raise InputError(
                "there are too few labelled foods with all features to train on"
            )
        return cls(foods_df, split, Scaler.fit(train_df, features), classes, seed)

    @property
    def label(self) -> str:
        """SQL expression for ``label``: the zero-based index of a row's class in ``classes``."""
        return (
            f"int(array_position({literal(self.classes)}, {LABEL_COLUMN})) - 1 AS label"
        )

    def rows_of(self, split: str) -> DataFrame:
        """Return the rows in the given ``data_split``."""
        return self.foods.where(f"data_split = {literal(split)}")

    def classifier(self, learner: Learner) -> Classifier:
        """Fit a single learner on the training set."""
        return self.fit([learner]).classifiers[0]

    def fit(
        self,
        learners: Sequence[Learner] = LEARNERS,
        folds: int = 0,
        on_all_rows: bool = True,
    ) -> FoldFits:
        """Fit learners concurrently, holding out each stratified fold, and on all training rows if ``on_all_rows``."""
        train_df = self.rows_of(TRAIN)
        train_df = (
            fit_folds(train_df, folds, self.seed) if folds else Stratification([0])
        ).assign(train_df, "fold")
        held_out_folds = [*range(folds), NO_FOLD] if on_all_rows else list(range(folds))
        with point_set(
            train_df, self.scaler, self.label, "fold", seed=self.seed
        ) as points:
            training_set = TrainingSet(
                points, len(self.classes), np.array(held_out_folds), self.seed
            )
            classifiers_by_learner = run_concurrently(
                train_df.sparkSession,
                [partial(self._fit, learner, training_set) for learner in learners],
            )
        return FoldFits(
            train_df, dict(zip(held_out_folds, map(list, zip(*classifiers_by_learner))))
        )

    def _fit(self, learner: Learner, training_set: TrainingSet) -> list[Classifier]:
        make_classifier = partial(
            Classifier,
            learner.name,
            learner.description,
            self.scaler,
            self.classes,
            self.split,
        )
        return [make_classifier(model) for model in learner.fit(training_set)]


def build_feature_importance_table(
    spark: SparkSession, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Rank the features of each tree-based classifier by their fraction of total split gain."""
    rows = []
    for classifier in classifiers:
        ranked = sorted(
            classifier.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows += [(classifier.name, *item, rank) for rank, item in enumerate(ranked, 1)]
    return create_local_df(
        spark, rows, "model string, feature string, importance double, place int"
    )
