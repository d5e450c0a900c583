"""Shuffle, storage and memory costs of tree learners do not multiply with the number of trees, folds or tasks."""

import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from larder.learning import boosting, forest, forest_models, passes, row_lists
from larder.learning.boosting import GradientBoosting
from larder.learning.experiment import Experiment
from larder.learning.forest import RandomForest
from larder.learning.training_set import NO_FOLD, TrainingSet
from larder.queries import clustering
from larder.sources.schemas import LABEL_COLUMN
from tests.helpers import write_labelled_foods, measure_task_bytes

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def training(spark, tmp_path_factory):
    """Yield a training set with random features and labels, which produces large trees."""
    rng = np.random.default_rng(0)
    features = rng.random((ROW_COUNT, 12))
    labels = rng.integers(0, 4, ROW_COUNT).tolist()
    data_dir = write_labelled_foods(tmp_path_factory.mktemp("foods"), features, labels)
    experiment = Experiment.prepare(
        clustering.read_clustered_foods(spark, data_dir), hold_out=False
    )
    with passes.point_set(
        experiment.foods,
        experiment.scaler,
        f"{LABEL_COLUMN} AS label",
        "fdc_id % 3 AS fold",
    ) as points:
        yield TrainingSet(points, 4, np.array([NO_FOLD]), seed=42)


@pytest.fixture(scope="module")
def folded(training):
    return replace(training, left_out=np.arange(3))


def test_shuffling_row_indices_gives_same_forest_with_fewer_shuffle_bytes(
    spark, training, monkeypatch
):
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", ROW_COUNT)
    learner = RandomForest(tree_count=16, max_depth=2)
    (actual,), row_index_metrics = measure_task_bytes(
        spark, lambda: learner.fit(training)
    )
    monkeypatch.setattr(row_lists, "MAX_READ_PER_ROW", 0)
    (expected,), full_row_metrics = measure_task_bytes(
        spark, lambda: learner.fit(training)
    )
    np.testing.assert_equal(vars(actual), vars(expected))
    assert (
        full_row_metrics["shuffled"] - row_index_metrics["shuffled"]
        > 30 * ROW_COUNT * learner.tree_count
    )


def test_storing_fold_forests_does_not_shuffle_nodes(spark, folded, monkeypatch):
    learner = RandomForest(tree_count=4)
    points = np.random.default_rng(1).normal(size=(500, 12))
    in_memory, in_memory_metrics = measure_task_bytes(
        spark, lambda: learner.fit(folded)
    )
    monkeypatch.setattr(forest_models, "GROUP_BYTES", 2**20)
    stored, stored_metrics = measure_task_bytes(spark, lambda: learner.fit(folded))
    assert stored_metrics["shuffled"] - in_memory_metrics["shuffled"] < 4 * sum(
        len(model.child) for model in in_memory
    )
    for actual, expected in zip(stored, in_memory, strict=True):
        assert isinstance(actual, forest_models.StoredForest)
        np.testing.assert_allclose(
            actual.probabilities(points), expected.probabilities(points), atol=1e-12
        )


def test_boosting_writes_no_checkpoints_and_recomputed_scores_give_same_trees(
    spark, folded, monkeypatch
):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    learner = GradientBoosting(tree_count=12, max_depth=1)
    paths_before = set(checkpoint_dir.rglob("*"))
    expected = learner.fit(folded)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_LINEAGE", 5)
    np.testing.assert_equal(
        list(map(vars, learner.fit(folded))), list(map(vars, expected))
    )
    assert paths_before and set(checkpoint_dir.rglob("*")) == paths_before


def test_distributed_boosting_selects_same_splits_without_collecting_histograms(
    spark, training, monkeypatch
):
    learner = GradientBoosting(tree_count=2, max_depth=6)
    (expected,) = learner.fit(training)
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1_000)
    (actual,), task_metrics = measure_task_bytes(spark, lambda: learner.fit(training))
    np.testing.assert_equal(vars(actual), vars(expected))
    assert 0 < task_metrics["returned"] < 600_000


def test_boosting_folds_in_shared_tasks_matches_fitting_separately(
    training, monkeypatch
):
    learner = GradientBoosting(tree_count=2, max_depth=2)
    separate_models = [
        learner.fit(replace(training, left_out=np.array([fold])))[0]
        for fold in range(2)
    ]
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 1_000)
    for actual, expected in zip(
        learner.fit(replace(training, left_out=np.arange(2))),
        separate_models,
        strict=True,
    ):
        np.testing.assert_equal(actual.links, expected.links)
        np.testing.assert_allclose(actual.values, expected.values, atol=1e-7)


def test_reading_stored_forest_stays_within_group_memory_budget(training, monkeypatch):
    monkeypatch.setattr(forest_models, "GROUP_BYTES", 2**22)
    (stored,), point = RandomForest(tree_count=64).fit(training), np.zeros((1, 12))
    assert (
        sum(len(part.roots) for part in stored.parts()) == 64 and len(stored.groups) > 1
    )
    tracemalloc.start()
    try:
        stored.probabilities(point)
        assert tracemalloc.get_traced_memory()[1] < forest_models.GROUP_BYTES / 4
    finally:
        tracemalloc.stop()
