"""Test that boosting shuffles only the data each tree's splits need, regardless of rows per task."""

import numpy as np
import pytest

from larder.learning import boosting, passes
from larder.learning.boosting import GradientBoosting
from larder.learning.experiment import Experiment
from larder.learning.training_set import NO_FOLD, TrainingSet
from larder.learning.trees import BINS
from larder.queries import clustering
from larder.sources.schemas import LABEL_COLUMN
from tests.helpers import write_labelled_foods, measure_task_bytes

CLASSES, WIDTH, TASKS = 8, 12, 2


@pytest.mark.parametrize("rows", [4_000, 40_000])
def test_stump_shuffles_about_one_sum_per_task_bin_and_class(
    spark, tmp_path, monkeypatch, rows
):
    rng = np.random.default_rng(0)
    data_dir = write_labelled_foods(
        tmp_path, rng.random((rows, WIDTH)), rng.integers(0, CLASSES, rows).tolist()
    )
    experiment = Experiment.prepare(
        clustering.read_clustered_foods(spark, data_dir), hold_out=False
    )
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", rows // TASKS)
    with passes.point_set(
        experiment.foods, experiment.scaler, f"{LABEL_COLUMN} AS label", "0 AS fold"
    ) as points:
        training_set = TrainingSet(points, CLASSES, np.array([NO_FOLD]), seed=42)
        _, three_tree_bytes = measure_task_bytes(
            spark, lambda: GradientBoosting(tree_count=3, max_depth=1).fit(training_set)
        )
        _, four_tree_bytes = measure_task_bytes(
            spark, lambda: GradientBoosting(tree_count=4, max_depth=1).fit(training_set)
        )
    assert (
        0
        < four_tree_bytes["shuffled"] - three_tree_bytes["shuffled"]
        < TASKS * WIDTH * BINS * (1 + CLASSES) * 8
    )
