"""Forests are the same trees wherever their nodes are grown, and take no more jobs for more trees or folds."""

import math
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext, cloudpickle

from larder.errors import InputError
from larder.learning import forest, forest_growth, forest_models, passes, trees
from larder.learning.classifier import Classifier
from larder.learning.experiment import Experiment
from larder.learning.forest import DecisionTree, RandomForest
from larder.learning.forest_growth import Grower
from larder.learning.training_set import NO_FOLD, TrainingSet
from larder.operators.features import filter_complete_foods
from larder.queries import clustering
from larder.sources.folders import Folder
from larder.sources.schemas import LABEL_COLUMN
from larder.sources.tables import read_parquet_table
from larder.streaming.jobs import append_predictions
from larder.streaming.runner import read_stream
from tests.helpers import assert_same_rows, get_executed_plan, count_spark_jobs


@pytest.fixture(scope="module")
def experiment(spark, small_data):
    return Experiment.prepare(
        clustering.read_clustered_foods(spark, small_data), hold_out=False
    )


@pytest.fixture(scope="module")
def training(experiment):
    with passes.point_set(
        experiment.foods,
        experiment.scaler,
        f"{LABEL_COLUMN} AS label",
        "fdc_id % 5 AS fold",
    ) as points:
        yield TrainingSet(points, 8, np.array([NO_FOLD]), seed=42)


@pytest.fixture
def small_tasks(monkeypatch):
    """No root fits in a task, so the top of every tree is grown from histograms."""
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", 60)


def assert_same_forests(found, expected):
    np.testing.assert_equal(list(map(vars, found)), list(map(vars, expected)))


@pytest.mark.parametrize(
    "learner",
    [RandomForest(tree_count=12), DecisionTree()],
    ids=lambda learner: learner.name,
)
def test_a_crown_with_shuffled_subtrees_is_the_tree_that_one_task_grows(
    training, monkeypatch, learner
):
    in_one_task = learner.fit(training)
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", 60)
    monkeypatch.setattr(forest_growth, "NODES_PER_STEP", 2)
    assert_same_forests(learner.fit(training), in_one_task)


def test_trees_that_are_all_crown_grow_the_same_in_waves(training, monkeypatch):
    learner = RandomForest(tree_count=4, max_depth=2)
    in_one_task = learner.fit(training)
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", 1)
    monkeypatch.setattr(forest, "MAX_CROWN_NODES", 2 * 7)
    assert_same_forests(learner.fit(training), in_one_task)


def test_more_trees_and_folds_take_no_more_jobs(spark, training, monkeypatch):
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", 10)
    few = RandomForest(tree_count=2, max_depth=3)
    folded = replace(training, left_out=np.arange(5))
    _, jobs_for_few = count_spark_jobs(spark, lambda: few.fit(training))
    forests, jobs_for_many = count_spark_jobs(
        spark, lambda: replace(few, tree_count=100, min_split=11).fit(folded)
    )
    assert [len(each.roots) for each in forests] == [
        100
    ] * 5 and jobs_for_many <= jobs_for_few


def test_folds_grown_together_give_the_forests_that_each_gives_alone(
    training, small_tasks
):
    learner = RandomForest(tree_count=3, max_depth=4)
    together = learner.fit(replace(training, left_out=np.arange(3)))
    assert_same_forests(
        together[2:], learner.fit(replace(training, left_out=np.array([2])))
    )


def test_every_node_holds_the_class_shares_of_its_bootstrap_sample(
    training, small_tasks
):
    learner = RandomForest(tree_count=4)
    (model,), rows = learner.fit(training), passes.concat_batches(
        training.points.blocks.collect()
    )
    ranks, grower = trees.quantile_ranks(rows["point"], model.quantiles), Grower(
        **vars(learner), classes=8, seed=42
    )

    def check(node, copies):
        assert model.values[node] == pytest.approx(
            np.bincount(rows["label"], copies, 8) / copies.sum(), abs=1e-6
        )
        assert np.count_nonzero(copies) >= (
            learner.min_leaf if model.child[node] == node else learner.min_split
        )
        if model.child[node] != node:
            for side in (0, 1):
                check(
                    model.child[node] + side,
                    copies
                    * ((ranks[:, model.feature[node]] > model.cut[node]) == side),
                )

    for tree, root in enumerate(model.roots):
        check(root, grower.copies(rows["draw"], tree))


def test_bootstrap_copies_follow_the_poisson_law_into_its_tail():
    draws = np.random.default_rng(0).integers(-(2**63), 2**63, 4_000_000)
    counts = np.bincount(
        Grower(**vars(RandomForest()), classes=8, seed=42).copies(draws, 3).astype(int)
    )
    expected = np.array(
        [len(draws) / math.e / math.factorial(copies) for copies in range(len(counts))]
    )
    assert (
        len(counts) > 8 and (abs(counts - expected) < 5 * np.sqrt(expected) + 2).all()
    )


def test_a_stored_forest_scores_batches_and_streams_in_one_scan(
    spark, experiment, small_data, tmp_path, monkeypatch
):
    learner = RandomForest(tree_count=7, max_depth=3)
    folder = Folder(spark, str(tmp_path / "model"))
    held = experiment.classifier(learner)
    monkeypatch.setattr(forest_models, "GROUP_BYTES", 2_500)
    experiment.classifier(learner).save(folder)
    stored = Classifier.load(folder)
    foods = filter_complete_foods(
        read_parquet_table(spark, small_data, "labelled_food")
    )
    assert len(stored.model.groups) >= 3 and stored.importances() == pytest.approx(
        held.importances()
    )

    scored, jobs = count_spark_jobs(spark, lambda: stored.score(foods))
    assert (
        jobs == 0
        and "Exchange" not in get_executed_plan(scored)
        and get_executed_plan(scored).count("EvalPython") == 1
    )
    assert_same_rows(
        scored.drop(*stored.scaler.features),
        held.score(foods).drop(*stored.scaler.features),
    )
    streamed = append_predictions(
        read_stream(spark, small_data, "labelled_food"), folder, folder.child("stream")
    )
    assert_same_rows(streamed, scored.select(streamed.columns))

    next(tmp_path.glob("model/nodes.parquet/group=1/*.parquet")).unlink()
    with pytest.raises(InputError, match="only partly saved"):
        Classifier.load(folder)


def test_the_tasks_of_both_phases_load_where_the_library_is_not_installed(
    training, small_tasks, tmp_path, monkeypatch
):
    def recorded(rows, task, schema):
        tasks.append(task)
        return map_in_arrow(rows, task, schema)

    tasks = []
    map_in_arrow = type(training.points.rows).mapInArrow
    monkeypatch.setattr(type(training.points.rows), "mapInArrow", recorded)
    # A broadcast value would name its classes and not carry them.
    monkeypatch.delattr(SparkContext, "broadcast")
    RandomForest(tree_count=3, max_depth=3).fit(training)
    assert {task.__name__ for task in tasks} == {"rank", "count", "deal", "finish"}
    load = [
        sys.executable,
        "-I",
        "-B",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        load, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True, timeout=120
    )


def test_a_depth_beyond_the_node_numbers_is_refused():
    with pytest.raises(ValueError, match="max_depth"):
        RandomForest(max_depth=63)
