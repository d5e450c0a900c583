"""Fitting a forest leaves only a single copy of its nodes in the scratch directory."""

import subprocess
import sys

import numpy as np
import pyarrow.parquet as pq
from pyspark import cloudpickle

from larder.learning import forest, forest_models
from larder.learning.classifier import Classifier
from larder.learning.experiment import Experiment
from larder.learning.forest import RandomForest
from larder.queries import clustering
from larder.sources import scratch
from larder.sources.folders import Folder


def test_stored_forests_are_written_once_and_match_in_memory_predictions(
    spark, small_data, tmp_path, monkeypatch
):
    experiment = Experiment.prepare(clustering.read_clustered_foods(spark, small_data))
    learner = RandomForest(6, 4)
    in_memory = experiment.fit([learner], folds=2)
    points = np.random.default_rng(0).normal(size=(200, 12))
    monkeypatch.setattr(scratch, "scratch_root", lambda _: str(tmp_path / "scratch"))
    monkeypatch.setattr(forest_models, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(forest, "MAX_TASK_ROWS", 100)
    stored = experiment.fit([learner], folds=2)
    node_count = 0
    for fold, (expected,) in in_memory.by_left_out.items():
        (actual,), node_count = stored.by_left_out[fold], node_count + len(
            expected.model.child
        )
        assert len(actual.model.groups) > 1
        assert [
            tree_index for part in actual.model.parts() for tree_index in part.numbers
        ] == list(range(6))
        np.testing.assert_allclose(
            actual.model.probabilities(points),
            expected.model.probabilities(points),
            atol=1e-12,
        )
    assert not list(tmp_path.rglob("*.arrows"))
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )
        == node_count
    )

    unpickle_command = [
        sys.executable,
        "-I",
        "-B",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        unpickle_command,
        input=cloudpickle.dumps(actual.model),
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
    for folder_name in ("saved", "saved again"):
        actual.save(Folder(spark, str(tmp_path / folder_name)))
        actual = Classifier.load(Folder(spark, str(tmp_path / folder_name)))
        np.testing.assert_allclose(
            actual.model.probabilities(points),
            expected.model.probabilities(points),
            atol=1e-12,
        )
