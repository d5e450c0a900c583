"""Test that disk usage does not grow with the number of boosting rounds."""

from pathlib import Path

from pyspark import RDD

from larder.learning import boosting
from larder.learning.boosting import GradientBoosting
from larder.learning.experiment import Experiment
from larder.queries import clustering


def test_shuffle_files_are_deleted_between_trees(spark, small_data, monkeypatch):
    def spy_grow(*args):
        file_snapshots.append(
            {
                file
                for local_dir in local_dirs
                for file in local_dir.glob("*/shuffle_*.data")
            }
        )
        original_grow(*args)

    def partition_by_and_prevent_gc(*args):
        shuffled_rdds.append(original_partition_by(*args))
        return shuffled_rdds[-1]

    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]
    file_snapshots = []
    shuffled_rdds = []
    original_grow = GradientBoosting._grow
    original_partition_by = RDD.partitionBy
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(GradientBoosting, "_grow", spy_grow)
    monkeypatch.setattr(RDD, "partitionBy", partition_by_and_prevent_gc)
    Experiment.prepare(clustering.read_clustered_foods(spark, small_data)).classifier(
        GradientBoosting(4, max_depth=2)
    )
    assert (
        len(shuffled_rdds) > 8
        and file_snapshots[1] - file_snapshots[0]
        <= file_snapshots[3]
        <= file_snapshots[1]
    )
