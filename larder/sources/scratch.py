"""Intermediate results stored in the shared ``spark.checkpoint.dir`` folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from larder.errors import SetupError
from larder.sources.folders import Folder

SCRATCH_DIR_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch path. If it is unset, only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise SetupError(
            f"set {SCRATCH_DIR_CONF} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    return (
        Folder(spark, path)
        if path
        else Folder(spark, scratch_root(spark)).child(f"larder-{uuid.uuid4().hex}")
    )


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that repeated reads get column pruning and accurate size statistics."""
    return resolve_output_folder(rows.sparkSession).write_parquet(
        "staged.parquet", rows
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage while preserving its partitioning."""
    spark = rows.sparkSession
    root = scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Persist a DataFrame or RDD for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()
