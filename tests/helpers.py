"""Helpers for building small test tables and comparing Spark results with expected rows."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder.learning.boosting import GradientBoosting
from larder.learning.forest import DecisionTree, RandomForest
from larder.learning.logistic import LogisticRegression
from larder.learning.network import NeuralNetwork
from larder.learning.svm import SupportVectorMachine
from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN, STORED_SCHEMAS

# All six learner types, configured to train quickly for tests of the code around model training.
FAST_LEARNERS = (
    RandomForest(tree_count=20, max_depth=6),
    GradientBoosting(tree_count=8, max_depth=3),
    SupportVectorMachine(),
    NeuralNetwork(max_passes=8),
    LogisticRegression(max_iterations=10),
    DecisionTree(max_depth=6),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def store(
    data_dir: Path,
    table_name: str,
    rows: Iterable[dict | Sequence],
    part: str | None = None,
) -> str:
    """Write rows as a Parquet table in ``data_dir``: a single file, or a part file if ``part`` is given."""
    columns = (column.split() for column in STORED_SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path = Path(data_dir, f"{table_name}.parquet", f"{part}.parquet" if part else "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(data_dir)


def write_labelled_foods(
    data_dir: Path, values: np.ndarray, labels: Sequence[int | None]
) -> str:
    """Write a twelve-column feature matrix and its labels to the ``labelled_food`` table."""
    rows = (
        {
            "fdc_id": index,
            "description": f"dish {index}",
            LABEL_COLUMN: label,
            **dict(zip(FEATURE_COLUMNS, row)),
        }
        for index, (row, label) in enumerate(
            zip(np.asarray(values, float).tolist(), labels)
        )
    )
    return store(data_dir, "labelled_food", rows)


def write_file(path: Path, content: bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(
                tuple,
                to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"\n{found}\nis not\n{wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def read_csv_output(path: Path) -> pd.DataFrame:
    """Read all part files of a CSV table with pandas, so the reader is independent of the writer."""
    parts = sorted(Path(path).glob("part-*"))
    return pd.concat(
        [pd.read_csv(part, keep_default_na=False, na_values=[""]) for part in parts],
        ignore_index=True,
    )


def run_concurrently(cases: Iterable, run_case: Callable) -> dict[object, Future]:
    """Run cases concurrently, since small jobs leave most cores idle. Return one future per case."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def count_spark_jobs[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


def measure_task_bytes[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, Counter]:
    """Return the result of ``action`` with its shuffle write (``shuffled``) and task result (``returned``) bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    byte_counts = Counter()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    result = action()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().nextJobId()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            byte_counts.update(
                shuffled=attempt.shuffleWriteBytes(), returned=attempt.resultSize()
            )
    return result, byte_counts


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted and isinstance(found, bool) == isinstance(wanted, bool)
