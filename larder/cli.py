"""Command-line interface: ``python -m larder JOB ...``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.errors import InputError, SetupError
from larder.learning.neighbours import NEIGHBOURS
from larder.learning.permutation import REPEATS
from larder.operators.catalog import SAMPLE_RECORDS
from larder.plans.advice import find_substitutes, recommend
from larder.plans.clustering import ClusterSettings, cluster_table
from larder.plans.deliveries import (
    build_delivered_nutrition,
    merge_delivered_foods,
    take_inventory,
    unpack_deliveries,
)
from larder.plans.diagnosis import audit_labels, explain_classifier, tune_forest
from larder.plans.nutrition import build_nutrition
from larder.plans.profiling import profile_files
from larder.plans.scoring import assign_clusters, classify_foods
from larder.plans.training import train_and_select
from larder.plans.validation import validate_classifier
from larder.plans.workflow import STAGES, Workflow
from larder.queries import streams
from larder.session import start_session
from larder.sources.file_trees import DeliveryTree, read_for_profiling
from larder.sources.folders import Folder
from larder.sources.tables import preview, read_table

MAX_DISPLAY_ROWS = 10

STREAMS = {
    "restaurant-foods": streams.stream_restaurant_foods,
    "first-measurements": streams.stream_nutrient_upsert,
    "delivery-readiness": streams.stream_delivery_readiness,
    "daily-accuracy": streams.stream_daily_accuracy,
    "predictions": streams.stream_score_foods,
}

_PATH_HELP = {
    "source_dir": "folder of the source tables, each as NAME.parquet or NAME.csv",
    "files_path": "folder of files, or a .parquet table of delivered files",
    "folder": "folder of files, at any depth",
    "table_path": "a .parquet or .csv table",
    "food_path": "the .parquet food table to start from",
    "model_dir": "folder of a saved model",
    "data_dir": "folder of the tables to watch",
    "output_dir": "folder to write to",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show the first rows of its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    job = options.pop("job")
    spark = start_session(options.pop("master"))
    try:
        job(spark, **options).show(MAX_DISPLAY_ROWS)
    except (InputError, SetupError) as error:
        print(f"larder: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Food-composition analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Callable[..., DataFrame], summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        return subparser

    profile_parser = add_job(
        "profile",
        _profile,
        "catalogue and sample delimited files",
        "files_path",
        "output_dir",
    )
    profile_parser.add_argument(
        "--sample-records",
        type=_parse_positive_int,
        default=SAMPLE_RECORDS,
        help="records per sample",
    )
    add_job(
        "build",
        build_nutrition,
        "build the nutrition table and its reports",
        "source_dir",
        "output_dir",
    )
    cluster_parser = add_job(
        "cluster",
        _cluster,
        "group foods into named clusters",
        "table_path",
        "output_dir",
    )
    cluster_parser.add_argument(
        "--clusters",
        type=_parse_cluster_count,
        default=ClusterSettings.clusters,
        help="how many to form, or 'auto' for the number with the best silhouette",
    )
    add_job(
        "train",
        train_and_select,
        "compare six classifiers and save the best",
        "table_path",
        "output_dir",
    )
    add_job(
        "validate",
        validate_classifier,
        "report on a saved classifier",
        "model_dir",
        "table_path",
        "output_dir",
    )
    add_job(
        "tune",
        tune_forest,
        "choose the size of a random forest and save it",
        "table_path",
        "output_dir",
    )
    explain_parser = add_job(
        "explain",
        explain_classifier,
        "rank a model's features",
        "model_dir",
        "table_path",
        "output_dir",
    )
    explain_parser.add_argument(
        "--repeats",
        type=_parse_positive_int,
        default=REPEATS,
        help="how often each feature is shuffled",
    )
    add_job(
        "audit-labels",
        audit_labels,
        "find foods whose label is probably wrong",
        "table_path",
        "output_dir",
    )
    run_parser = add_job(
        "run",
        _run_workflow,
        "build, cluster, train and validate, resuming after a stop",
        "source_dir",
        "output_dir",
    )
    run_parser.add_argument(
        "--stage", choices=STAGES, help="run just this stage, even if it is finished"
    )
    add_job(
        "assign",
        assign_clusters,
        "place foods in saved clusters",
        "model_dir",
        "table_path",
        "output_dir",
    )
    add_job(
        "classify",
        classify_foods,
        "label foods with a saved classifier",
        "model_dir",
        "table_path",
        "output_dir",
    )
    add_job(
        "recommend",
        recommend,
        "rank foods by goal and diet",
        "model_dir",
        "table_path",
        "source_dir",
        "output_dir",
    )
    similar_parser = add_job(
        "similar",
        find_substitutes,
        "find each food's nearest substitutes",
        "table_path",
        "output_dir",
    )
    similar_parser.add_argument(
        "--count",
        type=_parse_positive_int,
        default=NEIGHBOURS,
        help="substitutes per food",
    )
    similar_parser.add_argument(
        "--exact", action="store_true", help="search until no nearer food can exist"
    )
    add_job(
        "inventory",
        take_inventory,
        "list files with their size and encoding",
        "folder",
        "output_dir",
    )
    add_job(
        "unpack",
        _unpack,
        "write a table of delivered files out as folders",
        "table_path",
        "output_dir",
    )
    add_job(
        "build-deliveries",
        _build_deliveries,
        "build a nutrition table per delivery",
        "files_path",
        "output_dir",
    )
    add_job(
        "merge-deliveries",
        _merge_deliveries,
        "upsert delivered foods",
        "food_path",
        "files_path",
        "output_dir",
    )
    stream_parser = add_job(
        "stream", _stream, "bring a streamed table up to date", "data_dir", "output_dir"
    )
    stream_parser.add_argument(
        "--name", choices=STREAMS, required=True, help="the table to keep"
    )
    add_job("preview", preview, "show a few rows of a table", "table_path")
    return parser


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def _parse_cluster_count(text: str) -> int | None:
    return None if text == "auto" else _parse_positive_int(text)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _load_deliveries(spark: SparkSession, path: str) -> DataFrame | DeliveryTree:
    return (
        read_table(spark, path)
        if _is_parquet_path(path)
        else DeliveryTree(Folder(spark, path))
    )


def _profile(
    spark: SparkSession, files_path: str, output_dir: str, sample_records: int
) -> DataFrame:
    read_files = (
        read_table
        if _is_parquet_path(files_path)
        else partial(read_for_profiling, records=sample_records)
    )
    files_df = read_files(spark, files_path)
    return profile_files(files_df, output_dir, sample_records)


def _cluster(
    spark: SparkSession, table_path: str, output_dir: str, clusters: int | None
) -> DataFrame:
    return cluster_table(spark, table_path, output_dir, ClusterSettings(clusters))


def _run_workflow(
    spark: SparkSession, source_dir: str, output_dir: str, stage: str | None
) -> DataFrame:
    workflow = Workflow(spark, source_dir, output_dir)
    return workflow.run_stage(stage) if stage else workflow.run()


def _unpack(spark: SparkSession, table_path: str, output_dir: str) -> DataFrame:
    return unpack_deliveries(read_table(spark, table_path), output_dir)


def _build_deliveries(
    spark: SparkSession, files_path: str, output_dir: str
) -> DataFrame:
    return build_delivered_nutrition(_load_deliveries(spark, files_path), output_dir)


def _merge_deliveries(
    spark: SparkSession, food_path: str, files_path: str, output_dir: str
) -> DataFrame:
    return merge_delivered_foods(
        read_table(spark, food_path), _load_deliveries(spark, files_path), output_dir
    )


def _stream(
    spark: SparkSession, data_dir: str, output_dir: str, name: str
) -> DataFrame:
    return STREAMS[name](spark, data_dir, output_dir)
