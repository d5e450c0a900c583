"""Profiling job: catalogue the columns in folders of delimited files and save a sample of each file."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from larder.errors import InputError
from larder.operators import catalog
from larder.session import run_concurrently
from larder.sources.folders import Folder
from larder.sources.scratch import staged

log = logging.getLogger(__name__)


def profile_files(
    files: DataFrame, output_dir: str, sample_size: int = catalog.SAMPLE_RECORDS
) -> DataFrame:
    """Profile a table of files and return the column catalogue.

    Writes a sample per readable file, plus reports with the run timestamp in their names: the catalogue as
    CSV and JSON, a per-file summary, per-folder statistics and the list of unreadable files.
    """
    output = Folder(files.sparkSession, output_dir)
    file_heads = staged(catalog.parse_file_heads(files, sample_size))
    num_tabular, num_readable = file_heads.selectExpr(
        "count_if(tabular)", "count(sample)"
    ).first()
    if not num_tabular:
        raise InputError("there is no .csv, .tsv or .txt file to profile")
    if num_readable < num_tabular:
        log.warning(
            "%d of %d tabular files are unreadable and get no sample",
            num_tabular - num_readable,
            num_tabular,
        )

    timestamp = datetime.now(UTC).strftime("%Y%m%d_%H%M%S")
    column_catalog = catalog.build_column_catalog(file_heads)
    run_concurrently(
        output.spark,
        [
            lambda: write_samples(file_heads, output),
            lambda: output.write_csv(f"column_catalog_{timestamp}.csv", column_catalog),
            lambda: output.write_json(
                f"column_catalog_{timestamp}.json",
                catalog.build_nested_catalog(file_heads),
            ),
            lambda: output.write_csv(
                f"file_summary_{timestamp}.csv",
                catalog.summarise_files(file_heads).drop("column_names"),
            ),
            lambda: output.write_csv(
                f"run_statistics_{timestamp}.csv",
                catalog.compute_run_statistics(file_heads),
            ),
            lambda: output.write_csv(
                f"unreadable_files_{timestamp}.csv",
                catalog.find_unreadable_files(file_heads),
            ),
        ],
    )
    return column_catalog


def write_samples(file_heads: DataFrame, output: Folder) -> None:
    """Write each readable file's sample to a separate UTF-8 CSV file under ``samples``."""
    sample_files = catalog.render_sample_files(file_heads).repartition(
        output.spark.sparkContext.defaultParallelism, "path"
    )
    log.info("Wrote %d samples", output.write_files("samples", sample_files))
