"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the output of the previous stage. Stage outputs are written to Parquet and read back,
so they survive executor loss and intermediate results can be inspected. Every stage processes text of any
length without truncation, preserves extra columns regardless of name, and returns no rows for empty input.

Usage:
    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--languages en de]
"""

import argparse
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from larder.errors import InputError
from larder.llm.decontamination import drop_contaminated
from larder.llm.language import LanguageModel, filter_by_language
from larder.llm.mixing import assign_round_robin_weights, mix_sources
from larder.llm.near_dedup import drop_near_duplicates
from larder.llm.sharding import SHARDS_TABLE, shuffle_into_shards
from larder.llm.tables import read_corpus_table
from larder.session import start_session
from larder.sources.scratch import resolve_output_folder


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose detected language is in ``languages`` (default: all languages labeled in the corpus).

    Documents whose text is null, empty or has no letters are dropped. A null id, ``lang`` or source does not
    exclude a row, and duplicate rows are either all kept or all dropped. If no document has a ``lang`` label,
    all rows are kept.
    """
    return filter_by_language(docs, LanguageModel.fit(docs), languages)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null ids sort last. Text that is null or has no words never matches another document. Exact duplicate
    rows are deduplicated to a single row.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Matching uses only the text, so rows with null or empty text are kept, and duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so word counts per source follow the ratio 1:2:3:1:... in source name order.

    A null source sorts last. Documents whose text is null or has no words add nothing to the word count and
    are dropped. Duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, assign_round_robin_weights(docs))


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Shuffle documents into 24 shards with equal row counts and write them to ``output_dir`` or scratch space.

    Every row is assigned to a shard, including null and duplicate rows. Any existing ``shard`` and ``slot``
    columns are overwritten.
    """
    return shuffle_into_shards(docs, output_dir)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing to ``output_dir`` or scratch space.

    Intermediate outputs are written to ``<stage>.parquet``. The final stage writes its own output,
    partitioned as ``shards.parquet/shard=N``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    if output_folder.has(SHARDS_TABLE) or any(
        output_folder.has(f"{name}.parquet") for name, _ in intermediate_stages
    ):
        raise InputError(
            f"{output_folder.path} holds the tables of an earlier run; choose another folder"
        )
    for name, stage in intermediate_stages:
        stage_kwargs = {"languages": languages} if stage is identify_language else {}
        docs = output_folder.write_parquet(
            f"{name}.parquet", stage(spark, docs, sf_dir, **stage_kwargs)
        )
    return final_stage(spark, docs, sf_dir, output_dir=output_folder.path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the shards and for each stage's table"
    )
    parser.add_argument(
        "--languages",
        nargs="+",
        help="the languages to keep; by default all that have labels",
    )
    arguments = parser.parse_args()
    run(start_session(), arguments.data, arguments.output, arguments.languages)
