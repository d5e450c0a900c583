"""Per-document reports that run the corpus operators with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.llm.chat import ChatTemplate, format_conversations
from larder.llm.decontamination import build_contamination_report
from larder.llm.expressions import WORD_PATTERN
from larder.llm.language import (
    LanguageModel,
    identify_languages,
    extract_language_signals,
)
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.mixing import assign_round_robin_weights, build_mixture_plan
from larder.llm.near_dedup import find_near_duplicate_groups
from larder.llm.periodic_runs import with_periodic_runs
from larder.llm.quality import with_quality
from larder.llm.quality_classifier import MIN_SCORE, QualityClassifier
from larder.llm.sharding import shuffle_into_shards
from larder.llm.tables import read_corpus_table

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document and report which lines were removed."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).selectExpr(
        "*", "size(removed_lines) AS n_removed_lines"
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and text with failed lines removed."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(documents).select("doc_id", "quality.*")


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``), with sources weighted 1, 2, 3, 1, ... in name order."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_mixture_plan(
        documents, assign_round_robin_weights(documents)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def compute_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping ``benchmark`` passages and a digest of the matched item ids."""
    documents, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(documents, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def detect_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every document (``doc_id``) and web page (``page_id``).

    The documents' ``lang`` is used only as the training label, not as a feature. Documents use their source as
    the host; pages supply their URL and the language declared in their markup.
    """
    documents, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    texts = documents.selectExpr("doc_id", "text", "source AS host").unionByName(
        extract_language_signals(pages).select("page_id", "text", "host", "declared"),
        allowMissingColumns=True,
    )
    predictions = identify_languages(texts, LanguageModel.fit(documents))
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", "text_language", "accepted"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards with equal row counts and return a manifest of the written shards."""
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "8L + coalesce(octet_length(text), 0) AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on ``labels.quality``, excluding the 20% ``held_out`` split, then score every document."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    training_labels = labels.where(f"NOT {_IS_HELD_OUT}").selectExpr(
        "doc_id", "quality AS label"
    )
    return (
        QualityClassifier.fit(documents, training_labels)
        .with_score(documents)
        .selectExpr(
            "doc_id",
            f"{_IS_HELD_OUT} AS held_out",
            "score",
            f"int(score >= {MIN_SCORE}D) AS predicted",
        )
    )


def compute_chat_digests(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation in an event log and return sizes and digests of its parsed turns and loss-span text."""
    transcript = "concat_ws('', transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')))"
    parsed = format_conversations(events, template).selectExpr(
        "conv_id",
        "bigint(length(formatted)) AS formatted_chars",
        f"{template.turns_of('formatted')} AS turns",
        f"concat_ws('', {template.trained_texts('formatted', 'loss_spans')}) AS trained",
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def compute_periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the remaining words."""
    sort_keys = "transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run.length))"
    serialized_runs = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return (
        with_periodic_runs(documents.select("doc_id", "text"))
        .selectExpr("*", f"array_min({sort_keys}) AS longest")
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.start",
            "longest.length",
            "longest.period",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2(array_join({serialized_runs}, ''), 256) AS runs_sha256",
            f"sha2(concat_ws(' ', regexp_extract_all(collapsed_text, {WORD_PATTERN}, 0)), 256) AS collapsed_sha256",
        )
    )
