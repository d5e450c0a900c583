"""Scan for credentials: regexes match candidates, and a random forest filters out the false positives.

The forest is trained on labelled findings. Its features include a candidate's length, character class
transitions, dictionary coverage, file path and neighbouring words. Scanning requires no shuffle, and
results give the location of a secret without exposing its value.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from larder.errors import InputError
from larder.functions.sql import literal, aliased_columns
from larder.llm import secret_candidates
from larder.llm.expressions import uniform
from larder.llm.secret_candidates import find_candidates, features
from larder.llm.tables import build_document_key, join_documents
from larder.llm.words import ddl_to_arrow_type, make_text_udf
from larder.sources.folders import Folder
from larder.sources.scratch import staged

MAX_EXAMPLES = 10_000
MIN_PROBABILITY = 0.5
TREES = 60
MAX_DEPTH = 10
SEED = 42

_TRAINING_PARTITIONS = 4
_DOCUMENT_KEY = build_document_key("text")
_CANDIDATES_SCHEMA = "array<struct<rule: string, start: int, end: int, fingerprint: string, features: array<double>>>"


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest that separates secrets from false positives, and the dictionary used for its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]

    @classmethod
    def fit(
        cls, findings: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> SecretClassifier:
        """Train on at most ``max_examples`` distinct findings, sampled by hash.

        Each finding has a ``path``, a ``text`` such as the file contents, the candidate's ``start`` and ``end``
        offsets, and an ``is_secret`` label. Findings with no label or an invalid span are dropped. The dictionary
        is built from words that occur in at least two examples. Raises ``InputError`` if no findings remain.
        """
        valid_df = (
            findings.selectExpr(
                "coalesce(path, '') AS path",
                "text",
                "start",
                "end",
                "double(is_secret) AS label",
            )
            .where(
                "label IS NOT NULL AND 0 <= start AND start < end AND end <= length(text)"
            )
            .selectExpr("*", f"{uniform('*')} AS lot")
        )
        # Downsample first, or every partition would send its own top rows to the single task that applies the limit.
        sampled_df = valid_df.where(f"lot * {valid_df.count()} < {2 * max_examples}")
        examples = staged(sampled_df.distinct().orderBy("lot").limit(max_examples))
        if examples.isEmpty():
            raise InputError("there are no labelled findings to learn from")
        dictionary = _build_dictionary(examples)

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spans = batch.select(["path", "text", "start", "end"]).to_pylist()
                feature_vectors = [
                    features(**span, dictionary=dictionary) for span in spans
                ]
                yield pa.record_batch(
                    {"label": batch["label"], "features": feature_vectors}
                )

        training_df = (
            examples.repartition(_TRAINING_PARTITIONS)
            .mapInArrow(featurize_batches, "label double, features array<double>")
            .withColumn("features", array_to_vector("features"))
        )
        estimator = RandomForestClassifier(
            numTrees=TREES, maxDepth=MAX_DEPTH, seed=SEED
        )
        return cls(estimator.fit(staged(training_df)), dictionary)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``forest`` and ``dictionary.json`` into a new folder."""
        folder = Folder(spark, path)
        self.forest.save(folder.path_of("forest"))
        folder.write_text("dictionary.json", json.dumps(sorted(self.dictionary)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretClassifier:
        """Load a classifier written by ``save``."""
        folder = Folder(spark, path)
        dictionary = frozenset(json.loads(folder.read_text("dictionary.json")))
        return cls(
            RandomForestClassificationModel.load(folder.path_of("forest")), dictionary
        )


def find_secrets(
    files: DataFrame,
    model: SecretClassifier | None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return one row per secret found in ``files``, which must have ``doc_id``, ``path`` and ``text`` columns.

    Each row has the file's ``key``, the matching ``rule``, ``start`` and ``end`` offsets in code points, a
    ``fingerprint`` shared by equal values, and a ``probability``. Without a model, every candidate is reported.
    Texts are scanned in full regardless of length. Null texts and paths are treated as empty. Rows are scanned
    independently, so duplicate rows produce duplicate findings. Empty input returns no rows.
    """
    dictionary = files.sparkSession.sparkContext.broadcast(
        model.dictionary if model else frozenset()
    )
    arrow_type = ddl_to_arrow_type(_CANDIDATES_SCHEMA)

    def extract_candidates(paths: Sequence[bytes], texts: Sequence[bytes]) -> pa.Array:
        decoded = (
            (path.decode(errors="replace"), text.decode(errors="replace"))
            for path, text in zip(paths, texts)
        )
        return pa.array(
            [
                list(_featurize_candidates(path, text, dictionary.value))
                for path, text in decoded
            ],
            arrow_type,
        )

    candidate_cols = inline(
        make_text_udf(extract_candidates, _CANDIDATES_SCHEMA)("path", "text")
    )
    candidates = files.select("doc_id", "path", "text").select(
        *aliased_columns(key=_DOCUMENT_KEY), "doc_id", "path", candidate_cols
    )
    if model is None:
        return candidates.withColumn("probability", lit(1.0)).drop("features")
    scored_df = model.forest.transform(
        candidates.withColumn("features", array_to_vector("features"))
    )
    return (
        scored_df.withColumn("probability", 1 - vector_to_array("probability")[0])
        .drop("features", "rawPrediction", "prediction")
        .where(col("probability") >= min_probability)
    )


def redact(files: DataFrame, secrets: DataFrame, mask: str = "<SECRET>") -> DataFrame:
    """Replace each span reported by ``find_secrets`` with ``mask``, preserving all other columns.

    Texts are redacted in full regardless of length. Those without findings, including null or empty texts, are
    unchanged. Rows with the same id (even null) and text are redacted identically. Empty input returns no rows.
    """
    spans = staged(
        secrets.groupBy("key").agg(
            *aliased_columns(spans="sort_array(collect_set(struct(start, end)))")
        )
    )
    prev_end = "coalesce(get(spans, at - 1).end, 0)"
    leading_segments = f"transform(spans, (span, at) -> substring(document.text, {prev_end} + 1, span.start - {prev_end}))"
    trailing_segment = "array(substring(document.text, element_at(spans, -1).end + 1))"
    redacted_text = expr(
        f"IF(spans IS NULL, document.text, array_join(concat({leading_segments}, {trailing_segment}), {literal(mask)}))"
    )
    redacted_document = (
        col("document").withField("text", redacted_text).alias("document")
    )
    return (
        join_documents(files, _DOCUMENT_KEY, spans, "left")
        .select(redacted_document)
        .select("document.*")
    )


def _featurize_candidates(
    path: str, text: str, dictionary: frozenset[str]
) -> Iterator[tuple]:
    for rule, start, end in find_candidates(text):
        fingerprint = hashlib.sha256(text[start:end].encode()).hexdigest()
        yield rule, start, end, fingerprint, features(
            path, text, start, end, dictionary
        )


def _build_dictionary(examples: DataFrame) -> frozenset[str]:
    lengths = secret_candidates.DICTIONARY_WORD_LENGTHS
    context_expr = "lower(concat(left(text, start), ' ', substring(text, end + 1)))"
    frequent_words = (
        examples.selectExpr(
            f"explode(array_distinct(regexp_extract_all({context_expr}, '[a-z]+', 0))) AS word"
        )
        .where(f"length(word) BETWEEN {lengths[0]} AND {lengths[-1]}")
        .groupBy("word")
        .count()
        .where("count > 1")
    )
    keywords = (
        secret_candidates.SECRET_WORDS
        | secret_candidates.HARMLESS_WORDS
        | secret_candidates.PLACEHOLDER_WORDS
    )
    return keywords | set(frequent_words.toArrow()["word"].to_pylist())
