"""Score text quality with logistic regression over hashed word n-grams.

Training takes a bounded sample of the labelled documents and hash-partitions it into shards. In every epoch each
shard runs follow-the-regularised-leader (FTRL) updates from the shared state, and Spark averages the deltas by bucket
(iterative parameter mixing, McDonald et al. 2010). Scoring uses the sparse dot product of a text's n-grams with the
weights, which take 2 MB regardless of corpus size, so it needs a single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from larder.functions.sql import aliased_columns
from larder.llm.hashed_ngrams import BUCKETS, Ftrl, sigmoid, vectorize
from larder.llm.words import iter_batches, make_text_udf
from larder.sources.scratch import cached, checkpoint, staged
from larder.sources.small_tables import create_local_df

MAX_EXAMPLES = 50_000
EXAMPLES_PER_SHARD = 4_000
EPOCHS = 3
MIN_SCORE = 0.3
SEED = 42

_WEIGHTS_SCHEMA = "bucket int, weight double"


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with one weight per n-gram hash bucket."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        epochs: int = EPOCHS,
        optimizer: Ftrl = Ftrl(),
    ) -> QualityClassifier:
        """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

        ``labels`` has ``doc_id`` and a ``label``, 1 for good and 0 for bad. Null ids and null or out-of-range
        labels are dropped, and multiple labels for one id are averaged. Duplicate documents count once, and
        null text is treated as empty. With no training examples, every score is 0.5.
        """
        valid_labels = labels.where("doc_id IS NOT NULL AND label BETWEEN 0 AND 1")
        mean_labels = valid_labels.groupBy("doc_id").agg(
            *aliased_columns(label="double(avg(label))")
        )
        sampled_labels = staged(
            mean_labels.orderBy(xxhash64(lit(SEED), "doc_id")).limit(max_examples)
        )
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .selectExpr("text", "label", f"xxhash64({SEED}, doc_id, text) AS lot")
        )
        num_shards = max(2, ceil(sampled_labels.count() / EXAMPLES_PER_SHARD))
        state = np.zeros((2, BUCKETS))
        partitioned = examples.distinct().repartitionById(
            num_shards, expr(f"int(pmod(lot, {num_shards}))")
        )
        with cached(
            checkpoint(partitioned.sortWithinPartitions("lot"))
        ) as sharded_examples:
            for _ in range(epochs):
                state = (
                    state
                    + _sum_shard_updates(sharded_examples, state, optimizer)
                    / num_shards
                )
        return cls(optimizer.weights(state))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights to a new Parquet table."""
        (buckets,) = self.weights.nonzero()
        create_local_df(
            spark, zip(buckets, self.weights[buckets]), _WEIGHTS_SCHEMA
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by ``save``."""
        saved = spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).toArrow()
        weights = np.zeros(BUCKETS)
        weights[saved["bucket"].to_numpy()] = saved["weight"].to_numpy()
        return cls(weights)

    def with_score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is good, based only on its full, untruncated text.

        Null, empty or blank texts get the intercept-only score. Identical texts get identical scores, including
        in duplicate rows. Empty input produces empty output.
        """
        return documents.withColumn("score", self._score(documents.sparkSession))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the documents that score at least ``min_score``, with their columns unchanged."""
        return documents.where(self._score(documents.sparkSession) >= min_score)

    def _score(self, spark: SparkSession) -> Column:
        weights = spark.sparkContext.broadcast(self.weights)

        def quality_score(texts: Sequence[bytes]) -> pa.Array:
            return pa.array(sigmoid(vectorize(texts).dot(weights.value)))

        return make_text_udf(quality_score, "double")("text")


def _sum_shard_updates(
    sharded_examples: DataFrame, state: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state`` and return the sum of their deltas."""
    broadcast_state = sharded_examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for (texts,) in iter_batches(batch["text"]):
                optimizer.learn(
                    local_state, vectorize(texts), list(islice(labels, len(texts)))
                )
        delta = (local_state - broadcast_state.value).astype(np.float32)
        updated_buckets = np.flatnonzero(delta.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": updated_buckets,
                "z": delta[0, updated_buckets],
                "n": delta[1, updated_buckets],
            }
        )

    shard_deltas = sharded_examples.mapInArrow(
        train_shard, "bucket int, z float, n float"
    )
    sums = (
        shard_deltas.groupBy("bucket")
        .agg(*aliased_columns(z="sum(z)", n="sum(n)"))
        .toArrow()
    )
    total_delta = np.zeros_like(state)
    total_delta[:, sums["bucket"].to_numpy()] = (
        sums["z"].to_numpy(),
        sums["n"].to_numpy(),
    )
    broadcast_state.unpersist()
    return total_delta
