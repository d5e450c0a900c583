"""Tests for the quality classifier. All positive and negative examples here are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.llm import hashed_ngrams, quality_classifier
from larder.llm.hashed_ngrams import BUCKETS, Ftrl, vectorize
from larder.llm.quality_classifier import QualityClassifier
from larder.llm.queries import score_document_quality
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    to_tuples,
    read_parquet_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_passed_through,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, label double"


def example(doc_id):
    """Return a (doc_id, text) row whose class is signalled only by the order of two words."""
    return (
        doc_id,
        f"{generate_text(doc_id, 8)} {'not bad' if doc_id % 2 else 'bad not'} {generate_text(-doc_id, 8)}",
    )


def create_labels_df(spark, doc_ids):
    return create_documents_df(
        spark, [(doc_id, doc_id % 2) for doc_id in doc_ids], LABEL_SCHEMA
    )


def vectorize_text(text):
    _, buckets, values = vectorize([(text or "").encode()])
    return dict(zip(buckets.tolist(), values.tolist()))


def compute_reference_weight(optimizer, z, n):
    if abs(z) <= optimizer.l1:
        return 0.0
    return -(z - math.copysign(optimizer.l1, z)) / (
        (optimizer.beta + math.sqrt(n)) / optimizer.alpha + optimizer.l2
    )


def run_reference_epoch(optimizer, state, examples):
    """Run one epoch of per-coordinate FTRL-Proximal. ``state`` maps each bucket to (z, n)."""
    state = defaultdict(lambda: (0.0, 0.0), state)
    for text, label in examples:
        vector = vectorize_text(text)
        weights = {
            bucket: compute_reference_weight(optimizer, *state[bucket])
            for bucket in vector
        }
        probability = 1 / (
            1
            + math.exp(
                -sum(weights[bucket] * value for bucket, value in vector.items())
            )
        )
        for bucket, value in vector.items():
            (z, n), gradient = state[bucket], (probability - label) * value
            sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / optimizer.alpha
            state[bucket] = z + gradient - sigma * weights[bucket], n + gradient**2
    return state


@pytest.fixture(scope="module")
def model(spark):
    return QualityClassifier.fit(
        create_documents_df(spark, map(example, range(300))),
        create_labels_df(spark, range(300)),
    )


def test_vector_values_are_sqrt_of_relative_term_frequency():
    vector = vectorize_text("La la\nla la!! LA la la")
    counts = {
        "la": 6,
        "la!!": 1,
        "la la": 4,
        "la la!!": 1,
        "la!! la": 1,
        "!!": 1,
        "la la la again": 1,
    }
    assert vector.pop(hashed_ngrams.INTERCEPT) == 1 and hashed_ngrams.REPEATED in vector
    assert sorted(vector.values()) == pytest.approx(
        sorted(math.sqrt(count / 15) for count in counts.values())
    )
    assert vectorize_text(" \n") == {hashed_ngrams.INTERCEPT: 1}


def test_vector_is_independent_of_other_texts_in_batch():
    texts = ["a b c", "", "a", "b c a b c a", "a b c", "?!"]
    offsets, buckets, values = vectorize([text.encode() for text in texts])
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert dict(zip(buckets[start:end], values[start:end])) == vectorize_text(text)


def test_training_matches_reference_ftrl_averaged_over_shards(spark, model):
    hashed_df = create_documents_df(spark, map(example, range(300))).selectExpr(
        "xxhash64(42, doc_id, text)", "text", "doc_id % 2"
    )
    examples, state, expected = sorted(to_tuples(hashed_df)), {}, np.zeros(BUCKETS)
    for _ in range(quality_classifier.EPOCHS):
        state_a, state_b = (
            run_reference_epoch(
                Ftrl(), state, [row[1:] for row in examples if row[0] % 2 == shard]
            )
            for shard in range(2)
        )
        state = {
            bucket: np.add(state_a[bucket], state_b[bucket]) / 2
            for bucket in {*state_a, *state_b}
        }
    expected[list(state)] = [
        compute_reference_weight(Ftrl(), *bucket_state)
        for bucket_state in state.values()
    ]
    np.testing.assert_allclose(model.weights, expected, atol=1e-4)
    assert 0 < np.count_nonzero(model.weights) < len(state) / 2


def test_sharded_model_learns_word_order_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 50)
    corpus_df = create_documents_df(spark, map(example, range(900)))
    QualityClassifier.fit(
        corpus_df, create_labels_df(spark, range(800)), max_examples=400
    ).save(spark, str(tmp_path / "model"))
    filtered_df = QualityClassifier.load(spark, str(tmp_path / "model")).keep_good(
        corpus_df.where("doc_id >= 800")
    )
    assert_same_rows(filtered_df, map(example, range(801, 900, 2)))


def test_weights_are_unaffected_by_invalid_labels_duplicates_and_row_order(
    spark, model
):
    rows = [*map(example, range(300)), *[example(7)] * 200, *EDGE_CASE_DOCUMENTS]
    random.Random(1).shuffle(rows)
    edge_case_labels_df = create_documents_df(
        spark,
        [(None, 1), (9001, None), (9002, 7), (9003, math.nan), (7, 1), (5000, 0)],
        LABEL_SCHEMA,
    )
    labels_df = with_conflicting_columns(
        create_labels_df(spark, range(300)).union(edge_case_labels_df)
    )
    corpus_df = (
        with_conflicting_columns(create_documents_df(spark, rows))
        .selectExpr("*", "0 AS label", "0 AS lot")
        .repartition(7)
    )
    np.testing.assert_allclose(
        QualityClassifier.fit(corpus_df, labels_df).weights, model.weights, atol=1e-9
    )


def test_scores_are_sigmoid_of_dot_product_over_full_text(spark, model):
    long_text = "filler " * 150_000
    rows = [
        *EDGE_CASE_DOCUMENTS,
        example(1),
        example(1),
        example(2),
        (3, long_text + "not bad " * 50_000),
        (4, long_text),
    ]
    scored_df = model.with_score(
        with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
            "*", "'old' AS score"
        )
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    actual = scored_df.collect()
    assert [row[:2] for row in actual] == rows and actual[-2].score != actual[-1].score
    assert_columns_passed_through(actual)
    for row in actual:
        margin = sum(
            model.weights[bucket] * value
            for bucket, value in vectorize_text(row.text).items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_scores_are_one_half_without_training_examples(spark):
    empty_model = QualityClassifier.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert {
        row.score
        for row in empty_model.with_score(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS)
        ).collect()
    } == {0.5}
    assert empty_model.with_score(create_documents_df(spark, [])).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, data, tmp_path):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0

    labels = read_parquet_rows(data, "labels")
    scores = {row.doc_id: row for row in score_document_quality(spark, data).collect()}
    assert all(
        row.held_out == is_held_out(row) and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    confusion_matrix = Counter(
        (row["quality"], scores[row["doc_id"]].predicted)
        for row in filter(is_held_out, labels)
    )
    assert (
        confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 30 * confusion_matrix[1, 0]
    )

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if is_held_out(row) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(score_document_quality(spark, str(tmp_path)), scores.values())
