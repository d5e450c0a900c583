import random
from collections import Counter

import numpy as np
import pytest

from larder.llm import mixing
from larder.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_mixture_plan,
)
from larder.llm.queries import build_source_mixture
from tests.helpers import assert_same_rows
from tests.llm import plain_mixing
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_passed_through,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def assert_targets_are_met(plan):
    for _, group in plan.groupby("source", dropna=False):
        rate = group.target.iloc[0] / max(1, group.source_size.iloc[0])
        assert group.source_size.iloc[0] == group["size"].sum()
        assert (
            abs((group["size"] * group.copies).sum() - group.target.iloc[0])
            <= group["size"].max()
        )
        assert set(group.copies[group["size"] > 0]) <= {np.floor(rate), np.ceil(rate)}


def test_redistributes_excess_and_tree_sampling_meets_skewed_source_target(
    spark, monkeypatch, nothing_is_light
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(1)
    rows = [(n, generate_text(n, rng.randrange(1, 40)), "B") for n in range(1_000)] + [
        (1_000, generate_text(0, 30_000), "B")
    ]
    rows += [(2_000 + n, generate_text(n, 10), "a") for n in range(5)] + [
        (3_000 + n, generate_text(n, 100), "b") for n in range(70)
    ]
    rows += [
        (4_000, None, "c"),
        (4_001, " ", "c"),
        (None, "x y", "é"),
        (None, "x y", "é"),
        (None, "z", "é"),
    ]
    rows += [(5_000 + n, generate_text(n, 100), None) for n in range(300)]
    documents_df = create_documents_df(spark, rows, SCHEMA)
    weights_df = assign_round_robin_weights(documents_df)
    assert dict(weights_df.collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "c": 1,
        "é": 2,
        None: 3,
    }
    plan = build_mixture_plan(documents_df, weights_df).drop("key").toPandas()
    remaining_words = plan["size"].sum() - 3 * (50 + 7_000 + 5)
    targets = {
        "B": remaining_words / 4,
        "a": 150,
        "b": 21_000,
        "c": 0,
        "é": 15,
        None: remaining_words * 3 / 4,
    }
    assert len(plan) == len(rows) and dict(
        zip(plan.source, plan.target)
    ) == pytest.approx(targets)
    assert_targets_are_met(plan)


def test_sampling_probability_is_independent_of_document_length(spark):
    sizes = (1, 2, 5, 20)
    rows = [
        (4 * source + n, "w " * size, str(source))
        for source in range(2_000)
        for n, size in enumerate(sizes)
    ]
    weights_df = create_documents_df(
        spark, [(str(source), 1.0) for source in range(2_000)], WEIGHTS
    )
    plan_df = build_mixture_plan(
        create_documents_df(spark, rows, SCHEMA), weights_df, scale=0.3
    )
    assert dict(plan_df.groupBy("size").avg("copies").collect()) == pytest.approx(
        dict.fromkeys(sizes, 0.3), abs=0.04
    )


def test_short_documents_offset_long_document_rounding_without_bias(spark):
    sizes = [400, 150, *[40] * 10, *[9] * 120]
    rows = [
        (1_000 * source + n, "w " * size, str(source))
        for source in range(300)
        for n, size in enumerate(sizes)
    ]
    weights_df = create_documents_df(
        spark, [(str(source), 1.0) for source in range(300)], WEIGHTS
    )
    plan = (
        build_mixture_plan(
            create_documents_df(spark, rows, SCHEMA), weights_df, scale=0.42
        )
        .drop("key")
        .toPandas()
    )
    assert (
        (plan["size"] * plan.copies).groupby(plan.source).sum() - 0.42 * sum(sizes)
    ).abs().max() <= 9
    assert plan.groupby("size").copies.mean().to_dict() == pytest.approx(
        dict.fromkeys(sizes, 0.42), abs=0.08
    )


def test_query_meets_targets_regardless_of_partitioning(spark, data):
    mixture_df = build_source_mixture(spark, data)
    assert_targets_are_met(mixture_df.toPandas())
    repartitioned_df = spark.read.parquet(f"{data}/documents.parquet").repartition(5)
    plan_df = build_mixture_plan(
        repartitioned_df, assign_round_robin_weights(repartitioned_df)
    )
    assert_same_rows(
        plan_df.select("doc_id", "copies"), mixture_df.select("doc_id", "copies")
    )


def test_query_matches_reference(spark, data):
    rows = (
        spark.read.parquet(f"{data}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_same_rows(
        build_source_mixture(spark, data).drop("source", "copies"),
        plain_mixing.compute_mixture(rows),
    )


def test_deep_sampling_tree_matches_reference_on_edge_cases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(2)
    sources = ["hot"] * 30 + [None] * 8 + ["é"] * 6 + ["Rare", "small"]
    documents = [
        (n, generate_text(n, rng.choice([3, 3, 7, 20, 20, 41, 300])))
        for n in range(600)
    ] + EDGE_CASE_DOCUMENTS
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in documents]
    rows += [*rows[-40:], (700, None, "wordless")]
    create_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mixture_df = build_source_mixture(spark, str(tmp_path)).drop("source", "copies")
    assert_same_rows(mixture_df, plain_mixing.compute_mixture(rows, fan_in=8))


def test_upsamples_rows_with_all_columns_and_drops_unweighted_sources(spark):
    rows = [
        (1, "a b", "up"),
        (2, "c d", "up"),
        (3, "e f g h", "unlisted"),
        (4, None, "up"),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows, SCHEMA))
    mixed_rows = mix_sources(
        documents_df,
        create_documents_df(spark, [("up", 1.0), ("absent", 5.0)], WEIGHTS),
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 2, 2: 2}
    assert_columns_passed_through(mixed_rows)


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    assert mix_sources(empty_df, assign_round_robin_weights(empty_df)).collect() == []
