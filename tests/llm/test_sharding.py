import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from larder.errors import InputError
from larder.llm import sharding
from larder.llm.queries import build_shard_manifest
from larder.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from larder.sources.folders import Folder
from tests.helpers import assert_same_rows, get_executed_plan, read_parquet_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_passed_through,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (n % num_shards, n // num_shards) for n in range(len(rows))
    )


@pytest.mark.parametrize(
    "whole, marked, drawn", [(10, 3, 4), (10, 8, 7), (2_000, 500, 600), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, whole, marked, drawn):
    samples_df = spark.range(10_000).selectExpr(
        f"{sample_hypergeometric(f'{whole}L', f'{marked}L', f'{drawn}L', 'id')} AS x"
    )
    counts = dict(samples_df.groupBy("x").count().collect())
    pmf = [
        comb(marked, x) * comb(whole - marked, drawn - x) / comb(whole, drawn)
        for x in range(drawn + 1)
    ]
    assert all(pmf[x] > 0 for x in counts)
    assert (
        np.abs(
            np.cumsum(
                [
                    counts.get(x, 0) / 10_000 - probability
                    for x, probability in enumerate(pmf)
                ]
            )
        ).max()
        < 0.02
    )


def test_communication_matrix_has_exact_marginals_and_expected_chi_square(spark):
    sender_counts = {3 * n: 500 + 100 * n for n in range(21)}
    receiver_quotas = dict.fromkeys(range(25), 1_260) | {25: 0}
    marginal_dfs = (
        create_documents_df(spark, counts.items(), "id bigint, count bigint")
        for counts in (sender_counts, receiver_quotas)
    )
    cells = sample_communication_matrix(*marginal_dfs, seed=1).toPandas()
    assert cells.groupby("sender")["count"].sum().to_dict() == sender_counts
    assert cells.groupby("receiver")["count"].sum().to_dict() == dict.fromkeys(
        range(25), 1_260
    )
    expected = cells.sender.map(sender_counts) / 25
    assert ((cells["count"] - expected) ** 2 / expected).sum() == pytest.approx(
        20 * 24, rel=0.25
    )


def test_written_shards_are_balanced_sorted_and_shuffled_despite_skew(
    spark, tmp_path, monkeypatch, nothing_is_light
):
    monkeypatch.setattr(sharding, "MAX_RECEIVER_ROWS", 500)
    skewed_df = spark.range(9_003, numPartitions=7).selectExpr(
        "IF(id < 3000, -1, id) AS doc_id"
    )
    rows = shuffle_into_shards(skewed_df, str(tmp_path), shards=5).collect()
    assert Counter(row.doc_id for row in rows) == {-1: 3_000} | dict.fromkeys(
        range(3_000, 9_003), 1
    )
    assert_shards_balanced_and_contiguous(rows, 5)
    shuffled_ids = np.array(
        [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    )
    assert abs(np.corrcoef(shuffled_ids, np.arange(len(shuffled_ids)))[0, 1]) < 0.04
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.04
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards.parquet/shard=*/part-*")
    ]
    assert len(slots_per_file) == 20 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
    with pytest.raises(InputError, match="exists already"):
        shuffle_into_shards(skewed_df, str(tmp_path))


def test_many_senders_use_sender_by_shard_matrix_and_single_exchange(
    spark, monkeypatch
):
    def spy_write_parquet(folder, name, df, *partitioning):
        plans[name], written_df = get_executed_plan(df), original_write(
            folder, name, df, *partitioning
        )
        row_counts.append(written_df.count())
        return written_df

    plans = {}
    row_counts = []
    original_write = Folder.write_parquet
    monkeypatch.setattr(Folder, "write_parquet", spy_write_parquet)
    monkeypatch.setattr(sharding, "MAX_CELLS", 40 * 3)
    rows = shuffle_into_shards(spark.range(6_000, numPartitions=80), shards=3).collect()
    assert_shards_balanced_and_contiguous(rows, 3)
    assert (
        max(row_counts[:-1]) == 40 * 3
        and plans[sharding.SHARDS_TABLE].count("- Exchange") == 1
    )
    # As in a uniform shuffle, a row's output shard and slot are independent of its input position.
    contingency_table = np.bincount(
        [row.id // 300 * 30 + row.shard * 10 + row.slot // 200 for row in rows],
        minlength=600,
    )
    assert ((contingency_table - 10) ** 2 / 10).sum() == pytest.approx(19 * 29, rel=0.2)


def test_handles_edge_case_rows_and_fewer_rows_than_shards(spark):
    input_rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, None),
        (1, generate_text("long", 300_000)),
    ]
    df = with_conflicting_columns(create_documents_df(spark, input_rows)).selectExpr(
        "*", "'old' AS shard"
    )
    rows = shuffle_into_shards(df).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], input_rows)
    assert_shards_balanced_and_contiguous(rows, 24)
    assert_columns_passed_through(rows)
    assert shuffle_into_shards(create_documents_df(spark, [])).collect() == []


def test_manifest_describes_every_document(spark, data):
    rows = build_shard_manifest(spark, data).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(data, "documents")
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    assert_shards_balanced_and_contiguous(rows, 24)
