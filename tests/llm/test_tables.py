from collections import Counter

import pytest

from larder.llm import tables
from larder.llm.tables import build_document_key, is_broadcastable, join_documents
from larder.sources.scratch import staged
from tests.helpers import settings

DOCUMENT_KEY = build_document_key("text")
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.mark.parametrize(
    "how, rows_kept", [("left", 600), ("left_semi", 450), ("left_anti", 150)]
)
def test_skewed_join_key_is_spread_across_partitions(
    spark, nothing_is_light, how, rows_kept
):
    corpus_df = spark.range(600, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    keys_df = (
        corpus_df.where("doc_id IS NULL OR doc_id < 300")
        .selectExpr(f"{DOCUMENT_KEY} AS key")
        .distinct()
    )
    with settings(spark, SHUFFLE_JOIN_CONF | {"spark.sql.shuffle.partitions": 32}):
        rows_per_partition = Counter(
            join_documents(corpus_df, DOCUMENT_KEY, keys_df, how)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert (
        rows_per_partition.total() == rows_kept
        and max(rows_per_partition.values()) <= 150
    )


def test_table_with_large_uncompressed_size_is_not_broadcastable(spark):
    df = staged(
        spark.range(100).selectExpr("id", "array(repeat('x', 100000)) AS texts")
    )
    assert is_broadcastable(df.select("id")) and not is_broadcastable(df)


def test_broadcast_check_does_not_scan_large_files(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_MEASURED_BYTES", 100)
    assert not is_broadcastable(
        staged(spark.range(1_000)).selectExpr("string(raise_error(string(id))) AS text")
    )
