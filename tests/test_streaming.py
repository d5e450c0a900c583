"""Streams fed in instalments, stopped and replayed must end with the same table as one fed at once."""

import random

import pytest

from larder.learning.classifier import Classifier
from larder.operators.features import filter_complete_foods
from larder.queries import streams, streams_sql
from larder.queries.classification import get_or_train_classifier
from larder.sources.folders import Folder
from larder.sources.schemas import LABEL_COLUMN
from larder.sources.tables import read_source, read_parquet_table, with_typed_numbers
from larder.sources.upserts import UpsertTable
from larder.streaming import jobs
from larder.streaming.runner import read_stream
from tests.helpers import assert_matches_sql, assert_same_rows, store, read_parquet_rows

# Each stream with the table that arrives and the tables that stand still.
UPSERT_STREAMS = {
    streams.stream_nutrient_upsert: ("food_nutrient", "nutrient"),
    streams.stream_delivery_readiness: ("delivered_file",),
    streams.stream_daily_accuracy: ("score_log",),
}
STREAMS = {streams.stream_restaurant_foods: ("food", "branded_food"), **UPSERT_STREAMS}


def simulate_incremental_arrivals(source, target, arriving, *static):
    """Let a table's rows arrive in three random parts, yielding the data folder after each."""
    for table in static:
        store(target, table, read_parquet_rows(source, table))
    rows = read_parquet_rows(source, arriving)
    random.Random(5).shuffle(rows)
    for part in range(3):
        yield store(target, arriving, rows[part::3], part=f"part-{part}")


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_restarts_neither_lose_nor_double_rows(spark, rough_data, tmp_path, query):
    for data_dir in simulate_incremental_arrivals(
        rough_data, tmp_path / "data", *STREAMS[query]
    ):
        query(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        query(spark, data_dir, str(tmp_path / "out")), query(spark, rough_data)
    )


@pytest.mark.parametrize("query", UPSERT_STREAMS, ids=lambda query: query.__name__)
def test_a_batch_replayed_after_it_was_stored_changes_nothing(
    spark, rough_data, tmp_path, monkeypatch, query
):
    upsert = UpsertTable.upsert

    def upsert_then_stop(table, changes, batch):
        upsert(table, changes, batch)
        raise RuntimeError("a stop, made up for the test")

    arrivals = simulate_incremental_arrivals(
        rough_data, tmp_path / "data", *STREAMS[query]
    )
    output = str(tmp_path / "out")
    query(spark, next(arrivals), output)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_stop)
        query(spark, next(arrivals), output)
    assert_same_rows(query(spark, next(arrivals), output), query(spark, rough_data))


def test_batch_boundaries_do_not_matter(spark, rough_data, tmp_path):
    measurements = with_typed_numbers(
        read_stream(spark, rough_data, "food_nutrient", files_per_batch=1)
    )
    nutrient = read_source(spark, rough_data, "nutrient")
    stored = jobs.upsert_first_measurements(
        measurements, nutrient, Folder(spark, str(tmp_path))
    )
    assert len(list(tmp_path.glob("table/batch=*"))) == 3
    assert_matches_sql(stored, streams_sql.FIRST_MEASUREMENTS, rough_data)


def test_streamed_predictions_equal_those_of_one_batch(spark, rough_data, tmp_path):
    output = Folder(spark, str(tmp_path / "out"))
    classifier = Classifier.load(
        get_or_train_classifier(spark, rough_data, output, hold_out=False)
    )
    for data_dir in simulate_incremental_arrivals(
        rough_data, tmp_path / "data", "labelled_food"
    ):
        streamed = streams.stream_score_foods(spark, data_dir, output.path)
    in_one_batch = classifier.score(
        filter_complete_foods(read_parquet_table(spark, rough_data, "labelled_food"))
    )
    assert_same_rows(streamed, in_one_batch.select(streamed.columns))
    assert (
        streamed.selectExpr(f"avg(int(predicted_cluster = {LABEL_COLUMN}))").first()[0]
        > 0.9
    )
