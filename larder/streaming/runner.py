"""Helpers to read stored tables as streams and write streams to tables that survive a restart.

Each query stores its progress in ``checkpoint`` and its result in ``table``, both under one output
folder. Restarting it with the same folder picks up only the files it has not yet processed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.sql import aliased_columns
from larder.sources.folders import Folder, escape_glob
from larder.sources.schemas import STORED_SCHEMAS
from larder.sources.scratch import staged
from larder.sources.upserts import UpsertTable

TABLE, CHECKPOINT = "table", "checkpoint"

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<table>.parquet`` (a file or a folder that receives new files) as a stream with its declared schema."""
    reader = spark.readStream.schema(STORED_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark's file source requires a directory or a glob, and only a glob can also match a single file.
    return reader.parquet(
        Folder(spark, escape_glob(data_dir)).path_of(f"{{{table}.parquet}}")
    )


def append_to_table(stream: DataFrame, output: Folder) -> DataFrame:
    """Append all available rows to a Parquet table with exactly-once semantics and return the table."""
    _run_query(
        stream.writeStream.format("parquet").option("path", output.path_of(TABLE)),
        output,
    )
    return output.spark.read.schema(stream.schema).parquet(output.path_of(TABLE))


def merge_into_table(
    change_stream: DataFrame,
    keys: list[str],
    merge_func: Callable[[DataFrame], DataFrame],
    output: Folder,
) -> DataFrame:
    """Upsert all available changes into a keyed table and return it. ``merge_func`` reduces rows to one per key."""
    table = UpsertTable(output.child(TABLE), change_stream.schema, keys, merge_func)
    _run_query(change_stream.writeStream.foreachBatch(table.upsert), output)
    return table.read()


def upsert_deduplicated_sums(
    stream: DataFrame, id_column: str, keys: list[str], output: Folder
) -> DataFrame:
    """Upsert running sums of the other columns by ``keys``, counting each integer ID once, and return the table.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. Instead, each micro-batch is
    deduplicated first, then anti-joined against the IDs from earlier batches, reading only its own ID range.
    """
    sums = {
        name: f"sum({name})"
        for name in stream.columns
        if name not in (id_column, *keys)
    }
    schema = stream.drop(id_column).schema
    seen_ids_folder = output.child("counted_ids")
    table = UpsertTable(
        output.child(TABLE),
        schema,
        keys,
        lambda df: df.groupBy(keys).agg(*aliased_columns(**sums)),
    )

    def upsert_batch(df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            return
        df = staged(df.distinct())
        if seen_ids_folder.exists():
            in_range = col(id_column).between(
                *df.agg(F.min(id_column), F.max(id_column)).first()
            )
            seen_ids_df = df.sparkSession.read.schema(
                f"{id_column} bigint, batch bigint"
            ).parquet(seen_ids_folder.path)
            df = staged(
                df.join(
                    seen_ids_df.where(in_range).where(f"batch < {batch_id}"),
                    id_column,
                    "left_anti",
                )
            )
        seen_ids_folder.write_parquet(
            f"batch={batch_id}", df.select(id_column).sortWithinPartitions(id_column)
        )
        table.upsert(df.drop(id_column), batch_id)

    _run_query(stream.writeStream.foreachBatch(upsert_batch), output)
    return table.read()


def upsert_aggregate(
    aggregate_df: DataFrame, keys: list[str], output: Folder
) -> DataFrame:
    """Materialize a streaming aggregate by upserting only the changed groups, and return the table."""
    value_columns = ", ".join(name for name in aggregate_df.columns if name not in keys)

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch", lit(batch_id).cast("bigint"))

    def get_latest_records(df: DataFrame) -> DataFrame:
        agg_exprs = aliased_columns(
            latest=f"max_by(struct({value_columns}, batch), batch)"
        )
        return df.groupBy(keys).agg(*agg_exprs).select(*keys, "latest.*")

    def upsert_batch(df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.upsert(with_batch_id(df, batch_id), batch_id)
        else:
            # A replayed batch is already committed, but Spark only updates its state store if the batch is consumed.
            df.write.format("noop").mode("append").save()

    table = UpsertTable(
        output.child(TABLE),
        with_batch_id(aggregate_df, 0).schema,
        keys,
        get_latest_records,
    )
    _run_query(
        aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output
    )
    return table.read().drop("batch")


def _run_query(writer: DataStreamWriter, output: Folder) -> None:
    with _use_rocksdb_state_store(output.spark):
        query = (
            writer.option("checkpointLocation", output.path_of(CHECKPOINT))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store, since state can outgrow the heap, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_CONF)
