"""Upserts into Parquet tables partitioned by batch ID and by hash bucket of the key columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from larder.operators.joins import estimate_size_bytes
from larder.sources.folders import Folder
from larder.sources.scratch import staged

BUCKET_BYTES = 256 << 20

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class UpsertTable:
    """A keyed copy-on-write table stored as ``batch=N/buckets=K/bucket=B``. Reads use each bucket's latest version.

    ``merge`` must reduce rows to one per key regardless of their order. Each batch is merged with the affected
    buckets and rewrites only those. When the buckets outgrow ``bucket_bytes``, the whole table is rewritten into
    twice the required number of buckets. A batch is committed only once its write completes, so an interrupted
    write leaves the table unchanged. Older versions of a bucket are never read again and may be expired.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    bucket_bytes: int = BUCKET_BYTES

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 for a new table."""
        return next(self._complete_batches(), -1)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. Batches that are already committed are skipped."""
        if batch_id <= self.last_batch():
            return
        updates_df, (num_buckets, paths) = (
            staged(self.merge(changes_df)),
            self._current_buckets(),
        )
        min_buckets = (
            ceil(
                (
                    estimate_size_bytes(updates_df)
                    + estimate_size_bytes(self._scan(paths.values()))
                )
                / self.bucket_bytes
            )
            or 1
        )
        if min_buckets > num_buckets:
            num_buckets = 2 * min_buckets
            affected_paths = list(paths.values())
        else:
            affected_buckets = (
                updates_df.selectExpr(self._bucket(num_buckets)).distinct().collect()
            )
            affected_paths = [
                paths[bucket] for (bucket,) in affected_buckets if bucket in paths
            ]
        merged_df = (
            self.merge(self._scan(affected_paths).unionByName(updates_df))
            if affected_paths
            else updates_df
        )
        bucketed_df = merged_df.selectExpr(
            "*", f"{num_buckets} AS buckets", self._bucket(num_buckets)
        ).hint("rebalance", "bucket")
        self.folder.write_parquet(
            f"batch={batch_id}", bucketed_df, partition_by=["buckets", "bucket"]
        )
        if not self.folder.has(marker := f"batch={batch_id}/{_SUCCESS_MARKER}"):
            self.folder.write_text(marker, "")

    def read(self) -> DataFrame:
        """Read the current snapshot, one row per key, as a plain Parquet scan."""
        return self._scan(self._current_buckets()[1].values())

    def _bucket(self, num_buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.keys)}), {num_buckets}) AS bucket"

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _complete_batches(self) -> Iterator[int]:
        batch_ids = sorted(_list_partitions(self.folder), reverse=True)
        return (
            batch_id
            for batch_id in batch_ids
            if self.folder.has(f"batch={batch_id}/{_SUCCESS_MARKER}")
        )

    def _current_buckets(self) -> tuple[int, dict[int, str]]:
        """Return the bucket count and the path to the latest version of each non-empty bucket."""
        num_buckets, paths = 0, {}
        for batch_id in self._complete_batches():
            for count, buckets_folder in _list_partitions(
                self.folder.child(f"batch={batch_id}")
            ).items():
                if count < num_buckets or len(paths) == count:
                    return num_buckets, paths
                num_buckets = count
                paths = {
                    bucket: folder.path
                    for bucket, folder in _list_partitions(buckets_folder).items()
                } | paths
        return num_buckets, paths


def _list_partitions(folder: Folder) -> dict[int, Folder]:
    return {
        int(name.partition("=")[2]): folder.child(name)
        for name in folder.names()
        if "=" in name
    }
