"""Parquet tables with atomic, idempotent commits, so an interrupted job can safely retry a write.

Batch ids are consecutive from 0 and come from the stream or default to the next unused id. Each batch is written
to a directory that no reader is using, then committed with an empty marker file. Readers see only committed
batches, and replaying a committed batch is a no-op. Each table supports a single writer at a time.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import broadcast_if_small
from postingmill.operators.picking import last_per_key
from postingmill.sources.folders import Folder, get_overwrite_writer
from postingmill.sources.tables import create_empty_df

_LOOKUP_RANGES = 32


class CommittedTable:
    """Base class for tables that commit writes with marker files.

    On reads, ``before`` returns the table as it was before that batch id, and ``matching`` filters the result
    with a semi join on all columns of the given DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._markers = Folder(spark, f"{self.path}/_commits")

    def commits(self, before: int | None = None) -> range:
        """Return the committed batch ids, using an unbounded binary search to find the last one."""
        count, step = 0, 1
        while step:
            if (before is None or count + step <= before) and self.is_committed(
                count + step - 1
            ):
                count, step = count + step, 2 * step
            else:
                step //= 2
        return range(count)

    def next_number(self) -> int:
        """Return the batch id that follows the last committed one."""
        return len(self.commits())

    def is_committed(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._markers.names(str(batch_id)))

    def _folder(self, folder_id: int) -> str:
        return f"{self.path}/data-{folder_id}"

    def _commit(
        self, df: DataFrame, batch_id: int | None, folder: str | None = None
    ) -> None:
        if batch_id is None:
            batch_id = self.next_number()
        if not self.is_committed(batch_id):
            get_overwrite_writer(df, folder or self._folder(batch_id)).save(
                format="parquet"
            )
            self._markers.add_marker(str(batch_id))

    def _read(self, folder_ids: Sequence[int]) -> DataFrame:
        if not folder_ids:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, folder_ids)
        )


class AppendTable(CommittedTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return all committed rows."""
        batch_ids = self.commits(before)
        return (
            _filter_by_keys(self._read(batch_ids), matching)
            if batch_ids
            else self._read([])
        )


class SnapshotTable(CommittedTable):
    """A table that each commit fully overwrites. Writes alternate between two directories."""

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the current snapshot."""
        self._commit(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot. It stays readable through the next write, but not the one after."""
        return self._read(self.commits(before)[-1:])

    def current_folder(self) -> str:
        """Return the full path of the current snapshot, which can be read as plain Parquet."""
        return Folder(self.spark, self._folder(self.commits()[-1])).full_path()

    def _folder(self, folder_id: int) -> str:
        return super()._folder(folder_id % 2)


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each commit stores its changes as a layer, sorted by key. A layer is compacted only once the newer layers
    together reach its size, so small updates do not rewrite a large table and the layer count stays logarithmic.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, _removed boolean")
        self.keys = list(keys)

    def update(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. Keys must be unique across both inputs."""
        changes_df = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)

        layer_ids = self._layers(batch_id)
        sizes = [
            Folder(self.spark, self._folder(layer_id)).size() for layer_id in layer_ids
        ]
        compact_from = next(
            (
                index
                for index, size in enumerate(sizes)
                if sum(sizes[index + 1 :]) >= size
            ),
            len(layer_ids),
        )
        if compact_from < len(layer_ids):
            merged_df = self._overlay(
                [
                    *(self._read([layer_id]) for layer_id in layer_ids[compact_from:]),
                    changes_df,
                ]
            )
            changes_df = (
                merged_df if compact_from else merged_df.filter("NOT _removed")
            ).repartitionByRange(*self.keys)

        used_ids = {*layer_ids, *self._layers(batch_id - 1)}
        new_layer_id = min(set(range(len(used_ids) + 1)) - used_ids)
        manifest = "-".join(
            map(str, ["layers", batch_id, *layer_ids[:compact_from], new_layer_id])
        )
        if not self._markers.names(manifest):
            self._markers.add_marker(manifest)
        self._commit(
            changes_df.sortWithinPartitions(*self.keys),
            batch_id,
            self._folder(new_layer_id),
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows. ``matching`` takes key columns only and prunes best with the leading key first."""
        layer_dfs = [self._read([layer_id]) for layer_id in self._layers(before)]
        return (
            (self._overlay(layer_dfs, matching) if layer_dfs else self._read([]))
            .filter("NOT _removed")
            .drop("_removed")
        )

    def _layers(self, before: int | None) -> list[int]:
        """Return the folder ids of the table's layers, oldest first."""
        batch_ids = self.commits(before)
        if not batch_ids:
            return []
        manifests = self._markers.names(f"layers-{batch_ids[-1]}-*")
        if not manifests:
            raise ValueError(
                f"{self.path} lists no layers. Start the job again in a new folder."
            )
        return [int(layer_id) for layer_id in manifests[0].split("-")[2:]]

    def _overlay(
        self, layer_dfs: list[DataFrame], matching: DataFrame | None = None
    ) -> DataFrame:
        indexed_dfs = (
            layer_df.withColumn("_layer", F.lit(index))
            for index, layer_df in enumerate(layer_dfs)
        )
        merged_df = _filter_by_keys(
            reduce(DataFrame.unionByName, indexed_dfs), matching
        )
        if len(layer_dfs) > 1:
            merged_df = last_per_key(merged_df, self.keys, ["_layer"])
        return merged_df.select(*layer_dfs[0].columns)


def _filter_by_keys(df: DataFrame, matching: DataFrame | None) -> DataFrame:
    """Semi-join ``df`` to the ``matching`` keys, broadcast if small. Key range filters let the scan skip most rows."""
    if matching is None:
        return df
    keys_df = matching.distinct()
    leading_key = F.col(matching.columns[0])
    partitions = (
        keys_df.select(leading_key)
        .dropna()
        .repartitionByRange(_LOOKUP_RANGES, leading_key)
        .groupBy(F.spark_partition_id())
    )
    range_filters = (
        leading_key.between(low, high)
        for _, low, high in partitions.agg(
            F.min(leading_key), F.max(leading_key)
        ).collect()
    )
    pruned_df = df.filter(reduce(operator.or_, range_filters, F.lit(False)))
    return pruned_df.join(broadcast_if_small(keys_df), matching.columns, "left_semi")
