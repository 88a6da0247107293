"""Parquet tables updated through numbered batches with atomic, idempotent commits."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit
from pyspark.sql.types import StructType

from marketloom.operators.frames import union_all
from marketloom.operators.selection import SortOrder, first_per_key
from marketloom.operators.sizes import estimated_bytes, is_broadcastable
from marketloom.sources import files
from marketloom.sources.hashed import key_hashes, read_by_hash, write_by_hash

# A batch contains its own changes, compacted changes (``since-<batch_id>``), or a full snapshot.
_CHANGES = "changes"
_SINCE = "since-"
_SNAPSHOT = "snapshot"
_MARKER = re.compile(rf"batch-(\d+)-({_CHANGES}|{_SINCE}\d+|{_SNAPSHOT})\.committed")
# An older batch is due for compaction once it is at most this many times the total size of the later batches.
_MERGE_RATIO = 4


class _Batch(NamedTuple):
    number: int
    kind: str

    @property
    def first(self) -> int:
        """The earliest batch ID covered by this batch."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return self.number if self.kind == _CHANGES else 0


class VersionedTable:
    """A table that writes each batch to its own folder and commits it with a marker file.

    Readers never see a partial batch. Writing an already committed batch is a no-op,
    so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: set[_Batch] = set()

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if the table has never been written."""
        return max((batch.number for batch in self._committed()), default=None)

    def has_batch(self, batch_id: int) -> bool:
        return any(
            batch.first <= batch_id <= batch.number for batch in self._committed()
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``."""
        return self._rows_of(*self._live(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended in batch ``batch_id``."""
        return self._rows_of(_Batch(batch_id, _CHANGES))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with ``df`` as batch ``batch_id``."""
        self._write(df, _Batch(batch_id, _SNAPSHOT))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` to the table as batch ``batch_id``."""
        self._write(df, _Batch(batch_id, _CHANGES))

    def superseded_folders(self) -> list[str]:
        """List the folders retention can delete: those not needed to read the table or replay the last batch."""
        return list(map(self._folder, self._superseded()))

    def clear_own_superseded(self) -> None:
        """Delete superseded batches written by this instance. Batches from earlier runs are left to retention."""
        for batch in sorted(self._written.intersection(self._superseded())):
            for path in (f"{self._folder(batch)}.committed", self._folder(batch)):
                file_system, location = files.hadoop_path(self.spark, path)
                file_system.delete(location, True)
            self._written.remove(batch)

    def _write(self, df: DataFrame, batch: _Batch) -> None:
        marker = f"{self._folder(batch)}.committed"
        if not files.exists(self.spark, marker):
            self._write_rows(df, self._folder(batch))
            files.write_text(self.spark, marker, "")
            self._written.add(batch)

    def _write_rows(self, df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").parquet(folder)

    def _committed(self) -> list[_Batch]:
        markers = filter(
            None, map(_MARKER.fullmatch, files.list_names(self.spark, self.path))
        )
        return sorted(_Batch(int(marker[1]), marker[2]) for marker in markers)

    def _live(self, before: int | None) -> list[_Batch]:
        """Return the batches not superseded by a later batch, oldest first."""
        live_batches: list[_Batch] = []
        for batch in reversed(self._committed()):
            if before is None or batch.number < before:
                live_batches.append(batch)
                before = batch.first
        return live_batches[::-1]

    def _superseded(self) -> list[_Batch]:
        last_batch_id = self.last_batch()
        retained = self._live(before=last_batch_id)
        return [
            batch
            for batch in self._committed()
            if batch.number < last_batch_id and batch not in retained
        ]

    def _rows_of(self, *batches: _Batch) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*map(self._folder, batches))
        # limit(0) marks the relation as empty, so the optimizer can skip joins and shuffles.
        return df if batches else df.limit(0)

    def _folder(self, batch: _Batch) -> str:
        return f"{self.path}/batch-{batch.number:010d}-{batch.kind}"


class KeyedTable(VersionedTable):
    """A merge-on-read versioned table with one row per ``key``, updated by upserts.

    An upsert writes only its own rows. Once more than ``max_pending`` batches follow the base batch, the newest
    are compacted into one. Compaction skips older batches that are much larger.

    For duplicate keys, the row from the latest batch is kept. If ``precedence`` is given, the first row in
    that sort order is kept instead, so a late-arriving stale version never overwrites a newer one.

    With ``by_hash``, large batches are hash-partitioned by key so that ``read_keys`` can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        precedence: SortOrder = (),
        max_pending: int = 16,
        by_hash: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.precedence = precedence
        self.max_pending = max_pending
        self.by_hash = by_hash

    def read(self, before: int | None = None) -> DataFrame:
        return self._merge(self._layers(before))

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but filter to the keys in ``keys_df`` before merging."""
        layers = self._layers(
            before, key_hashes(keys_df, self.key) if self.by_hash else None
        )
        return self._merge(
            [layer.join(keys_df, self.key, "left_semi") for layer in layers]
        )

    def stored_versions(self) -> DataFrame:
        """Return the current rows plus any superseded versions not yet removed by compaction."""
        return union_all(self._layers(None))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` as batch ``batch_id``. Its keys must be unique and non-null."""
        self.append(df, batch_id)
        live_batches = self._live(before=batch_id + 1)
        if len(live_batches) > self.max_pending + 1:
            layers = self._layers(before=batch_id + 1)
            sizes = list(map(estimated_bytes, layers))
            should_compact = [
                size <= _MERGE_RATIO * sum(sizes[index + 1 :])
                for index, size in enumerate(sizes[:-2])
            ]
            start = [*should_compact, True].index(True)
            kind = f"{_SINCE}{live_batches[start].first}" if start else _SNAPSHOT
            self._write(self._merge(layers[start:]), _Batch(batch_id, kind))

    def _write_rows(self, df: DataFrame, folder: str) -> None:
        if self.by_hash:
            write_by_hash(df, folder, self.key)
        else:
            super()._write_rows(df, folder)

    def _layers(
        self, before: int | None, hashes: list[int] | None = None
    ) -> list[DataFrame]:
        def read_layer(batch: _Batch) -> DataFrame:
            if self.by_hash:
                return read_by_hash(
                    self.spark, self._folder(batch), self.schema, hashes
                )
            return self._rows_of(batch)

        return list(map(read_layer, self._live(before))) or [self._rows_of()]

    def _merge(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers (oldest first) by key. Unchanged rows skip the shuffle if the changed keys can be broadcast."""
        if len(layers) == 1:
            return layers[0]
        base, *changes = (
            layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
        )
        unchanged_dfs = []
        changed_keys = union_all(changes).select(self.key)
        if is_broadcastable(changed_keys):
            unchanged_dfs.append(
                base.join(broadcast(changed_keys), self.key, "left_anti")
            )
            base = base.join(broadcast(changed_keys), self.key, "left_semi")
        deduplicated_df = first_per_key(
            union_all([base, *changes]), [self.key], [*self.precedence, desc("_layer")]
        )
        return union_all([*unchanged_dfs, deduplicated_df]).select(*layers[0].columns)
