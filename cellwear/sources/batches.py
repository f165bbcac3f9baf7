"""Parquet sinks for numbered batches, such as data deliveries or streaming micro-batches.

Each batch is written once to its own folder and is committed only when Spark writes its ``_SUCCESS``
marker. Replaying a batch is idempotent, and an interrupted write leaves the previous state intact.

Before each batch, a small metadata file summarizes earlier batches, so its cost does not grow with table history.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellwear.functions.expressions import aliased_columns
from cellwear.runtime import broadcast_if_small, get_task_count
from cellwear.schemas import BOOLEAN, LONG, build_schema
from cellwear.sources import storage
from cellwear.sources.tables import empty_table, write_table

BUCKETS_OPTION = "spark.cellwear.tableBuckets"
DEFAULT_BUCKETS = 8
# Write groups are hash-partitioned across tasks, so each task needs several to avoid skew.
WRITE_GROUPS_PER_TASK = 16


class AppendTable:
    """An append-only table. Any Parquet reader sees it as a table partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return storage.exists(self.spark, f"{self._path(batch_id)}/_SUCCESS")

    def latest(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        if not (
            progress := storage.read_json(self.spark, f"{self.folder}/_progress.json")
        ):
            return max(self.batches(), default=-1)
        return progress["started" if self.has(progress["started"]) else "finished"]

    def batches(self) -> list[int]:
        """Return the committed batch IDs, oldest first. This lists the entire table folder."""
        names = (
            name
            for name in storage.child_names(self.spark, self.folder)
            if name.startswith("batch=")
        )
        return sorted(
            filter(self.has, (int(name.removeprefix("batch=")) for name in names))
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._scan(
            [
                self._path(batch_id)
                for batch_id in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a batch unless it is already committed, then read it back."""
        if not self.has(batch_id):
            if batch_id < (latest := self.latest()):
                raise ValueError(
                    f"batch {batch_id} comes too late: {self.folder} is at batch {latest}"
                )
            storage.write_json(
                self.spark,
                f"{self.folder}/_progress.json",
                {"finished": latest, "started": batch_id},
            )
            writer = df.write.mode("overwrite").partitionBy(*partition_by)
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(self._path(batch_id))
        return self.read([batch_id])

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"


class _BatchRange(NamedTuple):
    """A range of consecutive batches stored in one folder after ``level`` rounds of compaction."""

    first: int
    last: int
    level: int = 0


class CompactedTable(AppendTable):
    """An ``AppendTable`` with tiered compaction, which keeps reads cheap for long-running streams.

    Before a batch is written, ``fan_in`` folders at the same compaction level are merged into one, so a read
    opens about ``fan_in`` folders per digit of the batch count. Compacted folders are hidden from other Parquet
    readers, which still see each row once, in its original batch. Nothing is deleted; see ``superseded``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, fan_in: int = 10
    ):
        super().__init__(spark, folder, schema)
        self.fan_in = fan_in

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        if batch_ids is not None:
            return super().read(batch_ids)
        return self._scan([self._folder_of(span) for span in self._spans()])

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        if not self.has(batch_id) and (spans := self._spans()):
            # A compacted folder is only read once this manifest lists it, so an interrupted compaction has no effect.
            storage.write_json(
                self.spark,
                f"{self.folder}/_spans.json",
                {"spans": self._compact(spans)},
            )
        return super().append(batch_id, df, partition_by)

    def superseded(self) -> list[str]:
        """List the folders that ``read`` no longer needs. They can be deleted once the table has no other readers."""
        latest, spans = self.latest(), self._spans()
        last_compacted = max((span.last for span in spans if span.level), default=-1)
        candidates = [
            _BatchRange(batch_id, batch_id)
            for batch_id in self.batches()
            if batch_id < latest
        ]
        candidates += [
            _BatchRange(*map(int, name.split("-")))
            for name in storage.child_names(self.spark, self._merged)
        ]
        return [
            self._folder_of(span)
            for span in candidates
            if span.last <= last_compacted and span not in spans
        ]

    @property
    def _merged(self) -> str:
        return f"{self.folder}/_merged"

    def _spans(self) -> list[_BatchRange]:
        latest = self.latest()
        if not (
            manifest := storage.read_json(self.spark, f"{self.folder}/_spans.json")
        ):
            return [_BatchRange(batch_id, batch_id) for batch_id in self.batches()]
        spans = [_BatchRange(*span) for span in manifest["spans"]]
        return (
            [*spans, _BatchRange(latest, latest)] if latest > spans[-1].last else spans
        )

    def _compact(self, spans: list[_BatchRange]) -> list[_BatchRange]:
        """Compact full levels. Spans are ordered by descending level, so the lowest level is always at the end."""
        while (
            len(same_level := [span for span in spans if span.level == spans[-1].level])
            >= self.fan_in
        ):
            compacted = _BatchRange(
                same_level[0].first, same_level[-1].last, same_level[0].level + 1
            )
            df = self._scan([self._folder_of(span) for span in same_level])
            write_table(df.hint("rebalance"), self._folder_of(compacted))
            spans = [*spans[: -len(same_level)], compacted]
        return spans

    def _folder_of(self, span: _BatchRange) -> str:
        return (
            f"{self._merged}/{'-'.join(map(str, span))}"
            if span.level
            else self._path(span.first)
        )


class _BucketedBatches(AppendTable):
    """Batches partitioned by ``bucket``. Each partition is identified by a ``(bucket, batch_id)`` pair."""

    def buckets(self, batch_id: int) -> list[int]:
        """Return the non-empty buckets of a batch, or an empty list if it is not committed."""
        names = (
            storage.child_names(self.spark, self._path(batch_id))
            if self.has(batch_id)
            else []
        )
        return [
            int(name.removeprefix("bucket="))
            for name in names
            if name.startswith("bucket=")
        ]

    def read_parts(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the given ``(bucket, batch_id)`` partitions."""
        return self._scan(
            [
                f"{self._path(batch_id)}/bucket={bucket}"
                for bucket, batch_id in partitions
            ]
        )


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for its keys. A key may have multiple rows.

    Each batch stores only its changes, bucketed by a hash of ``bucket_by`` (some or all of the key columns).
    Lookups read only the buckets they need, and a bucket is compacted into a snapshot once ``snapshot_every``
    batches have changed it. ``spark.cellwear.tableBuckets`` sets the bucket count for new tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        snapshot_every: int = 20,
    ):
        self.keys = list(keys)
        self.columns = schema.names
        self.snapshot_every = snapshot_every
        storage_schema = build_schema(schema, _batch=LONG, _marker=BOOLEAN)
        self._changes = _BucketedBatches(spark, f"{folder}/changes", storage_schema)
        self._snapshots = _BucketedBatches(spark, f"{folder}/snapshots", storage_schema)
        self._spark = spark
        self._layout_file = f"{folder}/layout.json"
        layout = storage.read_json(spark, self._layout_file) or {}
        if "layers" not in layout and self.batches():
            raise ValueError(
                f"{folder} has no record of its layers and must be built again"
            )
        self._buckets = layout.get("buckets") or int(
            spark.conf.get(BUCKETS_OPTION, str(DEFAULT_BUCKETS))
        )
        self._bucket_by = ", ".join(bucket_by or keys)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self._changes.has(batch_id)

    def latest(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._changes.latest()

    def batches(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        return self._changes.batches()

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch, excluding tombstones."""
        return (
            self._changes.read([batch_id])
            .filter("NOT _marker")
            .selectExpr(*self.columns)
        )

    def read(
        self, filter_df: DataFrame | None = None, count_keys: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``filter_df``, whose columns must include ``bucket_by``.

        When keys have many rows, Spark overestimates the number of replaced keys and plans a shuffle join. With
        ``count_keys``, the keys are counted first and broadcast if there are few enough.
        """
        layers = self._layers()
        if filter_df is not None and layers:
            needed_buckets = {
                row.bucket
                for row in filter_df.selectExpr(self._bucket()).distinct().collect()
            }
            layers = {
                bucket: layers[bucket] for bucket in needed_buckets & layers.keys()
            }
        return self._merge(layers, filter_df, count_keys).selectExpr(*self.columns)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        clear: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace all rows for the keys in ``df``. Rows for keys in ``clear`` are deleted even if not replaced.

        Disabling ``rebalance`` skips the shuffle, so each task writes a file to every bucket it has rows for.
        """
        changes = df.selectExpr(*self.columns, "false AS _marker")
        if clear is not None:
            changes = changes.unionByName(
                clear.selectExpr(*self.keys, "true AS _marker"),
                allowMissingColumns=True,
            )
        if not self.has(batch_id):
            storage.write_json(
                self._spark,
                self._layout_file,
                {"layers": self._layers(), "buckets": self._buckets},
            )
            self._store(
                self._changes,
                batch_id,
                changes.selectExpr("*", f"{batch_id}L AS _batch"),
                rebalance,
            )
        if to_compact := {
            bucket: ids
            for bucket, ids in self._layers().items()
            if len(ids) > self.snapshot_every
        }:
            self._store(self._snapshots, self.latest(), self._merge(to_compact))

    def with_lot(self, df: DataFrame) -> DataFrame:
        """Add ``_lot``, a write group within a bucket. Partitioning by it yields few files without a rebalance."""
        num_groups = self._buckets * math.ceil(
            WRITE_GROUPS_PER_TASK * get_task_count(self._spark) / self._buckets
        )
        return df.selectExpr(
            "*", f"pmod(xxhash64({self._bucket_by}), {num_groups}) AS _lot"
        )

    def _bucket(self) -> str:
        return f"pmod(xxhash64({self._bucket_by}), {self._buckets}) AS bucket"

    def _store(
        self, table: AppendTable, batch_id: int, df: DataFrame, rebalance: bool = True
    ) -> None:
        bucketed_df = df.selectExpr("*", self._bucket())
        table.append(
            batch_id,
            bucketed_df.hint("rebalance", "bucket") if rebalance else bucketed_df,
            ["bucket"],
        )

    def _layers(self) -> dict[int, list[int]]:
        """Map each bucket to the batch ID of its latest snapshot (or -1), followed by the IDs of later changes."""
        latest = self.latest()
        layout = storage.read_json(self._spark, self._layout_file) or {
            "layers": {},
            "buckets": self._buckets,
        }
        self._buckets = layout["buckets"]
        layers = {int(bucket): ids for bucket, ids in layout["layers"].items()}
        for bucket in self._changes.buckets(latest):
            if latest > layers.setdefault(bucket, [-1])[-1]:
                layers[bucket].append(latest)
        compacted_buckets = (
            bucket
            for bucket in self._snapshots.buckets(latest)
            if layers[bucket][-1] <= latest
        )
        return layers | {bucket: [latest] for bucket in compacted_buckets}

    def _merge(
        self,
        layers: dict[int, list[int]],
        filter_df: DataFrame | None = None,
        count_keys: bool = False,
    ) -> DataFrame:
        snapshots = [(bucket, ids[0]) for bucket, ids in layers.items() if ids[0] >= 0]
        changes = [
            (bucket, batch_id) for bucket, ids in layers.items() for batch_id in ids[1:]
        ]
        # The latest layer of a bucket is never superseded, so its rows can skip the join.
        latest_changes = [
            (bucket, batch_id)
            for bucket, batch_id in changes
            if batch_id == layers[bucket][-1]
        ]
        older_changes = [
            (bucket, batch_id)
            for bucket, batch_id in changes
            if batch_id < layers[bucket][-1]
        ]

        def filter_rows(stored_df: DataFrame) -> DataFrame:
            stored_df = stored_df.filter("NOT _marker")
            return (
                stored_df
                if filter_df is None
                else stored_df.join(filter_df, filter_df.columns, "left_semi")
            )

        df = filter_rows(
            self._snapshots.read_parts(snapshots).union(
                self._changes.read_parts(older_changes)
            )
        )
        # The oldest layer of a bucket supersedes nothing. The other layers usually have few enough keys to broadcast.
        if updates := [
            (bucket, batch_id)
            for bucket, batch_id in changes
            if layers[bucket][:2] != [-1, batch_id]
        ]:
            latest_df = (
                self._changes.read_parts(updates)
                .groupBy(*self.keys)
                .agg(*aliased_columns(_latest="max(_batch)"))
            )
            latest_df = broadcast_if_small(latest_df) if count_keys else latest_df
            df = (
                df.join(latest_df, self.keys, "left")
                .filter("_batch = coalesce(_latest, _batch)")
                .drop("_latest")
            )
        return df.unionByName(filter_rows(self._changes.read_parts(latest_changes)))
