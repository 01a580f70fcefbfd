"""Idempotent Parquet streaming sinks that tolerate micro-batch replays and interrupted writes.

Each micro-batch adds one complete ``batch_id=N`` directory without modifying earlier ones. Only
``read`` lists those directories; a micro-batch derives the paths it needs from its own batch ID.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardpulse import files
from wardpulse.operators.joins import Lookup, null_safe_join
from wardpulse.schemas import BOOLEAN, LONG, schema_of
from wardpulse.session import get_batches_per_compaction
from wardpulse.sinks.tables import read_folders, write_parquet_once

# A search that touches more partitions than this skips partition pruning and scans them all.
MAX_LISTED_PARTITIONS = 1_000
# Larger batches, such as a backlog, are compacted immediately so later batches needn't scan them.
LARGE_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one directory per micro-batch."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def batches(self) -> list[int]:
        """Return the IDs of all appended batches in ascending order."""
        return files.list_partition_values(self.spark, self.path, "batch_id")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been appended."""
        return files.exists(self.spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Replaying a batch is a no-op."""
        df = df.select(*self.schema.names)
        write_parquet_once(df, self._folder(batch_id), self.partition_by)

    def append_counting(self, df: DataFrame, batch_id: int, condition: Column) -> int:
        """Append a micro-batch and count the rows matching ``condition`` in the same pass."""
        if self.has_batch(batch_id):
            return self.read_batch(batch_id).filter(condition).count()
        observation = Observation()
        self.append(
            df.observe(observation, F.count_if(condition).alias("rows")), batch_id
        )
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read all rows, with ``batch_id`` as the first column."""
        return self._read_batches(self.batches())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it hasn't been appended."""
        return self._read_batches([batch_id] if self.has_batch(batch_id) else []).drop(
            "batch_id"
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = schema_of(schema_of(batch_id=LONG), self.schema)
        return read_folders(
            self.spark, self.path, list(map(self._folder, batch_ids)), schema
        )


@dataclass(frozen=True)
class CompactedLog(BatchLog):
    """A ``BatchLog`` with small-file compaction, for frequently read data such as stream state.

    A stream writes thousands of small directories a day, so they are periodically copied into
    large compacted files (*packs*). A micro-batch reads the relevant packs plus the few batches
    written since the last compaction. The layout depends on what the log holds:

    - History is partitioned by ``pack_by``, an integer column such as a day number. Only the
      partitions that a micro-batch touches are listed and read.
    - Current state is compacted into a snapshot of the latest row per ``live_keys`` value. Each
      snapshot supersedes the previous one.
    """

    pack_by: str | None = None
    live_keys: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df, batch_id)
        interval = get_batches_per_compaction(self.spark)
        compacted_id = self._packed_through(batch_id)
        for end_id in range(compacted_id + 1, batch_id + 1):
            # Also check the previous batch's size, in case its compaction was interrupted.
            if end_id - compacted_id == interval or (
                end_id >= batch_id - 1 and self._is_large(end_id)
            ):
                self._pack(compacted_id, end_id)
                compacted_id = end_id

    def read(self) -> DataFrame:
        return self.read_through(max(self.batches(), default=-1))

    def read_through(
        self, batch_id: int, parts: Sequence[int] | None = None
    ) -> DataFrame:
        """Read rows through ``batch_id`` inclusive, pruning compacted data to ``parts`` if given."""
        compacted_id = self._packed_through(batch_id)
        uncompacted_df = self._loose(compacted_id, batch_id)
        if compacted_id < 0:
            return uncompacted_df
        if self.live_keys:
            compacted_dirs = [f"{self._pack_dir}/through={compacted_id}"]
        elif parts is None:
            compacted_dirs = [self._pack_dir]
        else:
            compacted_dirs = [
                f"{self._pack_dir}/{self.pack_by}={value}" for value in parts
            ]
        compacted_dirs = [
            path for path in compacted_dirs if files.exists(self.spark, path)
        ]
        schema = schema_of(uncompacted_df.schema, through=LONG)
        compacted_df = read_folders(self.spark, self._pack_dir, compacted_dirs, schema)
        return uncompacted_df.union(
            compacted_df.filter(F.col("through") <= compacted_id).drop("through")
        )

    def read_from(self, min_partition: int, batch_id: int) -> DataFrame:
        """Read rows through ``batch_id`` whose ``pack_by`` value is at least ``min_partition``."""
        partitions = files.list_partition_values(
            self.spark, self._pack_dir, self.pack_by
        )
        df = self.read_through(
            batch_id, [value for value in partitions if value >= min_partition]
        )
        return df.filter(F.col(self.pack_by) >= min_partition)

    def search(self, lookup: Lookup, batch_id: int) -> DataFrame:
        """Return rows through ``batch_id`` that match a key in ``lookup``."""
        partitions = None
        if self.pack_by in lookup.keys and self._packed_through(batch_id) >= 0:
            rows = (
                lookup.rows.select(self.pack_by)
                .distinct()
                .take(MAX_LISTED_PARTITIONS + 1)
            )
            partitions = (
                [value for (value,) in rows]
                if len(rows) <= MAX_LISTED_PARTITIONS
                else None
            )
        return lookup.join(self.read_through(batch_id, partitions), "semi")

    @property
    def _pack_dir(self) -> str:
        # The underscore prefix hides the compacted files from plain Parquet readers.
        return f"{self.path}/_packs"

    def _packed_through(self, batch_id: int) -> int:
        """Return the latest batch ID up to ``batch_id`` with a completed compaction, or -1."""
        while batch_id >= 0 and not files.exists(
            self.spark, f"{self._folder(batch_id)}/_packed"
        ):
            batch_id -= 1
        return batch_id

    def _is_large(self, batch_id: int) -> bool:
        batch_dir = self._folder(batch_id)
        is_eligible = bool(self.pack_by) and self.has_batch(batch_id)
        return (
            is_eligible
            and files.size_in_bytes(self.spark, batch_dir) > LARGE_BATCH_BYTES
        )

    def _loose(self, compacted_id: int, batch_id: int) -> DataFrame:
        return self._read_batches(
            list(filter(self.has_batch, range(compacted_id + 1, batch_id + 1)))
        )

    def _pack(self, compacted_id: int, batch_id: int) -> None:
        """Compact pending batches through ``batch_id``, or resume an interrupted compaction."""
        df = self._loose(compacted_id, batch_id)
        dir_name = f"through={batch_id}"
        if self.live_keys:
            df = newest(self.read_through(batch_id), self.live_keys)
        if self.pack_by:
            staging_dir = f"{self._folder(batch_id)}/_pack"
            write_parquet_once(df, staging_dir, self.pack_by)
            for partition in files.partition_values(
                self.spark, staging_dir, self.pack_by
            ):
                partition = f"{self.pack_by}={partition}"
                files.rename(
                    self.spark,
                    f"{staging_dir}/{partition}",
                    f"{self._pack_dir}/{partition}/{dir_name}",
                )
        else:
            write_parquet_once(df.hint("rebalance"), f"{self._pack_dir}/{dir_name}")
        files.mark(self.spark, f"{self._folder(batch_id)}/_packed")


def newest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``batch_id``."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("newest"))
    return latest_df.select(*keys, "newest.*")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table backed by a changelog, in which the latest row per key is current.

    Set ``is_live`` for a table with long-lived keys, so that compaction drops superseded rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    pack_by: str | None = None
    is_live: bool = False

    def batches(self) -> list[int]:
        """Return the IDs of all applied batches in ascending order."""
        return self._log.batches()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._log.has_batch(batch_id)

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and write tombstones for ``removed``, idempotently."""
        changes_df = df.select(*self.schema.names, F.lit(False).alias("is_removed"))
        if removed is not None:
            changes_df = changes_df.union(
                removed.select(*self.schema.names, F.lit(True))
            )
        self._log.append(changes_df, batch_id)

    def upsert_counting(self, df: DataFrame, batch_id: int, condition: Column) -> int:
        """Upsert ``df`` and count the rows matching ``condition`` in the same pass."""
        changes_df = df.withColumn("is_removed", F.lit(False))
        return self._log.append_counting(changes_df, batch_id, condition)

    def replace(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        changed_df = null_safe_join(new, old, self.schema.names, "anti")
        self.upsert(
            changed_df, batch_id, removed=null_safe_join(old, new, self.keys, "anti")
        )

    def history(self) -> DataFrame:
        """Return every row version in the changelog, with its ``batch_id``."""
        return self._log.read().filter(~F.col("is_removed")).drop("is_removed")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by one batch."""
        return (
            self._log.read_batch(batch_id)
            .filter(~F.col("is_removed"))
            .drop("is_removed")
        )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.read_through(max(self.batches(), default=-1))

    def read_through(self, batch_id: int) -> DataFrame:
        """Read the snapshot as of ``batch_id``."""
        return self._current(self._log.read_through(batch_id), batch_id)

    def read_from(self, min_partition: int, batch_id: int) -> DataFrame:
        """Read rows as of ``batch_id`` whose ``pack_by`` value is at least ``min_partition``."""
        return self._current(self._log.read_from(min_partition, batch_id), batch_id)

    def search(self, lookup: Lookup, batch_id: int) -> DataFrame:
        """Return rows as of ``batch_id`` that match ``lookup``. Join keys must be immutable."""
        return self._current(self._log.search(lookup, batch_id), batch_id)

    def _current(self, df: DataFrame, batch_id: int) -> DataFrame:
        df = newest(df, self.keys) if batch_id > 0 else df
        return df.filter(~F.col("is_removed")).select(*self.schema.names)

    @property
    def _log(self) -> CompactedLog:
        schema = schema_of(self.schema, is_removed=BOOLEAN)
        live_keys = self.keys if self.is_live else ()
        return CompactedLog(
            self.spark, self.path, schema, pack_by=self.pack_by, live_keys=live_keys
        )
