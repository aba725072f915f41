"""A Parquet table with atomic batch commits.

Spark's built-in file sink does not support updates, and an interrupted overwrite loses data. Each write therefore
goes to a new subfolder and becomes visible only once it is recorded in the commit log::

    <path>/commit_no=7/attempt=3f9c/window_date=2024-03-10/part-00000.parquet
    <path>/_commits/000000000007.json

Committed files are immutable, so this is also safe on object stores. A writer deletes only folders that it both
wrote and superseded; those from other runs are listed for the storage retention policy to handle.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators.latest import get_latest_per_key
from faultlens.sinks.commits import Change, CommitLog, Labels, Part, State
from faultlens.sources.files import Folder

COMMIT_NO = "commit_no"
# Tag for a folder that is deduplicated by key.
CURRENT = "current"
# How long to retain a superseded folder so in-flight reads can finish.
GRACE_S = 3_600

# Receives a partition as a mapping of partition column names to string values.
PartitionFilter = Callable[[Mapping[str, str]], object]

_ATTEMPT = "attempt"
_BATCHES_PER_COMPACTION = 16
_COMMITS_UNTIL_CLOSED = 1_024


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer claims a commit number that this write expected to use."""


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table.

    With a ``key``, reads return the row with the highest ``newest_by`` per key. By default that is the row from the
    latest batch, so keys must be unique within a batch. The partition columns must be determined by the key.

    A ``self_compacting`` table merges batches of similar age on write, and fully compacts inactive partitions.
    Write amplification and folders per partition then both grow logarithmically with the partition's batch count.
    """

    schema: str
    key: tuple[str, ...] = ()
    newest_by: str = COMMIT_NO
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    self_compacting: bool = False

    def at(self, spark: SparkSession, path: str) -> Table:
        return Table(spark, path, self)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.at(spark, path).read()


class Table:
    """A table defined by a ``TableSpec`` and stored at a path. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._root = Folder(spark, path)
        self._log = CommitLog(self._root / "_commits")
        self._live_of_own_writes: dict[str, set[str]] = {}
        self._superseded_at: dict[str, float] = {}

    def labels(self) -> Labels:
        """Return the labels of all committed batches."""
        return self._log.latest().labels

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append a batch, or upsert it if the table has a key. If ``label`` is already committed, just return False.

        On a commit conflict, the batch is copied to the next free commit number, ordering it after the other write.
        """
        return self._write(df, label, replacing=False)

    def replace(
        self, df: DataFrame, label: str | None = None, **options: str | int
    ) -> bool:
        """Like ``append``, but overwrite the partitions present in ``df``, or the whole table if unpartitioned."""
        return self._write(df, label, replacing=True, **options)

    def append_batches(self, df: DataFrame, batch_no: Column) -> None:
        """Append one batch per value of ``batch_no``, a small zero-based integer, in a single pass over ``df``."""
        state = self._log.latest()
        attempt_id = uuid.uuid4().hex
        numbered_df = df.withColumns(
            {COMMIT_NO: batch_no + state.records, _ATTEMPT: F.lit(attempt_id)}
        )
        partition_cols = [COMMIT_NO, _ATTEMPT, *self.spec.partition_by]
        numbered_df.write.save(
            self._root.path,
            self.spec.file_format,
            mode="append",
            partitionBy=partition_cols,
        )
        commit_nos = [
            int(name.partition("=")[2])
            for name in self._root.names()
            if name.startswith(f"{COMMIT_NO}=")
        ]
        for commit_no in range(state.records, max(commit_nos, default=-1) + 1):
            folder = _commit_path(commit_no, attempt_id)
            change = Change(
                (
                    self._parts_in(folder, commit_no)
                    if (self._root / folder).exists()
                    else {}
                ),
                [],
            )
            if not self._commit(state, change):
                raise ConcurrentWriteError(
                    f"commit {commit_no} of {self.path} was taken while its batch was written"
                )
            state = state.after(change)

    def compact(
        self,
        retain_fn: Callable[[DataFrame], DataFrame] | None = None,
        tag: PartitionFilter = lambda _: CURRENT,
        partitions: PartitionFilter | None = None,
    ) -> None:
        """Compact the selected ``partitions`` (all by default) into a few files, keeping only current rows.

        If given, ``retain_fn`` selects the rows to keep from ``history()`` instead, and ``tag`` identifies the rule it
        applies to each partition. Partitions already compacted with that tag, or with no retained rows, are unchanged.
        """

        def is_compacted(partition: str, parts: list[Part]) -> bool:
            is_final = (
                parts[0].tag == tag(_parse_partition_values(partition))
                if retain_fn
                else not self._has_versions(parts)
            )
            return len(parts) == 1 and is_final

        live_parts = _filter_partitions(self._log.latest(), partitions)
        self._merge(
            {
                name: parts
                for name, parts in live_parts.items()
                if not is_compacted(name, parts)
            },
            retain_fn,
            tag,
        )

    def clean_up(self, grace_s: float = GRACE_S) -> None:
        """Delete folders that this instance wrote and then superseded at least ``grace_s`` seconds ago."""
        for folder, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= grace_s:
                (self._root / folder).remove()
                del self._superseded_at[folder]

    def read(
        self,
        where: Column | None = None,
        matching: DataFrame | None = None,
        partitions: PartitionFilter | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current rows. The ``partitions`` filter prunes folders before file listing.

        ``where`` and ``matching`` (a DataFrame of key columns) filter rows before deduplication, so a predicate
        that matches one version of a key must also match all newer versions.
        """
        return self._current(
            _filter_partitions(self._log.latest(), partitions).values(), where, matching
        )

    def history(self, partitions: PartitionFilter | None = None) -> DataFrame:
        """Return all stored rows with their ``commit_no``, including older versions of each key."""
        return self._scan(
            chain(*_filter_partitions(self._log.latest(), partitions).values())
        )

    def batch(self, label: str) -> DataFrame:
        """Return the rows written under ``label``. The batch must not have been cleaned up yet."""
        return self._scan(self._find(label)[1].added.values()).drop(COMMIT_NO)

    def before(self, label: str) -> DataFrame:
        """Return the rows for the keys in batch ``label`` as of just before its commit, reading only its partitions."""
        commit_no, change = self._find(label)
        previous_parts = self._log.state_after(commit_no).live
        affected_partitions = [
            previous_parts[partition]
            for partition in change.added
            if partition in previous_parts
        ]
        return self._current(
            affected_partitions, matching=self.batch(label).select(*self.spec.key)
        )

    def live_folders(self) -> list[str]:
        """Return the folders in the current snapshot."""
        return self._paths(self._log.latest().folders())

    def superseded_folders(self) -> list[str]:
        """Return folders from any writer that new readers no longer need. This scans the entire commit log."""
        removed = (
            folder for _, change in self._log.changes() for folder in change.removed
        )
        return self._paths(
            folder for folder in removed if (self._root / folder).exists()
        )

    def _find(self, label: str) -> tuple[int, Change]:
        return next(
            (commit_no, change)
            for commit_no, change in self._log.changes()
            if change.label == label
        )

    def _write(
        self, df: DataFrame, label: str | None, replacing: bool, **options: str | int
    ) -> bool:
        if self.spec.self_compacting and label not in self.labels():
            self._merge(_select_parts_to_compact(self._log.latest()))
        self.clean_up()
        while label not in (state := self._log.latest()).labels:
            added = self._save(df, state.records, **options)
            latest_state = self._log.latest()
            removed = [
                part.folder
                for partition in added
                if replacing
                for part in latest_state.live.get(partition, [])
            ]
            if latest_state.records == state.records and self._commit(
                latest_state, Change(added, removed, label)
            ):
                return True
            self._supersede(part.folder for part in added.values())
            df = self._scan(added.values()).drop(COMMIT_NO)
        return False

    def _merge(
        self,
        parts_by_partition: dict[str, list[Part]],
        retain_fn: Callable[[DataFrame], DataFrame] | None = None,
        tag: PartitionFilter = lambda _: CURRENT,
    ) -> None:
        """Merge the given newest parts of each partition into one, ordered before any concurrently committed batch."""
        if not parts_by_partition:
            return
        input_parts = list(chain(*parts_by_partition.values()))
        retained_df = (
            (retain_fn or self._newest)(self._scan(input_parts))
            .drop(COMMIT_NO)
            .hint("rebalance", *self.spec.partition_by)
        )
        added = {
            name: part._replace(
                batches=sum(old.batches for old in parts_by_partition[name]),
                tag=tag(_parse_partition_values(name)),
            )
            for name, part in self._save(
                retained_df, max(part.number for part in input_parts)
            ).items()
        }
        change = Change(
            added, [part.folder for name in added for part in parts_by_partition[name]]
        )
        while set(change.removed) <= set((state := self._log.latest()).folders()):
            if self._commit(state, change):
                return
        # A concurrent writer replaced some of the input parts, so this result is stale.
        self._supersede(part.folder for part in added.values())

    def _commit(self, base_state: State, change: Change) -> bool:
        if committed := self._log.commit(base_state, change):
            self._supersede(change.removed)
        return committed

    def _supersede(self, folders: Iterable[str]) -> None:
        """Mark folders this instance wrote for ``clean_up``, plus their attempt folder once it has no live parts."""
        for folder in folders:
            attempt_folder = "/".join(folder.split("/")[:2])
            if folder in self._live_of_own_writes.get(attempt_folder, ()):
                self._superseded_at[folder] = time.monotonic()
                self._live_of_own_writes[attempt_folder].discard(folder)
                if not self._live_of_own_writes[attempt_folder]:
                    del self._live_of_own_writes[attempt_folder]
                    self._superseded_at[attempt_folder] = time.monotonic()

    def _save(
        self, df: DataFrame, commit_no: int, **options: str | int
    ) -> dict[str, Part]:
        folder = _commit_path(commit_no, uuid.uuid4().hex)
        writer = (
            df.write.format(self.spec.file_format)
            .options(**options)
            .partitionBy(*self.spec.partition_by)
        )
        writer.save((self._root / folder).path)
        return self._parts_in(folder, commit_no)

    def _parts_in(self, attempt_folder: str, commit_no: int) -> dict[str, Part]:
        """Discover the partitions in a newly written attempt folder and return a ``Part`` for each."""
        partition_paths = [""]
        for _ in self.spec.partition_by:
            partition_paths = [
                f"{parent}/{name}"
                for parent in partition_paths
                for name in (self._root / (attempt_folder + parent)).names()
            ]
        if partition_paths:
            self._live_of_own_writes[attempt_folder] = {
                attempt_folder + partition for partition in partition_paths
            }
        else:
            self._superseded_at[attempt_folder] = time.monotonic()
        return {
            partition: Part(attempt_folder + partition, commit_no)
            for partition in partition_paths
        }

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._root.path}/{folder}" for folder in folders]

    def _scan(self, parts: Iterable[Part]) -> DataFrame:
        paths = self._paths(part.folder for part in parts)
        reader = self.spark.read.schema(
            f"{self.spec.schema}, {COMMIT_NO} bigint, {_ATTEMPT} string"
        )
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins against it.
            return reader.load([], self.spec.file_format).drop(_ATTEMPT).limit(0)
        return reader.load(paths, self.spec.file_format, basePath=self._root.path).drop(
            _ATTEMPT
        )

    def _has_versions(self, parts: list[Part]) -> bool:
        """Return whether a partition may contain multiple versions of a key."""
        deduplicated_tags = (
            (CURRENT, "") if self.spec.newest_by == COMMIT_NO else (CURRENT,)
        )
        return bool(self.spec.key) and (
            len(parts) > 1 or parts[0].tag not in deduplicated_tags
        )

    def _current(
        self,
        partitions: Iterable[list[Part]],
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, shuffling only the partitions that may need deduplication."""

        def scan_filtered(parts: list[Part]) -> DataFrame:
            df = self._scan(parts) if where is None else self._scan(parts).filter(where)
            if matching is None:
                return df
            return df.join(
                matching,
                [df[key].eqNullSafe(matching[key]) for key in matching.columns],
                "left_semi",
            )

        single_version_parts, multi_version_parts = [], []
        for parts in partitions:
            (
                multi_version_parts
                if self._has_versions(parts)
                else single_version_parts
            ).extend(parts)
        current_df = scan_filtered(single_version_parts)
        if multi_version_parts:
            current_df = current_df.unionByName(
                self._newest(scan_filtered(multi_version_parts))
            )
        return current_df.drop(COMMIT_NO)

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.spec.key:
            return df
        key_cols = list(dict.fromkeys([*self.spec.partition_by, *self.spec.key]))
        return get_latest_per_key(df, key_cols, [self.spec.newest_by])


def _commit_path(commit_no: int, attempt_id: str) -> str:
    return f"{COMMIT_NO}={commit_no}/{_ATTEMPT}={attempt_id}"


def _parse_partition_values(partition: str) -> dict[str, str]:
    return {
        column: unquote(value)
        for column, value in (
            segment.split("=") for segment in partition.split("/")[1:]
        )
    }


def _filter_partitions(
    state: State, partitions: PartitionFilter | None
) -> dict[str, list[Part]]:
    return {
        name: parts
        for name, parts in state.live.items()
        if partitions is None or partitions(_parse_partition_values(name))
    }


def _select_parts_to_compact(state: State) -> dict[str, list[Part]]:
    """Select the parts that are due for compaction in each partition.

    Inactive partitions are compacted fully. For active ones, select the new batches and each preceding part that
    holds no more batches than those selected so far.
    """
    parts_to_compact = {}
    for partition, parts in state.live.items():
        if len(parts) > 1 and state.records - parts[-1].number > _COMMITS_UNTIL_CLOSED:
            parts_to_compact[partition] = parts
        elif sum(part.batches == 1 for part in parts) >= _BATCHES_PER_COMPACTION:
            start = next(index for index, part in enumerate(parts) if part.batches == 1)
            while start and parts[start - 1].batches <= sum(
                part.batches for part in parts[start:]
            ):
                start -= 1
            parts_to_compact[partition] = parts[start:]
    return parts_to_compact
