"""Parquet tables with crash-safe replace, append and merge operations.

Files are never overwritten or deleted, so writes do not affect concurrent readers and a failed job leaves the
table unchanged. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from crosstally.functions.columns import literal
from crosstally.operators.keyed import join_null_safe, latest_per_key, union_all
from crosstally.session import empty_df, staged
from crosstally.sources import schemas
from crosstally.sources.filesystem import Folder

# Commit markers are sharded into folders of 100, and the active versions are always in the last two shards.
# Only those are listed, so the cost of opening a table does not grow with its commit history.
_MARKERS_PER_FOLDER = 100

_VERSION_NAME_PATTERN = re.compile(r"\d{9}-(full|changes|compacted)-\w+-\w+")
_RANGE, _LAYOUT_NOTE = "key_range", "_layout.json"


class Version(NamedTuple):
    """The components of a version's folder name. ``attempt`` isolates a retry from the output of a failed write."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return "-".join(self)


class PartitionLayout(NamedTuple):
    """The partitioning of a full version: its partition expression and the folder of each partition."""

    key_range: str | None
    folders: dict[str, str]


def id_range_partition_expr(
    column: str, width: int = 2**20, num_partitions: int = 1024
) -> str:
    """Return a SQL expression that assigns ranges of ``width`` IDs to partitions round-robin.

    A batch of recent IDs touches only a few partitions.
    """
    return f"pmod(coalesce({column}, 0) DIV {width}, {num_partitions})"


def hash_partition_expr(column: str, num_partitions: int = 16) -> str:
    """Return a hash partitioning expression, for keys whose sort order is unrelated to when they are updated."""
    return f"pmod(xxhash64({column}), {num_partitions})"


def _digest(label: str | None) -> str:
    return hashlib.sha256(label.encode()).hexdigest()[:16] if label else "0"


class VersionedFolder:
    """Stores each write in a new subfolder, which becomes visible once it has a marker under ``_committed``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def commit(
        self,
        write_fn: Callable[[str], None],
        kind: str = "full",
        label: str | None = None,
    ) -> str:
        """Write a new folder with ``write_fn``, commit it as the latest version and return its path."""
        next_number = (
            max((int(version.number) for version in self._versions()), default=0) + 1
        )
        version = Version(
            f"{next_number:09d}", kind, _digest(label), uuid.uuid4().hex[:8]
        )
        write_fn(self._path(version))
        if label:
            (self.folder / "_labels" / version.label / version.name).create()
        return self.confirm(version.name)

    def confirm(self, name: str) -> str:
        """Mark a written version as committed and return its path. Idempotent and safe to call from any process."""
        version = Version(*name.split("-"))
        self._marker(version).create()
        return self._path(version)

    def labelled(self, label: str | None) -> Version | None:
        """Return the version committed with ``label``, regardless of its age, or None if there is none."""
        attempts = (self.folder / "_labels" / _digest(label)).names() if label else []
        versions = (Version(*name.split("-")) for name in attempts)
        return next(
            (version for version in versions if self._marker(version).exists()), None
        )

    def exists(self) -> bool:
        return bool(self._versions())

    def location(self) -> str:
        """Return the path of the latest version."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return self._path(versions[-1])

    def expired(self) -> list[str]:
        """List unreferenced version folders for retention cleanup. Call only while no job is writing."""
        active_names = {version.name for version in self._live()}
        version_names = filter(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        return [
            (self.folder / name).path
            for name in version_names
            if name not in active_names
        ]

    def _versions(self) -> list[Version]:
        markers = self.folder / "_committed"
        return [
            Version(*name.split("-"))
            for shard in markers.names()[-2:]
            for name in (markers / shard).names()
        ]

    def _live(self) -> list[Version]:
        """Return the latest full version and the change sets committed after it."""
        versions = self._versions()
        base_index = max(
            (i for i, version in enumerate(versions) if version.kind != "changes"),
            default=0,
        )
        return versions[base_index:]

    def _marker(self, version: Version) -> Folder:
        return (
            self.folder
            / "_committed"
            / f"{int(version.number) // _MARKERS_PER_FOLDER:07d}"
            / version.name
        )

    def _path(self, version: Version) -> str:
        return (self.folder / version.name).path


class VersionedTable(VersionedFolder):
    """A table that is fully replaced on each write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return a DataFrame that reads the new version."""
        path = self.commit(
            partial(df.write.parquet, partitionBy=list(partition_by) or None)
        )
        return self._load(path, df.schema)

    def read(self) -> DataFrame:
        return self._load(self.location(), self.schema)

    def _load(self, path: str, schema: str | StructType | None) -> DataFrame:
        return self.spark.read.load(path, "parquet", schema)


class KeyedTable(VersionedFolder):
    """A merge-on-read table that supports upserts and deletes by key, including null keys.

    A merge writes only the changed rows. Reads apply these change sets to the latest full version, and every
    ``compact_after`` merges they are compacted into a new one. If ``key_range`` is set to an expression over the key,
    such as one from ``id_range_partition_expr``, full versions are partitioned by it and sorted by key within each
    file. Lookups then read only the matching partitions, and compaction rewrites only those that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        key_range: str | None = None,
        compact_after: int = 16,
    ) -> None:
        if not 0 < compact_after <= _MARKERS_PER_FOLDER // 2:
            raise ValueError(f"compact after 1 to {_MARKERS_PER_FOLDER // 2} merges")
        super().__init__(spark, path)
        self.schema = schema
        self.columns = schemas.names(schema)
        self.keys = list(keys)
        self.key_range = key_range
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        active_versions = self._live()
        if not active_versions:
            return empty_df(self.spark, self.schema)
        return self._overlaid(
            self._load(self._layout(active_versions[0]).folders.values()),
            active_versions[1:],
        )

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows that match ``wanted``, whose columns must be the full key or a prefix of it."""
        active_versions = self._live()
        if not active_versions:
            return empty_df(self.spark, self.schema)
        layout = self._layout(active_versions[0])
        partitions, key_filter = (
            self._reach(layout, wanted)
            if len(layout.folders) > 1
            else (layout.folders, lit(True))
        )
        base_df = self._load(
            folder for name, folder in layout.folders.items() if name in partitions
        )
        candidates_df = union_all(
            [_to_change_set(base_df), *map(self._written, active_versions[1:])]
        ).filter(key_filter)
        return self._resolved(
            join_null_safe(candidates_df, wanted.distinct(), wanted.columns, "semi"),
            len(active_versions),
        )

    def writes(self) -> Iterator[Version]:
        """Yield the versions created by merges and replacements, newest first. Older ones are listed lazily."""
        markers = self.folder / "_committed"
        for shard in reversed(markers.names()):
            versions = (
                Version(*name.split("-"))
                for name in reversed((markers / shard).names())
            )
            yield from (version for version in versions if version.kind != "compacted")

    def changed_by(self, version: Version) -> DataFrame:
        """Return the rows written in ``version``, with the ``_version`` and ``_deleted`` metadata columns."""
        if version.kind == "changes":
            return self._written(version)
        return _to_change_set(
            self._load(self._layout(version).folders.values()), int(version.number)
        )

    def feed(self, after: int = 0) -> DataFrame:
        """Return the change feed since ``after``, the last ``_version`` a consumer processed. No other rows are read.

        A replacement emits all of its rows. Retain expired folders until every consumer has processed them.
        """
        new_versions = takewhile(
            lambda version: int(version.number) > after, self.writes()
        )
        return union_all(
            [
                _to_change_set(empty_df(self.spark, self.schema)),
                *map(self.changed_by, new_versions),
            ]
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self.commit(partial(self._write_full, df, {}), label=label)

    def merge(
        self, df: DataFrame, delete: Column | None = None, label: str | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows that match ``delete`` delete their key instead.

        The merge is skipped if ``label`` has already been committed, which makes replays idempotent.
        """
        if self.labelled(label):
            return
        changes_df = df.withColumn(
            "_deleted", lit(False) if delete is None else delete.eqNullSafe(True)
        )
        typed_df = changes_df.selectExpr(*schemas.cast_exprs(self.schema), "_deleted")
        active_versions = self._live()
        if len(active_versions) > self.compact_after:
            self.compact()
        if active_versions:
            self.commit(typed_df.write.parquet, "changes", label)
        else:
            self.replace(typed_df.filter("NOT _deleted").drop("_deleted"), label)

    def merge_latest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert the latest row per key, ranking both existing and incoming rows by ``order_by``.

        The result is unaffected by out-of-order or duplicate batches.
        """
        sort_columns = [
            *order_by,
            *(name for name in self.columns if name not in {*self.keys, *order_by}),
        ]
        incoming_df = df.select(self.columns).withColumn("_stored", lit(False))
        if not self.exists():
            self.merge(latest_per_key(incoming_df, self.keys, sort_columns))
            return
        with staged(df.select(self.keys), "keys") as keys_df:
            existing_df = self.look_up(keys_df).withColumn("_stored", lit(True))
            latest_df = latest_per_key(
                existing_df.unionByName(incoming_df),
                self.keys,
                [*sort_columns, "_stored"],
            )
            self.merge(latest_df.filter("NOT _stored"))

    def compact(self) -> None:
        """Compact the change sets into the affected partitions. Unchanged partitions reuse their existing files."""
        active_versions = self._live()
        if len(active_versions) < 2:
            return
        layout, unchanged_folders = self._layout(active_versions[0]), {}
        if self.key_range and layout.key_range == self.key_range:
            changed_partitions, _ = self._reach(
                layout, union_all(map(self._written, active_versions[1:]))
            )
            unchanged_folders = {
                name: folder
                for name, folder in layout.folders.items()
                if name not in changed_partitions
            }
        base_df = self._load(
            folder
            for name, folder in layout.folders.items()
            if name not in unchanged_folders
        )
        self.commit(
            partial(
                self._write_full,
                self._overlaid(base_df, active_versions[1:]),
                unchanged_folders,
            ),
            "compacted",
        )

    def expired(self) -> list[str]:
        """List unreferenced folders. For an old version that is still partly in use, list only its unused partitions."""
        active_paths = {
            (self.folder / folder).path
            for base in self._live()[:1]
            for folder in self._layout(base).folders.values()
        }
        parent_paths = {path.rpartition("/")[0] for path in active_paths}
        expired_paths = super().expired()
        partition_paths = [
            f"{path}/{name}"
            for path in expired_paths
            if path in parent_paths
            for name in self._ranges_in(path)
        ]
        return [
            path
            for path in expired_paths + partition_paths
            if path not in parent_paths | active_paths
        ]

    def _write_full(
        self, df: DataFrame, unchanged_folders: dict[str, str], path: str
    ) -> None:
        if self.key_range is None:
            df.write.parquet(path)
            return
        partitioned_df = df.withColumn(_RANGE, expr(self.key_range)).hint(
            "rebalance", _RANGE
        )
        partitioned_df.sortWithinPartitions(_RANGE, *self.keys).write.parquet(
            path, partitionBy=_RANGE
        )
        new_folders = {
            name: f"{path.rpartition('/')[2]}/{name}" for name in self._ranges_in(path)
        }
        Folder(self.spark, path).write_note(
            _LAYOUT_NOTE,
            json.dumps(
                PartitionLayout(self.key_range, unchanged_folders | new_folders)
            ),
        )

    def _ranges_in(self, path: str) -> list[str]:
        return [
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{_RANGE}=")
        ]

    def _layout(self, base_version: Version) -> PartitionLayout:
        layout_json = (self.folder / base_version.name).read_note(_LAYOUT_NOTE)
        return (
            PartitionLayout(*json.loads(layout_json))
            if layout_json
            else PartitionLayout(None, {"": base_version.name})
        )

    def _reach(self, layout: PartitionLayout, df: DataFrame) -> tuple[set[str], Column]:
        """Return the partitions ``df`` maps to, and a min/max filter on the leading key for row group skipping."""
        leading_key = col(self.keys[0])
        partition_ids, min_key, max_key = df.agg(
            collect_set(expr(layout.key_range)), F.min(leading_key), F.max(leading_key)
        ).first()
        key_filter = leading_key.isNull() | leading_key.between(
            literal(min_key), literal(max_key)
        )
        return {
            f"{_RANGE}={partition_id}" for partition_id in partition_ids
        }, key_filter

    def _load(self, folders: Iterable[str]) -> DataFrame:
        paths = [(self.folder / folder).path for folder in folders]
        return (
            self.spark.read.load(paths, "parquet", self.schema)
            if paths
            else empty_df(self.spark, self.schema)
        )

    def _written(self, version: Version) -> DataFrame:
        df = self.spark.read.load(
            self._path(version), "parquet", f"{self.schema}, _deleted boolean"
        )
        return df.withColumn("_version", lit(int(version.number)))

    def _overlaid(
        self, base_df: DataFrame, change_sets: Sequence[Version]
    ) -> DataFrame:
        if not change_sets:
            return base_df
        changes_df = union_all(map(self._written, change_sets))
        unchanged_df = join_null_safe(
            base_df, changes_df.select(self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(self._resolved(changes_df, len(change_sets)))

    def _resolved(self, changes_df: DataFrame, num_versions: int) -> DataFrame:
        latest_df = (
            latest_per_key(changes_df, self.keys, ["_version"])
            if num_versions > 1
            else changes_df
        )
        return latest_df.filter("NOT _deleted").select(self.columns)


def _to_change_set(base_df: DataFrame, version: int = 0) -> DataFrame:
    return base_df.selectExpr("*", "false AS _deleted", f"{version} AS _version")


class AppendOnlyTable:
    """An unversioned, append-only Parquet table. Columns missing from older files read as null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = schemas.names(schema)
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(self.columns)
        )

    def append(self, df: DataFrame) -> None:
        df.select(self.columns).write.parquet(
            self.folder.path, "append", self.partition_by or None
        )

    def append_new(self, df: DataFrame) -> None:
        """Append only rows whose key is not already stored. This also completes an interrupted append."""
        self.append(df.join(self.read(), self.keys, "anti"))
