"""The append-only store of check results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from crosstally.functions.columns import literal, month_start, to_naive_utc
from crosstally.operators.keyed import skew_aware_join
from crosstally.session import empty_df, single_row_df
from crosstally.sources import schemas
from crosstally.sources.filesystem import Folder
from crosstally.sources.stored import (
    AppendOnlyTable,
    KeyedTable,
    VersionedFolder,
    hash_partition_expr,
)

TRIGGERS = ("data_load", "code_change")
RESULT_KEY = ["run_id", "check_type", "table_pair", "metric"]
COLUMNS = schemas.names(schemas.HISTORY)

_STORAGE_SCHEMA = f"{schemas.HISTORY}, run_month date"
# The name is fixed so that concurrent writers initializing the history create the same first generation.
_FIRST_GENERATION = "000000001-full-0-first"
_APPENDS = "_log/appends"
_INDEX = "_index"
_SUCCESSOR = "_successor"
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#run_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
# Maximum number of run IDs to push down to the scan as an IN filter, which can use the Bloom filters.
_MAX_LISTED_RUNS = 1_000


class HistoryConflict(RuntimeError):
    """Raised when a write conflicts with a concurrent commit. Nothing is committed, so it is safe to retry."""


class HistoryOffset(NamedTuple):
    """An offset in the append log: the path of a generation and the number of appends committed to it."""

    generation: str
    appends: int


@dataclass(frozen=True)
class Run:
    run_id: str
    environment: str
    trigger_type: str
    run_timestamp: datetime

    @classmethod
    def of(
        cls,
        environment: str,
        trigger_type: str,
        scheduled_at: datetime | None = None,
        subject: str = "",
    ) -> Run:
        """Create a run for ``subject`` at the scheduled time, which defaults to now.

        The ID is deterministic, so a restart with the same scheduled time gets the same run ID.
        """
        if trigger_type not in TRIGGERS:
            raise ValueError(f"unknown trigger {trigger_type!r}; use one of {TRIGGERS}")
        run_timestamp = to_naive_utc(scheduled_at or datetime.now(UTC))
        run_id = uuid.uuid5(
            uuid.NAMESPACE_URL,
            f"{subject}|{environment}|{trigger_type}|{run_timestamp}",
        )
        return cls(str(run_id), environment, trigger_type, run_timestamp)

    def stamp(self, results_df: DataFrame) -> DataFrame:
        """Prepend the four run metadata columns to the check results."""
        return results_df.select(
            *(literal(value).alias(name) for name, value in vars(self).items()), "*"
        )


class History:
    """Check results stored as Parquet, partitioned by month and sorted by timestamp within each file.

    Writes use optimistic concurrency control. Each writer stages its data in a private folder and commits by renaming
    it to the next append number, so appends are atomic and a crashed writer blocks no one. If that number is taken,
    the writer retries with the next one, unless the competing append contains results for one of the same runs.

    Files that predate the verdict columns are not migrated; those columns read as null.
    Truncating or compacting the store creates a new generation and leaves the previous generation's files in place.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.generations = VersionedFolder(spark, path)

    def location(self) -> str:
        """Return the path of the current generation, creating the first one if needed."""
        if not self.generations.exists():
            (self.generations.folder / _FIRST_GENERATION).create()
            self.generations.confirm(_FIRST_GENERATION)
        return self.generations.location()

    def position(self) -> HistoryOffset:
        """Return the latest offset. Get it before reading rows that a write depends on, and pass it to that write."""
        generation = self.location()
        latest_offset = HistoryOffset(
            generation, (Folder(self.spark, generation) / _APPENDS).count()
        )
        if successor := self._entry(latest_offset).read_note(_SUCCESSOR):
            self.generations.confirm(successor)
            return self.position()
        return latest_offset

    def read(
        self, since: datetime | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the stored results. Filtering by ``since`` or ``days`` prunes the other month partitions."""
        if not self.generations.exists():
            return empty_df(self.spark, schemas.HISTORY)
        generation = self.generations.location()
        df = self._rows(generation).union(self._rows(f"{generation}/{_APPENDS}"))
        if since is not None:
            start = literal(since)
            df = df.filter(
                (col("run_month") >= month_start(start))
                & (col("run_timestamp") >= start)
            )
        if days is not None:
            df = df.filter(
                _date_filter_sql("run_month", {day.replace(day=1) for day in days})
            )
            # A bound on the raw column can be pushed down, so Parquet skips row groups from earlier in the month.
            lower_bound = literal(
                datetime.combine(min(days, default=date.max), time.min)
            )
            df = df.filter(col("run_timestamp") >= lower_bound).filter(
                _date_filter_sql("date(run_timestamp)", days)
            )
        return df.select(COLUMNS)

    def run(self, run_id: str) -> DataFrame:
        """Return the results for ``run_id`` across all dates, or an empty DataFrame if the ID is unknown."""
        return self._holding(
            single_row_df(self.spark, lit(run_id).alias("run_id"))
        ).filter(col("run_id") == run_id)

    def runs(self, wanted: DataFrame) -> DataFrame:
        """Return the results whose ``run_id`` appears in ``wanted``."""
        run_ids_df = wanted.select("run_id").distinct()
        run_ids = [
            run_id for (run_id,) in run_ids_df.limit(_MAX_LISTED_RUNS + 1).collect()
        ]
        if len(run_ids) > _MAX_LISTED_RUNS:
            return skew_aware_join(
                self._holding(run_ids_df), run_ids_df, "run_id", "semi"
            )
        return self._holding(run_ids_df).filter(col("run_id").isin(run_ids))

    def append(self, df: DataFrame, read_offset: HistoryOffset | None = None) -> None:
        """Append rows atomically, without deduplication. The verdict columns are optional.

        Raises ``HistoryConflict`` if another job has committed results for any of the same runs since ``read_offset``,
        which defaults to the latest offset at the start of this call.
        """
        generation, appends = read_offset or self.position()
        with self._own_folder() as staging:
            self._write(df, staging.path)
            while _list_month_partitions(staging) and not self._claim(
                staging, next_offset := HistoryOffset(generation, appends + 1)
            ):
                committed, appends = self._entry(next_offset), appends + 1
                if successor := committed.read_note(_SUCCESSOR):
                    generation, appends = self.generations.confirm(successor), 0
                elif _list_month_partitions(staging) & _list_month_partitions(
                    committed
                ):
                    self._require_other_runs(staging, committed)

    def append_new(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Append only results that are not already stored. Pass the run dates of ``df`` as ``days``, if known.

        Duplicates share a run timestamp, so only those dates are scanned.
        """
        read_offset = self.position()
        existing_df = self.read(days=collect_run_dates(df) if days is None else days)
        self.append(
            skew_aware_join(
                df, existing_df.select(RESULT_KEY).distinct(), RESULT_KEY, "anti"
            ),
            read_offset,
        )

    def results_of(self, run: Run) -> DataFrame:
        """Return the results of one run. Both the date and run ID filters are pushed down to the scan."""
        return self.read(days=[run.run_timestamp.date()]).filter(
            col("run_id") == run.run_id
        )

    def record(self, run: Run, results_df: DataFrame) -> DataFrame:
        """Append a run's results, skipping any that an earlier attempt wrote, and return its stored results."""
        read_offset = self.position()
        self.append(
            run.stamp(results_df).join(self.results_of(run), RESULT_KEY, "anti"),
            read_offset,
        )
        return self.results_of(run)

    def start_over(self, read_offset: HistoryOffset | None = None) -> None:
        """Truncate the store. Raises ``HistoryConflict`` if results were appended since ``read_offset``."""
        self._open_generation(
            lambda path: Folder(self.spark, path).create(),
            read_offset or self.position(),
        )

    def compact(self) -> None:
        """Compact the store into large files and build an index from run ID to files.

        Every run adds a small file, which slows reads over time. Compaction fails if there is a concurrent append.
        """
        read_offset, df = self.position(), self.read()

        def write_compacted(path: str) -> None:
            self._write(df, path)
            compacted_df = self.spark.read.load(path, "parquet", _STORAGE_SCHEMA)
            index_df = compacted_df.selectExpr(
                "run_id", "substring_index(_metadata.file_path, '/', -2) AS file"
            )
            self._index(
                path, ranges=min(len(compacted_df.inputFiles()) // 16 + 1, 1024)
            ).replace(index_df.distinct())

        self._open_generation(write_compacted, read_offset)

    def _open_generation(
        self, write_fn: Callable[[str], None], read_offset: HistoryOffset
    ) -> None:
        """Create a new generation and seal the old one with a final log entry that points to it.

        Any job that finds this entry finishes committing the new generation and switches to it.
        """

        def write_and_seal(path: str) -> None:
            write_fn(path)
            with self._own_folder() as final_entry:
                final_entry.write_note(_SUCCESSOR, path.rpartition("/")[2])
                if not self._claim(
                    final_entry,
                    HistoryOffset(read_offset.generation, read_offset.appends + 1),
                ):
                    raise HistoryConflict(
                        "results were added or rewritten in the meantime; the history stays as it is"
                    )

        self.generations.commit(write_and_seal)

    def _holding(self, wanted: DataFrame) -> DataFrame:
        """Read the files that may contain the requested runs: index matches plus all appends since compaction."""
        if (
            not self.generations.exists()
            or not (index := self._index(generation := self.location())).exists()
        ):
            return self.read()
        files = [
            f"{generation}/{name}"
            for (name,) in index.look_up(wanted).select("file").distinct().collect()
        ]
        appended_df = self._rows(f"{generation}/{_APPENDS}").select(COLUMNS)
        return (
            appended_df.union(self.spark.read.load(files, "parquet", schemas.HISTORY))
            if files
            else appended_df
        )

    def _require_other_runs(self, staging: Folder, committed: Folder) -> None:
        staged_runs_df, committed_runs_df = (
            self._rows(folder.path).select("run_id").distinct()
            for folder in (staging, committed)
        )
        if conflict := staged_runs_df.join(committed_runs_df, "run_id").first():
            raise HistoryConflict(
                f"another job stored run {conflict.run_id} in the meantime, in {committed.path}"
            )

    def _own_folder(self) -> AbstractContextManager[Folder]:
        return (
            self.generations.folder / "_unfinished" / f"_{uuid.uuid4().hex}"
        ).for_a_while()

    def _claim(self, staging: Folder, offset: HistoryOffset) -> bool:
        (Folder(self.spark, offset.generation) / _APPENDS).create()
        return staging.claim(self._entry(offset))

    def _entry(self, offset: HistoryOffset) -> Folder:
        return (
            Folder(self.spark, offset.generation)
            / _APPENDS
            / f"append={offset.appends:09d}"
        )

    def _write(self, df: DataFrame, path: str) -> None:
        verdict_types = schemas.column_types(schemas.VERDICT)
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in verdict_types.items()
            if name not in df.columns
        }
        with_month_df = df.withColumns(missing_columns).select(
            *COLUMNS, month_start("run_timestamp").alias("run_month")
        )
        # Rebalance so that a small month is written as one file and a large month is split across many tasks.
        sorted_df = with_month_df.hint("rebalance", "run_month").sortWithinPartitions(
            "run_month", "run_timestamp"
        )
        sorted_df.write.options(**_BLOOM_FILTER_OPTIONS).parquet(
            path, "append", "run_month"
        )

    def _rows(self, path: str) -> DataFrame:
        return AppendOnlyTable(self.spark, path, _STORAGE_SCHEMA, RESULT_KEY).read()

    def _index(self, generation: str, ranges: int = 1) -> KeyedTable:
        path = f"{generation}/{_INDEX}"
        keys = ["run_id", "file"]
        return KeyedTable(
            self.spark,
            path,
            "run_id string, file string",
            keys,
            hash_partition_expr("run_id", ranges),
        )


def collect_run_dates(results_df: DataFrame) -> list[date]:
    """Collect the distinct run dates to the driver. The list is small, with at most one entry per calendar day."""
    return [
        day
        for (day,) in results_df.select(to_date("run_timestamp")).distinct().collect()
    ]


def _list_month_partitions(folder: Folder) -> set[str]:
    return {name for name in folder.names() if name.startswith("run_month=")}


def _date_filter_sql(expression: str, days: Collection[date]) -> str:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return f"{expression} IN ({date_literals})" if days else "false"
