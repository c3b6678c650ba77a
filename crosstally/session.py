"""Spark session setup, shared scratch storage, and DataFrame caching and materialization helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of runs, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single run or micro-batch compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("crosstally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder accessible to all executors. It is deleted when the application exits."""
    folder = _unique_scratch_path(spark, purpose)
    folder.create_temporary()
    return folder.path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    The copy survives executor loss, and its size on disk lets Spark decide whether to broadcast it.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy on context exit so long-running jobs do not accumulate files."""
    with _unique_scratch_path(rows.sparkSession, purpose).for_a_while() as folder:
        yield _write_and_read_back(rows, folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on context exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_in_memory(
    rows: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly collect a DataFrame into a local relation. Use only when a parameter bounds the result size.

    The target session becomes the active session. A streaming micro-batch belongs to a cloned
    session, so in that case pass the application's session as ``spark``.
    """
    return (spark or rows.sparkSession).createDataFrame(rows.toArrow(), rows.schema)


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return a single-row DataFrame of the given expressions, like a ``SELECT`` without ``FROM``."""
    return spark.sql("SELECT 1").select(*columns)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return single_row_df(
        spark, inline(from_json(lit("[]"), f"array<struct<{schema}>>"))
    ).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _unique_scratch_path(spark: SparkSession, purpose: str) -> Folder:
    scratch_root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
            )
        scratch_root = tempfile.gettempdir()
    return Folder(spark, scratch_root) / f"crosstally-{purpose}-{uuid.uuid4().hex}"


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
