"""Stored tables bucketed by a key, so joins and aggregations on that key avoid a shuffle."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.columns import to_sql_literal
from crosstally.operators.keyed import join_null_safe
from crosstally.sources.filesystem import Folder
from crosstally.sources.stored import VersionedTable

_BUCKET_METADATA_FILE = "_buckets.json"


class BucketSpec(NamedTuple):
    """Bucketing settings. One task reads a whole bucket, so choose ``count`` for a few hundred megabytes per bucket.

    Keys with more than ``largest_key`` rows would skew their bucket, so their rows are stored separately, unbucketed.
    """

    count: int
    largest_key: int = 1_000_000


class SkewSplit(NamedTuple):
    """A table split into rows with non-skewed (``ordinary``) and skewed (``large``) keys. No key is in both parts."""

    ordinary: DataFrame
    large: DataFrame | None = None
    large_keys: DataFrame | None = None

    def each(self) -> list[DataFrame]:
        return [part for part in (self.ordinary, self.large) if part is not None]


class BucketedTable(VersionedTable):
    """A versioned table, bucketed and sorted by ``key`` if ``buckets`` is set. Readers detect each version's layout."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: BucketSpec | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key, self.buckets = key, buckets

    def replace(self, df: DataFrame) -> DataFrame:
        if self.buckets is None:
            return super().replace(df)
        self.commit(partial(self._write, df))
        return self.read()

    def is_bucketed(self) -> bool:
        """Return whether the current version is bucketed, regardless of which job wrote it."""
        return bool(
            Folder(self.spark, self.location()).read_note(_BUCKET_METADATA_FILE)
        )

    def folders(self) -> list[Folder]:
        """Return the folders of plain Parquet files that make up the current version."""
        version_dir = Folder(self.spark, self.location())
        metadata_json = version_dir.read_note(_BUCKET_METADATA_FILE)
        return (
            [version_dir / name for name in json.loads(metadata_json)["parts"]]
            if metadata_json
            else [version_dir]
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            [folder.path for folder in self.folders()], "parquet", self.schema
        )

    def parts(self) -> SkewSplit:
        """Read the current version as a ``SkewSplit``, exposing any bucketing of the non-skewed part to Spark."""
        version_dir = Folder(self.spark, self.location())
        if not (metadata_json := version_dir.read_note(_BUCKET_METADATA_FILE)):
            return SkewSplit(self._load(version_dir.path, self.schema))
        layout = json.loads(metadata_json)
        with self._table_name() as table_name:
            self.spark.sql(f"""CREATE TABLE {table_name} ({self.schema}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {layout["buckets"]} BUCKETS
                LOCATION {to_sql_literal((version_dir / "ordinary").absolute())}""")
            bucketed_df = self.spark.table(table_name)
        if "large" not in layout["parts"]:
            return SkewSplit(bucketed_df)
        skewed_dir, keys_dir = (version_dir / name for name in ("large", "large_keys"))
        return SkewSplit(
            bucketed_df,
            self._load(skewed_dir.path, self.schema),
            self._load(keys_dir.path, bucketed_df[[self.key]].schema),
        )

    def _write(self, df: DataFrame, path: str) -> None:
        version_dir, (num_buckets, skew_threshold) = (
            Folder(self.spark, path),
            self.buckets,
        )
        detected_keys_df = (
            df.groupBy(self.key)
            .agg(F.count("*").alias("_rows"))
            .filter(f"_rows > {skew_threshold}")
            .select(self.key)
        )
        detected_keys_df.write.parquet((version_dir / "large_keys").path)
        skewed_keys_df = self._load(
            (version_dir / "large_keys").path, detected_keys_df.schema
        )
        parts = ["ordinary"]
        if not skewed_keys_df.isEmpty():
            join_null_safe(df, skewed_keys_df, [self.key], "semi").hint(
                "rebalance"
            ).write.parquet(f"{path}/large")
            df = join_null_safe(df, skewed_keys_df, [self.key], "anti")
            parts = [*parts, "large"]
        with self._table_name() as table_name:
            writer = (
                df.repartition(num_buckets, self.key)
                .write.bucketBy(num_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(
                table_name, "parquet", path=(version_dir / "ordinary").absolute()
            )
        # An empty DataFrame writes no bucket files, but schema inference needs at least one file.
        if not any(
            name.endswith(".parquet") for name in (version_dir / "ordinary").names()
        ):
            df.limit(0).write.parquet(f"{path}/empty")
            parts[0] = "empty"
        version_dir.write_note(
            _BUCKET_METADATA_FILE, json.dumps({"buckets": num_buckets, "parts": parts})
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table_name = f"crosstally_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def pair_splits_for_join(
    left: SkewSplit, right: SkewSplit, key: str
) -> list[tuple[DataFrame, DataFrame]]:
    """Pair the parts so their inner joins on ``key`` union to the tables' join. Each key is joined in only one pair."""
    pairs = [(left.ordinary, right.ordinary)]
    if right.large is not None:
        pairs += [
            (part.join(right.large_keys, key, "semi"), right.large)
            for part in left.each()
        ]
    if left.large is not None:
        pairs.append((left.large, right.ordinary.join(left.large_keys, key, "semi")))
    return pairs
