"""Readers for Parquet tables, Spark catalog tables, text files and file streams."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crosstally.session import materialize
from crosstally.sources import schemas
from crosstally.sources.filesystem import Folder


class Tables(Protocol):
    """Looks up a DataFrame by table name, raising ``KeyError`` if missing. A plain dict satisfies this protocol."""

    def __getitem__(self, name: str) -> DataFrame: ...


class ParquetTables:
    """Tables stored at ``<folder>/<name>.parquet``. The schema is inferred unless one is declared."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        declared: Mapping[str, str] = schemas.BY_TABLE,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.declared = declared

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self.declared:
            reader = reader.schema(self.declared[name])
        try:
            return reader.parquet(f"{self.folder}/{name}.parquet")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise KeyError(name) from error
            raise

    def relation(self, name: str) -> str:
        """Return the table's SQL identifier for use in a view definition."""
        return parquet_relation(Folder(self.spark, self.folder) / f"{name}.parquet")


class CatalogTables:
    """The tables and views in one Spark catalog namespace.

    For a database registered as a JDBC catalog, full-table counts and sums are pushed down to the database.
    """

    def __init__(self, spark: SparkSession, namespace: str | None = None) -> None:
        self.spark = spark
        self.prefix = f"{namespace}." if namespace else ""

    def __getitem__(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self.prefix + name):
            raise KeyError(name)
        return self.spark.table(self.prefix + name)

    def relation(self, name: str) -> str:
        """Return the table's SQL identifier for use in a view definition."""
        return self.prefix + name


def parquet_relation(folder: Folder) -> str:
    return "parquet.`" + folder.absolute().replace("`", "``") + "`"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the text files under ``paths`` as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in splits. Lines are numbered within each split, then offset by a running sum of split counts.
    """
    raw_df = spark.read.text(list(paths), recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS id",
        "value AS line_text",
    )
    lines_df = materialize(raw_df, "lines")
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("id").alias("last_id")
    )
    offsets_df = splits_df.withColumn(
        "last_line",
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("split")),
    )
    return lines_df.join(offsets_df, ["file_name", "split"]).selectExpr(
        "file_name", "last_line - (last_id - id) AS line_no", "line_text"
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files arriving under ``input_dir``, including subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
