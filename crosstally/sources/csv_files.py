"""Two CSV dialects: a lossless one, and one that BI tools can read with default settings."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SHARED_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. Nulls are empty fields; empty strings are ``""`` if ``keeps_empty_text``, otherwise null."""

    timestamp_format: str
    keeps_empty_text: bool
    # Multiline CSV files are not splittable, so keep each file small enough for a single task.
    rows_per_file: int = 1_000_000

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as CSV to a new folder. Fails if the path already exists."""
        df.write.options(
            **_SHARED_OPTIONS,
            timestampNTZFormat=self.timestamp_format,
            emptyValue='""' if self.keeps_empty_text else "",
            maxRecordsPerFile=self.rows_per_file,
        ).csv(path)

    def read(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> DataFrame:
        # Spark reads an unquoted empty field as nullValue and converts every field equal to nullValue to null.
        # A sentinel that never occurs in the data therefore preserves all strings, including empty ones.
        return spark.read.options(
            **_SHARED_OPTIONS,
            timestampNTZFormat=self.timestamp_format,
            nullValue=uuid.uuid4().hex if self.keeps_empty_text else "",
            multiLine=True,
            mode="FAILFAST",
        ).csv(path, schema)


LOSSLESS = CsvDialect("yyyy-MM-dd HH:mm:ss.SSSSSS", keeps_empty_text=True)
BI_DIALECT = CsvDialect("yyyy-MM-dd HH:mm:ss", keeps_empty_text=False)
