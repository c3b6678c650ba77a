"""Register views and tables in a Spark catalog namespace, visible to every session that shares the catalog."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from crosstally.functions.columns import to_sql_literal
from crosstally.sources.filesystem import Folder

_OWNER_PROPERTY = "crosstally.owner"


class NameConflictError(RuntimeError):
    """Raised when the namespace already has a table or view with the same name and a different owner."""


class Namespace:
    """A catalog namespace that tags its tables and views with ``owner`` to avoid replacing those of other owners."""

    def __init__(self, spark: SparkSession, name: str, owner: str) -> None:
        if not re.fullmatch(r"\w+(\.\w+)*", name):
            raise ValueError(f"a namespace is plain names joined by dots, not {name!r}")
        self.spark = spark
        self.name = name
        self.owner = owner
        self._properties = (
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {to_sql_literal(owner)})"
        )

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.name)

    def reserve(self, names: Iterable[str]) -> None:
        """Create the namespace if needed, and raise unless every name is unused or belongs to this owner."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")
        for qualified_name in (f"{self.name}.{name}" for name in names):
            if self.spark.catalog.tableExists(qualified_name):
                if (
                    dict(
                        self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
                    ).get(_OWNER_PROPERTY)
                    != self.owner
                ):
                    raise NameConflictError(
                        f"{qualified_name} exists and does not belong to {self.owner}"
                    )

    def define_view(self, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}.{name} {self._properties} AS {query}"
        )

    def point_table(self, name: str, schema: str, folder: Folder) -> None:
        """Create an external Parquet table or atomically update its location. No files are moved or deleted."""
        table = f"{self.name}.{name}"
        location_clause = f"LOCATION {to_sql_literal(folder.absolute())}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {location_clause} {self._properties}"
        )
        self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
