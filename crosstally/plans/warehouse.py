"""The order warehouse: loaded copies of the source tables and the layers built from them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from crosstally.operators.assertions import Assertion
from crosstally.operators.keyed import union_all
from crosstally.operators.suites import run_assertions
from crosstally.plans import orders
from crosstally.plans.audit import audit
from crosstally.session import run_in_parallel
from crosstally.sources import schemas
from crosstally.sources.bucketed import (
    BucketedTable,
    BucketSpec,
    SkewSplit,
    pair_splits_for_join,
)
from crosstally.sources.files import (
    CatalogTables,
    ParquetTables,
    Tables,
    parquet_relation,
)
from crosstally.sources.filesystem import Folder
from crosstally.sources.namespaces import Namespace
from crosstally.sources.stored import VersionedTable

MODELS = (
    "landing_vbak",
    "landing_vbap",
    "prep_sales_orders",
    "serve_sales_orders",
    "serve_monthly_revenue",
)

_LOADED_SCHEMAS = {"vbak": schemas.HEADERS, "vbap": schemas.LINES}
_SERVED_SCHEMAS = {
    "serve_sales_orders": schemas.SERVED_LINES,
    "serve_monthly_revenue": schemas.MONTHLY_REVENUE,
}


class Warehouse:
    """Provides access to each model in ``MODELS`` as ``warehouse[name]``.

    Landing and prep are computed from the loaded tables on each access, so they reflect later loads.
    The serve tables are materialized and change only on ``build``. If an external system handles
    loading, ``loaded`` supplies its ``loaded_vbak`` and ``loaded_vbap`` tables.

    With ``buckets``, both tables are bucketed by order id on load. This costs one shuffle up front and avoids one
    in every later prep read, build and per-order aggregation, including in other jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        excluded_statuses: Sequence[str] = orders.EXCLUDED_STATUSES,
        loaded: Tables | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.excluded_statuses = excluded_statuses
        self._loaded_elsewhere = loaded
        self._has_views = False
        self._published = Folder(spark, path) / "_published"
        self._served = {
            name: VersionedTable(spark, f"{path}/{name}", schema)
            for name, schema in _SERVED_SCHEMAS.items()
        }
        self._loaded = {
            name: BucketedTable(
                spark, f"{path}/loaded_{name}", schema, "order_id", buckets
            )
            for name, schema in _LOADED_SCHEMAS.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            raise KeyError(name)
        if name in _SERVED_SCHEMAS:
            return self._served[name].read()
        if name == "prep_sales_orders":
            return self._prep(self._orders_in_parts())
        source_name = name.removeprefix("landing_")
        if self._loaded_elsewhere is None:
            return self._loaded[source_name].read()
        return orders.conform_to_schema(
            self._loaded_elsewhere[f"loaded_{source_name}"],
            _LOADED_SCHEMAS[source_name],
        )

    def load(self, source: Tables) -> dict[str, DataFrame]:
        """Overwrite the loaded tables with copies of the source tables and return them keyed by source name."""
        if self._loaded_elsewhere is not None:
            raise ValueError("this warehouse is loaded by another system")

        def load_table(name: str) -> DataFrame:
            return self._loaded[name].replace(
                orders.conform_to_schema(source[name], _LOADED_SCHEMAS[name])
            )

        loaded_tables = run_in_parallel(
            self.spark, *(partial(load_table, name) for name in _LOADED_SCHEMAS)
        )
        self._refresh_views()
        for namespace in self._namespaces():
            self._publish_loads(namespace)
        return dict(zip(_LOADED_SCHEMAS, loaded_tables))

    def build(self) -> None:
        """Rebuild both serve tables."""
        splits = self._orders_in_parts()
        spread = (
            self._loaded_elsewhere is not None or not self._loaded["vbap"].is_bucketed()
        )
        revenue_by_order = union_all(
            orders.order_revenue(*split, self.excluded_statuses, spread)
            for split in splits
        )
        run_in_parallel(
            self.spark,
            partial(
                self._served["serve_sales_orders"].replace,
                orders.serve_sales_orders(self._prep(splits)),
            ),
            partial(
                self._served["serve_monthly_revenue"].replace,
                orders.revenue_by_month(revenue_by_order),
            ),
        )
        self._refresh_views()
        for namespace in self._namespaces():
            self._publish_build(namespace)

    def order_totals(self) -> DataFrame:
        """Return the total ``value`` and number of ``lines`` for each order with lines in the landing layer."""
        return union_all(map(orders.order_totals, self._parts("vbap").each()))

    def layers_to_check(self) -> orders.Layers:
        headers = self["landing_vbak"]
        lines = self["landing_vbap"]
        return orders.layers_to_check(
            headers, lines, self["serve_sales_orders"], self.excluded_statuses
        )

    def run_assertions(
        self, assertions: Sequence[Assertion] = orders.ASSERTIONS
    ) -> DataFrame:
        """Return the failure count for each assertion. Assertions can target any columns of any model."""
        return run_assertions(assertions, self, orders.pairings(self.excluded_statuses))

    def audit(self, tests_dir: str | Path) -> DataFrame:
        """Run the tests defined under ``tests_dir`` and return the failing values."""
        return audit(
            self.spark, self, tests_dir, orders.pairings(self.excluded_statuses)
        )

    def publish(self, namespace: str) -> None:
        """Register the models in a catalog namespace: landing and prep as views, serve as tables.

        Any session sharing the catalog can then read them by name. Later loads and builds from any job keep the entries
        current; a session that has already read a table needs ``REFRESH TABLE`` to see a rebuild. Missing serve
        tables are built first. If any name belongs to another owner, nothing is registered.
        """
        if not isinstance(self._loaded_elsewhere, ParquetTables | CatalogTables | None):
            raise ValueError(
                "a view can follow only loaded tables that are Parquet folders or in the catalog"
            )
        target = Namespace(
            self.spark, namespace, Folder(self.spark, self.path).absolute()
        )
        target.reserve(MODELS)
        if not all(table.exists() for table in self._served.values()):
            self.build()
        self._publish_loads(target)
        self._publish_build(target)
        (self._published / namespace).create()

    def register_views(self) -> None:
        """Register the models as temporary views, refreshed whenever this instance loads or builds."""
        self._has_views = True
        self._refresh_views()

    def _refresh_views(self) -> None:
        for name in MODELS if self._has_views else ():
            # Skip models that do not exist yet; a later load or build creates their views.
            with suppress(FileNotFoundError):
                self[name].createOrReplaceTempView(name)

    def _namespaces(self) -> Iterator[Namespace]:
        """Yield the namespaces this warehouse was published to that exist in this session's catalog."""
        for name in self._published.names():
            namespace = Namespace(
                self.spark, name, Folder(self.spark, self.path).absolute()
            )
            if namespace.exists():
                namespace.reserve(MODELS)
                yield namespace

    def _publish_loads(self, namespace: Namespace) -> None:
        """Define the landing views. They read paths rather than tables so no session caches a stale file listing."""
        for name, schema in _LOADED_SCHEMAS.items():
            if self._loaded_elsewhere is None:
                relations = map(parquet_relation, self._loaded[name].folders())
            else:
                relations = [self._loaded_elsewhere.relation(f"loaded_{name}")]
            selects = (
                f"SELECT {', '.join(schemas.cast_exprs(schema))} FROM {relation}"
                for relation in relations
            )
            namespace.define_view(f"landing_{name}", " UNION ALL ".join(selects))

    def _publish_build(self, namespace: Namespace) -> None:
        landing_views = (f"{namespace.name}.landing_{name}" for name in _LOADED_SCHEMAS)
        namespace.define_view(
            "prep_sales_orders",
            orders.prep_view_sql(*landing_views, self.excluded_statuses),
        )
        for name, table in self._served.items():
            namespace.point_table(
                name, table.schema, Folder(self.spark, table.location())
            )

    def _parts(self, loaded: str) -> SkewSplit:
        return (
            self._loaded[loaded].parts()
            if self._loaded_elsewhere is None
            else SkewSplit(self[f"landing_{loaded}"])
        )

    def _orders_in_parts(self) -> list[tuple[DataFrame, DataFrame]]:
        return pair_splits_for_join(
            self._parts("vbak"), self._parts("vbap"), "order_id"
        )

    def _prep(self, splits: Sequence[tuple[DataFrame, DataFrame]]) -> DataFrame:
        return union_all(
            orders.bucket_aware_prep(*split, self.excluded_statuses) for split in splits
        )


def build_load_report(loaded_tables: dict[str, DataFrame]) -> DataFrame:
    """Return each loaded table's row count, distinct order count and, where present, total net value."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        amount = (
            "net_value" if "net_value" in df.columns else "CAST(NULL AS decimal(15,2))"
        )
        return df.agg(
            lit(name).alias("table_name"),
            expr("count(*) AS rows_loaded"),
            expr("count(DISTINCT order_id) AS distinct_orders"),
            expr(f"sum({amount}) AS total_net_value"),
        )

    return union_all(summarize(name, df) for name, df in loaded_tables.items())


def build_published_report(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each model's ``kind``, row count and total net value, reading only through the catalog namespace."""

    def summarize(model: str) -> DataFrame:
        name = f"{namespace}.{model}"
        spark.catalog.refreshTable(name)
        df = spark.table(name)
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        amount = next(
            (column for column in df.columns if column.endswith("net_value")), "NULL"
        )
        return df.agg(
            lit(model).alias("model"),
            lit("view" if is_view else "table").alias("kind"),
            expr("count(*) AS row_count"),
            expr(f"CAST(sum({amount}) AS decimal(25,2)) AS total_net_value"),
        )

    return union_all(map(summarize, MODELS))
