"""Order models, with their reconciliation table pairs and data quality assertions.

The source has order headers (``vbak``) and order lines (``vbap``). Landing copies them, prep joins them
and applies the business rules, and serve renames prep's columns to business-facing names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, zeroifnull

from crosstally.functions.columns import month_start, to_sql_literal
from crosstally.operators import assertions
from crosstally.operators.assertions import JoinSpec
from crosstally.operators.checks import TablePair, measure_sides, aggregate_side_metrics
from crosstally.operators.filters import Lookup
from crosstally.operators.keyed import skew_aware_join, repartition_by_key, union_all
from crosstally.operators.measures import COPIES_COLUMN
from crosstally.operators.row_match import RowMatch
from crosstally.sources import schemas

HEADER_COLUMNS = schemas.names(schemas.HEADERS)
LINE_COLUMNS = schemas.names(schemas.LINES)
LINE_KEY = ["order_id", "item_id"]
LINE_VALUES = ["material_id", "quantity", "net_value"]
HEADER_VALUES = ["customer_id", "order_date", "status", "is_incomplete"]

# Orders with these statuses should never reach prep or serve.
EXCLUDED_STATUSES = ("cancelled",)
_IS_INCOMPLETE = "status = 'incomplete'"

# Maps source column names to serve layer column names.
SERVE_NAMES = {
    "order_id": "sales_order_id",
    "status": "order_status",
    "item_id": "line_item_number",
    "material_id": "product_id",
}

LINE_MATCH = RowMatch(LINE_KEY, LINE_VALUES)
SERVED_LINE_MATCH = RowMatch(LINE_KEY, LINE_VALUES, SERVE_NAMES)
SERVED_ROW_MATCH = RowMatch(LINE_KEY, [*HEADER_VALUES, *LINE_VALUES], SERVE_NAMES)

# Selects the source lines expected in prep and serve. Without this filter their checks would always be flagged.
NOT_CANCELLED = {
    "order_id": (
        "in",
        Lookup("vbak", "order_id", {"status": ("!=", "cancelled")}, unique=True),
    )
}

LANDED_HEADERS = TablePair("vbak", "landing_vbak")
LANDED_LINES = TablePair("vbap", "landing_vbap", sum_columns=["net_value"])
PREP = TablePair(
    "vbap",
    "prep_sales_orders",
    NOT_CANCELLED,
    "excl. cancelled",
    ["net_value"],
    LINE_MATCH,
)
SERVE = replace(PREP, target="serve_sales_orders", row_match=SERVED_LINE_MATCH)
PAIRS = (LANDED_HEADERS, LANDED_LINES, PREP, SERVE)

ASSERTIONS = (
    *(assertions.not_null("landing_vbak", column) for column in HEADER_COLUMNS),
    assertions.unique("landing_vbak", "order_id"),
    *(assertions.not_null("landing_vbap", column) for column in LINE_COLUMNS),
    assertions.composite_key("landing_vbap", *LINE_KEY),
    assertions.relationship("landing_vbap", "order_id", "landing_vbak", "order_id"),
    assertions.not_null("prep_sales_orders", "order_id"),
    assertions.forbid("prep_sales_orders", "no_cancelled", {"status": "cancelled"}),
    assertions.not_null("serve_sales_orders", "sales_order_id"),
    assertions.not_null("serve_sales_orders", "order_status"),
    assertions.forbid(
        "serve_sales_orders", "no_cancelled", {"order_status": "cancelled"}
    ),
    assertions.not_null("serve_monthly_revenue", "customer_id"),
    assertions.not_null("serve_monthly_revenue", "revenue_month"),
)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns and cast them to their declared types, keeping every row."""
    return df.selectExpr(*schemas.cast_exprs(schema))


def apply_status_rules(
    headers: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Drop the headers whose status is null or excluded, and mark incomplete orders."""
    return headers.filter(_has_included_status(excluded)).withColumn(
        "is_incomplete", expr(_IS_INCOMPLETE)
    )


def prep_sales_orders(
    headers: DataFrame, lines: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Join included headers to their lines. Duplicates are preserved so that the checks can detect them."""
    included_df = apply_status_rules(headers.select(HEADER_COLUMNS), excluded)
    return skew_aware_join(lines, included_df, "order_id").select(
        *included_df.columns, "item_id", *LINE_VALUES
    )


def bucket_aware_prep(
    headers: DataFrame, lines: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Build prep with a plain join, so Spark can use the bucketing of tables read directly from storage."""
    included_df = apply_status_rules(headers.select(HEADER_COLUMNS), excluded)
    return lines.join(included_df, "order_id").select(
        *included_df.columns, "item_id", *LINE_VALUES
    )


def weighted_prep(
    headers: DataFrame, lines: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Build prep for computing metrics: each line appears once, with its matching header count in ``COPIES_COLUMN``.

    This avoids join fan-out, even when a faulty load duplicates the header of a large order many times.
    """
    header_groups = apply_status_rules(headers, excluded).groupBy("order_id")
    return skew_aware_join(
        lines.select(LINE_COLUMNS),
        header_groups.agg(count("*").alias(COPIES_COLUMN)),
        "order_id",
    )


def serve_sales_orders(prep_df: DataFrame) -> DataFrame:
    return prep_df.withColumnsRenamed(SERVE_NAMES)


def monthly_revenue(
    headers: DataFrame, lines: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Compute prep's revenue, distinct order count and line count per customer and month.

    Both sides are pre-aggregated by order before the join, so individual lines are not shuffled and
    counting orders needs no ``DISTINCT``.
    """
    return revenue_by_month(order_revenue(headers, lines, excluded, spread=True))


def order_revenue(
    headers: DataFrame,
    lines: DataFrame,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
    spread: bool = False,
) -> DataFrame:
    """Compute the total ``value`` and the counts of included ``headers`` and ``lines`` per order, customer and month.

    Orders compress to a few bytes, so adaptive execution would aggregate and sort millions in one task. ``spread``
    keeps one task per shuffle partition. Leave it off for bucketed tables, which need no shuffle.
    """
    month = month_start("order_date").alias("revenue_month")
    header_groups = apply_status_rules(headers, excluded).groupBy(
        "order_id", "customer_id", month
    )
    header_counts_df = header_groups.agg(expr("count(*) AS headers"))
    if spread:
        header_counts_df = repartition_by_key(header_counts_df, "order_id").hint(
            "merge"
        )
    return header_counts_df.join(order_totals(lines), "order_id")


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        expr("sum(net_value) AS value"), expr("count(*) AS lines")
    )


def revenue_by_month(order_revenue_df: DataFrame) -> DataFrame:
    return order_revenue_df.groupBy("customer_id", "revenue_month").agg(
        expr("CAST(sum(value * headers) AS decimal(25,2)) AS total_net_value"),
        expr("count(*) AS order_count"),
        expr("sum(lines * headers) AS item_count"),
    )


@dataclass(frozen=True)
class Layers:
    """Resolves the target models in ``PAIRS`` by name, from landed headers and lines and a stored serve table."""

    headers: DataFrame
    lines: DataFrame
    served: DataFrame
    excluded: Sequence[str]

    def __getitem__(self, name: str) -> DataFrame:
        if name == "prep_sales_orders":
            return weighted_prep(self.headers, self.lines, self.excluded)
        return {
            "landing_vbak": self.headers,
            "landing_vbap": self.lines,
            "serve_sales_orders": self.served,
        }[name]

    def measure_together(self, pairs: Sequence[TablePair]) -> DataFrame:
        """Compute target-side metrics for ``pairs``. Landing and prep share a single per-order aggregation."""
        header_flags_df = self.headers.select(
            "order_id",
            lit(1).alias("headers"),
            _prep_header_indicator(self.excluded).alias("kept"),
        )
        per_order_df = _sum_by_order(
            header_flags_df,
            self.lines.selectExpr("order_id", "1 AS lines", "net_value"),
        )

        def sum_landing(column: str) -> Column:
            return zeroifnull(F.sum(column))

        def sum_prep(column: str) -> Column:
            return zeroifnull(F.sum(col(column) * col("kept")))

        shared_specs = [
            (LANDED_HEADERS, sum_landing("headers"), sum_landing),
            (LANDED_LINES, sum_landing("lines"), sum_landing),
            (PREP, sum_prep("lines"), sum_prep),
        ]
        metric_dfs = []
        if requested_specs := [spec for spec in shared_specs if spec[0] in pairs]:
            metric_dfs.append(
                aggregate_side_metrics(per_order_df, "target", requested_specs)
            )
        if other_pairs := [
            pair for pair in pairs if pair not in (LANDED_HEADERS, LANDED_LINES, PREP)
        ]:
            metric_dfs.append(measure_sides(other_pairs, self, "target"))
        return union_all(metric_dfs)


def layers_to_check(
    headers: DataFrame,
    lines: DataFrame,
    serve_df: DataFrame,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> Layers:
    return Layers(
        conform_to_schema(headers, schemas.HEADERS),
        conform_to_schema(lines, schemas.LINES),
        serve_df,
        excluded,
    )


def pairings(excluded: Sequence[str] = EXCLUDED_STATUSES) -> dict[str, JoinSpec]:
    """Describe prep as a join of the landing models, so its row-level assertions can share their scans."""
    header_side = ("landing_vbak", ["order_id", *HEADER_VALUES])
    line_side = ("landing_vbap", LINE_COLUMNS)
    derived = {"is_incomplete": expr(_IS_INCOMPLETE)}
    return {
        "prep_sales_orders": JoinSpec(
            *header_side,
            *line_side,
            "order_id",
            _has_included_status(excluded),
            derived,
        )
    }


def prep_view_sql(
    headers_table: str, lines: str, excluded: Sequence[str] = EXCLUDED_STATUSES
) -> str:
    """Return the SQL that defines ``prep_sales_orders`` as a view over two named tables."""
    predicate = " AND ".join(
        [
            "status IS NOT NULL",
            *(f"status != {to_sql_literal(status)}" for status in excluded),
        ]
    )
    columns = ", ".join(
        [*HEADER_COLUMNS, f"{_IS_INCOMPLETE} AS is_incomplete", "item_id", *LINE_VALUES]
    )
    return f"SELECT {columns} FROM {headers_table} JOIN {lines} USING (order_id) WHERE {predicate}"


def _has_included_status(excluded: Sequence[str]) -> Column:
    return isnotnull("status") & ~col("status").isin(list(excluded))


def _prep_header_indicator(excluded: Sequence[str]) -> Column:
    """Return 1 for a header that is eligible for the prep join, otherwise 0."""
    return (_has_included_status(excluded) & isnotnull("order_id")).cast("int")


def _sum_by_order(*tables: DataFrame) -> DataFrame:
    df = union_all(tables)
    return df.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in df.columns if name != "order_id")
    )
