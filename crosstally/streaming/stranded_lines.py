"""Monitor the header and line streams for order lines whose header is late or missing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from crosstally.operators.keyed import skew_aware_join, union_all
from crosstally.session import staged
from crosstally.sources.stored import KeyedTable, id_range_partition_expr
from crosstally.streaming.batches import for_each_batch

_STATE_SCHEMA = (
    "order_id bigint, line_at timestamp_ntz, lines bigint, header_at timestamp_ntz"
)
_ORPHANED_LINES_SCHEMA = "order_id bigint, stranded_rows bigint, first_line_at timestamp_ntz, header_at timestamp_ntz"


class OrphanedLineMonitor:
    """Maintain the ``stranded`` table of orders with lines that arrived more than ``max_delay`` before any header.

    Late data is never dropped, so state cannot expire and is persisted in a table. For each order, the state
    holds one row for the earliest header (with a null ``line_at``) and one per arrival time of orphaned lines.
    The earliest header timestamp can only decrease, so lines are removed from the state once they are on time.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=1)
    ) -> None:
        self.path = path
        self.patience = max_delay
        self.stranded = KeyedTable(
            spark,
            f"{path}/stranded",
            _ORPHANED_LINES_SCHEMA,
            ["order_id"],
            id_range_partition_expr("order_id"),
        )
        self._seen = KeyedTable(
            spark,
            f"{path}/seen",
            _STATE_SCHEMA,
            ["order_id", "line_at"],
            id_range_partition_expr("order_id"),
        )

    def start(
        self, headers_df: DataFrame, lines_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            sightings(headers_df, lines_df), self.absorb, self.path, every
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        stored_df = self._seen.look_up(batch_df.select("order_id")).withColumn(
            "is_stored", lit(True)
        )
        grouped = union_all([stored_df, batch_df]).groupBy("order_id", "line_at")
        agg_exprs = (
            "sum(lines) AS lines",
            "min(header_at) AS header_at",
            "count(is_stored) > 0 AS is_stored",
            "count(is_stored) < count(*) AS is_delivered",
        )
        with staged(grouped.agg(*map(expr, agg_exprs)), "sightings") as state_df:
            headers_df = state_df.filter("line_at IS NULL")
            header_times_df = headers_df.select("order_id", "header_at")
            lines_df = (
                skew_aware_join(
                    state_df.filter("line_at IS NOT NULL").drop("header_at"),
                    header_times_df,
                    "order_id",
                    "left",
                )
                .withColumn(
                    "in_time",
                    (col("header_at") <= col("line_at") + self.patience).eqNullSafe(
                        True
                    ),
                )
                .filter("is_stored OR NOT in_time")
            )
            orders_df = lines_df.groupBy("order_id", "header_at").agg(
                expr("sum(lines) FILTER (WHERE NOT in_time) AS stranded_rows"),
                expr("min(line_at) FILTER (WHERE NOT in_time) AS first_line_at"),
            )
            # Update the state last so that replaying an incomplete batch does not double-count its lines.
            self.stranded.merge(orders_df, delete=isnull("stranded_rows"), label=label)
            state_updates_df = union_all(
                [headers_df, lines_df.drop("header_at")]
            ).filter("is_delivered OR in_time")
            self._seen.merge(state_updates_df, delete=col("in_time"), label=label)


def sightings(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union the header and line streams into one stream of arrival events, dropping null order IDs."""
    streams = [
        headers_df.selectExpr("order_id", "loaded_at AS header_at"),
        lines_df.selectExpr("order_id", "loaded_at AS line_at", "1L AS lines"),
    ]
    return union_all(streams).filter("order_id IS NOT NULL")
