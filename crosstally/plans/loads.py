"""Audit, quarantine and upsert batches with duplicate, updated or missing rows, and repair the affected tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, to_date, when

from crosstally.functions.columns import any_of, literal, month_start
from crosstally.operators.bags import bag_fingerprint, require_same_bag, align_by_key
from crosstally.operators.keyed import (
    detect_hot_keys,
    skew_aware_join,
    latest_per_key,
    mark_latest,
    union_all,
)
from crosstally.operators.row_match import RowMatch, unmatched_rows
from crosstally.plans.orders import LINE_COLUMNS, LINE_KEY, apply_status_rules
from crosstally.session import run_in_parallel, staged
from crosstally.sources import schemas
from crosstally.sources.stored import (
    KeyedTable,
    VersionedFolder,
    VersionedTable,
    id_range_partition_expr,
)

# The most recently loaded version of a row is current. The value columns are only tie-breakers.
LINE_RECENCY = ["loaded_at", "load_id", "net_value", "quantity", "material_id"]
HEADER_RECENCY = ["loaded_at", "load_id", "status", "customer_id", "order_date"]

_HAS_KEY = "order_id IS NOT NULL AND item_id IS NOT NULL"
_LOADED_LINE_COLUMNS = schemas.names(schemas.LOADED_LINES)


def split_into_batches(
    loaded_df: DataFrame, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split a loaded table at the given ``loaded_at`` boundaries. Every row belongs to exactly one batch."""
    batches = []
    for start, end in pairwise([None, *sorted(boundaries), None]):
        batch_df = (
            loaded_df
            if start is None
            else loaded_df.filter(col("loaded_at") >= literal(start))
        )
        batches.append(
            batch_df
            if end is None
            else batch_df.filter(col("loaded_at") < literal(end))
        )
    return batches


def audit_loads(
    loaded_lines: DataFrame, source_headers: DataFrame, source_lines: DataFrame
) -> DataFrame:
    """Count null-key, new, redelivered, unknown and late lines (over a day after the order date) per load."""
    keyed_df = loaded_lines.filter(_HAS_KEY)
    order_stats_df = loaded_lines.groupBy(
        "load_id", "order_id", to_date("loaded_at").alias("loaded_on")
    ).agg(
        expr("min(loaded_at) AS started_at"),
        expr("max(loaded_at) AS ended_at"),
        expr("count(*) AS lines"),
        expr(f"count_if({_HAS_KEY}) AS keyed_lines"),
    )
    first_loads_df = keyed_df.groupBy(*LINE_KEY).agg(
        expr("min(struct(loaded_at, load_id)).load_id AS load_id")
    )
    audit_dfs = [
        order_stats_df.join(
            source_headers.select("order_id", "order_date"), "order_id", "left"
        ),
        first_loads_df.selectExpr("load_id", "true AS is_new"),
        keyed_df.join(source_lines, LINE_KEY, "anti").selectExpr(
            "load_id", "true AS is_unknown"
        ),
    ]
    return (
        union_all(audit_dfs)
        .groupBy("load_id")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(lines) AS row_count"),
            expr("sum(lines) - sum(keyed_lines) AS keyless_rows"),
            expr("count(is_new) AS new_keys"),
            expr("sum(keyed_lines) - count(is_new) AS redelivered_rows"),
            expr("count(is_unknown) AS unknown_rows"),
            expr("sum(IF(datediff(loaded_on, order_date) > 1, lines, 0)) AS late_rows"),
        )
    )


def stale_headers(source_headers: DataFrame, loaded_headers: DataFrame) -> DataFrame:
    """Return source headers that were never loaded or differ from their latest loaded version.

    Row counts cannot detect a stale status, which determines whether an order's lines reach prep.
    """
    latest_df = latest_per_key(loaded_headers, ["order_id"], HEADER_RECENCY)
    return unmatched_rows(
        source_headers,
        latest_df,
        RowMatch(["order_id"], ["customer_id", "order_date", "status"]),
    )


class QuarantineResult(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame
    reason_counts: DataFrame


def quarantine_lines(
    loaded_headers: DataFrame, loaded_lines: DataFrame, path: str
) -> QuarantineResult:
    """Write each loaded line to either the clean table or the quarantine, with a rejection reason.

    Both are partitions of a single write, so they can never come from different runs.
    """
    known_orders_df = loaded_headers.selectExpr(
        "order_id", "true AS has_header"
    ).distinct()
    null_flagged_df = loaded_lines.withColumn(
        "has_null", any_of(map(isnull, LINE_COLUMNS))
    )
    reason_expr = """
        CASE WHEN has_null THEN 'null_value'
             WHEN has_header IS NULL THEN 'no_header'
             WHEN NOT is_current THEN 'superseded'
        END AS reason"""
    ranked_df = mark_latest(
        null_flagged_df, [*LINE_KEY, "has_null"], LINE_RECENCY, "is_current"
    )
    classified_df = (
        skew_aware_join(ranked_df, known_orders_df, "order_id", "left")
        .selectExpr(*_LOADED_LINE_COLUMNS, reason_expr)
        .selectExpr("*", "IF(reason IS NULL, 'clean', 'quarantine') AS outcome")
    )
    spark = loaded_lines.sparkSession
    stored_df = VersionedTable(spark, f"{path}/lines").replace(
        classified_df, partition_by=["outcome"]
    )
    quarantine_df = stored_df.filter("outcome = 'quarantine'").drop("outcome")
    counts_df = VersionedTable(spark, f"{path}/reason_counts").replace(
        quarantine_df.groupBy("reason").count()
    )
    return QuarantineResult(
        stored_df.filter("outcome = 'clean'").select(_LOADED_LINE_COLUMNS),
        quarantine_df,
        counts_df,
    )


class CurrentLines:
    """Maintains the latest row per order line, even when batches arrive out of order or are redelivered."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = KeyedTable(
            spark,
            f"{path}/current",
            schemas.LOADED_LINES,
            LINE_KEY,
            id_range_partition_expr("order_id"),
        )
        keyless_schema = f"delivery string, {schemas.LOADED_LINES}, copies bigint"
        self._keyless = KeyedTable(
            spark,
            f"{path}/keyless",
            keyless_schema,
            ["delivery", *_LOADED_LINE_COLUMNS],
        )

    def merge(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert a batch, keeping the latest row per key. Rows with a null key are quarantined once per batch.

        A redelivered batch is identified by ``batch_id``, or by a fingerprint of its rows if no ID is given.
        """

        def write_keyless() -> None:
            batch_id_col = lit(batch_id or bag_fingerprint(batch_df)).alias("delivery")
            keyless_groups = batch_df.filter(f"NOT ({_HAS_KEY})").groupBy(
                _LOADED_LINE_COLUMNS
            )
            self._keyless.merge(
                keyless_groups.agg(batch_id_col, count("*").alias("copies"))
            )

        run_in_parallel(
            self.spark,
            lambda: self.table.merge_latest(batch_df.filter(_HAS_KEY), LINE_RECENCY),
            write_keyless,
        )

    def keyless(self) -> DataFrame:
        """Return the quarantined null-key rows, with ``copies`` summed across all batches."""
        return (
            self._keyless.read()
            .groupBy(_LOADED_LINE_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )


class IncrementalRevenue:
    """Maintains monthly revenue over the current headers and lines, processing only the orders in each batch.

    An order contributes to exactly one customer-month, so all measures, including the distinct order count, can be
    updated by subtracting the order's old contribution and adding its new one.

    A batch updates three tables. Its changes are first committed atomically to a write-ahead journal, and each table
    applies an entry exactly once. After an interruption, the next call completes the pending entry first.
    """

    _GROUP = ["customer_id", "revenue_month"]
    _MEASURES = ["total_net_value", "order_count", "item_count", "valued_items"]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        by_order = id_range_partition_expr("order_id")
        by_month = id_range_partition_expr("unix_date(revenue_month)", width=92)
        self.headers = KeyedTable(
            spark, f"{path}/headers", schemas.LOADED_HEADERS, ["order_id"], by_order
        )
        self.lines = KeyedTable(
            spark, f"{path}/lines", schemas.LOADED_LINES, LINE_KEY, by_order
        )
        revenue_schema = f"{schemas.MONTHLY_REVENUE}, valued_items bigint"
        self.revenue = KeyedTable(
            spark, f"{path}/revenue", revenue_schema, self._GROUP, by_month
        )
        self.journal = VersionedFolder(spark, f"{path}/journal")

    def read(self) -> DataFrame:
        return self.revenue.read().drop("valued_items")

    def apply(self, headers: DataFrame, lines: DataFrame) -> None:
        """Apply a batch idempotently. Previously seen rows have no effect, so it can be replayed at any time."""
        self.catch_up()
        self.journal.commit(
            partial(
                self._enter,
                headers.filter("order_id IS NOT NULL"),
                lines.filter(_HAS_KEY),
            )
        )
        self.catch_up()

    def catch_up(self) -> None:
        """Apply the latest journal entry to any table that has not applied it yet."""
        if not self.journal.exists():
            return
        entry_path = self.journal.location()
        label = entry_path.rpartition("/")[2]
        if all(
            table.labelled(label) for table in (self.revenue, self.headers, self.lines)
        ):
            return
        headers, lines = (
            self.spark.read.parquet(f"{entry_path}/{name}")
            for name in ("headers", "lines")
        )
        run_in_parallel(
            self.spark,
            lambda: self._correct(
                self._contributions(
                    _to_signed_deltas(headers), _to_signed_deltas(lines)
                ),
                label,
            ),
            lambda: self.headers.merge(_get_changed_rows(headers), label=label),
            lambda: self.lines.merge(_get_changed_rows(lines), label=label),
        )

    def _enter(self, headers: DataFrame, lines: DataFrame, entry_path: str) -> None:
        with staged(
            headers.select("order_id").union(lines.select("order_id")).distinct(),
            "orders",
        ) as order_ids_df:

            def write_images(
                name: str,
                table: KeyedTable,
                batch_df: DataFrame,
                order_by: Sequence[str],
            ) -> None:
                _get_before_after_images(
                    table, order_ids_df, batch_df, order_by
                ).write.parquet(f"{entry_path}/{name}")

            run_in_parallel(
                self.spark,
                partial(write_images, "headers", self.headers, headers, HEADER_RECENCY),
                partial(write_images, "lines", self.lines, lines, LINE_RECENCY),
            )

    def _correct(self, deltas_df: DataFrame, label: str) -> None:
        with staged(
            deltas_df.filter(any_of(col(name) != 0 for name in self._MEASURES)),
            "corrections",
        ) as changes_df:
            totals_df = self._added_up(
                self.revenue.look_up(changes_df.select(self._GROUP)).unionByName(
                    changes_df
                )
            )
            updates_df = totals_df.withColumn(
                "total_net_value", expr("IF(valued_items > 0, total_net_value, NULL)")
            )
            self.revenue.merge(updates_df, delete=col("item_count") == 0, label=label)

    def _contributions(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Compute measure deltas per customer-month. ``sign`` is both part of the join key and the weight."""
        order_deltas_df = lines.groupBy("order_id", "sign").agg(
            expr("sign * sum(net_value) AS total_net_value"),
            expr("bigint(sign) AS order_count"),
            expr("sign * count(*) AS item_count"),
            expr("sign * count(net_value) AS valued_items"),
        )
        included_df = apply_status_rules(headers).withColumn(
            "revenue_month", month_start("order_date")
        )
        return self._added_up(included_df.join(order_deltas_df, ["order_id", "sign"]))

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._GROUP).agg(
            *(F.sum(name).alias(name) for name in self._MEASURES)
        )


def _get_before_after_images(
    table: KeyedTable,
    order_ids_df: DataFrame,
    batch_df: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the current values ``before`` and ``after`` a batch for each key of the given orders."""
    versions_df = union_all(
        [table.look_up(order_ids_df).withColumn("is_stored", lit(True)), batch_df]
    )
    values = struct(*order_by)
    image_aggs = F.max(when(col("is_stored"), values)).alias("before"), F.max(
        values
    ).alias("after")
    return versions_df.groupBy(table.keys).agg(*image_aggs)


def _to_signed_deltas(images_df: DataFrame) -> DataFrame:
    """Unpivot before images into rows with ``sign`` -1 and after images into rows with ``sign`` +1."""
    unpivoted_df = images_df.selectExpr(
        "order_id", "stack(2, -1, before, 1, after) AS (sign, version)"
    )
    return unpivoted_df.filter("version IS NOT NULL").select(
        "order_id", "sign", "version.*"
    )


def _get_changed_rows(images_df: DataFrame) -> DataFrame:
    return images_df.filter("before IS DISTINCT FROM after").select("*", "after.*")


def repair(table: KeyedTable, expected_df: DataFrame, log_path: str) -> DataFrame:
    """Sync a stored table to ``expected_df``, modifying only mismatched keys, and verify the result.

    ``expected_df`` must have one row per key. Returns the stored log with each key's ``action`` and ``rows_before``.
    """
    value_columns = [name for name in table.columns if name not in table.keys]
    action_expr = """
        CASE WHEN wanted_rows = 0 THEN 'delete'
             WHEN found_rows = 0 THEN 'insert'
             WHEN found_rows > 1 THEN 'deduplicate'
             WHEN found IS DISTINCT FROM wanted THEN 'update'
        END AS action"""
    actual_df = table.read()
    repairs_df = (
        align_by_key(
            {"wanted": expected_df, "found": actual_df},
            table.keys,
            value_columns,
            detect_hot_keys(actual_df, table.keys),
        )
        .selectExpr(*table.keys, action_expr, "found_rows AS rows_before", "wanted")
        .filter("action IS NOT NULL")
    )
    log_df = VersionedTable(table.spark, log_path).replace(repairs_df)
    table.merge(
        log_df.select(*table.keys, "wanted.*", "action"),
        delete=col("action") == "delete",
    )
    # Both sides now have one row per key, so there are no hot keys.
    require_same_bag(
        expected_df, table.read(), "the repaired table", crowded=lit(False)
    )
    return log_df.drop("wanted")
