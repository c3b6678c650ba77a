"""Skew-aware window functions and ordered aggregations.

A window processes each group in a single task. That is cheapest for small groups, so only large groups
are split into blocks, processed in parallel, and merged using one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    hour,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    log1p,
    rint,
    row_number,
    signum,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from crosstally.operators.keyed import join_null_safe
from crosstally.operators.measures import COPIES_COLUMN
from crosstally.session import materialize

# Values in the same bucket of the median search are within about 0.1% of each other.
_BANDS_PER_LOG_UNIT = 1024


def hour_block(timestamp_col: str) -> Column:
    """Return an hourly block ID. The number of blocks is bounded by the time range, regardless of row count."""
    return unix_date(to_date(timestamp_col)).cast("bigint") * 24 + hour(timestamp_col)


class Groups:
    """Skew-aware operations on a table grouped by ``keys``.

    The constructor eagerly counts rows per group to find those with more than ``largest`` rows. The counts only
    select the execution strategy, so they may come from a cheaper table than the one being processed.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], largest: int = 25_000
    ) -> None:
        self.keys = list(keys)
        # String keys often share a prefix, so sorting is much faster with a hash as the leading sort key.
        self._hashed_keys = ["_hash", *keys]
        large_groups_df = (
            df.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .filter(col("_rows") > largest)
        )
        self._large = materialize(large_groups_df.drop("_rows"), "large-groups")
        self._are_all_ordinary = self._large.isEmpty()

    def divided_by(self, *keys: str) -> Groups:
        """Return a copy with extra grouping keys, without recounting. Subgroups of a large group count as large."""
        subgroups = copy(self)
        subgroups.keys, subgroups._hashed_keys = [*self.keys, *keys], [
            *self._hashed_keys,
            *keys,
        ]
        return subgroups

    def with_running_count(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        block: Column,
        output_col: str,
        where: Column | None = None,
    ) -> DataFrame:
        """Add ``output_col``, an inclusive running count per group of all rows or of those matching ``where``.

        See ``with_previous`` for ``block``.
        """
        count = F.count("*") if where is None else count_if(where)

        def running_count(*subkeys: str) -> Column:
            return count.over(
                self._window(*subkeys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, 0)
            )

        def process_small(groups_df: DataFrame) -> DataFrame:
            return groups_df.withColumn(output_col, running_count())

        def process_large(groups_df: DataFrame) -> DataFrame:
            blocks_df = groups_df.withColumn("_block", block)
            block_keys = [*self._hashed_keys, "_block"]
            offset = F.sum("_rows").over(self._window().orderBy("_block")) - col(
                "_rows"
            )
            offsets_df = (
                blocks_df.groupBy(block_keys)
                .agg(count.alias("_rows"))
                .select(*block_keys, offset.alias("_earlier"))
            )
            global_count = (running_count("_block") + col("_earlier")).alias(output_col)
            return join_null_safe(blocks_df, offsets_df, block_keys).select(
                *df.columns, global_count
            )

        return self._by_size(df, process_small, process_large)

    def gathered(
        self, df: DataFrame, value: Column, output_col: str, *aggs: Column
    ) -> DataFrame:
        """Collect ``value`` into the sorted array ``output_col`` for each group, alongside the aggregates ``aggs``.

        In large groups, duplicate rows are shuffled as one row with a ``count`` and expanded at the end, so ``aggs``
        must account for that ``count``.
        """

        def aggregate(groups_df: DataFrame, values: Column) -> DataFrame:
            return (
                groups_df.withColumn("_value", value)
                .groupBy(self.keys)
                .agg(*aggs, values.alias(output_col))
            )

        def process_small(groups_df: DataFrame) -> DataFrame:
            return aggregate(
                groups_df.withColumn("count", lit(1)),
                sort_array(collect_list("_value")),
            )

        def process_large(groups_df: DataFrame) -> DataFrame:
            value_counts = "sort_array(collect_list(struct(_value, count)))"
            expanded = expr(
                f"flatten(transform({value_counts}, it -> array_repeat(it._value, int(it.count))))"
            )
            return aggregate(groups_df.groupBy(groups_df.columns).count(), expanded)

        return self._by_size(df, process_small, process_large)

    def with_previous(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        block: Column,
        value_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add ``output_col`` with the previous row's ``value_col``, or null for the first row of a group.

        ``block`` splits large groups into blocks, and must be non-decreasing in ``order_by`` order.
        """

        def process_small(groups_df: DataFrame) -> DataFrame:
            return groups_df.withColumn(
                output_col, lag(value_col).over(self._window().orderBy(*order_by))
            )

        def process_large(groups_df: DataFrame) -> DataFrame:
            block_window = self._window("_block").orderBy(*order_by)
            full_block_window = block_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            blocks_df = groups_df.withColumn("_block", block).withColumns(
                {
                    "_before": lag(value_col).over(block_window),
                    "_last": last(value_col).over(full_block_window),
                    "_settled_in": when(
                        row_number().over(block_window) > 1, col("_block")
                    ),
                }
            )
            # The first rows of a group's blocks share the null _settled_in partition; the rest stay distributed.
            cross_block_lag = lag("_last").over(
                self._window("_settled_in").orderBy("_block")
            )
            previous_value = when(isnull("_settled_in"), cross_block_lag).otherwise(
                col("_before")
            )
            return blocks_df.select(*df.columns, previous_value.alias(output_col))

        return self._by_size(df, process_small, process_large)

    def with_nearest(
        self, df: DataFrame, order_by: Sequence[str], block: Column, value_col: str
    ) -> DataFrame:
        """Add ``before`` and ``after`` with the previous and next non-null ``value_col`` in the group.

        See ``with_previous`` for ``block``.
        """

        def add_lag_lead(
            groups_df: DataFrame, window: WindowSpec, lag_col: str, lead_col: str
        ) -> DataFrame:
            before = expr(f"lag({lag_col}) IGNORE NULLS")
            after = expr(f"lead({lead_col}) IGNORE NULLS")
            return groups_df.withColumns(
                {"before": before.over(window), "after": after.over(window)}
            )

        def process_small(groups_df: DataFrame, *subkeys: str) -> DataFrame:
            return add_lag_lead(
                groups_df,
                self._window(*subkeys).orderBy(*order_by),
                value_col,
                value_col,
            )

        def process_large(groups_df: DataFrame) -> DataFrame:
            block_keys = [*self.keys, "_block"]
            blocks_df = groups_df.withColumn("_block", block)
            sortable_value = when(
                isnotnull(value_col), struct(*order_by, col(value_col).alias("_value"))
            )
            boundaries_df = blocks_df.groupBy("_hash", *block_keys).agg(
                F.max(sortable_value)["_value"].alias("_last"),
                F.min(sortable_value)["_value"].alias("_first"),
            )
            cross_block_df = add_lag_lead(
                boundaries_df, self._window().orderBy("_block"), "_last", "_first"
            )
            fallback_df = cross_block_df.select(
                *block_keys, struct("before", "after").alias("_beyond")
            )
            nearest = (
                coalesce(side, f"_beyond.{side}").alias(side)
                for side in ("before", "after")
            )
            return join_null_safe(
                process_small(blocks_df, "_block"), fallback_df, block_keys
            ).select(*df.columns, *nearest)

        return self._by_size(df, process_small, process_large)

    def stretches(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        block: Column,
        active: Column,
        peaks: Mapping[str, str],
    ) -> DataFrame:
        """Return one row per maximal run of consecutive ``active`` rows in a group (gaps and islands).

        ``length`` is the run's row count. ``first``, ``last`` and ``ended_by`` hold the ``order_by`` columns of
        its first row, its last row and the following row; ``ended_by`` is null for an open run. ``peaks`` maps
        output names to the columns to take the maximum of. See ``with_previous`` for ``block``.
        """
        sort_key = struct(*order_by)
        initial_runs_df = df.select(
            *self.keys,
            block.alias("_block"),
            when(active, 1).otherwise(0).alias("length"),
            when(active, sort_key).alias("first"),
            when(active, sort_key).alias("last"),
            when(active, None).otherwise(sort_key).alias("ended_by"),
            *(when(active, col(column)).alias(name) for name, column in peaks.items()),
        )

        def merge_runs(partial_runs_df: DataFrame, *subkeys: str) -> DataFrame:
            """Merge consecutive partial runs, up to and including the next one with a non-null ``ended_by``."""
            window = self._window(*subkeys).orderBy(coalesce("first", "ended_by"))
            run_id = F.count("ended_by").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            max_exprs = [
                F.max(name).alias(name) for name in ("last", "ended_by", *peaks)
            ]
            return (
                partial_runs_df.withColumn("_ends_before", run_id)
                .groupBy(*self._hashed_keys, *subkeys, "_ends_before")
                .agg(
                    F.sum("length").alias("length"),
                    F.min("first").alias("first"),
                    *max_exprs,
                )
            )

        def process_large(groups_df: DataFrame) -> DataFrame:
            # A run bounded on both sides within its block is complete. At most two runs per block are incomplete.
            complete_run_block = expr(
                "IF(_ends_before > 0 AND ended_by IS NOT NULL, _block, NULL)"
            )
            runs_df = merge_runs(groups_df, "_block").withColumn(
                "_settled_in", complete_run_block
            )
            return merge_runs(
                runs_df.filter("length > 0 OR _settled_in IS NULL"), "_settled_in"
            ).drop("_settled_in")

        return (
            self._by_size(initial_runs_df, merge_runs, process_large)
            .filter("length > 0")
            .drop("_ends_before")
        )

    def lower_median(self, df: DataFrame, value_col: str) -> DataFrame:
        """Compute the exact lower ``median`` per group: the value at rank ceil(n / 2) of its n non-null values.

        For large groups, a fine-grained histogram first locates the bucket containing the median and the
        median's rank within it. Only that bucket's distinct values are then sorted.
        Rows are weighted by ``COPIES_COLUMN`` if it is present.
        """
        window = self._window()

        def cumulative_count(order_col: str) -> Column:
            return F.sum("count").over(
                window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
            )

        def process_small(groups_df: DataFrame) -> DataFrame:
            ranked_df = groups_df.withColumns(
                {
                    "_reached": cumulative_count(value_col),
                    "_total": F.sum("count").over(window),
                }
            )
            is_median = "(_total + 1) DIV 2 BETWEEN _reached - count + 1 AND _reached"
            return ranked_df.filter(is_median).select(*self.keys, value_col)

        def process_large(groups_df: DataFrame) -> DataFrame:
            number = col(value_col).cast("double")
            bucketed_df = groups_df.withColumn(
                "_band",
                signum(number) * rint(log1p(F.abs(number)) * _BANDS_PER_LOG_UNIT),
            )
            median_buckets_df = (
                bucketed_df.groupBy(*self._hashed_keys, "_band")
                .agg(F.sum("count").alias("count"))
                .withColumns(
                    {
                        "_reached": cumulative_count("_band"),
                        "_total": F.sum("count").over(window),
                    }
                )
                .selectExpr("*", "(_total + 1) DIV 2 - (_reached - count) AS _rank")
                .filter("_rank BETWEEN 1 AND count")
                .select(*self.keys, "_band", "_rank")
            )
            return (
                join_null_safe(bucketed_df, median_buckets_df, ["_band", *self.keys])
                .groupBy(*self._hashed_keys, "_rank", value_col)
                .agg(F.sum("count").alias("count"))
                .withColumn("_reached", cumulative_count(value_col))
                .filter("_rank BETWEEN _reached - count + 1 AND _reached")
                .select(*self.keys, value_col)
            )

        weight = col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else lit(1)
        values_df = df.filter(isnotnull(value_col)).select(
            *self.keys, value_col, weight.alias("count")
        )
        return self._by_size(values_df, process_small, process_large).withColumnRenamed(
            value_col, "median"
        )

    def _window(self, *subkeys: str) -> WindowSpec:
        return Window.partitionBy(*self._hashed_keys, *subkeys)

    def _by_size(
        self,
        df: DataFrame,
        small_fn: Callable[[DataFrame], DataFrame],
        large_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        hashed_df = df.withColumn("_hash", xxhash64(*self.keys))
        if self._are_all_ordinary:
            return small_fn(hashed_df).drop("_hash")
        small_df, large_df = (
            join_null_safe(hashed_df, self._large, self._large.columns, how)
            for how in ("anti", "semi")
        )
        return (
            small_fn(small_df)
            .drop("_hash")
            .unionByName(large_fn(large_df).drop("_hash"))
        )
