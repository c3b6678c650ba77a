"""Reconcile configured table pairs using row counts, sums and sampled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct

from crosstally.functions.columns import all_of
from crosstally.functions.divergence import divergence_pct, threshold_status
from crosstally.operators.filters import Filters, apply_filters
from crosstally.operators.keyed import union_all
from crosstally.operators.measures import Metric, measure, row_count, subtotals
from crosstally.operators.row_match import RowMatch, match_counts
from crosstally.operators.sampling import materialize_filtered_sample
from crosstally.policy import Policies, Policy, tolerance
from crosstally.session import run_in_parallel, materialize_in_memory
from crosstally.sources.files import Tables

DEFAULT_SAMPLE_SIZE = 50

# Up to this many sampled keys of these types are pushed down to the target scan as IN lists. This
# lets Parquet skip row groups and a database use its index.
_MAX_IN_LIST_KEYS = 1_000
_IN_LIST_TYPES = ("int", "bigint", "string", "date")


@dataclass(frozen=True)
class TablePair:
    """A target table and the source rows it is expected to contain.

    Row counts are always compared. Each of ``sum_columns`` is summed, and if ``row_match`` is set, sampled rows
    are also looked up in the target. ``note`` describes the source filter in the pair's label.
    """

    source: str
    target: str
    source_filters: Filters = field(default_factory=dict)
    note: str = ""
    sum_columns: Sequence[str] = ()
    row_match: RowMatch | None = None

    @property
    def label(self) -> str:
        return (
            f"{self.source} ({self.note}) -> {self.target}"
            if self.note
            else f"{self.source} -> {self.target}"
        )

    def name_on(self, side: str, column: str) -> str:
        return (
            self.row_match.renames.get(column, column)
            if side == "target" and self.row_match
            else column
        )


def measure_aggregates(
    pairs: Sequence[TablePair], sources: Tables, targets: Tables
) -> DataFrame:
    """Compute source and target row counts and sums for every pair."""
    if len({pair.label for pair in pairs}) != len(pairs):
        raise ValueError(
            "two table pairs have the same label; tell them apart with a note"
        )
    # Targets that are views over the same tables can implement measure_together to batch their metrics.
    measure_targets = getattr(
        targets,
        "measure_together",
        partial(measure_sides, tables=targets, side="target"),
    )
    return pivot_sides(
        [measure_sides(pairs, sources, "source"), measure_targets(pairs)]
    )


def measure_sides(pairs: Sequence[TablePair], tables: Tables, side: str) -> DataFrame:
    """Compute row counts and sums for the 'source' or 'target' side, scanning each table once for all its filters."""

    def get_filters(pair: TablePair) -> Filters:
        return pair.source_filters if side == "source" else {}

    def measure_group(group: Sequence[TablePair]) -> DataFrame:
        filters = [
            get_filters(filter_group[0])
            for filter_group in _grouped(group, get_filters)
        ]
        sum_metrics = [
            ("sum", pair.name_on(side, name))
            for pair in group
            for name in pair.sum_columns
        ]
        totals = subtotals(tables, getattr(group[0], side), filters, sum_metrics)
        pair_aggregates = [
            (
                pair,
                totals.row_count(get_filters(pair)),
                partial(totals.measure, get_filters(pair), "sum"),
            )
            for pair in group
        ]
        return aggregate_side_metrics(totals.groups, side, pair_aggregates)

    return union_all(
        map(measure_group, _grouped(pairs, lambda pair: getattr(pair, side)))
    )


def measure_side(df: DataFrame, side: str, pairs: Sequence[TablePair]) -> DataFrame:
    """Compute the ``measure_sides`` metrics for one unfiltered table in a single aggregation. Supports streaming."""
    return aggregate_side_metrics(
        df, side, [(pair, row_count(df), partial(measure, df, "sum")) for pair in pairs]
    )


def aggregate_side_metrics(
    df: DataFrame,
    side: str,
    pair_aggregates: Iterable[tuple[TablePair, Column, Callable[[str], Column]]],
) -> DataFrame:
    """Aggregate ``df`` into one row per pair and metric.

    Each item in ``pair_aggregates`` holds a pair, its row count expression and a function that builds a column's sum.
    """
    structs = []
    for pair, count_expr, build_sum in pair_aggregates:
        metrics = {"row_count": count_expr} | {
            f"sum_{name}": build_sum(pair.name_on(side, name))
            for name in pair.sum_columns
        }
        structs += [
            struct(lit(pair.label), lit(metric), value.cast("double"))
            for metric, value in metrics.items()
        ]
    metrics_df = df.agg(array(*structs).alias("cells"))
    return metrics_df.select(inline("cells")).toDF(
        "table_pair", "metric", f"{side}_value"
    )


def compare_aggregates(
    sources: Tables,
    targets: Tables,
    table: str,
    filters: Mapping[str, Filters],
    metrics: Sequence[Metric],
) -> DataFrame:
    """Compare a table's source and target row counts and metrics for each named filter, adding ``diff_pct``.

    Each side resolves lookups against its own tables. Aggregations are pushed down if a side is a database.
    """

    def compute_metrics(side: str, tables: Tables) -> DataFrame:
        totals = subtotals(tables, table, list(filters.values()), metrics)
        structs = []
        for name, filter_spec in filters.items():
            values = {"row_count": totals.row_count(filter_spec).cast("double")}
            values |= {
                "_".join(metric): totals.measure(filter_spec, *metric)
                for metric in metrics
            }
            structs += [
                struct(lit(name), lit(metric), value)
                for metric, value in values.items()
            ]
        metrics_df = totals.groups.agg(array(*structs).alias("cells")).select(
            inline("cells")
        )
        return metrics_df.toDF("filter_name", "metric", f"{side}_value")

    joined_df = compute_metrics("source", sources).join(
        compute_metrics("target", targets), ["filter_name", "metric"]
    )
    return joined_df.withColumn(
        "diff_pct", divergence_pct(col("source_value"), col("target_value"))
    )


def pivot_sides(sides: Iterable[DataFrame]) -> DataFrame:
    """Pivot ``measure_sides`` results into one row per pair and metric."""
    return (
        union_all(sides)
        .groupBy(lit("aggregate").alias("check_type"), "table_pair", "metric")
        .agg(
            F.max("source_value").alias("source_value"),
            F.max("target_value").alias("target_value"),
        )
    )


def measure_samples(
    pairs: Sequence[TablePair],
    sources: Tables,
    targets: Tables,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Count sampled rows (``source_value``) and matched rows (``target_value``) for pairs with a ``row_match``.

    ``sample_size=None`` looks up every row. Pairs with the same source share one sample.
    """
    matchable_pairs = [pair for pair in pairs if pair.row_match]
    if not matchable_pairs:
        raise ValueError("no table pair declares a row match")

    def get_sample_key(pair: TablePair) -> object:
        return (
            pair.source,
            pair.source_filters,
            pair.row_match.keys,
            pair.row_match.compared,
        )

    counts_df = union_all(
        _count_sample_matches(group, sources, targets, sample_size)
        for group in _grouped(matchable_pairs, get_sample_key)
    )
    return counts_df.selectExpr(
        "'sample' AS check_type",
        "target AS table_pair",
        "'sample_mismatch_pct' AS metric",
        "double(source_rows) AS source_value",
        "double(matched_rows) AS target_value",
    )


def apply_tolerances(measurements_df: DataFrame, policy: Column) -> DataFrame:
    """Add ``diff_pct``, the policy's ``threshold`` and a ``status`` that is 'flag' only if ``diff_pct > threshold``."""
    diff_df = measurements_df.withColumns(
        {
            "diff_pct": divergence_pct(col("source_value"), col("target_value")),
            "threshold": tolerance(policy, col("metric")),
        }
    )
    return diff_df.withColumn("status", threshold_status(expr("diff_pct > threshold")))


def apply_tolerances_per_environment(
    measurements_df: DataFrame, policies: Policies
) -> DataFrame:
    """Run ``apply_tolerances`` for each ``environment`` on a single set of measurements."""
    results_df = apply_tolerances(
        measurements_df.withColumn("policy", policies.each()), col("policy")
    )
    return results_df.select("policy.environment", "*").drop("policy")


def reconcile(
    spark: SparkSession,
    pairs: Sequence[TablePair],
    sources: Tables,
    targets: Tables,
    policy: Policy,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Eagerly run all checks for every pair. The small result is materialized for reuse without another scan."""
    steps = [lambda: materialize_in_memory(measure_aggregates(pairs, sources, targets))]
    if any(pair.row_match for pair in pairs):
        steps.append(
            lambda: materialize_in_memory(
                measure_samples(pairs, sources, targets, sample_size)
            )
        )
    return materialize_in_memory(
        apply_tolerances(union_all(run_in_parallel(spark, *steps)), policy.as_column())
    )


def _grouped(
    pairs: Iterable[TablePair], key_func: Callable[[TablePair], object]
) -> list[list[TablePair]]:
    groups: dict[str, list[TablePair]] = {}
    for pair in pairs:
        groups.setdefault(repr(key_func(pair)), []).append(pair)
    return list(groups.values())


def _count_sample_matches(
    pairs: Sequence[TablePair],
    sources: Tables,
    targets: Tables,
    sample_size: int | None,
) -> DataFrame:
    row_match = pairs[0].row_match
    source_df = sources[pairs[0].source]

    def filter_source(df: DataFrame) -> DataFrame:
        return apply_filters(df, pairs[0].source_filters, sources).select(
            row_match.columns
        )

    candidates = {
        pair.label: pair.row_match.candidates(targets[pair.target]) for pair in pairs
    }
    if sample_size is None:
        return match_counts(filter_source(source_df), candidates)
    sample_df = materialize_filtered_sample(
        source_df, filter_source, row_match.keys, sample_size
    )
    prefilter = _build_key_prefilter(sample_df.select(*row_match.keys), sample_size)
    return match_counts(
        sample_df,
        {label: prefilter(target_df) for label, target_df in candidates.items()},
    )


def _build_key_prefilter(
    keys_df: DataFrame, sample_size: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters a target to the sampled keys before any shuffle. It may retain extra rows."""
    if sample_size > _MAX_IN_LIST_KEYS or any(
        dtype not in _IN_LIST_TYPES for _, dtype in keys_df.dtypes
    ):
        return lambda target_df: target_df.join(
            broadcast(keys_df), keys_df.columns, "semi"
        )
    key_rows = keys_df.collect()
    predicate = all_of(
        col(name).isin(list({row[name] for row in key_rows}))
        for name in keys_df.columns
    )
    return lambda target_df: target_df.filter(predicate)
