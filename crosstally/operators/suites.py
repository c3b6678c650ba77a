"""Run a list of assertions with a single scan of each model.

The shared scan is planned from the assertions. Each model is aggregated once, by all the keys its assertions need,
and row-level violations are counted in the same aggregation. Only groups that must be matched across models, such as
child and parent keys, are shuffled a second time. No models are joined, so a hot key reduces to one row per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from crosstally.functions.columns import named
from crosstally.operators.assertions import (
    Assertion,
    UniqueAssertion,
    JoinSpec,
    RelationshipAssertion,
    RowAssertion,
    JoinSide,
    resolve_columns,
)
from crosstally.operators.keyed import prevent_partition_coalescing, union_all
from crosstally.operators.measures import row_count
from crosstally.session import empty_df
from crosstally.sources.files import Tables

OUTCOMES_SCHEMA = "model string, test_name string, column_name string, failures bigint, passed boolean"


def run_assertions(
    assertions: Sequence[Assertion],
    models: Tables,
    join_specs: Mapping[str, JoinSpec] | None = None,
) -> DataFrame:
    """Return one row per assertion with its ``failures`` count. Query assertions run outside the shared scan."""
    shared_scan = _SharedScan(models, join_specs or {})
    outcome_dfs = []
    shared_aggs = []
    for assertion in assertions:
        failures = shared_scan.failures(assertion)
        if failures is None:
            violations_df = assertion.counted_violations(models, shared_scan.pairings)
            outcome_dfs.append(
                _aggregate_outcomes(
                    violations_df, [(assertion, row_count(violations_df))]
                )
            )
        else:
            shared_aggs.append((assertion, failures))
    if shared_aggs:
        outcome_dfs.append(_aggregate_outcomes(shared_scan.groups(), shared_aggs))
    return (
        union_all(outcome_dfs)
        if outcome_dfs
        else empty_df(SparkSession.active(), OUTCOMES_SCHEMA)
    )


class _Grouping(NamedTuple):
    model: str
    columns: frozenset[str]


class _Counter(NamedTuple):
    """A per-group count of rows matching ``where`` or, with ``repeats``, a flag for a count above one."""

    name: str
    grouping: _Grouping
    where: Column | None
    repeats: bool


class _SharedScan:
    def __init__(self, models: Tables, join_specs: Mapping[str, JoinSpec]) -> None:
        self.models, self.pairings = models, join_specs
        self._tables: dict[str, DataFrame] = {}
        self._derived: dict[str, dict[str, Column]] = defaultdict(dict)
        self._counters: list[_Counter] = []
        self._meetings: list[set[_Grouping]] = []

    def failures(self, assertion: Assertion) -> Column | None:
        """Register an assertion and return its failure count as an aggregate over ``groups``.

        Return None if the assertion must run separately.
        """
        model = assertion.model
        columns = assertion.columns
        match assertion:
            case RowAssertion() if (
                join_failures := self._failures_in_pairs(assertion)
            ) is not None:
                return join_failures
            case RowAssertion():
                resolve_columns(self._table(model), model, columns)
                return F.sum(
                    self._count(_Grouping(model, frozenset()), assertion.breaks())
                )
            case UniqueAssertion():
                condition = (
                    None if assertion.nulls_repeat else named(columns[0]).isNotNull()
                )
                return F.sum(
                    self._count(
                        self._grouping(model, *columns), condition, repeats=True
                    )
                )
            case RelationshipAssertion():
                return self._orphans(assertion)
        return None

    def groups(self) -> DataFrame:
        counts_df = union_all(
            map(
                self._grouped,
                dict.fromkeys(counter.grouping.model for counter in self._counters),
            )
        )
        if not self._meetings:
            return counts_df
        key_cols = [f"_value_{i}" for i in range(len(self._meetings))]
        cogrouped_df = counts_df.groupBy(key_cols).agg(
            *(expr(f"sum({c.name}) AS {c.name}") for c in self._counters)
        )
        return prevent_partition_coalescing(cogrouped_df, key_cols)

    def _orphans(self, assertion: RelationshipAssertion) -> Column | None:
        sides = [
            JoinSide(assertion.model, assertion.columns[0], lit(True)),
            *assertion.parents(self.pairings),
        ]
        if not (
            groupings := self._meet(*((side.model, side.column) for side in sides))
        ):
            return None
        counts = [
            self._count(g, side.kept & named(*g.columns).isNotNull())
            for g, side in zip(groupings, sides)
        ]
        parent_missing = " OR ".join(
            f"coalesce({parent_count}, 0) = 0" for parent_count in counts[1:]
        )
        return expr(f"sum({counts[0]}) FILTER (WHERE {parent_missing})")

    def _failures_in_pairs(self, rule: RowAssertion) -> Column | None:
        if not (spec := self.pairings.get(rule.model)):
            return None
        on_left, on_right = (
            set(rule.columns) <= set(cols)
            for cols in (spec.left_columns, spec.right_columns)
        )
        join_keys = (spec.left, spec.key), (spec.right, spec.key)
        if not ((on_left or on_right) and (groupings := self._meet(*join_keys))):
            return None
        self._derived[spec.left] |= spec.derived
        is_joinable = spec.kept & named(spec.key).isNotNull()
        left_count = self._count(
            groupings[0], is_joinable & rule.breaks() if on_left else is_joinable
        )
        right_count = self._count(groupings[1], None if on_left else rule.breaks())
        return expr(f"sum({left_count} * {right_count})")

    def _table(self, model: str) -> DataFrame:
        if model not in self._tables:
            self._tables[model] = self.models[model]
        return self._tables[model]

    def _grouping(self, model: str, *columns: str) -> _Grouping:
        return _Grouping(
            model, frozenset(resolve_columns(self._table(model), model, columns))
        )

    def _count(
        self, grouping: _Grouping, condition: Column | None, repeats: bool = False
    ) -> str:
        self._counters.append(
            _Counter(f"_count_{len(self._counters)}", grouping, condition, repeats)
        )
        return self._counters[-1].name

    def _meet(self, *join_keys: tuple[str, str]) -> tuple[_Grouping, ...]:
        """Register (model, column) keys to be cogrouped. Return their groupings, or ``()`` if their types differ."""
        groupings = tuple(self._grouping(model, column) for model, column in join_keys)
        if (
            len(
                {
                    self._table(g.model).schema[min(g.columns)].dataType
                    for g in groupings
                }
            )
            > 1
        ):
            return ()
        merged = set(groupings).union(
            *(
                cogroup
                for cogroup in self._meetings
                if not cogroup.isdisjoint(groupings)
            )
        )
        self._meetings = [
            *(cogroup for cogroup in self._meetings if cogroup.isdisjoint(groupings)),
            merged,
        ]
        return groupings

    def _grouped(self, model: str) -> DataFrame:
        counters = [
            counter for counter in self._counters if counter.grouping.model == model
        ]
        assigned_sets = self._hosts(counters)
        grouping_sets = list(dict.fromkeys(assigned_sets.values()))
        columns = sorted(frozenset().union(*grouping_sets))
        df = self._table(model).withColumns(self._derived[model])
        counts = [
            row_count(df, counter.where).alias(counter.name) for counter in counters
        ]
        if len(grouping_sets) > 1:
            grouped = df.groupingSets(
                [[*map(named, cols)] for cols in grouping_sets], *map(named, columns)
            )
            agg_df = prevent_partition_coalescing(
                grouped.agg(*counts, grouping_id().alias("_set")), [*columns, "_set"]
            )
        else:
            agg_df = prevent_partition_coalescing(
                df.groupBy(*map(named, columns)).agg(*counts, lit(0).alias("_set")),
                columns,
            )

        def build_filter(grouping: _Grouping) -> str:
            return f"_set = {sum(1 << i for i, col in enumerate(columns[::-1]) if col not in assigned_sets[grouping])}"

        select_exprs = [
            expr(
                f"IF({build_filter(c.grouping)}, bigint({c.name}{' > 1' * c.repeats}), NULL) AS {c.name}"
            )
            for c in counters
        ]
        for index, cogroup in enumerate(self._meetings):
            if key_exprs := [
                when(expr(build_filter(g)), named(*g.columns))
                for g in cogroup
                if g.model == model
            ]:
                select_exprs.append(coalesce(*key_exprs).alias(f"_value_{index}"))
        return agg_df.select(select_exprs)

    def _hosts(self, counters: Sequence[_Counter]) -> dict[_Grouping, frozenset[str]]:
        """Map each of a model's groupings to the grouping set used to compute it.

        A uniqueness check needs a grouping set on its exact key. Other counts can be rolled up from a finer-grained
        set, but each set can feed only one cogroup.
        """
        assigned_sets = {
            counter.grouping: counter.grouping.columns
            for counter in counters
            if counter.repeats
        }
        join_groupings = [
            counter.grouping
            for counter in counters
            if counter.grouping.columns and not counter.repeats
        ]
        for grouping in join_groupings:
            used_sets = {assigned_sets.get(other) for other in join_groupings}
            supersets = (
                cols
                for cols in assigned_sets.values()
                if grouping.columns < cols and cols not in used_sets
            )
            assigned_sets.setdefault(grouping, next(supersets, grouping.columns))
        default_set = next(iter(assigned_sets.values()), frozenset())
        return {counter.grouping: default_set for counter in counters} | assigned_sets


def _aggregate_outcomes(
    df: DataFrame, failure_aggs: Sequence[tuple[Assertion, Column]]
) -> DataFrame:
    """Compute all failure counts in one aggregation over ``df`` and return one outcome row per assertion."""
    outcomes = [
        struct(
            *map(
                lit, (assertion.model, assertion.test_name, ",".join(assertion.columns))
            ),
            zeroifnull(count),
        )
        for assertion, count in failure_aggs
    ]
    outcomes_df = df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
    return outcomes_df.toDF("model", "test_name", "column_name", "failures").selectExpr(
        "*", "failures = 0 AS passed"
    )
