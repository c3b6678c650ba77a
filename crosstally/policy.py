"""Per-environment tolerances and permissions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    from_json,
    lit,
    map_values,
    try_element_at,
    when,
)

from crosstally.sources import schemas

MAX_ENVIRONMENTS = 1_000


class UnknownEnvironmentError(ValueError):
    pass


@dataclass(frozen=True)
class Policy:
    """Tolerances are percentages. ``confidence_threshold`` is the minimum confidence for an 'expected' verdict."""

    environment: str
    row_count_diff_pct: float
    sum_diff_pct: float
    sample_mismatch_pct: float
    confidence_threshold: float
    can_publish_docs: bool = False
    can_create_ticket: bool = True
    can_auto_resolve: bool = False
    requires_human_approval: bool = True

    def __post_init__(self) -> None:
        # A null tolerance is never exceeded, so it would let every check pass.
        if missing_fields := [
            name for name, value in asdict(self).items() if value is None
        ]:
            raise ValueError(
                f"the policy of {self.environment!r} lacks {', '.join(missing_fields)}"
            )

    def as_column(self) -> Column:
        return from_json(lit(json.dumps(asdict(self))), schemas.POLICY)


class Policies:
    """Policies keyed by environment. They are embedded in query plans as literals, so lookups need no join."""

    def __init__(self, policies: Iterable[Policy]) -> None:
        policy_list = list(policies)
        self._by_environment = {policy.environment: policy for policy in policy_list}
        if len(self._by_environment) != len(policy_list):
            raise ValueError("an environment has more than one policy")

    @classmethod
    def from_table(cls, table: DataFrame) -> Policies:
        rows = table.select(schemas.names(schemas.POLICY)).take(MAX_ENVIRONMENTS + 1)
        if len(rows) > MAX_ENVIRONMENTS:
            raise ValueError(f"a policy table has at most {MAX_ENVIRONMENTS} rows")
        return cls(Policy(*row) for row in rows)

    def __getitem__(self, environment: str) -> Policy:
        self.require(environment)
        return self._by_environment[environment]

    def require(self, environment: str) -> None:
        if environment not in self._by_environment:
            known = ", ".join(sorted(self._by_environment))
            raise UnknownEnvironmentError(
                f"no policy for environment {environment!r}; known are: {known}"
            )

    def of(self, environment: Column | str) -> Column:
        """Return the policy for each row's environment as a struct, or null if there is none."""
        return try_element_at(self._as_map(), environment)

    def each(self) -> Column:
        """Explode each row into one row per environment, with that environment's policy."""
        return explode(map_values(self._as_map()))

    def _as_map(self) -> Column:
        policies_json = json.dumps(
            {name: asdict(policy) for name, policy in self._by_environment.items()}
        )
        return from_json(lit(policies_json), f"map<string, struct<{schemas.POLICY}>>")


def tolerance(policy: Column, metric: Column) -> Column:
    """Return the policy's percentage tolerance for a metric, or null if the metric is not covered."""
    return (
        when(metric == "row_count", policy["row_count_diff_pct"])
        .when(metric.startswith("sum_"), policy["sum_diff_pct"])
        .when(metric == "sample_mismatch_pct", policy["sample_mismatch_pct"])
    )
