"""Run user-declared data tests and report the offending values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.operators.assertions import JoinSpec, QueryAssertion, offending_values
from crosstally.operators.keyed import union_all
from crosstally.operators.suites import run_assertions
from crosstally.session import run_in_parallel, create_local_df, materialize
from crosstally.sources.declared_tests import DeclaredTest, read_declared_tests
from crosstally.sources.files import Tables

FINDINGS_SCHEMA = "test_name string, offending_value string, status string, offending_rows bigint, reason string"

_MAX_CONCURRENT_TESTS = 8
_TEST_ERRORS = (PySparkException, Py4JJavaError, LookupError, ValueError, TypeError)


def audit(
    spark: SparkSession,
    models: Tables,
    tests_dir: str | Path,
    pairings: Mapping[str, JoinSpec] | None = None,
) -> DataFrame:
    """Run the tests declared under ``tests_dir`` and return one row per test and offending value.

    Each such row has an ``offending_rows`` count and ``status`` 'fail', or 'warn' for a test of that severity. A test
    with no violations produces one 'pass' row. A test that cannot be parsed, resolved or executed produces one 'error'
    row with the ``reason`` and does not stop the other tests.

    Tests from schema files first share one scan of each model. Only failing tests rescan it for offending values.
    """
    tests = [_resolved(test, models) for test in read_declared_tests(spark, tests_dir)]
    failure_counts = _failure_counts(
        [test for test in tests if not test.problem], models, pairings
    )
    findings = []
    for batch in batched(tests, _MAX_CONCURRENT_TESTS):
        tasks = [
            partial(
                _get_test_findings,
                test,
                models,
                pairings,
                failure_counts.get(test.name),
            )
            for test in batch
        ]
        findings += run_in_parallel(spark, *tasks)
    local_findings_df = create_local_df(
        spark, [item for item in findings if isinstance(item, tuple)], FINDINGS_SCHEMA
    )
    return union_all(
        [local_findings_df, *(item for item in findings if not isinstance(item, tuple))]
    )


def _resolved(test: DeclaredTest, models: Tables) -> DeclaredTest:
    """Return the test, with ``problem`` set if it references a missing model or column. No data is read."""
    try:
        if test.assertion:
            offending_values(test.assertion, models)
    except _TEST_ERRORS as error:
        return replace(test, problem=_summarize_error(error))
    return test


def _failure_counts(
    tests: Sequence[DeclaredTest],
    models: Tables,
    pairings: Mapping[str, JoinSpec] | None,
) -> dict[str, int]:
    """Return failure counts by test name from the shared scan.

    If the scan raises, return an empty dict so that each test runs separately and the faulty one is isolated.
    """
    assertions = [
        replace(test.assertion, test_name=test.name)
        for test in tests
        if not isinstance(test.assertion, QueryAssertion)
    ]
    try:
        return dict(
            run_assertions(assertions, models, pairings)
            .select("test_name", "failures")
            .collect()
        )
    except _TEST_ERRORS:
        return {}


def _get_test_findings(
    test: DeclaredTest,
    models: Tables,
    pairings: Mapping[str, JoinSpec] | None,
    failures: int | None,
) -> tuple | DataFrame:
    """Return a test's findings as a single row tuple or a materialized DataFrame."""
    if test.problem:
        return test.name, None, "error", None, test.problem
    pass_row = (test.name, None, "pass", 0, None)
    status = "warn" if test.only_warns else "fail"
    if failures == 0:
        return pass_row
    if failures and test.assertion.test_name == "not_null":
        return test.name, None, status, failures, None
    try:
        df = materialize(
            offending_values(test.assertion, models, pairings), "offending-values"
        )
    except _TEST_ERRORS as error:
        return test.name, None, "error", None, _summarize_error(error)
    return (
        pass_row
        if df.isEmpty()
        else df.withColumns({"test_name": lit(test.name), "status": lit(status)})
    )


def _summarize_error(error: Exception) -> str:
    if isinstance(error, KeyError):
        return f"there is no model {error}"
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
