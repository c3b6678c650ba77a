"""Load user-declared data tests in dbt's layout: YAML schema files and one SQL file per query.

A schema file lists models, their columns, and model-level or column-level tests::

    models:
      - name: invoice_lines
        tests:
          - unique_combination_of_columns: {combination_of_columns: [invoice_id, line_no]}
        columns:
          - name: invoice_id
            tests:
              - not_null
              - relationships: {to: ref('invoices'), field: id}
          - name: unit
            tests:
              - accepted_values:
                  arguments: {values: [kg, piece]}
                  config: {severity: warn, where: quantity > 0}

A SQL file selects the failing rows in Spark SQL, using ``{{ ref('model') }}`` to reference a model.
"""

from __future__ import annotations

import json
import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import assertions
from crosstally.operators.assertions import Assertion, QueryAssertion
from crosstally.sources.files import Tables

_REF_PATTERN = r"""ref\(\s*['"]([^'"]+)['"]\s*\)"""
_TEMPLATE_REF_PATTERN = re.compile(r"\{\{-?\s*" + _REF_PATTERN + r"\s*-?\}\}")
_TEMPLATE_COMMENT_PATTERN = re.compile(r"\{#.*?#\}", re.DOTALL)
# Test settings that do not affect execution.
_METADATA_KEYS = ("description", "tags", "meta")


@dataclass(frozen=True)
class DeclaredTest:
    """A parsed test, holding either an ``assertion`` or a declaration error in ``problem``."""

    name: str
    assertion: Assertion | None = None
    problem: str | None = None
    only_warns: bool = False


def read_declared_tests(spark: SparkSession, folder: str | Path) -> list[DeclaredTest]:
    """Load the tests from all ``.yml``, ``.yaml`` and ``.sql`` files under a local folder.

    Schema tests are named ``KIND_MODEL_COLUMN`` unless they set ``name``; SQL tests are named after their file.
    Duplicate names get a numeric suffix. A test or file that cannot be parsed is returned with ``problem`` set.
    """
    if not Path(folder).is_dir():
        raise FileNotFoundError(f"there is no folder {folder}")
    tests: dict[str, DeclaredTest] = {}
    for file in sorted(Path(folder).rglob("*")):
        for test in _read_test_file(spark, file):
            candidate_names = (
                test.name if suffix == 1 else f"{test.name}_{suffix}"
                for suffix in count(1)
            )
            name = next(name for name in candidate_names if name not in tests)
            tests[name] = replace(test, name=name)
    return list(tests.values())


def _read_test_file(spark: SparkSession, file: Path) -> Iterator[DeclaredTest]:
    try:
        if file.suffix == ".sql":
            yield DeclaredTest(
                file.stem,
                QueryAssertion(
                    "",
                    file.stem,
                    (),
                    partial(_run_templated_sql, spark, file.read_text("utf-8")),
                ),
            )
        elif file.suffix in (".yml", ".yaml"):
            for model in _get_list(
                _parse_yaml(spark, file.read_text("utf-8")) or {}, "models"
            ):
                model_name = str(model["name"])
                for column, node in [
                    (None, model),
                    *((col["name"], col) for col in _get_list(model, "columns")),
                ]:
                    for entry in _get_list(node, "tests") + _get_list(
                        node, "data_tests"
                    ):
                        yield from _parse_test_entry(
                            entry, model_name, [] if column is None else [str(column)]
                        )
    except KeyError as missing_key:
        yield DeclaredTest(file.name, problem=f"a model or column has no {missing_key}")
    except (OSError, ValueError, TypeError) as error:
        yield DeclaredTest(file.name, problem=str(error))


def _parse_yaml(spark: SparkSession, text: str) -> object:
    """Parse YAML with Spark's bundled SnakeYAML to avoid an extra dependency."""
    parser = "org.yaml.snakeyaml.Yaml"
    writer = "com.fasterxml.jackson.databind.ObjectMapper"
    try:
        return json.loads(
            getattr(spark._jvm, writer)().writeValueAsString(
                getattr(spark._jvm, parser)().load(text)
            )
        )
    except Py4JJavaError as error:
        raise ValueError(
            f"not valid YAML: {' '.join(error.java_exception.getMessage().split())}"
        ) from None


def _get_list(node: object, key: str) -> list:
    if not isinstance(node, dict) or not isinstance(node.get(key) or [], list):
        raise ValueError(f"expected a list under {key!r}")
    return node.get(key) or []


def _parse_test_entry(
    entry: object, model: str, columns: Sequence[str]
) -> Iterator[DeclaredTest]:
    test_type, raw_settings = (
        next(iter(entry.items()))
        if isinstance(entry, dict) and len(entry) == 1
        else (str(entry), None)
    )
    test_type = test_type.rpartition(".")[2]
    name = "_".join([test_type, model, *columns])
    try:
        settings = dict(raw_settings or {})
        settings |= {**settings.pop("arguments", {}), **settings.pop("config", {})}
        name, severity = (
            str(settings.pop("name", name)),
            str(settings.pop("severity", "error")).lower(),
        )
        is_enabled = settings.pop("enabled", True)
        row_filter = settings.pop("where", None)
        if not is_enabled:
            return
        if test_type not in _ASSERTION_FACTORIES:
            raise ValueError(
                f"unknown kind of test; use one of {', '.join(_ASSERTION_FACTORIES)}"
            )
        if severity not in ("warn", "error"):
            raise ValueError("severity is warn or error")
        arguments = {
            key: value for key, value in settings.items() if key not in _METADATA_KEYS
        }
        assertion = _ASSERTION_FACTORIES[test_type](model, *columns, **arguments)
        yield DeclaredTest(
            name,
            _with_row_filter(assertion, row_filter) if row_filter else assertion,
            only_warns=severity == "warn",
        )
    except (ValueError, TypeError) as error:
        yield DeclaredTest(name, problem=str(error))


def relationships(model: str, column: str, to: str, field: str) -> Assertion:
    ref_match = re.search(_REF_PATTERN, to)
    return assertions.relationship(
        model, column, ref_match[1] if ref_match else to, field
    )


def unique_combination_of_columns(
    model: str, *, combination_of_columns: Sequence[str]
) -> Assertion:
    return assertions.composite_key(model, *combination_of_columns)


_ASSERTION_FACTORIES: dict[str, Callable[..., Assertion]] = {
    "not_null": assertions.not_null,
    "unique": assertions.unique,
    "accepted_values": assertions.accepted_values,
    "relationships": relationships,
    "unique_combination_of_columns": unique_combination_of_columns,
}


def _with_row_filter(assertion: Assertion, row_filter: str) -> Assertion:
    """Restrict an assertion to its model's rows that match a SQL predicate. Parent tables are not filtered."""
    filtered_assertion = replace(
        assertion, model=f"{assertion.model} where {row_filter}"
    )

    def find_violations(models: Tables) -> DataFrame:
        return filtered_assertion.counted_violations(
            ChainMap(
                {filtered_assertion.model: models[assertion.model].filter(row_filter)},
                models,
            ),
            {},
        )

    return QueryAssertion(
        assertion.model,
        assertion.test_name,
        assertion.columns,
        find_violations,
        assertion.rows_each,
    )


def _run_templated_sql(spark: SparkSession, template: str, models: Tables) -> DataFrame:
    parts = _TEMPLATE_REF_PATTERN.split(
        _TEMPLATE_COMMENT_PATTERN.sub("", template).strip().removesuffix(";")
    )
    sql_fragments = parts[0::2]
    model_names = parts[1::2]
    if any(re.search(r"\{[{%]", fragment) for fragment in sql_fragments):
        raise ValueError("the only template expression allowed is {{ ref('model') }}")
    if not model_names:
        raise ValueError("the query refers to no model")
    parts[0::2] = [
        fragment.replace("{", "{{").replace("}", "}}") for fragment in sql_fragments
    ]
    parts[1::2] = [f"{{model_{model_names.index(name)}}}" for name in model_names]
    # Wrap the SQL in a subquery so DDL, DML and other commands are rejected instead of executed.
    query = f"SELECT * FROM (\n{''.join(parts)}\n)"
    return spark.sql(
        query,
        **{
            f"model_{model_names.index(name)}": models[name]
            for name in set(model_names)
        },
    )
