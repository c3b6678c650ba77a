"""Build the evidence used to classify flagged code-change runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    expr,
    format_string,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
)

from crosstally.functions.numbers import shortest_decimal, two_decimals
from crosstally.functions.text import first_non_empty
from crosstally.operators.keyed import skew_aware_join, repartition_by_key
from crosstally.operators.series import Groups
from crosstally.sources import schemas

FLAGGED_CHANGE = "trigger_type = 'code_change' AND status = 'flag'"

# Placeholders for missing evidence fields.
NO_TABLES = "(none)"
NO_DIFF = "(no diff provided)"
NO_DESCRIPTION = "(no description provided)"

# Matches the leading table name on either side of a table pair: 'vbap (excl. cancelled)' yields vbap.
_LEADING_NAME_PATTERN = r"(?U)\A\s*([A-Za-z0-9_]+)"

# Each table name requires a scan of the diff, so a run's names are hashed into buckets to spread the work across tasks.
_NUM_BUCKETS = 1024


def touched_tables(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each ``table_name`` in a check above its threshold, per run, with ``touched`` true if the diff contains it.

    The stored status is ignored, and the name may occur anywhere in the diff. Single-name buckets, the common
    case, are searched right after the join. The diff is shuffled again only for buckets with multiple names.
    """
    buckets = (
        results.filter("diff_pct > threshold")
        .select("run_id", explode(split("table_pair", " -> ")).alias("side"))
        .select(
            "run_id",
            regexp_extract("side", _LEADING_NAME_PATTERN, 1).alias("table_name"),
        )
        .filter("table_name != ''")
        .groupBy("run_id", pmod(F.hash("table_name"), lit(_NUM_BUCKETS)).alias("lot"))
        .agg(collect_set("table_name").alias("names"))
        .join(changes, "run_id", "left")
        .selectExpr(
            "run_id",
            "lot",
            "names",
            "IF(size(names) = 1, contains(sql_diff, names[0]), NULL) AS found",
            "IF(size(names) > 1, sql_diff, NULL) AS sql_diff",
        )
    )
    matches_expr = "transform(names, name -> struct(name, coalesce(found, contains(sql_diff, name), false)))"
    return repartition_by_key(buckets, "lot").selectExpr(
        "run_id", f"inline({matches_expr}) AS (table_name, touched)"
    )


def find_runs_with_touched_tables(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct runs that have at least one touched table, with ``touched`` set to true."""
    return (
        touched_tables(results, changes)
        .filter("touched")
        .select("run_id", "touched")
        .distinct()
    )


def build_run_evidence(
    history: DataFrame, changes: DataFrame, chosen: str = FLAGGED_CHANGE
) -> DataFrame:
    """Build the classifier input (results, touched tables and change) for each run with a row matching ``chosen``.

    Only the rows of those runs are formatted. In large runs, duplicate rows are counted and expanded at the end.
    """
    run_ids = history.filter(chosen).select("run_id").distinct()
    checks = skew_aware_join(history, run_ids, "run_id", "semi").select(
        "run_id", "environment", *schemas.names(schemas.CHECK)
    )
    aggregations = (
        expr("max(environment) AS environment"),
        expr("sum(count) AS total_checks"),
        expr("sum(IF(status = 'flag', count, 0)) AS flagged_checks"),
    )
    result_line = struct(
        "check_type", "table_pair", "metric", _format_result_line().alias("text")
    )
    lines_by_run = Groups(history, ["run_id"]).gathered(
        checks, result_line, "lines", *aggregations
    )
    results = lines_by_run.withColumn(
        "results_text", array_join("lines.text", "\n")
    ).drop("lines")
    touched_by_run = (
        touched_tables(history.filter("trigger_type = 'code_change'"), changes)
        .filter("touched")
        .groupBy("run_id")
        .agg(expr("array_join(sort_array(collect_list(table_name)), ', ') AS touched"))
    )
    return (
        results.join(touched_by_run, "run_id", "left")
        .join(changes, "run_id", "left")
        .select(
            *results.columns,
            first_non_empty(col("touched"), otherwise=NO_TABLES).alias(
                "touched_tables"
            ),
            first_non_empty(col("sql_diff"), otherwise=NO_DIFF).alias("diff_text"),
            first_non_empty(col("pr_description"), otherwise=NO_DESCRIPTION).alias(
                "description_text"
            ),
        )
    )


def _format_result_line() -> Column:
    return format_string(
        "- [%s] check_type=%s table=%s metric=%s source_value=%s target_value=%s diff_pct=%s%% threshold=%s%%",
        expr("IF(status = 'flag', 'FLAGGED', 'pass')"),
        "check_type",
        "table_pair",
        "metric",
        shortest_decimal(col("source_value")),
        shortest_decimal(col("target_value")),
        two_decimals(col("diff_pct")),
        two_decimals(col("threshold")),
    )
