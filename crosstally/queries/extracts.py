"""Queries that parse the inbox CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally.plans.text_extracts import parse_extract, restore_archives
from crosstally.session import create_scratch_folder
from crosstally.sources import schemas
from crosstally.sources.files import ParquetTables
from crosstally.sources.history import History


def _read_csv_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["csv_lines"].filter(col("dataset") == dataset)


_SPLIT_LINES_CTE = """split_lines AS (
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda x:
                  nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
    FROM csv_lines WHERE line_text <> '')"""

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DOUBLE_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _safe_cast_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def _landing_sql(dataset: str, column_exprs: dict[str, str]) -> str:
    field_count_matches = f"len(f) = {len(column_exprs)}"
    select_list = ", ".join(
        f"CASE WHEN {field_count_matches} THEN {expr} END AS {name}"
        for name, expr in column_exprs.items()
    )
    cast_failed = " OR ".join(
        f"f[{i}] IS NOT NULL AND {name} IS NULL"
        for i, name in enumerate(column_exprs, 1)
    )
    return f"""
        WITH {_SPLIT_LINES_CTE}
        SELECT file_name, line_no, {select_list},
               CASE WHEN NOT {field_count_matches} THEN 'field_count' WHEN {cast_failed} THEN 'bad_value' END AS problem
        FROM split_lines WHERE dataset = '{dataset}' AND line_no > 1"""


def landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order header extracts into a typed table, keeping and flagging malformed rows."""
    return parse_extract(_read_csv_lines(spark, data_dir, "vbak"), schemas.HEADERS)


LANDING_HEADERS_SQL = _landing_sql(
    "vbak",
    {
        "order_id": _safe_cast_sql("trim(f[1], ' ')", _INTEGER_PATTERN, "BIGINT"),
        "customer_id": "f[2]",
        "order_date": _safe_cast_sql("trim(f[3], ' ')", _DATE_PATTERN, "DATE"),
        "status": "f[4]",
    },
)


def landing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order line extracts into a typed table with decimal amounts, keeping and flagging malformed rows."""
    return parse_extract(_read_csv_lines(spark, data_dir, "vbap"), schemas.LINES)


LANDING_ITEMS_SQL = _landing_sql(
    "vbap",
    {
        "order_id": _safe_cast_sql("trim(f[1], ' ')", _INTEGER_PATTERN, "BIGINT"),
        "item_id": _safe_cast_sql("trim(f[2], ' ')", _INTEGER_PATTERN, "BIGINT"),
        "material_id": "f[3]",
        "quantity": _safe_cast_sql("trim(f[4], ' ')", _INTEGER_PATTERN, "INTEGER"),
        "net_value": _safe_cast_sql(
            "trim(f[5], ' ')", _INTEGER_PATTERN + "([.][0-9]+)?", "DECIMAL(15,2)"
        ),
    },
)


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived history files in either schema version and return the accepted rows."""
    restore_dir = create_scratch_folder(spark, "restore")
    history = History(spark, f"{restore_dir}/history")
    accepted_df, _ = restore_archives(
        _read_csv_lines(spark, data_dir, "history"), history, f"{restore_dir}/lines"
    )
    return accepted_df


_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
)

ARCHIVE_RESTORE_SQL = f"""
WITH {_SPLIT_LINES_CTE}, typed AS (
    SELECT file_name, line_no, f[1] AS run_id, f[2] AS environment, f[3] AS trigger_type,
           {_safe_cast_sql("f[4]", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS run_timestamp,
           f[5] AS check_type, f[6] AS table_pair, f[7] AS metric,
           {_safe_cast_sql("f[8]", _DOUBLE_PATTERN, "DOUBLE")} AS source_value, {_safe_cast_sql("f[9]", _DOUBLE_PATTERN, "DOUBLE")} AS target_value,
           {_safe_cast_sql("f[10]", _DOUBLE_PATTERN, "DOUBLE")} AS diff_pct, {_safe_cast_sql("f[11]", _DOUBLE_PATTERN, "DOUBLE")} AS threshold,
           f[12] AS status, f[13] AS final_classification, {_safe_cast_sql("f[14]", _DOUBLE_PATTERN, "DOUBLE")} AS confidence,
           {_safe_cast_sql("f[15]", "true|false", "BOOLEAN")} AS pr_claims_no_impact,
           {_safe_cast_sql("f[16]", "true|false", "BOOLEAN")} AS downgraded, f
    FROM split_lines s
    WHERE dataset = 'history' AND line_no > 1 AND len(f) IN (12, 16) AND list_count(f[:12]) = 12
      AND len(f) = (SELECT len(h.f) FROM split_lines h WHERE h.file_name = s.file_name AND h.line_no = 1))
SELECT * EXCLUDE (f) FROM typed
WHERE run_timestamp IS NOT NULL AND isfinite(source_value) AND isfinite(target_value) AND isfinite(diff_pct)
  AND isfinite(threshold) AND (f[14] IS NULL OR isfinite(confidence))
  AND (f[15] IS NULL) = (pr_claims_no_impact IS NULL) AND (f[16] IS NULL) = (downgraded IS NULL)
"""
