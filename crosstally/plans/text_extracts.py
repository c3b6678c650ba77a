"""Parse CSV files that were ingested line by line into typed tables.

The input has one row per line, as returned by ``sources.files.read_lines``. Line 1 of each file is the header.
Lines of a multiline field are treated as malformed; read such archives with ``sources.csv_files.LOSSLESS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, get

from crosstally.functions.columns import evaluate_once
from crosstally.functions.fields import parse_field, split_fields
from crosstally.sources import schemas
from crosstally.sources.history import COLUMNS, History
from crosstally.sources.stored import VersionedTable

# Legacy archives predate the verdict columns and contain only these.
_REQUIRED_COLUMNS = schemas.names(f"{schemas.RUN}, {schemas.CHECK}")


def parse_extract(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each data line, including malformed ones, into a typed row with a ``problem`` column.

    'field_count' sets every schema column to null. 'bad_value' means a non-empty field failed type conversion.
    """
    columns = schemas.names(schema)
    field_count_matches = f"field_count <=> {len(columns)}"
    return _parse_typed_lines(lines, schema, allow_padding=True).selectExpr(
        "file_name",
        "line_no",
        *(f"IF({field_count_matches}, {name}, NULL) AS {name}" for name in columns),
        f"CASE WHEN NOT {field_count_matches} THEN 'field_count' WHEN bad_value THEN 'bad_value' END AS problem",
    )


def parse_archives(lines: DataFrame) -> DataFrame:
    """Parse history archives in the legacy or current layout into typed rows, setting ``problem`` on invalid lines."""
    headers = lines.filter("line_no = 1").select(
        "file_name", array_size(split_fields(col("line_text")))
    )
    missing_required = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
    problem = f"""
        CASE WHEN coalesce(header_fields, 0) NOT IN ({len(_REQUIRED_COLUMNS)}, {len(COLUMNS)}) THEN 'bad_header'
             WHEN field_count IS DISTINCT FROM header_fields THEN 'field_count'
             WHEN bad_value THEN 'bad_value'
             WHEN {missing_required} THEN 'empty_field'
        END AS problem"""
    return (
        _parse_typed_lines(lines, schemas.HISTORY, allow_padding=False)
        .join(headers.toDF("file_name", "header_fields"), "file_name", "left")
        .selectExpr("file_name", "line_no", *COLUMNS, "line_text", problem)
    )


def restore_archives(
    lines: DataFrame, history: History, path: str
) -> tuple[DataFrame, DataFrame]:
    """Restore archived results to the history, skipping any that it already contains.

    Returns the accepted rows and the quarantined lines, both as stored under ``path``.
    """
    validated = parse_archives(lines).withColumns(
        {
            "outcome": expr("IF(problem IS NULL, 'accepted', 'quarantined')"),
            "line_text": expr("IF(problem IS NULL, NULL, line_text)"),
        }
    )
    stored = VersionedTable(lines.sparkSession, path).replace(
        validated, partition_by=["outcome"]
    )
    accepted = stored.filter("outcome = 'accepted'").select(
        "file_name", "line_no", *COLUMNS
    )
    history.append_new(accepted)
    return accepted, stored.filter("outcome = 'quarantined'").select(
        "file_name", "line_no", "line_text", "problem"
    )


def _parse_typed_lines(lines: DataFrame, schema: str, allow_padding: bool) -> DataFrame:
    types = schemas.column_types(schema)
    tokenized = lines.filter("line_no > 1 AND line_text != ''").select(
        "file_name",
        "line_no",
        "line_text",
        evaluate_once(split_fields(col("line_text"))).alias("fields"),
    )
    values = {
        name: parse_field(get("fields", i), types[name], allow_padding)
        for i, name in enumerate(types)
    }
    parse_failed = " OR ".join(
        f"({name} IS NULL AND get(fields, {i}) IS NOT NULL)"
        for i, name in enumerate(types)
    )
    return tokenized.withColumns(values).selectExpr(
        "*", "array_size(fields) AS field_count", f"{parse_failed} AS bad_value"
    )
