"""Tests for parsing CSV extracts and restoring archives. The malformed lines are synthetic."""

from crosstally.plans.text_extracts import parse_extract, restore_archives
from crosstally.sources import schemas
from crosstally.sources.history import COLUMNS, History
from tests.builders import DAY, row_multiset, table


def make_csv_lines_df(**files):
    rows = [
        (file_name, line_number, "any", text)
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]
    return table(schemas.CSV_LINES, rows)


def test_parse_extract_keeps_every_record_and_labels_errors():
    lines = [
        "heading",
        ' 1 ," a,""b""",2026-03-02,NULL',
        "",
        ',"",,',
        "x,c,2026-02-30,s",
        "1,c,2026-03-02",
        '1,"c,d,e',
    ]
    assert row_multiset(
        parse_extract(make_csv_lines_df(f=lines), schemas.HEADERS).drop("file_name")
    ) == row_multiset(
        [
            (2, 1, ' a,"b"', DAY, "NULL", None),
            (4, None, None, None, None, None),
            (5, None, "c", None, "s", "bad_value"),
            (6, None, None, None, None, "field_count"),
            (7, None, None, None, None, "field_count"),
        ]
    )


def test_restore_archives_loads_or_quarantines_each_line_and_is_idempotent(
    spark, tmp_path
):
    legacy_line = "r1,dev,data_load,2025-01-02 03:04:05.6,aggregate,a -> b,row_count,1,1e0,0.0,5,pass"
    current_line = legacy_line.replace("r1", "r2") + ",expected,0.5,true,"
    lines_df = make_csv_lines_df(
        old=[
            ",".join(COLUMNS[:12]),
            legacy_line,
            legacy_line,
            current_line,
            legacy_line.replace("dev", ""),
            legacy_line.replace(",1,", ", 1,"),
        ],
        new=[",".join(COLUMNS), current_line, "", legacy_line, current_line + "maybe"],
        other=["a,b", "1,2"],
    )
    history = History(spark, tmp_path / "history")
    for _ in range(2):
        accepted_df, quarantined_df = restore_archives(
            lines_df, history, tmp_path / "lines"
        )
    assert row_multiset(accepted_df.select("run_id", "confidence", "downgraded")) == {
        ("r1", None, None): 2,
        ("r2", 0.5, None): 1,
    }
    assert row_multiset(history.read()) == row_multiset(accepted_df.select(COLUMNS))
    assert row_multiset(quarantined_df.drop("line_text")) == row_multiset(
        [
            ("old", 4, "field_count"),
            ("old", 5, "empty_field"),
            ("old", 6, "bad_value"),
            ("new", 4, "field_count"),
            ("new", 5, "bad_value"),
            ("other", 2, "bad_header"),
        ]
    )
