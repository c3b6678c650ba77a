import pytest

from crosstally.plans import diagnostics, loads, orders
from crosstally.sources import schemas
from crosstally.sources.stored import KeyedTable
from tests.builders import (
    DAY,
    POLICIES,
    SimulatedCrash,
    row_multiset,
    header,
    line,
    money,
    stop,
    table,
)

MONTH_START = DAY.replace(day=1)


def make_lines_df(*rows):
    return table(schemas.LOADED_LINES, rows)


def make_headers_df(*rows):
    return table(schemas.LOADED_HEADERS, rows)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_current_lines_are_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            line(1, load=1),
            line(2, value=5, load=1),
            line(None, load=1),
            line(None, load=1),
        ],
        [line(1, value=None, load=2), line(2, value=6, load=1)],
        [line(2, value=None, load=1), line(3, load=3), line(3, None, load=3)],
    ]
    current_lines = loads.CurrentLines(spark, tmp_path)
    for batch_index in order:
        current_lines.merge(make_lines_df(*batches[batch_index]))
    assert row_multiset(current_lines.table.read()) == row_multiset(
        [line(1, value=None, load=2), line(2, value=6, load=1), line(3, load=3)]
    )
    assert row_multiset(current_lines.keyless()) == row_multiset(
        [(*line(None, load=1), 2), (*line(3, None, load=3), 1)]
    )


@pytest.mark.parametrize("cut", [0, 1, 3])
def test_null_key_counts_are_independent_of_batch_boundaries(spark, tmp_path, cut):
    rows = [line(None, load=1), line(None, load=1), line(1, load=1), line(None, load=1)]
    current_lines = loads.CurrentLines(spark, tmp_path)
    for batch in (rows[:cut], rows[cut:], rows[:cut]):
        current_lines.merge(make_lines_df(*batch))
    for batch_id in ("monday", "tuesday", "monday"):
        current_lines.merge(make_lines_df(rows[0]), batch_id)
    assert row_multiset(current_lines.keyless()) == row_multiset([(*rows[0], 5)])


@pytest.mark.parametrize(
    "stopped, is_sent_again",
    [("journal", True), ("revenue", False), ("headers", True), ("lines", False)],
)
def test_corrections_retract_prior_revenue_despite_crash_at_any_commit(
    spark, tmp_path, monkeypatch, stopped, is_sent_again
):
    revenue = loads.IncrementalRevenue(spark, tmp_path)
    initial_headers = [
        header(n, customer=name, load=1)
        for n, name in enumerate(["moved", "cancels", "nulled", "calm"])
    ]
    revenue.apply(
        make_headers_df(*initial_headers),
        make_lines_df(*(line(n, load=1) for n in range(5))),
    )
    correction_batch = (
        make_headers_df(
            header(0, customer=None, load=2),
            header(1, "cancelled", load=2),
            header(4, customer=None, load=2),
        ),
        make_lines_df(
            line(0, 2, value=1, load=2),
            line(2, value=None, load=2),
            line(3, load=1),
            line(4, value=99, load=0),
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(getattr(revenue, stopped), "commit", stop)
        revenue.apply(*correction_batch)
    if is_sent_again:
        revenue.apply(*correction_batch)
    revenue.apply(make_headers_df(), make_lines_df(line(0, 3, value=100, load=3)))
    assert row_multiset(revenue.read()) == row_multiset(
        [
            (None, MONTH_START, money(121), 2, 4),
            ("nulled", MONTH_START, None, 1, 1),
            ("calm", MONTH_START, money(10), 1, 1),
        ]
    )
    assert "calm" not in {
        row.customer_id
        for row in spark.read.parquet(f"{tmp_path}/revenue/*-changes-*").collect()
    }


def test_every_loaded_line_is_clean_or_quarantined(tmp_path):
    latest_valid_line = line(1, value=7, load=2)
    rejected_rows = [
        (*line(1, value=9, load=1), "superseded"),
        (*latest_valid_line, "superseded"),
        (*line(1, value=None, load=3), "null_value"),
        (*line(None, load=1), "null_value"),
        (*line(8, load=1), "no_header"),
        (*line(8, load=1), "no_header"),
    ]
    clean_rows = [latest_valid_line, line(1, 2, material="", load=1)]
    headers_df = make_headers_df(
        header(1, None, load=1), header(1, load=2), header(None, load=1)
    )
    outcome = loads.quarantine_lines(
        headers_df,
        make_lines_df(*clean_rows, *(row[:-1] for row in rejected_rows)),
        tmp_path,
    )
    assert row_multiset(outcome.clean) == row_multiset(clean_rows) and row_multiset(
        outcome.quarantine
    ) == row_multiset(rejected_rows)
    assert dict(outcome.reason_counts.collect()) == {
        "superseded": 2,
        "null_value": 2,
        "no_header": 2,
    }


def test_repair_changes_only_mismatched_keys_and_is_idempotent(spark, tmp_path):
    schema = "k int, v string"
    keyed_table = KeyedTable(spark, tmp_path / "table", schema, ["k"])
    keyed_table.replace(
        table(
            schema,
            [
                (1, "a"),
                (2, None),
                (3, "c"),
                (3, "c"),
                (9, "z"),
                (None, "y"),
                (None, "x"),
            ],
        )
    )
    expected_df = table(schema, [(1, "a"), (2, "b"), (3, "c"), (4, "d")])
    assert row_multiset(
        loads.repair(keyed_table, expected_df, tmp_path / "log")
    ) == row_multiset(
        [
            (2, "update", 1),
            (3, "deduplicate", 2),
            (4, "insert", 0),
            (9, "delete", 1),
            (None, "delete", 2),
        ]
    )
    assert row_multiset(keyed_table.read()) == row_multiset(expected_df)
    assert loads.repair(keyed_table, expected_df, tmp_path / "log").isEmpty()


def test_reports_first_failing_layer_for_each_line():
    source = {
        "vbak": table(schemas.HEADERS, map(header, range(7))),
        "vbap": table(schemas.LINES, map(line, range(7))),
    }
    expected_df = orders.prep_sales_orders(source["vbak"], source["vbap"])
    loaded_lines_df = make_lines_df(
        line(1), line(1), line(2, material=None), *map(line, range(3, 7))
    )
    loaded_headers_df = make_headers_df(
        header(2), header(3, "cancelled"), header(4), header(4), header(5), header(6)
    )
    serve_df = orders.serve_sales_orders(expected_df.filter("order_id = 6"))
    layers = orders.layers_to_check(loaded_headers_df, loaded_lines_df, serve_df)
    assert row_multiset(
        diagnostics.first_failing_layer(source, layers).drop("item_id")
    ) == row_multiset(
        [
            (0, "landing", "missing", 0),
            (1, "landing", "duplicated", 2),
            (2, "landing", "changed", 1),
            (3, "prep", "missing", 0),
            (4, "prep", "duplicated", 2),
            (5, "serve", "missing", 0),
        ]
    )


def test_rule_change_impact_when_revenue_nets_to_zero():
    headers_df = table(
        schemas.HEADERS, [header(1, "a"), header(2, "b"), header(3, "c", customer="C2")]
    )
    lines_df = table(
        schemas.LINES,
        [line(1, value=5), line(2, value=-5), line(3, value=0), line(3, 2, value=0)],
    )
    impact_df = diagnostics.rule_change_impact(headers_df, lines_df, POLICIES).filter(
        "environment = 'dev'"
    )
    assert row_multiset(
        impact_df.select(
            "excluded_status", "lost_customers", "row_diff_pct", "sum_diff_pct"
        )
    ) == row_multiset(
        [("a", 0, 25.0, 100.0), ("b", 0, 25.0, 100.0), ("c", 1, 50.0, 0.0)]
    )
