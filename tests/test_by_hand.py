"""Compare query results on a small synthetic warehouse with manually calculated values.

Order 1 is valid but was loaded twice. Order 2 lost a line during the load and has an incorrect amount in the serve
layer. Order 3 is cancelled, but its loaded header is stale and it still appears in the serve layer. Order 4 has no
loaded header, and order 9 is not in the source.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from crosstally.queries import (
    assertions,
    catalog,
    diagnostics,
    history,
    loads,
    reconciliation,
    warehouse,
)
from crosstally.sources import schemas
from tests.builders import (
    DAY,
    NOON,
    arrow,
    at,
    row_multiset,
    build,
    make_sql_diff,
    header,
    line,
    model,
    money,
    result,
)

EARLIER_DAY = date(2026, 2, 27)
FEBRUARY = EARLIER_DAY.replace(day=1)
MARCH = DAY.replace(day=1)


def served(order_id, value, material="M1", status="completed"):
    return order_id, "C1", DAY, status, False, 1, material, 1, money(value)


TABLES = {
    "vbak": [
        header(1),
        header(2),
        header(3, "cancelled"),
        header(4, customer="C2", day=EARLIER_DAY),
    ],
    "vbap": [
        line(1, 1, 10),
        line(2, 1, 20),
        line(2, 2, 30, "M2"),
        line(3, 1, 40),
        line(4, 1, 50, "M3"),
    ],
    "loaded_vbak": [
        header(1, load=1),
        header(2, load=1),
        header(3, "in_process", load=1),
    ],
    "loaded_vbap": [
        line(1, 1, 10, load=1),
        line(2, 1, 20, load=1),
        line(3, 1, 40, load=1),
        line(1, 1, 10, load=2),
        line(4, 1, 50, "M3", load=2),
        line(9, 1, 5, load=2),
        line(None, 1, None, load=2),
    ],
    "serve_snapshot": [
        served(1, 10),
        served(1, 10),
        served(2, 25),
        served(3, 40),
        served(9, 5),
    ],
    "env_policy": [
        (name, 10, 10, 30, 0.5, True, True, True, True) for name in ("dev", "qa", "prd")
    ],
    "check_history": [
        result("calm"),
        result("off", target_value=98.5),
        result("off", target_value=99.7, table_pair="a -> b"),
        result("change", "flag", trigger_type="code_change"),
    ],
    "code_changes": [
        ("r1", 1, NOON, make_sql_diff("prep_a", "util_a", "prep_gone")),
        ("r2", 7, NOON, make_sql_diff("prep_a")),
    ],
    "model_builds": [build(1, [model("prep_a"), model("serve_a"), model("util_a")])],
    "doc_pages": [
        (1, "shop", "dbt model: prep_a", None, 1),
        (2, "shop", "dbt model: prep_gone", None, 1),
    ],
}

EXPECTED = {
    warehouse.extract_load: [("vbak", 4, 4, None), ("vbap", 5, 4, money(150))],
    assertions.assert_not_null: [(*line(None, 1, None, load=2), "order_id,net_value")],
    reconciliation.full_row_check: [
        ("landing", 5, 4, 20.0, 30.0, "pass"),
        ("prep", 4, 2, 50.0, 30.0, "flag"),
        ("serve", 4, 1, 75.0, 30.0, "flag"),
    ],
    diagnostics.reconcile_by_day: [
        (DAY, 3, 5, money(60), money(90), 2 / 3 * 100, 50.0, "flag"),
        (EARLIER_DAY, 1, 0, money(50), money(0), 100.0, 100.0, "flag"),
    ],
    diagnostics.reconcile_by_material: [
        ("M1", 3, 6, 3, 4, money(70), money(85), money(20), money(10), False),
        ("M2", 1, 0, 1, 0, money(30), money(0), money(30), None, False),
        ("M3", 1, 1, 1, 1, money(50), money(50), money(50), money(50), True),
    ],
    diagnostics.reconcile_monthly_revenue: [
        ("C1", MARCH, money(60), money(90), 2, 4, 3, 5, money(30)),
        ("C2", FEBRUARY, money(50), money(0), 1, 0, 1, 0, money(-50)),
    ],
    diagnostics.value_gap_bridge: [
        ("null_key", 0, 0, money(0)),
        ("not_in_source", 0, 1, money(5)),
        ("excluded_in_source", 0, 1, money(40)),
        ("missing", 2, 0, money(-80)),
        ("duplicated", 1, 2, money(10)),
        ("value_changed", 1, 1, money(5)),
        ("equal", 0, 0, money(0)),
    ],
    loads.load_batch_audit: [
        (1, at(hours=1), at(hours=1), 3, 0, 3, 0, 0, 0),
        (2, at(hours=2), at(hours=2), 4, 1, 2, 1, 1, 1),
    ],
    loads.stale_headers: [
        (*header(3, "cancelled"), "different", False, False, True),
        (*header(4, customer="C2", day=EARLIER_DAY), "missing", None, None, None),
    ],
    history.tolerance_replay: [
        ("dev", "row_count", 2, pct, int(pct < 1.5))
        for pct in (0, 0.1, 0.5, 1, 2, 5, 10)
    ],
    catalog.docs_worklist: [
        ("r1", "prep_a", 1, "prep", "publish"),
        ("r1", "util_a", 1, "util", "other_layer"),
        ("r1", "prep_gone", 1, None, "unknown_model"),
        ("r2", "prep_a", 7, None, "no_manifest"),
    ],
    catalog.documentation_gaps: [
        ("shop", "dbt model: serve_a", "no_page"),
        ("shop", "dbt model: prep_gone", "retired_model"),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        pq.write_table(
            arrow(schemas.BY_TABLE[name], rows), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_manually_calculated_results(spark, tables, query):
    assert row_multiset(query(spark, tables)) == row_multiset(EXPECTED[query])
