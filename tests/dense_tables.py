"""Generate low-cardinality synthetic tables so that every query encounters ties, duplicates, nulls and cycles."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from crosstally.sources import schemas
from tests.builders import answer, arrow, make_sql_diff, model, money

_TIMESTAMPS = [
    datetime(2025, 10, 1),
    datetime(2026, 1, 1),
    datetime(2026, 5, 1),
    datetime(2026, 6, 1),
]
_MODELS = ["landing_a", "prep_a", "prep_é", "serve_a", "serve_b", "util_a"]


class _RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, values, max_count):
        return [self.choice(values) for _ in range(self.randint(0, max_count))]

    def moment(self):
        return self.choice(_TIMESTAMPS) + self.one(
            *(timedelta(seconds=offset) for offset in (-1e-6, 0, 0, 3_600, 3_601))
        )

    def spoilt(self, rows, row_factory):
        """Emit each row zero to three times, occasionally replacing a value with null or one from a new row."""
        copies = [row for row in rows for _ in range(self.one(0, 1, 1, 1, 2, 3))]
        return [
            tuple(
                self.choices((*values, None), (14, 1, 1))[0]
                for values in zip(row, row_factory())
            )
            for row in copies
        ]


def write_tables(output_dir: Path, seed: int) -> None:
    rng = _RandomDataGenerator(seed)
    policies = [
        ("dev", 25, 50, 75, 0.5, True, True, True, False),
        ("qa", 1, 2, 3, 0.55, False, True, False, True),
    ]
    tables = {
        "env_policy": policies,
        **_generate_order_tables(rng),
        **_generate_run_tables(rng),
        **_builds(rng),
        "csv_lines": _generate_csv_lines(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow(schemas.BY_TABLE[name], rows), output_dir / f"{name}.parquet"
        )


def _generate_order_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    order_ids = [*range(-3, 25), 2**62]

    def make_header():
        status = rng.one(
            "completed",
            "completed",
            "cancelled",
            "CANCELLED",
            "in_process",
            "incomplete",
            "",
        )
        order_date = rng.one(
            date(2025, 12, 31), date(2026, 1, 1), date(2026, 5, 30), date(2026, 6, 1)
        )
        return (
            rng.choice(order_ids),
            rng.one("C000000001", "C2", "c2", "", "😀", "～"),
            order_date,
            status,
        )

    def make_line():
        amount = money(rng.one(-100.01, 0, 100, 100.01))
        return (
            rng.choice(order_ids),
            rng.randint(1, 4),
            rng.one("M1", "M1 ", "m1"),
            rng.one(-1, 39, 2**31 - 1),
            amount,
        )

    def make_serve_row(header, line):
        return (*header, header[3] == "incomplete", *line[1:])

    def simulate_loads(rows):
        loaded_rows = [(*row, rng.randint(1, 3), rng.moment()) for row in rows]
        return loaded_rows + loaded_rows[::5]

    headers = {row[0]: row for row in (make_header() for _ in range(60))}
    lines = list({row[:2]: row for row in (make_line() for _ in range(150))}.values())
    serve_rows = [
        make_serve_row(headers[row[0]], row) for row in lines if row[0] in headers
    ]
    return {
        "vbak": list(headers.values()),
        "vbap": lines,
        "loaded_vbak": simulate_loads(rng.spoilt(headers.values(), make_header)),
        "loaded_vbap": simulate_loads(rng.spoilt(lines, make_line)),
        "serve_snapshot": rng.spoilt(
            serve_rows, lambda: make_serve_row(make_header(), make_line())
        ),
    }


def _generate_run_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_run():
        return (
            rng.one("dev", "qa", "prd"),
            rng.one(*["data_load", "code_change"] * 3, "manual"),
            rng.moment(),
        )

    def make_verdict():
        verdict = (
            rng.one("expected", "anomaly", "needs_review", ""),
            rng.one(0.25, 1.0),
            rng.one(True, False),
            True,
        )
        return rng.one(verdict, *[(None,) * 4] * 2)

    def make_reply():
        fields = rng.one("expected", "expected", "anomaly", "?"), rng.one(
            0, 0.125, 0.5, 0.55, 1, 2
        )
        return rng.one(
            None,
            "[]",
            *[json.dumps(answer(*fields, rng.one(True, False), " a<b>\n\n\n%s "))] * 6,
        )

    table_pairs = [
        f"{source} -> {target}"
        for source, target in zip(["a", ' a ("x", y)', "(a)", "a -> b"], _MODELS)
    ]
    checks = list(product(["aggregate"], table_pairs, ["row_count", "sum_x"])) + [
        ("sample", table_pairs[0], "other")
    ]
    run_ids = [f"run{n}" for n in range(160)]
    history = []
    for run_id in run_ids[5:]:
        run_defaults = make_run(), make_verdict()
        for check in rng.sample(checks, rng.randint(1, 6)):
            run_fields, verdict_fields = rng.one(
                *[run_defaults] * 12, (make_run(), make_verdict())
            )
            metric_fields = (
                *(rng.one(0.0, -4.0, 4.0, 5.0, 1e7) for _ in "st"),
                rng.one(0.0, 0.125, 25.0),
                0.125,
            )
            status = rng.one("pass", "pass", "flag", "flag", "flag", "FLAG")
            history += [
                (run_id, *run_fields, *check, *metric_fields, status, *verdict_fields)
            ] * rng.one(1, 1, 2)

    def make_code_change(run_id):
        diff = rng.one(
            None, *[make_sql_diff(*rng.some([*_MODELS, "prep_gone"], 3))] * 6
        )
        description = rng.one(None, "", "5%", "NO-OP", "no ımpact 1%")
        return run_id, rng.one(None, *range(31)), rng.moment(), diff, description

    replies = [
        (n, rng.choice(run_ids), rng.choice(_TIMESTAMPS), make_reply())
        for n in range(400)
    ]
    return {
        "check_history": history,
        "code_changes": list(map(make_code_change, run_ids[:-10])),
        "verdict_replies": replies + replies[::4],
    }


def _builds(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_manifest_node(name):
        column_metadata = {
            "data_type": rng.one(None, "", "int"),
            "description": rng.one(None, " \n", " a <b> "),
        }
        refs = rng.some([*_MODELS, "prep_gone", ""], 2)
        sources = rng.some(["erp.a", "prep_a"], 2)
        code = {
            key: rng.one(None, "", "-- <i>\r\nselect 1 -- a -- b\n--")
            for key in ("compiled_code", "raw_code")
        }
        node = model(
            name,
            refs,
            sources,
            columns=dict.fromkeys(rng.some("zyx", 3), column_metadata),
            **code,
        )
        return node | rng.one(
            {},
            {},
            {},
            {"path": None},
            {"resource_type": "test"},
            {"refs": [[], ["prep_a"]]},
        )

    def make_catalog_node():
        columns = [
            {"name": name, "type": rng.one("INT", "TEXT"), "index": rng.one(1, 2)}
            for name in rng.some("zyx", 4)
        ]
        return rng.one(
            {},
            *[{"columns": {f"K{9 - n}": column for n, column in enumerate(columns)}}]
            * 6,
        )

    def make_artifact(nodes):
        text = json.dumps(
            {"nodes": {f"node{9 - n}": node for n, node in enumerate(nodes)}},
            indent=rng.one(None, 1),
        )
        return rng.one(None, text[:-1], "{}", *[text] * 14)

    builds = [
        (
            n,
            rng.one("p", "q", "r"),
            rng.moment(),
            make_artifact(map(make_manifest_node, names)),
            make_artifact(make_catalog_node() for _ in names),
        )
        for n, names in enumerate(rng.choices(_MODELS, k=8) for _ in range(30))
    ]
    titles = [
        "Model Documentation",
        "Serve Layer Overview",
        "dbt model: prep_a",
        "Notes",
    ]
    page_keys = rng.sample(list(product("pqs", titles)), 7)
    pages = [
        (n, *page_key, rng.one(None, 0, 1, 99), rng.randint(1, 3), None)
        for n, page_key in enumerate(page_keys)
    ]
    return {"model_builds": builds, "doc_pages": pages}


def _generate_csv_lines(rng: _RandomDataGenerator) -> list:
    history_fields = "r,dev,data_load,2025-01-02 03:04:05.6,sample,a -> b,m,1,2.5,1e-3,5,pass,odd,0.5,true,false".split(
        ","
    )
    valid_records = [
        ("vbak", "7,C,2026-02-28,s".split(",")),
        ("vbap", "7,1,M,2,1.005".split(",")),
    ]
    valid_records += [
        ("history", history_fields),
        ("history", history_fields[:12]),
        ("history", history_fields[:13]),
    ]
    edge_case_values = [
        "",
        '""',
        " 1 ",
        '"1"',
        '"a,""b"""',
        "1,2",
        "-0.005",
        "1e3",
        "2026-02-30",
        "9" * 20,
        "TRUE",
    ]

    def make_fuzzed_line(fields):
        return ",".join(
            rng.choice(edge_case_values) if rng.random() < 1 / len(fields) else field
            for field in fields
        )

    return [
        (
            f"file{file_index}",
            line_no,
            dataset,
            make_fuzzed_line(fields) if line_no > 1 else ",".join(fields),
        )
        for file_index, (dataset, fields) in enumerate(valid_records)
        for line_no in range(1, 80)
    ]
