"""Builders for small synthetic test tables, and shared test helpers."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.policy import Policies, Policy
from crosstally.sources import schemas

DAY = date(2026, 3, 2)
NOON = datetime(2026, 3, 2, 12)
DEV = Policy("dev", 5.0, 5.0, 10.0, 0.6, True, True, True, False)
PRD = Policy("prd", 0.5, 0.25, 1.0, 0.9)
POLICIES = Policies([DEV, PRD])


def arrow(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, rows=()) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    return SparkSession.active().createDataFrame(
        arrow(schema, rows), StructType.fromDDL(schema)
    )


def row_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def apply(column_func, data_type: str, values) -> list:
    """Apply a column function to each value and collect the results."""
    df = table(f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_func(df["value"])).collect()]


def at(**offset) -> datetime:
    return NOON + timedelta(**offset)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def line(order_id, item_id=1, value=10, material="M1", quantity=1, load=None) -> tuple:
    """Build an order line. If ``load`` is set, append it as the load ID with a timestamp ``load`` hours after noon."""
    row = (order_id, item_id, material, quantity, money(value))
    return row if load is None else (*row, load, at(hours=load))


def header(order_id, status="completed", customer="C1", day=DAY, load=None) -> tuple:
    row = (order_id, customer, day, status)
    return row if load is None else (*row, load, at(hours=load))


def make_order_tables(orders: int = 60) -> dict[str, DataFrame]:
    """Build orders with two lines each. Cancelled, in-process and incomplete orders each make up a sixth."""
    statuses = [
        "completed",
        "cancelled",
        "completed",
        "in_process",
        "completed",
        "incomplete",
    ]
    return {
        "vbak": table(
            schemas.HEADERS,
            [header(n, statuses[n % 6], f"C{n % 7}") for n in range(orders)],
        ),
        "vbap": table(
            schemas.LINES,
            [line(n, item_id, 100 + n) for n in range(orders) for item_id in (1, 2)],
        ),
    }


def result(run_id="r1", status="pass", **others) -> dict:
    """Build a check history row with metric values consistent with its status."""
    diff_pct = 20.0 if status == "flag" else 0.0
    return {
        "run_id": run_id,
        "environment": "dev",
        "trigger_type": "data_load",
        "run_timestamp": NOON,
        "check_type": "aggregate",
        "table_pair": "vbap (excl. cancelled) -> prep_sales_orders",
        "metric": "row_count",
        "source_value": 100.0,
        "target_value": 100.0 - diff_pct,
        "diff_pct": diff_pct,
        "threshold": 5.0,
        "status": status,
        **others,
    }


def flagged_change(run_id, **others) -> dict:
    return result(run_id, "flag", **{"trigger_type": "code_change", **others})


def answer(
    classification="expected", confidence=0.9, no_impact=False, reasoning="Because."
) -> dict:
    return {
        "classification": classification,
        "confidence": confidence,
        "reasoning": reasoning,
        "pr_claims_no_impact": no_impact,
    }


def model(name, refs=(), sources=(), **others) -> dict:
    node = {
        "resource_type": "model",
        "name": name,
        "path": f"{name.split('_')[0]}/{name}.sql",
    }
    return {
        **node,
        "refs": [{"name": ref} for ref in refs],
        "sources": [source.split(".") for source in sources],
        **others,
    }


def build(
    build_id, models, catalog_columns=None, project="shop", built_at=None
) -> tuple:
    """Create a dbt build row. ``catalog_columns`` maps model names to their columns as (name, type) pairs."""
    manifest = json.dumps({"nodes": {f"model.{node['name']}": node for node in models}})
    catalog_nodes = {
        f"model.{name}": {
            "columns": {
                f"K{n}": {"name": c, "type": t, "index": n}
                for n, (c, t) in enumerate(columns)
            }
        }
        for name, columns in (catalog_columns or {}).items()
    }
    catalog = None if catalog_columns is None else json.dumps({"nodes": catalog_nodes})
    return build_id, project, built_at or at(days=build_id), manifest, catalog


def make_sql_diff(*models: str) -> str:
    return "".join(
        f"+++ b/dbt_project/models/{name.split('_')[0]}/{name}.sql\n" for name in models
    )


@contextmanager
def settings(changed: dict):
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its Parquet scans after row group pruning."""
    with settings({"spark.sql.adaptive.enabled": "false"}):
        query_df = df.select("*")
        query_df.collect()
        leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@contextmanager
def stage_sizes(partitions: int):
    """Run the block with ``partitions`` shuffle partitions, yielding a list filled on exit with task counts per stage."""
    sc = SparkSession.active().sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings({"spark.sql.shuffle.partitions": str(partitions)}):
            yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]


def corrupt_files(files) -> None:
    """Overwrite files with invalid data so that any read fails, to verify that they are never opened."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"unreadable")
