import uuid
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from crosstally import cli
from crosstally.functions.columns import month_start
from crosstally.operators.checks import TablePair, measure_aggregates, measure_side
from crosstally.operators.filters import Lookup
from crosstally.operators.profile import table_schemas
from crosstally.plans.warehouse import Warehouse
from crosstally.session import create_scratch_folder, staged
from crosstally.sources import schemas
from crosstally.sources.csv_files import BI_DIALECT, LOSSLESS
from crosstally.sources.files import CatalogTables, read_lines
from crosstally.sources.history import History, Run
from crosstally.sources.stored import (
    AppendOnlyTable,
    KeyedTable,
    VersionedFolder,
    VersionedTable,
    hash_partition_expr,
    id_range_partition_expr,
)
from tests.builders import (
    NOON,
    SimulatedCrash,
    at,
    row_multiset,
    header,
    line,
    get_executed_plan,
    result,
    settings,
    stop,
    table,
)

KEY_VALUE_SCHEMA = "k int, v string"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path, "id bigint")
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    first_version_df = versioned_table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        versioned_table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('disk full'), id) AS id")
        )
    assert versioned_table.read().count() == 3
    versioned_table.replace(spark.range(5))
    assert (versioned_table.read().count(), first_version_df.count()) == (5, 3)
    assert (
        versioned_table.location() not in versioned_table.expired()
        and len(versioned_table.expired()) == 2
    )


def test_version_order_is_preserved_across_many_commits(spark, tmp_path):
    versions = VersionedFolder(spark, tmp_path)
    (tmp_path / "notes").mkdir()
    paths = [versions.commit(lambda path: Path(path).mkdir()) for _ in range(205)]
    assert [*versions.expired(), versions.location()] == paths


@pytest.mark.parametrize("key_range", [None, id_range_partition_expr("k", width=1)])
def test_merges_match_reference_dict_across_deletes_and_compactions(
    spark, tmp_path, key_range
):
    keyed_table, expected = (
        KeyedTable(
            spark, tmp_path, KEY_VALUE_SCHEMA, ["k"], key_range, compact_after=2
        ),
        {},
    )
    batches = [
        {1: "a", None: "n", 2: "gone"},
        {1: "gone", 2: "b"},
        {1: "c", None: None},
        {None: "gone"},
        {3: "d"},
        {},
    ]
    for batch in batches:
        keyed_table.merge(
            table(KEY_VALUE_SCHEMA, batch.items()), delete=col("v") == "gone"
        )
        expected = {
            key: value
            for key, value in {**expected, **batch}.items()
            if value != "gone"
        }
        assert row_multiset(keyed_table.read()) == row_multiset(expected.items())
        expected_lookup_rows = [
            (key, value) for key, value in expected.items() if key in (1, None)
        ]
        assert row_multiset(
            keyed_table.look_up(table("k int", [(1,), (1,), (None,)]))
        ) == row_multiset(expected_lookup_rows)
    # Of the six merges and two compactions, only the last compaction and the last merge are still live. With
    # range partitioning, two of the first compaction's three partitions also remain live.
    assert len(keyed_table.expired()) == 6
    assert not [
        file
        for file in keyed_table.read().inputFiles()
        for expired_path in keyed_table.expired()
        if f"{expired_path}/" in file
    ]


def test_single_key_merge_reads_and_compacts_only_its_partition(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        tmp_path,
        KEY_VALUE_SCHEMA,
        ["k"],
        id_range_partition_expr("k", width=10),
        compact_after=1,
    )
    keyed_table.merge(table(KEY_VALUE_SCHEMA, [(k, "a") for k in range(40)]))
    other_partition_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != "key_range=2"
    }
    # Deliberately corrupt the other partitions so that any attempt to read them fails.
    for file in other_partition_files:
        file.write_bytes(b"unreadable")
    for value in "bcd":
        keyed_table.merge_latest(table(KEY_VALUE_SCHEMA, [(25, value)]), ["v"])
    for file, content in other_partition_files.items():
        file.write_bytes(content)
    assert len(other_partition_files) == 3 and row_multiset(
        keyed_table.read()
    ) == row_multiset((k, "d" if k == 25 else "a") for k in range(40))


def test_keyed_table_supports_partition_evolution(spark, tmp_path):
    for index, partition_expr in enumerate(
        [None, id_range_partition_expr("k", width=2), hash_partition_expr("k"), None]
    ):
        keyed_table = KeyedTable(
            spark, tmp_path, KEY_VALUE_SCHEMA, ["k"], partition_expr
        )
        keyed_table.merge_latest(
            table(
                KEY_VALUE_SCHEMA, [(k, str(index)) for k in range(index, 6)] + [(0, "")]
            ),
            ["v"],
        )
        keyed_table.compact()
    assert row_multiset(keyed_table.read()) == row_multiset(zip(range(6), "012333"))


def test_labelled_merge_is_idempotent_after_many_commits(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["k"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(keyed_table, "_marker", stop)
        keyed_table.merge(
            table(KEY_VALUE_SCHEMA, [(1, "never committed")]), label="load/1"
        )
    keyed_table.merge(table(KEY_VALUE_SCHEMA, [(1, "old")]), label="load/1")
    assert row_multiset(keyed_table.read()) == row_multiset([(1, "old")])
    for _ in range(250):
        keyed_table.commit(lambda path: Path(path).mkdir())
    keyed_table.replace(table(KEY_VALUE_SCHEMA, [(1, "new")]))
    keyed_table.merge(table(KEY_VALUE_SCHEMA, [(1, "old")]), label="load/1")
    assert row_multiset(keyed_table.read()) == row_multiset([(1, "new")])


def test_append_new_completes_partial_append(spark, tmp_path):
    log = AppendOnlyTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["k"], partition_by=["v"])
    log.append_new(table(KEY_VALUE_SCHEMA, [(1, "a")]))
    log.append_new(table(KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    assert row_multiset(log.read()) == row_multiset([(1, "a"), (2, "b")])


def test_lossless_csv_round_trips_edge_case_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '""',
        '"',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        " é🚚 ",
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, 1.7976931348623157e308]
    timestamps = [None, datetime(2026, 3, 8, 2, 30, 0, 1), datetime(1500, 1, 1)]
    rows = [
        (text, numbers[n % 4], timestamps[n % 3], text) for n, text in enumerate(texts)
    ]
    schema = "first string, number double, moment timestamp_ntz, last string"
    LOSSLESS.write(table(schema, rows * 2), f"{tmp_path}/out")
    assert row_multiset(
        LOSSLESS.read(spark, f"{tmp_path}/out", schema)
    ) == row_multiset(rows * 2)


def test_bi_dialect_writes_standard_csv(tmp_path):
    rows = [
        (None, "", True, datetime(2026, 9, 1, 16, 5, 9, 999_999), 'say "süd", twice')
    ]
    BI_DIALECT.write(
        table("a string, b string, c boolean, d timestamp_ntz, e string", rows),
        f"{tmp_path}/out",
    )
    [file] = tmp_path.rglob("*.csv")
    assert (
        file.read_text(encoding="utf-8")
        == 'a,b,c,d,e\n,,true,2026-09-01 16:05:09,"say ""süd"", twice"\n'
    )


def test_scheduled_run_is_recorded_once(spark, tmp_path):
    history = History(spark, tmp_path)
    checks_df = table(schemas.CHECK, [result(), result(metric="sum_net_value")])
    same_instant = NOON.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=5)))
    for scheduled_at in (NOON, same_instant, at(days=40)):
        history.record(Run.of("dev", "data_load", scheduled_at), checks_df)
    assert row_multiset(history.read().select("run_timestamp", "confidence")) == {
        (NOON, None): 2,
        (at(days=40), None): 2,
    }
    assert history.read(since=at(microseconds=1)).count() == 2
    with pytest.raises(ValueError):
        Run.of("dev", "manual")


def test_record_pushes_down_run_id_filter(spark, tmp_path, monkeypatch):
    history = History(spark, tmp_path)
    run = Run.of("dev", "data_load", NOON)
    plans = []
    history.append(table(schemas.HISTORY, [result("other")]))
    monkeypatch.setattr(
        history, "append", lambda rows, seen: plans.append(get_executed_plan(rows))
    )
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        history.record(run, table(schemas.CHECK, [result()]))
    assert f"EqualTo(run_id,{run.run_id})" in plans[0]


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3), "test") as staged_df:
        files = [Path(name.removeprefix("file://")) for name in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_history_supports_schema_evolution_without_rewriting_files(spark, tmp_path):
    history = History(spark, tmp_path)
    legacy_df = table(f"{schemas.RUN}, {schemas.CHECK}", [result("old")]).withColumn(
        "run_month", month_start("run_timestamp")
    )
    legacy_df.write.partitionBy("run_month").parquet(history.location(), mode="append")
    legacy_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    history.append(table(schemas.HISTORY, [result("new", confidence=0.5)]))
    assert row_multiset(history.read().select("run_id", "confidence")) == row_multiset(
        [("old", None), ("new", 0.5)]
    )
    assert all(file.read_bytes() == content for file, content in legacy_files.items())


def test_read_since_prunes_earlier_month_partitions(spark, tmp_path):
    history = History(spark, tmp_path)
    history.append(
        table(schemas.HISTORY, [result("a"), result("b", run_timestamp=at(days=90))])
    )
    # Deliberately corrupt the earlier partition so that any attempt to read it fails.
    next(Path(history.location()).rglob("run_month=2026-03-01/*.parquet")).write_bytes(
        b"unreadable"
    )
    assert row_multiset(
        history.read(since=at(days=60)).select("run_id")
    ) == row_multiset([("b",)])


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    history = History(spark, tmp_path)
    for run_id in "aab":
        history.append(table(schemas.HISTORY, [result(run_id)]))
    original_rows = row_multiset(history.read())
    history.compact()
    assert (
        row_multiset(history.read()) == original_rows
        and len(history.read().inputFiles()) == 1
    )
    assert len(history.generations.expired()) == 1


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {n}" if n % 50 else "" for n in range(1, 2_000)],
        "short.csv": ["größe"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    with settings({"spark.sql.files.maxPartitionBytes": "1k"}):
        actual = read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]
    assert row_multiset(
        (Path(name).name, *numbered_line) for name, *numbered_line in actual
    ) == row_multiset(expected)


def test_catalog_tables(spark):
    table(KEY_VALUE_SCHEMA).createOrReplaceTempView("pairs")
    schemas_df = table_schemas(spark, CatalogTables(spark), ["pairs", "absent"])
    assert row_multiset(schemas_df) == row_multiset(
        [("pairs", 1, "k", "int"), ("pairs", 2, "v", "string")]
    )


def test_load_command_reads_from_catalog(spark, tmp_path):
    table(schemas.HEADERS, [header(1)]).createOrReplaceGlobalTempView("vbak")
    table(schemas.LINES, [line(1)]).createOrReplaceGlobalTempView("vbap")
    assert (
        cli.main(
            f"load --source catalog:global_temp --warehouse {tmp_path}".split(), spark
        )
        == 0
    )
    assert row_multiset(Warehouse(spark, tmp_path)["landing_vbap"]) == row_multiset(
        [line(1)]
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="spark://head:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


@pytest.fixture(scope="module")
def database_url(spark):
    """Populate an embedded, in-memory Derby database and return its JDBC URL. No server is required."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    statuses = {
        -5: "completed",
        1: "cancelled",
        2: "cancelled ",
        3: "CANCELLED",
        2**62: "geprüft",
    }
    headers_df = table(
        schemas.HEADERS, [header(*id_and_status) for id_and_status in statuses.items()]
    )
    lines_df = table(
        schemas.LINES,
        [
            line(order_id, value="9999999999999.99")
            for order_id in [*statuses, 77, None]
        ],
    )
    headers_df.write.jdbc(
        url,
        "vbak",
        properties={
            "createTableColumnTypes": "customer_id VARCHAR(9), status VARCHAR(20)"
        },
    )
    lines_df.write.jdbc(url, "vbap")
    lines_df.limit(0).write.jdbc(url, "nothing")
    return url


def test_jdbc_catalog_pushes_down_aggregates(spark, database_url, capsys):
    spark.conf.set(
        "spark.sql.catalog.erp",
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
    )
    spark.conf.set("spark.sql.catalog.erp.url", database_url)
    pair = TablePair("VBAP", "landed", sum_columns=["quantity"])
    metrics_df = measure_side(CatalogTables(spark, "erp.APP")["VBAP"], "source", [pair])
    metrics_df.explain("formatted")
    assert "PushedAggregates: [COUNT(*), SUM(quantity)]" in capsys.readouterr().out
    assert row_multiset(metrics_df.drop("table_pair")) == row_multiset(
        [("row_count", 7), ("sum_quantity", 7)]
    )


def _copy_source_tables(database):
    return {
        name: table(schemas.BY_TABLE[name], database[name].collect())
        for name in ("vbak", "vbap")
    }


def _make_header_lookup_filter(**filters):
    return {"order_id": ("in", Lookup("vbak", "order_id", filters))}
