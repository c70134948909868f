import itertools
import re
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill import session, storage
from tallymill.operators.cleaning import SchemaError
from tallymill.session import spark_settings
from tallymill.sinks import (
    CatalogWarehouse,
    KeyedTable,
    Mode,
    Table,
    TableNotEmptyError,
    UnfinishedLoadError,
    Warehouse,
)
from tallymill.sinks.compaction import compact_files
from tallymill.sinks.queries import LOGIN_ARCHIVE_TABLE, warehouse_table_compaction
from tallymill.sources.sql import run_sql
from tests.compare import assert_rows, query_reference_rows, list_data_files

MONDAY = date(2025, 6, 30)
TUESDAY = date(2025, 7, 1)
TEST_SCHEMA = "id int, day date"
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("partitions", [[], ["day"]])
def test_load_appends_by_default_and_replace_overwrites(table, warehouse, partitions):
    assert not warehouse.exists("d", "t")
    for _ in range(2):
        assert (
            warehouse.load(
                table(TEST_SCHEMA, [(1, MONDAY)]), "d", "t", partition_by=partitions
            )
            == 1
        )
    assert warehouse.exists("d", "t") and not warehouse.exists("d", "other")
    assert_rows(warehouse.read("d", "t"), [(1, MONDAY)] * 2)
    warehouse.load(
        table(TEST_SCHEMA, [(2, TUESDAY)]), "d", "t", "replace", partition_by=partitions
    )
    assert_rows(warehouse.read("d", "t"), [(2, TUESDAY)])


@pytest.mark.parametrize("mode", list(Mode))
def test_empty_load_does_not_create_or_modify_table(table, warehouse, mode):
    df = table(TEST_SCHEMA, [(1, MONDAY)])
    assert (
        warehouse.load(df.filter("id < 0"), "d", "t", mode, partition_by=["day"]) == 0
    )
    assert not warehouse.exists("d", "t")
    warehouse.load(df, "d", "t", partition_by=["day"])
    assert (
        warehouse.load(df.filter("id < 0"), "d", "t", mode, partition_by=["day"]) == 0
    )
    assert_rows(warehouse.read("d", "t"), df)


def test_if_empty_mode_requires_empty_table(table, warehouse):
    warehouse.create("d", "t", TEST_SCHEMA)
    assert warehouse.exists("d", "t")
    warehouse.load(table(TEST_SCHEMA, [(1, MONDAY)]), "d", "t", Mode.IF_EMPTY)
    with pytest.raises(TableNotEmptyError):
        warehouse.load(table(TEST_SCHEMA, [(2, MONDAY)]), "d", "t", Mode.IF_EMPTY)
    assert_rows(warehouse.read("d", "t"), [(1, MONDAY)])


def test_load_matches_columns_by_name_and_rejects_incompatible_schema(table, warehouse):
    warehouse.create("d", "t", "id bigint, day date, note string")
    warehouse.load(table("note string, id int", [("x", 1)]), "d", "t")
    with pytest.raises(SchemaError, match="surprise"):
        warehouse.load(table("id int, surprise int", [(2, 2)]), "d", "t")
    with pytest.raises(PySparkException, match="id"):
        warehouse.load(table("id string", [("two",)]), "d", "t")
    assert_rows(warehouse.read("d", "t"), [(1, None, "x")])


def test_replace_partitions_preserves_files_in_other_partitions(table, warehouse):
    warehouse.load(
        table(TEST_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), "d", "t", partition_by=["day"]
    )
    monday_dir = Path(warehouse.path("d", "t"), f"day={MONDAY}")
    files = set(monday_dir.iterdir())
    for _ in range(2):
        warehouse.load(
            table(TEST_SCHEMA, [(3, TUESDAY)]), "d", "t", Mode.REPLACE_PARTITIONS
        )
    assert_rows(warehouse.read("d", "t"), [(1, MONDAY), (3, TUESDAY)])
    assert set(monday_dir.iterdir()) == files


def test_replace_partitions_rejects_unpartitioned_table(table, warehouse):
    df = table(TEST_SCHEMA, [(1, MONDAY)])
    warehouse.load(df, "d", "t")
    with pytest.raises(ValueError, match="no partitions"):
        warehouse.load(df, "d", "t", Mode.REPLACE_PARTITIONS, partition_by=["day"])


@pytest.mark.parametrize("mode", [Mode.REPLACE, Mode.REPLACE_PARTITIONS])
def test_self_overwrite_succeeds_after_failed_attempt(table, warehouse, mode):
    warehouse.load(
        table(TEST_SCHEMA, [(1, MONDAY), (2, TUESDAY)]), "d", "t", partition_by=["day"]
    )
    failing_expr = F.when(F.col("id") == 2, F.raise_error("broken")).otherwise(0)
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        warehouse.load(
            warehouse.read("d", "t").withColumn("id", failing_expr), "d", "t", mode
        )
    warehouse.load(
        warehouse.read("d", "t").withColumn("id", -F.col("id")), "d", "t", mode
    )
    assert_rows(warehouse.read("d", "t"), [(-1, MONDAY), (-2, TUESDAY)])


@pytest.mark.parametrize("mode", [Mode.APPEND, Mode.REPLACE, Mode.REPLACE_PARTITIONS])
def test_failed_write_task_leaves_table_unchanged(spark, table, warehouse, mode):
    warehouse.load(table(TEST_SCHEMA, [(1, MONDAY)]), "d", "t", partition_by=["day"])
    files = list_data_files(warehouse.root)
    # The LZO codec is not installed, so the rows are computed and only the write fails.
    with spark_settings(spark, {"spark.sql.parquet.compression.codec": "lzo"}):
        with pytest.raises((PySparkException, Py4JJavaError), match="Lzo"):
            warehouse.load(table(TEST_SCHEMA, [(2, MONDAY)]), "d", "t", mode)
    assert list_data_files(warehouse.root) == files
    assert_rows(warehouse.read("d", "t"), [(1, MONDAY)])


@pytest.mark.parametrize("renames_done", [0, 1, 2, 3])
def test_merge_interrupted_during_rename_recovers_without_data_loss(
    table, warehouse, monkeypatch, renames_done
):
    def failing_rename(*args):
        if next(call_counter) == renames_done:
            raise ConnectionError("stopped for the test")
        original_rename(*args)

    def union_distinct(existing_df, new_df):
        return existing_df.union(new_df).distinct()

    call_counter = itertools.count()
    original_rename = storage.rename
    target_table = Table("d", "t", TEST_SCHEMA, partition_by=("day",))
    old_rows = [(1, MONDAY), (2, TUESDAY)]
    new_rows = [(3, MONDAY), (4, TUESDAY)]
    target_table.load(warehouse, table(TEST_SCHEMA, old_rows))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "rename", failing_rename)
        target_table.merge(warehouse, table(TEST_SCHEMA, new_rows), union_distinct)
    with pytest.raises(UnfinishedLoadError):
        target_table.read(warehouse)
    target_table.merge(warehouse, table(TEST_SCHEMA, new_rows), union_distinct)
    assert_rows(target_table.read(warehouse), old_rows + new_rows)


def test_replace_keeps_backup_of_previous_rows(spark, table, warehouse):
    for row_id in (1, 2):
        warehouse.load(table(TEST_SCHEMA, [(row_id, MONDAY)]), "d", "t", Mode.REPLACE)
    (backup_dir,) = Path(warehouse.root, "d", "_t", "replaced").iterdir()
    assert_rows(spark.read.parquet(str(backup_dir)), [(1, MONDAY)])
    assert warehouse.tables() == [("d", "t")]


def test_upserts_are_append_only_until_compaction(table, warehouse):
    prices = KeyedTable("d", "t", "id int, price int", key=("id",))
    assert prices.read(warehouse).dtypes == [("id", "int"), ("price", "int")]
    prices.upsert(warehouse, table(prices.columns, [(1, 10), (2, 20), (3, 30)]))
    files = list_data_files(warehouse.root)
    changes = [(1, None, False), (2, None, True), (4, 40, False)]
    for _ in range(2):
        assert (
            prices.upsert(
                warehouse, table(f"{prices.columns}, deleted boolean", changes)
            )
            == 3
        )
    expected_rows = [(1, None), (3, 30), (4, 40)]
    assert files < list_data_files(warehouse.root)
    assert_rows(warehouse.query("SELECT * FROM `d.t`"), expected_rows)
    assert [compact_files(warehouse, "d", "t") for _ in range(2)] == [3, 0]
    assert prices.batches.read(warehouse).count() == 3
    prices.upsert(warehouse, table(prices.columns, [(2, 21)]))
    assert_rows(prices.read(warehouse), [*expected_rows, (2, 21)])


def test_upsert_and_read_avoid_sorting_batch_in_single_task(spark, warehouse, capsys):
    prices = KeyedTable("d", "t", "id bigint, price bigint", key=("id",))
    df = spark.range(0, 20_000, numPartitions=1).withColumn("price", F.xxhash64("id"))
    with spark_settings(spark, SMALL_PARTITION_SETTINGS):
        prices.upsert(warehouse, df)
    assert len(list_data_files(warehouse.path("d", "t"))) >= 4
    prices.read(warehouse).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert_rows(prices.read(warehouse), df)


def test_read_shuffles_only_partitions_with_multiple_batches(table, warehouse, capsys):
    prices = KeyedTable(
        "d", "t", "shop string, id int, price int", ("shop", "id"), ("shop",)
    )
    updated = ["007", "a/b", "a%2Fc", None]
    untouched = ["7", "a%2Fb", "a/c", "x=é +"]
    rows = [
        (shop, row_id, 10, row_id == 3)
        for shop in updated + untouched
        for row_id in (1, 2, 3)
    ]
    changes = [
        (shop, row_id, None, row_id == 2) for shop in updated for row_id in (1, 2, None)
    ]
    for batch in (rows, changes):
        prices.upsert(warehouse, table(f"{prices.columns}, deleted boolean", batch))
    unchanged_rows = [(shop, row_id, 10) for shop in untouched for row_id in (1, 2)]
    changed_rows = [(shop, row_id, None) for shop in updated for row_id in (1, None)]
    current_df = prices.read(warehouse)
    assert_rows(current_df, unchanged_rows + changed_rows)
    assert_rows(prices.read_for_update(warehouse), unchanged_rows + changed_rows)
    current_df.explain("formatted")
    (shuffled_count,) = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out
    )
    assert int(shuffled_count) == sum(shop in updated for shop, *_ in rows + changes)
    assert compact_files(warehouse, "d", "t") == len(unchanged_rows + changed_rows)
    assert_rows(prices.read(warehouse), unchanged_rows + changed_rows)


def test_partition_values_keep_their_type(table, warehouse):
    df = table("code string, id int", [("007", 1), ("7", 2), (None, 3)])
    warehouse.load(df, "d", "t", partition_by=["code"])
    with pytest.raises(PySparkException, match="code cannot hold empty text"):
        warehouse.load(table("code string", [("",)]), "d", "t")
    assert_rows(warehouse.read("d", "t"), df)
    assert_rows(warehouse.query("SELECT * FROM `d.t`"), df)


@pytest.mark.parametrize("partitions", [[], ["code"]])
def test_small_file_compaction_is_idempotent_and_preserves_rows(
    table, warehouse, partitions
):
    schema = "code string, id int"
    path = warehouse.path("d", "t")
    repeated_rows = [("007", 1), ("a b/c%+é", 2), (None, 3)]
    extra_rows = [("once", 4)]
    for rows in (repeated_rows, repeated_rows, repeated_rows + extra_rows):
        warehouse.load(table(schema, rows), "d", "t", partition_by=partitions)
    untouched_files = list_data_files(f"{path}/code=once")
    assert compact_files(warehouse, "d", "t") == (9 if partitions else 10)
    files = list_data_files(path)
    assert len(files) == (4 if partitions else 1) and untouched_files <= files
    assert compact_files(warehouse, "d", "t") == 0 and list_data_files(path) == files
    warehouse.load(table(schema, extra_rows), "d", "t")
    assert_rows(warehouse.read("d", "t"), repeated_rows * 3 + extra_rows * 2)


def test_compaction_splits_large_partition_into_files_near_target_size(
    spark, warehouse
):
    df = spark.range(0, 100_000, numPartitions=40).select(
        F.xxhash64("id").alias("noise")
    )
    warehouse.load(df, "d", "t")
    assert compact_files(warehouse, "d", "t", target_bytes=200_000) == 100_000
    sizes = [
        Path(file).stat().st_size for file in list_data_files(warehouse.path("d", "t"))
    ]
    assert len(sizes) == 4 and all(180_000 < size < 220_000 for size in sizes)


def test_compaction_writes_without_sort_and_preserves_session_config(
    spark, table, warehouse, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    write = Warehouse.write
    max_writers = []

    def spy_write(self, df, *args, **kwargs):
        max_writers.extend(int(s.conf.get(conf_key)) for s in (df.sparkSession, spark))
        return write(self, df, *args, **kwargs)

    rows = [(1, MONDAY), (2, TUESDAY), (3, None)]
    for _ in range(2):
        warehouse.load(table(TEST_SCHEMA, rows), "d", "t", partition_by=["day"])
    monkeypatch.setattr(Warehouse, "write", spy_write)
    with spark_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert compact_files(warehouse, "d", "t") == 6
    assert max_writers == [2, 0]
    files = list_data_files(warehouse.path("d", "t"))
    assert len(files) == 3 and all(file.endswith(".gz.parquet") for file in files)
    assert_rows(warehouse.read("d", "t"), rows * 2)


def test_large_login_partition_is_written_by_multiple_tasks(spark, warehouse):
    logins_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS customer_id",
        "make_date(2025, 6, 1 + id % 30) AS login_date",
        "timestamp_seconds(id) AS received_at",
        "DATE '2025-06-01' AS login_month",
    )
    with spark_settings(spark, SMALL_PARTITION_SETTINGS):
        LOGIN_ARCHIVE_TABLE.load(warehouse, logins_df)
    assert len(list_data_files(LOGIN_ARCHIVE_TABLE.path(warehouse))) >= 4
    assert_rows(LOGIN_ARCHIVE_TABLE.read(warehouse), logins_df)


def test_distinct_login_count_repartitions_to_limit_rows_per_task(
    spark, table, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    received_at = datetime(2025, 7, 1, tzinfo=UTC)
    df = table(
        "customer_logins", [(key, MONDAY, received_at) for key in range(num_tasks)] * 2
    )
    df.write.parquet(str(tmp_path / "customer_logins.parquet"))
    report_df = warehouse_table_compaction(spark, str(tmp_path))
    report_df.explain()
    assert f", {num_tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_rows(
        report_df, [(date(2025, 6, 1), 2 * num_tasks, num_tasks, num_tasks, 1, 1)]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_monthly_login_loads_compact_to_one_file_per_partition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = """
        SELECT date_trunc('month', login_date)::DATE, count(*),
          count(DISTINCT (customer_id, login_date, received_at)), count(DISTINCT customer_id), 1
        FROM customer_logins GROUP BY 1"""
    report_df = warehouse_table_compaction(spark, data_dir)
    assert_rows(
        report_df.drop("files_before"), query_reference_rows(data_dir, reference_sql)
    )


def test_spark_sql_resolves_catalog_tables_by_name(spark, table, tmp_path):
    def load_and_query(rows, mode, name="sales"):
        catalog.load(
            table("code string, id int", rows),
            "shop",
            name,
            mode,
            partition_by=["code"],
        )
        return spark.sql(f"SELECT code, id FROM shop.{name}")

    catalog = CatalogWarehouse(spark, str(tmp_path))
    try:
        assert_rows(load_and_query([("007", 1)], Mode.APPEND), [("007", 1)])
        assert_rows(load_and_query([("7", 2)], Mode.APPEND), [("007", 1), ("7", 2)])
        assert_rows(
            load_and_query([("7", 3)], Mode.REPLACE_PARTITIONS), [("007", 1), ("7", 3)]
        )
        assert_rows(load_and_query([(None, 4)], Mode.REPLACE), [(None, 4)])
        spark.sql("CREATE TABLE shop.own USING parquet AS SELECT 0 AS id, 'x' AS code")
        assert_rows(
            load_and_query([("y", 1)], Mode.APPEND, "own"), [("x", 0), ("y", 1)]
        )
        spark.sql("CREATE VIEW shop.recent AS SELECT * FROM shop.own WHERE id > 0")
        assert_rows(catalog.source("shop.recent"), [(1, "y")])
        with pytest.raises(ValueError, match="not a plain Parquet table"):
            load_and_query([("z", 2)], Mode.REPLACE, "recent")
        spark.sql("DROP TABLE shop.sales")
        assert_rows(catalog.query("SELECT id FROM shop.sales"), [(4,)])
    finally:
        spark.sql("DROP DATABASE IF EXISTS shop CASCADE")


def test_timezone_aware_timestamps_are_stringified_only_when_enabled(table, warehouse):
    naive_ts = datetime(2025, 1, 31, 8, 5)
    df = table(
        "zoned timestamp, plain timestamp_ntz",
        [(naive_ts.replace(tzinfo=UTC), naive_ts)],
    )
    warehouse.load(df, "d", "typed")
    warehouse.load(df, "d", "text", stringify_temporals=True)
    assert warehouse.read("d", "typed").dtypes == df.dtypes
    assert_rows(warehouse.read("d", "text"), [("2025-01-31 08:05:00+00:00", naive_ts)])


def test_query_resolves_tables_and_binds_parameters(table, warehouse, caplog, tmp_path):
    caplog.set_level("INFO", "tallymill")
    warehouse.load(table("name string", [("a",), ("O'Hara",)]), "crm", "people")
    Path(warehouse.root, "notes.txt").touch()
    assert warehouse.tables() == [("crm", "people")]
    sql = "SELECT * FROM `crm.people` WHERE name = :n"
    result_df = warehouse.query(sql, {"n": "O'Hara"}, str(tmp_path / "answer"))
    assert_rows(result_df, [("O'Hara",)])
    assert "1 rows returned" in caplog.text


def test_run_sql_leaves_session_temp_views_unchanged(spark):
    spark.range(7, 8).createTempView("mine")
    tables = {"mine": spark.range(1), "passing": spark.range(1, 2)}
    result_df = run_sql(spark, "SELECT * FROM mine UNION SELECT * FROM passing", tables)
    assert_rows(spark.table("mine"), [(7,)])
    assert spark.catalog.dropTempView("mine") and not spark.catalog.tableExists(
        "passing"
    )
    assert_rows(result_df, [(0,), (1,)])


@pytest.mark.parametrize("name", ["", "..", "a/b", "*", "_hidden"])
def test_path_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="Not a valid"):
        warehouse.path("d", name)


def test_temporary_warehouses_have_unique_roots_under_shared_folder(spark):
    first = Warehouse.temporary(spark)
    second = Warehouse.temporary(spark)
    assert first.root != second.root
    assert first.root.startswith(f"{storage.get_shared_folder(spark)}/")


def test_shared_folder_is_required_except_in_local_mode():
    def mock_session(master, settings):
        return Mock(
            conf=settings,
            sparkContext=Mock(master=master, getCheckpointDir=lambda: None),
        )

    shared_conf = {storage.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    assert (
        storage.get_shared_folder(mock_session("yarn", shared_conf)) == "hdfs:///shared"
    )
    assert storage.get_shared_folder(mock_session("local[2]", {})).endswith(
        storage.LOCAL_FOLDER
    )
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(mock_session("yarn", {}))
