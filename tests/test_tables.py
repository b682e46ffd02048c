"""Tests for Parquet scans and exports, the warehouse, and batch and merge tables."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from hailwind import session
from hailwind.sources.batch_tables import BatchTable, ConnectorTable
from hailwind.sources.evolving_table import EvolvingTable
from hailwind.sources.files import StoragePath
from hailwind.sources.merge_table import DistinctTable, MergeTable
from hailwind.sources.parquet import (
    append_parquet,
    read_with_row_numbers,
    scan_parquet,
    write_sorted,
)
from hailwind.sources.table_folder import BatchId, BatchRange
from hailwind.sources.warehouse import Layer, Warehouse
from tests.support import assert_rows_equal, column, table

COUNTS_SCHEMA = "day int, total long"


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("total").alias("total"))


def test_scratch_folder_is_created_under_shared_folder(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set(session.SHARED_FOLDER_SETTING, str(tmp_path))
    assert Path(session.create_scratch_folder(new_session)).parent == tmp_path
    assert all(
        str(tmp_path) in path
        for path in session.materialize_to_parquet(new_session.range(3)).inputFiles()
    )


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.create_scratch_folder(spark)


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        StoragePath(spark, str(tmp_path)).make_temporary_folder()


def test_sorted_export_preserves_order_across_files(spark, tmp_path):
    new_session = spark.newSession()
    path = tmp_path / "sorted"
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    write_sorted(
        new_session.range(500).withColumn("twice", col("id") * 2),
        str(path),
        [desc("id")],
    )
    files = sorted(path.glob("*.parquet"))
    assert len(files) > 1
    ids = [n for file in files for n in pq.read_table(file)["id"].to_pylist()]
    assert ids == list(range(499, -1, -1))
    assert_rows_equal(
        read_with_row_numbers(spark, str(path), "place"),
        [(n, 2 * n, 500 - n) for n in ids],
    )
    assert_rows_equal(
        scan_parquet(spark, str(path), ["twice"], max_rows=2), [(998,), (996,)]
    )
    assert scan_parquet(spark, str(path), max_rows=0).count() == 500


def test_append_matches_columns_by_name_and_replace_recreates_table(spark, warehouse):
    warehouse.declare("pairs", "a string, b string")
    assert warehouse.read("pairs").count() == 0
    warehouse.append("pairs", table(spark, "a string, b string", [("a1", None)]))
    warehouse.declare("pairs", "a string, b string")
    warehouse.append("pairs", table(spark, "b string, a string", [("b2", "a2")]))
    with pytest.raises(ValueError, match="Expected the columns"):
        warehouse.append("pairs", table(spark, "a string, c string", [("a3", "c3")]))
    assert_rows_equal(warehouse.read("pairs"), [("a1", None), ("a2", "b2")])
    warehouse.declare("pairs", "c int", replace=True)
    assert (warehouse.read("pairs").columns, warehouse.read("pairs").count()) == (
        ["c"],
        0,
    )


def test_only_marts_are_persisted_as_tables(spark, warehouse):
    for layer in (*Layer, Layer.MART):
        assert warehouse.materialize(layer.value, spark.range(3), layer).count() == 3
    tables = spark.catalog.listTables(
        warehouse.namespace, f"mart|{warehouse.namespace}*"
    )
    is_temporary_by_layer = {
        entry.name.rpartition("_")[2]: entry.isTemporary for entry in tables
    }
    assert is_temporary_by_layer == {
        "staging": True,
        "intermediate": True,
        "mart": False,
    }


def test_warehouse_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_batch_writes_are_idempotent_and_readable_from_new_namespace(spark, warehouse):
    target = BatchTable(warehouse, "ids", "id long")
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 1),
        BatchId("b", 0),
    ):
        target.write(spark.range(2), batch_id)
        assert target.read().count() > 0
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    for batch_table in (target, BatchTable(reopened, "ids", "id long")):
        assert column(batch_table.read(), "id", order="id") == [0, 0, 0, 1, 1, 1]


def test_multi_batch_append_is_idempotent(spark, warehouse):
    warehouse.declare("ids", "id long")
    for num_batches in (3, 12, 12):
        batches = BatchRange(
            "a", range(num_batches), floor(col("id") / 4), col("id") % 2
        )
        warehouse.append_each("ids", spark.range(4 * num_batches), batches)
        assert column(warehouse.read("ids"), "id", order="id") == list(
            range(4 * num_batches)
        )
    assert warehouse.files("ids").leftovers() == []


def write_uncommitted_file(rows, output_dir, partition_dir=""):
    """Simulate a killed application by writing completed task output with no job commit."""
    task_dir = (
        Path(output_dir.removeprefix("file:"))
        / "_temporary"
        / "0"
        / "task_0_m_0"
        / partition_dir
    )
    task_dir.mkdir(parents=True)
    pq.write_table(rows.toArrow(), task_dir / "part-left-behind.parquet")


def test_later_writes_do_not_commit_orphaned_task_files(spark, warehouse, tmp_path):
    df = table(spark, COUNTS_SCHEMA, [(1, 1)])
    batch_table = BatchTable(warehouse, "counts", COUNTS_SCHEMA)
    distinct_table = DistinctTable(
        spark, warehouse.folder("distinct"), COUNTS_SCHEMA, col("day")
    )
    warehouse.declare("plain", COUNTS_SCHEMA)
    for directory in list(Path(warehouse.location.removeprefix("file:")).glob("**/")):
        write_uncommitted_file(df, str(directory))
    write_uncommitted_file(df, warehouse.folder("distinct"), "part=1")
    write_uncommitted_file(df, str(tmp_path))

    batch_table.write(df, BatchId("a", 0))
    distinct_table.add(df)
    warehouse.append("plain", df)
    append_parquet(df, str(tmp_path))
    parquet_df = spark.read.parquet(str(tmp_path))
    stored_dfs = (
        batch_table.read(),
        distinct_table.read(),
        warehouse.read("plain"),
        parquet_df,
    )
    assert [stored_df.count() for stored_df in stored_dfs] == [1, 1, 1, 1]


def test_connector_table_completes_partially_written_batch(spark, tmp_path):
    path = str(tmp_path / "remote")
    table(spark, "batch_no long, reader_id string, id long", [(0, "a", 1)]).write.orc(
        path
    )
    target = ConnectorTable(spark, "orc", {"path": path}, key=["id"])
    target.write(spark.range(3), BatchId("a", 0))
    target.write(spark.range(1), BatchId("a", 1))
    assert_rows_equal(
        target.read(), [(0, "a", 0), (0, "a", 1), (0, "a", 2), (1, "a", 0)]
    )


def test_at_least_once_delivery_requires_opt_in(spark, tmp_path):
    path = str(tmp_path / "remote")
    table(spark, "ID long", [(9,)]).write.orc(path)
    with pytest.raises(ValueError, match=r"lacks \['reader_id', 'batch_no'\]"):
        exactly_once = ConnectorTable(spark, "orc", {"path": path}, key=["id"])
        exactly_once.write(spark.range(2), BatchId("a", 0))
    target = ConnectorTable(
        spark, "orc", {"path": path}, key=["id"], at_least_once=True
    )
    target.write(spark.range(2), BatchId("a", 0))
    assert_rows_equal(target.read(), [(0,), (1,), (9,)])


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    target = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, col("day"))
    target.merge(
        table(spark, COUNTS_SCHEMA, [(1, 1), (2, 1), (None, 1)]),
        add_up,
        BatchId("a", 0),
    )
    unaffected_files = target.read([1]).inputFiles()
    for batch_no in (1, 1, 2, 3):
        target.merge(
            table(spark, COUNTS_SCHEMA, [(2, 10), (None, 1)]),
            add_up,
            BatchId("a", batch_no),
        )
    assert_rows_equal(target.read(), [(1, 1), (2, 31), (None, 4)])
    assert target.read([1]).inputFiles() == unaffected_files


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_commit(self, metadata):
        raise OSError("stopped before the switch")

    target = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, col("day"))
    updates_df = table(spark, COUNTS_SCHEMA, [(1, 5), (2, 5)])
    target.merge(updates_df.filter("day = 1"), add_up)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoragePath, "write_note", fail_commit)
        target.merge(updates_df, add_up)
    assert_rows_equal(target.read(), [(1, 5)])
    target.merge(updates_df, add_up)
    assert_rows_equal(target.read(), [(1, 10), (2, 5)])


def test_emptied_partition_does_not_return_stale_rows(spark, tmp_path):
    target = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, col("day"))
    updates_df = table(spark, COUNTS_SCHEMA, [(1, 1), (2, 1)])
    for merge_fn in (add_up, add_up, lambda rows: add_up(rows).filter("day = 2")):
        target.merge(updates_df, merge_fn)
    assert_rows_equal(target.read(), [(2, 3)])


def test_distinct_table_appends_only_new_rows(spark, tmp_path):
    target = DistinctTable(spark, str(tmp_path), COUNTS_SCHEMA, col("day"))
    for rows in (
        [],
        [(1, None), (1, None), (None, 2)],
        [(1, None), (None, 2), (1, 3), (2, 3)],
    ):
        target.add(table(spark, COUNTS_SCHEMA, rows))
    assert_rows_equal(target.read(), [(1, None), (None, 2), (1, 3), (2, 3)])


def make_raw_rows(spark, records):
    json_df = table(spark, "text string", [(json.dumps(record),) for record in records])
    return json_df.selectExpr(
        "parse_json('{}') record_metadata", "parse_json(text) record_content"
    )


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3, 4]], [[0], [1], [2], [3, 4]], [[4, 3], [2, 1, 0]]]
)
def test_schema_evolution_is_independent_of_batching(spark, tmp_path, batches):
    records = [
        {},
        {"n": 7, "late": None, "wide": 1, "a.b": True},
        {"N": 7.5, "late": 2.0, "wide": 2**70, "never": None},
        {"n": "8", "a.b": False, "record_metadata": [1]},
        "no object",
    ]
    for batch_no, indices in enumerate(batches):
        batch_df = make_raw_rows(spark, [records[n] for n in indices])
        for _ in range(2 if batch_no == 1 else 1):
            EvolvingTable(spark, str(tmp_path)).write(batch_df, BatchId("a", batch_no))
    target = EvolvingTable(spark, str(tmp_path))
    stored_df = target.read().select(
        "n", "late", "wide", "`a.b`", "never", "record_metadata"
    )
    types = ["string", "bigint", "double", "boolean", "string", "string"]
    assert [dtype for _, dtype in stored_df.dtypes] == types
    expected = [
        (None, None, None, None, None, None),
        ("7", None, 1.0, True, None, None),
        ("7.5", 2, 2.0**70, None, None, None),
        ("8", None, None, False, None, "[1]"),
    ]
    assert_rows_equal(stored_df, expected)
    assert_rows_equal(
        target.describe(), zip(stored_df.columns, types, [3, 1, 2, 2, 0, 1], [4] * 6)
    )


@pytest.mark.parametrize(
    "values", [(1.5, 2**53 + 1, "x"), (2**53 + 1, 1.5, "x"), ("x", 1.5, 2**53 + 1)]
)
def test_type_widening_preserves_large_integer_precision_in_any_order(
    spark, tmp_path, values
):
    target = EvolvingTable(spark, str(tmp_path))
    for batch_no, value in enumerate(values):
        target.write(make_raw_rows(spark, [{"N": value}]), BatchId("a", batch_no))
    assert column(target.read(), "n", order="n") == ["1.5", "9007199254740993", "x"]


def test_wide_record_is_ingested_with_all_fields(spark, tmp_path):
    wide_record = {f"F{n}": [n, n + 0.5, True, "x", None][n % 5] for n in range(5000)}
    target = EvolvingTable(spark, str(tmp_path))
    for batch_no, record in enumerate([{"speed": 1}, wide_record | {"speed": 1.5}]):
        target.write(make_raw_rows(spark, [record]), BatchId("a", batch_no))
    assert column(target.read(), "speed", order="speed") == [1.0, 1.5]
    content = target.read().filter("speed = 1.5").first().record_content
    assert content.toPython() == wide_record | {"speed": 1.5}
    types = ["bigint", "double", "boolean", "string", "string"]
    expected = [(f"f{n}", types[n % 5], int(n % 5 < 4), 2) for n in range(5000)]
    assert_rows_equal(target.describe(), [*expected, ("speed", "double", 2, 2)])
