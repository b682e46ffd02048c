"""Table maintenance tests: failed rebuilds, partitioning, compaction, reconciliation, and batch I/O."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, parse_json, raise_error, when

from hailwind.plans.fleet import raw
from hailwind.plans.fleet.clean_table import (
    CLEAN_TABLE,
    IncrementalCleanTable,
    rebuild_clean_table,
)
from hailwind.plans.fleet.messages import decode_messages, to_raw_records
from hailwind.plans.fleet.reconciliation import reconcile
from hailwind.sources import files
from hailwind.sources.compaction import compact
from hailwind.sources.files import StoragePath
from hailwind.sources.table_folder import BatchId, TableFolder
from hailwind.sources.topics import MESSAGE_SCHEMA, FolderTopic
from hailwind.sources.warehouse import UnknownTableError, Warehouse
from hailwind.streaming import landing, ping_tables
from hailwind.streaming.runner import Run, start_stream
from tests.support import (
    assert_rows_equal,
    seconds_after_noon,
    column,
    make_messages,
    ping_bytes,
    pings,
    get_physical_plan,
    table,
)

SECONDS_PER_DAY = 86_400


def with_unregistered_namespace(warehouse):
    """Return a warehouse at the same location under a namespace not registered in the catalog."""
    session = warehouse.spark.newSession()
    return Warehouse(session, f"{warehouse.namespace}_other", warehouse.location)


def make_raw_records(spark, offsets, day=0):
    rows = [
        (offset, 0, "t", None, ping_bytes(), seconds_after_noon(day * SECONDS_PER_DAY))
        for offset in offsets
    ]
    return to_raw_records(
        decode_messages(table(spark, MESSAGE_SCHEMA, rows).coalesce(1))
    )


def read_landed_offsets(warehouse):
    return column(
        raw.extract_raw_fields(warehouse.read(raw.RAW_TABLE)),
        "msg_offset",
        "msg_offset",
    )


def crash(*arguments):
    raise OSError("stopped on purpose")


def test_failed_rebuild_preserves_previous_table_for_all_readers(spark, warehouse):
    rebuild_clean_table(pings(spark, {}), warehouse)
    pings_df = pings(spark, *[{"driver_id": 2}] * 40).repartition(4)
    failing_expr = when(col("ping_id") == 39, raise_error(lit("disk full"))).otherwise(
        30.0
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        rebuild_clean_table(pings_df.withColumn("speed_mph", failing_expr), warehouse)

    readers = (warehouse, with_unregistered_namespace(warehouse))
    snapshot_df = warehouse.read(CLEAN_TABLE)
    assert [column(reader.read(CLEAN_TABLE), "driver_id") for reader in readers] == [
        [1],
        [1],
    ]
    rebuild_clean_table(pings_df, warehouse)
    assert [column(reader.read(CLEAN_TABLE), "driver_id") for reader in readers] == [
        [2] * 40
    ] * 2
    assert column(snapshot_df, "driver_id") == [1]
    with pytest.raises(UnknownTableError, match="absent"):
        warehouse.read("absent")


def test_replacing_partitioned_table_drops_and_relocates_partitions(spark, warehouse):
    other = with_unregistered_namespace(warehouse)
    for rows in ([(1, 1), (2, None), (3, 3)], [(4, 3), (5, 4)], [(6, None)]):
        assert_rows_equal(
            warehouse.replace("t", table(spark, "id int, day int", rows), "day"), rows
        )
        assert_rows_equal(
            Warehouse(other.spark, other.namespace, other.location).read("t"), rows
        )


def test_cleanup_removes_only_folders_created_by_current_run(
    spark, tmp_path, monkeypatch
):
    folder = TableFolder(spark, str(tmp_path))
    folder.replace(spark.range(1))
    (previous_run_dir,) = tmp_path.glob("data-*")
    monkeypatch.setattr(files, "_own_folders", set())
    for row_count in range(2, 6):
        folder.replace(spark.range(row_count))
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert len(folder.leftovers()) == 2 and str(previous_run_dir) in folder.leftovers()


def test_batches_share_date_partitions_and_reads_use_partition_pruning(
    spark, warehouse
):
    target = raw.define_raw_table(warehouse)
    for batch_number, day in enumerate([0, 0, 0, 0, 1]):
        target.write(
            make_raw_records(spark, [batch_number], day), BatchId("a", batch_number)
        )
    partitions_df = spark.sql(f"SHOW PARTITIONS {warehouse.name(raw.RAW_TABLE)}")
    assert column(partitions_df, "partition") == [
        "ingest_date=2024-02-01",
        "ingest_date=2024-02-02",
    ]
    second_day_df = target.read(with_batches=True).filter("ingest_date = '2024-02-02'")
    assert "PartitionFilters: [isnotnull(ingest_date" in get_physical_plan(
        second_day_df
    )
    assert (len(second_day_df.inputFiles()), second_day_df.count()) == (1, 1)


@pytest.mark.parametrize("step", ["write_note", "move_to"])
def test_batch_retried_after_failed_write_is_stored_exactly_once(
    spark, warehouse, monkeypatch, step
):
    target = raw.define_raw_table(warehouse)
    target.write(make_raw_records(spark, [0]), BatchId("a", 0))
    batch_df = make_raw_records(spark, [1]).union(make_raw_records(spark, [2], day=1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(StoragePath, step, crash)
        target.write(batch_df, BatchId("a", 1))
    assert read_landed_offsets(warehouse) == [0]
    raw.define_raw_table(with_unregistered_namespace(warehouse)).write(
        batch_df, BatchId("a", 1)
    )
    assert read_landed_offsets(warehouse) == [0, 1, 2]


def test_compaction_preserves_rows_and_ingestion_resumes(
    spark, warehouse, monkeypatch, tmp_path
):
    def consume_new_rows():
        stream = warehouse.files(raw.RAW_TABLE).stream()
        query = start_stream(
            stream, Run(str(tmp_path)), lambda df, _: batch_sizes.append(df.count())
        )
        query.awaitTermination()

    target = raw.define_raw_table(warehouse)
    batch_sizes = []
    metadata_without_timestamp = parse_json(lit('{"offset": 9}'))
    null_date_df = make_raw_records(spark, [0]).withColumn(
        "record_metadata", metadata_without_timestamp
    )
    for batch_number, day in enumerate([0, 0, 0, 1]):
        target.write(
            make_raw_records(spark, [batch_number], day).union(null_date_df),
            BatchId("a", batch_number),
        )
    expected = [0, 1, 2, 3, 9, 9, 9, 9]
    (second_day_file,) = [
        uri for uri in target.read().inputFiles() if "2024-02-02" in uri
    ]
    consume_new_rows()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(StoragePath, "write_note", crash)
        compact(warehouse, raw.RAW_TABLE)
    assert read_landed_offsets(with_unregistered_namespace(warehouse)) == expected

    assert len(compact(warehouse, raw.RAW_TABLE)) == 2
    assert read_landed_offsets(warehouse) == expected
    assert (
        len(target.read().inputFiles()) == 3
        and second_day_file in target.read().inputFiles()
    )
    assert compact(warehouse, raw.RAW_TABLE) == []

    for batch_number in (3, 4):
        target.write(
            make_raw_records(spark, [batch_number]), BatchId("a", batch_number)
        )
    assert read_landed_offsets(with_unregistered_namespace(warehouse)) == sorted(
        [*expected, 4]
    )
    consume_new_rows()
    assert batch_sizes == [8, 1]


def test_compaction_splits_large_partition_into_files_near_target_size(
    spark, warehouse
):
    warehouse.declare("t", "noise long, day int", partition_by="day")
    warehouse.append(
        "t", spark.range(0, 400_000, 1, 40).selectExpr("xxhash64(id) noise", "1 day")
    )
    compact(warehouse, "t", target_bytes=2**20)
    (partition_dir,) = warehouse.files("t").partitions().values()
    assert len(partition_dir.sizes()) == 4 and max(partition_dir.sizes()) < 1.3 * 2**20
    assert warehouse.read("t").distinct().count() == 400_000


def test_reconciliation_distinguishes_lost_from_pending_messages(spark, tiny_slices):
    ping = ping_bytes()
    topic_df = make_messages(spark, [ping, ping, None, *[ping] * 4], first_offset=10)
    topic_df = topic_df.union(make_messages(spark, [ping] * 4, 50)).union(
        make_messages(spark, [ping], partition=1)
    )
    result_df = reconcile(
        topic_df, make_raw_records(spark, [10, 11, 12, 13, 13, 16, 50])
    )
    expected = [
        (0, 10, 11, "stored", 2),
        (0, 12, 12, "undecodable", 1),
        (0, 13, 13, "doubled", 1),
        (0, 14, 15, "lost", 2),
        (0, 16, 50, "stored", 2),
        (0, 51, 53, "waiting", 3),
        (1, 0, 0, "waiting", 1),
    ]
    assert_rows_equal(
        result_df, [(*offset_range, seconds_after_noon(0)) for offset_range in expected]
    )


def test_multi_batch_backfill_scans_raw_table_once(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = landing.PingLanding(warehouse)
    topic.mirror(make_messages(spark, [ping_bytes()] * 9))
    job.raw.write(make_raw_records(spark, [1, 4, 5]), BatchId("earlier", 0))
    (existing_file,) = (
        Path(uri.removeprefix("file:")) for uri in job.raw.read().inputFiles()
    )
    original_bytes = existing_file.read_bytes()

    class TableCorruptingTopic:
        """Topic wrapper that corrupts the existing data file when replay starts, so a rescan fails."""

        def stream(self, *arguments):
            existing_file.write_bytes(bytes(len(original_bytes)))
            return topic.stream(*arguments)

    job.start_backfill(
        TableCorruptingTopic(), Run(str(tmp_path / "replay")), 3
    ).awaitTermination()
    existing_file.write_bytes(original_bytes)
    assert read_landed_offsets(warehouse) == list(range(9))
    assert set(column(job.raw.read(with_batches=True), "batch_no")) == {0, 1, 2}


@pytest.mark.parametrize(
    "kind",
    [
        ping_tables.DistinctReadings,
        ping_tables.DrivingSessions,
        ping_tables.SpeedAlerts,
        IncrementalCleanTable,
    ],
)
def test_small_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch, kind
):
    def write_batch(batch_number, event_seconds):
        speeding_pings = (
            {"ping_id": s, "ping_timestamp": seconds_after_noon(s), "speed_mph": 70.0}
            for s in event_seconds
        )
        batch_df = pings(spark, *speeding_pings).repartition(8)
        target = kind(spark, str(tmp_path))
        (
            target.merge(batch_df)
            if kind is IncrementalCleanTable
            else target.write(batch_df, BatchId("a", batch_number))
        )

    def spy_read(folder, partitions=None):
        requested_partitions.append(partitions)
        return original_read(folder, partitions)

    write_batch(0, [hour * 3600 + 600 + n for hour in range(30) for n in range(3)])
    existing_files = set(tmp_path.rglob("*.parquet"))
    original_read = TableFolder.read
    requested_partitions = []
    assert len(existing_files) == len({path.parent for path in existing_files})

    monkeypatch.setattr(TableFolder, "read", spy_read)
    write_batch(1, [5 * 3600 + 610, 5 * 3600 + 611, -2000 * SECONDS_PER_DAY + 600])
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert requested_partitions and len(set().union(*requested_partitions)) <= 2
    assert len({path.parent.name for path in new_files}) == 2
    assert len(new_files) == len({path.parent for path in new_files})
