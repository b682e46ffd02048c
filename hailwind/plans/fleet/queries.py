"""Fleet batch jobs and reports that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailwind.operators.caching import with_pushdown_barrier
from hailwind.operators.record_checks import count_field_statuses
from hailwind.operators.topic_audits import audit_frames, audit_partitions
from hailwind.plans.fleet import (
    anomalies,
    clean_table,
    dashboard,
    geography,
    health,
    messages,
    movement,
    raw,
)
from hailwind.plans.fleet.rules import PING_SUITE
from hailwind.session import create_scratch_folder
from hailwind.sources.parquet import read_table
from hailwind.sources.topics import FolderTopic
from hailwind.sources.warehouse import Warehouse


def gps_publish_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pings as keyed Avro messages and read them back from the topic."""
    topic = FolderTopic(spark, f"{create_scratch_folder(spark)}/pings")
    messages.publish_pings(_read_pings(spark, data_dir), topic)
    return topic.read().select(
        "ping_id",
        col("msg_key").cast("string"),
        "msg_partition",
        F.hex("msg_value").alias("value_hex"),
    )


def gps_decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each ping message to a typed row, with the failure reason if it cannot be decoded."""
    return messages.to_typed_pings(
        messages.decode_messages(read_table(spark, data_dir, "gps_topic"))
    )


def gps_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ping topic's keys and values by header status and schema id."""
    return audit_frames(read_table(spark, data_dir, "gps_topic"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps and inconsistently partitioned keys per partition of both topics."""
    tables = ("gps_topic", "post_topic")
    return audit_partitions(
        {table: read_table(spark, data_dir, table) for table in tables}
    )


def gps_flatten_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw pings into a table of variant columns and read them through its typed view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(raw.RAW_TABLE, raw.RAW_SCHEMA)
    warehouse.append(
        raw.RAW_TABLE, raw.as_variants(read_table(spark, data_dir, "raw_gps"))
    )
    return raw.define_flat_view(warehouse)


def gps_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, nulls and type mismatches for each required field in the ping schema."""
    records = raw.as_variants(read_table(spark, data_dir, "raw_gps"))
    return count_field_statuses(records, "record_content", messages.PING_SCHEMA)


def gps_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed pings and report violations per data quality rule and the overall result."""
    return PING_SUITE.validate(_read_landed_pings(spark, data_dir))


def gps_clean_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality job on landed pings and return the rebuilt clean table."""
    return clean_table.rebuild_clean_table(
        _read_landed_pings(spark, data_dir), Warehouse.scratch(spark)
    )


def gps_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed pings that fail validation and return them with the violated rule names."""
    return clean_table.quarantine_rejected(
        _read_landed_pings(spark, data_dir), Warehouse.scratch(spark)
    )


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed ping count, clean ping count and error rate."""
    return dashboard.compute_summary_metrics(_read_landed_pings(spark, data_dir))


def fleet_latest_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 clean pings for the live map."""
    pings = _read_landed_pings(spark, data_dir).drop("kafka_ingest_time")
    return dashboard.get_latest_pings(PING_SUITE.clean(with_pushdown_barrier(pings)))


def fleet_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest pings above 60 mph on the live map."""
    return dashboard.get_speed_alerts(fleet_latest_pings(spark, data_dir))


def sensor_failure_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's rejected pings by failure type to identify devices that need repair."""
    return health.summarize_sensor_failures(_read_pings(spark, data_dir))


def gps_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly median, 95th percentile and maximum device-to-topic latency."""
    return health.summarize_ingest_lag(_read_pings(spark, data_dir))


def fleet_active_drivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active driver counts per hour, per day and overall."""
    return health.estimate_active_drivers(_read_pings(spark, data_dir))


def gps_teleport_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean pings that imply an impossible speed since the driver's previous ping."""
    return movement.detect_position_jumps(_read_pings(spark, data_dir))


def driver_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tracked miles and seconds per driver and day."""
    return movement.compute_daily_distance(_read_pings(spark, data_dir))


def driver_speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of a driver's consecutive pings above 60 mph, with its length and top speed."""
    return movement.find_speeding_episodes(_read_pings(spark, data_dir))


def fleet_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ping count, distinct driver count and mean speed per taxi zone and hour of day."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return geography.summarize_zone_activity(_read_pings(spark, data_dir), zones)


def fleet_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotspot grid cells, each labelled with its region of connected hotspot cells."""
    return geography.find_hotspot_regions(_read_pings(spark, data_dir))


def fleet_staging_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eight vehicle staging points by clustering stationary and low-speed pings."""
    return geography.find_staging_points(_read_pings(spark, data_dir))


def gps_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean pings whose speed or displacement is anomalous for their area and hour."""
    return anomalies.detect_anomalous_pings(_read_pings(spark, data_dir))


def driver_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each driver's position jumps and flag accounts shared by multiple vehicles."""
    return anomalies.detect_shared_accounts(
        anomalies.build_movement_features(_read_pings(spark, data_dir))
    )


def _read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_pings")


def _read_landed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.flatten(read_table(spark, data_dir, "raw_gps"))
