"""Tables updated incrementally from a stream of typed pings. Pass ``write`` to ``start_stream``.

Pings are accepted however late they arrive, so there is no watermark that would let Spark's state
store evict anything. The tables hold the state instead: they are partitioned by hour, and a batch
reads only the partitions that its pings belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from hailwind.functions.times import MINUTE, floor_time, interval_seconds
from hailwind.operators.caching import cached
from hailwind.operators.cleaning import nans_to_nulls
from hailwind.operators.deduplication import get_latest_per_key
from hailwind.operators.joins import lookup_join
from hailwind.plans.fleet import movement
from hailwind.plans.fleet.rules import is_speeding, filter_clean_timestamped_pings
from hailwind.sources.merge_table import DistinctTable, MergeTable, by_hour
from hailwind.sources.table_folder import BatchId


class LatestPositions:
    """Each driver's latest clean position. An out-of-order ping never overwrites a newer one."""

    _SCHEMA = (
        "driver_id bigint, ping_id bigint, latitude double, longitude double, speed_mph double, "
        "ping_timestamp timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(spark, path, self._SCHEMA)

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        def get_latest_per_driver(pings: DataFrame) -> DataFrame:
            return get_latest_per_key(
                pings, ["driver_id"], ["ping_timestamp", "ping_id"]
            )

        self._table.merge(
            filter_clean_timestamped_pings(df), get_latest_per_driver, batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()


class DistinctReadings:
    """Distinct readings, deduplicated across redeliveries and resends under a new ID."""

    _SCHEMA = (
        "driver_id bigint, ping_timestamp timestamp_ntz, latitude double, longitude double, "
        "speed_mph double"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DistinctTable(
            spark, path, self._SCHEMA, by_hour("ping_timestamp")
        )

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        self._table.add(nans_to_nulls(df))

    def read(self) -> DataFrame:
        return self._table.read()


class DrivingSessions:
    """Each driver's sessions, including open ones. A late ping may merge two sessions into one.

    A session is stored as one partial session per hour it spans, and these are merged on read.
    A ping therefore updates only its own partition, regardless of session length or clock skew.
    """

    _SCHEMA = (
        "driver_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "pings bigint, avg_speed double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = movement.SESSION_GAP_SECONDS,
    ) -> None:
        self._table = MergeTable(spark, path, self._SCHEMA, by_hour("session_end"))
        self._gap_seconds = gap_seconds

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        def merge_within_hour(sessions: DataFrame) -> DataFrame:
            return movement.merge_sessions(
                sessions, self._gap_seconds, by_hour("session_end")
            )

        with cached(
            movement.build_partial_sessions(df, self._gap_seconds)
        ) as partial_sessions:
            self._table.merge(partial_sessions, merge_within_hour, batch_id)

    def read(self) -> DataFrame:
        return movement.merge_sessions(self._table.read(), self._gap_seconds)


class SpeedAlerts:
    """One alert per driver and sliding window with at least ``min_pings`` speeding pings."""

    _PING_SCHEMA = "ping_id bigint, driver_id bigint, ping_timestamp timestamp_ntz, speed_mph double"
    _ALERT_SCHEMA = (
        "driver_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
        "fast_pings bigint, top_speed double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int = 5,
        min_pings: int = 3,
    ) -> None:
        self._fast_pings = DistinctTable(
            spark, f"{path}/fast_pings", self._PING_SCHEMA, by_hour("ping_timestamp")
        )
        self._alerts = MergeTable(
            spark, f"{path}/alerts", self._ALERT_SCHEMA, by_hour("window_start")
        )
        self._window_minutes = window_minutes
        self._min_pings = min_pings

    def write(self, df: DataFrame, batch_id: BatchId) -> None:
        """Store the batch's speeding pings and recompute the affected windows."""

        def keep_max_count_per_window(counts: DataFrame) -> DataFrame:
            # Counts only increase, and windows at the edge of the recomputed range are partial.
            return get_latest_per_key(
                counts, ["driver_id", "window_start"], ["fast_pings"]
            )

        columns = ("ping_id", "driver_id", "ping_timestamp", "speed_mph")
        with cached(
            filter_clean_timestamped_pings(df).filter(is_speeding()).select(*columns)
        ) as speeding_pings:
            self._fast_pings.add(speeding_pings)
            window_pings = self._stored_near(speeding_pings)
            windows = movement.find_speeding_windows(
                window_pings, self._window_minutes, self._min_pings
            )
            with cached(windows):
                self._alerts.merge(windows, keep_max_count_per_window, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _stored_near(self, speeding_pings: DataFrame) -> DataFrame:
        """Return the stored pings that share a driver and window with any of ``speeding_pings``."""
        minute = floor_time(col("ping_timestamp"), MINUTE)
        margin = interval_seconds((self._window_minutes - 1) * MINUTE)
        minute_range = sequence(
            minute - margin, minute + margin, interval_seconds(MINUTE)
        )
        join_keys = speeding_pings.select(
            "driver_id", explode(minute_range).alias("minute")
        )
        partitions = self._fast_pings.partitions_of(
            join_keys.selectExpr("minute AS ping_timestamp")
        )
        stored_pings = self._fast_pings.read(partitions).withColumn("minute", minute)
        return lookup_join(
            stored_pings, join_keys.distinct(), ["driver_id", "minute"], "semi"
        )
