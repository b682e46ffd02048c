"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hailwind.sources.files import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams reuse a few hundred generated classes in every batch; cache them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Stack of previous values per (session, setting), restored as ``session_setting`` blocks exit.
_previous_settings: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "hailwind",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting for actions run in the block, restoring the previous value on exit.

    If blocks overlap across threads, the override stays in effect until the last one exits.
    """
    with _settings_lock:
        value_stack = _previous_settings.setdefault((spark, name), [])
        value_stack.append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := value_stack.pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
            if not value_stack:
                del _previous_settings[spark, name]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = f"{tempfile.gettempdir()}/hailwind-{uuid.uuid4().hex}"
        StoragePath(spark, folder).make_temporary_folder()
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = (
        StoragePath(spark, get_shared_folder(spark)) / f"hailwind-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return str(folder)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to truncate its lineage and survive executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but uses Parquet, for large results scanned repeatedly."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
