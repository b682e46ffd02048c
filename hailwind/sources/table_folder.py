"""A directory of Parquet files with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, and its append mode also
commits files left by a killed job. Here, every write goes to a new subdirectory, and a small
manifest then records which subdirectories are current. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from hailwind.sources.files import AtomicJsonDocument, StoragePath
from hailwind.sources.parquet import stream_parquet

BATCH_PARTITION_COLUMN = "_batch"


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch. Batch numbers increase and restart at 0 for each new reader."""

    reader_id: str
    number: int


@dataclass(frozen=True, eq=False)
class BatchRange:
    """Consecutive micro-batches from one reader, held in a single DataFrame."""

    reader_id: str
    numbers: range
    # A row's batch number, and a key that splits an oversized batch across tasks.
    number: Column
    share: Column

    def __iter__(self) -> Iterator[BatchId]:
        return (BatchId(self.reader_id, number) for number in self.numbers)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Add the batch number as ``BATCH_PARTITION_COLUMN``; repartition by it and ``share``."""
        return rows.withColumn(BATCH_PARTITION_COLUMN, self.number).repartition(
            BATCH_PARTITION_COLUMN, self.share
        )


@dataclass(frozen=True)
class TableState:
    """The table metadata stored in the manifest."""

    schema_json: dict
    partition_column: str | None
    # The base data subdirectory. ``moved`` overrides it for individual partitions.
    home: str
    moved: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    # The last append's staging subdirectory, which may hold files not yet moved into the table.
    arriving: str | None = None
    # Paths superseded by the last commit, retained until the next one for in-flight readers.
    retired: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    def has(self, batch_id: BatchId | None) -> bool:
        return batch_id is not None and batch_id.number <= self.last_batches.get(
            batch_id.reader_id, -1
        )

    def after(self, batch_id: BatchId | None, **changes: object) -> TableState:
        batch_progress = {batch_id.reader_id: batch_id.number} if batch_id else {}
        return replace(self, last_batches=self.last_batches | batch_progress, **changes)


class TableFolder:
    """Manages a table's files. Partitions are named by their directory: ``<column>=<value>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._note = AtomicJsonDocument(self._folder, "table")

    def state(self) -> TableState | None:
        """Return the current state, or None if the table has not been created yet."""
        manifest = self._note.read()
        return TableState(**manifest) if manifest else None

    def declare(
        self, schema: StructType, partition_column: str | None = None
    ) -> TableState:
        """Create an empty table if none exists, and return the current state."""
        if state := self.state():
            return state
        base_subdir = self._folder.new_folder("data").name
        return self._switch(
            None, TableState(_schema_to_json(schema), partition_column, base_subdir)
        )

    def partitions(
        self, partition_names: Collection[str] | None = None
    ) -> dict[str, StoragePath]:
        """Return the current directory of each existing partition, optionally filtered by name."""
        return self._partitions(self._declared(), partition_names)

    def read(self, partition_names: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally restricted to the given partitions.

        The result stays valid through the next overwrite, but not necessarily the one after.
        """
        state = self._declared()
        schema = state.schema
        partition_column = state.partition_column
        if not partition_column:
            return self._spark.read.schema(schema).parquet(
                f"{self._folder}/{state.home}"
            )
        if not (partition_dirs := self._partitions(state, partition_names).values()):
            return self._spark.createDataFrame([], schema).limit(0)
        partition_value = regexp_extract("_metadata.file_path", "=([^/=]*)/[^/]*$", 1)
        df = self._spark.read.schema(schema).parquet(*map(str, partition_dirs))
        return df.withColumn(
            partition_column,
            partition_value.try_cast(schema[partition_column].dataType),
        )

    def stream(self) -> DataFrame:
        """Stream the appended rows, emitting each once even if the table is compacted."""
        state = self._declared()
        options = {"recursiveFileLookup": "true", "pathGlobFilter": "part-*"}
        schema = StructType(
            [f for f in state.schema if f.name != state.partition_column]
        )
        return stream_parquet(self._spark, str(self._folder), schema, options)

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append to an existing table, matching columns by name. Skip a committed ``batch_id``."""
        state = self.finish_append()
        if state.has(batch_id):
            return
        with self._written(
            _conform_to_schema(rows, state), state.partition_column, "_unfinished"
        ) as staging_dir:
            new_state = state.after(batch_id, arriving=staging_dir.name)
        self._move_in(self._switch(state, new_state))

    def append_each(self, rows: DataFrame, batches: BatchRange) -> None:
        """Append consecutive batches like :meth:`append`, writing all their files in one job.

        Each batch is committed and moved separately, so a retry writes only the uncommitted ones.
        """
        state = self.finish_append()
        if not (
            pending_batches := [
                batch_id for batch_id in batches if not state.has(batch_id)
            ]
        ):
            return
        pending_df = batches.gathered(
            _conform_to_schema(rows, state).filter(
                batches.number >= pending_batches[0].number
            )
        )
        partition_columns = list(
            filter(None, [BATCH_PARTITION_COLUMN, state.partition_column])
        )
        with self._written(pending_df, partition_columns, "_unfinished") as staging_dir:
            batch_dirs = {
                batch_id: f"{staging_dir.name}/{BATCH_PARTITION_COLUMN}={batch_id.number}"
                for batch_id in pending_batches
            }
        for batch_id, batch_dir in batch_dirs.items():
            state = self._switch(state, state.after(batch_id, arriving=batch_dir))
            self._move_in(state)
        staging_dir.remove_if_own()

    def finish_append(self) -> TableState:
        """Complete an append that was interrupted while moving its staged files into the table."""
        state = self._declared()
        self._move_in(state)
        return state

    def replace(self, rows: DataFrame, partition_column: str | None = None) -> None:
        """Create the table, or overwrite its data and schema."""
        state = self.state()
        superseded_paths = sorted({state.home, *state.moved.values()}) if state else []
        with self._written(rows, partition_column, "data") as data_dir:
            new_state = TableState(
                _schema_to_json(rows.schema), partition_column, data_dir.name
            )
        self._switch(state, replace(new_state, retired=superseded_paths))

    def replace_partitions(
        self,
        partition_names: Collection[str],
        rows: DataFrame,
        batch_id: BatchId | None = None,
    ) -> None:
        """Overwrite the given partitions. Every row must belong to one of them."""
        state = self.finish_append()
        with self._written(rows, state.partition_column, "data") as data_dir:
            for empty_partition in set(partition_names).difference(data_dir.names()):
                (data_dir / empty_partition).make_folder()
        new_locations = state.moved | dict.fromkeys(partition_names, data_dir.name)
        active_subdirs = set(new_locations.values())
        old_locations = {n: state.moved[n] for n in partition_names if n in state.moved}
        superseded_paths = {
            f"{subdir}/{name}" if subdir in active_subdirs else subdir
            for name, subdir in old_locations.items()
        }
        self._switch(
            state,
            state.after(
                batch_id, moved=new_locations, retired=sorted(superseded_paths)
            ),
        )

    def repack(self, partition_names: Collection[str], rows: DataFrame) -> None:
        """Compact partitions by rewriting their existing rows to files that :meth:`stream` skips.

        The original files are retained because a stream may not have read them yet.
        """
        state = self._declared()
        with self._written(rows, state.partition_column, "_unfinished") as staging_dir:
            compacted_dir = self._folder.new_folder("data")
            for name in partition_names:
                (compacted_dir / name).make_folder()
                for file_name in (staging_dir / name).names():
                    (staging_dir / f"{name}/{file_name}").move_to(
                        compacted_dir / f"{name}/repacked-{file_name}"
                    )
        staging_dir.remove_if_own()
        self._switch(
            state,
            replace(
                state,
                moved=state.moved | dict.fromkeys(partition_names, compacted_dir.name),
            ),
        )

    def leftovers(self) -> list[str]:
        """List orphaned directories. A directory is only deleted by the run that created it."""
        state = self._declared()
        active_subdirs = {state.home, *state.moved.values()}
        staging_subdir = (state.arriving or "").partition("/")[0]
        orphaned_dirs = sorted(
            set(self._folder.names("{data,_unfinished}-*"))
            - active_subdirs
            - {staging_subdir}
        )
        for subdir in sorted(active_subdirs):
            partition_names = (
                (self._folder / subdir).names() if state.partition_column else []
            )
            stale_partitions = [
                name
                for name in partition_names
                if state.moved.get(name, subdir) != subdir
            ]
            orphaned_dirs += [f"{subdir}/{name}" for name in stale_partitions]
        return [f"{self._folder}/{name}" for name in orphaned_dirs]

    def _declared(self) -> TableState:
        if state := self.state():
            return state
        raise FileNotFoundError(f"There is no table at {self._folder}")

    def _partitions(
        self, state: TableState, partition_names: Collection[str] | None
    ) -> dict:
        base_dir = self._folder / state.home
        if partition_names is None:
            partition_names = {*base_dir.names(), *state.moved}
        else:
            partition_names = [
                name
                for name in partition_names
                if name in state.moved or (base_dir / name).exists()
            ]
        return {name: self._place_of(name, state) for name in sorted(partition_names)}

    def _place_of(self, name: str, state: TableState) -> StoragePath:
        return self._folder / f"{state.moved.get(name, state.home)}/{name}"

    @contextmanager
    def _written(
        self, rows: DataFrame, partition_by: str | list[str] | None, prefix: str
    ) -> Iterator[StoragePath]:
        """Write rows to a new subdirectory and yield it. Delete it if the write or block fails."""
        output_dir = self._folder.new_folder(prefix)
        try:
            rows.write.parquet(str(output_dir), mode="append", partitionBy=partition_by)
            yield output_dir
        except Exception:
            output_dir.remove_if_own()
            raise

    def _switch(
        self, expected_state: TableState | None, new_state: TableState
    ) -> TableState:
        if self.state() != expected_state:
            raise RuntimeError(f"Another job has changed {self._folder} meanwhile")
        self._note.write(asdict(new_state))
        for name in set(expected_state.retired if expected_state else ()).difference(
            new_state.retired
        ):
            (self._folder / name).remove_if_own()
        return new_state

    def _move_in(self, state: TableState) -> None:
        """Move staged files into the table. New partitions are moved as whole directories."""
        if not state.arriving:
            return
        staging_dir = self._folder / state.arriving
        for name in staging_dir.names():
            source = staging_dir / name
            target = self._place_of(name, state)
            if not state.partition_column:
                source.move_to(
                    self._place_of(_committed_file_name(name, staging_dir), state)
                )
            elif target.exists():
                for file_name in source.names():
                    (source / file_name).move_to(
                        target / _committed_file_name(file_name, staging_dir)
                    )
            else:
                source.move_to(target)
        staging_dir.remove_if_own()


def _conform_to_schema(rows: DataFrame, state: TableState) -> DataFrame:
    if sorted(map(str.lower, rows.columns)) != sorted(
        map(str.lower, state.schema.names)
    ):
        raise ValueError(
            f"Expected the columns {state.schema.names}, got {rows.columns}"
        )
    return rows.to(state.schema)


def _committed_file_name(file_name: str, staging_dir: StoragePath) -> str:
    """Add the batch number, if any, since a task reuses file names across batch directories."""
    batch_number = staging_dir.name.partition("=")[2]
    return file_name.replace(".", f"-{batch_number}.", 1) if batch_number else file_name


def _schema_to_json(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()
