"""Versioned Parquet tables with atomic commits.

A plain Parquet folder cannot be overwritten while it is being read, and an interrupted overwrite
leaves it inconsistent. Each change is therefore written to a new folder, and a small numbered JSON
manifest lists the folders that make up the table. Nothing is ever overwritten or deleted.

The manifest also records each folder's latest load time. Filters on TIMESTAMP_NTZ columns skip no
Parquet data, so incremental jobs rely on this metadata to read only the folders with new rows.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.times import timestamp_ntz_literal
from farelake.operators.frames import from_records, union_all
from farelake.schemas import LONG, schema
from farelake.session import get_shuffle_partitions, table_job
from farelake.sources.filesystem import Folder, escape_glob

# The partition for rows whose partition expression evaluates to null.
NULL_PARTITION = -1

# The number of files a write may create per partition before a rebalance shuffle pays off.
FILES_PER_PARTITION = 256

# Maps each data folder, relative to the table root, to its partition.
FolderPartitions = dict[str, int]

# The columns that identify the folder a row is stored in.
LOCATION_SCHEMA = schema(write=LONG, part=LONG)

# Each partition of adopted (external) data is tracked as a virtual folder under this write ID.
_ADOPTED_WRITE_ID = 0

# The manifest records which writes are complete, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Hashed IDs make up most of the star schema. Zstandard halves them; Snappy does not compress them.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class MissingTableError(FileNotFoundError):
    """Raised when a job's input table has never been written."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to a table after this one opened it."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, merge key and partitioning.

    Attributes:
        key: the merge key columns.
        partition: a SQL expression giving each row a low-cardinality integer partition, such as
            its calendar month; None for tables that are always rewritten in full.
        key_fixes_partition: whether rows with equal keys always share a partition. If False,
            upserts require keys without nulls to be unique in the table.
        load_time: the column whose maximum value is the table's watermark.
        partition_of_load: for a table partitioned by load time, maps a load time to its partition.
        bookkeeping: additional stored columns, returned to readers only on request.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition: str | None = None
    key_fixes_partition: bool = True
    load_time: str | None = None
    partition_of_load: Callable[[datetime], int] | None = None
    bookkeeping: StructType = field(default_factory=StructType)

    @property
    def stored_schema(self) -> StructType:
        """The declared columns followed by the bookkeeping columns."""
        return StructType([*self.schema, *self.bookkeeping])

    def partition_of_row(self) -> Column:
        """Return the expression that computes a row's partition."""
        return F.expr(f"coalesce({self.partition or 0}, {NULL_PARTITION})")


class _LoadWatermark(NamedTuple):
    """An upper bound on a folder's load times (`latest`, ISO format); the maximum if `is_exact`."""

    latest: str
    is_exact: bool
    may_be_unstamped: bool

    @property
    def mark(self) -> datetime:
        return datetime.fromisoformat(self.latest)


@dataclass(frozen=True)
class _Version:
    """The manifest of a table version. `folders` is None until `adopted` data has been scanned."""

    number: int = 0
    folders: FolderPartitions | None = field(default_factory=dict)
    adopted: str | None = None
    loads: dict[str, list] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """The manifest path, sharded by hundreds so the latest is found without a full listing."""
        return f"versions/{self.number // 100:08d}/{self.number:010d}.json"

    @classmethod
    def newest(cls, root: Folder) -> "_Version":
        """Load the latest committed version under a table root, or version 0 if there is none."""
        for shard in reversed(root.list_names("versions")):
            if names := root.list_names(f"versions/{shard}"):
                return cls(
                    **json.loads(root.read_text(f"versions/{shard}/{names[-1]}"))
                )
        return cls()


class Table:
    """A snapshot of a table taken when it was opened, plus the commits made through this object.

    A table supports one writer at a time; a commit raises ConcurrentWriteError if it detects that
    another writer committed first. Commits accept `notes`, small JSON metadata values committed
    atomically with the rows. Jobs use them to recover their progress after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_commit: Callable[["Table"], None] = lambda table: None,
    ):
        self.spark = spark
        self.spec = spec
        self._root = Folder(spark, path)
        self._on_commit = on_commit
        self._version = _Version.newest(self._root)
        self._loads = {
            folder: _LoadWatermark(*stats)
            for folder, stats in self._version.loads.items()
        }
        self._rows_written: dict[str, int] = {}

    @property
    def version_number(self) -> int:
        """The number of commits made to the table."""
        return self._version.number

    def exists(self) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return self._version.number > 0

    def has_files(self) -> bool:
        """Return whether there is any data to read."""
        return self._version.folders != {}

    def is_partitioned(self) -> bool:
        """Return whether every file holds a single partition. Adopted files may span several."""
        return self._version.folders is not None and not _filter_adopted_folders(
            self._version.folders
        )

    def folders(self, partitions: Collection[int] | None = None) -> FolderPartitions:
        """Return the data folders of the given partitions (all by default)."""
        if self._version.folders is None:
            self._version = replace(
                self._version, folders=self._survey(self._read_adopted())
            )
        return {
            folder: partition
            for folder, partition in self._version.folders.items()
            if partitions is None or partition in partitions
        }

    def note(self, name: str, default=None):
        """Return the metadata value last committed under `name`."""
        return self._version.notes.get(name, default)

    def read(
        self, partitions: Collection[int] | None = None, *, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the given partitions (all by default). A missing table reads as empty."""
        hidden_columns = [] if bookkeeping else self.spec.bookkeeping.names
        return self.read_placed(partitions).drop(
            *LOCATION_SCHEMA.names, *hidden_columns
        )

    def read_placed(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like `read`, but include all stored columns and the `LOCATION_SCHEMA` columns."""
        if self._version.folders is None:
            return self._read_adopted(partitions)
        return self._read_placed(self.folders(partitions))

    def read_folders(self, folders: FolderPartitions) -> DataFrame:
        """Read all stored columns from the given folders, whether or not they are committed."""
        return self._read_placed(folders).drop(*LOCATION_SCHEMA.names)

    def read_newer(
        self, mark: datetime | None, *, or_unstamped: bool = False
    ) -> DataFrame:
        """Read rows loaded strictly after a watermark (all rows if None), pruning other folders."""
        if mark is None:
            return self.read()
        if self._version.folders is None:
            df = self.read()
        else:
            df = self.read_folders(self._newer_folders(mark, or_unstamped))
        is_newer = F.col(self.spec.load_time) > timestamp_ntz_literal(mark)
        predicate = (
            is_newer | F.isnull(self.spec.load_time) if or_unstamped else is_newer
        )
        return df.where(predicate).select(*self.spec.schema.names)

    def may_have_newer(
        self, mark: datetime | None, *, or_unstamped: bool = False
    ) -> bool:
        """Return False if metadata shows that `read_newer` would be empty. Runs no Spark job."""
        if mark is None or self._version.folders is None:
            return self.has_files()
        return bool(self._newer_folders(mark, or_unstamped))

    def mark(self) -> datetime | None:
        """Return the maximum load time: None if there are no rows, `datetime.min` if all are null."""
        watermarks = {folder: self._loads[folder] for folder in self.folders()}
        known_max = max(
            (stats.latest for stats in watermarks.values() if stats.is_exact),
            default="",
        )
        if to_scan := {
            f: part
            for f, part in self.folders().items()
            if watermarks[f].latest > known_max
        }:
            self._survey(self._read_placed(to_scan))
        return max((self._loads[folder].mark for folder in watermarks), default=None)

    def rows_at_most(self, new_folders: FolderPartitions) -> int:
        """Return an upper bound on the row count of folders written through this object."""
        return sum(map(self._rows_written.get, {*map(posixpath.dirname, new_folders)}))

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced folders left by earlier versions or aborted writes."""
        writes = (
            self._folders_of(f"data/{write_dir}")
            for write_dir in self._root.list_names("data")
        )
        all_folders = {folder for folders in writes for folder in folders}
        return sorted(
            map(self._root.path_of, all_folders - set(self._version.folders or ()))
        )

    def write(
        self, rows: DataFrame, *, grouped: bool = False, layout: TableSpec | None = None
    ) -> FolderPartitions:
        """Write rows to new folders, which become part of the table only after `commit`.

        If many tasks would each write a file to every partition, the rows are first rebalanced
        by partition. Pass `grouped` if each task already holds rows from only a few partitions.
        `layout` may define more columns and partitions than the table, to write some rows separately.
        """
        spec = layout or self.spec
        observation = Observation()
        cast_exprs = (
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in spec.stored_schema
        )
        rows = rows.selectExpr(*cast_exprs).withColumn("part", spec.partition_of_row())
        has_many_tasks = get_shuffle_partitions(self.spark) > FILES_PER_PARTITION
        if spec.partition and has_many_tasks and not grouped:
            # Unlike repartition, rebalance splits a skewed partition across as many tasks as needed.
            rows = rows.hint("rebalance", "part")
        if is_observed := bool(spec.load_time or spec.key):
            latest_part_col = F.max(F.struct(spec.load_time or F.lit(0), "part"))[
                "part"
            ]
            rows = rows.observe(observation, *self._load_totals(), latest_part_col)
        write_dir = f"data/write={uuid.uuid4().int >> 65}"
        writer = rows.write.options(
            **_NO_SUCCESS_MARKER_OPTIONS, **_COMPRESSION_OPTIONS
        ).partitionBy("part")
        with table_job(rows.sparkSession):
            writer.parquet(self._root.path_of(write_dir))
        new_folders = self._folders_of(write_dir)
        if is_observed and new_folders:
            self._rows_written[write_dir], null_count, max_load_time, latest_part = (
                observation.get.values()
            )
            for folder, part in new_folders.items():
                self._loads[folder] = _LoadWatermark(
                    max_load_time, part == latest_part, null_count > 0
                )
        return new_folders

    def commit(
        self,
        new_folders: FolderPartitions,
        *,
        replacing: Collection[int] = (),
        dropping: Collection[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Atomically add new folders and drop existing ones, by partition or by folder name."""
        removed = {*self.folders(replacing), *dropping}
        retained = {
            folder: part
            for folder, part in self.folders().items()
            if folder not in removed
        }
        self.commit_whole(retained | new_folders, notes=notes)

    def commit_whole(
        self, folders: FolderPartitions, *, notes: dict | None = None
    ) -> None:
        """Commit the given folders as the table's entire contents."""
        watermarks = (
            {folder: self._loads[folder] for folder in folders}
            if self.spec.load_time
            else {}
        )
        self._publish(
            folders=folders, loads=watermarks, notes=self._version.notes | (notes or {})
        )

    def append(self, rows: DataFrame, *, notes: dict | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self.commit(self.write(rows), notes=notes)

    def replace(
        self, rows: DataFrame, *, grouped: bool = False, notes: dict | None = None
    ) -> None:
        """Replace the table's entire contents with `rows`."""
        self.commit_whole(self.write(rows, grouped=grouped), notes=notes)

    def adopt(self, path: str) -> None:
        """Create a table that references existing Parquet data without copying or modifying it."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self._root.path} already")
        source = Folder(self.spark, path)
        if not source.exists(""):
            raise FileNotFoundError(source.path)
        self._publish(folders=None, adopted=source.path)

    def _publish(self, **changes) -> None:
        version = replace(self._version, number=self._version.number + 1, **changes)
        try:
            self._root.publish(version.file_name, json.dumps(asdict(version)).encode())
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.spec.name} changed since it was opened"
            ) from exc
        self._version = version
        self._on_commit(self)

    def _load_totals(self) -> list[Column]:
        """Return aggregates for row count, null load time count and max load time (as a string)."""
        load_time = F.expr(self.spec.load_time or "CAST(NULL AS TIMESTAMP_NTZ)")
        max_load_time = F.coalesce(
            F.max(load_time), timestamp_ntz_literal(datetime.min)
        ).cast("string")
        return [F.count("*"), F.count_if(load_time.isNull()), max_load_time]

    def _survey(self, df: DataFrame) -> FolderPartitions:
        """Record exact watermarks for the folders containing these rows, and return those folders."""
        stats_df = df.groupBy(LOCATION_SCHEMA.names).agg(*self._load_totals())
        folders = {}
        for write_id, part, _, null_count, max_load_time in stats_df.collect():
            folders[folder := folder_name(write_id, part)] = part
            self._loads[folder] = _LoadWatermark(max_load_time, True, null_count > 0)
        return folders

    def _newer_folders(self, mark: datetime, or_unstamped: bool) -> FolderPartitions:
        def should_read(folder: str, part: int) -> bool:
            if self.spec.partition_of_load and 0 <= part < self.spec.partition_of_load(
                mark
            ):
                return False
            stats = self._loads[folder]
            return stats.mark > mark or (or_unstamped and stats.may_be_unstamped)

        return {
            name: part
            for name, part in self.folders().items()
            if should_read(name, part)
        }

    def _read_placed(self, folders: FolderPartitions) -> DataFrame:
        read_schema = StructType([*self.spec.stored_schema, *LOCATION_SCHEMA])
        adopted = _filter_adopted_folders(folders)
        dfs = [self._read_adopted(set(adopted.values()))] if adopted else []
        if managed_paths := [
            self._root.path_of(folder) for folder in folders if folder not in adopted
        ]:
            reader = self.spark.read.schema(read_schema).option(
                "basePath", self._root.path_of("data")
            )
            dfs.append(reader.parquet(*map(escape_glob, managed_paths)))
        return union_all(dfs or [from_records(self.spark, [], read_schema)])

    def _read_adopted(self, partitions: Collection[int] | None = None) -> DataFrame:
        reader = self.spark.read.schema(self.spec.stored_schema)
        location_columns = {
            "write": F.lit(_ADOPTED_WRITE_ID),
            "part": self.spec.partition_of_row(),
        }
        df = reader.parquet(escape_glob(self._version.adopted)).withColumns(
            location_columns
        )
        return (
            df if partitions is None else df.where(F.col("part").isin(list(partitions)))
        )

    def _folders_of(self, write: str) -> FolderPartitions:
        names = (
            name for name in self._root.list_names(write) if name.startswith("part=")
        )
        return {f"{write}/{name}": int(name.removeprefix("part=")) for name in names}


def folder_name(write: int, part: int) -> str:
    """Return the relative folder path for a write ID and partition."""
    return f"data/write={write}/part={part}"


def collect_folders(df: DataFrame) -> FolderPartitions:
    """Return the folders that contain the given rows from `Table.read_placed`."""
    locations = df.select(*LOCATION_SCHEMA.names).distinct().collect()
    return {folder_name(write_id, part): part for write_id, part in locations}


def _filter_adopted_folders(folders: FolderPartitions) -> FolderPartitions:
    return {
        name: part
        for name, part in folders.items()
        if name == folder_name(_ADOPTED_WRITE_ID, part)
    }
