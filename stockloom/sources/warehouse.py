"""A warehouse of Parquet tables with atomic commits.

Data files are immutable. Each load writes new directories and then adds a commit listing the directories
that make up each table. As a result, a failed job leaves the tables unchanged, multiple tables can be
updated atomically, and a job can overwrite a table while reading from it.
"""

import threading
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, unix_date
from pyspark.sql.types import DataType, StructType

from stockloom.schemas import DAY_COLUMNS, SCHEMAS
from stockloom.session import run_in_parallel
from stockloom.sources.commits import COMMIT_FOLDER, Commit, StoredTable
from stockloom.sources.filesystem import SharedPath
from stockloom.sources.loads import Change, Load, Progress, WritableTables
from stockloom.sources.scratch import create_local_df, scratch_path
from stockloom.sources.sql_warehouse import SqlWarehouse, is_sql_warehouse
from stockloom.sources.tables import ParquetFolder, Tables
from stockloom.views import VIEWS

# Partition columns for the load ID and the row's date. Null dates go to a minimum-date sentinel partition.
_LOAD = "stored_load"
_DAY = "stored_day"
_NO_DAY = "0001-01-01"
_commit_lock = threading.Lock()


class ConcurrentLoadError(Exception):
    """Raised when another job has modified a table since this job's snapshot of the warehouse."""


class Warehouse(WritableTables):
    """A snapshot of the tables under ``root``, taken on open and refreshed whenever this instance commits."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._commit = Commit.latest(spark, self.root)
        if self._commit.number == 0 and ParquetFolder(spark, root).names():
            raise FileExistsError(
                f"{root} holds plain Parquet tables, which a warehouse there would hide."
            )
        if self._commit.number == 0 and is_sql_warehouse(spark, root):
            raise FileExistsError(
                f"{root} is a SQL warehouse. Open it with open_warehouse."
            )

    def names(self) -> list[str]:
        return sorted(self._commit.tables)

    def read(self, name: str) -> DataFrame:
        return (
            self.sql(VIEWS[name])
            if self._is_view(name)
            else self.read_days(name, lambda _: lit(True))
        )

    def read_days(self, name: str, day_filter: Callable[[Column], Column]) -> DataFrame:
        schema = self.schema(name)
        folders = self._table(name).folders
        if not folders:
            return create_local_df(self.spark, [], schema)
        read_schema = StructType([*schema]).add(_LOAD, "string").add(_DAY, "date")
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*[f"{self.root}/{folder}" for folder in folders])
        return (df.where(day_filter(col(_DAY))) if name in DAY_COLUMNS else df).drop(
            _LOAD, _DAY
        )

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name).schema)

    def progress(self, job: str) -> int | str | None:
        return self._commit.progress.get(job)

    def create(
        self, names: Iterable[str], schemas: Mapping[str, str] = SCHEMAS
    ) -> list[str]:
        missing = [name for name in names if not self.has(name)]
        if missing:
            self._record(
                {
                    name: StoredTable.of(StructType.fromDDL(schemas[name]), [])
                    for name in missing
                }
            )
        return missing

    def add_column(self, name: str, column: str, data_type: str) -> bool:
        schema = self.schema(name)
        if column in schema.names:
            return False
        schema.add(column, DataType.fromDDL(data_type))
        self._record({name: StoredTable.of(schema, self._table(name).folders)})
        return True

    def merged(
        self, name: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> Load:
        """Build an upsert that overwrites the date partitions in ``df`` with ``merge_fn(existing and new rows)``."""
        if self.has(name):
            df = self.read_days(
                name, build_day_filter(df, DAY_COLUMNS[name])
            ).unionByName(df, allowMissingColumns=True)
        return Load(merge_fn(df), replaces_days=True)

    def publish(
        self, changes: Mapping[str, Change], progress: Progress | None = None
    ) -> None:
        """Commit all changes and bookmarks atomically, including appends."""
        writes = {
            name: partial(self._stage, name, change) for name, change in changes.items()
        }
        self._record(run_in_parallel(self.spark, writes), progress)

    def superseded_folders(self) -> list[str]:
        """List unreferenced load directories for retention cleanup. Delete them only while no job is running."""
        tables = Commit.latest(self.spark, self.root).tables
        referenced = {
            tuple(folder.split("/")[:2])
            for table in tables.values()
            for folder in table.folders
        }
        return [
            f"{self.root}/{name}/{load_dir}"
            for name in sorted(tables)
            for load_dir in SharedPath(self.spark, f"{self.root}/{name}").children()
            if (name, load_dir) not in referenced
        ]

    def _table(self, name: str) -> StoredTable:
        self.require(name)
        return self._commit.tables[name]

    def _stage(self, name: str, change: Change) -> StoredTable:
        """Write the new data files without committing them, and return the updated table metadata."""
        change = change() if callable(change) else change
        if isinstance(change, DataFrame):
            return StoredTable.of(change.schema, self._write(name, change))
        if not self.has(name):
            return StoredTable.of(change.rows.schema, self._write(name, change.rows))

        retained, added = self._table(name).folders, self._write(
            name, self._conformed(name, change.rows)
        )
        if change.replaces_days:
            overwritten = {
                folder.rpartition("/")[2] for folder in self._day_folders(added)
            }
            retained = [
                folder
                for folder in self._day_folders(retained)
                if folder.rpartition("/")[2] not in overwritten
            ]
        return StoredTable.of(self.schema(name), retained + added)

    def _write(self, name: str, df: DataFrame) -> list[str]:
        folder = f"{name}/{_LOAD}={uuid4().hex}"
        if name in DAY_COLUMNS:
            # Rebalance to write one file per small date partition and split large partitions across tasks.
            writer = (
                df.withColumn(_DAY, _day(DAY_COLUMNS[name]))
                .hint("rebalance", _DAY)
                .write.partitionBy(_DAY)
            )
        else:
            writer = df.write
        writer.parquet(f"{self.root}/{folder}")
        return [folder]

    def _day_folders(self, folders: list[str]) -> list[str]:
        """Expand load directories into their date partition paths, keeping existing partition paths as they are."""
        partition_paths = []
        for folder in folders:
            children = (
                []
                if _DAY in folder
                else SharedPath(self.spark, f"{self.root}/{folder}").children()
            )
            partition_paths += [
                path
                for path in (folder, *[f"{folder}/{child}" for child in children])
                if _DAY in path
            ]
        return partition_paths

    def _record(
        self, tables: Mapping[str, StoredTable], progress: Progress | None = None
    ) -> None:
        with _commit_lock:
            latest = Commit.latest(self.spark, self.root)
            for name in tables:
                if latest.tables.get(name) != self._commit.tables.get(name):
                    raise ConcurrentLoadError(
                        f"Table {name} was changed by another job."
                    )
            commit = latest.followed_by(tables, progress)
            commit.save(self.spark, self.root)
            self._commit = commit
            if self._is_in_use():
                self._name_in_session(tables)


def build_day_filter(df: DataFrame, timestamp_col: str) -> Callable[[Column], Column]:
    """Build a ``read_days`` predicate for the dates in ``df``. Collects only one row per date to the driver."""
    days = [
        day for (day,) in df.select(unix_date(_day(timestamp_col))).distinct().collect()
    ]
    return lambda day: unix_date(day).isin(days)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open ``data_dir`` as a ``Warehouse``, ``SqlWarehouse`` or ``ParquetFolder``, depending on its layout."""
    if SharedPath(spark, f"{data_dir}/{COMMIT_FOLDER}").exists():
        return Warehouse(spark, data_dir)
    return (
        SqlWarehouse(spark, data_dir)
        if is_sql_warehouse(spark, data_dir)
        else ParquetFolder(spark, data_dir)
    )


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> WritableTables:
    """Open a job's target warehouse. Without ``warehouse_dir``, use scratch space for a dry run."""
    if warehouse_dir and is_sql_warehouse(spark, warehouse_dir):
        return SqlWarehouse(spark, warehouse_dir)
    return Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"))


def _day(timestamp_col: str) -> Column:
    return coalesce(to_date(timestamp_col), lit(_NO_DAY).cast("date"))
