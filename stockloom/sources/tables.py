"""Read access to a set of named tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.schemas import SCHEMAS
from stockloom.sources.filesystem import SharedPath
from stockloom.views import VIEWS, get_view_dependencies

# Session config key that tracks which root unqualified SQL table names resolve to.
IN_USE_SETTING = "spark.stockloom.tablesInUse"


class MissingTableError(LookupError):
    """Raised when a required table does not exist. The message lists the available tables."""


class Tables(ABC):
    """Named tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def names(self) -> list[str]:
        """Return the sorted names of all existing tables."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a full table."""

    def read_days(self, name: str, day_filter: Callable[[Column], Column]) -> DataFrame:
        """Read a table, pruning partitions with ``day_filter``. Tables not partitioned by date are read in full."""
        return self.read(name)

    def has(self, name: str) -> bool:
        return name in self.names()

    def is_loaded(self, name: str) -> bool:
        """Return whether the table exists and is non-empty."""
        return self.has(name) and not self.read(name).isEmpty()

    def require(self, name: str) -> None:
        if not self.has(name):
            available = ", ".join(self.names()) or "none"
            raise MissingTableError(
                f"Table {name} is not in {self.root}. Tables there: {available}."
            )

    def views(self) -> list[str]:
        """Return the sorted names of views whose source tables all exist. Views can be read like tables."""
        names = set(self.names())
        return sorted(
            view
            for view in VIEWS
            if get_view_dependencies(view) <= names and view not in names
        )

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query that references tables and views as ``{fact_sales}`` and parameters as ``:name``."""
        tables = {
            name: self.read(name)
            for name in (*self.names(), *self.views())
            if f"{{{name}}}" in query
        }
        return self.spark.sql(query, args=parameters, **tables)

    def use(self) -> None:
        """Make the tables and views queryable by unqualified name in this session. No data is copied."""
        self._name_in_session(self.names())
        self._mark_in_use()

    def _name_in_session(self, names: Iterable[str]) -> None:
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        for view in self.views():
            query = VIEWS[view].format_map(
                {name: name for name in get_view_dependencies(view)}
            )
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")

    def _mark_in_use(self) -> None:
        self.spark.conf.set(IN_USE_SETTING, self.root)

    def _is_in_use(self) -> bool:
        return self.spark.conf.get(IN_USE_SETTING, None) == self.root

    def _is_view(self, name: str) -> bool:
        return name in VIEWS and name in self.views()


class ParquetFolder(Tables):
    """Tables stored as ``NAME.parquet`` files or directories. Extra columns are appended to the declared schema."""

    def names(self) -> list[str]:
        children = SharedPath(self.spark, self.root).children()
        return [
            child.removesuffix(".parquet")
            for child in children
            if child.endswith(".parquet")
        ]

    def has(self, name: str) -> bool:
        return SharedPath(self.spark, self._path(name)).exists()

    def read(self, name: str) -> DataFrame:
        if self._is_view(name):
            return self.sql(VIEWS[name])
        self.require(name)
        path = self._path(name)
        if name not in SCHEMAS:
            return self.spark.read.parquet(path)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        if set(SharedPath(self.spark, path).parquet_columns()) <= set(df.columns):
            return df
        extra_fields = [
            field
            for field in self.spark.read.parquet(path).schema
            if field.name.lower() not in df.columns
        ]
        return self.spark.read.schema(StructType([*df.schema, *extra_fields])).parquet(
            path
        )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"


class StagedTables(Tables):
    """An overlay of a job's pending ``changes``. Other tables are read from the first source where they have rows."""

    def __init__(self, *sources: Tables):
        super().__init__(sources[0].spark, sources[-1].root)
        self.changes: dict[str, DataFrame] = {}
        self._places = sources
        self._found: dict[str, DataFrame] = {}

    def names(self) -> list[str]:
        return sorted(
            {
                *self.changes,
                *(name for source in self._places for name in source.names()),
            }
        )

    def read(self, name: str) -> DataFrame:
        if name not in self.changes and name not in self._found:
            self.require(name)
            *preferred, fallback = [
                source for source in self._places if source.has(name)
            ]
            self._found[name] = next(
                (source for source in preferred if source.is_loaded(name)), fallback
            ).read(name)
        return {**self._found, **self.changes}[name]

    def update(self, tables: Mapping[str, DataFrame]) -> None:
        self.changes.update(tables)
