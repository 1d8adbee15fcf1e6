"""A warehouse backed by Spark catalog tables, which analysts can query, load and alter by name in SQL.

Tables are external Parquet tables in a session catalog database. The in-memory catalog needs no metastore but does
not persist across sessions, so table definitions are stored alongside the data and re-registered when the warehouse
is opened. Appends only add files to the table's directory, so the metadata does not grow with the number of loads.

Tables with a product key are bucketed by it, so sales, stock, sizes and attributes join products without a shuffle.
"""

import json
import logging
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from stockloom.schemas import BUCKET_COLUMN, BUCKETED_TABLES, DAY_COLUMNS, SCHEMAS
from stockloom.session import run_in_parallel, shuffle_partitions
from stockloom.sources.commits import Commit, StoredTable
from stockloom.sources.filesystem import SharedPath
from stockloom.sources.loads import Change, Load, Progress, WritableTables
from stockloom.views import VIEWS, get_view_dependencies

logger = logging.getLogger(__name__)

DEFINITION_FOLDER = "_definitions"

_BUCKETS = "buckets"
_VIEW = "view:"
_definition_lock = threading.RLock()


def is_sql_warehouse(spark: SparkSession, root: str) -> bool:
    return SharedPath(spark, f"{root}/{DEFINITION_FOLDER}").exists()


class SqlWarehouse(WritableTables):
    """Catalog tables stored under ``root``, which must be empty or an existing SQL warehouse.

    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count. Tables overwritten together
    are committed atomically with their bookmarks. Appends use Spark's native insert and are visible as soon as the
    write finishes, so a job that may be retried after a failure must detect the rows it has already written.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        super().__init__(spark, root)
        self.database = f"stockloom_{sha256(self.root.encode()).hexdigest()[:12]}"
        self._definitions = f"{self.root}/{DEFINITION_FOLDER}"
        with _definition_lock:
            if not is_sql_warehouse(spark, self.root):
                if SharedPath(spark, self.root).children():
                    raise FileExistsError(
                        f"{root} is not empty, so no SQL warehouse can be made there."
                    )
                Commit(
                    1, progress={_BUCKETS: buckets or shuffle_partitions(spark)}
                ).save(spark, self._definitions)
            self._saved = Commit.latest(spark, self._definitions)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {self._location('.')}"
            )
            self._declare(self._saved.tables)

    def names(self) -> list[str]:
        return sorted(self._saved.tables)

    def views(self) -> list[str]:
        """List the built-in views whose source tables exist, plus user-defined views created with ``execute``."""
        return sorted({*super().views(), *filter(self._exists, self._saved_views())})

    def read(self, name: str) -> DataFrame:
        if not self._is_view(name):
            self.require(name)
        return self.spark.table(self._qualified(name))

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def progress(self, job: str) -> int | str | None:
        return self._saved.progress.get(job)

    def use(self) -> None:
        for name in (*self.names(), *self.views()):
            self.spark.catalog.dropTempView(name)
        self._declare_saved_views()
        self.spark.catalog.setCurrentDatabase(self.database)
        self._mark_in_use()

    def execute(self, statement: str, **parameters: object) -> DataFrame:
        """Run a query, an insert, or column or view DDL using unqualified table names.

        Changes persist across sessions. A view's columns are fixed at creation, but it always returns current data.
        Built-in views are managed by the library, so changes to them last only for the session.
        """
        self._require_plain_names()
        views_before = self._analysts_views()
        with self._as_current():
            result = self.spark.sql(statement, args=parameters)
        views_after = self._analysts_views()
        self._save(
            {},
            {
                _VIEW + name: views_after.get(name)
                for name, _ in views_before.items() ^ views_after.items()
            },
        )
        self.remember_columns()
        return result

    def remember_columns(self) -> None:
        """Persist columns added with ``ALTER TABLE`` so that later sessions see them."""
        current = {
            name: StoredTable.of(self.schema(name), saved.folders)
            for name, saved in self._saved.tables.items()
        }
        self._save(
            {
                name: table
                for name, table in current.items()
                if table != self._saved.tables[name]
            }
        )

    def create(
        self, names: Iterable[str], schemas: Mapping[str, str] = SCHEMAS
    ) -> list[str]:
        missing = [name for name in names if not self.has(name)]
        self._save(
            {
                name: _new_table(name, StructType.fromDDL(schemas[name]))
                for name in missing
            }
        )
        return missing

    def add_column(self, name: str, column: str, data_type: str) -> bool:
        if column in self.schema(name).names:
            return False
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} ADD COLUMNS ({_quote_identifier(column)} {data_type})"
        )
        self.remember_columns()
        return True

    def publish(
        self, changes: Mapping[str, Change], progress: Progress | None = None
    ) -> None:
        written = run_in_parallel(
            self.spark,
            {
                name: partial(self._load, name, change)
                for name, change in changes.items()
            },
        )
        self._save({name: table for name, table in written.items() if table}, progress)

    def _load(self, name: str, change: Change) -> StoredTable | None:
        """Append in place, or write a new directory through a staging table and return its definition."""
        change = change() if callable(change) else change
        if isinstance(change, Load) and change.replaces_days:
            raise ValueError(
                "A SQL warehouse is not stored by day, so it cannot replace single days."
            )
        if isinstance(change, Load) and self.has(name):
            self._insert(name, self._conformed(name, change.rows), name)
            return None
        df = change.rows if isinstance(change, Load) else change
        table = _new_table(name, df.schema)
        staging_name = f"draft_{uuid4().hex}"
        self._create(name, table, staging_name)
        try:
            self._insert(name, df, staging_name)
        finally:
            self.spark.sql(f"DROP TABLE {self._qualified(staging_name)}")
        return table

    def _insert(self, name: str, df: DataFrame, target: str) -> None:
        if _is_bucketed(name, df.schema):
            # Rebalance to write one file per small bucket and split skewed buckets (best sellers) across tasks.
            bucket = pmod(F.hash(BUCKET_COLUMN), lit(self.progress(_BUCKETS)))
            df = (
                df.withColumn("_bucket", bucket)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        df.write.insertInto(self._qualified(target))

    def _save(
        self, tables: Mapping[str, StoredTable], progress: Progress | None = None
    ) -> None:
        if not (tables or progress):
            return
        with _definition_lock:
            commit = Commit.latest(self.spark, self._definitions).followed_by(
                tables, progress
            )
            if conflicts := [
                name for name in tables if commit.progress.get(_VIEW + name)
            ]:
                raise FileExistsError(
                    f"Drop the view {conflicts[0]} before storing a table of that name."
                )
            commit.save(self.spark, self._definitions)
            self._saved = commit
            self._declare(tables)

    def _declare(self, tables: Mapping[str, StoredTable]) -> None:
        """Sync the session catalog with these definitions. Dropping an external table does not delete its files."""
        for name, table in tables.items():
            if self._is_declared(name, table):
                self.spark.catalog.refreshTable(self._qualified(name))
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
                self._create(name, table, name)
        for view in super().views():
            if get_view_dependencies(view) & set(tables):
                query = VIEWS[view].format_map(
                    {
                        name: self._qualified(name)
                        for name in get_view_dependencies(view)
                    }
                )
                self.spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {self._qualified(view)} AS {query}"
                )
        self._declare_saved_views()

    def _declare_saved_views(self) -> None:
        """Register saved views, retrying to resolve dependencies between them. Views that still fail remain saved."""
        pending = {
            name: query
            for name, query in self._saved_views().items()
            if not self._exists(name)
        }
        while pending:
            errors = {}
            with self._as_current():
                for name, query in pending.items():
                    try:
                        self.spark.sql(
                            f"CREATE VIEW IF NOT EXISTS {self._qualified(name)} AS {query}"
                        )
                    except AnalysisException as exc:
                        errors[name] = exc.getCondition()
            if len(errors) == len(pending):
                logger.warning(
                    "These views of %s cannot be read at present: %s", self.root, errors
                )
                return
            pending = {name: pending[name] for name in errors}

    def _saved_views(self) -> dict[str, str]:
        entries = self._saved.progress.items()
        return {
            key.removeprefix(_VIEW): query
            for key, query in entries
            if key.startswith(_VIEW) and query
        }

    def _analysts_views(self) -> dict[str, str]:
        """Return each user-defined view's SQL with explicit columns, since ``*`` would pick up columns added later."""
        queries = {}
        for row in self.spark.sql(f"SHOW VIEWS IN {self.database}").collect():
            if not row.isTemporary and row.viewName not in VIEWS:
                metadata_df = self.spark.sql(
                    f"DESCRIBE EXTENDED {self._qualified(row.viewName)} AS JSON"
                )
                view = json.loads(metadata_df.first()[0])
                pairs = zip(view.get("view_query_output_columns", []), view["columns"])
                columns = ", ".join(
                    f"{_quote_identifier(source)} AS {_quote_identifier(column['name'])}"
                    for source, column in pairs
                )
                queries[row.viewName] = (
                    f"SELECT {columns or '*'} FROM ({view['view_text']}\n)"
                )
        return queries

    def _is_view(self, name: str) -> bool:
        return name in self._saved_views() or super()._is_view(name)

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _is_declared(self, name: str, table: StoredTable) -> bool:
        if not self._exists(name):
            return False
        catalog_table = self.spark.catalog.getTable(self._qualified(name))
        if catalog_table.tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} was made by hand in {self.database}, and the warehouse will not drop it."
            )
        has_columns = set(StructType.fromJson(table.schema).names) <= set(
            self.schema(name).names
        )
        return catalog_table.description == table.folders[0] and has_columns

    def _create(self, name: str, table: StoredTable, target: str) -> None:
        """Create an external table. Bucketed facts are sorted by date so that date filters skip most row groups."""
        schema, (folder,) = StructType.fromJson(table.schema), table.folders
        bucket_spec = ""
        if _is_bucketed(name, schema):
            sort_key = (
                DAY_COLUMNS[name]
                if DAY_COLUMNS.get(name) in schema.names
                else BUCKET_COLUMN
            )
            bucket_spec = f"CLUSTERED BY ({BUCKET_COLUMN}) SORTED BY ({sort_key}) INTO {self.progress(_BUCKETS)} BUCKETS"
        SharedPath(self.spark, f"{self.root}/{folder}").create_folder()
        self.spark.sql(
            f"""CREATE TABLE {self._qualified(target)} ({schema.toDDL()}) USING parquet {bucket_spec}
                LOCATION {self._location(folder)} COMMENT {_quote_literal(folder)}"""
        )

    def _require_plain_names(self) -> None:
        temp_views = {
            row.viewName
            for row in self.spark.sql("SHOW VIEWS").where("isTemporary").collect()
        }
        if temp_views := temp_views & {*self.names(), *self.views()}:
            raise RuntimeError(
                f"Temporary views hide {', '.join(sorted(temp_views))}. Call use() to drop them."
            )

    @contextmanager
    def _as_current(self) -> Iterator[None]:
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{_quote_identifier(name)}"

    def _location(self, folder: str) -> str:
        return _quote_literal(
            SharedPath(self.spark, f"{self.root}/{folder}").qualified()
        )


def _new_table(name: str, schema: StructType) -> StoredTable:
    return StoredTable.of(StructType.fromDDL(schema.toDDL()), [f"{name}/{uuid4().hex}"])


def _is_bucketed(name: str, schema: StructType) -> bool:
    return name in BUCKETED_TABLES and BUCKET_COLUMN in schema.names


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
