"""What jobs can do to any kind of warehouse."""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockloom.schemas import SCHEMAS
from stockloom.sources.tables import Tables

LOAD_MODES = ("append", "replace", "fail")

Progress = Mapping[str, int | str | None]


class TableExistsError(Exception):
    """A load in ``fail`` mode met an existing table."""


@dataclass(frozen=True)
class Load:
    """Rows to add to a table. If it ``replaces_days``, the stored rows of the days that it brings go."""

    rows: DataFrame
    replaces_days: bool = False


Change = DataFrame | Load | Callable[[], DataFrame]


class WritableTables(Tables):
    """Named tables that can be created, altered and loaded."""

    @abstractmethod
    def schema(self, name: str) -> StructType:
        """A table's columns."""

    @abstractmethod
    def progress(self, job: str) -> int | str | None:
        """The bookmark that ``job`` last published, if any."""

    @abstractmethod
    def create(
        self, names: Iterable[str], schemas: Mapping[str, str] = SCHEMAS
    ) -> list[str]:
        """Create those of the tables that are missing, empty, and return their names."""

    @abstractmethod
    def add_column(self, name: str, column: str, data_type: str) -> bool:
        """Add a nullable column unless it exists. Stored rows read it as null, so nothing is rewritten."""

    @abstractmethod
    def publish(
        self, changes: Mapping[str, Change], progress: Progress | None = None
    ) -> None:
        """Change several tables and bookmarks. A plain DataFrame replaces its whole table.

        Rows that take jobs of their own to prepare can be given as a function, which runs while others are written.
        """

    def write(self, name: str, rows: DataFrame, mode: str = "append") -> None:
        """Load one table. If it exists, ``mode`` says whether to ``append``, ``replace`` or ``fail``."""
        self.publish({name: self.change_for(name, rows, mode)})

    def change_for(self, name: str, rows: DataFrame, mode: str) -> DataFrame | Load:
        """What to publish in order to load ``rows`` in one of the modes of ``write``."""
        if mode not in LOAD_MODES:
            raise ValueError(f"Unknown load mode {mode!r}.")
        if mode == "fail" and self.has(name):
            raise TableExistsError(f"Table {name} already exists in {self.root}.")
        return rows if mode == "replace" else Load(rows)

    def merged(
        self, name: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | Load:
        """An upsert to publish: the table becomes ``combine(stored and new)``."""
        return combine(
            self.read(name).unionByName(rows, allowMissingColumns=True)
            if self.has(name)
            else rows
        )

    def _conformed(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows to append, in the table's columns. A column that it lacks is an error, so nothing is dropped unseen."""
        schema = self.schema(name)
        if unknown := set(rows.columns) - set(schema.names):
            raise ValueError(
                f"Table {name} has no column {', '.join(sorted(unknown))}."
            )
        return rows.to(schema)
