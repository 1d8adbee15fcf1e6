"""The commit log: sequentially numbered metadata files that list each warehouse table's data directories."""

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stockloom.sources.filesystem import SharedPath

COMMIT_FOLDER = "_commits"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema as JSON and the data directories relative to the warehouse root, oldest first."""

    schema: dict
    folders: list[str]

    @classmethod
    def of(cls, schema: StructType, folders: list[str]) -> "StoredTable":
        return cls(schema.toNullable().jsonValue(), folders)


@dataclass(frozen=True)
class Commit:
    """A full snapshot of warehouse state: table metadata and job bookmarks."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict[str, int | str | None] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Commit":
        """Load the latest commit. Numbers are contiguous, so exponential search finds it without listing the log."""

        def is_missing(number: int) -> bool:
            return not _commit_file(spark, root, number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return cls()
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        payload = json.loads(_commit_file(spark, root, latest_number).read_text())
        tables = {
            name: StoredTable(**table) for name, table in payload["tables"].items()
        }
        return cls(payload["number"], tables, payload["progress"])

    def followed_by(
        self, tables: Mapping[str, StoredTable], progress: Mapping | None
    ) -> "Commit":
        return Commit(
            self.number + 1,
            {**self.tables, **tables},
            {**self.progress, **(progress or {})},
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Write this commit as the current state. Fails if another job has committed the same number."""
        _commit_file(spark, root, self.number).create_text(json.dumps(asdict(self)))


def _commit_file(spark: SparkSession, root: str, number: int) -> SharedPath:
    return SharedPath(spark, f"{root}/{COMMIT_FOLDER}/{number:012d}.json")
