"""Read and write external database tables over JDBC. The driver JAR must be on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


@dataclass(frozen=True)
class Database:
    """A JDBC database: its ``url``, connection ``properties`` such as the user, and a limit on ``connections``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 1000

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, optionally range-partitioned on the integer column ``split_by``."""
        properties = {"fetchsize": str(self.batch_rows), **self.properties}
        if split_by is not None:
            bounds_query = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) bounds"
            low, high = spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            if low is not None:
                partition_options = {
                    "lowerBound": low,
                    "upperBound": high,
                    "numPartitions": self.connections,
                }
                return spark.read.jdbc(
                    self.url,
                    table,
                    column=split_by,
                    properties=properties,
                    **partition_options,
                )
        return spark.read.jdbc(self.url, table, properties=properties)

    def write(self, table: str, df: DataFrame, mode: str = "append") -> None:
        """Write a table in ``append``, ``replace`` or ``fail`` mode. ``replace`` truncates to preserve constraints."""
        if mode not in _SAVE_MODES:
            raise ValueError(f"Unknown load mode {mode!r}.")
        options = {
            "batchsize": str(self.batch_rows),
            "numPartitions": str(self.connections),
            "truncate": "true",
        }
        df.write.jdbc(
            self.url,
            table,
            mode=_SAVE_MODES[mode],
            properties={**options, **self.properties},
        )
