"""Load tables into the Spark SQL catalog and profile their columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, to_date, unix_date
from pyspark.sql.types import IntegralType

from stockloom.operators.distinct import count_distinct_per_column
from stockloom.schemas import SOURCE_TABLES
from stockloom.session import shuffle_partitions, get_task_count
from stockloom.sources.scratch import (
    create_local_df,
    materialize,
    scratch_path,
    step_scratch,
)
from stockloom.sources.sql_warehouse import SqlWarehouse
from stockloom.sources.warehouse import open_tables

# A join sorts each bucket in a single task, so a new warehouse's bucket count scales with the number of sales rows.
SALES_PER_BUCKET = 500_000

_PROFILE = """object_name string, column_name string, object_kind string,
    row_count bigint, null_count bigint, distinct_ids bigint"""


def profile_columns(warehouse: SqlWarehouse) -> DataFrame:
    """Return row and null counts for every table and view column, plus distinct counts for id columns.

    Each object is queried by its catalog name. Views are materialized so their joins run once, and the distinct
    counts share scans across id columns.
    """
    spark = warehouse.spark

    def profile_object(name: str, kind: str) -> list[tuple]:
        columns = {
            f"_{index}": column
            for index, column in enumerate(warehouse.schema(name).names)
        }
        id_aliases = [
            alias for alias, column in columns.items() if column.endswith("_id")
        ]
        projection = ", ".join(
            (
                f"`{column}` AS {alias}"
                if alias in id_aliases
                else f"if(`{column}` IS NULL, NULL, true) AS {alias}"
            )
            for alias, column in columns.items()
        )
        df = spark.sql(f"SELECT {projection} FROM {warehouse.database}.`{name}`")
        df = materialize(df) if kind == "view" else df
        integer_aliases = [
            alias
            for alias in id_aliases
            if isinstance(df.schema[alias].dataType, IntegralType)
        ]
        min_max_exprs = [array(F.min(alias), F.max(alias)) for alias in integer_aliases]
        row_count, *stats = df.agg(
            count("*"), *map(count, columns), *min_max_exprs
        ).first()
        non_null_counts = stats[: len(columns)]
        id_ranges = dict(zip(integer_aliases, stats[len(columns) :]))
        distinct_counts = count_distinct_per_column(
            df, id_aliases, row_count, id_ranges
        )
        return [
            (
                name,
                column,
                kind,
                row_count,
                row_count - non_null_count,
                distinct_counts.get(alias),
            )
            for (alias, column), non_null_count in zip(columns.items(), non_null_counts)
        ]

    object_kinds = dict.fromkeys(warehouse.names(), "table") | dict.fromkeys(
        warehouse.views(), "view"
    )
    with step_scratch(spark):
        profile = [
            row
            for name, kind in object_kinds.items()
            for row in profile_object(name, kind)
        ]
    return create_local_df(spark, profile, _PROFILE)


def warehouse_sql_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the tables and both star views in the SQL catalog, then profile every column through the catalog.

    The last day's sales are appended and a product column is added after the views are created, to show that the
    catalog reflects data and schema changes. Reruns overwrite the tables, so no rows are duplicated.
    """
    source = open_tables(spark, data_dir)
    tables = {name: source.read(name) for name in SOURCE_TABLES}
    sales = tables["fact_sales"]
    order_day = unix_date(to_date("order_date"))
    last_day, row_count = sales.agg(F.max(order_day), count("*")).first()
    is_last_day = order_day.eqNullSafe(last_day)
    num_buckets = max(
        shuffle_partitions(spark), get_task_count(spark, row_count, SALES_PER_BUCKET)
    )

    warehouse = SqlWarehouse(
        spark, warehouse_dir or scratch_path(spark, "warehouse"), num_buckets
    )
    warehouse.create(SOURCE_TABLES)
    warehouse.publish({**tables, "fact_sales": sales.where(~is_last_day)})
    warehouse.write("fact_sales", sales.where(is_last_day))
    warehouse.add_column("dim_product", "brand_master_id", "bigint")
    return profile_columns(warehouse)
