"""Post-load checks for constraints that a database would enforce but file-based tables do not."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stockloom.functions.numbers import sum_or_zero
from stockloom.operators.reshape import union_by_name
from stockloom.sources.scratch import create_local_df
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables


@dataclass(frozen=True)
class Unique:
    """Require unique non-null values in ``column``, or in the composite key ``parts`` if given."""

    name: ClassVar[str] = "unique"
    table: str
    column: str
    parts: Sequence[str] = ()

    def tallies(self, tables: Tables) -> DataFrame:
        keys = tables.read(self.table).select(*(self.parts or [self.column])).dropna()
        return keys.groupBy(*keys.columns).count().select("count", col("count") - 1)


@dataclass(frozen=True)
class NotNull:
    """Require ``column`` to be non-null in every row."""

    name: ClassVar[str] = "not_null"
    table: str
    column: str

    def tallies(self, tables: Tables) -> DataFrame:
        return tables.read(self.table).select(
            lit(1), col(self.column).isNull().cast("int")
        )


@dataclass(frozen=True)
class ForeignKey:
    """Require every non-null value of ``column`` to exist in the same-named column of ``dimension``."""

    name: ClassVar[str] = "foreign_key"
    table: str
    column: str
    dimension: str

    def tallies(self, tables: Tables) -> DataFrame:
        keys = (
            tables.read(self.table)
            .select(self.column)
            .dropna()
            .withColumn("count", lit(1))
        )
        dim_keys = tables.read(self.dimension).select(
            self.column, lit(0).alias("count"), lit(True).alias("is_known")
        )
        grouped = keys.unionByName(dim_keys, allowMissingColumns=True).groupBy(
            self.column
        )
        return grouped.agg(
            F.sum("count"), when(F.max("is_known"), 0).otherwise(F.sum("count"))
        ).drop(self.column)


Rule = Unique | NotNull | ForeignKey

WAREHOUSE_RULES = (
    Unique("dim_product", "product_id"),
    Unique("dim_product", "sku"),
    Unique("dim_brand", "brand_name"),
    Unique("dim_customer", "customer_id"),
    Unique("fact_sales", "transaction_id"),
    Unique("fact_inventory", "grain", ("snapshot_date", "store_id", "product_id")),
    NotNull("dim_brand", "brand_name"),
    NotNull("fact_sales", "order_date"),
    NotNull("dim_product", "brand_id"),
    NotNull("dim_product", "category_id"),
    NotNull("dim_product", "color_id"),
    ForeignKey("dim_product", "brand_id", "dim_brand"),
    ForeignKey("dim_product", "category_id", "dim_category"),
    ForeignKey("dim_product", "color_id", "dim_color"),
    ForeignKey("fact_sales", "store_id", "dim_store"),
    ForeignKey("fact_sales", "customer_id", "dim_customer"),
    ForeignKey("fact_sales", "product_id", "dim_product"),
    ForeignKey("fact_inventory", "store_id", "dim_store"),
    ForeignKey("fact_inventory", "product_id", "dim_product"),
    ForeignKey("bridge_product_size", "product_id", "dim_product"),
    ForeignKey("bridge_product_size", "size_id", "dim_size"),
)


def check_rules(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its checked row and violation counts, summed from the rule's ``tallies``."""
    rule_metadata = [
        (rule_no, rule.table, rule.column, rule.name)
        for rule_no, rule in enumerate(rules)
    ]
    checks = create_local_df(
        tables.spark,
        rule_metadata,
        "rule_no int, table_name string, column_name string, rule_name string",
    )
    count_cols = ["checked_rows", "violations"]
    partial_counts = union_by_name(
        rule.tallies(tables).toDF(*count_cols).withColumn("rule_no", lit(rule_no))
        for rule_no, rule in enumerate(rules)
    )
    totals = partial_counts.groupBy("rule_no").agg(
        *[sum_or_zero(name).alias(name) for name in count_cols]
    )
    results = checks.join(totals, "rule_no", "left").fillna(0, count_cols)
    return results.drop("rule_no").withColumn("passed", col("violations") == 0)


def constraint_violations(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = WAREHOUSE_RULES
) -> DataFrame:
    """Count the rows that violate each unique, not-null and foreign key rule, including rules with no violations."""
    return check_rules(open_tables(spark, data_dir), rules).drop("checked_rows")
