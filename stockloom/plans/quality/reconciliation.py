"""Reconcile booked sales amounts with recomputed values and check order headers for consistency across lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    to_date,
    when,
)

from stockloom.functions.dates import year_month
from stockloom.functions.numbers import sum_or_zero
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables, open_warehouse

EXCEPTION_TABLE = "sales_exceptions"
HEADER_RULE = "order_header"

# Booked minus expected value for each arithmetic rule. Null when a line cannot be checked.
DIFFERENCES = {
    "amount": "total_amount - quantity * unit_price",
    "cost": "total_cost - quantity * unit_cost",
    "profit": "profit - (total_amount - total_cost)",
}


def sales_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return checked and failed line counts and differences per rule and month. Duplicate lines count once.

    Overwrites ``sales_exceptions`` with the failing lines and the rules they violate. Only those lines are
    shuffled with all of their columns.
    """
    sales = open_tables(spark, data_dir).read("fact_sales")
    header = struct(to_date("order_date"), "store_id", "customer_id", "payment_method")
    headers = (
        sales.where(col("order_id").isNotNull()).select("order_id", header).distinct()
    )
    header_counts = headers.groupBy("order_id").agg(count("*").alias("headers"))
    inconsistent_orders = {
        "order_id": materialize(header_counts.where(col("headers") > 1))
    }
    check_cols = {
        f"{rule}_difference": expr(difference)
        for rule, difference in DIFFERENCES.items()
    }
    check_cols["is_divided"] = when(
        col("order_id").isNotNull(), col("headers").isNotNull()
    )
    lines = join_dimensions(
        sales, optional=inconsistent_orders, spread_by="transaction_id"
    ).withColumns(check_cols)

    failures = {rule: col(f"{rule}_difference") != 0 for rule in DIFFERENCES} | {
        HEADER_RULE: col("is_divided")
    }
    failed_rules = array_compact(
        array(*[when(is_failed, rule) for rule, is_failed in failures.items()])
    )
    exceptions = lines.select(*sales.columns, failed_rules.alias("broken_rules")).where(
        size("broken_rules") > 0
    )
    exceptions = exceptions.dropDuplicates(["transaction_id"])
    open_warehouse(spark, warehouse_dir).write(
        EXCEPTION_TABLE, exceptions, mode="replace"
    )

    summaries = array(
        *[_rule_summary(rule, is_failed) for rule, is_failed in failures.items()]
    )
    line_results = lines.select(
        "transaction_id", year_month("order_date").alias("year_month"), *check_cols
    ).distinct()
    monthly_results = line_results.groupBy("year_month").agg(summaries.alias("rules"))
    report = monthly_results.select("year_month", inline("rules"))
    return cast_decimals_to_double(
        report.select("rule_name", *report.drop("rule_name").columns)
    )


def _rule_summary(rule: str, is_failed: Column) -> Column:
    difference = col(f"{rule}_difference") if rule in DIFFERENCES else lit(None)
    totals = {
        "net_difference": sum_or_zero(difference),
        "gross_difference": sum_or_zero(F.abs(difference)),
    }
    return struct(
        lit(rule).alias("rule_name"),
        count(is_failed).alias("checked_lines"),
        count_if(is_failed.isNull()).alias("unchecked_lines"),
        count_if(is_failed).alias("failed_lines"),
        *[
            (total if rule in DIFFERENCES else lit(None)).alias(name)
            for name, total in totals.items()
        ],
    )
