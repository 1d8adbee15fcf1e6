"""Customer cohort retention by month of first purchase."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    months_between,
    sequence,
    when,
)

from stockloom.functions.dates import period_start
from stockloom.functions.numbers import ratio
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention, revenue and cumulative revenue per customer for each first-purchase cohort.

    A purchase is a sales line with a positive quantity. Refunds reduce revenue unless they precede the cohort month.
    """
    sales = open_tables(spark, data_dir).read("fact_sales")
    month = period_start("order_date", "month").alias("month")
    first_purchase_month = F.min(when(col("bought"), col("month"))).over(
        Window.partitionBy("customer_id")
    )
    cohort_activity = materialize(
        sales.where(col("customer_id").isNotNull())
        .groupBy("customer_id", month)
        .agg(
            bool_or(col("quantity") > 0).alias("bought"),
            F.sum("total_amount").alias("spent"),
        )
        .withColumn("cohort_month", first_purchase_month)
        .where(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(count_if("bought").alias("buyers"), F.sum("spent").alias("spent"))
    )
    month_spine = (
        cohort_activity.where(col("month") == col("cohort_month"))
        .select(
            "cohort_month",
            col("buyers").alias("cohort_size"),
            sales.agg(F.max(month)).scalar().alias("last"),
        )
        .withColumn(
            "month", explode(sequence("cohort_month", "last", expr("INTERVAL 1 MONTH")))
        )
    )
    active_customers = coalesce("buyers", lit(0))
    revenue = coalesce("spent", lit(0))
    cumulative_revenue = F.sum(revenue).over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return cast_decimals_to_double(
        month_spine.join(cohort_activity, ["cohort_month", "month"], "left").select(
            "cohort_month",
            F.round(months_between("month", "cohort_month"))
            .cast("int")
            .alias("months_since"),
            "cohort_size",
            active_customers.alias("active_customers"),
            ratio(active_customers, "cohort_size").alias("retention_rate"),
            revenue.alias("revenue"),
            ratio(cumulative_revenue, "cohort_size").alias("revenue_per_customer"),
        )
    )
