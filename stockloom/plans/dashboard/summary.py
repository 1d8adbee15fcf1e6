"""Pre-aggregated sales summary that provides exact KPIs for any dashboard filter."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    to_date,
)

from stockloom.functions.dates import day_literal
from stockloom.operators.bitmaps import merge_bitmap_summary, build_bitmap_summary
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.plans.dashboard.panels import kpi_ratios
from stockloom.plans.dashboard.selection import NO_FILTER, Selection
from stockloom.sources.loads import WritableTables
from stockloom.sources.scratch import materialize, step_scratch
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

SUMMARY_TABLE = "sales_summary"
TRAILING_DAYS = (7, 30, 90, 365)

_FILTER_COLUMNS = ("store_name", "category_name")
_MEASURE_COLUMNS = ("revenue", "profit", "line_count")


def store_summary(source: Tables, warehouse: WritableTables) -> None:
    """Overwrite the sales summary by day, store and category, sorted by day so date filters can skip data."""
    sales = NO_FILTER.lines(source).withColumn("order_date", to_date("order_date"))
    sales = sales.withColumnRenamed("total_amount", "revenue")
    with step_scratch(source.spark):
        summary = materialize(
            build_bitmap_summary(
                sales, ["order_date", *_FILTER_COLUMNS], "order_id", _MEASURE_COLUMNS
            )
        )
        warehouse.write(
            SUMMARY_TABLE,
            summary.orderBy("order_date", *_FILTER_COLUMNS, "word"),
            mode="replace",
        )


def compute_filtered_kpis(tables: Tables, dashboard_filter: Selection) -> DataFrame:
    """Return one row of KPIs using only the summary table. Orders that span multiple groups are counted once."""
    filtered = tables.read(SUMMARY_TABLE).where(dashboard_filter.matches())
    return _compute_kpis(filtered, [])


def dashboard_filter_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales summary and use it to compute KPIs for every store, category and preset date range.

    The presets are the full history, each of its months, and its last 7, 30, 90 and 365 days. A null store or category
    denotes the total over that dimension, and stores with a null name are included only in those totals. Filter
    combinations with no sales are zero-filled.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    store_summary(open_tables(spark, data_dir), warehouse)
    summary = warehouse.read(SUMMARY_TABLE)
    order_date = col("order_date")
    preset_ranges = _get_preset_date_ranges(
        *summary.agg(F.min(order_date), F.max(order_date)).first()
    )
    range_literals = [
        struct(*map(day_literal, date_range)) for date_range in preset_ranges
    ]
    ranges = array(*range_literals).cast(
        "array<struct<first_day: date, last_day: date>>"
    )

    matching_ranges = F.filter(
        ranges,
        lambda bounds: order_date.between(bounds["first_day"], bounds["last_day"]),
    )
    exploded = summary.select("*", inline(matching_ranges))
    filter_grid = summary.agg(
        *[collect_set(name).alias(name) for name in _FILTER_COLUMNS]
    ).select("*", inline(ranges))
    for name in _FILTER_COLUMNS:
        exploded = exploded.withColumn(
            name, explode(array_distinct(array(name, lit(None))))
        )
        filter_grid = filter_grid.withColumn(
            name, explode(array_append(name, lit(None)))
        )
    return _compute_kpis(
        exploded.unionByName(filter_grid, allowMissingColumns=True),
        ["first_day", "last_day", *_FILTER_COLUMNS],
    )


def _get_preset_date_ranges(
    first_day: date | None, last_day: date | None
) -> list[tuple[date, date]]:
    if first_day is None:
        return []
    ranges = {
        (first_day, last_day),
        *[(last_day - timedelta(days=days - 1), last_day) for days in TRAILING_DAYS],
    }
    month_start = first_day.replace(day=1)
    while month_start <= last_day:
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        ranges.add((month_start, next_month_start - timedelta(days=1)))
        month_start = next_month_start
    return sorted(ranges)


def _compute_kpis(summary: DataFrame, keys: list[str]) -> DataFrame:
    totals = merge_bitmap_summary(summary, keys, _MEASURE_COLUMNS, "order_count")
    return cast_decimals_to_double(
        totals.select(
            *keys, "revenue", "profit", "order_count", "line_count"
        ).withColumns(kpi_ratios())
    )
