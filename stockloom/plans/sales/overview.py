"""Reporting model: the sales table, slicers, and measures over the sales and inventory facts."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
)

from stockloom.functions.dates import period_start, year_month
from stockloom.functions.measures import measures
from stockloom.functions.numbers import fixed_bin, sum_or_zero
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import cast_decimals_to_double, cube_with_flags
from stockloom.plans.model import (
    CUSTOMER_ATTRIBUTES,
    SIZE_ATTRIBUTES,
    read_facts_between,
    load_product_sizes,
    load_enriched_sales,
    with_attributes,
)
from stockloom.schemas import DAY_COLUMNS
from stockloom.sources.exports import export_tables
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

MODEL_SALES_TABLE = "model_sales"

# Line-level columns retained in the reporting table so that relationships and measures can be built on it.
MODEL_KEYS = ("order_id", "store_id", "customer_id", "product_id")
MODEL_AMOUNTS = ("quantity", "unit_price", "total_cost", "profit")

KPI_MEASURES = (
    "revenue",
    "cost",
    "profit",
    "units",
    "order_count",
    "customer_count",
    "margin",
    "aov",
    "items_per_basket",
)

# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
SKETCH_BITS = 15


@dataclass(frozen=True)
class Slicers:
    """Report filters: an inclusive date range and selected ``members`` per attribute, where ``None`` matches null."""

    first_day: date | None = None
    last_day: date | None = None
    members: Mapping[str, Collection] = field(default_factory=dict)

    def sales(self, tables: Tables, *attributes: str) -> DataFrame:
        """Return the filtered sales lines with ``year_month`` and any additional ``attributes``."""
        return self._passing(tables, "fact_sales", self.members, attributes)

    def stock(self, tables: Tables) -> DataFrame:
        """Return the filtered inventory snapshots. Customer slicers are ignored, as inventory has no customer key."""
        members = {
            name: values
            for name, values in self.members.items()
            if name not in CUSTOMER_ATTRIBUTES
        }
        return self._passing(tables, "fact_inventory", members, ())

    def _passing(
        self, tables: Tables, table: str, members: Mapping, attributes: Sequence[str]
    ) -> DataFrame:
        facts = read_facts_between(tables, table, self.first_day, self.last_day)
        id_col = facts.columns[0]
        direct_filters = {
            name: values
            for name, values in members.items()
            if name not in SIZE_ATTRIBUTES
        }
        if size_filters := {
            name: values for name, values in members.items() if name in SIZE_ATTRIBUTES
        }:
            product_ids = (
                _filter_by_members(load_product_sizes(tables), size_filters)
                .select("product_id")
                .distinct()
            )
            facts = join_dimensions(
                facts, required={"product_id": product_ids}, spread_by=id_col
            )
        with_month = facts.withColumn("year_month", year_month(DAY_COLUMNS[table]))
        return _filter_by_members(
            with_attributes(tables, with_month, [*direct_filters, *attributes], id_col),
            direct_filters,
        )


NO_SLICERS = Slicers()

# Default slicers for the monthly measures report.
SAVED_SLICERS = Slicers(
    date(2025, 1, 1),
    date(2025, 12, 31),
    {
        "store_type": ["Physical"],
        "brand_name": ["OLVEXA STUDIO", None],
        "price_bucket": ["Low", "Mid"],
        "customer_region": ["Harrowmere"],
    },
)


def sales_measures(
    spark: SparkSession,
    data_dir: str,
    group_cols: Sequence[str] = ("store_type", "year_month"),
    measure_names: Sequence[str] = KPI_MEASURES,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Aggregate the given sales measures by ``group_cols`` (channel and month by default)."""
    sales = slicers.sales(open_tables(spark, data_dir), *group_cols)
    return cast_decimals_to_double(
        sales.groupBy(*group_cols).agg(*measures(*measure_names))
    )


def sliced_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = SAVED_SLICERS
) -> DataFrame:
    """Return monthly sales and stock measures filtered by ``slicers``. Each fact is aggregated before the join."""
    tables = open_tables(spark, data_dir)
    measure_names = [
        "revenue",
        "profit",
        "units",
        "line_count",
        "order_count",
        "margin",
        "aov",
        "avg_unit_price",
    ]
    sales = slicers.sales(tables).groupBy("year_month").agg(*measures(*measure_names))
    stock = slicers.stock(tables).groupBy("year_month").agg(*measures("stock_on_hand"))
    return cast_decimals_to_double(
        sales.join(stock, "year_month", "full").fillna(0, ["line_count", "order_count"])
    )


def executive_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs over all sales and inventory snapshots, with the last-refresh label."""
    tables = open_tables(spark, data_dir)
    total_stock = tables.read("fact_inventory").agg(*measures("stock_on_hand")).scalar()
    kpis = tables.read("fact_sales").agg(*measures(*KPI_MEASURES, "last_refresh"))
    return cast_decimals_to_double(
        kpis.select(*KPI_MEASURES, total_stock.alias("stock_on_hand"), "last_refresh")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per store and month, with totals, without shuffling raw IDs.

    Builds HyperLogLog sketches per store and month. Totals merge the sketches instead of summing the counts.
    """
    sketches = (
        open_tables(spark, data_dir)
        .read("fact_sales")
        .groupBy("store_id", period_start("order_date", "month").alias("month"))
        .agg(
            *measures("line_count"),
            hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
        .withColumn("year_month", year_month("month"))
    )
    agg_exprs = [
        sum_or_zero("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    ]
    return cube_with_flags(
        sketches, {"store_id": "all_stores", "year_month": "all_months"}, agg_exprs
    )


def model_sales(tables: Tables) -> DataFrame:
    """Build the reporting table: every sales line with its calendar keys, calculated columns, IDs and amounts."""
    product_cols = ["price_bucket", "category_group", "short_brand"]
    return load_enriched_sales(tables, *product_cols).select(
        "transaction_id",
        to_date("order_date").alias("order_day"),
        year_month("order_date").alias("year_month"),
        fixed_bin(col("unit_price")).alias("price_bin"),
        *product_cols,
        "total_amount",
        *MODEL_KEYS,
        *MODEL_AMOUNTS,
    )


def report_model_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Overwrite the reporting table and return each line's calendar keys and calculated columns.

    If ``export_dir`` is set, also overwrite the ``model_sales`` export there for BI tools to import.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.write(
        MODEL_SALES_TABLE, model_sales(open_tables(spark, data_dir)), mode="replace"
    )
    stored_sales = warehouse.read(MODEL_SALES_TABLE)
    if export_dir:
        export_tables(spark, {MODEL_SALES_TABLE: stored_sales}, export_dir)
    return cast_decimals_to_double(stored_sales.drop(*MODEL_KEYS, *MODEL_AMOUNTS))


def _filter_by_members(df: DataFrame, members: Mapping[str, Collection]) -> DataFrame:
    for attribute, values in members.items():
        is_selected = col(attribute).isin(
            [value for value in values if value is not None]
        )
        df = df.where(
            is_selected | col(attribute).isNull() if None in values else is_selected
        )
    return df
