"""Table relationships and joins shared by all reports.

There are two join conventions. The dashboard inner joins the star schema, dropping sales with an unmatched store,
product or category. The reporting model uses left joins, keeping every sale with nulls for unmatched dimensions.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit, unix_date

from stockloom.functions.brands import short_brand
from stockloom.functions.dates import is_in_date_range
from stockloom.functions.literals import parse_description, get_section_value
from stockloom.functions.products import category_group, main_material, size_region
from stockloom.operators.joins import join_dimensions
from stockloom.operators.quantiles import bin_label, compute_quantiles
from stockloom.schemas import DAY_COLUMNS
from stockloom.sources.tables import Tables

# Price bucket labels, and the list price quantiles used as upper bounds for Low and Mid.
PRICE_BUCKETS = ("Low", "Mid", "High")
PRICE_BUCKET_EDGES = (Fraction("0.33"), Fraction("0.66"))

# Product description sections that contain the brand and the material.
BRAND_SECTION = "Brand"
MATERIAL_SECTION = "About Me"

# Attributes for grouping and filtering facts, in addition to fact columns and those from ``load_products``.
STORE_ATTRIBUTES = ("store_name", "store_region", "store_type")
CUSTOMER_ATTRIBUTES = ("gender", "age", "customer_region", "join_date", "loyalty_score")

# Filter-only because a product has many sizes: a fact matches if its product is available in any selected size.
SIZE_ATTRIBUTES = ("size_label", "size_region")


def read_facts_between(
    tables: Tables, table_name: str, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Read facts in an inclusive date range, pruning both date partitions and Parquet row groups."""
    facts = tables.read_days(
        table_name, lambda day: is_in_date_range(day, first_day, last_day)
    )
    return facts.where(is_in_date_range(DAY_COLUMNS[table_name], first_day, last_day))


def price_bucket(products: DataFrame, price_column: str = "base_price") -> Column:
    """Bucket prices as Low, Mid or High using quantiles over all ``products``. Null prices return null."""
    return bin_label(
        col(price_column),
        compute_quantiles(products, price_column, PRICE_BUCKET_EDGES),
        PRICE_BUCKETS,
    )


def load_products(tables: Tables, *columns: str) -> DataFrame:
    """Load ``product_id`` and the requested columns for all products, joining only the required lookup tables.

    In addition to the ``dim_product`` columns, supports ``price_bucket``, ``category_name``, ``category_group``,
    ``brand_name``, ``short_brand`` and ``color_name`` (null when the lookup has no match), as well as
    ``material_desc`` and ``material_main`` (parsed from the description).
    """
    requested = set(columns)
    products = tables.read("dim_product")
    if "price_bucket" in requested:
        products = products.withColumn("price_bucket", price_bucket(products))
    if requested & {"material_desc", "material_main"}:
        material = get_section_value(
            parse_description(col("description_clean"))["sections"], MATERIAL_SECTION
        )
        products = products.withColumn("material_desc", material)
        products = products.withColumn(
            "material_main", main_material(col("material_desc"))
        )

    lookups = {}
    if requested & {"category_name", "category_group"}:
        group = category_group(col("category_name"))
        lookups["category_id"] = tables.read("dim_category").withColumn(
            "category_group", group
        )
    if requested & {"brand_name", "short_brand"}:
        short_name = short_brand(col("brand_name"))
        lookups["brand_id"] = tables.read("dim_brand").withColumn(
            "short_brand", short_name
        )
    if "color_name" in requested:
        lookups["color_id"] = tables.read("dim_color")
    return join_dimensions(products, optional=lookups, spread_by="product_id").select(
        "product_id", *columns
    )


def load_categorised_products(tables: Tables, *columns: str) -> DataFrame:
    """Like ``load_products``, but include ``category_name`` and drop products with an unknown category."""
    return load_products(tables, "category_name", *columns).where(
        col("category_name").isNotNull()
    )


def with_attributes(
    tables: Tables, facts: DataFrame, attributes: Iterable[str], row_id_column: str
) -> DataFrame:
    """Left join the requested store, customer and product attributes onto ``facts``."""
    missing_columns = [
        name for name in dict.fromkeys(attributes) if name not in facts.columns
    ]
    dimensions = {}
    if store_columns := [name for name in missing_columns if name in STORE_ATTRIBUTES]:
        dimensions["store_id"] = tables.read("dim_store").select(
            "store_id", *store_columns
        )
    if customer_columns := [
        name for name in missing_columns if name in CUSTOMER_ATTRIBUTES
    ]:
        dimensions["customer_id"] = tables.read("dim_customer").select(
            "customer_id", *customer_columns
        )
    if product_columns := [
        name for name in missing_columns if name not in store_columns + customer_columns
    ]:
        dimensions["product_id"] = load_products(tables, *product_columns)
    return join_dimensions(facts, optional=dimensions, spread_by=row_id_column)


def load_enriched_sales(tables: Tables, *attributes: str) -> DataFrame:
    """Load all sales lines, enriched with the requested attributes via ``with_attributes``."""
    return with_attributes(
        tables, tables.read("fact_sales"), attributes, "transaction_id"
    )


def aggregate_sales_by_product(
    tables: Tables,
    measure_columns: Sequence[str],
    product_columns: Sequence[str],
    by: Sequence[Column] = (),
) -> DataFrame:
    """Like ``load_enriched_sales``, but sum ``measure_columns`` per product and ``by`` before the join.

    Pre-aggregating preserves totals for additive measures and avoids join skew from best-selling products.
    """
    agg_exprs = [F.sum(name).alias(name) for name in measure_columns]
    totals = tables.read("fact_sales").groupBy("product_id", *by).agg(*agg_exprs)
    return join_dimensions(
        totals, optional={"product_id": load_products(tables, *product_columns)}
    )


def load_star_lines(
    tables: Tables,
    *product_columns: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load sales with a matching store, product and category, adding store columns and ``category_name``."""
    sales = read_facts_between(tables, "fact_sales", first_day, last_day)
    products = load_categorised_products(tables, *product_columns)
    dimensions = {"store_id": tables.read("dim_store"), "product_id": products}
    return join_dimensions(sales, required=dimensions, spread_by="transaction_id")


def stock_rows(tables: Tables, *product_columns: str) -> DataFrame:
    """Inner join inventory records, including recounts, to the store and product dimensions."""
    dimensions = {
        "store_id": tables.read("dim_store"),
        "product_id": load_products(tables, *product_columns),
    }
    return join_dimensions(
        tables.read("fact_inventory"), required=dimensions, spread_by="inventory_id"
    )


def get_latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Return the rows with the latest ``snapshot_date`` across all of ``inventory``, not per product."""
    return inventory.where(
        col("snapshot_date") == inventory.agg(F.max("snapshot_date")).scalar()
    )


def get_latest_matching_snapshot(tables: Tables, inventory: DataFrame) -> DataFrame:
    """Return the latest snapshot of joined or filtered inventory, trying newest dates first to avoid joining all history."""
    days = (
        tables.read("fact_inventory")
        .select(unix_date("snapshot_date"))
        .dropna()
        .distinct()
        .collect()
    )
    dates_desc = (
        date_from_unix_date(lit(day)) for (day,) in sorted(days, reverse=True)
    )
    snapshots = (inventory.where(col("snapshot_date") == day) for day in dates_desc)
    return next(
        (snapshot for snapshot in snapshots if not snapshot.isEmpty()),
        inventory.limit(0),
    )


def load_product_sizes(tables: Tables) -> DataFrame:
    """Load product-size pairs with ``size_label`` and ``size_region``, dropping unmatched sizes."""
    dimensions = {
        "size_id": tables.read("dim_size").withColumn(
            "size_region", size_region(col("size_label"))
        )
    }
    return join_dimensions(
        tables.read("bridge_product_size"), required=dimensions, spread_by="product_id"
    )


def needs_reorder() -> Column:
    """Return whether stock on hand is at or below the reorder point, or false if either is null."""
    return coalesce(col("stock_on_hand") <= col("reorder_point"), lit(False))
