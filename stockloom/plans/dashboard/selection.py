"""Dashboard filter definitions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stockloom.functions.dates import is_in_date_range
from stockloom.plans.model import load_categorised_products, load_star_lines, stock_rows
from stockloom.sources.tables import Tables


@dataclass(frozen=True)
class Selection:
    """A filter on inclusive date range, store name and category name. Fields set to ``None`` match all rows."""

    first_day: date | None = None
    last_day: date | None = None
    store: str | None = None
    category: str | None = None

    def matches(self) -> Column:
        """Return the filter predicate for denormalized sales lines."""
        in_range = is_in_date_range("order_date", self.first_day, self.last_day)
        return (
            in_range
            & _equals_if_set("store_name", self.store)
            & _equals_if_set("category_name", self.category)
        )

    def lines(self, tables: Tables, *product_columns: str) -> DataFrame:
        """Load matching sales lines, adding ``line_count`` (1) and ``quantity_count`` (0 for null quantity, else 1)."""
        sales_lines = load_star_lines(
            tables, *product_columns, first_day=self.first_day, last_day=self.last_day
        )
        count_columns = {
            "line_count": lit(1),
            "quantity_count": col("quantity").isNotNull().cast("int"),
        }
        return sales_lines.where(self.matches()).withColumns(count_columns)

    def stores(self, tables: Tables) -> DataFrame:
        return tables.read("dim_store").where(_equals_if_set("store_name", self.store))

    def products(self, tables: Tables, *columns: str) -> DataFrame:
        return load_categorised_products(tables, *columns).where(
            _equals_if_set("category_name", self.category)
        )

    def stock(self, tables: Tables, *product_columns: str) -> DataFrame:
        """Load stock rows, filtering only by store to preserve the full snapshot history."""
        return stock_rows(tables, *product_columns).where(
            _equals_if_set("store_name", self.store)
        )


NO_FILTER = Selection()

# Default filters for which the sales KPIs are published.
SAVED_FILTERS = {
    "all": NO_FILTER,
    "quarter": Selection(date(2024, 10, 1), date(2024, 12, 31)),
    "narrow": Selection(
        date(2024, 10, 1), date(2024, 12, 31), "Olvexa Web Shop", "Dresses"
    ),
    "holiday": Selection(date(2024, 12, 25), date(2024, 12, 25)),
}


def _equals_if_set(column: str, value: str | None) -> Column:
    return lit(True) if value is None else col(column) == value
