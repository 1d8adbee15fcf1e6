"""Operators on time series pre-aggregated to daily grain, so their size is bounded by the date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    lead,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    to_date,
    trunc,
    when,
    year,
)

from stockloom.functions.dates import year_month


def build_date_dimension(date_range: DataFrame) -> DataFrame:
    """Build the date dimension for the full years from ``first_day`` to ``last_day`` of a one-row ``date_range``."""
    year_end = make_date(year("last_day"), lit(12), lit(31))
    days = date_range.select(
        explode(sequence(trunc("first_day", "year"), year_end)).alias("calendar_date")
    )
    day = col("calendar_date")
    return days.select(
        day,
        year(day).alias("year_no"),
        quarter(day).alias("quarter_no"),
        concat(lit("Qtr "), quarter(day).cast("string")).alias("quarter_name"),
        month(day).alias("month_no"),
        date_format(day, "MMMM").alias("month_name"),
        year_month(day).alias("year_month"),
        dayofmonth(day).alias("day_no"),
    )


def get_date_range(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of ``time_col``, and the inclusive count of ``days``."""
    date_range = df.agg(
        to_date(F.min(time_col)).alias("first_day"),
        to_date(F.max(time_col)).alias("last_day"),
    )
    return date_range.withColumn("days", datediff("last_day", "first_day") + 1)


def fill_missing_days(
    df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a row with null values for each missing day between the first and last date of each series."""
    next_date = lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    exploded = df.withColumn(
        "_until", coalesce(date_sub(next_date, 1), date_col)
    ).withColumn("_day", explode(sequence(date_col, "_until")))
    value_cols = [name for name in df.columns if name not in (date_col, *by)]
    masked_cols = {
        name: when(col("_day") == col(date_col), col(name)) for name in value_cols
    }
    return exploded.withColumns({**masked_cols, date_col: col("_day")}).select(
        *df.columns
    )


def trailing_mean(
    value_col: str, date_col: str, window_size: int, by: Sequence[str] = ()
) -> Column:
    """Return the moving average of the last ``window_size`` rows, or null if there are fewer non-null values."""
    window = Window.partitionBy(*by).orderBy(date_col).rowsBetween(1 - window_size, 0)
    return when(
        count(value_col).over(window) == window_size,
        F.sum(value_col).over(window).cast("double") / window_size,
    )
