"""Export of the brand dimension for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.sources.exports import export_tables
from stockloom.sources.scratch import scratch_path
from stockloom.sources.text_files import read_exported_csv
from stockloom.sources.warehouse import open_tables


def brand_export_csv(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the brand dimension as CSV to ``export_dir/dim_brand``, then read it back as a DataFrame."""
    brands = (
        open_tables(spark, data_dir).read("dim_brand").select("brand_id", "brand_name")
    )
    export_dir = export_dir or scratch_path(spark, "brands")
    export_tables(spark, {"dim_brand": brands}, export_dir, "csv")
    return read_exported_csv(spark, f"{export_dir}/dim_brand", brands.schema)
