"""Random assignment of promotional offers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.sampling import weighted_choice
from stockloom.sources.warehouse import open_tables

# Maps each discount percentage to its target share of customers.
DISCOUNT_SHARES = {0: 0.70, 10: 0.15, 20: 0.10, 50: 0.05}


def weighted_discount_draw(
    spark: SparkSession,
    data_dir: str,
    shares: Mapping[int, float] = DISCOUNT_SHARES,
    seed: int = 42,
) -> DataFrame:
    """Assign each customer a random discount weighted by ``shares``, deterministic for a given seed and customer."""
    discount = weighted_choice(shares, seed, "customer_id").alias("discount_pct")
    return (
        open_tables(spark, data_dir)
        .read("dim_customer")
        .select("customer_id", "customer_region", discount)
    )
