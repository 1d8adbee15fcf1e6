"""Product feature engineering: price z-scores within each category and similarity clusters."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, broadcast, col

from stockloom.functions.measures import measures
from stockloom.functions.numbers import ratio
from stockloom.operators.kmeans import with_clusters
from stockloom.operators.pca import fit_axes
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.operators.statistics import standardise, with_zscore
from stockloom.operators.tfidf import fit_vocabulary, compute_term_weights, with_tfidf
from stockloom.plans.model import load_categorised_products
from stockloom.schemas import SCHEMAS
from stockloom.session import run_in_parallel
from stockloom.sources.scratch import create_local_df, materialize, step_scratch
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

logger = logging.getLogger(__name__)

FEATURE_TABLE = "fact_product_features"
VOCABULARY_SIZE = 500
COMPONENTS = 50
CLUSTERS = 5
CLUSTER_STARTS = 10
CLUSTER_SEED = 42

# Common English words that carry no product information.
STOP_WORDS = tuple(
    "about an and are as at be by for from in is it me no of on once or out since the to with".split()
)

_VECTOR_COLUMNS = ("term_ids", "weights")


def english_stop_words() -> list[str]:
    """Return Spark's English stop words, a longer alternative to ``STOP_WORDS``. Requires an active SparkSession."""
    return StopWordsRemover.loadDefaultStopWords("english")


def compute_product_features(
    tables: Tables, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Compute ``price_zscore`` and ``cluster_id`` for each priced product with a known category."""
    products = _load_priced_products(tables)
    if products.isEmpty():
        return create_local_df(tables.spark, [], SCHEMAS[FEATURE_TABLE])

    vectorised, vector_size = _with_tfidf_vectors(products, stop_words)
    steps = {
        "axes": partial(
            fit_axes, vectorised, *_VECTOR_COLUMNS, vector_size, COMPONENTS
        ),
        "prices": partial(_with_price_zscore, vectorised),
    }
    pca, (scored, scaled_price) = run_in_parallel(tables.spark, steps).values()
    features = array_prepend(
        pca.project(*_VECTOR_COLUMNS, unit_variance=True), scaled_price
    )
    feature_vectors = scored.select(
        "product_id", "price_zscore", features.alias("features")
    )
    return with_clusters(
        feature_vectors,
        "product_id",
        "features",
        "cluster_id",
        clusters=CLUSTERS,
        starts=CLUSTER_STARTS,
        seed=CLUSTER_SEED,
    )


def description_tfidf(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Compute TF-IDF weights for each priced product's description, using the 500 most frequent terms."""
    products = _load_priced_products(open_tables(spark, data_dir))
    vocabulary = fit_vocabulary(
        products, "description_clean", VOCABULARY_SIZE, stop_words
    )
    return compute_term_weights(products, "product_id", "description_clean", vocabulary)


def description_components(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Project the TF-IDF vector of each priced product's description onto 50 principal components."""
    products = _load_priced_products(open_tables(spark, data_dir))
    vectorised, vector_size = _with_tfidf_vectors(
        products.select("product_id", "description_clean"), stop_words
    )
    pca = fit_axes(vectorised, *_VECTOR_COLUMNS, vector_size, COMPONENTS)
    return vectorised.select(
        "product_id", pca.project(*_VECTOR_COLUMNS).alias("components")
    )


def product_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Write each product's within-category price z-score and its cluster, based on price and description."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with step_scratch(spark):
        features = compute_product_features(open_tables(spark, data_dir), stop_words)
        if features.isEmpty():
            logger.warning(
                "No product has a price and a category, so %s was left as it is.",
                FEATURE_TABLE,
            )
            return create_local_df(spark, [], features.schema)
        warehouse.write(FEATURE_TABLE, features, mode="replace")
    return warehouse.read(FEATURE_TABLE)


def cluster_performance(
    spark: SparkSession,
    data_dir: str,
    stop_words: Collection[str] = STOP_WORDS,
    use_stored: bool = False,
) -> DataFrame:
    """Return each product's revenue, profit and margin alongside those of its cluster.

    Clusters are fitted on the current products, or read from the feature table if ``use_stored`` is set.
    """
    tables = open_tables(spark, data_dir)
    features = (
        tables.read(FEATURE_TABLE)
        if use_stored
        else compute_product_features(tables, stop_words)
    )
    product_sales = (
        tables.read("fact_sales")
        .groupBy("product_id")
        .agg(*measures("revenue", "profit", "margin"))
    )
    products = materialize(
        features.join(product_sales, "product_id", "left").select(
            *product_sales.columns, "cluster_id"
        )
    )
    cluster_sales = products.groupBy("cluster_id").agg(
        F.sum("revenue").alias("cluster_revenue"),
        F.sum("profit").alias("cluster_profit"),
        ratio(F.sum("profit"), F.sum("revenue")).alias("cluster_margin"),
    )
    joined = products.join(broadcast(cluster_sales), "cluster_id")
    return cast_decimals_to_double(
        joined.select(*product_sales.columns, *cluster_sales.columns)
    )


def _load_priced_products(tables: Tables) -> DataFrame:
    products = load_categorised_products(
        tables, "category_id", "base_price", "description_clean"
    )
    return products.where(col("base_price").isNotNull())


def _with_tfidf_vectors(
    products: DataFrame, stop_words: Collection[str]
) -> tuple[DataFrame, int]:
    """Replace ``description_clean`` with a sparse TF-IDF vector and return the result with the vector size."""
    vocabulary = fit_vocabulary(
        products, "description_clean", VOCABULARY_SIZE, stop_words
    )
    return materialize(
        with_tfidf(products, "description_clean", vocabulary).drop("counts")
    ), len(vocabulary.terms)


def _with_price_zscore(products: DataFrame) -> tuple[DataFrame, Column]:
    """Return the products with ``price_zscore`` added, and an expression that standardises it across all products."""
    scored = with_zscore(
        products, "base_price", "category_id", "price_zscore", spread_by="product_id"
    )
    return scored, standardise(scored, "price_zscore")
