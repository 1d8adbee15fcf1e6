"""Product reports: assortment, pricing and similarity."""

from stockloom.plans.products.assortment import (
    catalog_measures,
    color_families,
    premium_brands,
    price_bucket_share,
    size_availability,
    top_product_counts,
)
from stockloom.plans.products.distributions import (
    age_density,
    approx_price_quantiles,
    price_box_stats,
    price_density,
    value_histograms,
)
from stockloom.plans.products.features import (
    cluster_performance,
    description_components,
    description_tfidf,
    product_features,
)
from stockloom.plans.products.materials import material_size_measures

__all__ = [
    "age_density",
    "approx_price_quantiles",
    "catalog_measures",
    "cluster_performance",
    "color_families",
    "description_components",
    "description_tfidf",
    "material_size_measures",
    "premium_brands",
    "price_box_stats",
    "price_bucket_share",
    "price_density",
    "product_features",
    "size_availability",
    "top_product_counts",
    "value_histograms",
]
