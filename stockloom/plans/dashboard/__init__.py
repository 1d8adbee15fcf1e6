"""The eight-page retail dashboard: sales and inventory star schemas, filters and panels."""

from stockloom.plans.dashboard.refresh import dashboard_refresh
from stockloom.plans.dashboard.reports import (
    basket_sizes,
    bulk_categories,
    channel_revenue,
    filter_domains,
    inventory_star,
    low_stock_alerts,
    order_heatmap,
    payment_volume,
    product_profitability,
    recency_tiers,
    revenue_moving_average,
    sales_kpis,
    sales_star,
    stock_status,
    stock_trend,
    store_performance,
)
from stockloom.plans.dashboard.summary import dashboard_filter_summary

__all__ = [
    "basket_sizes",
    "bulk_categories",
    "channel_revenue",
    "dashboard_filter_summary",
    "dashboard_refresh",
    "filter_domains",
    "inventory_star",
    "low_stock_alerts",
    "order_heatmap",
    "payment_volume",
    "product_profitability",
    "recency_tiers",
    "revenue_moving_average",
    "sales_kpis",
    "sales_star",
    "stock_status",
    "stock_trend",
    "store_performance",
]
