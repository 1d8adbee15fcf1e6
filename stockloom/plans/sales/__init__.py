"""Sales reports built on the reporting model: trends, breakdowns, margins, product affinity and forecasts."""

from stockloom.plans.sales.affinity import (
    basket_pairs,
    basket_rule_trials,
    basket_rules,
    product_bundles,
)
from stockloom.plans.sales.breakdowns import (
    brand_rank_by_month,
    category_brand_revenue,
    category_group_profile,
    category_profit,
    last_named_brand_revenue,
    margin_matrix,
    order_value_bins,
    orders_by_price_bin,
    revenue_decomposition,
    revenue_split_tree,
    top_brand_revenue,
)
from stockloom.plans.sales.forecast import (
    demand_forecast,
    forecast_backtests,
    store_product_forecast,
)
from stockloom.plans.sales.margins import (
    feature_correlation,
    line_economics,
    price_margin_profile,
    price_response,
    profit_driver_odds,
    profit_influencers,
    sku_scorecard,
    within_product_price_effect,
)
from stockloom.plans.sales.markdowns import discount_depth, return_rates
from stockloom.plans.sales.overview import (
    approx_distinct_buyers,
    executive_card,
    report_model_refresh,
    sales_measures,
    sliced_measures,
)
from stockloom.plans.sales.samples import (
    store_demand_draw,
    store_sales_sample,
    value_weighted_sample,
    weighted_table_draw,
)
from stockloom.plans.sales.trends import (
    calendar_dimension,
    category_daily_trends,
    category_month_revenue,
    monthly_by_year,
    revenue_mom,
    revenue_trend,
)

__all__ = [
    "approx_distinct_buyers",
    "basket_pairs",
    "basket_rule_trials",
    "basket_rules",
    "brand_rank_by_month",
    "calendar_dimension",
    "category_brand_revenue",
    "category_daily_trends",
    "category_group_profile",
    "category_month_revenue",
    "category_profit",
    "demand_forecast",
    "discount_depth",
    "executive_card",
    "feature_correlation",
    "forecast_backtests",
    "last_named_brand_revenue",
    "line_economics",
    "margin_matrix",
    "monthly_by_year",
    "order_value_bins",
    "orders_by_price_bin",
    "price_margin_profile",
    "price_response",
    "product_bundles",
    "profit_driver_odds",
    "profit_influencers",
    "report_model_refresh",
    "return_rates",
    "revenue_decomposition",
    "revenue_mom",
    "revenue_split_tree",
    "revenue_trend",
    "sales_measures",
    "sku_scorecard",
    "sliced_measures",
    "store_demand_draw",
    "store_product_forecast",
    "store_sales_sample",
    "top_brand_revenue",
    "value_weighted_sample",
    "weighted_table_draw",
    "within_product_price_effect",
]
