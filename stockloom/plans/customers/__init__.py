"""Customer analytics: RFM segmentation, revenue breakdowns and random promotion assignment."""

from stockloom.plans.customers.cohorts import cohort_retention
from stockloom.plans.customers.promotions import weighted_discount_draw
from stockloom.plans.customers.reports import (
    champion_influencers,
    customer_pareto,
    join_month_revenue,
    region_revenue,
    segment_category_matrix,
    segment_shares,
)
from stockloom.plans.customers.rfm import approx_rfm_scores, rfm_segmentation

__all__ = [
    "approx_rfm_scores",
    "champion_influencers",
    "cohort_retention",
    "customer_pareto",
    "join_month_revenue",
    "region_revenue",
    "rfm_segmentation",
    "segment_category_matrix",
    "segment_shares",
    "weighted_discount_draw",
]
