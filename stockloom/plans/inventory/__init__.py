"""Inventory: stock health, count planning and reorder proposals."""

from stockloom.plans.inventory.counts import snapshot_assortment, tracked_product_sample
from stockloom.plans.inventory.health import (
    days_since_restock,
    low_stock_share,
    sales_velocity,
    stock_vs_reorder,
    stockout_risk,
)
from stockloom.plans.inventory.replenishment import replenishment_plan
from stockloom.plans.inventory.stockouts import channel_stockouts
from stockloom.plans.inventory.transfers import stock_transfer_plan

__all__ = [
    "channel_stockouts",
    "days_since_restock",
    "low_stock_share",
    "replenishment_plan",
    "sales_velocity",
    "snapshot_assortment",
    "stock_transfer_plan",
    "stock_vs_reorder",
    "stockout_risk",
    "tracked_product_sample",
]
