"""Brand extraction from product titles, entity resolution into master records, and audits of both."""

from stockloom.plans.brands.audit import (
    brand_colliding_spellings,
    brand_dedup_summary,
    brand_fuzzy_audit,
    brand_master_verify,
    brand_name_collisions,
    brand_similar_pairs,
)
from stockloom.plans.brands.export import brand_export_csv
from stockloom.plans.brands.extraction import brand_preview, brand_rebuild
from stockloom.plans.brands.families import (
    brand_family_revenue,
    brand_parents,
    canonical_brand_revenue,
)
from stockloom.plans.brands.master import brand_master_build
from stockloom.plans.brands.update import brand_master_link, brand_master_update

__all__ = [
    "brand_colliding_spellings",
    "brand_dedup_summary",
    "brand_export_csv",
    "brand_family_revenue",
    "brand_fuzzy_audit",
    "brand_master_build",
    "brand_master_link",
    "brand_master_update",
    "brand_master_verify",
    "brand_name_collisions",
    "brand_parents",
    "brand_preview",
    "brand_rebuild",
    "brand_similar_pairs",
    "canonical_brand_revenue",
]
