"""Customer segmentation by recency, frequency and monetary (RFM) scores, each from 1 (worst) to 5 (best)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, when

TOP_SEGMENT = "Champions"

# Each rule is a segment name with inclusive recency, frequency and monetary score ranges. The first match wins.
SEGMENT_RULES = (
    (TOP_SEGMENT, (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (4, 5), (3, 5)),
    ("Potential Loyalists", (4, 5), (2, 3), (1, 5)),
    ("New Customers", (4, 5), (1, 1), (1, 5)),
    ("Promising", (3, 3), (1, 2), (1, 5)),
    ("Need Attention", (3, 3), (3, 3), (1, 5)),
    ("Need Attention", (2, 3), (1, 5), (3, 5)),
    ("At Risk", (1, 2), (3, 5), (1, 5)),
    ("At Risk", (1, 2), (1, 5), (4, 5)),
    ("Lost", (1, 1), (1, 1), (1, 2)),
    ("Hibernating", (1, 2), (1, 2), (1, 3)),
    ("Others", (1, 5), (1, 5), (1, 5)),
)


def segment_name(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Return the first segment in ``SEGMENT_RULES`` that matches the RFM scores."""
    matches = [
        when(recency.between(*r) & frequency.between(*f) & monetary.between(*m), name)
        for name, r, f, m in SEGMENT_RULES
    ]
    return coalesce(*matches)


def score_code(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Concatenate the RFM scores into a single string, e.g. 545."""
    return concat(*[score.cast("string") for score in (recency, frequency, monetary)])
