"""First-match label ladders and the label texts the warehouse publishes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ladder(value: Column, steps: Sequence[tuple[object, str]], otherwise: str) -> Column:
    """``value >= threshold`` tested top-down; the first match wins, NULL falls through."""
    expr = None
    for threshold, label in steps:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


# Business star rating bands, best first, and the label for a missing rating.
STAR_RATING_BANDS = [
    (4.5, "Excellent (4.5-5.0)"),
    (4.0, "Very Good (4.0-4.4)"),
    (3.0, "Good (3.0-3.9)"),
    (2.0, "Fair (2.0-2.9)"),
]
STAR_RATING_LOWEST = "Poor (1.0-1.9)"
NO_RATING = "No Rating"

# Business review-volume tiers by stored review count.
REVIEW_VOLUME_TIERS = [
    (1000, "High (1000+)"),
    (100, "Medium (100-999)"),
    (10, "Low (10-99)"),
]
REVIEW_VOLUME_LOWEST = "Very Low (0-9)"

# User tenure buckets by whole calendar years since sign-up.
TENURE_BUCKETS = [
    (10, "Veteran (10+ years)"),
    (5, "Experienced (5-9 years)"),
    (2, "Regular (2-4 years)"),
    (1, "Established (1-2 years)"),
]
TENURE_LOWEST = "New (< 1 year)"

# User influence tiers by unrounded influence score.
INFLUENCE_TIERS = [(500, "High Influence"), (100, "Medium Influence")]
INFLUENCE_LOWEST = "Low Influence"

# Reviews written per year of tenure.
REVIEW_FREQUENCY = [
    (50, "Very Active (50+/year)"),
    (12, "Active (12-49/year)"),
    (4, "Moderate (4-11/year)"),
]
REVIEW_FREQUENCY_LOWEST = "Occasional (< 4/year)"
REVIEW_FREQUENCY_NEW = "New User"

# Review star labels by exact star value.
STAR_CATEGORIES = [
    (5, "5 Stars - Excellent"),
    (4, "4 Stars - Good"),
    (3, "3 Stars - Average"),
    (2, "2 Stars - Poor"),
    (1, "1 Star - Terrible"),
]

# Review length buckets by word count.
LENGTH_BUCKETS = [
    (200, "Very Long (200+ words)"),
    (100, "Long (100-199 words)"),
    (50, "Medium (50-99 words)"),
    (20, "Short (20-49 words)"),
]
LENGTH_LOWEST = "Very Short (< 20 words)"

# Review engagement tiers; the last band is strictly above zero.
ENGAGEMENT_TIERS = [(20, "High Engagement"), (5, "Medium Engagement")]
ENGAGEMENT_LOW = "Low Engagement"
ENGAGEMENT_NONE = "No Engagement"

# Substring keywords of each business type flag, tested on lower-cased categories.
BUSINESS_TYPE_KEYWORDS = {
    "is_restaurant": ["restaurant", "food", "dining", "cafe", "bar"],
    "is_retail": ["shopping", "retail", "store", "shop"],
    "is_service": ["service", "repair", "salon", "spa"],
    "is_nightlife": ["nightlife", "bar", "club", "lounge"],
}
