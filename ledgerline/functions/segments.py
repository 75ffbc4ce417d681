"""Loyalty tiers of customer accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty tier thresholds: at least 1000 points is Premium, at least 500 is
# Standard, anything lower (negatives included) is Basic.
PREMIUM_POINTS = 1000
STANDARD_POINTS = 500


def loyalty_segment(points: Column) -> Column:
    """Tier for a points column: 'Premium', 'Standard', 'Basic', or NULL for NULL points."""
    return (
        F.when(points >= PREMIUM_POINTS, F.lit("Premium"))
        .when(points >= STANDARD_POINTS, F.lit("Standard"))
        .when(points.isNotNull(), F.lit("Basic"))
    )
