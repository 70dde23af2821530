"""Flags and bands derived from cleaned values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amenity tiers: lower score bound and label, best first; anything else is the last label.
AMENITY_TIERS = ((8, "Premium"), (5, "Standard"))
AMENITY_TIER_OTHERWISE = "Basic"

# Price segments in crores: lower bound and label, highest first; anything else is the last label.
PRICE_SEGMENTS = ((15, "Ultra Luxury (15Cr+)"), (10, "Luxury (10-15Cr)"), (5, "Premium (5-10Cr)"))
PRICE_SEGMENT_OTHERWISE = "Affordable (<5Cr)"


def _band(c: Column, bands, otherwise: str) -> Column:
    expr = None
    for bound, label in bands:
        cond = c >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def amenity_tier(score: Column) -> Column:
    """'Premium' from 8, 'Standard' from 5, else (null included) 'Basic'."""
    return _band(score, AMENITY_TIERS, AMENITY_TIER_OTHERWISE)


def price_segment(price: Column) -> Column:
    """Price band in crores; a null price falls into the lowest band."""
    return _band(price, PRICE_SEGMENTS, PRICE_SEGMENT_OTHERWISE)


def equals_flag(c: Column, value: str) -> Column:
    """1 when the lower-cased text equals ``value`` exactly, else 0 (null included)."""
    return F.when(F.lower(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def booking_flag(transaction_type: Column) -> Column:
    """1 for a primary (new) booking, 0 for resale or unknown."""
    return equals_flag(transaction_type, "primary")


def nri_flag(nri_answer: Column) -> Column:
    """1 when the raw, unstripped answer lower-cases to exactly 'yes'."""
    return equals_flag(nri_answer, "yes")
