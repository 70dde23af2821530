"""Estimating every sale's price from its other attributes and the prices of other sales.

A price is taken as a product of effects: a general level, then the unit type, the locality and the
builder. Each effect is the median of what the ones before it leave unexplained, so mistyped prices
don't move it. Where the comments name an offer, the price follows the offer instead.

No sale's own price may enter its estimate. The sales are therefore split in two halves by
Property_ID, and each half is estimated with the effects learned on the other one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.operators.joins import CheckedLookup
from saleslens.operators.median import exact_group_medians
from saleslens.plans.curation import canonicalize_text, parse_prices, standardize_raw
from saleslens.session import store_table
from saleslens.sources.schema import RAW_NAMES

FACTORS = ("Configuration", "Micro_Market", "Developer_Name")
OFFER = r"(?i)\boffered\s*₹?\s*([0-9]+(?:\.[0-9]+)?)\s*cr"
PRICE = "Ticket_Price_Cr"


def _half() -> Column:
    """0 or 1, alike for all rows of one Property_ID, and never dependent on a price."""
    others = [c for c in RAW_NAMES if c != PRICE]
    key = F.when(F.col("Property_ID").isNotNull(), F.xxhash64("Property_ID")).otherwise(F.xxhash64(*others))
    return F.pmod(key, F.lit(2)).cast("int")


def _add_effect(sales: DataFrame, known: DataFrame, factor: str) -> tuple[DataFrame, DataFrame]:
    """Learn the effect of ``factor`` on what is left of the known prices, and add it to the estimates."""
    medians = exact_group_medians(known, ["half", factor], "rest")
    effects = CheckedLookup(medians.select("half", factor, F.col("median").alias("effect")))
    own = effects.side(effects.table)
    other = effects.side(effects.table.withColumn("half", 1 - F.col("half")))
    known = known.join(own, ["half", factor]).withColumn("rest", F.col("rest") - F.col("effect")).drop("effect")
    estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    return sales.join(other, ["half", factor], "left").withColumn("estimate", estimate).drop("effect"), known


def estimate_sale_prices(raw: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Each sale's typed price (null if none) and its estimate, in crores; repeated rows are kept.

    ``factors`` are raw columns, cleaned as in the curation; a missing value is a value of its own.
    Values that the other half of the sales lacks have no effect. If that half has no price at all,
    the estimate is the offer in the comments, or 1.
    """
    rows = standardize_raw(raw, untouched=["Property_ID"]).withColumn("half", _half())
    offer = F.regexp_extract(F.coalesce("Buyer_Comments", F.lit("")), OFFER, 1).try_cast("double")
    sales = canonicalize_text(parse_prices(rows)).select(
        "Property_ID",
        "half",
        F.col(PRICE).alias("price"),
        F.when(offer > 0, F.ln(offer)).alias("offer"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in factors],
    )
    sales = store_table(sales, "priced-sales").withColumn("general", F.lit(0))
    priced = sales.where("price > 0").withColumn("rest", F.ln("price"))

    by_offer, _ = _add_effect(
        sales.withColumn("estimate", F.col("offer")),
        priced.where("offer IS NOT NULL").withColumn("rest", F.col("rest") - F.col("offer")),
        "general",
    )
    estimated, known = by_offer.withColumnRenamed("estimate", "by_offer").withColumn("estimate", F.lit(0.0)), priced
    for factor in ("general", *factors):
        estimated, known = _add_effect(estimated, known, factor)
    return estimated.select(
        "Property_ID",
        F.col("price").alias("Typed_Price_Cr"),
        F.exp(F.coalesce("by_offer", "estimate")).alias("Estimated_Price_Cr"),
    )
