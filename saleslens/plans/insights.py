"""Analyses across dimensions: builder prices against comparable sales, booking drivers and buyer personas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.operators.joins import CheckedLookup
from saleslens.operators.median import exact_group_medians
from saleslens.plans.curation import NO_COMMENT, with_curated
from saleslens.session import materialize, store_table

PER_SQFT = "Price_Per_Sqft_L"
BOOKING_FACTORS = (
    "Micro_Market",
    "Builder",
    "Configuration",
    "Buyer_Type",
    "Sales_Channel",
    "Possession_Status",
    "Quarter_Label",
    "Amenity_Tier",
    "Price_Segment",
)
PERSONA_ATTRIBUTES = (
    "Micro_Market",
    "Builder",
    "Configuration",
    "Booking_Status",
    "Possession_Status",
    "Sales_Channel",
    "Amenity_Tier",
    "Price_Segment",
)
WORD = r"[\p{L}\p{M}]+"


def builder_price_benchmark(t: DataFrame) -> DataFrame:
    """Each builder's price per square foot per unit type, against sales of the same unit type
    in the same locality (its own included).

    ``Relative_Price`` is the median of the sales' prices divided by the median of their peers:
    1.1 means 10 percent dearer. Sales without a price, locality or unit type take no part.
    """
    sales = t.where((F.col(PER_SQFT) > 0) & F.col("Micro_Market").isNotNull() & F.col("Configuration").isNotNull())
    sales = store_table(sales.select("Builder", "Micro_Market", "Configuration", PER_SQFT), "priced-sales")
    place, builder = ["Micro_Market", "Configuration"], ["Builder", "Configuration"]
    peers = exact_group_medians(sales, place, PER_SQFT).select(*place, F.col("median").alias("_peers"))
    relative = sales.join(peers, place).select(*builder, (F.col(PER_SQFT) / F.col("_peers")).alias("_relative"))
    prices = exact_group_medians(sales, builder, PER_SQFT).select(
        *builder, F.col("row_count").alias("Units"), F.col("median").alias("Median_Price_Per_Sqft_L")
    )
    ratios = exact_group_medians(relative, builder, "_relative").select(*builder, F.col("median").alias("Relative_Price"))
    return prices.join(ratios, builder)


def booking_drivers(t: DataFrame) -> DataFrame:
    """Sale attributes ranked by how much of the variation in primary bookings they explain.

    ``Explained_Share`` is the variance between an attribute's groups over the total variance
    (0: no relation, 1: full separation), and ``Chance_Share`` what an unrelated attribute with
    as many values would explain on average. Null is a value of its own. One pass counts the
    sales per attribute and value; all nine attributes are listed, also for an empty table.
    """
    entries = [F.struct(F.lit(c).alias("Factor"), F.col(c).cast("string").alias("_value")) for c in BOOKING_FACTORS]
    groups = (
        t.select("Booking_Flag", F.inline(F.array(*entries)))
        .groupBy("Factor", "_value")
        .agg(F.count(F.lit(1)).alias("_m"), F.sum("Booking_Flag").alias("_booked"))
    )
    factor = Window.partitionBy("Factor")
    groups = groups.withColumn("_n", F.sum("_m").over(factor)).withColumn("_p", F.sum("_booked").over(factor) / F.col("_n"))
    between = F.col("_m") * F.pow(F.col("_booked") / F.col("_m") - F.col("_p"), 2)
    shares = groups.groupBy("Factor", "_n", "_p").agg(F.count(F.lit(1)).alias("_values"), F.sum(between).alias("_between"))
    factors = t.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, BOOKING_FACTORS))).alias("Factor"))
    total = F.col("_n") * F.col("_p") * (1 - F.col("_p"))
    return (
        factors.join(shares, "Factor", "left")
        .select(
            "Factor",
            F.coalesce("_values", F.lit(0).cast("long")).alias("Value_Count"),
            F.when(total > 0, F.col("_between") / total).alias("Explained_Share"),
            F.when(F.col("_n") > 1, (F.col("_values") - 1) / (F.col("_n") - 1)).alias("Chance_Share"),
        )
        .orderBy(F.col("Explained_Share").desc_nulls_last(), "Factor")
    )


def buyer_personas(t: DataFrame) -> DataFrame:
    """What each buyer type buys, where, how, and which words its comments use.

    Per buyer type, attribute and value: the sales, their share of the buyer type's sales, and
    ``Lift``, that share against the share among all sales (2: twice as common as usual). Null is
    a value of its own. Comment words are runs of letters in lower case, once per sale.

    The sales are read once and counted per buyer type, attribute and value. What follows grows
    with the number of different values and words.
    """
    comment = F.lower("Buyer_Comments")
    words = F.when(comment != NO_COMMENT.lower(), F.array_distinct(F.regexp_extract_all(comment, F.lit(f"({WORD})"))))
    values = [F.struct(F.lit(a).alias("Attribute"), F.col(a).alias("Value")) for a in PERSONA_ATTRIBUTES]
    spoken = F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.struct(F.lit("Comment_Word").alias("Attribute"), w.alias("Value")))
    entries = t.select("Buyer_Type", F.inline(F.concat(F.array(*values), spoken)))
    cells = materialize(entries.groupBy("Buyer_Type", "Attribute", "Value").agg(F.count(F.lit(1)).alias("Units")))

    # Every sale has exactly one value of each attribute but the words.
    buyers = cells.where(F.col("Attribute") == PERSONA_ATTRIBUTES[0]).groupBy("Buyer_Type").agg(F.sum("Units").alias("_buyer"))
    buyers = CheckedLookup(buyers.withColumn("_all", F.sum("_buyer").over(Window.partitionBy())))
    everyone = F.sum("Units").over(Window.partitionBy("Attribute", "Value")) / F.col("_all")
    share = F.col("Units") / F.col("_buyer")
    return cells.join(buyers.side(buyers.table), "Buyer_Type").select(
        "Buyer_Type", "Attribute", "Value", "Units", share.alias("Share"), (share / everyone).alias("Lift")
    )


# Reference SQL (DuckDB), over the raw export.
BUILDER_PRICE_BENCHMARK_SQL = with_curated(
    """SELECT Builder, Configuration, count(*) AS Units, median(Price_Per_Sqft_L) AS Median_Price_Per_Sqft_L,
  median(Price_Per_Sqft_L / peers) AS Relative_Price
FROM (
  SELECT *, median(Price_Per_Sqft_L) OVER (PARTITION BY Micro_Market, Configuration) AS peers FROM curated
  WHERE Price_Per_Sqft_L > 0 AND Micro_Market IS NOT NULL AND Configuration IS NOT NULL
)
GROUP BY ALL"""
)
BOOKING_DRIVERS_SQL = with_curated(
    "SELECT Factor, count(*) AS Value_Count, "
    "sum(m * (q - p) ** 2) / any_value(n * p * (1 - p)) AS Explained_Share, "
    "(count(*) - 1) / any_value(n - 1) AS Chance_Share FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS Factor, {c} AS v, count(*) AS m, avg(Booking_Flag) AS q, "
        "(SELECT count(*) FROM curated) AS n, (SELECT avg(Booking_Flag) FROM curated) AS p FROM curated GROUP BY ALL"
        for c in BOOKING_FACTORS
    )
    + ") GROUP BY Factor"
)
BUYER_PERSONAS_SQL = with_curated(
    "SELECT Buyer_Type, Attribute, Value, count(*) AS Units, count(*) / any_value(buyer) AS Share, "
    "count(*) / any_value(buyer) / (any_value(everyone) / any_value(n)) AS Lift FROM ("
    "SELECT e.*, b.buyer, (SELECT count(*) FROM curated) AS n, count(*) OVER (PARTITION BY Attribute, Value) AS everyone FROM ("
    + " UNION ALL ".join(f"SELECT Buyer_Type, '{a}' AS Attribute, {a} AS Value FROM curated" for a in PERSONA_ATTRIBUTES)
    + " UNION ALL SELECT Buyer_Type, 'Comment_Word', unnest(list_distinct(regexp_extract_all(lower(Buyer_Comments), "
    f"'{WORD}'))) FROM curated WHERE lower(Buyer_Comments) <> 'no comment'"
    ") e JOIN (SELECT Buyer_Type, count(*) AS buyer FROM curated GROUP BY ALL) b USING (Buyer_Type)) GROUP BY ALL"
)
