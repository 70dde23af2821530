"""Quality checks and profiles of the curated sales table.

These report; they never remove or change rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.functions.numeric import percent_half_up, ratio_half_up, round_half_up
from saleslens.operators.measures import (
    PRICE,
    exact_sum,
    primary_count,
    rate_pct,
    rounded_mean,
    rounded_sum,
    rows,
    top_k,
    with_share,
)
from saleslens.plans.curation import HANDLE_NULLS_SQL, with_curated
from saleslens.plans.sqltext import mean_half_up_sql, pct_half_up_sql, sum_half_up_sql
from saleslens.session import materialize
from saleslens.sources.schema import CURATED_NAMES, RAW_NAMES


def total_records(t: DataFrame) -> DataFrame:
    """Row count of the curated table (0 for an empty table)."""
    return t.agg(rows().alias("Total_Records"))


def status_counts(t: DataFrame) -> DataFrame:
    """Rows per booking status."""
    return t.groupBy("Booking_Status").agg(rows().alias("Count"))


def builder_avg_price(t: DataFrame) -> DataFrame:
    """Average ticket price (2 places) and units per builder, highest average first."""
    return (
        t.groupBy("Builder")
        .agg(rounded_mean(PRICE, 2).alias("Avg_Price_Cr"), rows().alias("Total_Units"))
        .orderBy(F.col("Avg_Price_Cr").desc_nulls_first(), F.col("Builder").asc_nulls_last())
    )


def status_share(t: DataFrame) -> DataFrame:
    """Rows and share of all rows (2 places) per booking status."""
    per_status = t.groupBy("Booking_Status").agg(rows().alias("count"))
    return with_share(per_status, "count", "pct", 2).orderBy(
        F.col("count").desc(), F.col("Booking_Status").asc_nulls_last()
    )


def builder_price_check(t: DataFrame) -> DataFrame:
    """Average price (3 places), total revenue (2 places) and units per builder."""
    return (
        t.groupBy("Builder")
        .agg(
            rounded_mean(PRICE, 3).alias("avg_price_cr"),
            rounded_sum(PRICE, 2).alias("total_revenue_cr"),
            rows().alias("units"),
        )
        .orderBy(F.col("total_revenue_cr").desc_nulls_first(), F.col("Builder").asc_nulls_last())
    )


def key_null_check(t: DataFrame) -> DataFrame:
    """Nulls left in price, amenity score, size and comments after cleaning."""

    def nulls(c: str):
        return F.sum(F.col(c).isNull().cast("long"))

    return t.agg(
        nulls(PRICE).alias("null_price"),
        nulls("Amenity_Score").alias("null_amenity"),
        nulls("Unit_Size_Sqft").alias("null_size"),
        nulls("Buyer_Comments").alias("null_comments"),
    )


def top_markets_by_conversion(t: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` localities with the highest rounded share of primary bookings."""
    per_market = t.groupBy("Micro_Market").agg(
        rows().alias("total_units"),
        primary_count().alias("primary_bookings"),
        rate_pct(2).alias("conversion_pct"),
    )
    return top_k(per_market, k, [F.col("conversion_pct").desc_nulls_last(), F.col("Micro_Market").asc_nulls_last()])


def null_profile(df: DataFrame) -> DataFrame:
    """Each column of ``df`` that has nulls, with its null count; empty when none has."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "column_name", "null_count")
    return long.where(F.col("null_count") > 0).orderBy("column_name")


def dataset_summary(t: DataFrame) -> DataFrame:
    """One-row profile: size, null cells, distinct values of the main dimensions, year range."""
    null_cells = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in t.columns])

    def distinct_sorted(c: str):
        return F.sort_array(F.collect_set(F.col(c)))

    return t.agg(
        rows().alias("rows"),
        F.lit(len(t.columns)).alias("columns"),
        null_cells.alias("null_cells"),
        F.size(F.collect_set("Builder")).cast("long").alias("distinct_builders"),
        F.size(F.collect_set("Micro_Market")).cast("long").alias("distinct_markets"),
        distinct_sorted("Builder").alias("builders"),
        distinct_sorted("Micro_Market").alias("markets"),
        distinct_sorted("Configuration").alias("configurations"),
        distinct_sorted("Booking_Status").alias("statuses"),
        distinct_sorted("Quarter_Label").alias("quarter_labels"),
        F.min("Year").alias("min_year"),
        F.max("Year").alias("max_year"),
    )


def constraint_violations(t: DataFrame) -> DataFrame:
    """Breaches of the declared table rules: repeated or missing Project_ID, missing locality
    or builder. Repeated IDs are listed one row each; the three null checks always report.

    One pass over the table: rows are counted per Project_ID (the null ID included) together
    with their missing localities and builders. Each ID group then yields its entries, and only
    duplicates and non-zero null counts go on to a second, small aggregate, which folds the null
    counts into one row per check. A zero entry per check keeps that row when nothing is missing.
    """
    per_id = t.groupBy("Project_ID").agg(
        rows().alias("_rows"),
        F.count_if(F.col("Micro_Market").isNull()).alias("_null_market"),
        F.count_if(F.col("Builder").isNull()).alias("_null_builder"),
    )
    no_id = F.lit(None).cast("string")

    def entry(violation: str, project_id, row_count):
        return F.struct(F.lit(violation).alias("violation"), project_id.alias("Project_ID"), row_count.alias("row_count"))

    has_id = F.col("Project_ID").isNotNull()
    entries = per_id.select(
        F.inline(
            F.array(
                entry("duplicate_id", F.col("Project_ID"), F.when(has_id & (F.col("_rows") > 1), F.col("_rows"))),
                entry("null_id", no_id, F.when(~has_id, F.col("_rows"))),
                entry("null_market", no_id, F.when(F.col("_null_market") > 0, F.col("_null_market"))),
                entry("null_builder", no_id, F.when(F.col("_null_builder") > 0, F.col("_null_builder"))),
            )
        )
    ).where(F.col("row_count").isNotNull())
    zeros = t.sparkSession.range(1).select(
        F.inline(F.array(*[entry(v, no_id, F.lit(0).cast("long")) for v in ("null_id", "null_market", "null_builder")]))
    )
    return entries.unionByName(zeros).groupBy("violation", "Project_ID").agg(F.sum("row_count").alias("row_count"))


def check_cells(t: DataFrame) -> DataFrame:
    """Additive parts of every post-load check per (booking status, builder, locality) cell.

    The cells grow with the number of combinations of the three dimensions, not with sales,
    and every check is a roll-up of them, so the checks share one pass over the table.
    """

    def nulls(c: str):
        return F.count_if(F.col(c).isNull())

    return t.groupBy("Booking_Status", "Builder", "Micro_Market").agg(
        rows().alias("_rows"),
        primary_count().alias("_primary"),
        exact_sum(PRICE).alias("_price_sum"),
        F.count(PRICE).alias("_price_n"),
        nulls(PRICE).alias("_null_price"),
        nulls("Amenity_Score").alias("_null_amenity"),
        nulls("Unit_Size_Sqft").alias("_null_size"),
        nulls("Buyer_Comments").alias("_null_comments"),
    )


def _total(c: str):
    return F.sum(F.col(c))


def _price_sum():
    # Sums of the cells' exact sums, at the precision of a direct sum of the prices.
    return _total("_price_sum").try_cast("decimal(28,4)")


def post_load_checks(t: DataFrame) -> DataFrame:
    """The five checks that follow every load, as one long table (check, group_key, metric, value).

    Each check equals its own job (``total_records``, ``status_share``, ``builder_price_check``,
    ``key_null_check``, ``top_markets_by_conversion``), rolled up from :func:`check_cells`. On an
    empty table the three checks by group report a count of 0 for a null group.
    """

    def long(df: DataFrame, check: str, key: str | None, metrics: list[str]) -> DataFrame:
        group_key = F.col(key).cast("string") if key else F.lit(None).cast("string")
        stacked = df.select(
            group_key.alias("group_key"),
            F.inline(
                F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
            ),
        )
        return stacked.select(F.lit(check).alias("check"), "group_key", "metric", "value")

    # Each check reads different parts, so unwritten cells would be pruned differently per
    # check and recomputed from the sales by each. They are written once instead (they are small).
    cells = materialize(check_cells(t))
    count = cells.agg(F.coalesce(_total("_rows"), F.lit(0).cast("long")).alias("count"))
    per_status = cells.groupBy("Booking_Status").agg(_total("_rows").alias("count"))
    shares = with_share(per_status, "count", "pct", 2)
    per_builder = cells.groupBy("Builder").agg(
        ratio_half_up(_price_sum(), _total("_price_n"), 3, numerator_scale=4).alias("avg_price_cr"),
        round_half_up(_price_sum(), 2).alias("total_revenue_cr"),
        _total("_rows").alias("units"),
    )
    null_counts = cells.agg(
        *[
            F.coalesce(_total(f"_null_{m}"), F.lit(0).cast("long")).alias(f"null_{m}")
            for m in ("price", "amenity", "size", "comments")
        ]
    )
    per_market = cells.groupBy("Micro_Market").agg(
        _total("_rows").alias("total_units"), _total("_primary").alias("primary_bookings")
    )
    per_market = per_market.withColumn(
        "conversion_pct", percent_half_up(F.col("primary_bookings"), F.col("total_units"), 2)
    )
    markets = top_k(per_market, 5, [F.col("conversion_pct").desc_nulls_last(), F.col("Micro_Market").asc_nulls_last()])
    no_groups = (("status_share", "count"), ("builder_price", "units"), ("market_conversion", "total_units"))
    no_group = F.lit(None).cast("string").alias("group_key")
    empty = count.where(F.col("count") == 0).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("check"), no_group, F.lit(m).alias("metric"), F.lit(0.0).alias("value")) for c, m in no_groups]
            )
        )
    )
    return (
        long(count, "total_rows", None, ["count"])
        .unionByName(empty)
        .unionByName(long(shares, "status_share", "Booking_Status", ["count", "pct"]))
        .unionByName(long(per_builder, "builder_price", "Builder", ["avg_price_cr", "total_revenue_cr", "units"]))
        .unionByName(
            long(null_counts, "null_check", None, ["null_price", "null_amenity", "null_size", "null_comments"])
        )
        .unionByName(long(markets, "market_conversion", "Micro_Market", ["total_units", "primary_bookings", "conversion_pct"]))
    )


# Reference SQL (DuckDB) for each check, over the raw export.
_P = "Ticket_Price_Cr"
_RATE2 = pct_half_up_sql("sum(Booking_Flag)", "count(*)", 2)
TOTAL_RECORDS_SQL = with_curated("SELECT count(*) AS Total_Records FROM curated")
STATUS_COUNTS_SQL = with_curated("SELECT Booking_Status, count(*) AS Count FROM curated GROUP BY Booking_Status")
BUILDER_AVG_PRICE_SQL = with_curated(
    f"SELECT Builder, {mean_half_up_sql(_P, 2)} AS Avg_Price_Cr, count(*) AS Total_Units FROM curated GROUP BY Builder"
)
STATUS_SHARE_SQL = with_curated(
    "SELECT Booking_Status, count(*) AS count, "
    f"{pct_half_up_sql('count(*)', '(SELECT count(*) FROM curated)', 2)} AS pct FROM curated GROUP BY Booking_Status"
)
BUILDER_PRICE_CHECK_SQL = with_curated(
    f"SELECT Builder, {mean_half_up_sql(_P, 3)} AS avg_price_cr, {sum_half_up_sql(_P, 2)} AS total_revenue_cr, "
    "count(*) AS units FROM curated GROUP BY Builder"
)
KEY_NULL_CHECK_SQL = with_curated(
    "SELECT CAST(sum(CASE WHEN Ticket_Price_Cr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_price, "
    "CAST(sum(CASE WHEN Amenity_Score IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_amenity, "
    "CAST(sum(CASE WHEN Unit_Size_Sqft IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_size, "
    "CAST(sum(CASE WHEN Buyer_Comments IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_comments FROM curated"
)
TOP_MARKETS_BY_CONVERSION_SQL = with_curated(
    "SELECT Micro_Market, count(*) AS total_units, CAST(sum(Booking_Flag) AS BIGINT) AS primary_bookings, "
    f"{_RATE2} AS conversion_pct FROM curated GROUP BY Micro_Market "
    "ORDER BY conversion_pct DESC NULLS LAST, Micro_Market ASC NULLS LAST LIMIT 5"
)
NULL_PROFILE_SQL = (
    "WITH filled AS (" + HANDLE_NULLS_SQL + "),\n"
    "counts AS (SELECT " + ", ".join(f"count_if({c} IS NULL) AS {c}" for c in RAW_NAMES) + " FROM filled)\n"
    "SELECT column_name, null_count FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count) "
    "WHERE null_count > 0"
)


def _sorted_distinct_sql(c: str) -> str:
    return f"list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL)))"


DATASET_SUMMARY_SQL = with_curated(
    "SELECT count(*) AS rows, CAST(26 AS INTEGER) AS columns, "
    "CAST(" + " + ".join(f"count_if({c} IS NULL)" for c in CURATED_NAMES) + " AS BIGINT) AS null_cells, "
    "count(DISTINCT Builder) AS distinct_builders, count(DISTINCT Micro_Market) AS distinct_markets, "
    f"{_sorted_distinct_sql('Builder')} AS builders, {_sorted_distinct_sql('Micro_Market')} AS markets, "
    f"{_sorted_distinct_sql('Configuration')} AS configurations, {_sorted_distinct_sql('Booking_Status')} AS statuses, "
    f"{_sorted_distinct_sql('Quarter_Label')} AS quarter_labels, min(Year) AS min_year, max(Year) AS max_year "
    "FROM curated"
)
CONSTRAINT_VIOLATIONS_SQL = with_curated(
    "SELECT 'duplicate_id' AS violation, Project_ID, count(*) AS row_count FROM curated "
    "WHERE Project_ID IS NOT NULL GROUP BY Project_ID HAVING count(*) > 1 "
    "UNION ALL SELECT 'null_id', NULL, count_if(Project_ID IS NULL) FROM curated "
    "UNION ALL SELECT 'null_market', NULL, count_if(Micro_Market IS NULL) FROM curated "
    "UNION ALL SELECT 'null_builder', NULL, count_if(Builder IS NULL) FROM curated"
)
POST_LOAD_CHECKS_SQL = with_curated(
    "SELECT 'total_rows' AS \"check\", CAST(NULL AS VARCHAR) AS group_key, 'count' AS metric, "
    "CAST(count(*) AS DOUBLE) AS value FROM curated "
    "UNION ALL SELECT 'status_share', Booking_Status, 'count', CAST(count(*) AS DOUBLE) FROM curated GROUP BY Booking_Status "
    "UNION ALL SELECT 'status_share', Booking_Status, 'pct', "
    f"{pct_half_up_sql('count(*)', '(SELECT count(*) FROM curated)', 2)} FROM curated GROUP BY Booking_Status "
    f"UNION ALL SELECT 'builder_price', Builder, 'avg_price_cr', {mean_half_up_sql(_P, 3)} FROM curated GROUP BY Builder "
    f"UNION ALL SELECT 'builder_price', Builder, 'total_revenue_cr', {sum_half_up_sql(_P, 2)} FROM curated GROUP BY Builder "
    "UNION ALL SELECT 'builder_price', Builder, 'units', CAST(count(*) AS DOUBLE) FROM curated GROUP BY Builder "
    "UNION ALL SELECT 'null_check', NULL, 'null_price', CAST(count_if(Ticket_Price_Cr IS NULL) AS DOUBLE) FROM curated "
    "UNION ALL SELECT 'null_check', NULL, 'null_amenity', CAST(count_if(Amenity_Score IS NULL) AS DOUBLE) FROM curated "
    "UNION ALL SELECT 'null_check', NULL, 'null_size', CAST(count_if(Unit_Size_Sqft IS NULL) AS DOUBLE) FROM curated "
    "UNION ALL SELECT 'null_check', NULL, 'null_comments', CAST(count_if(Buyer_Comments IS NULL) AS DOUBLE) FROM curated "
    "UNION ALL SELECT 'market_conversion', Micro_Market, m.metric, m.value FROM ("
    "  SELECT Micro_Market, count(*) AS total_units, sum(Booking_Flag) AS primary_bookings, "
    f"  {_RATE2} AS conversion_pct FROM curated GROUP BY Micro_Market "
    "  ORDER BY conversion_pct DESC NULLS LAST, Micro_Market ASC NULLS LAST LIMIT 5) t, "
    "  LATERAL (VALUES ('total_units', CAST(t.total_units AS DOUBLE)), "
    "  ('primary_bookings', CAST(t.primary_bookings AS DOUBLE)), ('conversion_pct', t.conversion_pct)) m(metric, value)"
)
