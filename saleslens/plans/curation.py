"""Curation: turn the raw sale export into the typed 26-column curated sales table.

The steps, in order, are: null tokens to null; parse and fill prices (median of the row's raw
locality spelling); canonicalise text; fill sizes (median per unit type) and amenity scores
(median per canonical locality) and comments; derive features; rename. Each step is available
on its own, and :func:`curate_sales` runs the chain with a single pass for all three medians.
No row is ever added or dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from saleslens.functions.calendar import ISO_DATE, parse_date, quarter_label
from saleslens.functions.categories import amenity_tier, booking_flag, nri_flag, price_segment
from saleslens.functions.numeric import nan_to_null, plain_number, price_number_text, round_half_even
from saleslens.functions.text import canonical_configuration, canonical_label, null_if_token, strip
from saleslens.operators.fill import GroupFill, apply_group_fills, fill_errors, group_medians
from saleslens.plans.sqltext import NULL_TOKENS_SQL, WS, round_even_sql, strip_sql, title_sql
from saleslens.sources.schema import CURATED_NAMES, FEATURE_COLUMNS, RAW_NAMES, RAW_SCHEMA, RENAMES, conform

# The three fills, named as in the audit table of medians.
PRICE_FILL = GroupFill("price_by_raw_market", "Ticket_Price_Cr", "Micro_Market", 4)
SIZE_FILL = GroupFill("size_by_configuration", "Unit_Size_Sqft", "Configuration", 0)
AMENITY_FILL = GroupFill("amenity_by_market", "Amenity_Score", "Micro_Market", 4)
ALL_FILLS = (PRICE_FILL, SIZE_FILL, AMENITY_FILL)

# Curated columns that are only right after a fill.
FILLED_COLUMNS = {
    PRICE_FILL: ("Ticket_Price_Cr", "Price_Per_Sqft_L", "Price_Segment"),
    SIZE_FILL: ("Unit_Size_Sqft", "Price_Per_Sqft_L"),
    AMENITY_FILL: ("Amenity_Score", "Amenity_Tier"),
}

# Categorical columns that are title-cased, with a missing value shown as this label.
CATEGORICAL_COLUMNS = ("Developer_Name", "Sales_Channel", "Buyer_Type", "Possession_Status", "Transaction_Type")
MISSING_CATEGORY = "Nan"
NO_COMMENT = "No Comment"

# Column order of the feature step's output: derived columns follow the passed-through ones,
# and the three columns that are renamed later come last.
FEATURE_STEP_NAMES = (
    "Micro_Market",
    "Project_Name",
    "Unit_Size_Sqft",
    "Configuration",
    "Ticket_Price_Cr",
    "Buyer_Type",
    "Purchase_Quarter",
    "Connectivity_Score",
    "Amenity_Score",
    "Possession_Status",
    "Sales_Channel",
    "NRI_Buyer",
    "Locality_Infra_Score",
    "Avg_Traffic_Time_Min",
    "Buyer_Comments",
    "Price_Per_Sqft_L",
    "Year",
    "Quarter_Number",
    "Quarter_Label",
    "Booking_Flag",
    "NRI_Buyer_Flag",
    "Amenity_Tier",
    "Price_Segment",
    "Property_ID",
    "Developer_Name",
    "Transaction_Type",
)

RAW_MARKET = "_raw_market"
# The fills as they apply to prepared rows, where the raw locality spelling has a column of its own.
KEYED_FILLS = {PRICE_FILL: replace(PRICE_FILL, key=RAW_MARKET), SIZE_FILL: SIZE_FILL, AMENITY_FILL: AMENITY_FILL}


def standardize_raw(raw: DataFrame, untouched: Sequence[str] = ()) -> DataFrame:
    """Bind the 18 raw columns by name and type; null tokens and NaN become null.

    Text columns named in ``untouched`` keep their null tokens.
    """
    df = conform(raw, RAW_SCHEMA)
    cols = []
    for f in RAW_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType) and f.name not in untouched:
            c = null_if_token(c)
        elif isinstance(f.dataType, DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def parse_prices(df: DataFrame) -> DataFrame:
    """Ticket_Price_Cr from typed text to crores (unfilled)."""
    return (
        df.withColumn("_price_text", price_number_text(F.col("Ticket_Price_Cr")))
        .withColumn("Ticket_Price_Cr", plain_number(F.col("_price_text")))
        .drop("_price_text")
    )


def canonicalize_text(df: DataFrame) -> DataFrame:
    """Canonical locality, unit type and the five categorical columns."""
    return df.withColumns(
        {
            "Micro_Market": canonical_label(F.col("Micro_Market")),
            "Configuration": canonical_configuration(F.col("Configuration")),
            **{c: canonical_label(F.col(c), MISSING_CATEGORY) for c in CATEGORICAL_COLUMNS},
        }
    )


def clean_ticket_price(standardized: DataFrame, median_method: str = "exact") -> DataFrame:
    """Parse prices and fill missing ones with the median of the row's raw locality spelling."""
    parsed = parse_prices(standardized)
    medians = group_medians(parsed, [PRICE_FILL], median_method)
    return apply_group_fills(parsed, [PRICE_FILL], medians).select(*RAW_NAMES)


def normalize_text_fields(price_cleaned: DataFrame) -> DataFrame:
    """Canonicalise the text columns of price-cleaned rows."""
    return canonicalize_text(price_cleaned).select(*RAW_NAMES)


def handle_nulls(normalized: DataFrame, median_method: str = "exact") -> DataFrame:
    """Fill sizes per unit type and amenity scores per locality, round them; fill comments."""
    fills = [SIZE_FILL, AMENITY_FILL]
    medians = group_medians(normalized, fills, median_method)
    filled = apply_group_fills(normalized, fills, medians)
    return filled.fillna({"Buyer_Comments": NO_COMMENT}).select(*RAW_NAMES)


def add_features(df: DataFrame) -> DataFrame:
    """Append the eight derived columns to filled rows."""
    price, size = F.col("Ticket_Price_Cr"), F.col("Unit_Size_Sqft")
    sale_date = parse_date(F.col("Purchase_Quarter"))
    per_sqft = F.when(size != F.lit(0.0), round_half_even((price * F.lit(100.0)) / size, 4))
    return (
        df.withColumn("Purchase_Quarter", sale_date)
        .withColumn("Price_Per_Sqft_L", per_sqft)
        .withColumn("Year", F.year("Purchase_Quarter"))
        .withColumn("Quarter_Number", F.quarter("Purchase_Quarter"))
        .withColumn("Quarter_Label", quarter_label(F.col("Quarter_Number"), F.col("Year")))
        .withColumn("Booking_Flag", booking_flag(F.col("Transaction_Type")))
        .withColumn("NRI_Buyer_Flag", nri_flag(F.col("NRI_Buyer")))
        .withColumn("Amenity_Tier", amenity_tier(F.col("Amenity_Score")))
        .withColumn("Price_Segment", price_segment(price))
    )


def engineer_features(filled: DataFrame) -> DataFrame:
    """Derive price per square foot, calendar parts, flags, tier and segment."""
    return add_features(filled).select(*FEATURE_STEP_NAMES)


def rename_columns(df: DataFrame) -> DataFrame:
    """Give the three renamed columns their curated names."""
    return df.withColumnsRenamed(RENAMES)


def curate_standardized(
    standardized: DataFrame, median_method: str = "exact", fills: Sequence[GroupFill] = ALL_FILLS
) -> DataFrame:
    """The whole chain over standardized raw rows, with all medians from one pass.

    Prices group by the raw locality spelling (before canonicalisation), sizes and scores by
    the canonical unit type and locality, exactly as the step-by-step chain does. A caller that
    needs only some of the filled columns names their ``fills``. The other medians are then not
    computed, and the columns that depend on them are left out.
    """
    prepared = prepare_rows(standardized)
    keyed = [KEYED_FILLS[f] for f in fills]
    return finish_rows(prepared, group_medians(prepared, keyed, median_method) if keyed else None, fills)


def prepare_rows(standardized: DataFrame) -> DataFrame:
    """Parsed prices and canonical text: all that curation makes of a row by itself, before the fills.

    The raw locality spelling stays beside the canonical one, since prices are filled by it.
    """
    return canonicalize_text(parse_prices(standardized).withColumn(RAW_MARKET, F.col("Micro_Market")))


def finish_rows(prepared: DataFrame, medians: DataFrame | None, fills: Sequence[GroupFill] = ALL_FILLS) -> DataFrame:
    """The curated table from prepared rows and the medians of their groups."""
    filled = apply_group_fills(prepared, [KEYED_FILLS[f] for f in fills], medians) if fills else prepared
    filled = filled.drop(RAW_MARKET).fillna({"Buyer_Comments": NO_COMMENT})
    unfilled = {c for f in ALL_FILLS if f not in fills for c in FILLED_COLUMNS[f]}
    return rename_columns(add_features(filled)).select(*[c for c in CURATED_NAMES if c not in unfilled])


def curate_sales(raw: DataFrame, median_method: str = "exact", fills: Sequence[GroupFill] = ALL_FILLS) -> DataFrame:
    """The curated 26-column sales table from raw export rows, one output row per input row."""
    return curate_standardized(standardize_raw(raw), median_method, fills)


def imputation_medians(raw: DataFrame, median_method: str = "exact") -> DataFrame:
    """The group medians the curation fills from, for audit.

    One row per (target, group_value): ``row_count`` rows in the group, ``value_count`` non-null
    values and the unrounded ``median`` (null when there are none).
    """
    return group_medians(prepare_rows(standardize_raw(raw)), list(KEYED_FILLS.values()), median_method)


def imputation_backtest(raw: DataFrame) -> DataFrame:
    """How far the fills for missing prices, sizes and scores miss, by hiding known values in turn."""
    return fill_errors(prepare_rows(standardize_raw(raw)), list(KEYED_FILLS.values()))


def recover_sale_dates(raw: DataFrame, formats: Sequence[str] = (ISO_DATE, "DD/MM/YYYY")) -> DataFrame:
    """The sales whose date text the curation can't read, with the date that ``formats`` give.

    White space around the text is ignored, and the first format that gives a valid date wins.
    ``Sale_Date`` is null where none does.
    """
    unread = standardize_raw(raw).where(parse_date(F.col("Purchase_Quarter")).isNull())
    dated = unread.withColumn("Sale_Date", parse_date(strip(F.col("Purchase_Quarter")), formats))
    label = quarter_label(F.quarter("Sale_Date"), F.year("Sale_Date"))
    return dated.select("Property_ID", "Purchase_Quarter", "Sale_Date", label.alias("Quarter_Label"))


def _curation_ctes() -> str:
    """Common table expressions of the reference SQL: each stage of the curation as a view."""
    std_cols = []
    for f in RAW_SCHEMA.fields:
        n, t = f.name, f.dataType.simpleString()
        if t == "string":
            std_cols.append(f"CASE WHEN {n} IN {NULL_TOKENS_SQL} THEN NULL ELSE {n} END AS {n}")
        elif t == "double":
            std_cols.append(f"CASE WHEN isnan({n}) THEN NULL ELSE {n} END AS {n}")
        else:
            std_cols.append(n)
    price_text = strip_sql(
        f"regexp_replace(regexp_replace({strip_sql('Ticket_Price_Cr')}, '[₹,]', '', 'g'), '(?i){WS}*cr{WS}*', '', 'g')"
    )
    cats = ",\n    ".join(f"coalesce({title_sql(strip_sql(c))}, 'Nan') AS n_{c}" for c in CATEGORICAL_COLUMNS)
    return f"""std AS (
  SELECT {", ".join(std_cols)} FROM housing_sales_raw
),
parsed AS (
  SELECT *, {price_text} AS price_text FROM std
),
prep AS (
  SELECT *,
    {title_sql(strip_sql('Micro_Market'))} AS n_Micro_Market,
    regexp_replace(replace(upper({strip_sql('Configuration')}), ' ', ''), '5BHK\\+?', '5BHK+', 'g') AS n_Configuration,
    CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND NOT isinf(TRY_CAST(price_text AS DOUBLE)) THEN TRY_CAST(price_text AS DOUBLE) END AS price,
    {cats}
  FROM parsed
),
long_values AS (
  SELECT 'price_by_raw_market' AS target, Micro_Market AS g, price AS v FROM prep
  UNION ALL SELECT 'size_by_configuration', n_Configuration, Unit_Size_Sqft FROM prep
  UNION ALL SELECT 'amenity_by_market', n_Micro_Market, Amenity_Score FROM prep
),
ranked AS (
  SELECT target, g, v,
    row_number() OVER (PARTITION BY target, g ORDER BY v) AS rn,
    count(*) OVER (PARTITION BY target, g) AS n
  FROM long_values WHERE g IS NOT NULL AND v IS NOT NULL
),
med AS (
  SELECT target, g,
    (max(CASE WHEN rn = (n + 1) // 2 THEN v END) + max(CASE WHEN rn = n // 2 + 1 THEN v END)) / 2.0 AS m
  FROM ranked GROUP BY target, g
),
filled AS (
  SELECT p.*,
    {round_even_sql('coalesce(p.price, mp.m)', 4)} AS price_f,
    {round_even_sql('coalesce(p.Unit_Size_Sqft, ms.m)', 0)} AS size_f,
    {round_even_sql('coalesce(p.Amenity_Score, ma.m)', 4)} AS amenity_f,
    CASE WHEN regexp_full_match(p.Purchase_Quarter, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(p.Purchase_Quarter, '%Y-%m-%d') AS DATE) END AS sale_date
  FROM prep p
  LEFT JOIN med mp ON mp.target = 'price_by_raw_market' AND mp.g = p.Micro_Market
  LEFT JOIN med ms ON ms.target = 'size_by_configuration' AND ms.g = p.n_Configuration
  LEFT JOIN med ma ON ma.target = 'amenity_by_market' AND ma.g = p.n_Micro_Market
),
featured AS (
  SELECT *,
    CASE WHEN size_f <> 0 THEN {round_even_sql('price_f * 100.0 / size_f', 4)} END AS Price_Per_Sqft_L,
    CAST(year(sale_date) AS INTEGER) AS Year,
    CAST(quarter(sale_date) AS INTEGER) AS Quarter_Number,
    'Q' || coalesce(CAST(quarter(sale_date) AS VARCHAR), '<NA>') || '-'
        || coalesce(CAST(year(sale_date) AS VARCHAR), '<NA>') AS Quarter_Label,
    CASE WHEN lower(n_Transaction_Type) = 'primary' THEN 1 ELSE 0 END AS Booking_Flag,
    CASE WHEN lower(NRI_Buyer) = 'yes' THEN 1 ELSE 0 END AS NRI_Buyer_Flag,
    CASE WHEN amenity_f >= 8 THEN 'Premium' WHEN amenity_f >= 5 THEN 'Standard' ELSE 'Basic' END AS Amenity_Tier,
    CASE WHEN price_f >= 15 THEN 'Ultra Luxury (15Cr+)' WHEN price_f >= 10 THEN 'Luxury (10-15Cr)'
         WHEN price_f >= 5 THEN 'Premium (5-10Cr)' ELSE 'Affordable (<5Cr)' END AS Price_Segment
  FROM filled
)"""


def _step_sql(columns: dict[str, str], source: str = "featured") -> str:
    select = ",\n  ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"WITH {_curation_ctes()}\nSELECT\n  {select}\nFROM {source}"


_RAW_AFTER_PRICE = {n: n for n in RAW_NAMES} | {"Ticket_Price_Cr": "price_f"}
_RAW_AFTER_TEXT = _RAW_AFTER_PRICE | {
    "Micro_Market": "n_Micro_Market",
    "Configuration": "n_Configuration",
    **{c: f"n_{c}" for c in CATEGORICAL_COLUMNS},
}
_RAW_AFTER_NULLS = _RAW_AFTER_TEXT | {
    "Unit_Size_Sqft": "size_f",
    "Amenity_Score": "amenity_f",
    "Buyer_Comments": "coalesce(Buyer_Comments, 'No Comment')",
}
_FEATURES = {n: n for n, _ in FEATURE_COLUMNS}
_FEATURE_STEP = {n: (_RAW_AFTER_NULLS | {"Purchase_Quarter": "sale_date"} | _FEATURES)[n] for n in FEATURE_STEP_NAMES}
_CURATED = {RENAMES.get(n, n): (_RAW_AFTER_NULLS | {"Purchase_Quarter": "sale_date"})[n] for n in RAW_NAMES} | _FEATURES

# Reference SQL (DuckDB) over a ``housing_sales_raw`` view: each curation stage's output.
CLEAN_TICKET_PRICE_SQL = _step_sql(_RAW_AFTER_PRICE)
NORMALIZE_TEXT_FIELDS_SQL = _step_sql(_RAW_AFTER_TEXT)
HANDLE_NULLS_SQL = _step_sql(_RAW_AFTER_NULLS)
ENGINEER_FEATURES_SQL = _step_sql(_FEATURE_STEP)
CURATED_SALES_SQL = _step_sql(_CURATED)
IMPUTATION_MEDIANS_SQL = f"""WITH {_curation_ctes()}
SELECT l.target AS target, l.g AS group_value, count(*) AS row_count, count(l.v) AS value_count,
  any_value(m.m) AS median
FROM long_values l LEFT JOIN med m ON m.target = l.target AND m.g = l.g
WHERE l.g IS NOT NULL
GROUP BY l.target, l.g"""
# With value number rn hidden, the k-th of the others is number k, or k + 1 from rn on.
IMPUTATION_BACKTEST_SQL = f"""WITH {_curation_ctes()},
errors AS (
  SELECT r.target, r.g, abs((a.v + b.v) / 2 - r.v) AS e
  FROM (SELECT *, n // 2 AS k1, (n - 1) // 2 + 1 AS k2 FROM ranked WHERE n > 1) r
  JOIN ranked a ON a.target = r.target AND a.g = r.g AND a.rn = r.k1 + CASE WHEN r.k1 >= r.rn THEN 1 ELSE 0 END
  JOIN ranked b ON b.target = r.target AND b.g = r.g AND b.rn = r.k2 + CASE WHEN r.k2 >= r.rn THEN 1 ELSE 0 END
),
tests AS (SELECT target, g, count(*) AS n, avg(e) AS mean_e, median(e) AS median_e FROM errors GROUP BY ALL),
sizes AS (SELECT target, g, count(*) AS n, count(v) AS known FROM long_values WHERE g IS NOT NULL GROUP BY ALL)
SELECT s.target AS target, s.g AS group_value, coalesce(t.n, 0) AS Tested_Count,
  CASE WHEN s.known > 0 THEN s.n - s.known ELSE 0 END AS Filled_Count, mean_e AS Mean_Error, median_e AS Median_Error
FROM sizes s LEFT JOIN tests t ON t.target = s.target AND t.g = s.g"""
RECOVER_SALE_DATES_SQL = f"""WITH {_curation_ctes()},
recovered AS (
  SELECT Property_ID, Purchase_Quarter, CAST(CASE
    WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_full_match(t, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(t, '%d/%m/%Y') END AS DATE) AS Sale_Date
  FROM (SELECT *, {strip_sql("Purchase_Quarter")} AS t FROM featured WHERE sale_date IS NULL)
)
SELECT *, coalesce('Q' || quarter(Sale_Date) || '-' || year(Sale_Date), 'Q<NA>-<NA>') AS Quarter_Label FROM recovered"""


def with_curated(select_sql: str) -> str:
    """Reference SQL over a ``curated`` common table expression built from the raw export."""
    return f"WITH curated AS ({CURATED_SALES_SQL})\n{select_sql}"
