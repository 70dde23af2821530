"""Declared schemas of the raw sale export and the curated sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

S, D, I = StringType(), DoubleType(), IntegerType()

RAW_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("Property_ID", S),
    ("Micro_Market", S),
    ("Project_Name", S),
    ("Developer_Name", S),
    ("Unit_Size_Sqft", D),
    ("Configuration", S),
    ("Ticket_Price_Cr", S),
    ("Transaction_Type", S),
    ("Buyer_Type", S),
    ("Purchase_Quarter", S),
    ("Connectivity_Score", D),
    ("Amenity_Score", D),
    ("Possession_Status", S),
    ("Sales_Channel", S),
    ("NRI_Buyer", S),
    ("Locality_Infra_Score", D),
    ("Avg_Traffic_Time_Min", I),
    ("Buyer_Comments", S),
)
RAW_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = tuple(n for n, _ in RAW_COLUMNS)

# Raw names that the curated table renames.
RENAMES = {
    "Property_ID": "Project_ID",
    "Developer_Name": "Builder",
    "Transaction_Type": "Booking_Status",
}

# Columns appended by feature derivation, in order.
FEATURE_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("Price_Per_Sqft_L", D),
    ("Year", I),
    ("Quarter_Number", I),
    ("Quarter_Label", S),
    ("Booking_Flag", I),
    ("NRI_Buyer_Flag", I),
    ("Amenity_Tier", S),
    ("Price_Segment", S),
)

_CURATED_TYPES = {
    "Ticket_Price_Cr": D,
    "Purchase_Quarter": DateType(),
}
CURATED_COLUMNS: tuple[tuple[str, DataType], ...] = tuple(
    (RENAMES.get(n, n), _CURATED_TYPES.get(n, t)) for n, t in RAW_COLUMNS
) + FEATURE_COLUMNS
CURATED_SCHEMA = StructType([StructField(n, t, True) for n, t in CURATED_COLUMNS])
CURATED_NAMES = tuple(n for n, _ in CURATED_COLUMNS)

# The curated table as a text file: the date becomes 'YYYY-MM-DD' text.
CURATED_TEXT_SCHEMA = StructType(
    [StructField(f.name, StringType() if f.name == "Purchase_Quarter" else f.dataType, True) for f in CURATED_SCHEMA]
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types.

    Columns the frame lacks become typed nulls; extra columns are dropped. Casts are
    ``try_cast``, so a value that does not fit becomes null instead of failing the job.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
