"""Calendar parts of the sale date."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "YYYY-MM-DD"
# Label used when a sale has no valid date, so that it still forms a quarter group.
MISSING_QUARTER_PART = "<NA>"


def parse_date(c: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """The valid date that the whole text gives in the first format that fits, else null.

    Formats are written with YYYY, MM and DD: years have four digits, months and days two.
    """
    dates = []
    for text in formats:
        shape = re.escape(text).replace("YYYY", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("DD", "[0-9]{2}")
        pattern = text.replace("YYYY", "yyyy").replace("DD", "dd")
        dates.append(F.when(c.rlike(rf"\A{shape}\z"), F.try_to_timestamp(c, F.lit(pattern)).cast("date")))
    return F.coalesce(*dates)


def quarter_label(quarter: Column, year: Column, missing: str = MISSING_QUARTER_PART) -> Column:
    """'Q<quarter>-<year>' such as 'Q2-2024'; each missing part reads ``missing``."""
    return F.concat(
        F.lit("Q"),
        F.coalesce(quarter.cast("string"), F.lit(missing)),
        F.lit("-"),
        F.coalesce(year.cast("string"), F.lit(missing)),
    )


def format_iso_date(c: Column) -> Column:
    """The date as 'YYYY-MM-DD' text, for text sinks."""
    return F.date_format(c, "yyyy-MM-dd")
