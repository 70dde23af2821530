"""Fragments for the reference SQL (DuckDB dialect) that states what the queries return.

The reference statements are independent, declarative descriptions of each query's result,
used by the tests to check the Spark jobs; the jobs themselves never run SQL text.
"""

from __future__ import annotations

# Unicode white space as Python's str.isspace() defines it, as an RE2 character class.
WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '-nan', '-NaN', '#N/A', '#NA', '<NA>')"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def title_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def mean_half_up_sql(x: str, places: int) -> str:
    """Mean of a 4-decimal column, rounded half away from zero in integer arithmetic."""
    num = f"sum(CAST(round({x} * 10000) AS HUGEINT))"
    den = f"(count({x}) * CAST(10000 AS HUGEINT))"
    return ratio_half_up_sql(num, den, places)


def ratio_half_up_sql(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero for integer num and positive integer den."""
    scale = 10**places
    return (
        f"CASE WHEN {den} > 0 THEN CAST(sign({num}) * ((abs({num}) * {2 * scale} + {den}) // (2 * {den})) AS DOUBLE)"
        f" / {float(scale)} END"
    )


def pct_half_up_sql(part: str, whole: str, places: int) -> str:
    """100 x part / whole for counts, rounded half away from zero."""
    return ratio_half_up_sql(f"(CAST({part} AS HUGEINT) * 100)", f"CAST({whole} AS HUGEINT)", places)


def sum_half_up_sql(x: str, places: int) -> str:
    """Exact sum of a 4-decimal column rounded half away from zero."""
    return f"CAST(round(sum(CAST({x} AS DECIMAL(18,4))), {places}) AS DOUBLE)"


def exact_sum_sql(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(18,4))) AS DOUBLE)"


def round_even_sql(x: str, places: int) -> str:
    scale = float(10**places)
    return f"(round_even(({x}) * {scale}, 0) / {scale})"
