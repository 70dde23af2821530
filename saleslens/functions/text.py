"""Text canonicalisation: null tokens, Unicode-aware strip and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that exports and CSV drops use to mean "missing".
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "#N/A",
    "#NA",
    "<NA>",
)

# Unicode white space plus the four ASCII information separators, which Python's
# str.isspace() also treats as white space.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
# A word for title casing is a maximal run of Unicode letters; everything else is kept as is.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def null_if_token(c: Column) -> Column:
    """Null when the value is exactly one of NULL_TOKENS, else the value unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


# The characters Python's str.isspace() accepts: ASCII white space, the four information
# separators, next line, no-break space, ogham space mark, the en quad to hair space range,
# line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included).

    ``btrim`` with an explicit character set: no regular expression per value.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


# Marker put in front of a letter that follows a non-letter other than a space, so that
# ``initcap`` (which starts words only after spaces) also starts a word there.
_WORD_MARK = "\ue000 "
_LETTER_AFTER_SYMBOL = r"(?<=[^\p{L} ])(?=\p{L})"


def title_case_by_runs(c: Column) -> Column:
    """Title case by splitting into letter runs; exact but runs a lambda per value."""
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    return F.array_join(F.transform(runs, F.initcap), "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Unlike ``initcap``, a word restarts after any non-letter, so ``l&t realty`` becomes
    ``L&T Realty`` and ``2nd`` becomes ``2Nd``. A word mark is inserted before each letter that
    follows a symbol, ``initcap`` runs, and the marks are removed; all three steps are
    code-generated. Text that already holds the mark character takes the exact run-by-run path.
    """
    marked = F.regexp_replace(c, F.lit(_LETTER_AFTER_SYMBOL), F.lit(_WORD_MARK))
    fast = F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))
    return F.when(c.contains(_WORD_MARK[0]), title_case_by_runs(c)).otherwise(fast)


def canonical_label(c: Column, missing: str | None = None) -> Column:
    """Strip and title-case; a null becomes ``missing`` when given (the curated tables use 'Nan')."""
    out = title_case(strip(c))
    return out if missing is None else F.coalesce(out, F.lit(missing))


def canonical_configuration(c: Column) -> Column:
    """Unit type in canonical form: strip, upper-case, drop spaces, '5BHK' with optional '+' -> '5BHK+'."""
    squeezed = F.regexp_replace(F.upper(strip(c)), F.lit(" "), F.lit(""))
    return F.regexp_replace(squeezed, F.lit(r"5BHK\+?"), F.lit("5BHK+"))
