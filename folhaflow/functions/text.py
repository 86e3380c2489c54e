"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Whitespace is these 29 characters: space, tab, LF, VT, FF, CR, U+001C..U+001F,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and
# U+3000. These are the 28 besides the space.
OTHER_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


# Most text has only characters of these two ranges, which hold no whitespace but the space.
_UNUSUAL = "[^ -~\u00a1-\u167f]"


def normalize_text(c: str | Column) -> Column:
    """Collapse every whitespace run to one space, trim, and map '' to NULL.

    Case, accents and every other character are kept, so 'NA' stays 'NA'.
    Cleaning twice equals cleaning once. Padding is trimmed first; then only values
    with two spaces in a row or a character that may be other whitespace are rewritten.
    Each value is searched once: the tests for '' look at the text before it is rewritten.
    """
    text = F.trim(_col(c))
    suspect = text.contains("  ") | text.rlike(_UNUSUAL)
    collapsed = F.trim(F.regexp_replace(text, f"[ {OTHER_WHITESPACE}]+", " "))
    return F.when(text == "", None).when(suspect, F.when(text.rlike(f"[^ {OTHER_WHITESPACE}]"), collapsed)).otherwise(text)


def normalize_columns(df, columns):
    """Apply normalize_text to the given columns in place, keeping column order."""
    return df.withColumns({c: normalize_text(c) for c in columns})
