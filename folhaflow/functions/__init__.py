"""Column expressions: cleaning, parsing, fingerprints and formatting."""

from folhaflow.functions.amounts import add_amount_columns, amount_as_decimal
from folhaflow.functions.dates import parse_hire_date, period_date, period_text
from folhaflow.functions.hashing import group_fingerprint, row_fingerprint
from folhaflow.functions.labels import split_coded_label
from folhaflow.functions.text import normalize_text

__all__ = [
    "amount_as_decimal",
    "add_amount_columns",
    "group_fingerprint",
    "normalize_text",
    "parse_hire_date",
    "period_date",
    "period_text",
    "row_fingerprint",
    "split_coded_label",
]
