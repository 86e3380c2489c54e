"""pt-BR amount parsing without floating point.

The first matching rule wins, on the cleaned text t:

1. t is NULL                                  -> 'empty'
2. t contains ','   (drop '.', ',' is the decimal point)   -> 'ptbr_decimal_comma'
3. t is -?D{1,3}(.DDD)+   (drop the dots)     -> 'dot_thousand_integer'
4. t is -?D+                                  -> 'integer'
5. t is -?D+.D{1,2}                           -> 'decimal_dot'
6. anything else                              -> 'invalid'

The text read must then be an optional '-', digits and at most one '.', with
at least one digit, and below 10^16 in absolute value; otherwise 'invalid'.
All arithmetic is done on digit strings, so the decimal text keeps its scale
and cents are rounded half to even exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhaflow.functions.text import normalize_text

_THOUSANDS = r"^-?[0-9]{1,3}(\.[0-9]{3})+$"
_INTEGER = r"^-?[0-9]+$"
_DECIMAL_DOT = r"^-?[0-9]+\.[0-9]{1,2}$"
_READ = r"^(-?)([0-9]*)(?:\.([0-9]*))?$"

# Largest integer part kept: values must stay below 10^16.
MAX_INTEGER_DIGITS = 16


AMOUNT_COLUMNS = ("valor_vantagem_decimal", "valor_vantagem_cents", "valor_vantagem_format")


def add_amount_columns(
    df: DataFrame,
    source: str,
    *,
    cleaned: bool = False,
    names: tuple[str, str, str] = AMOUNT_COLUMNS,
) -> DataFrame:
    """Add the decimal text, cents and format label of the amount in ``source``.

    ``cleaned=True`` skips normalize_text when the column already went through
    it. The rules are evaluated in stages of plain columns, so each regular
    expression runs once per row and the generated code stays small; the
    helper columns are dropped at the end.
    """
    dec_name, cents_name, fmt_name = names
    src = F.col(source)
    t = "_amt_t"
    staged = df.withColumn(t, src if cleaned else normalize_text(src))

    has_comma = F.col(t).contains(",")
    is_thousands = F.col(t).rlike(_THOUSANDS)
    staged = staged.withColumns(
        {
            "_amt_rule": F.when(F.col(t).isNull(), F.lit("empty"))
            .when(has_comma, F.lit("ptbr_decimal_comma"))
            .when(is_thousands, F.lit("dot_thousand_integer"))
            .when(F.col(t).rlike(_INTEGER), F.lit("integer"))
            .when(F.col(t).rlike(_DECIMAL_DOT), F.lit("decimal_dot"))
            .otherwise(F.lit("invalid")),
            "_amt_read": F.when(has_comma, F.translate(F.regexp_replace(F.col(t), r"\.", ""), ",", "."))
            .when(is_thousands, F.regexp_replace(F.col(t), r"\.", ""))
            .otherwise(F.col(t)),
        }
    )
    read = F.col("_amt_read")
    staged = staged.withColumns(
        {
            "_amt_sign": F.regexp_extract(read, _READ, 1),
            "_amt_int": F.regexp_replace(F.regexp_extract(read, _READ, 2), "^0+", ""),
            "_amt_frac": F.regexp_extract(read, _READ, 3),
            "_amt_readable": read.rlike(_READ) & read.rlike("[0-9]"),
        }
    )
    int_text = F.when(F.col("_amt_int") == "", F.lit("0")).otherwise(F.col("_amt_int"))
    frac = F.col("_amt_frac")
    rest = F.when(F.length(frac) > 2, F.substring(frac, 3, 1 << 30)).otherwise(F.lit(""))
    staged = staged.withColumns(
        {
            "_amt_ok": F.col("_amt_rule").isin("ptbr_decimal_comma", "dot_thousand_integer", "integer", "decimal_dot")
            & F.col("_amt_readable")
            & (F.length("_amt_int") <= MAX_INTEGER_DIGITS),
            "_amt_text": F.concat(
                F.col("_amt_sign"),
                int_text,
                F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
            ),
            # Integer part and first two fraction digits: at most 16 + 2 digits,
            # so the long never overflows.
            "_amt_whole": F.when(
                F.length("_amt_int") <= MAX_INTEGER_DIGITS,
                F.concat(int_text, F.substring(F.rpad(frac, 2, "0"), 1, 2)),
            ).cast("long"),
            "_amt_first": F.substring(rest, 1, 1),
            "_amt_rest": F.regexp_replace(rest, "0+$", ""),
        }
    )
    first, rest_trimmed, whole = F.col("_amt_first"), F.col("_amt_rest"), F.col("_amt_whole")
    # Round the digits beyond the cent half to even.
    round_up = (
        F.when(rest_trimmed == "", F.lit(False))
        .when(first > "5", F.lit(True))
        .when((first == "5") & (rest_trimmed == "5"), (whole % 2) == 1)
        .when(first == "5", F.lit(True))
        .otherwise(F.lit(False))
    )
    magnitude = whole + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    cents = F.when(F.col("_amt_sign") == "-", -magnitude).otherwise(magnitude)
    ok = F.col("_amt_ok")
    out = staged.withColumns(
        {
            dec_name: F.when(ok, F.col("_amt_text")),
            cents_name: F.when(ok, cents).cast("long"),
            fmt_name: F.when(F.col("_amt_rule") == "empty", F.lit("empty"))
            .when(ok, F.col("_amt_rule"))
            .otherwise(F.lit("invalid")),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_amt_")])


def amount_as_decimal(decimal_text: Column | str) -> Column:
    """Exact decimal text rounded half away from zero to DECIMAL(18,2).

    This is the amount the semantic views add up; it can differ from cents
    ('1.005' is 1.01 here and 100 cents).
    """
    c = F.col(decimal_text) if isinstance(decimal_text, str) else decimal_text
    return c.try_cast("decimal(18,2)")
