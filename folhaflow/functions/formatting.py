"""pt-BR display formatting of counts and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ptbr_integer(c: Column | str) -> Column:
    """Whole number with '.' between thousands: 267189 -> '267.189'."""
    return F.translate(F.format_number(_col(c).cast("decimal(38,0)"), 0), ",", ".")


def ptbr_money(c: Column | str) -> Column:
    """'R$ ' and the amount with '.' thousands and ',' decimals; '-' for NULL.

    The amount must already carry two decimals (for example DECIMAL(38,2)).
    format_number rounds half even on the third decimal, so callers round
    first when they need another rule.
    """
    value = _col(c).cast("decimal(38,2)")
    body = F.translate(F.format_number(value, 2), ",.", ".,")
    return F.coalesce(F.concat(F.lit("R$ "), body), F.lit("-"))


def round_half_away(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero; a double is rounded as its shortest decimal text."""
    return F.round(_col(c), scale)
