"""Position labels of the form 'digits - label'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folhaflow.functions.text import normalize_text

# Leading ASCII digits, spaces, a hyphen, spaces, then at least one character.
_CODED = r"(?s)^([0-9]+) +- +(.+)$"


def split_coded_label(raw: Column | str, *, cleaned: bool = False) -> dict[str, Column]:
    """Code, clean label and pattern flag of a position text.

    'digits - label' gives (digits, label, true), the label being everything
    after the first separator. Other text gives (NULL, text, false) and NULL
    gives (NULL, NULL, false); the flag is never NULL.
    """
    src = F.col(raw) if isinstance(raw, str) else raw
    t = src if cleaned else normalize_text(src)
    valid = F.coalesce(t.rlike(_CODED), F.lit(False))
    return {
        "codigo_cargo": F.when(valid, F.regexp_extract(t, _CODED, 1)),
        "descricao_cargo_limpa": F.when(valid, F.regexp_extract(t, _CODED, 2)).otherwise(t),
        "cargo_pattern_valid": valid,
    }
