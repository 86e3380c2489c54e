"""Single-column cases for cleaning, amounts, dates, periods and labels."""

from __future__ import annotations

from datetime import date

import pytest

from folhaflow.functions import (
    add_amount_columns,
    normalize_text,
    parse_hire_date,
    period_date,
    period_text,
    split_coded_label,
)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


AMOUNT_CASES = [
    ("3.490,31", "3490.31", 349031, "ptbr_decimal_comma"),
    ("1.700", "1700", 170000, "dot_thousand_integer"),
    ("-1.234.567", "-1234567", -123456700, "dot_thousand_integer"),
    ("0.123", "123", 12300, "dot_thousand_integer"),
    ("007", "7", 700, "integer"),
    ("2500", "2500", 250000, "integer"),
    ("12.50", "12.50", 1250, "decimal_dot"),
    (",5", "0.5", 50, "ptbr_decimal_comma"),
    ("5,", "5", 500, "ptbr_decimal_comma"),
    ("1,50", "1.50", 150, "ptbr_decimal_comma"),
    ("1,005", "1.005", 100, "ptbr_decimal_comma"),
    ("1,015", "1.015", 102, "ptbr_decimal_comma"),
    ("1,0051", "1.0051", 101, "ptbr_decimal_comma"),
    ("-1,005", "-1.005", -100, "ptbr_decimal_comma"),
    ("1,234.56", "1.23456", 123, "ptbr_decimal_comma"),
    ("1234.567", None, None, "invalid"),
    ("1,2,3", None, None, "invalid"),
    ("R$ 1,00", None, None, "invalid"),
    ("+5", None, None, "invalid"),
    ("n/d", None, None, "invalid"),
    ("1,5e2", None, None, "invalid"),
    ("12345678901234567", None, None, "invalid"),
    ("9999999999999999,99", "9999999999999999.99", 999999999999999999, "ptbr_decimal_comma"),
    ("", None, None, "empty"),
    ("    ", None, None, "empty"),
    (None, None, None, "empty"),
    ("  2.500,00 ", "2500.00", 250000, "ptbr_decimal_comma"),
]


def test_parse_amounts(spark):
    df = _one_col(spark, [c[0] for c in AMOUNT_CASES])
    rows = add_amount_columns(df, "value").collect()
    got = {r["value"]: (r[1], r[2], r[3]) for r in rows}
    for raw, text, cents, label in AMOUNT_CASES:
        assert got[raw] == (text, cents, label), raw


def test_normalize_text(spark):
    # Made-up values exercising tab, no-break space and other Unicode blanks.
    values = ["\tSão  José ", "", "   ", "NA", "a 　b", None, "x\u001fy"]
    rows = _one_col(spark, values).select("value", normalize_text("value").alias("c")).collect()
    got = {r["value"]: r["c"] for r in rows}
    assert got["\tSão  José "] == "São José"
    assert got[""] is None and got["   "] is None and got[None] is None
    assert got["NA"] == "NA"
    assert got["a 　b"] == "a b"
    assert got["x\u001fy"] == "x y"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("02/01/2025", date(2025, 1, 2)),
        ("2/1/2025", date(2025, 1, 2)),
        ("29/02/2024", date(2024, 2, 29)),
        ("31/02/2025", None),
        ("02/01/25", None),
        ("2025-01-02", None),
        ("002/01/2025", None),
        ("01/01/0000", None),
        ("00/00/0000", None),
        ("01/01/9999", date(9999, 1, 1)),
        (" 01/01/2099", date(2099, 1, 1)),
        (None, None),
    ],
)
def test_parse_dates(spark, raw, expected):
    row = _one_col(spark, [raw]).select(parse_hire_date("value").alias("d")).first()
    assert row["d"] == expected


def test_parse_periods(spark):
    cases = {
        "202601": ("202601", date(2026, 1, 1)),
        " 202601": ("202601", date(2026, 1, 1)),
        "202613": ("202613", None),
        "202600": ("202600", None),
        "000001": ("000001", None),
        "2026-01": (None, None),
        "20261": (None, None),
        "": (None, None),
    }
    rows = (
        _one_col(spark, list(cases))
        .select("value", period_text("value").alias("t"), period_date("value").alias("d"))
        .collect()
    )
    for r in rows:
        assert (r["t"], r["d"]) == cases[r["value"]], r["value"]


def test_split_coded_labels(spark):
    cases = {
        "00000023 - DIGITADORA": ("00000023", "DIGITADORA", True),
        "SEM CODIGO": (None, "SEM CODIGO", False),
        "12 - A - B": ("12", "A - B", True),
        "12  -   Assessor  Técnico ": ("12", "Assessor Técnico", True),
        "12-A": (None, "12-A", False),
        "12 -": (None, "12 -", False),
        "00000012 -LABEL": (None, "00000012 -LABEL", False),
        "": (None, None, False),
        None: (None, None, False),
    }
    fields = split_coded_label("value")
    rows = _one_col(spark, list(cases)).select("value", *[v.alias(k) for k, v in fields.items()]).collect()
    for r in rows:
        assert (r[1], r[2], r[3]) == cases[r["value"]], r["value"]


def test_fingerprint_matches_python(spark):
    import hashlib

    from folhaflow.functions import row_fingerprint

    df = spark.createDataFrame([("a", None, "c|d")], "x string, y string, z string")
    got = df.select(row_fingerprint(["x", "y", "z"]).alias("h")).first()["h"]
    assert got == hashlib.sha256("a||c|d".encode()).hexdigest()
