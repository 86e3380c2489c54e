"""Silver is parsed once, in code that the JVM compiles."""

from __future__ import annotations

from datetime import date

from payroll_fixtures import RECEIVED, payroll_frame, row

from folhaflow.functions import normalize_text
from folhaflow.operators import analytics
from folhaflow.operators.layers import silver_from_rows

CODE_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def _silver(spark, months=("202401", "202403")):
    rows = [row(codigo_unidade_gestora="000101", ano_mes=m) for m in months]
    return silver_from_rows(payroll_frame(spark, rows), RECEIVED)


def test_parsing_runs_in_compiled_code_unless_the_session_has_its_own_limit(spark):
    session = spark.newSession()
    session.conf.unset(CODE_LIMIT)
    _silver(session)
    assert session.conf.get(CODE_LIMIT) == "8000"
    session.conf.set(CODE_LIMIT, "5000")
    _silver(session)
    assert session.conf.get(CODE_LIMIT) == "5000"


def test_text_of_unusual_whitespace_only_is_null(spark):
    values = [("  \t",), ("  a 　 b\n",), ("  a b  ",), ("  ",), (None,)]
    got = spark.createDataFrame(values, "v string").select(normalize_text("v")).collect()
    assert [r[0] for r in got] == [None, "a b", "a b", None, None]


def test_reporting_gaps_read_stored_unit_months(spark):
    gaps = analytics.unit_reporting_gaps(_silver(spark))
    assert gaps.inputFiles() and all("unit-months" in f for f in gaps.inputFiles())
    assert [r["missing_month"] for r in gaps.collect()] == [date(2024, 2, 1)]


def test_unit_history_reads_stored_counts(spark):
    history = analytics.dim_unidade_history(_silver(spark, ("202401", "x", "202403")))
    assert history.inputFiles() and all("unit-pairs" in f for f in history.inputFiles())
    assert [(r["valid_from"], r["valid_to"]) for r in history.collect()] == [(date(2024, 1, 1), None)]
