"""Reports per month of loading: refreshed month by month, in one go, and after a stop. All rows are made up."""

from __future__ import annotations

import os
import random
from datetime import datetime, timezone
from folhaflow.plans.quality_history import quality_reports, refresh_quality_reports
from payroll_fixtures import payroll_frame, row


def _received(month, day):
    return datetime(2026, month, day, tzinfo=timezone.utc)


def _rows(seed=5):
    """Files sent again in the same month and in later ones, with rows shared between files."""
    rng = random.Random(seed)
    sent = [("a", 1, 3), ("b", 1, 9), ("a", 1, 20), ("a", 2, 2), ("c", 4, 1), ("b", 4, 5), ("a", 5, 1)]
    return [
        row(
            nome_municipio=rng.choice(["X", "Y"]), codigo_unidade_gestora="1", descricao_cargo="1 - A",
            valor_vantagem=rng.choice(["1,00", "2,00", "x"] if file == "b" else ["1,00"]),
            data_admissao=rng.choice(["01/01/2020", "15/02/2026", "01/05/2026"]), matricula=rng.choice("1234"),
            ano_mes="202601", source_file=file, received_at=_received(month, day),
        )
        for file, month, day in sent
        for _ in range(12)
    ]


def _found(spark, root):
    return {r["load_month"].month: tuple(r)[1:] for r in quality_reports(spark, root).collect()}


def test_refreshing_month_by_month_and_after_a_stop(spark, scratch_dir):
    rows = _rows(6)
    whole, parts = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "parts")
    refresh_quality_reports(payroll_frame(spark, rows), whole)
    for month in (1, 2, 4, 5):
        refresh_quality_reports(payroll_frame(spark, [r for r in rows if r[-1].month <= month]), parts)
        if month == 2:
            # As if the refresh had stopped while it wrote its report.
            os.rename(os.path.join(parts, "reports", "part=1", "_SUCCESS"), os.path.join(scratch_dir, "gone"))
            refresh_quality_reports(payroll_frame(spark, [r for r in rows if r[-1].month <= month]), parts)
    assert _found(spark, parts) == _found(spark, whole)
    refresh_quality_reports(payroll_frame(spark, rows), parts)
    assert quality_reports(spark, parts).count() == 4


def test_no_rows_give_no_report(spark, scratch_dir):
    refresh_quality_reports(payroll_frame(spark, []), scratch_dir)
    assert quality_reports(spark, scratch_dir).count() == 0
