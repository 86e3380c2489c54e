"""Restartable loads: the incremental Silver merge and Structured Streaming jobs."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone

from folhaflow.plans.deliveries import latest_deliveries, merge_deliveries, silver_table
from payroll_fixtures import payroll_frame, row

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _delivery(name, when, amounts):
    return [
        row(nome_municipio="X", matricula=f"{i:015d}", ano_mes="202601", valor_vantagem=a, source_file=name, received_at=when)
        for i, a in enumerate(amounts)
    ]


def test_latest_delivery_wins_and_reruns_are_idempotent(spark, scratch_dir):
    target = os.path.join(scratch_dir, "silver")
    first = payroll_frame(spark, _delivery("a.csv", T0, ["1,00", "2,00"]) + _delivery("b.csv", T0, ["5,00"]))
    second = payroll_frame(spark, _delivery("a.csv", T0 + timedelta(days=3), ["1,00", "3,00", "3,00"]))
    for batch_id, batch in (("1", first), ("2", second), ("2", second), ("1", first)):
        merge_deliveries(batch, target, T0, batch_id)
    got = sorted((r["source_file"], r["valor_vantagem_cents"]) for r in latest_deliveries(spark, target).collect())
    assert got == [("a.csv", 100), ("a.csv", 300), ("a.csv", 300), ("b.csv", 500)]


def test_a_delivery_may_span_batches_and_arrive_late(spark, scratch_dir):
    target = os.path.join(scratch_dir, "silver")
    later = T0 + timedelta(days=1)
    batches = {
        "new-part-1": _delivery("a.csv", later, ["1,00", "2,00"]),
        "new-part-2": _delivery("a.csv", later, ["3,00"]),
        "old": _delivery("a.csv", T0, ["9,00"]) + _delivery("b.csv", T0, ["5,00"]),
    }
    files = {}
    for batch_id, rows in batches.items():
        merge_deliveries(payroll_frame(spark, rows), target, T0, batch_id)
        found = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{target}/rows/*/*/*.parquet")}
        # No file of an earlier batch is written again.
        assert files.items() <= found.items()
        files = found
    # Rows of the old delivery that a newer one had replaced were not even stored.
    assert silver_table(spark, target).stored_rows().count() == 4
    got = sorted((r["source_file"], r["valor_vantagem_cents"]) for r in latest_deliveries(spark, target).collect())
    assert got == [("a.csv", 100), ("a.csv", 200), ("a.csv", 300), ("b.csv", 500)]


def test_unit_history_merge_in_place(spark, scratch_dir):
    from folhaflow.operators.analytics import dim_unidade_history, merge_unit_history
    from folhaflow.operators.layers import silver_from_rows

    def rows(name, when, month, desc):
        return [row(codigo_unidade_gestora="000101", descricao_unidade_gestora=desc, nome_municipio="X",
                    ano_mes=month, source_file=name, received_at=when)]

    first = rows("a.csv", T0, "202601", "UNIDADE A") + rows("a.csv", T0, "202602", "UNIDADE A")
    second = rows("b.csv", T0 + timedelta(days=40), "202603", "UNIDADE B") * 2 + rows(
        "b.csv", T0 + timedelta(days=40), "202602", "UNIDADE B") * 2
    state = os.path.join(scratch_dir, "history")
    keep = ("received_at",)
    # The second delivery comes in two batches, one of them twice.
    for batch_id, batch in (("1", first), ("2", second[:1]), ("3", second[1:]), ("3", second[1:])):
        merge_unit_history(silver_from_rows(payroll_frame(spark, batch), T0, keep=keep), state, batch_id)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{state}/history").collect())
    full = silver_from_rows(payroll_frame(spark, first + second), T0, keep=keep)
    expected = sorted(tuple(r) for r in dim_unidade_history(full).collect())
    assert got == expected
    assert [r[2] for r in got] == ["UNIDADE A", "UNIDADE B"]
