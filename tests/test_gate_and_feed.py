"""The delivery gate and the change feed over several runs. All rows are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from folhaflow.plans.change_feed import changes_since, extend_feed
from folhaflow.plans.delivery_gate import delivery_audits, gate_deliveries
from folhaflow.plans.deliveries import latest_deliveries
from payroll_fixtures import payroll_frame, row


def _row(file, day, amount, person="1"):
    return row(
        nome_municipio="X", codigo_unidade_gestora="1", valor_vantagem=amount, data_admissao="01/01/2020", matricula=person,
        ano_mes="202601", source_file=file, received_at=datetime(2026, 1, day, tzinfo=timezone.utc),
    )


def test_a_bad_delivery_leaves_the_good_one(spark, scratch_dir):
    first = [_row("a", 1, "1,00")] * 9 + [_row("a", 1, "x")] + [_row("b", 1, "x")]
    second = [_row("a", 2, "2,00")] * 8 + [_row("a", 2, "x")]
    third = [_row("b", 3, "3,00")]
    for batch_id, rows in enumerate([first, second, third, third]):
        gate_deliveries(payroll_frame(spark, rows), scratch_dir, str(batch_id % 3))
    found = {(r["source_file"], r["received_at"].day): (r["rows"], r["bad_rows"], r["passed"], r["published"]) for r in delivery_audits(spark, scratch_dir).collect()}
    assert found == {
        ("a", 1): (10, 1, True, True), ("a", 2): (9, 1, False, False), ("b", 1): (1, 1, False, False), ("b", 3): (1, 0, True, True),
    }
    assert latest_deliveries(spark, f"{scratch_dir}/published").count() == 11
    assert spark.read.parquet(f"{scratch_dir}/blocked").count() == 10


def test_changes_rebuild_the_last_delivery(spark, scratch_dir):
    sent = [
        [_row("a", 1, "1,00"), _row("a", 1, "1,00"), _row("a", 1, "5,00"), _row("a", 1, "7,00", "2")],
        # One copy gone, one amount changed, one person new; then the same again; then all but one gone.
        [_row("a", 2, "1,00"), _row("a", 2, "6,00"), _row("a", 2, "x", "3"), _row("b", 2, "1,00")],
        [_row("a", 3, "1,00"), _row("a", 3, "6,00"), _row("a", 3, "x", "3")],
        [_row("a", 4, "1,00")],
    ]
    arrived = []
    for rows in sent:
        arrived += rows
        extend_feed(payroll_frame(spark, arrived), scratch_dir)
        extend_feed(payroll_frame(spark, arrived), scratch_dir)
    changes = changes_since(spark, scratch_dir).collect()
    kinds = Counter((r["source_file"], r["received_at"].day, r["change"]) for r in changes)
    assert kinds == {
        ("a", 1, "insert"): 4, ("a", 2, "update"): 1, ("a", 2, "delete"): 2, ("a", 2, "insert"): 1, ("b", 2, "insert"): 1, ("a", 4, "delete"): 2,
    }
    copy = Counter()
    for r in sorted(changes, key=lambda r: r["received_at"]):
        copy[r["source_file"], r["new_row_hash"], r["new_cents"]] += 1
        copy[r["source_file"], r["old_row_hash"], r["old_cents"]] -= 1
    assert sorted((f, c) for (f, h, c), n in copy.items() if h and n for _ in range(n)) == [("a", 100), ("b", 100)]
