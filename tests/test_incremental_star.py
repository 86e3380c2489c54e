"""The star that is kept current: stable keys, replaced deliveries, reruns and stops. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from folhaflow.plans.incremental_star import (
    INCREMENTAL_STAR_REFRESH_SQL,
    MARTS,
    current_fact,
    dimension,
    fact_table,
    incremental_star_refresh,
    mart,
    refresh_star,
)
from folhaflow.schema import DIMENSIONS, FACT_COLUMNS
from folhaflow.sources.versions import VersionedTable
from oracle import compare
from payroll_fixtures import payroll_frame, row

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _row(name, day, place, person, month, amount):
    return row(
        nome_municipio=place, codigo_unidade_gestora="000101", descricao_unidade_gestora="U", tipo_cargo="T",
        descricao_cargo="00000023 - ANALISTA", matricula=person, ano_mes=month, valor_vantagem=amount,
        source_file=name, received_at=T0 + timedelta(days=day),
    )


BATCHES = {
    "0": [_row("a.csv", 0, "X", "1", "202601", "1,00"), _row("a.csv", 0, "X", "2", "202512", "2,00"), _row("b.csv", 0, "Y", "", "202601", "x")],
    # a.csv comes again without December, with one row twice and a new municipality that sorts first.
    "1": [_row("a.csv", 1, "X", "2", "202601", "3,00")] * 2 + [_row("a.csv", 1, "A", "3", "202601", "4,00")],
    "2": [_row("c.csv", 2, "", "4", "202602", "5,00")],
}
EXPECTED = {("202601", "X"): (2, 600, 1), ("202601", "A"): (1, 400, 1), ("202601", "Y"): (1, 0, 1)}


def _municipios(spark, root):
    return {tuple(r[:2]): tuple(r[2:]) for r in mart(spark, root, "mart_vantagens_municipio").collect()}


def _keys(spark, root):
    found = {}
    for name in DIMENSIONS:
        members = [tuple(r) for r in dimension(spark, root, name).collect()]
        assert len({m[0] for m in members}) == len({m[1:] for m in members}) == len(members)
        found[name] = set(members)
    return found


def test_deliveries_replace_and_keys_stay(spark, scratch_dir):
    keys = {name: set() for name in DIMENSIONS}
    for batch_id, rows in BATCHES.items():
        refresh_star(payroll_frame(spark, rows), scratch_dir, T0, batch_id)
        now = _keys(spark, scratch_dir)
        assert all(keys[name] <= now[name] for name in DIMENSIONS)
        keys = now
    assert _municipios(spark, scratch_dir) == EXPECTED
    fact = current_fact(spark, scratch_dir)
    assert fact.columns == FACT_COLUMNS
    assert sorted((r["ano_mes"], r["valor_vantagem_cents"] or 0) for r in fact.collect()) == [
        ("202601", 0), ("202601", 300), ("202601", 300), ("202601", 400), ("202602", 500)
    ]
    assert {name: mart(spark, scratch_dir, name).count() for name in MARTS} == {
        "mart_vantagens_municipio": 3, "mart_vantagens_unidade": 3, "mart_vantagens_cargo": 2
    }

    # An earlier batch again changes nothing.
    refresh_star(payroll_frame(spark, BATCHES["0"]), scratch_dir, T0, "0")
    assert _municipios(spark, scratch_dir) == EXPECTED and _keys(spark, scratch_dir) == keys
    # The stored fact has no row that a newer delivery replaced.
    assert fact_table(spark, scratch_dir).read().count() == 5


@pytest.mark.parametrize("stop_at", ["store", "commit"])
def test_a_stop_in_the_last_batch(spark, scratch_dir, monkeypatch, stop_at):
    frames = {batch_id: payroll_frame(spark, rows) for batch_id, rows in BATCHES.items()}
    refresh_star(frames["0"], scratch_dir, T0, "0")
    before = sorted(current_fact(spark, scratch_dir).collect())

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, stop_at, stop)
        refresh_star(frames["1"], scratch_dir, T0, "1")
    assert sorted(current_fact(spark, scratch_dir).collect()) == before
    for batch_id in ("1", "2"):
        refresh_star(frames[batch_id], scratch_dir, T0, batch_id)
    assert _municipios(spark, scratch_dir) == EXPECTED


def test_matches_reference_sql(spark, sf_tiny):
    assert compare(incremental_star_refresh(spark, sf_tiny), INCREMENTAL_STAR_REFRESH_SQL, sf_tiny) == []
