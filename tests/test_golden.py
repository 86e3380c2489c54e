"""The three-row golden case through Silver, the star, marts, views and the quality report."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from folhaflow.operators import  views
from folhaflow.operators.layers import silver_from_rows
from payroll_fixtures import GOLDEN_ROWS, RECEIVED, payroll_frame


@pytest.fixture(scope="module")
def silver(spark):
    return silver_from_rows(payroll_frame(spark, GOLDEN_ROWS), RECEIVED).cache()


def test_silver_amounts(silver):
    rows = silver.orderBy("matricula").collect()
    assert [r["valor_vantagem_cents"] for r in rows] == [349031, 170000, 250000]
    assert [r["valor_vantagem_format"] for r in rows] == ["ptbr_decimal_comma", "dot_thousand_integer", "integer"]
    assert rows[2]["codigo_cargo"] is None and rows[2]["cargo_pattern_valid"] is False


def test_overview(silver):
    r = views.vw_overview(silver).first()
    assert r["quantidade_registros"] == 3 and r["matriculas_distintas"] == 3
    assert r["valor_vantagem_total"] == Decimal("7690.31")
    assert r["municipios_distintos"] == 2 and r["unidades_gestoras_distintas"] == 2
    assert r["valor_vantagem_mediano"] == Decimal("2500.00")
    assert abs(r["valor_vantagem_medio"] - 2563.436666666) < 1e-6
    assert r["ultima_competencia"] == "202602"


def test_monthly_view_order(silver):
    rows = views.vw_evolucao_mensal(silver).collect()
    assert [r["ano_mes"] for r in rows] == ["202601", "202602"]
    assert rows[0]["valor_vantagem_total"] == Decimal("5190.31")
    assert rows[0]["valor_vantagem_medio"] == pytest.approx(2595.155)
