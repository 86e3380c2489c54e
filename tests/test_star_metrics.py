"""Metrics over the stored star against the same metrics over single Silver rows."""

from __future__ import annotations

import os

import pytest
from folhaflow.operators.layers import silver_from_rows
from folhaflow.plans.layers import METRIC_QUERY_SQL, gold_star_load, metric_query
from folhaflow.runtime import read_table
from oracle import compare
from payroll_fixtures import RECEIVED

GROUPS = [
    [],
    ["ano_mes"],
    ["nome_municipio", "codigo_cargo"],
    ["competencia_date", "codigo_unidade_gestora", "tipo_cargo"],
    ["matricula"],
]


@pytest.fixture(scope="module")
def silver(spark, sf_tiny):
    return silver_from_rows(read_table(spark, sf_tiny, "payroll_rows"), RECEIVED).cache()


def test_reads_a_star_that_was_stored_before(spark, sf_tiny, scratch_dir):
    gold_star_load(spark, sf_tiny, scratch_dir)
    stored = metric_query(spark, sf_tiny, gold_dir=os.path.join(scratch_dir, "gold"))
    assert compare(stored, METRIC_QUERY_SQL, sf_tiny) == []
