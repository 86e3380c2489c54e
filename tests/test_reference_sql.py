"""Each query against its DuckDB reference SQL on the smallest data folder."""

from __future__ import annotations

import os

import pytest

from folhaflow.plans import (
    semantic,
)
from oracle import compare


def test_ordered_outputs(spark, sf_tiny):
    assert compare(semantic.vw_evolucao_mensal(spark, sf_tiny), semantic.VW_EVOLUCAO_MENSAL_SQL, sf_tiny, ordered=True) == []
    assert compare(semantic.top_municipios(spark, sf_tiny), semantic.TOP_MUNICIPIOS_SQL, sf_tiny, ordered=True) == []
