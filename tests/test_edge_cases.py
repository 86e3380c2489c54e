"""Table-level edge cases: key order, NULL members, empty input, medians, invalid groups."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from folhaflow.operators import  views
from folhaflow.operators.layers import silver_from_rows
from folhaflow.operators.ranking import dense_keys, nearest_rank, rank_values
from payroll_fixtures import RECEIVED, payroll_frame, row


def test_dense_keys_any_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("CAST(id % 997 AS STRING) AS k").repartition(13)
    keyed = dense_keys(df, ["k"], "key").orderBy("key").collect()
    expected = sorted({str(i % 997) for i in range(5000)})
    assert [r["k"] for r in keyed] == expected
    assert [r["key"] for r in keyed] == list(range(1, len(expected) + 1))


def test_median_of_two_cents_cut_toward_zero(spark):
    rows = [row(valor_vantagem=v) for v in ["0,01", "0,02"]]
    r = views.vw_overview(silver_from_rows(payroll_frame(spark, rows), RECEIVED)).first()
    assert r["valor_vantagem_mediano"] == Decimal("0.01")
    assert abs(r["valor_vantagem_medio"] - 0.015) < 1e-12


def test_rank_values_matches_sorting(spark):
    import random

    rnd = random.Random(3)
    data = [(g, rnd.randint(-50, 50)) for g in ["a", "b", None] for _ in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(data, "g string, v long").repartition(7)
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           rank_values(df, ["g"], "v", {"p50": nearest_rank(0.5), "p90": nearest_rank(0.9)}).collect()}
    for g in ["a", "b", None]:
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        import math

        assert got[g] == (n, vals[max(1, math.ceil(0.5 * n)) - 1], vals[max(1, math.ceil(0.9 * n)) - 1])
