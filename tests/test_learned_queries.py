"""Components, clusters, samples and learned proposals on planted cases."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from folhaflow.operators import analytics, models
from folhaflow.operators.components import connected_components
from folhaflow.operators.layers import silver_from_rows
from folhaflow.plans.common import silver_of
from payroll_fixtures import payroll_frame, row

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _silver(spark, rows):
    return silver_from_rows(payroll_frame(spark, rows), T0)


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(150)] + [(200, 201), (201, 202), (202, 200), (300, 300), (500, 400), (None, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    expected = {i: 0 for i in range(151)} | {200: 200, 201: 200, 202: 200, 300: 300, 400: 400, 500: 400}
    assert found == expected


def test_long_chain_of_units_is_one_component(spark):
    # Each registration works in two neighbouring units; unit 900 shares nobody.
    rows = [row(codigo_unidade_gestora=f"{u:06d}", matricula=f"{m:015d}") for m in range(1, 150) for u in (m, m + 1)]
    rows.append(row(codigo_unidade_gestora="000900", matricula="000000000009999"))
    found = {r[0]: (r[1], r[2]) for r in analytics.unit_transfer_components(_silver(spark, rows)).collect()}
    assert found.pop("000900") == ("000900", 1)
    assert len(found) == 150 and set(found.values()) == {("000001", 150)}


def test_clusters_settle_from_a_poor_start(spark):
    rng = random.Random(1)
    points = [(f"u{i}", rng.gauss(c, 0.3), rng.gauss(-c, 0.3)) for i, c in enumerate([0, 5, 10, 15] * 30)]
    features = spark.createDataFrame(points, "codigo_unidade_gestora string, x1 double, x2 double")
    # All centroids start together, far from every point.
    found = models.settle_clusters(features, [(99.0, 99.0 + i) for i in range(4)], 4).collect()
    centroids = {r["cluster"]: (r["centroid_x1"], r["centroid_x2"]) for r in found}
    assert sorted(centroids) == [0, 1, 2, 3] and sorted(centroids.values()) == [centroids[i] for i in range(4)]
    for r in found:
        near = min(range(4), key=lambda i: (r["x1"] - centroids[i][0]) ** 2 + (r["x2"] - centroids[i][1]) ** 2)
        assert near == r["cluster"]
    for i, (c1, _) in centroids.items():
        members = [r["x1"] for r in found if r["cluster"] == i]
        assert abs(sum(members) / len(members) - c1) < 1e-6


def test_sample_does_not_depend_on_partitions(spark, sf_tiny):
    silver = silver_of(spark, sf_tiny)
    first = sorted(map(str, analytics.audit_sample(silver.repartition(2), n=3).collect()))
    second = sorted(map(str, analytics.audit_sample(silver.repartition(7, "matricula"), n=3).collect()))
    assert first == second
    assert first != sorted(map(str, analytics.audit_sample(silver, n=3, seed=1).collect()))
    strata = silver.groupBy("nome_municipio", "ano_mes").agg(F.least(F.count("*"), F.lit(3)).alias("n"))
    assert len(first) == strata.agg(F.sum("n")).first()[0]


def test_forecast_uses_all_months_and_one_next_month(spark):
    def month(town, ano_mes, amount):
        return row(nome_municipio=town, ano_mes=ano_mes, valor_vantagem=amount)

    # The trend of town A shows in its first months only; town B falls to nothing and ends early.
    rows = [month("A", f"{2024 + m // 12}{m % 12 + 1:02d}", "200,00" if m >= 6 else "100,00") for m in range(20)]
    rows += [month("B", f"2024{m:02d}", f"{1000 - 300 * m},00") for m in range(1, 4)]
    found = {r["nome_municipio"]: r for r in models.period_total_forecast(_silver(spark, rows)).collect()}
    assert {r["forecast_ano_mes"] for r in found.values()} == {"202509"}
    assert found["A"]["forecast_total_cents"] > 20_000 and found["A"]["months_used"] == 20
    assert found["B"]["forecast_total_cents"] == 0


def test_anomaly_against_own_history(spark):
    # Made-up registration 1 always gets about 100; once it gets what others usually get.
    def paid(matricula, amount):
        return row(matricula=matricula, valor_vantagem=f"{amount},00", codigo_unidade_gestora="000001")

    rows = [paid("1", 100 + i) for i in range(9)] + [paid("1", 5000)] + [paid(str(k), 4900 + 10 * k) for k in range(2, 40)]
    found = models.amount_anomaly_scores(_silver(spark, rows)).where("valor_vantagem_cents = 500000").collect()
    scores = max(found, key=lambda r: r["history_score"] or 0)
    assert scores["history_score"] > 100 > 3 > scores["unit_score"] and scores["anomaly_score"] == scores["history_score"]


def test_position_codes_of_held_out_labels(spark, sf_small):
    coded = silver_of(spark, sf_small).select("descricao_cargo_limpa", "codigo_cargo").where("codigo_cargo IS NOT NULL")
    # Spellings with small letters lose their codes; the capitals teach most of them.
    held = F.col("descricao_cargo_limpa") != F.upper("descricao_cargo_limpa")
    known = coded.where(~held)
    hidden = coded.where(held).join(known.select("codigo_cargo").distinct(), "codigo_cargo", "left_semi").distinct()
    unlabelled = hidden.select("descricao_cargo_limpa", F.lit(None).cast("string").alias("codigo_cargo"))
    found = models.infer_position_codes(known.union(unlabelled)).join(hidden, "descricao_cargo_limpa")
    right = found.agg(F.avg((F.coalesce("proposed_codigo_cargo", F.lit("")) == F.col("codigo_cargo")).cast("int")), F.count("*")).first()
    assert right[1] >= 10 and right[0] >= 0.9, right


def test_unlike_labels_keep_a_null_proposal(spark):
    rows = [row(descricao_cargo=label) for label in ("00000001 - PROFESSOR I", "00000002 - PROFESSOR II", "PROF. II", "ASTRONAUTA")]
    found = {r[0]: r["proposed_codigo_cargo"] for r in models.infer_position_codes(_silver(spark, rows)).collect()}
    assert found == {"PROF. II": "00000002", "ASTRONAUTA": None}
