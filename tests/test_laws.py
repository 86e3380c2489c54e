"""Queries without exact reference SQL, checked against brute force or their laws."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folhaflow.functions.formatting import ptbr_integer, ptbr_money
from folhaflow.plans import analytics, profiling, semantic
from folhaflow.plans.common import silver_of
from folhaflow.sources import reports as report_docs


@pytest.fixture(scope="module")
def silver_rows(spark, sf_small):
    cols = ["nome_municipio", "ano_mes", "matricula", "codigo_unidade_gestora", "valor_vantagem_cents", "codigo_cargo"]
    return [r.asDict() for r in silver_of(spark, sf_small).select(*cols).collect()]


def test_approx_distinct_within_bound(spark, sf_small, silver_rows):
    exact = defaultdict(set)
    for r in silver_rows:
        exact[r["ano_mes"]]
        if r["matricula"] is not None:
            exact[r["ano_mes"]].add(r["matricula"])
    got = {r["ano_mes"]: r["approx_matriculas"] for r in analytics.approx_distinct_matriculas(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        assert abs(got[k] - len(s)) <= 0.05 * len(s)


def test_approx_median_rank_bounds(spark, sf_small, silver_rows):
    values = defaultdict(list)
    for r in silver_rows:
        if r["nome_municipio"] is not None and r["valor_vantagem_cents"] is not None:
            values[r["nome_municipio"]].append(r["valor_vantagem_cents"])
    for r in analytics.approx_median_by_municipio(spark, sf_small).collect():
        vals = sorted(values[r["nome_municipio"]])
        n = len(vals)
        assert r["n"] == n
        lo = max(1, math.floor(0.49 * n))
        hi = min(n, math.ceil(0.51 * n))
        assert r["approx_median_cents"] in vals[lo - 1 : hi]


def test_approx_top_cargos_heavy_hitters(spark, sf_small, silver_rows):
    counts = defaultdict(int)
    for r in silver_rows:
        if r["codigo_cargo"] is not None:
            counts[r["codigo_cargo"]] += 1
    n = len(silver_rows)
    got = {r["codigo_cargo"]: r["approx_rows"] for r in analytics.approx_top_cargos(spark, sf_small).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def test_audit_sample_laws(spark, sf_small, silver_rows):
    sizes = defaultdict(int)
    for r in silver_rows:
        sizes[(r["nome_municipio"], r["ano_mes"])] += 1
    first = analytics.audit_sample(spark, sf_small).collect()
    again = analytics.audit_sample(spark, sf_small).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    got = defaultdict(int)
    for r in first:
        got[(r["nome_municipio"], r["ano_mes"])] += 1
    assert got == {k: min(20, c) for k, c in sizes.items()}


def test_unit_components_match_union_find(spark, sf_small, silver_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_reg = defaultdict(set)
    for r in silver_rows:
        u, m = r["codigo_unidade_gestora"], r["matricula"]
        if u is not None and m is not None:
            parent.setdefault(u, u)
            by_reg[m].add(u)
    for units in by_reg.values():
        units = sorted(units)
        for u in units[1:]:
            a, b = find(units[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    expected = {u: (min(ms), len(ms)) for ms in members.values() for u in ms}
    got = {r[0]: (r[1], r[2]) for r in analytics.unit_transfer_components(spark, sf_small).collect()}
    assert got == expected


def test_unit_clusters_laws(spark, sf_small):
    rows = analytics.unit_profile_clusters(spark, sf_small).collect()
    clusters = defaultdict(list)
    for r in rows:
        clusters[r["cluster"]].append(r)
    assert sorted(clusters) == list(range(len(clusters))) and len(clusters) <= 4
    cents = {c: (rs[0]["centroid_x1"], rs[0]["centroid_x2"]) for c, rs in clusters.items()}
    for c, rs in clusters.items():
        assert abs(sum(r["x1"] for r in rs) / len(rs) - cents[c][0]) < 1e-6
        assert abs(sum(r["x2"] for r in rs) / len(rs) - cents[c][1]) < 1e-6
    assert [cents[c][0] for c in sorted(cents)] == sorted(cents[c][0] for c in cents)
    for r in rows:
        d = [(r["x1"] - cents[c][0]) ** 2 + (r["x2"] - cents[c][1]) ** 2 for c in sorted(cents)]
        assert d[r["cluster"]] <= min(d) + 1e-9


def test_ptbr_formatting(spark):
    df = spark.createDataFrame(
        [(267189, Decimal("7690.31")), (5, Decimal("-1234.50")), (1234567, None)], "n long, v decimal(38,2)"
    )
    got = [tuple(r) for r in df.select(ptbr_integer("n"), ptbr_money("v")).collect()]
    assert got == [("267.189", "R$ 7.690,31"), ("5", "R$ -1.234,50"), ("1.234.567", "-")]


def test_format_report_and_export_round_trip(spark, sf_small):
    overview = semantic.vw_overview(spark, sf_small).first()
    text = semantic.format_report(spark, sf_small).first()
    assert text["registros"].replace(".", "") == str(overview["quantidade_registros"])
    total = text["valor_total"].removeprefix("R$ ").replace(".", "").replace(",", ".")
    assert Decimal(total) == overview["valor_vantagem_total"]
    exported = semantic.ptbr_csv_export(spark, sf_small).collect()
    view = semantic.vw_municipios(spark, sf_small).collect()
    assert len(exported) == len(view)
    by_name = {r["nome_municipio"]: r for r in view}
    for r in exported:
        v = by_name[r["nome_municipio"]]
        assert int(r["quantidade_registros"].replace(".", "")) == v["quantidade_registros"]


def test_report_documents(spark):
    # Made-up stored report documents: valid, truncated, no check groups, no status.
    docs = [
        (1, "p1", '{"generated_at": "2024-02-21 13:05:29", "row_count": 5, "overall_status": "error",'
                  ' "error_checks": {"a": false, "b": true}, "warning_checks": {"w": false}, "x": 1}'),
        (2, "p2", '{"generated_at": "2024-02-21T13:05:29+00:00", "row_count": 3'),
        (3, "p3", '{"generated_at": "2024-03-01T00:00:00Z", "error_checks": {}, "checks": {"c": true}}'),
    ]
    df = spark.createDataFrame(
        [(i, p, None, d) for i, p, d in docs], "report_id long, report_path string, written_at timestamp, document string"
    ).withColumn("written_at", F.to_timestamp(F.lit("2024-03-02 00:00:00")) + F.expr("make_interval(0,0,0,0,0,0,report_id)"))
    typed, quarantine = report_docs.report_json_load(df)
    rows = {r["report_id"]: r for r in typed.collect()}
    assert rows[1]["parse_ok"] and rows[1]["row_count"] == 5
    assert str(rows[1]["generated_at"]) == "2024-02-21 13:05:29"
    assert not rows[2]["parse_ok"] and rows[2]["row_count"] is None
    assert rows[3]["error_checks"] == {} and rows[3]["overall_status"] is None
    assert [r["report_id"] for r in quarantine.collect()] == [2]
    checks = sorted(tuple(r) for r in report_docs.check_rows(df).collect())
    assert checks == [(1, "a", "error", False), (1, "b", "error", True), (1, "w", "warning", False), (3, "c", "unknown", True)]
    latest = report_docs.latest_report(df).first()
    assert latest["report_id"] == 3 and latest["overall_status"] is None
    missing = report_docs.latest_report(df.where("report_id = 2")).first()
    assert missing["overall_status"] == "missing" and missing["report_id"] is None


def test_quality_report_matches_profiles(spark, sf_small):
    report = profiling.quality_report(spark, sf_small).first()
    keys = {r["key_name"]: tuple(r)[1:] for r in profiling.candidate_key_profile(spark, sf_small).collect()}
    assert {k: tuple(v) for k, v in report["candidate_keys"].items()} == keys
    groups = profiling.duplicate_row_groups(spark, sf_small).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert report["duplicate_full_rows"] == groups
    assert sum(report["valor_vantagem_formats"].values()) == report["row_count"]
