"""Public row release and period revisions against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

from folhaflow.plans import profiling
from folhaflow.plans.common import silver_of


def month(time):
    return time.year * 12 + time.month - 1


def test_release_matches_brute_force(spark, sf_tiny, scratch_dir):
    keys = ["ano_mes", "nome_municipio", "tipo_cargo", "codigo_cargo"]
    rows = silver_of(spark, sf_tiny).select(*keys, "matricula", "valor_vantagem_cents").collect()
    left, expected = [r for r in rows if r["matricula"] is not None], Counter()
    for detail, kept in enumerate(((0, 1, 2, 3), (0, 1, 2), (0, 2)), 1):
        groups = defaultdict(list)
        for r in left:
            groups[tuple(r[i] if i in kept else None for i in range(4))].append(r)
        left = []
        for group, members in groups.items():
            if len({r["matricula"] for r in members}) >= 5:
                expected.update((*group, r["valor_vantagem_cents"], detail) for r in members)
            else:
                left += members
    released = profiling.public_row_release(spark, sf_tiny, output_dir=scratch_dir)
    assert Counter(map(tuple, released.collect())) == expected
    summary = spark.read.json(f"{scratch_dir}/summary").first()
    assert summary["released"] + summary["withheld"] == len(rows)


def test_revisions_match_brute_force(spark, sf_tiny):
    columns = ["_source_file", "received_at", "ano_mes", "competencia_date", "valor_vantagem_cents"]
    rows = silver_of(spark, sf_tiny, keep=("received_at",)).select(*columns).collect()
    deliveries = defaultdict(set)
    for r in rows:
        deliveries[r[0]].add(r[1])
    expected, previous = {}, {}
    for m in range(min(month(r[1]) for r in rows), max(month(r[1]) for r in rows) + 1):
        known = {f: max((t for t in times if month(t) <= m), default=None) for f, times in deliveries.items()}
        totals = {a: [0, 0] for a in previous}
        for f, t, ano_mes, date, cents in rows:
            if date is not None and known[f] == t:
                total = totals.setdefault(ano_mes, [0, 0])
                total[0] += 1
                total[1] += cents or 0
        for a, (n, cents) in totals.items():
            expected[a, m] = (n, cents, cents - previous[a] if a in previous else None)
            previous[a] = cents
    found = {
        (r["ano_mes"], month(r["known_month"])): (r["rows"], r["total_cents"], r["revision_cents"])
        for r in profiling.period_total_revisions(spark, sf_tiny).collect()
    }
    assert found == expected
