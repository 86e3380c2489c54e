"""Analytics jobs over a folder of received payroll rows (Silver-based)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folhaflow.operators import analytics, models
from folhaflow.plans.common import receipt_slices, silver_of, with_silver
from folhaflow.runtime import scratch_path

# As-of date of the published tenure report.
TENURE_AS_OF = date(2026, 3, 1)


def monthly_growth_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_growth_municipio(silver_of(spark, data_dir))


def top_unidades_per_municipio(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return analytics.top_unidades_per_municipio(silver_of(spark, data_dir), k)


def rollup_municipio_unidade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rollup_municipio_unidade(silver_of(spark, data_dir))


def cargo_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cargo_pay_quantiles(silver_of(spark, data_dir))


def tenure_bands(spark: SparkSession, data_dir: str, as_of: date = TENURE_AS_OF) -> DataFrame:
    return analytics.tenure_bands(silver_of(spark, data_dir), as_of)


def hire_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hire_cohorts(silver_of(spark, data_dir))


def joiners_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.joiners_leavers(silver_of(spark, data_dir))


def matricula_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.matricula_month_totals(silver_of(spark, data_dir))


def unit_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unit_reporting_gaps(silver_of(spark, data_dir))


def amount_outliers_by_cargo(spark: SparkSession, data_dir: str, t: float = 10.0) -> DataFrame:
    return analytics.amount_outliers_by_cargo(silver_of(spark, data_dir), t)


def amount_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.amount_concentration(silver_of(spark, data_dir))


def approx_distinct_matriculas(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_matriculas(silver_of(spark, data_dir))


def approx_median_by_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_median_by_municipio(silver_of(spark, data_dir))


def approx_top_cargos(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_cargos(silver_of(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    return analytics.audit_sample(silver_of(spark, data_dir), n, seed)


def unit_transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unit_transfer_components(silver_of(spark, data_dir))


def dim_unidade_history(
    spark: SparkSession, data_dir: str, batches: int = 4, state_dir: str | None = None
) -> DataFrame:
    """Unit history kept by adding the received rows in receipt order, ``batches`` slices.

    Each slice adds its own counts to the stored history; the final table
    equals the history of all rows.
    """
    silver = silver_of(spark, data_dir, keep=("received_at",))
    root = state_dir or scratch_path(spark, "unit_history")
    for i, batch in enumerate(receipt_slices(silver, batches)):
        analytics.merge_unit_history(batch, root, str(i))
    return spark.read.parquet(f"{root}/history")


def unit_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return models.kmeans_fixed_point(models.unit_features(silver_of(spark, data_dir)), k)


def cargo_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cargo_label_clusters(silver_of(spark, data_dir))


def infer_position_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.infer_position_codes(silver_of(spark, data_dir))


def amount_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.amount_anomaly_scores(silver_of(spark, data_dir))


def period_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.period_total_forecast(silver_of(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_GROWTH_MUNICIPIO_SQL = with_silver("""
, m AS (SELECT nome_municipio, ano_mes, competencia_date, COUNT(*) AS "rows",
               CAST(coalesce(SUM(valor_vantagem_cents), 0) AS BIGINT) AS total_cents
        FROM silver WHERE nome_municipio IS NOT NULL AND competencia_date IS NOT NULL GROUP BY ALL)
SELECT a.nome_municipio, a.ano_mes, a."rows", a.total_cents, b.total_cents AS prev_total_cents,
       a.total_cents - b.total_cents AS change_cents,
       CASE WHEN b.total_cents <> 0 THEN CAST(a.total_cents - b.total_cents AS DOUBLE) / b.total_cents END AS growth
FROM m a LEFT JOIN m b ON a.nome_municipio = b.nome_municipio
  AND b.competencia_date = a.competencia_date - INTERVAL 1 MONTH""")

TOP_UNIDADES_PER_MUNICIPIO_SQL = with_silver("""
, u AS (SELECT nome_municipio, codigo_unidade_gestora, COUNT(*) AS "rows",
               CAST(coalesce(SUM(valor_vantagem_cents), 0) AS BIGINT) AS total_cents
        FROM silver WHERE nome_municipio IS NOT NULL AND codigo_unidade_gestora IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY nome_municipio ORDER BY total_cents DESC, codigo_unidade_gestora)
              AS INTEGER) AS rank FROM u)
SELECT nome_municipio, rank, codigo_unidade_gestora, "rows", total_cents FROM r WHERE rank <= 3""")

ROLLUP_MUNICIPIO_UNIDADE_SQL = with_silver("""
SELECT 'unit' AS level, nome_municipio, codigo_unidade_gestora, COUNT(*) AS "rows",
       CAST(coalesce(SUM(valor_vantagem_cents), 0) AS BIGINT) AS total_cents, COUNT(DISTINCT matricula) AS matriculas
FROM silver GROUP BY nome_municipio, codigo_unidade_gestora
UNION ALL
SELECT 'municipality', nome_municipio, NULL, COUNT(*), CAST(coalesce(SUM(valor_vantagem_cents), 0) AS BIGINT),
       COUNT(DISTINCT matricula)
FROM silver GROUP BY nome_municipio
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*), CAST(coalesce(SUM(valor_vantagem_cents), 0) AS BIGINT), COUNT(DISTINCT matricula)
FROM silver""")

CARGO_PAY_QUANTILES_SQL = with_silver("""
, r AS (SELECT tipo_cargo, valor_vantagem_cents AS v,
               ROW_NUMBER() OVER (PARTITION BY tipo_cargo ORDER BY valor_vantagem_cents) AS i,
               COUNT(*) OVER (PARTITION BY tipo_cargo) AS n
        FROM silver WHERE tipo_cargo IS NOT NULL AND valor_vantagem_cents IS NOT NULL)
SELECT tipo_cargo, MAX(n) AS n,
       MIN(v) FILTER (WHERE i >= CEIL(0.25 * n)) AS p25,
       MIN(v) FILTER (WHERE i >= CEIL(0.5 * n)) AS p50,
       MIN(v) FILTER (WHERE i >= CEIL(0.75 * n)) AS p75,
       MIN(v) FILTER (WHERE i >= CEIL(0.9 * n)) AS p90
FROM r GROUP BY tipo_cargo""")

TENURE_BANDS_SQL = with_silver("""
, t AS (SELECT tipo_cargo, matricula, data_admissao_date AS d,
               date_diff('year', data_admissao_date, DATE '2026-03-01')
                 - CASE WHEN (month(data_admissao_date), day(data_admissao_date)) > (3, 1)
                             AND NOT (month(data_admissao_date) = 2 AND day(data_admissao_date) = 29) THEN 1
                        ELSE 0 END AS y
        FROM silver)
SELECT tipo_cargo,
       CASE WHEN d IS NULL THEN 'unknown' WHEN d > DATE '2026-03-01' THEN 'future' WHEN y < 1 THEN '<1'
            WHEN y < 5 THEN '1-4' WHEN y < 10 THEN '5-9' WHEN y < 20 THEN '10-19' ELSE '20+' END AS band,
       COUNT(*) AS "rows", COUNT(DISTINCT matricula) AS matriculas
FROM t GROUP BY ALL""")

HIRE_COHORTS_SQL = with_silver("""
SELECT CAST(year(data_admissao_date) AS INTEGER) AS hire_year, ano_mes, COUNT(DISTINCT matricula) AS matriculas
FROM silver WHERE matricula IS NOT NULL AND data_admissao_date IS NOT NULL AND ano_mes IS NOT NULL
GROUP BY ALL""")

JOINERS_LEAVERS_SQL = with_silver("""
, p AS (SELECT DISTINCT nome_municipio AS m, competencia_date AS t, matricula AS r FROM silver
        WHERE nome_municipio IS NOT NULL AND matricula IS NOT NULL AND competencia_date IS NOT NULL),
g AS (SELECT DISTINCT m, t FROM p)
SELECT g.m AS nome_municipio, strftime(g.t, '%Y%m') AS ano_mes,
       (SELECT COUNT(*) FROM p WHERE p.m = g.m AND p.t = g.t) AS present,
       (SELECT COUNT(*) FROM p WHERE p.m = g.m AND p.t = g.t AND p.r NOT IN
          (SELECT q.r FROM p q WHERE q.m = g.m AND q.t = g.t - INTERVAL 1 MONTH)) AS joiners,
       (SELECT COUNT(*) FROM p q WHERE q.m = g.m AND q.t = g.t - INTERVAL 1 MONTH AND q.r NOT IN
          (SELECT p.r FROM p WHERE p.m = g.m AND p.t = g.t)) AS leavers
FROM g""")

MATRICULA_MONTH_TOTALS_SQL = with_silver("""
SELECT matricula, ano_mes, COUNT(*) AS entries, CAST(SUM(valor_vantagem_cents) AS BIGINT) AS total_cents,
       COUNT(DISTINCT codigo_unidade_gestora) AS units
FROM silver WHERE matricula IS NOT NULL AND ano_mes IS NOT NULL GROUP BY ALL""")

UNIT_REPORTING_GAPS_SQL = with_silver("""
, m AS (SELECT DISTINCT codigo_unidade_gestora AS u, competencia_date AS d FROM silver
        WHERE codigo_unidade_gestora IS NOT NULL AND competencia_date IS NOT NULL),
s AS (SELECT u, MIN(d) AS a, MAX(d) AS b FROM m GROUP BY u),
e AS (SELECT u, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS d FROM s)
SELECT e.u AS codigo_unidade_gestora, e.d AS missing_month FROM e ANTI JOIN m USING (u, d)""")

AMOUNT_OUTLIERS_BY_CARGO_SQL = with_silver("""
, r AS (SELECT _row_hash, codigo_cargo, ano_mes, valor_vantagem_cents FROM silver
        WHERE codigo_cargo IS NOT NULL AND valor_vantagem_cents IS NOT NULL),
med AS (SELECT codigo_cargo, list_sort(list(valor_vantagem_cents))[CAST(CEIL(COUNT(*) / 2) AS BIGINT)] AS median_cents
        FROM r GROUP BY codigo_cargo),
dev AS (SELECT r.*, med.median_cents, abs(r.valor_vantagem_cents - med.median_cents) AS dv FROM r JOIN med USING (codigo_cargo)),
mad AS (SELECT codigo_cargo, list_sort(list(dv))[CAST(CEIL(COUNT(*) / 2) AS BIGINT)] AS mad_cents FROM dev GROUP BY codigo_cargo)
SELECT _row_hash, codigo_cargo, ano_mes, valor_vantagem_cents, CAST(median_cents AS BIGINT) AS median_cents,
       CAST(mad_cents AS BIGINT) AS mad_cents
FROM dev JOIN mad USING (codigo_cargo)
WHERE mad_cents > 0 AND valor_vantagem_cents > median_cents + 10 * mad_cents""")

# Brute force over all ordered pairs, straight from the definition.
AMOUNT_CONCENTRATION_SQL = with_silver("""
, x AS (SELECT nome_municipio AS m, ano_mes AS t, matricula AS r, SUM(valor_vantagem_cents) AS x FROM silver
        WHERE nome_municipio IS NOT NULL AND ano_mes IS NOT NULL AND matricula IS NOT NULL
          AND valor_vantagem_cents IS NOT NULL
        GROUP BY ALL HAVING SUM(valor_vantagem_cents) > 0),
g AS (SELECT m, t, COUNT(*) AS n, AVG(x) AS mean FROM x GROUP BY m, t),
p AS (SELECT a.m, a.t, SUM(abs(a.x - b.x)) AS s FROM x a JOIN x b ON a.m = b.m AND a.t = b.t GROUP BY a.m, a.t)
SELECT g.m AS nome_municipio, g.t AS ano_mes, g.n AS registrations,
       CAST(p.s AS DOUBLE) / (2 * g.n * g.n * g.mean) AS gini
FROM g JOIN p USING (m, t)""")

APPROX_TOP_CARGOS_SQL = with_silver("""
SELECT codigo_cargo, CAST(COUNT(*) AS DOUBLE) AS approx_rows FROM silver
WHERE codigo_cargo IS NOT NULL GROUP BY codigo_cargo
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM silver)""")

DIM_UNIDADE_HISTORY_SQL = with_silver("""
, c AS (SELECT codigo_unidade_gestora AS u, competencia_date AS d, descricao_unidade_gestora AS de, nome_municipio AS mu,
               COUNT(*) AS n FROM silver
        WHERE codigo_unidade_gestora IS NOT NULL AND competencia_date IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY u, d ORDER BY n DESC, de NULLS LAST, mu NULLS LAST) AS k FROM c)
        WHERE k = 1),
ch AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY u ORDER BY d) = 1
                 OR NOT (de IS NOT DISTINCT FROM LAG(de) OVER (PARTITION BY u ORDER BY d)
                         AND mu IS NOT DISTINCT FROM LAG(mu) OVER (PARTITION BY u ORDER BY d)) AS s FROM top),
v AS (SELECT u, d, de, mu, LEAD(d) OVER (PARTITION BY u ORDER BY d) AS nx FROM ch WHERE s)
SELECT u AS codigo_unidade_gestora, d AS valid_from, de AS descricao_unidade_gestora, mu AS nome_municipio,
       nx AS valid_to, nx IS NULL AS is_current FROM v""")
