"""Jobs that follow registrations over the months of the received rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folhaflow.operators import movements
from folhaflow.plans.common import silver_of, with_silver


def trailing_year_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.trailing_year_municipio(silver_of(spark, data_dir))


def payroll_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.payroll_change_bridge(silver_of(spark, data_dir))


def matricula_identity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.matricula_identity_profile(silver_of(spark, data_dir))


TRAILING_YEAR_MUNICIPIO_SQL = with_silver("""
, dated AS (SELECT * FROM silver WHERE nome_municipio IS NOT NULL AND competencia_date IS NOT NULL),
ends AS (SELECT DISTINCT nome_municipio, ano_mes, competencia_date AS last FROM dated),
seen AS (SELECT nome_municipio, competencia_date, matricula, SUM(valor_vantagem_cents) AS cents FROM dated GROUP BY ALL)
SELECT e.nome_municipio, e.ano_mes, COUNT(DISTINCT s.competencia_date) AS months_reported,
       COUNT(DISTINCT s.matricula) AS matriculas_distintas, CAST(COALESCE(SUM(s.cents), 0) AS BIGINT) AS total_cents
FROM ends e JOIN seen s ON s.nome_municipio = e.nome_municipio
  AND s.competencia_date BETWEEN e.last - INTERVAL 11 MONTH AND e.last
GROUP BY e.nome_municipio, e.ano_mes""")

PAYROLL_CHANGE_BRIDGE_SQL = with_silver("""
, monthly AS (SELECT nome_municipio, competencia_date AS m, matricula, COALESCE(SUM(valor_vantagem_cents), 0) AS cents
              FROM silver WHERE nome_municipio IS NOT NULL AND competencia_date IS NOT NULL GROUP BY ALL),
totals AS (SELECT nome_municipio, m, SUM(cents) AS cents FROM monthly GROUP BY ALL),
pairs AS (SELECT t.nome_municipio, t.m, p.cents AS prev_total, t.cents AS total
          FROM totals t JOIN totals p ON p.nome_municipio = t.nome_municipio AND p.m = t.m - INTERVAL 1 MONTH),
moved AS (SELECT COALESCE(a.nome_municipio, b.nome_municipio) AS nome_municipio, COALESCE(a.m, b.m) AS m,
                 COALESCE(a.matricula, b.matricula) AS matricula, a.cents AS now, b.cents AS before
          FROM monthly a FULL JOIN (SELECT nome_municipio, CAST(m + INTERVAL 1 MONTH AS DATE) AS m, matricula, cents FROM monthly) b
            ON a.nome_municipio = b.nome_municipio AND a.m = b.m AND a.matricula IS NOT DISTINCT FROM b.matricula)
SELECT nome_municipio, strftime(m, '%Y%m') AS ano_mes, CAST(ANY_VALUE(prev_total) AS BIGINT) AS prev_total_cents,
       CAST(COALESCE(SUM(now) FILTER (matricula IS NOT NULL AND before IS NULL), 0) AS BIGINT) AS joined_cents,
       CAST(COALESCE(SUM(-before) FILTER (matricula IS NOT NULL AND now IS NULL), 0) AS BIGINT) AS left_cents,
       CAST(COALESCE(SUM(now - before) FILTER (matricula IS NOT NULL), 0) AS BIGINT) AS changed_cents,
       CAST(COALESCE(SUM(COALESCE(now, 0) - COALESCE(before, 0)) FILTER (matricula IS NULL), 0) AS BIGINT) AS unidentified_cents,
       CAST(ANY_VALUE(total) AS BIGINT) AS total_cents
FROM pairs JOIN moved USING (nome_municipio, m)
GROUP BY nome_municipio, m""")

MATRICULA_IDENTITY_PROFILE_SQL = with_silver("""
, pairs AS (SELECT 'matricula_unidades' AS finding, matricula AS i, codigo_unidade_gestora AS v FROM silver
            UNION ALL SELECT 'matricula_nomes', matricula, nome_servidor FROM silver
            UNION ALL SELECT 'nome_matriculas', nome_servidor, matricula FROM silver)
SELECT finding, COUNT(n) AS identifiers, COUNT(*) FILTER (n > 1) AS with_several, COALESCE(MAX(n), 0) AS max_values
FROM (SELECT finding, i, NULLIF(COUNT(DISTINCT CASE WHEN i IS NOT NULL THEN v END), 0) AS n FROM pairs GROUP BY finding, i)
GROUP BY finding""")
