"""Gold and semantic jobs over a folder of received payroll rows.

Each job takes a session and the folder holding ``payroll_rows.parquet`` and
returns a lazy DataFrame. Within one refresh a surrogate key stands for exactly
one natural tuple, so marts and views group Silver's natural attributes
directly: the same numbers as grouping the fact by key and joining the
dimension, without building keys or joining. Only the dimension jobs (and
the Gold load) compute keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators import reports, star, views
from folhaflow.plans.common import silver_of, star_of, with_silver
from folhaflow.runtime import scratch_path


def dim_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality dimension with dense keys in code-point order, NULL last."""
    return star_of(spark, data_dir).dim("dim_municipio")


def dim_unidade_gestora(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim("dim_unidade_gestora")


def dim_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim("dim_cargo")


def dim_matricula(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir).dim("dim_matricula")


def mart_vantagens_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.mart_vantagens_municipio(silver_of(spark, data_dir))


def mart_vantagens_unidade(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.mart_vantagens_unidade(silver_of(spark, data_dir))


def mart_vantagens_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.mart_vantagens_cargo(silver_of(spark, data_dir))


def vw_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_overview(silver_of(spark, data_dir))


def vw_municipios(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_municipios(silver_of(spark, data_dir))


def vw_unidades_gestoras(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_unidades_gestoras(silver_of(spark, data_dir))


def vw_cargos(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_cargos(silver_of(spark, data_dir))


def vw_evolucao_mensal(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_evolucao_mensal(silver_of(spark, data_dir))


def top_municipios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 municipalities with the highest total; the chart uses the first 15."""
    return reports.top_municipios(vw_municipios(spark, data_dir), 30)


def top_unidades(spark: SparkSession, data_dir: str, municipio: str | None = None) -> DataFrame:
    return reports.top_unidades(vw_unidades_gestoras(spark, data_dir), municipio, 50)


def municipio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.municipio_values(vw_unidades_gestoras(spark, data_dir))


def top_cargos(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cargos(vw_cargos(spark, data_dir), 50)


def totals_by_tipo_cargo(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.totals_by_tipo_cargo(vw_cargos(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.format_overview(vw_overview(spark, data_dir))


def small_cell_suppression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Monthly measures by municipality and position type; cells under k registrations hidden."""
    cells = views.metric_query(
        silver_of(spark, data_dir), views.VIEW_MEASURES, ["ano_mes", "nome_municipio", "tipo_cargo"]
    )
    hidden = F.col("matriculas_distintas") < k
    return cells.select(
        "ano_mes",
        "nome_municipio",
        "tipo_cargo",
        hidden.alias("suppressed"),
        *[F.when(~hidden, F.col(c)).alias(c) for c in views.VIEW_MEASURES],
    )


def ptbr_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the municipality view as one pt-BR ';' CSV file; return its rows read back."""
    target = output_dir or scratch_path(spark, "ptbr_export")
    reports.write_semicolon_csv(reports.ptbr_municipios(vw_municipios(spark, data_dir)), target)
    schema = "nome_municipio string, quantidade_registros string, matriculas_distintas string, " \
        "valor_vantagem_total string, valor_vantagem_medio string"
    return spark.read.schema(schema).csv(target, sep=";", header=True, nullValue="")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The star in DuckDB: dimensions numbered by ROW_NUMBER over the sorted
# distinct tuples, and the fact matched with IS NOT DISTINCT FROM.
STAR_CTE_SQL = """,
dim_municipio AS (
  SELECT ROW_NUMBER() OVER (ORDER BY nome_municipio NULLS LAST) AS municipio_key, nome_municipio
  FROM (SELECT DISTINCT nome_municipio FROM silver)),
dim_unidade_gestora AS (
  SELECT ROW_NUMBER() OVER (ORDER BY codigo_unidade_gestora NULLS LAST, descricao_unidade_gestora NULLS LAST,
                            nome_municipio NULLS LAST) AS unidade_gestora_key,
         codigo_unidade_gestora, descricao_unidade_gestora, nome_municipio
  FROM (SELECT DISTINCT codigo_unidade_gestora, descricao_unidade_gestora, nome_municipio FROM silver)),
dim_cargo AS (
  SELECT ROW_NUMBER() OVER (ORDER BY codigo_cargo NULLS LAST, descricao_cargo_limpa NULLS LAST,
                            descricao_cargo NULLS LAST, tipo_cargo NULLS LAST) AS cargo_key,
         codigo_cargo, descricao_cargo_limpa, descricao_cargo, tipo_cargo
  FROM (SELECT DISTINCT codigo_cargo, descricao_cargo_limpa, descricao_cargo, tipo_cargo FROM silver)),
dim_matricula AS (
  SELECT ROW_NUMBER() OVER (ORDER BY matricula NULLS LAST) AS matricula_key, matricula
  FROM (SELECT DISTINCT matricula FROM silver)),
fct_vantagens AS (
  SELECT s.ano_mes, s.competencia_date, dmat.matricula_key, dm.municipio_key, du.unidade_gestora_key, dc.cargo_key,
         s.tipo_cargo, s.data_admissao_date, s.valor_vantagem_decimal, s.valor_vantagem_cents, s._row_hash
  FROM silver s
  LEFT JOIN dim_municipio dm ON s.nome_municipio IS NOT DISTINCT FROM dm.nome_municipio
  LEFT JOIN dim_unidade_gestora du ON s.codigo_unidade_gestora IS NOT DISTINCT FROM du.codigo_unidade_gestora
    AND s.descricao_unidade_gestora IS NOT DISTINCT FROM du.descricao_unidade_gestora
    AND s.nome_municipio IS NOT DISTINCT FROM du.nome_municipio
  LEFT JOIN dim_cargo dc ON s.codigo_cargo IS NOT DISTINCT FROM dc.codigo_cargo
    AND s.descricao_cargo_limpa IS NOT DISTINCT FROM dc.descricao_cargo_limpa
    AND s.descricao_cargo IS NOT DISTINCT FROM dc.descricao_cargo
    AND s.tipo_cargo IS NOT DISTINCT FROM dc.tipo_cargo
  LEFT JOIN dim_matricula dmat ON s.matricula IS NOT DISTINCT FROM dmat.matricula)
"""


def with_star(select_sql: str) -> str:
    silver = with_silver("")
    return f"{silver.rstrip()}{STAR_CTE_SQL}{select_sql.strip()}"


_VIEW_MEASURES_SQL = """
  COUNT(*) AS quantidade_registros,
  COUNT(DISTINCT f.matricula_key) AS matriculas_distintas,
  CAST(SUM(CAST(f.valor_vantagem_decimal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS valor_vantagem_total,
  CAST(SUM(CAST(f.valor_vantagem_decimal AS DECIMAL(18,2))) AS DOUBLE)
    / COUNT(f.valor_vantagem_decimal) AS valor_vantagem_medio"""

DIM_MUNICIPIO_SQL = with_star("SELECT * FROM dim_municipio")
DIM_UNIDADE_GESTORA_SQL = with_star("SELECT * FROM dim_unidade_gestora")
DIM_CARGO_SQL = with_star("SELECT * FROM dim_cargo")
DIM_MATRICULA_SQL = with_star("SELECT * FROM dim_matricula")

MART_VANTAGENS_MUNICIPIO_SQL = with_star("""
SELECT f.ano_mes, d.nome_municipio, COUNT(*) AS quantidade_registros,
       CAST(coalesce(SUM(f.valor_vantagem_cents), 0) AS BIGINT) AS valor_vantagem_cents,
       COUNT(DISTINCT f.matricula_key) AS matriculas_distintas
FROM fct_vantagens f JOIN dim_municipio d USING (municipio_key)
WHERE f.ano_mes IS NOT NULL AND d.nome_municipio IS NOT NULL
GROUP BY f.ano_mes, d.nome_municipio""")

MART_VANTAGENS_UNIDADE_SQL = with_star("""
SELECT f.ano_mes, d.nome_municipio, d.codigo_unidade_gestora, d.descricao_unidade_gestora,
       COUNT(*) AS quantidade_registros,
       CAST(coalesce(SUM(f.valor_vantagem_cents), 0) AS BIGINT) AS valor_vantagem_cents,
       COUNT(DISTINCT f.matricula_key) AS matriculas_distintas
FROM fct_vantagens f JOIN dim_unidade_gestora d USING (unidade_gestora_key)
WHERE f.ano_mes IS NOT NULL AND d.nome_municipio IS NOT NULL AND d.codigo_unidade_gestora IS NOT NULL
  AND d.descricao_unidade_gestora IS NOT NULL
GROUP BY ALL""")

MART_VANTAGENS_CARGO_SQL = with_star("""
SELECT f.ano_mes, d.tipo_cargo, d.codigo_cargo, d.descricao_cargo_limpa,
       COUNT(*) AS quantidade_registros,
       CAST(coalesce(SUM(f.valor_vantagem_cents), 0) AS BIGINT) AS valor_vantagem_cents,
       COUNT(DISTINCT f.matricula_key) AS matriculas_distintas
FROM fct_vantagens f JOIN dim_cargo d USING (cargo_key)
WHERE f.ano_mes IS NOT NULL AND d.tipo_cargo IS NOT NULL AND d.codigo_cargo IS NOT NULL
  AND d.descricao_cargo_limpa IS NOT NULL
GROUP BY ALL""")

VW_MUNICIPIOS_SQL = with_star(f"""
SELECT d.nome_municipio,{_VIEW_MEASURES_SQL}
FROM fct_vantagens f JOIN dim_municipio d USING (municipio_key)
GROUP BY d.nome_municipio""")

VW_UNIDADES_GESTORAS_SQL = with_star(f"""
SELECT d.nome_municipio, d.codigo_unidade_gestora, d.descricao_unidade_gestora,{_VIEW_MEASURES_SQL}
FROM fct_vantagens f JOIN dim_unidade_gestora d USING (unidade_gestora_key)
GROUP BY ALL""")

VW_CARGOS_SQL = with_star(f"""
SELECT d.tipo_cargo, d.codigo_cargo, d.descricao_cargo_limpa,{_VIEW_MEASURES_SQL}
FROM fct_vantagens f JOIN dim_cargo d USING (cargo_key)
GROUP BY ALL""")

VW_EVOLUCAO_MENSAL_SQL = with_star(f"""
SELECT f.ano_mes,{_VIEW_MEASURES_SQL}
FROM fct_vantagens f
GROUP BY f.ano_mes
ORDER BY f.ano_mes NULLS LAST""")

VW_OVERVIEW_SQL = with_star("""
, a AS (SELECT *, CAST(valor_vantagem_decimal AS DECIMAL(18,2)) AS a FROM fct_vantagens),
ranked AS (SELECT a, ROW_NUMBER() OVER (ORDER BY a) AS r, COUNT(*) OVER () AS n FROM a WHERE a IS NOT NULL),
mid AS (SELECT CAST(TRUNC((MIN(CASE WHEN r = (n + 1) // 2 THEN a END) + MIN(CASE WHEN r = n // 2 + 1 THEN a END)) * 100 / 2) / 100
                    AS DECIMAL(18,2)) AS m FROM ranked)
SELECT COUNT(*) AS quantidade_registros,
       COUNT(DISTINCT matricula_key) AS matriculas_distintas,
       COUNT(DISTINCT municipio_key) AS municipios_distintos,
       COUNT(DISTINCT unidade_gestora_key) AS unidades_gestoras_distintas,
       CAST(SUM(a) AS DECIMAL(38,2)) AS valor_vantagem_total,
       CAST(SUM(a) AS DOUBLE) / COUNT(a) AS valor_vantagem_medio,
       (SELECT m FROM mid) AS valor_vantagem_mediano,
       MAX(ano_mes) AS ultima_competencia
FROM a""").replace("fct_vantagens)\n, a AS", "fct_vantagens), a AS")

TOP_MUNICIPIOS_SQL = with_star(f"""
, v AS (SELECT d.nome_municipio,{_VIEW_MEASURES_SQL}
        FROM fct_vantagens f JOIN dim_municipio d USING (municipio_key) GROUP BY d.nome_municipio)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY valor_vantagem_total DESC NULLS LAST, nome_municipio NULLS LAST) AS INTEGER) AS rank, *
FROM v ORDER BY rank LIMIT 30""")

TOP_UNIDADES_SQL = with_star(f"""
, v AS (SELECT d.nome_municipio, d.codigo_unidade_gestora, d.descricao_unidade_gestora,{_VIEW_MEASURES_SQL}
        FROM fct_vantagens f JOIN dim_unidade_gestora d USING (unidade_gestora_key) GROUP BY ALL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY valor_vantagem_total DESC NULLS LAST, nome_municipio NULLS LAST,
            codigo_unidade_gestora NULLS LAST, descricao_unidade_gestora NULLS LAST) AS INTEGER) AS rank, *
FROM v ORDER BY rank LIMIT 50""")

TOP_CARGOS_SQL = with_star(f"""
, v AS (SELECT d.tipo_cargo, d.codigo_cargo, d.descricao_cargo_limpa,{_VIEW_MEASURES_SQL}
        FROM fct_vantagens f JOIN dim_cargo d USING (cargo_key) GROUP BY ALL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY quantidade_registros DESC, tipo_cargo NULLS LAST, codigo_cargo NULLS LAST,
            descricao_cargo_limpa NULLS LAST) AS INTEGER) AS rank, *
FROM v ORDER BY rank LIMIT 50""")

MUNICIPIO_VALUES_SQL = with_star("""
SELECT DISTINCT d.nome_municipio FROM fct_vantagens f JOIN dim_unidade_gestora d USING (unidade_gestora_key)
WHERE d.nome_municipio IS NOT NULL ORDER BY 1""")

TOTALS_BY_TIPO_CARGO_SQL = with_star(f"""
, v AS (SELECT d.tipo_cargo, d.codigo_cargo, d.descricao_cargo_limpa,{_VIEW_MEASURES_SQL}
        FROM fct_vantagens f JOIN dim_cargo d USING (cargo_key) GROUP BY ALL)
SELECT tipo_cargo, CAST(SUM(quantidade_registros) AS BIGINT) AS quantidade_registros,
       CAST(coalesce(SUM(valor_vantagem_total), 0) AS DECIMAL(38,2)) AS valor_vantagem_total
FROM v WHERE tipo_cargo IS NOT NULL GROUP BY tipo_cargo""")

SMALL_CELL_SUPPRESSION_SQL = with_star(f"""
, v AS (SELECT f.ano_mes, m.nome_municipio, c.tipo_cargo,{_VIEW_MEASURES_SQL}
        FROM fct_vantagens f JOIN dim_municipio m USING (municipio_key) JOIN dim_cargo c USING (cargo_key)
        GROUP BY ALL)
SELECT ano_mes, nome_municipio, tipo_cargo, matriculas_distintas < 5 AS suppressed,
       CASE WHEN matriculas_distintas >= 5 THEN quantidade_registros END AS quantidade_registros,
       CASE WHEN matriculas_distintas >= 5 THEN matriculas_distintas END AS matriculas_distintas,
       CASE WHEN matriculas_distintas >= 5 THEN valor_vantagem_total END AS valor_vantagem_total,
       CASE WHEN matriculas_distintas >= 5 THEN valor_vantagem_medio END AS valor_vantagem_medio
FROM v""")

FORMAT_REPORT_SQL = with_star("""
, o AS (SELECT COUNT(*) AS q, COUNT(DISTINCT matricula_key) AS mat, COUNT(DISTINCT municipio_key) AS mun,
               COUNT(DISTINCT unidade_gestora_key) AS uni,
               CAST(SUM(CAST(valor_vantagem_decimal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total,
               MAX(ano_mes) AS ultima
        FROM fct_vantagens)
SELECT replace(format('{:,}', q), ',', '.') AS registros, CAST(mun AS VARCHAR) AS municipios,
       CAST(uni AS VARCHAR) AS unidades, CAST(mat AS VARCHAR) AS matriculas,
       coalesce('R$ ' || translate(format('{:,.2f}', total), ',.', '.,'), '-') AS valor_total,
       ultima AS ultima_competencia
FROM o""")

# The mean is rounded half away from zero on its exact value: sum of cents and
# count give it as a fraction, rounded in integer arithmetic.
PTBR_CSV_EXPORT_SQL = with_star(f"""
, v AS (SELECT d.nome_municipio,{_VIEW_MEASURES_SQL},
               CAST(SUM(CAST(f.valor_vantagem_decimal AS DECIMAL(18,2)) * 100) AS HUGEINT) AS sc,
               COUNT(f.valor_vantagem_decimal) AS nc
        FROM fct_vantagens f JOIN dim_municipio d USING (municipio_key) GROUP BY d.nome_municipio)
SELECT nome_municipio,
       replace(format('{{:,}}', quantidade_registros), ',', '.') AS quantidade_registros,
       replace(format('{{:,}}', matriculas_distintas), ',', '.') AS matriculas_distintas,
       coalesce('R$ ' || translate(format('{{:,.2f}}', valor_vantagem_total), ',.', '.,'), '-') AS valor_vantagem_total,
       coalesce('R$ ' || translate(format('{{:,.2f}}',
         CAST(sign(sc) * ((2 * abs(sc) + nc) // (2 * nc)) AS DECIMAL(38,0)) / 100), ',.', '.,'), '-')
         AS valor_vantagem_medio
FROM v""")
