"""Profiling, parsing and data-steward jobs over a folder of received tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from folhaflow.functions.amounts import add_amount_columns
from folhaflow.functions.dates import parse_hire_date, period_date, period_text
from folhaflow.functions.hashing import row_fingerprint
from folhaflow.functions.labels import split_coded_label
from folhaflow.functions.text import normalize_text
from folhaflow.operators import disclosure, quality, runs, stewardship
from folhaflow.plans.common import PAYROLL_ROWS, RunContext, payroll_rows, silver_of, with_silver
from folhaflow.runtime import read_table, scratch_path, stored, table_path
from folhaflow.schema import QUALITY_REPORT_SCHEMA, SOURCE_COLUMNS
from folhaflow.sources import reports as report_docs


def normalize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source text value cleaned: whitespace collapsed, trimmed, '' to NULL."""
    rows = payroll_rows(spark, data_dir)
    return rows.select(*[normalize_text(c).alias(c) for c in SOURCE_COLUMNS])


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payroll_rows(spark, data_dir).select("valor_vantagem")
    return add_amount_columns(rows, "valor_vantagem")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payroll_rows(spark, data_dir)
    return rows.select("data_admissao", parse_hire_date("data_admissao").alias("data_admissao_date"))


def parse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payroll_rows(spark, data_dir)
    return rows.select(
        "ano_mes",
        period_text("ano_mes").alias("ano_mes_text"),
        period_date("ano_mes").alias("competencia_date"),
    )


def split_coded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payroll_rows(spark, data_dir)
    fields = split_coded_label("descricao_cargo")
    return rows.select("descricao_cargo", *[v.alias(k) for k, v in fields.items()])


def row_fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = payroll_rows(spark, data_dir)
    return rows.select("source_file", row_fingerprint().alias("row_hash"))


def candidate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.candidate_key_profile(silver_of(spark, data_dir))


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_groups(silver_of(spark, data_dir))


def padding_only_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.padding_only_duplicates(payroll_rows(spark, data_dir))


def field_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.field_format_violations(payroll_rows(spark, data_dir))


def unmasked_taxid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.unmasked_taxid_check(payroll_rows(spark, data_dir))


def municipio_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.municipio_name_variants(payroll_rows(spark, data_dir))


def unit_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.unit_code_variants(silver_of(spark, data_dir))


def matricula_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.matricula_unit_conflicts(silver_of(spark, data_dir))


def hire_after_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.hire_after_period(silver_of(spark, data_dir))


def late_period_rows(spark: SparkSession, data_dir: str, max_days: int = 45) -> DataFrame:
    return stewardship.late_period_rows(payroll_rows(spark, data_dir), max_days)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return stewardship.delivery_diff(payroll_rows(spark, data_dir))


def period_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each reporting month's total was revised as files arrived."""
    return stewardship.period_total_revisions(silver_of(spark, data_dir, keep=("received_at",)))


def public_row_release(spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """Write the rows that may be published and the number of withheld ones; return the release."""
    silver = silver_of(spark, data_dir)
    target = output_dir or scratch_path(spark, "release")
    disclosure.public_rows(silver, k).write.mode("overwrite").parquet(f"{target}/rows")
    released = spark.read.parquet(f"{target}/rows")
    counts = [(released.count(), silver.count())]
    summary = spark.createDataFrame(counts, "released long, received long").selectExpr("released", "received - released AS withheld")
    summary.write.mode("overwrite").json(f"{target}/summary")
    return released


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile Silver into the nested report, write it as one JSON document, read it back.

    Defaults: the run time is the latest receipt and as_of its date, so the
    report is repeatable. An 'error' status is reported, not raised.
    """
    rows = payroll_rows(spark, data_dir)
    ctx = RunContext.for_rows(rows, run_time, as_of)
    # The report reads Silver three times: row statistics, duplicates and candidate keys.
    silver = stored(silver_of(spark, data_dir, run_time=ctx.run_time), "profiled-silver")
    report = quality.quality_report(silver, ctx.as_of, table_path(data_dir, PAYROLL_ROWS), ctx.run_time)
    target = output_dir or scratch_path(spark, "quality_report")
    write_report_json(report, target)
    return read_report_json(spark, target)


def write_report_json(report: DataFrame, path: str) -> None:
    """One UTF-8 JSON document (the report is a single row), nulls kept."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUALITY_REPORT_SCHEMA).json(path)


def quarantine_bad_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write accepted and quarantined Silver rows; return the quarantine read back."""
    # Both parts filter on parsed columns, so the rows are parsed once before.
    silver = stored(silver_of(spark, data_dir), "parsed-silver")
    accepted, quarantined = quality.split_quarantine(silver)
    target = output_dir or scratch_path(spark, "quarantine")
    accepted.write.mode("overwrite").parquet(f"{target}/accepted")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine").select("_row_hash", "_source_file", "ano_mes", "reasons")


def report_json_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed rows of the stored reports; documents that do not parse are also written to a quarantine."""
    typed, quarantine = report_docs.report_json_load(read_table(spark, data_dir, "quality_reports"))
    target = output_dir or scratch_path(spark, "reports")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    return typed


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.check_rows(read_table(spark, data_dir, "quality_reports"))


def vw_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.latest_report(read_table(spark, data_dir, "quality_reports"))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.quality_trend(read_table(spark, data_dir, "quality_reports"))


def stage_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.stage_run_summary(read_table(spark, data_dir, "load_runs"))


def resume_pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.resume_pending_loads(read_table(spark, data_dir, "load_runs"), payroll_rows(spark, data_dir))




# ---------------------------------------------------------------- reference SQL (DuckDB)

NORMALIZE_TEXT_SQL = with_silver("""
SELECT nome_municipio, codigo_unidade_gestora, descricao_unidade_gestora, cpf_cnpj, nome_servidor, tipo_cargo,
       descricao_cargo, valor_vantagem, data_admissao, matricula, t_ano_mes AS ano_mes
FROM cleaned""")

PARSE_AMOUNTS_SQL = with_silver("""
SELECT p.valor_vantagem, s.valor_vantagem_decimal, s.valor_vantagem_cents, s.valor_vantagem_format
FROM (SELECT valor_vantagem, ROW_NUMBER() OVER () AS i FROM payroll_rows) p
JOIN (SELECT *, ROW_NUMBER() OVER () AS i FROM silver) s USING (i)""")

PARSE_DATES_SQL = with_silver("""
SELECT p.data_admissao, s.data_admissao_date
FROM (SELECT data_admissao, ROW_NUMBER() OVER () AS i FROM payroll_rows) p
JOIN (SELECT *, ROW_NUMBER() OVER () AS i FROM silver) s USING (i)""")

PARSE_PERIODS_SQL = with_silver("""
SELECT p.ano_mes, s.ano_mes AS ano_mes_text, s.competencia_date
FROM (SELECT ano_mes, ROW_NUMBER() OVER () AS i FROM payroll_rows) p
JOIN (SELECT *, ROW_NUMBER() OVER () AS i FROM silver) s USING (i)""")

SPLIT_CODED_LABELS_SQL = with_silver("""
SELECT p.descricao_cargo, s.codigo_cargo, s.descricao_cargo_limpa, s.cargo_pattern_valid
FROM (SELECT descricao_cargo, ROW_NUMBER() OVER () AS i FROM payroll_rows) p
JOIN (SELECT *, ROW_NUMBER() OVER () AS i FROM silver) s USING (i)""")

ROW_FINGERPRINT_SQL = with_silver("SELECT _source_file AS source_file, _row_hash AS row_hash FROM silver")

CANDIDATE_KEY_PROFILE_SQL = with_silver("""
, k AS (
  SELECT 1 AS pos, 'matricula+ano_mes' AS key_name, COUNT(*) AS n FROM silver GROUP BY matricula, ano_mes
  UNION ALL SELECT 2, 'cpf_cnpj+ano_mes', COUNT(*) FROM silver GROUP BY cpf_cnpj, ano_mes
  UNION ALL SELECT 3, 'matricula+codigo_unidade_gestora+ano_mes', COUNT(*) FROM silver
    GROUP BY matricula, codigo_unidade_gestora, ano_mes
  UNION ALL SELECT 4, 'cpf_cnpj+codigo_unidade_gestora+ano_mes', COUNT(*) FROM silver
    GROUP BY cpf_cnpj, codigo_unidade_gestora, ano_mes)
SELECT key_name, COUNT(*) AS "distinct", COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys, MAX(n) AS max_rows_per_key
FROM k GROUP BY pos, key_name ORDER BY pos""")

DUPLICATE_ROW_GROUPS_SQL = with_silver("""
SELECT sha256(concat_ws(chr(31), coalesce(nome_municipio, ''), coalesce(codigo_unidade_gestora, ''),
         coalesce(descricao_unidade_gestora, ''), coalesce(cpf_cnpj, ''), coalesce(nome_servidor, ''),
         coalesce(tipo_cargo, ''), coalesce(descricao_cargo, ''), coalesce(valor_vantagem, ''),
         coalesce(data_admissao, ''), coalesce(matricula, ''), coalesce(ano_mes, ''))) AS group_hash,
       ano_mes, COUNT(*) AS copies, COUNT(DISTINCT _source_file) AS source_files
FROM silver
GROUP BY nome_municipio, codigo_unidade_gestora, descricao_unidade_gestora, cpf_cnpj, nome_servidor, tipo_cargo,
         descricao_cargo, valor_vantagem, data_admissao, matricula, ano_mes
HAVING COUNT(*) >= 2""")

UNMASKED_TAXID_CHECK_SQL = with_silver(r"""
SELECT _source_file AS source_file, COUNT(*) AS rows_unmasked, COUNT(DISTINCT cpf_cnpj) AS distinct_values
FROM silver
WHERE cpf_cnpj IS NOT NULL
  AND NOT regexp_full_match(cpf_cnpj, '\*\*\*\.[0-9]{3}\.[0-9]{3}-\*\*|\*\*\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-\*\*')
GROUP BY _source_file""")

UNIT_CODE_VARIANTS_SQL = with_silver("""
SELECT codigo_unidade_gestora,
       COUNT(DISTINCT (descricao_unidade_gestora, nome_municipio)) AS variants,
       list_sort(list(DISTINCT descricao_unidade_gestora) FILTER (WHERE descricao_unidade_gestora IS NOT NULL))
         AS descriptions,
       COUNT(*) AS "rows"
FROM silver WHERE codigo_unidade_gestora IS NOT NULL
GROUP BY codigo_unidade_gestora
HAVING COUNT(DISTINCT (descricao_unidade_gestora, nome_municipio)) >= 2""")

MATRICULA_UNIT_CONFLICTS_SQL = with_silver("""
SELECT matricula, ano_mes, list_sort(list(DISTINCT codigo_unidade_gestora)) AS units, COUNT(*) AS "rows"
FROM silver
WHERE matricula IS NOT NULL AND ano_mes IS NOT NULL AND codigo_unidade_gestora IS NOT NULL
GROUP BY matricula, ano_mes
HAVING COUNT(DISTINCT codigo_unidade_gestora) >= 2""")

HIRE_AFTER_PERIOD_SQL = with_silver("""
SELECT codigo_unidade_gestora, ano_mes, COUNT(*) AS rows_late_hire, COUNT(DISTINCT matricula) AS matriculas,
       CAST(MAX(date_diff('day', last_day(competencia_date), data_admissao_date)) AS INTEGER) AS max_days_after
FROM silver
WHERE data_admissao_date IS NOT NULL AND competencia_date IS NOT NULL
  AND data_admissao_date > last_day(competencia_date)
GROUP BY codigo_unidade_gestora, ano_mes""")

LATE_PERIOD_ROWS_SQL = with_silver("""
, late AS (SELECT ano_mes, _source_file,
                  date_diff('day', last_day(competencia_date), CAST(received_at AS DATE)) AS d
           FROM silver WHERE competencia_date IS NOT NULL)
SELECT ano_mes, COUNT(*) AS late_rows, COUNT(DISTINCT _source_file) AS late_files, CAST(MAX(d) AS INTEGER) AS max_days_late
FROM late WHERE d > 45 GROUP BY ano_mes""")

DELIVERY_DIFF_SQL = with_silver("""
, c AS (SELECT _source_file AS f, received_at AS t, _row_hash AS h, COUNT(*) AS n FROM silver GROUP BY ALL),
d AS (SELECT f, t, SUM(n) AS total, LAG(t) OVER (PARTITION BY f ORDER BY t) AS pt,
             LAG(SUM(n)) OVER (PARTITION BY f ORDER BY t) AS ptotal
      FROM c GROUP BY f, t),
k AS (SELECT d.f, d.t, SUM(LEAST(a.n, b.n)) AS kept
      FROM d JOIN c a ON a.f = d.f AND a.t = d.t JOIN c b ON b.f = d.f AND b.t = d.pt AND b.h = a.h
      GROUP BY d.f, d.t)
SELECT d.f AS source_file, d.t AS received_at, d.pt AS previous_received_at,
       CAST(coalesce(k.kept, 0) AS BIGINT) AS rows_kept,
       CAST(d.total - coalesce(k.kept, 0) AS BIGINT) AS rows_added,
       CAST(d.ptotal - coalesce(k.kept, 0) AS BIGINT) AS rows_removed
FROM d LEFT JOIN k ON k.f = d.f AND k.t = d.t
WHERE d.pt IS NOT NULL""")

STAGE_RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, stage) * FROM load_runs),
s AS (SELECT stage, epoch(finished_at) - epoch(started_at) AS secs FROM r WHERE status = 'succeeded')
SELECT r.stage, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       COUNT(*) FILTER (WHERE status = 'running') AS running,
       (SELECT CAST(median(secs) AS DOUBLE) FROM s WHERE s.stage = r.stage) AS median_seconds,
       (SELECT CAST(MAX(secs) AS BIGINT) FROM s WHERE s.stage = r.stage) AS max_seconds
FROM r GROUP BY r.stage"""

RESUME_PENDING_LOADS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, stage) * FROM load_runs),
raw AS (SELECT source_file, run_id, started_at FROM r WHERE stage = 'raw'),
latest AS (SELECT source_file, arg_max(run_id, (started_at, run_id)) AS run_id, MAX(started_at) AS raw_start
           FROM raw GROUP BY source_file),
files AS (SELECT source_file, MAX(received_at) AS last_received FROM payroll_rows GROUP BY source_file),
done AS (SELECT run_id, list(stage) AS ok FROM r WHERE status = 'succeeded' GROUP BY run_id),
j AS (SELECT f.source_file, l.run_id AS last_run_id,
             CASE WHEN l.run_id IS NULL OR f.last_received > l.raw_start THEN 'raw'
                  WHEN NOT list_contains(coalesce(d.ok, []), 'raw') THEN 'raw'
                  WHEN NOT list_contains(coalesce(d.ok, []), 'bronze') THEN 'bronze'
                  WHEN NOT list_contains(coalesce(d.ok, []), 'silver') THEN 'silver'
                  WHEN NOT list_contains(coalesce(d.ok, []), 'gold') THEN 'gold'
                  WHEN NOT list_contains(coalesce(d.ok, []), 'semantic') THEN 'semantic' END AS resume_stage
      FROM files f LEFT JOIN latest l USING (source_file) LEFT JOIN done d ON d.run_id = l.run_id)
SELECT source_file, last_run_id, resume_stage,
       CAST(6 - list_position(['raw', 'bronze', 'silver', 'gold', 'semantic'], resume_stage) AS INTEGER) AS stages_to_run
FROM j WHERE resume_stage IS NOT NULL"""

QUALITY_TREND_SQL = """
WITH d AS (SELECT DISTINCT ON (report_id) * FROM quality_reports),
v AS (SELECT written_at, TRY_CAST(json(document) AS JSON) AS j FROM d
      WHERE json_valid(document) AND regexp_matches(document, '^[[:space:]]*[{]'))
SELECT strftime(written_at, '%Y%m') AS month, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE j->>'overall_status' = 'passed') AS passed,
       COUNT(*) FILTER (WHERE j->>'overall_status' = 'warning') AS warning,
       COUNT(*) FILTER (WHERE j->>'overall_status' = 'error') AS error,
       COUNT(*) FILTER (WHERE j->>'overall_status' IS NULL) AS missing_status,
       CAST(coalesce(SUM(CAST(j->>'row_count' AS BIGINT)), 0) AS BIGINT) AS rows_checked,
       CAST(SUM(
         (SELECT COUNT(*) FROM (SELECT unnest(json_keys(j->'error_checks')) AS k) x
            WHERE (j->'error_checks'->>x.k) = 'false')
         + (SELECT COUNT(*) FROM (SELECT unnest(json_keys(j->'warning_checks')) AS k) y
            WHERE (j->'warning_checks'->>y.k) = 'false')) AS BIGINT) AS failing_checks
FROM v GROUP BY 1"""

QUARANTINE_BAD_ROWS_SQL = with_silver("""
, r AS (SELECT _row_hash, _source_file, ano_mes,
               list_filter([CASE WHEN competencia_date IS NULL THEN 'ano_mes_invalid' END,
                            CASE WHEN valor_vantagem_decimal IS NULL THEN 'valor_vantagem_unparsed' END,
                            CASE WHEN data_admissao_date IS NULL THEN 'data_admissao_unparsed' END,
                            CASE WHEN codigo_unidade_gestora IS NULL THEN 'codigo_unidade_gestora_null' END,
                            CASE WHEN nome_municipio IS NULL THEN 'nome_municipio_null' END], lambda x: x IS NOT NULL) AS reasons
        FROM silver)
SELECT * FROM r WHERE len(reasons) > 0""")

FIELD_FORMAT_VIOLATIONS_SQL = with_silver(r"""
, v AS (
  SELECT 1 AS pos, 'codigo_unidade_gestora' AS column_name, codigo_unidade_gestora AS value,
         NOT regexp_full_match(codigo_unidade_gestora, '[0-9]{6}') AS bad FROM silver
  UNION ALL SELECT 2, 'cpf_cnpj', cpf_cnpj,
         NOT regexp_full_match(cpf_cnpj, '\*\*\*\.[0-9]{3}\.[0-9]{3}-\*\*|\*\*\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-\*\*') FROM silver
  UNION ALL SELECT 3, 'matricula', matricula, NOT regexp_full_match(matricula, '[0-9]{15}') FROM silver
  UNION ALL SELECT 4, 'ano_mes', t_ano_mes, NOT regexp_full_match(t_ano_mes, '[0-9]{4}(0[1-9]|1[0-2])') FROM amounts_ok
  UNION ALL SELECT 5, 'data_admissao', data_admissao, data_admissao_date IS NULL FROM silver
  UNION ALL SELECT 6, 'valor_vantagem', valor_vantagem, valor_vantagem_format IN ('invalid', 'empty') FROM silver
  UNION ALL SELECT 7, 'descricao_cargo', descricao_cargo, NOT cargo_pattern_valid FROM silver)
SELECT column_name, COUNT(*) FILTER (WHERE value IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND bad) AS violation_count,
       COUNT(DISTINCT value) FILTER (WHERE value IS NOT NULL AND bad) AS distinct_violations,
       MIN(value) FILTER (WHERE value IS NOT NULL AND bad) AS example
FROM v GROUP BY pos, column_name ORDER BY pos""")

PADDING_ONLY_DUPLICATES_SQL = with_silver("""
, j AS (SELECT s.*, p.nome_municipio AS r1, p.codigo_unidade_gestora AS r2, p.descricao_unidade_gestora AS r3,
               p.cpf_cnpj AS r4, p.nome_servidor AS r5, p.tipo_cargo AS r6, p.descricao_cargo AS r7,
               p.valor_vantagem AS r8, p.data_admissao AS r9, p.matricula AS r10, p.ano_mes AS r11
        FROM (SELECT *, ROW_NUMBER() OVER () AS i FROM payroll_rows) p
        JOIN (SELECT *, ROW_NUMBER() OVER () AS i FROM silver) s USING (i))
SELECT sha256(concat_ws(chr(31), coalesce(nome_municipio, ''), coalesce(codigo_unidade_gestora, ''),
         coalesce(descricao_unidade_gestora, ''), coalesce(cpf_cnpj, ''), coalesce(nome_servidor, ''),
         coalesce(tipo_cargo, ''), coalesce(descricao_cargo, ''), coalesce(valor_vantagem, ''),
         coalesce(data_admissao, ''), coalesce(matricula, ''), coalesce(ano_mes, ''))) AS group_hash,
       COUNT(DISTINCT (r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11)) AS raw_variants, COUNT(*) AS "rows"
FROM j
GROUP BY nome_municipio, codigo_unidade_gestora, descricao_unidade_gestora, cpf_cnpj, nome_servidor, tipo_cargo,
         descricao_cargo, valor_vantagem, data_admissao, matricula, ano_mes
HAVING COUNT(DISTINCT (r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11)) >= 2""")

MUNICIPIO_NAME_VARIANTS_SQL = with_silver("""
, n AS (SELECT nome_municipio AS name, COUNT(*) AS c FROM silver WHERE nome_municipio IS NOT NULL GROUP BY 1)
SELECT upper(strip_accents(name)) AS folded_name, list_sort(list(name)) AS variants, CAST(SUM(c) AS BIGINT) AS "rows"
FROM n GROUP BY 1 HAVING COUNT(*) >= 2""")

CHECK_ROWS_SQL = """
WITH v AS (SELECT report_id, CAST(document AS JSON) AS j, ROW_NUMBER() OVER () AS i FROM quality_reports
           WHERE json_valid(document) AND regexp_matches(document, '^[[:space:]]*[{]')),
e AS (SELECT report_id, i, unnest(coalesce(json_keys(j->'error_checks'), [])) AS k, 'error' AS severity, j FROM v),
w AS (SELECT report_id, i, unnest(coalesce(json_keys(j->'warning_checks'), [])) AS k, 'warning' AS severity, j FROM v),
tagged AS (SELECT report_id, i, k AS check_name, severity, CAST(j->'error_checks'->>k AS BOOLEAN) AS passed FROM e
           UNION ALL SELECT report_id, i, k, severity, CAST(j->'warning_checks'->>k AS BOOLEAN) FROM w),
fb AS (SELECT report_id, i, unnest(coalesce(json_keys(j->'checks'), [])) AS k, j FROM v
       WHERE i NOT IN (SELECT i FROM tagged))
SELECT report_id, check_name, severity, passed FROM tagged
UNION ALL
SELECT report_id, k, 'unknown', CAST(j->'checks'->>k AS BOOLEAN) FROM fb"""

RESENT_FILE_DETECTION_SQL = """
SELECT sha256(content) AS checksum_sha256, list(file_id ORDER BY file_id) AS file_ids,
       list(file_name ORDER BY file_id) AS file_names, MIN(received_at) AS first_received_at, COUNT(*) AS copies
FROM extract_files GROUP BY sha256(content) HAVING COUNT(*) >= 2"""

REPORT_JSON_LOAD_SQL = """
WITH d AS (SELECT report_id, document,
                  json_valid(document) AND regexp_matches(document, '^[[:space:]]*[{]') AS ok FROM quality_reports),
t AS (SELECT report_id, ok,
             json_transform(CASE WHEN ok THEN document END, '{"generated_at": "VARCHAR", "row_count": "BIGINT",
               "duplicate_full_rows": "BIGINT", "valor_vantagem_parse_failures": "BIGINT",
               "data_admissao_parse_failures": "BIGINT", "future_data_admissao_count": "BIGINT",
               "overall_status": "VARCHAR", "null_counts": "MAP(VARCHAR, BIGINT)",
               "valor_vantagem_formats": "MAP(VARCHAR, BIGINT)", "error_checks": "MAP(VARCHAR, BOOLEAN)",
               "warning_checks": "MAP(VARCHAR, BOOLEAN)"}') AS j
      FROM d)
SELECT report_id, ok AS parse_ok,
       TRY_CAST(CASE WHEN regexp_matches(trim(j.generated_at), '([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$')
                     THEN trim(j.generated_at) ELSE trim(j.generated_at) || 'Z' END AS TIMESTAMPTZ) AS generated_at,
       j.row_count, j.duplicate_full_rows, j.valor_vantagem_parse_failures, j.data_admissao_parse_failures,
       j.future_data_admissao_count, j.overall_status, j.null_counts, j.valor_vantagem_formats, j.error_checks,
       j.warning_checks
FROM t"""

VW_DATA_QUALITY_SQL = """
WITH d AS (SELECT report_id, written_at, document FROM quality_reports
           WHERE json_valid(document) AND regexp_matches(document, '^[[:space:]]*[{]')),
best AS (SELECT * FROM d ORDER BY written_at DESC, report_id DESC LIMIT 1),
t AS (SELECT report_id, json_transform(document, '{"generated_at": "VARCHAR", "row_count": "BIGINT",
               "duplicate_full_rows": "BIGINT", "overall_status": "VARCHAR",
               "error_checks": "MAP(VARCHAR, BOOLEAN)", "warning_checks": "MAP(VARCHAR, BOOLEAN)"}') AS j FROM best)
SELECT t.report_id,
       TRY_CAST(CASE WHEN regexp_matches(trim(j.generated_at), '([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$')
                     THEN trim(j.generated_at) ELSE trim(j.generated_at) || 'Z' END AS TIMESTAMPTZ) AS generated_at,
       j.row_count, j.duplicate_full_rows,
       CASE WHEN t.report_id IS NULL THEN 'missing' ELSE j.overall_status END AS overall_status,
       j.error_checks, j.warning_checks
FROM (SELECT 1 AS one) o LEFT JOIN t ON true"""
