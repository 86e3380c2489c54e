"""Layer jobs: Bronze, Silver (with its quality report), Gold, the semantic catalog
and the full refresh from received CSV files.

Every layer is written with mode overwrite, so a rerun replaces its outputs;
row counts are read back from what was written. Jobs return what they wrote,
read back from storage.
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhaflow.operators import quality, star
from folhaflow.operators.layers import bronze_frame, check_source_columns, silver_frame
from folhaflow.operators.star_metrics import attribute_sources, star_metrics
from folhaflow.operators.views import ALL_METRICS, conformed_fact
from folhaflow.plans.common import RunContext, payroll_rows, with_silver
from folhaflow.plans.files import ingest_raw
from folhaflow.plans.semantic import with_star
from folhaflow.runtime import COMPRESSION, as_timestamp, broadcast_if_small, scratch_path, stored
from folhaflow.schema import QUALITY_REPORT_SCHEMA, SOURCE_COLUMNS, SOURCE_SCHEMA
from folhaflow.sources import extracts

GOLD_TABLES = [
    "dim_municipio",
    "dim_unidade_gestora",
    "dim_cargo",
    "dim_matricula",
    "fct_vantagens",
    "mart_vantagens_municipio",
    "mart_vantagens_unidade",
    "mart_vantagens_cargo",
]


STAR_JOIN_COLUMNS = [
    "ano_mes",
    "competencia_date",
    "nome_municipio",
    "codigo_unidade_gestora",
    "descricao_unidade_gestora",
    "tipo_cargo",
    "codigo_cargo",
    "descricao_cargo_limpa",
    "matricula_key",
    "data_admissao_date",
    "valor_vantagem_decimal",
    "valor_vantagem_cents",
]


# Row and column counts of every table written in this process, by path.
WRITTEN: dict[str, tuple[int, int, dict[str, int]]] = {}


def _write(df: DataFrame, path: str, **metrics) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return it read back.

    The row count (and any extra ``metrics``, aggregate columns by name) is
    observed while the data is written, with no second pass, and kept with
    the column count in ``WRITTEN``.
    """
    observation = Observation()
    measures = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in metrics.items()]
    df.observe(observation, *measures).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    got = observation.get
    WRITTEN[path] = (int(got["rows"]), len(df.columns), {k: int(got[k]) for k in metrics})
    return df.sparkSession.read.parquet(path)


def record_layer(spark: SparkSession, root: str, layer: str, tables: dict[str, str], run_time: datetime) -> DataFrame:
    """Store the audit rows of one layer under ``root`` and return the whole stored audit.

    ``tables`` maps table names to the paths just written. A layer's rows replace
    its earlier ones and leave those of other layers. Parse successes are
    Silver's; other tables have NULL there.
    """
    rows = []
    for name, path in tables.items():
        count, columns, parsed = WRITTEN[path]
        successes = [parsed.get(f"{c}_parse_success") for c in ("valor_vantagem", "data_admissao")]
        rows.append((name, path, count, columns, *successes))
    audit = spark.createDataFrame(
        rows,
        "table_name string, path string, row_count bigint, column_count int, "
        "valor_parse_success bigint, data_admissao_parse_success bigint",
    ).withColumn("run_time", as_timestamp(run_time))
    audit.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "_audit", f"layer={layer}"))
    return read_audit(spark, root)


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """What the loads under ``root`` wrote: one row per table."""
    return spark.read.parquet(os.path.join(root, "_audit"))


# ---------------------------------------------------------------- Bronze / Silver


def write_bronze(rows: DataFrame, run_time: datetime, path: str) -> DataFrame:
    """Check the header, write Bronze (replacing it) and return it read back."""
    check_source_columns(rows)
    return _write(bronze_frame(rows, run_time), path)


def write_silver(
    bronze: DataFrame,
    path: str,
    report_path: str,
    as_of: date,
    run_time: datetime,
    bronze_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Write Silver and, beside it, its quality report as one JSON document.

    An 'error' status is recorded in the report and does not stop the load.
    """
    silver = _write(
        silver_frame(bronze),
        path,
        valor_vantagem_parse_success=F.count("valor_vantagem_decimal"),
        data_admissao_parse_success=F.count("data_admissao_date"),
    )
    report = quality.quality_report(silver, as_of, bronze_path, run_time)
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(report_path)
    return silver, bronze.sparkSession.read.schema(QUALITY_REPORT_SCHEMA).json(report_path)


def write_gold(silver: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the eight Gold tables (dimensions first, marts from the written fact) and return them read back."""
    tables = star.gold_tables(star.Star(silver))
    written: dict[str, DataFrame] = {}
    for name in GOLD_TABLES:
        table = tables[name]
        if name in star.MARTS:
            table = star.mart_of_fact(written["fct_vantagens"], written[star.MARTS[name][0]], name)
        written[name] = _write(table, os.path.join(root, name))
    return written


def bronze_load(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None, output_dir: str | None = None
) -> DataFrame:
    """Bronze of the received rows: 11 raw values, run time, file name, fingerprint."""
    rows = payroll_rows(spark, data_dir)
    ctx = RunContext.for_rows(rows, run_time)
    root = output_dir or scratch_path(spark, "bronze")
    path = os.path.join(root, "bronze")
    bronze = write_bronze(rows, ctx.run_time, path)
    record_layer(spark, root, "bronze", {"bronze_servidores": path}, ctx.run_time)
    return bronze


def _load_silver(bronze: DataFrame, root: str, ctx: RunContext) -> DataFrame:
    path = os.path.join(root, "silver")
    silver, _report = write_silver(
        bronze, path, os.path.join(root, "quality_report"), ctx.as_of, ctx.run_time, os.path.join(root, "bronze")
    )
    record_layer(bronze.sparkSession, root, "silver", {"silver_servidores": path}, ctx.run_time)
    return silver


def _load_gold(silver: DataFrame, root: str, run_time: datetime) -> dict[str, DataFrame]:
    gold_root = os.path.join(root, "gold")
    gold = write_gold(silver, gold_root)
    record_layer(
        silver.sparkSession, root, "gold", {name: os.path.join(gold_root, name) for name in GOLD_TABLES}, run_time
    )
    return gold


def silver_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    as_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Silver of the received rows, with the quality report written beside it."""
    ctx = RunContext.for_rows(payroll_rows(spark, data_dir), run_time, as_of)
    root = output_dir or scratch_path(spark, "silver")
    return _load_silver(bronze_load(spark, data_dir, ctx.run_time, root), root, ctx)


def gold_star_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Gold star from Silver; returns the fact read back (dimensions and marts written too).

    Silver is written first, so the eight tables read typed columns and no text
    is parsed twice.
    """
    rows = payroll_rows(spark, data_dir)
    ctx = RunContext.for_rows(rows)
    root = output_dir or scratch_path(spark, "gold")
    silver = _write(silver_frame(bronze_frame(rows, ctx.run_time)), os.path.join(root, "silver"))
    return _load_gold(silver, root, ctx.run_time)["fct_vantagens"]


def layer_metadata(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load Bronze, Silver and Gold one after the other and return the stored audit."""
    ctx = RunContext.for_rows(payroll_rows(spark, data_dir))
    root = output_dir or scratch_path(spark, "layers")
    bronze = bronze_load(spark, data_dir, ctx.run_time, root)
    _load_gold(_load_silver(bronze, root, ctx), root, ctx.run_time)
    return read_audit(spark, root).select(
        "layer", "table_name", "row_count", "column_count", "valor_parse_success", "data_admissao_parse_success"
    )


def star_join(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every fact row with the attributes that its surrogate keys lead to, from written Gold tables."""
    root = output_dir or scratch_path(spark, "star")
    fact = gold_star_load(spark, data_dir, root)
    # The municipality comes last, so its own name stands and not the one of the unit.
    names = ("dim_unidade_gestora", "dim_cargo", "dim_municipio")
    joined = conformed_fact(fact, {name: spark.read.parquet(os.path.join(root, "gold", name)) for name in names})
    return joined.select(*STAR_JOIN_COLUMNS)


def metric_query(
    spark: SparkSession,
    data_dir: str,
    metrics: list[str] | None = None,
    by: list[str] | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Named metrics by dimension attributes, from the stored star.

    By default all seven by month and position type. ``gold_dir`` names the written
    Gold tables; without it they are loaded from the received rows first.
    """
    if gold_dir is None:
        root = scratch_path(spark, "metrics")
        gold_star_load(spark, data_dir, root)
        gold_dir = os.path.join(root, "gold")
    by = by or ["ano_mes", "tipo_cargo"]
    tables = {name: spark.read.parquet(os.path.join(gold_dir, name)) for name in ["fct_vantagens", *attribute_sources(by)]}
    return star_metrics(tables["fct_vantagens"], tables, metrics or list(ALL_METRICS), by)


# ---------------------------------------------------------------- semantic catalog

_MEASURES_SQL = """
  COUNT(*) AS quantidade_registros,
  COUNT(DISTINCT f.matricula_key) AS matriculas_distintas,
  CAST(SUM(TRY_CAST(f.valor_vantagem_decimal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS valor_vantagem_total,
  CAST(SUM(TRY_CAST(f.valor_vantagem_decimal AS DECIMAL(18,2))) AS DOUBLE)
    / COUNT(TRY_CAST(f.valor_vantagem_decimal AS DECIMAL(18,2))) AS valor_vantagem_medio"""

# Published views over the Gold tables (Spark SQL). The overview median counts
# distinct amounts, totals them per 1,000-real bucket (so running counts over
# buckets are small), and walks values only inside the one or two buckets
# holding the middle ranks; a bucket holds at most 100,000 distinct amounts.
SEMANTIC_VIEWS_SQL = {
    "vw_overview": """
WITH a AS (SELECT TRY_CAST(valor_vantagem_decimal AS DECIMAL(18,2)) AS v FROM gold.fct_vantagens),
h AS (SELECT v, COUNT(*) AS c, FLOOR(v / 1000) AS b FROM a WHERE v IS NOT NULL GROUP BY v),
bt AS (SELECT b, SUM(c) AS bc FROM h GROUP BY b),
bs AS (SELECT b, bc, SUM(bc) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - bc AS before,
              SUM(bc) OVER () AS n FROM bt),
r AS (SELECT h.v, h.c, bs.n,
             bs.before + SUM(h.c) OVER (PARTITION BY h.b ORDER BY h.v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS cum
      FROM h JOIN bs ON h.b = bs.b
      WHERE (bs.before < (bs.n + 1) DIV 2 AND (bs.n + 1) DIV 2 <= bs.before + bs.bc)
         OR (bs.before < bs.n DIV 2 + 1 AND bs.n DIV 2 + 1 <= bs.before + bs.bc)),
m AS (SELECT MIN(CASE WHEN cum - c < (n + 1) DIV 2 AND (n + 1) DIV 2 <= cum THEN v END) AS lo,
             MIN(CASE WHEN cum - c < n DIV 2 + 1 AND n DIV 2 + 1 <= cum THEN v END) AS hi FROM r)
SELECT
  COUNT(*) AS quantidade_registros,
  COUNT(DISTINCT matricula_key) AS matriculas_distintas,
  COUNT(DISTINCT municipio_key) AS municipios_distintos,
  COUNT(DISTINCT unidade_gestora_key) AS unidades_gestoras_distintas,
  CAST(SUM(TRY_CAST(valor_vantagem_decimal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS valor_vantagem_total,
  CAST(SUM(TRY_CAST(valor_vantagem_decimal AS DECIMAL(18,2))) AS DOUBLE)
    / COUNT(TRY_CAST(valor_vantagem_decimal AS DECIMAL(18,2))) AS valor_vantagem_medio,
  (SELECT CAST(((CAST(lo * 100 AS BIGINT) + CAST(hi * 100 AS BIGINT)) DIV 2) / 100 AS DECIMAL(18,2)) FROM m)
    AS valor_vantagem_mediano,
  MAX(ano_mes) AS ultima_competencia
FROM gold.fct_vantagens""",
    "vw_municipios": f"""
SELECT m.nome_municipio,{_MEASURES_SQL}
FROM gold.fct_vantagens f JOIN gold.dim_municipio m ON f.municipio_key = m.municipio_key
GROUP BY m.nome_municipio""",
    "vw_unidades_gestoras": f"""
SELECT u.nome_municipio, u.codigo_unidade_gestora, u.descricao_unidade_gestora,{_MEASURES_SQL}
FROM gold.fct_vantagens f JOIN gold.dim_unidade_gestora u ON f.unidade_gestora_key = u.unidade_gestora_key
GROUP BY u.nome_municipio, u.codigo_unidade_gestora, u.descricao_unidade_gestora""",
    "vw_cargos": f"""
SELECT c.tipo_cargo, c.codigo_cargo, c.descricao_cargo_limpa,{_MEASURES_SQL}
FROM gold.fct_vantagens f JOIN gold.dim_cargo c ON f.cargo_key = c.cargo_key
GROUP BY c.tipo_cargo, c.codigo_cargo, c.descricao_cargo_limpa""",
    "vw_evolucao_mensal": f"""
SELECT f.ano_mes,{_MEASURES_SQL}
FROM gold.fct_vantagens f
GROUP BY f.ano_mes
ORDER BY f.ano_mes ASC NULLS LAST""",
}


def _sql_path(path: str) -> str:
    return path.replace("'", "\\'")


def publish_semantic(spark: SparkSession, gold_root: str, report_path: str | None) -> DataFrame:
    """Register schema ``gold`` (eight external tables) and schema ``semantic`` (views).

    Publishing drops and recreates both schemas. The tables point at the
    written files, so a new session on the same catalog reads them, and
    calling this again re-registers stored layers in a fresh catalog.
    Returns one row per semantic object: object_name and kind.
    """
    for schema in ("semantic", "gold"):
        spark.sql(f"DROP DATABASE IF EXISTS {schema} CASCADE")
        spark.sql(f"CREATE DATABASE {schema}")
    for name in GOLD_TABLES:
        location = _sql_path(os.path.join(gold_root, name))
        spark.sql(f"CREATE TABLE gold.{name} USING parquet LOCATION '{location}'")
    for name, body in SEMANTIC_VIEWS_SQL.items():
        spark.sql(f"CREATE VIEW semantic.{name} AS {body}")
    if report_path is not None:
        ddl = T.StructType(QUALITY_REPORT_SCHEMA.fields).toDDL()
        spark.sql(
            f"CREATE TABLE semantic.data_quality_report ({ddl}) USING json LOCATION '{_sql_path(report_path)}'"
        )
        spark.sql("CREATE VIEW semantic.vw_data_quality AS SELECT * FROM semantic.data_quality_report")
    else:
        spark.sql("CREATE VIEW semantic.vw_data_quality AS SELECT 'missing' AS overall_status")
    objects = [
        (f"semantic.{t.name}", "view" if t.tableType.upper() == "VIEW" else "table")
        for t in spark.catalog.listTables("semantic")
    ]
    return spark.createDataFrame(sorted(objects), "object_name string, kind string")


def semantic_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, with_report: bool = True
) -> DataFrame:
    """Build Gold and the quality report from the received rows, then publish them."""
    rows = payroll_rows(spark, data_dir)
    ctx = RunContext.for_rows(rows)
    root = output_dir or scratch_path(spark, "semantic")
    bronze = write_bronze(rows, ctx.run_time, os.path.join(root, "bronze"))
    silver, _ = write_silver(
        bronze,
        os.path.join(root, "silver"),
        os.path.join(root, "quality_report"),
        ctx.as_of,
        ctx.run_time,
        os.path.join(root, "bronze"),
    )
    write_gold(silver, os.path.join(root, "gold"))
    report = os.path.join(root, "quality_report") if with_report else None
    return publish_semantic(spark, os.path.join(root, "gold"), report)


# ---------------------------------------------------------------- full refresh


def received_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Received CSV files under ``landing_dir`` as (file_id, file_name, received_at, content).

    The id is a hash of the full path, stable across reruns.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(landing_dir)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        name.alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def read_extract_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Source rows of every received CSV file, all strings, empty fields as ''.

    The header is checked against the schema (enforceSchema off) and a
    ragged record fails the load. multiLine keeps quoted line breaks inside
    their value; it reads each file in one task.
    """
    df = (
        spark.read.schema(SOURCE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(
            landing_dir,
            sep=";",
            header=True,
            quote='"',
            escape='"',
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            encoding="UTF-8",
        )
    )
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SOURCE_COLUMNS],
        F.url_decode(F.regexp_replace(name, r"\+", "%2B")).alias("source_file"),
    )


class RejectedExtractError(ValueError):
    """A received file breaks the header contract."""


def full_refresh(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    run_time: datetime,
    as_of: date,
    fail_on_error: bool = False,
) -> DataFrame:
    """Received CSV files to published semantic views; one row per written table.

    Raw archives and manifests every file, Bronze reads all files together,
    Silver writes its quality report, Gold writes the star and marts, and the
    catalog is republished. Every output is replaced, never appended. An
    'error' quality status does not stop the run unless ``fail_on_error``.
    """
    files = received_files(spark, landing_dir)
    manifest = ingest_raw(files, run_time, os.path.join(output_dir, "raw"))
    bad = extracts.header_contract(files).where(~F.col("header_ok")).limit(1).collect()
    if bad:
        raise RejectedExtractError(f"file {bad[0]['file_name']} fails the header contract: {bad[0]['problem']}")

    rows = read_extract_rows(spark, landing_dir)
    bronze = write_bronze(rows, run_time, os.path.join(output_dir, "bronze"))
    report_path = os.path.join(output_dir, "quality_report")
    silver, report = write_silver(
        bronze, os.path.join(output_dir, "silver"), report_path, as_of, run_time, os.path.join(output_dir, "bronze")
    )
    if fail_on_error and report.where(F.col("overall_status") == "error").limit(1).count():
        raise RuntimeError("quality report status is 'error'")
    gold = write_gold(silver, os.path.join(output_dir, "gold"))
    publish_semantic(spark, os.path.join(output_dir, "gold"), report_path)

    for layer in ("bronze", "silver"):
        record_layer(spark, output_dir, layer, {layer: os.path.join(output_dir, layer)}, run_time)
    gold_paths = {name: os.path.join(output_dir, "gold", name) for name in GOLD_TABLES}
    audit = record_layer(spark, output_dir, "gold", gold_paths, run_time)
    counts = [("raw", "manifest", manifest.count())]
    counts += [(r["layer"], r["table_name"], r["row_count"]) for r in audit.collect()]
    counts += [("semantic", "data_quality_report", spark.table("semantic.data_quality_report").count())]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

BRONZE_LOAD_SQL = with_silver("""
SELECT p.nome_municipio, p.codigo_unidade_gestora, p.descricao_unidade_gestora, p.cpf_cnpj, p.nome_servidor,
       p.tipo_cargo, p.descricao_cargo, p.valor_vantagem, p.data_admissao, p.matricula, p.ano_mes,
       (SELECT MAX(received_at) FROM payroll_rows) AS _ingested_at, p.source_file AS _source_file, s._row_hash
FROM (SELECT *, ROW_NUMBER() OVER () AS i FROM payroll_rows) p
JOIN (SELECT _row_hash, ROW_NUMBER() OVER () AS i FROM silver) s USING (i)""")

SILVER_LOAD_SQL = with_silver("""
SELECT nome_municipio, codigo_unidade_gestora, descricao_unidade_gestora, cpf_cnpj, nome_servidor, tipo_cargo,
       descricao_cargo, valor_vantagem, data_admissao, matricula, ano_mes,
       (SELECT MAX(received_at) FROM payroll_rows) AS _ingested_at, _source_file, _row_hash,
       valor_vantagem_decimal, valor_vantagem_cents, valor_vantagem_format, data_admissao_date, competencia_date,
       codigo_cargo, descricao_cargo_limpa, cargo_pattern_valid
FROM silver""")

METRIC_QUERY_SQL = with_star("""
, a AS (SELECT f.*, c.tipo_cargo AS dim_tipo, CAST(f.valor_vantagem_decimal AS DECIMAL(18,2)) AS a
        FROM fct_vantagens f JOIN dim_cargo c USING (cargo_key)),
ranked AS (SELECT ano_mes, dim_tipo, a, ROW_NUMBER() OVER (PARTITION BY ano_mes, dim_tipo ORDER BY a) AS r,
                  COUNT(*) OVER (PARTITION BY ano_mes, dim_tipo) AS n FROM a WHERE a IS NOT NULL),
med AS (SELECT ano_mes, dim_tipo,
               CAST(TRUNC((MIN(CASE WHEN r = (n + 1) // 2 THEN a END) + MIN(CASE WHEN r = n // 2 + 1 THEN a END)) * 100 / 2)
                    / 100 AS DECIMAL(18,2)) AS m
        FROM ranked GROUP BY ano_mes, dim_tipo)
SELECT g.ano_mes, g.dim_tipo AS tipo_cargo, g.quantidade_registros, g.matriculas_distintas, g.municipios_distintos,
       g.unidades_gestoras_distintas, g.valor_vantagem_total, g.valor_vantagem_medio, med.m AS valor_vantagem_mediano
FROM (SELECT ano_mes, dim_tipo, COUNT(*) AS quantidade_registros, COUNT(DISTINCT matricula_key) AS matriculas_distintas,
             COUNT(DISTINCT municipio_key) AS municipios_distintos,
             COUNT(DISTINCT unidade_gestora_key) AS unidades_gestoras_distintas,
             CAST(SUM(a) AS DECIMAL(38,2)) AS valor_vantagem_total, CAST(SUM(a) AS DOUBLE) / COUNT(a) AS valor_vantagem_medio
      FROM a GROUP BY ano_mes, dim_tipo) g
LEFT JOIN med ON g.ano_mes IS NOT DISTINCT FROM med.ano_mes AND g.dim_tipo IS NOT DISTINCT FROM med.dim_tipo""")

GOLD_STAR_LOAD_SQL = with_star("SELECT * FROM fct_vantagens")

SEMANTIC_PUBLISH_SQL = """
SELECT * FROM (VALUES ('semantic.data_quality_report', 'table'), ('semantic.vw_cargos', 'view'),
  ('semantic.vw_data_quality', 'view'), ('semantic.vw_evolucao_mensal', 'view'), ('semantic.vw_municipios', 'view'),
  ('semantic.vw_overview', 'view'), ('semantic.vw_unidades_gestoras', 'view')) AS t(object_name, kind)"""

