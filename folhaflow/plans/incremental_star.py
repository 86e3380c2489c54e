"""Keeping the star and its marts current as deliveries arrive, with keys that never change.

Everything is stored under one folder:

- ``dims/<name>``: members with their keys. New members are added as parts.
- ``fct_vantagens``: the keyed rows, in versions that hold each file's latest delivery only.
- ``marts/<name>``: each refresh adds a part that holds the whole mart; the last one counts.

A refresh ends with the fact's new version. One that stopped before that is done anew.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators import star
from folhaflow.operators.layers import silver_from_rows
from folhaflow.operators.ranking import running_count
from folhaflow.operators.views import conformed_fact
from folhaflow.plans.common import RunContext, payroll_rows, receipt_slices, with_silver
from folhaflow.runtime import add_part, broadcast_if_small, parts_written, read_parts, scratch_path, stored
from folhaflow.schema import DIMENSIONS, FACT_COLUMNS
from folhaflow.sources.versions import VersionedTable

MARTS = {
    "mart_vantagens_municipio": star.mart_vantagens_municipio,
    "mart_vantagens_unidade": star.mart_vantagens_unidade,
    "mart_vantagens_cargo": star.mart_vantagens_cargo,
}
_FACT_SCHEMA = (
    "ano_mes string, competencia_date date, matricula_key bigint, municipio_key bigint, unidade_gestora_key bigint, "
    "cargo_key bigint, tipo_cargo string, data_admissao_date date, valor_vantagem_decimal string, "
    "valor_vantagem_cents bigint, _row_hash string, source_file string, received_at timestamp"
)


def dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All members that a stored dimension has so far."""
    key, cols = DIMENSIONS[name]
    return read_parts(spark, os.path.join(root, "dims", name), ", ".join([f"{key} bigint", *[f"{c} string" for c in cols]]))


def _keyed_members(silver: DataFrame, root: str, name: str) -> DataFrame:
    """The batch's members with their keys and row counts, after storing the new ones.

    New members are numbered on from the largest key in use.
    """
    spark = silver.sparkSession
    key, cols = DIMENSIONS[name]
    known = dimension(spark, root, name)
    members = silver.groupBy(*cols).agg(F.count("*").alias("_rows"))
    same = [members[c].eqNullSafe(known[c]) for c in cols]
    found = stored(members.join(known, same, "left").select(known[key], *[members[c] for c in cols], "_rows"), "members")
    new = found.where(F.col(key).isNull()).drop(key)
    if new.isEmpty():
        return found
    used = known.agg(F.max(key)).first()[0] or 0
    numbered = running_count(new, [], cols, cum_col=key).withColumn(key, (F.col(key) + used).cast("long"))
    add_part(numbered.select(key, *cols), os.path.join(root, "dims", name))
    return found.where(F.col(key).isNotNull()).unionByName(numbered.select(*found.columns))


def fact_table(spark: SparkSession, root: str) -> VersionedTable:
    """The stored fact with all its versions."""
    return VersionedTable(spark, os.path.join(root, "fct_vantagens"), _FACT_SCHEMA)


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact: one row for each row of every file's latest delivery."""
    return fact_table(spark, root).read().select(*FACT_COLUMNS)


def mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored mart as its last refresh left it."""
    path = os.path.join(root, "marts", name)
    return spark.read.parquet(os.path.join(path, f"part={parts_written(spark, path) - 1}"))


def refresh_star(batch: DataFrame, root: str, run_time: datetime, batch_id: str) -> None:
    """Add one batch of received rows to the star under ``root`` and bring the marts up to date.

    Members keep their keys, and new ones get unused keys. Only the months that the
    batch's files report, now or in the delivery before, are aggregated again. A batch
    that was taken before changes nothing; one that stopped at any point is taken anew.
    """
    spark = batch.sparkSession
    table = fact_table(spark, root)
    if batch_id in table.batches():
        return
    silver = stored(silver_from_rows(batch, run_time, keep=("received_at",)), "batch-silver")
    fact = silver
    for name, (key, cols) in DIMENSIONS.items():
        fact = star.lookup_key(fact, _keyed_members(silver, root, name), cols, key)
    fact = fact.withColumnRenamed("_source_file", "source_file").select(*table.schema.names)
    received = silver.select(F.col("_source_file").alias("source_file"), "received_at")
    new = table.store(fact, F.lit(batch_id), received)
    entries = stored(table.with_batch(new, batch_id), "next-fact")

    # Months of the replaced deliveries and of the new ones. They are few, and as values they reach the scan.
    before = table.entries().join(broadcast_if_small(new.select("source_file").distinct()), "source_file", "left_semi")
    touched = table.read_entries(before).select("ano_mes").union(silver.select("ano_mes")).where("ano_mes IS NOT NULL")
    months = [r["ano_mes"] for r in touched.distinct().collect()]
    rows = table.read_entries(entries).where(F.col("ano_mes").isin(months)).select(*FACT_COLUMNS)
    names = ("dim_unidade_gestora", "dim_cargo", "dim_municipio")
    joined = stored(conformed_fact(rows, {name: dimension(spark, root, name) for name in names}), "touched-months")
    for name, build in MARTS.items():
        path = os.path.join(root, "marts", name)
        fresh = build(joined, "matricula_key")
        if parts_written(spark, path):
            fresh = fresh.unionByName(mart(spark, root, name).where(~F.col("ano_mes").isin(months)))
        add_part(fresh, path)
    table.commit(entries)


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Take the received rows in receipt order, in ``batches`` slices, into a star that is kept current.

    Returns the municipality mart after the last batch.
    """
    rows = payroll_rows(spark, data_dir)
    ctx = RunContext.for_rows(rows)
    root = output_dir or scratch_path(spark, "incremental-star")
    for i, batch in enumerate(receipt_slices(rows, batches)):
        refresh_star(batch, root, ctx.run_time, str(i))
    return mart(spark, root, "mart_vantagens_municipio")


INCREMENTAL_STAR_REFRESH_SQL = with_silver("""
SELECT ano_mes, nome_municipio, COUNT(*) AS quantidade_registros,
       CAST(COALESCE(SUM(valor_vantagem_cents), 0) AS BIGINT) AS valor_vantagem_cents,
       COUNT(DISTINCT matricula) + MAX(CASE WHEN matricula IS NULL THEN 1 ELSE 0 END) AS matriculas_distintas
FROM silver
WHERE (_source_file, received_at) IN (SELECT (source_file, MAX(received_at)) FROM payroll_rows GROUP BY source_file)
  AND ano_mes IS NOT NULL AND nome_municipio IS NOT NULL
GROUP BY ano_mes, nome_municipio""")
