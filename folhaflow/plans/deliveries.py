"""Silver kept current as files arrive: every load replaces whole deliveries and makes a new version."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators.layers import silver_from_rows
from folhaflow.operators.stewardship import utc_date
from folhaflow.plans.common import RunContext, payroll_rows, receipt_slices, with_silver
from folhaflow.runtime import scratch_path
from folhaflow.schema import PAYROLL_ROWS_SCHEMA
from folhaflow.sources.versions import VersionedTable

MERGE_COLUMNS = ["source_file", "received_at", "_row_hash", "ano_mes", "valor_vantagem_cents"]


def _silver(rows: DataFrame, run_time: datetime) -> DataFrame:
    silver = silver_from_rows(rows, run_time, keep=("received_at",))
    return silver.withColumnRenamed("_source_file", "source_file")


def silver_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """The stored Silver deliveries under ``target_dir``."""
    empty = spark.createDataFrame([], PAYROLL_ROWS_SCHEMA)
    return VersionedTable(spark, target_dir, _silver(empty, datetime(2000, 1, 1)).schema)


def merge_deliveries(batch: DataFrame, target_dir: str, run_time: datetime, batch_id: str) -> None:
    """Take one batch of received rows into the stored Silver deliveries.

    A file delivered again replaces its earlier rows. A batch that was taken
    before changes nothing, and one that stopped in the middle is taken anew.
    A delivery may span several batches.
    """
    silver_table(batch.sparkSession, target_dir).merge(_silver(batch, run_time), F.lit(batch_id))


def latest_deliveries(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rows of each file's latest delivery, which are all that the last version holds."""
    return silver_table(spark, target_dir).read()


def incremental_file_merge(
    spark: SparkSession, data_dir: str, batches: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Take the received rows in receipt order, in ``batches`` slices, merging each into Silver.

    Returns the latest delivery of every file.
    """
    rows = payroll_rows(spark, data_dir)
    ctx = RunContext.for_rows(rows)
    target = os.path.join(output_dir or scratch_path(spark, "incremental"), "silver")
    for i, batch in enumerate(receipt_slices(rows, batches)):
        merge_deliveries(batch, target, ctx.run_time, str(i))
    return latest_deliveries(spark, target).select(*MERGE_COLUMNS)


def load_months(rows: DataFrame, target_dir: str, run_time: datetime) -> VersionedTable:
    """Load received rows by month (of receipt, in UTC), each month making a version of Silver.

    All months not taken yet are parsed and stored in one pass; the versions follow
    in order, so a run that stopped keeps those it finished. In the end small files
    are merged, which changes no version's rows.
    """
    spark = rows.sparkSession
    month = F.trunc(utc_date(F.col("received_at"), spark.conf.get("spark.sql.session.timeZone")), "month")
    table = silver_table(spark, target_dir)
    table.merge(_silver(rows, run_time), month.cast("string"))
    if table.versions():
        table.compact()
    return table


def _last_batches(table: VersionedTable) -> DataFrame:
    """The last batch of every version; of versions with the same one, the newest counts."""
    batch = F.max_by("batch", "version").alias("batch")
    return table.all_entries().where("batch IS NOT NULL").groupBy("part").agg(batch).groupBy("batch").agg(F.max("part").alias("part"))


def restore_month(table: VersionedTable, month: date) -> int:
    """Make the version of a month (named by its first day) the current one again."""
    found = _last_batches(table).where(F.col("batch") == month.isoformat()).first()
    if found is None:
        raise ValueError(f"no version of {month}")
    return table.restore(found["part"])


def version_totals(table: VersionedTable) -> DataFrame:
    """Files, rows and cents of every month's version, read from the stored rows.

    Each stored delivery is read once, however many versions hold it.
    """
    held = table.stored_rows().groupBy("load", "delivery").agg(F.count("*").alias("n"), F.sum("valor_vantagem_cents").alias("cents"))
    parts = table.all_entries().where("batch IS NULL").join(_last_batches(table).withColumnRenamed("batch", "month"), "part")
    return (
        parts.join(held, ["load", "delivery"])
        .groupBy(F.col("month").cast("date").alias("version_month"))
        .agg(
            F.countDistinct("source_file").alias("source_files"),
            F.sum("n").alias("rows"),
            F.coalesce(F.sum("cents"), F.lit(0)).alias("total_cents"),
        )
    )


def silver_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep Silver as a versioned table, one version per month of receipt; returns what each holds."""
    rows = payroll_rows(spark, data_dir)
    target = output_dir or scratch_path(spark, "silver-versions")
    return version_totals(load_months(rows, target, RunContext.for_rows(rows).run_time))


INCREMENTAL_FILE_MERGE_SQL = with_silver("""
SELECT _source_file AS source_file, received_at, _row_hash, ano_mes, valor_vantagem_cents
FROM silver
WHERE (_source_file, received_at) IN (SELECT (source_file, MAX(received_at)) FROM payroll_rows GROUP BY source_file)""")

SILVER_VERSIONS_SQL = with_silver("""
SELECT version_month, COUNT(*) AS source_files, CAST(SUM(n) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(cents), 0) AS BIGINT) AS total_cents
FROM (SELECT version_month, n, cents, ROW_NUMBER() OVER (PARTITION BY version_month, _source_file ORDER BY received_at DESC) AS newest
      FROM (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS version_month FROM payroll_rows) m
      JOIN (SELECT _source_file, received_at, COUNT(*) AS n, SUM(valor_vantagem_cents) AS cents FROM silver GROUP BY ALL) d
        ON d.received_at < m.version_month + INTERVAL 1 MONTH)
WHERE newest = 1
GROUP BY version_month""")
