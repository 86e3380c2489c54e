"""Deliveries audited before readers see them: a bad one leaves its file's last good one in place.

Under one folder lie ``published`` (a versioned Silver table), and for each
batch ``audits`` (one row per delivery) and ``blocked`` (the rows of deliveries
that did not pass, for review).
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators.layers import silver_from_rows
from folhaflow.operators.quality import error_reasons
from folhaflow.plans.common import RunContext, payroll_rows, with_silver
from folhaflow.plans.deliveries import silver_table
from folhaflow.runtime import broadcast_if_small, scratch_path, stored

#: Highest share of rows with a failed error check that a delivery may have.
MOST_BAD = Decimal("0.11")

_DELIVERY = ["source_file", "received_at"]
_AUDITS = "source_file string, received_at timestamp, rows bigint, bad_rows bigint, passed boolean, batch string"


def gate_deliveries(rows: DataFrame, root: str, batch_id: str, most_bad: Decimal = MOST_BAD) -> None:
    """Audit a batch of whole deliveries and publish, for each file, the latest that passed.

    The batch is published as one version, after its audits and blocked rows are
    stored, so readers see all of it or nothing. A batch taken before changes
    nothing, and one that stopped is taken anew.
    """
    spark = rows.sparkSession
    table = silver_table(spark, os.path.join(root, "published"))
    if batch_id in table.batches():
        return
    silver = silver_from_rows(rows, RunContext.for_rows(rows).run_time, keep=("received_at",))
    staged = stored(silver.withColumnRenamed("_source_file", "source_file"), "staged-deliveries")
    bad = F.count_if(F.size(error_reasons()) > 0)
    audits = staged.groupBy(*_DELIVERY).agg(F.count("*").alias("rows"), bad.alias("bad_rows"))
    passed = F.col("bad_rows") <= F.col("rows") * F.lit(most_bad)
    path = os.path.join(root, "audits", f"batch={batch_id}")
    audits.withColumn("passed", passed).write.mode("overwrite").parquet(path)
    audits = spark.read.parquet(path)

    def chosen(good: bool) -> DataFrame:
        return staged.join(broadcast_if_small(audits.where(F.col("passed") == good).select(*_DELIVERY)), _DELIVERY, "left_semi")

    chosen(False).write.mode("overwrite").parquet(os.path.join(root, "blocked", f"batch={batch_id}"))
    table.merge(chosen(True).select(*table.schema.names), F.lit(batch_id))


def delivery_audits(spark: SparkSession, root: str) -> DataFrame:
    """Every audited delivery, and whether the published table holds it now."""
    audits = spark.read.schema(_AUDITS).parquet(os.path.join(root, "audits")).drop("batch")
    live = silver_table(spark, os.path.join(root, "published")).entries().where("batch IS NULL")
    held = live.select(*_DELIVERY, F.lit(True).alias("held")).distinct()
    return audits.join(held, _DELIVERY, "left").select(*audits.columns, F.col("held").isNotNull().alias("published"))


def delivery_quality_gate(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the received deliveries that pass the audit; returns the verdict on each."""
    root = output_dir or scratch_path(spark, "delivery-gate")
    gate_deliveries(payroll_rows(spark, data_dir), root, "0")
    return delivery_audits(spark, root)


DELIVERY_QUALITY_GATE_SQL = with_silver("""
, audits AS (SELECT _source_file AS source_file, received_at, COUNT(*) AS rows,
                    COUNT(*) FILTER (competencia_date IS NULL OR valor_vantagem_decimal IS NULL OR data_admissao_date IS NULL
                                     OR codigo_unidade_gestora IS NULL OR nome_municipio IS NULL) AS bad_rows
             FROM silver GROUP BY ALL)
SELECT *, bad_rows * 100 <= rows * 11 AS passed,
       passed AND received_at = MAX(received_at) FILTER (bad_rows * 100 <= rows * 11) OVER (PARTITION BY source_file) AS published
FROM audits""")
