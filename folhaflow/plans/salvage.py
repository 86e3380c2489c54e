"""Intact records of rejected files, so that only the damaged ones stay out of Silver.

Under one folder lie ``silver`` (the recovered rows), ``quarantine`` (the text of
every other record, with its file) and ``files`` (what became of each file). A run
adds a part to each, the files last; one that stopped before that is done anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators.layers import silver_from_rows
from folhaflow.plans.files import EXTRACT_FILES
from folhaflow.runtime import broadcast_if_small, latest_receipt, parts_written, read_parts, read_table, scratch_path, stored
from folhaflow.schema import SOURCE_COLUMNS
from folhaflow.sources.extracts import file_verdicts, parsed_records, salvageable_records

SALVAGE_COLUMNS = ["file_id", "recoverable", "rows_recovered", "rows_quarantined", "total_cents"]
_FILES = (
    "file_id bigint, recoverable boolean, rows_recovered bigint, rows_quarantined bigint, total_cents bigint, checksum_sha256 string"
)


def salvage_files(files: DataFrame, root: str) -> None:
    """Recover what is intact in the rejected files whose content was not treated before.

    Of files with the same content, the first received counts.
    """
    spark = files.sparkSession
    ledger = os.path.join(root, "files")
    part = f"part={parts_written(spark, ledger)}"
    treated = read_parts(spark, ledger, _FILES).select("checksum_sha256")
    first = F.min(F.struct("received_at", "file_id", "file_name")).alias("first")
    rejected = file_verdicts(files).where("verdict = 'rejected'").groupBy("checksum_sha256").agg(first)
    new = stored(rejected.join(treated, "checksum_sha256", "left_anti").select("checksum_sha256", "first.*"), "rejected-files")
    if new.isEmpty():
        return
    chosen = files.join(broadcast_if_small(new.select("file_id")), "file_id", "left_semi")
    records = stored(salvageable_records(chosen), "salvaged-records")
    lost = records.where("NOT recovered AND record IS NOT NULL").select("file_id", "record")
    lost.write.mode("overwrite").parquet(os.path.join(root, "quarantine", part))

    named = records.where("recovered").join(broadcast_if_small(new), "file_id").withColumnRenamed("file_name", "source_file")
    rows = parsed_records(named, ("source_file", "received_at", "file_id"))
    silver = silver_from_rows(rows.select(*SOURCE_COLUMNS, "source_file", "received_at", "file_id"), latest_receipt(files), keep=("received_at", "file_id"))
    path = os.path.join(root, "silver", part)
    silver.write.mode("overwrite").parquet(path)

    counts = records.groupBy("file_id", "recoverable").agg(
        F.count_if("recovered").alias("rows_recovered"), F.count_if(~F.col("recovered") & F.col("record").isNotNull()).alias("rows_quarantined")
    )
    cents = spark.read.parquet(path).groupBy("file_id").agg(F.sum("valor_vantagem_cents").alias("total_cents"))
    done = counts.join(cents, "file_id", "left").join(new.select("file_id", "checksum_sha256"), "file_id")
    done.select(*SALVAGE_COLUMNS, "checksum_sha256").coalesce(1).write.mode("overwrite").parquet(os.path.join(ledger, part))


def salvage_rejected_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recover the intact records of the rejected extract files; returns what became of each file."""
    root = output_dir or scratch_path(spark, "salvage")
    salvage_files(read_table(spark, data_dir, EXTRACT_FILES), root)
    return read_parts(spark, os.path.join(root, "files"), _FILES).select(*SALVAGE_COLUMNS)
