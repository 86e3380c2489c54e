"""Taking received files into Silver once each, with a ledger of what became of every file."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators.layers import bronze_frame, silver_frame
from folhaflow.plans.files import EXTRACT_FILES
from folhaflow.runtime import add_part, broadcast_if_small, latest_receipt, parts_written, read_parts, read_table, scratch_path, stored
from folhaflow.schema import SOURCE_COLUMNS
from folhaflow.sources import extracts

LEDGER_SCHEMA = (
    "file_id bigint, file_name string, decision string, rows_loaded bigint, total_cents bigint, checksum_sha256 string"
)


def _only(files: DataFrame, ids: DataFrame) -> DataFrame:
    """The files with the given ids. The ids travel, so that the bytes stay in place."""
    return files.join(broadcast_if_small(ids), "file_id", "left_semi")


def take_in(files: DataFrame, root: str, run_time: datetime) -> DataFrame:
    """Load the files that the ledger under ``root`` does not know yet, and return the ledger.

    A file is 'rejected' or 'empty' by the record check, 'duplicate' when the same
    bytes were loaded before or came earlier (by receipt, then id), else 'loaded'.
    Names play no part. Rows of loaded files go to Silver, and rejected files with
    their bytes to the quarantine.

    Each run writes one part of Silver, of the quarantine and, last, of the ledger.
    A run that stopped before its ledger part is repeated by the next one, which
    writes over what it left; a run without new files writes nothing.
    """
    spark = files.sparkSession
    ledger = os.path.join(root, "ledger")
    known = read_parts(spark, ledger, LEDGER_SCHEMA)
    new = _only(files, stored(files.select("file_id").join(known.select("file_id"), "file_id", "left_anti"), "new-files"))
    checked = stored(extracts.file_verdicts(new), "file-verdicts")
    if checked.isEmpty():
        return known

    # One file stands for each content. Joining it back by id keeps many copies apart.
    first = (
        checked.where("verdict = 'accepted'")
        .groupBy("checksum_sha256")
        .agg(F.min(F.struct("received_at", "file_id")).alias("first"))
        .join(known.where("decision = 'loaded'").select("checksum_sha256"), "checksum_sha256", "left_anti")
        .select(F.col("first.file_id").alias("file_id"), F.lit("loaded").alias("loaded"))
    )
    decision = F.when(F.col("verdict") != "accepted", F.col("verdict")).otherwise(F.coalesce("loaded", F.lit("duplicate")))
    decided = stored(checked.join(first, "file_id", "left").withColumn("decision", decision), "file-decisions")

    part = f"part={parts_written(spark, ledger)}"
    rejected = _only(new, decided.where("decision = 'rejected'").select("file_id"))
    rejected.write.mode("overwrite").parquet(os.path.join(root, "quarantine", part))

    loaded = _only(new, decided.where("decision = 'loaded'").select("file_id"))
    rows = extracts.csv_string_scan(loaded, ("file_id", "file_name"))
    rows = rows.select(*SOURCE_COLUMNS, F.col("file_name").alias("source_file"), "file_id")
    silver = silver_frame(bronze_frame(rows, run_time, keep=("file_id",)), keep=("file_id",))
    silver.write.mode("overwrite").parquet(os.path.join(root, "silver", part))

    totals = (
        spark.read.schema(silver.schema)
        .parquet(os.path.join(root, "silver", part))
        .groupBy("file_id")
        .agg(F.count("*").alias("rows"), F.sum("valor_vantagem_cents").alias("total_cents"))
    )
    entries = decided.join(totals, "file_id", "left").withColumn("rows_loaded", F.coalesce("rows", F.lit(0)))
    add_part(entries.select(*known.columns), ledger)
    return read_parts(spark, ledger, LEDGER_SCHEMA)


def file_intake(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take the received extract files into Silver and return the ledger, one row per file."""
    files = read_table(spark, data_dir, EXTRACT_FILES)
    ledger = take_in(files, output_dir or scratch_path(spark, "intake"), latest_receipt(files))
    return ledger.drop("checksum_sha256")
