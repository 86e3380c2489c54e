"""Dimensions with dense, sorted keys that follow the received rows without being built anew."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from folhaflow.operators.layers import silver_from_rows
from folhaflow.operators.member_merge import merge_members
from folhaflow.plans.common import RunContext, payroll_rows, receipt_slices
from folhaflow.runtime import add_part, parts_written, scratch_path
from folhaflow.schema import DIMENSIONS


def stored_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A dimension as its last refresh left it; empty before the first."""
    key, cols = DIMENSIONS[name]
    schema = ", ".join([f"{key} bigint", *[f"{c} string" for c in cols]])
    parts = parts_written(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"part={parts - 1}"))


def refresh_dimension(silver: DataFrame, path: str, name: str) -> None:
    """Bring a stored dimension up to date with more Silver rows.

    Its keys are then those of a full build over all rows so far. Rows without new
    members write nothing, so a refresh may be repeated, also after a stop.
    """
    key, cols = DIMENSIONS[name]
    before = stored_dimension(silver.sparkSession, path, name)
    after = merge_members(before, silver, key, cols)
    if after.count() > before.count():
        add_part(after, path)


def dim_matricula_refresh(spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None) -> DataFrame:
    """Keep the registration dimension current as rows arrive, in ``batches`` slices by receipt."""
    rows = payroll_rows(spark, data_dir)
    run_time = RunContext.for_rows(rows).run_time
    path = os.path.join(output_dir or scratch_path(spark, "dimensions"), "dim_matricula")
    for batch in receipt_slices(rows, batches):
        refresh_dimension(silver_from_rows(batch, run_time), path, "dim_matricula")
    return stored_dimension(spark, path, "dim_matricula")
