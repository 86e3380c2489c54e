"""Inputs shared by the jobs: received rows, Silver and the star of one refresh."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators.layers import silver_from_rows
from folhaflow.operators.star import Star
from folhaflow.runtime import latest_receipt, limit_code, read_table, resplit, table_path

PAYROLL_ROWS = "payroll_rows"

_SILVER_SQL_FILE = os.path.join(os.path.dirname(__file__), "silver_duckdb.sql")


def with_silver(select_sql: str) -> str:
    """Prefix a DuckDB query with the Silver CTE (``silver``) of payroll_rows."""
    with open(_SILVER_SQL_FILE, encoding="utf-8") as fh:
        cte = fh.read()
    return f"WITH {cte.strip()}\n{select_sql.strip()}"


@dataclass(frozen=True)
class RunContext:
    """Run time and the as-of date used by date checks.

    By default the run time is the latest receipt in the input, so rerunning a
    job over the same rows gives the same output.
    """

    run_time: datetime
    as_of: date

    @classmethod
    def for_rows(cls, rows: DataFrame, run_time: datetime | None = None, as_of: date | None = None):
        rt = run_time or latest_receipt(rows)
        return cls(run_time=rt, as_of=as_of or rt.date())


def payroll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_code(spark)
    return resplit(read_table(spark, data_dir, PAYROLL_ROWS), table_path(data_dir, PAYROLL_ROWS))


def silver_of(
    spark: SparkSession,
    data_dir: str,
    keep: tuple[str, ...] = (),
    run_time: datetime | None = None,
) -> DataFrame:
    """Silver of the received payroll rows in ``data_dir``.

    The run time only fills _ingested_at. Analyses that never read it leave it
    unset; the column is then the query's start time and is pruned away.
    """
    rows = payroll_rows(spark, data_dir)
    rt = run_time if run_time is not None else F.current_timestamp()
    return silver_from_rows(rows, rt, keep=keep)


def star_of(spark: SparkSession, data_dir: str) -> Star:
    return Star(silver_of(spark, data_dir))


def receipt_slices(rows: DataFrame, slices: int) -> list[DataFrame]:
    """The rows in order of receipt, cut into at most ``slices`` parts of about equal size.

    Only the cut times reach the driver. Rows received at one instant stay together.
    """
    micros = F.unix_micros("received_at")
    shares = [i / slices for i in range(1, slices)]
    cuts = rows.agg(F.percentile_approx(micros, shares or [1.0]).alias("c")).first()["c"] or []
    bounds = [None, *sorted(set(cuts if shares else [])), None]
    return [
        rows.where((micros > lo if lo is not None else F.lit(True)) & (micros <= hi if hi is not None else F.lit(True)))
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)
    ]
