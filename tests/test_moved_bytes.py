"""Rows that move between tasks carry short fingerprints and are not sorted for a lookup."""

from __future__ import annotations

import os

from payroll_fixtures import RECEIVED, payroll_frame, row
from pyspark.sql import functions as F

from folhaflow.operators import models
from folhaflow.operators.layers import silver_from_rows
from folhaflow.plans.quality_history import refresh_quality_reports


def _silver(spark):
    rows = [row(matricula=str(i % 3), valor_vantagem=f"{i},00") for i in range(9)]
    return silver_from_rows(payroll_frame(spark, rows), RECEIVED)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_profiles_hold_short_ids(spark, scratch_dir):
    refresh_quality_reports(payroll_frame(spark, [row(), row()]), scratch_dir)
    groups = spark.read.parquet(os.path.join(scratch_dir, "groups"))
    assert groups.select(F.length("row_group"), F.length("key_group"), "n").collect() == [(16, 16, 2)]


def test_scores_store_fingerprints_as_bytes_and_return_their_text(spark):
    silver = _silver(spark)
    scores = models.amount_anomaly_scores(silver)
    assert "_row_hash#" in _plan(scores) and "hex(" in _plan(scores)
    assert scores.select("_row_hash").exceptAll(silver.select("_row_hash")).count() == 0
