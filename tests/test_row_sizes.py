"""What the jobs move and store for each row. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from folhaflow.operators import changes
from folhaflow.runtime import stored
from payroll_fixtures import payroll_frame, row

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _rows(spark):
    return payroll_frame(spark, [row(source_file="a.csv", received_at=T0)])


def _exchanges(df):
    """The lines of the plan that shuffle rows."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]


def test_change_feed_shuffles_fingerprints(spark):
    steps = stored(spark.createDataFrame([("a.csv", T0, None)], "source_file string, received_at timestamp, previous timestamp"), "steps")
    found = _exchanges(changes.delivery_changes(_rows(spark), steps))
    assert found and not any("nome_servidor" in line for line in found)


def test_stored_tables_are_compressed_well(spark):
    assert all(".zstd." in path for path in stored(_rows(spark), "rows").inputFiles())
