"""The versioned table: stops, restarts, old versions and merged files. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from folhaflow.plans.deliveries import load_months, restore_month, silver_table, version_totals
from folhaflow.sources.versions import VersionedTable
from payroll_fixtures import payroll_frame, row

T0 = datetime(2026, 1, 31, 23, 30, tzinfo=timezone.utc)
SCHEMA = "source_file string, received_at timestamp, v int"


def _frame(spark, *rows):
    return spark.createDataFrame([(name, T0 + timedelta(days=day), v) for name, day, v in rows], SCHEMA)


def _values(table, version=None):
    return sorted((r["source_file"], r["v"]) for r in table.read(version).collect())


@pytest.fixture()
def table(spark, scratch_dir):
    return VersionedTable(spark, scratch_dir, _frame(spark, ("", 0, 0)).schema)


def test_every_version_stays_readable(spark, table):
    assert _values(table) == [] and table.batches() == set()
    table.merge(_frame(spark, ("a", 0, 1), ("a", 0, 1), ("b", 0, 2)), F.lit("one"))
    table.merge(_frame(spark, ("a", 1, 3), ("a", 2, 4), ("c d/e=f", 1, 5)), F.lit("two"))
    table.merge(_frame(spark, ("a", 1, 9)), F.lit("late"))
    first, last = [("a", 1), ("a", 1), ("b", 2)], [("a", 4), ("b", 2), ("c d/e=f", 5)]
    assert [_values(table, n) for n in range(3)] == [first, last, last]
    # The last version's folders hold its rows and no others.
    live = table.entries().select("load", "delivery")
    assert table.stored_rows().join(live, ["load", "delivery"]).count() == 3
    assert table.restore(0) == 3 and _values(table) == first and table.batches() == {"one"}
    assert _values(table, 1) == last


def test_a_stop_between_any_two_steps(spark, table):
    table.merge(_frame(spark, ("a", 0, 1)), F.lit("one"))
    second = _frame(spark, ("a", 1, 2), ("b", 1, 3))
    # Rows were stored, but the run stopped before the version was complete.
    table.store(second, F.lit("two"))
    assert _values(table) == [("a", 1)] and table.batches() == {"one"}
    table.merge(second, F.lit("two"))
    table.merge(second, F.lit("two"))
    assert _values(table) == [("a", 2), ("b", 3)] and table.versions() == 2


def test_several_batches_in_one_pass(spark, table):
    table.merge(_frame(spark, ("a", 2, 1)), F.lit("0"))
    # By its value, each row belongs to batch 1, 2 or 3; file b comes in two parts.
    rows = _frame(spark, ("a", 1, 1), ("b", 1, 1), ("b", 1, 2), ("a", 3, 2), ("c", 5, 2), ("c", 4, 3), ("c", 4, 2))
    table.merge(rows, F.col("v").cast("string"))
    assert [_values(table, n) for n in range(1, 4)] == [[("a", 1), ("b", 1)], last := [("a", 2), ("b", 1), ("b", 2), ("c", 2)], last]
    assert table.versions() == 4 and table.stored_rows().count() == 5


def test_merging_small_files(spark, table):
    for n in range(3):
        table.merge(_frame(spark, ("a", 0, n), ("b", n, n)).repartition(2), F.lit(str(n)))
    before = _values(table)
    assert table.compact() == 3 and _values(table) == before == _values(table, 2)
    files = table.read_entries(table.entries()).inputFiles()
    assert len([f for f in files if "load=" in f]) == 1 and table.compact() == 3
    # A batch whose rows were moved is still known.
    table.merge(_frame(spark, ("a", 0, 1)), F.lit("1"))
    assert _values(table) == before


def test_files_do_not_multiply_with_deliveries(spark, table):
    rows = _frame(spark, *[(f"f{n}", n, n) for n in range(40)]).coalesce(2)
    table.merge(rows, F.lit("one"))
    assert len(_values(table)) == 40 and len(table.stored_rows().inputFiles()) <= 2


def test_months_of_receipt(spark, scratch_dir):
    def amounts(name, day, *values):
        return [row(valor_vantagem=v, source_file=name, received_at=T0 + timedelta(days=day)) for v in values]

    january = payroll_frame(spark, amounts("a", 0, "1,00", "x"))
    both = january.union(payroll_frame(spark, amounts("a", 1, "2,00") + amounts("b", 1, "3,00", "3,00")))
    load_months(january, scratch_dir, T0)
    # The second run finds January done and takes February only.
    table = load_months(both, scratch_dir, T0)
    totals = {tuple(r) for r in version_totals(table).collect()}
    assert totals == {(date(2026, 1, 1), 1, 2, 100), (date(2026, 2, 1), 2, 3, 800)}
    # Each run also merged small files, as a version of its own.
    assert table.versions() == 4
    restore_month(table, date(2026, 1, 1))
    assert silver_table(spark, scratch_dir).read().count() == 2
    with pytest.raises(ValueError):
        restore_month(table, date(2025, 1, 1))
