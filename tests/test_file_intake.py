"""File intake: what is loaded, once, over repeated and stopped runs. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from folhaflow.plans.intake import file_intake, take_in
from folhaflow.schema import SOURCE_COLUMNS

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)
HEADER = ";".join(SOURCE_COLUMNS) + "\n"


def _content(*amounts, header=HEADER):
    return (header + "".join(f"X;000101;U;;P;T;C;{a};;1;202601\n" for a in amounts)).encode()


def _files(spark, files):
    rows = [(i, name, T0 + timedelta(days=day), bytearray(content)) for i, name, day, content in files]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, received_at timestamp, content binary")


FILES = [
    (1, "b.csv", 3, _content("1,00", "1,00")),
    (2, "a.csv", 1, _content("1,00", "1,00")),  # the same bytes, received first
    (3, "a.csv", 2, _content("5,00", "x")),  # another content under a known name
    (4, "bad.csv", 1, _content("1,00", header="other\n")),
    (5, "none.csv", 1, _content()),
    (6, "none.csv", 2, b""),
    (7, "text.csv", 2, _content("?")),
]
LEDGER = {
    1: ("duplicate", 0, None),
    2: ("loaded", 2, 200),
    3: ("loaded", 2, 500),
    4: ("rejected", 0, None),
    5: ("empty", 0, None),
    6: ("rejected", 0, None),
    7: ("loaded", 1, None),
}


def _ledger(df):
    rows = df.collect()
    found = {r["file_id"]: (r["decision"], r["rows_loaded"], r["total_cents"]) for r in rows}
    assert len(found) == len(rows)
    return found


def _silver(spark, root):
    rows = spark.read.parquet(os.path.join(root, "silver"))
    return sorted((r["file_id"], r["_source_file"], r["valor_vantagem"]) for r in rows.collect())


def test_each_content_is_loaded_once(spark, scratch_dir):
    files = _files(spark, FILES)
    assert _ledger(take_in(files, scratch_dir, T0)) == LEDGER
    silver = _silver(spark, scratch_dir)
    assert silver == [(2, "a.csv", "1,00"), (2, "a.csv", "1,00"), (3, "a.csv", "5,00"), (3, "a.csv", "x"), (7, "text.csv", "?")]
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).collect()
    assert {r["file_id"]: bytes(r["content"]) for r in quarantine} == {4: FILES[3][3], 6: b""}

    assert _ledger(take_in(files, scratch_dir, T0)) == LEDGER
    more = _files(spark, [*FILES, (8, "c.csv", 0, FILES[0][3]), (9, "c.csv", 9, _content("7,00"))])
    assert _ledger(take_in(more, scratch_dir, T0)) == {**LEDGER, 8: ("duplicate", 0, None), 9: ("loaded", 1, 700)}
    assert _silver(spark, scratch_dir) == [*silver, (9, "c.csv", "7,00")]


def test_a_stopped_run_is_repeated(spark, scratch_dir):
    take_in(_files(spark, FILES[:3]), scratch_dir, T0)
    take_in(_files(spark, FILES), scratch_dir, T0)
    # As after a stop before the ledger of the second run was complete.
    os.remove(os.path.join(scratch_dir, "ledger", "part=1", "_SUCCESS"))
    assert _ledger(take_in(_files(spark, FILES), scratch_dir, T0)) == LEDGER
    assert len(_silver(spark, scratch_dir)) == 5


def test_no_files(spark, scratch_dir):
    assert take_in(_files(spark, []), scratch_dir, T0).count() == 0
