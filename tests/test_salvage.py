"""Records recovered from rejected files. All files and records are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from folhaflow.plans.salvage import salvage_files, salvage_rejected_files
from folhaflow.schema import SOURCE_COLUMNS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
HEADER = ";".join(SOURCE_COLUMNS)
GOOD = 'X;1;U;;"A; B";T;1 - C;1,50;01/01/2020;7;202601'


def _files(spark, *contents):
    rows = [(i, f"{i}.csv", T0 + timedelta(days=-i), c if isinstance(c, bytes) else c.encode()) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, file_name string, received_at timestamp, content binary")


def test_intact_records_are_recovered_once(spark, scratch_dir):
    spaced = f"{HEADER.upper().replace('_', ' ')};EXTRA\n{GOOD};more\n{GOOD}\n{GOOD};a;b\nshort;1\n"
    files = _files(
        spark,
        f"{HEADER}\n{GOOD}\n{GOOD}\n1;2\n",
        f"{HEADER}\n{GOOD}\n{GOOD}\n1;2\n",  # the same bytes, received earlier
        spaced,
        f"matricula;{HEADER}\n{GOOD}\n",
        f"{HEADER}\n{GOOD}\n",  # accepted
        f"{HEADER}\n".encode() + b"\xff;1\n" + GOOD.encode(),
        "",
    )
    for _ in range(2):
        salvage_files(files, scratch_dir)
    found = {r["file_id"]: tuple(r)[1:5] for r in spark.read.parquet(os.path.join(scratch_dir, "files")).select(
        "file_id", "recoverable", "rows_recovered", "rows_quarantined", "total_cents").collect()}
    assert found == {
        1: (True, 2, 1, 300), 2: (True, 2, 2, 300), 3: (False, 0, 1, None), 5: (False, 0, 2, None), 6: (False, 0, 0, None),
    }
    silver = spark.read.parquet(os.path.join(scratch_dir, "silver"))
    assert {r["nome_servidor"] for r in silver.collect()} == {"A; B"} and silver.count() == 4
    assert spark.read.parquet(os.path.join(scratch_dir, "quarantine")).where("file_id = 2 AND record = 'short;1'").count() == 1
