"""Extract files and stored reports of the data folder against Python's csv and json modules."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import os

import pyarrow.parquet as pq

from folhaflow.plans import profiling


def _python_view(content: bytes):
    if not content:
        return None, []
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "not_utf8", []
    records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
    return records[0] if records else None, records[1:]


def test_latest_report_and_trend(spark, sf_small):
    table = pq.read_table(os.path.join(sf_small, "quality_reports.parquet")).to_pylist()
    valid = []
    for r in table:
        try:
            doc = json.loads(r["document"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            valid.append((r, doc))
    best = max(valid, key=lambda x: (x[0]["written_at"], x[0]["report_id"]))
    latest = profiling.vw_data_quality(spark, sf_small).first()
    assert latest["report_id"] == best[0]["report_id"]
    assert latest["overall_status"] == best[1].get("overall_status")
    assert latest["row_count"] == best[1].get("row_count")
    loaded = profiling.report_json_load(spark, sf_small).collect()
    assert len(loaded) == len(table)
    assert sum(1 for r in loaded if r["parse_ok"]) == len(valid)
