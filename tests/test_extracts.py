"""Received CSV files held as bytes: header verdicts, record checks and parsing.

The file contents below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from folhaflow.schema import SOURCE_COLUMNS

HEADER = ";".join(SOURCE_COLUMNS)
GOOD = 'Cidade Alpha;000101;"UNIDADE; ALPHA";***.111.222-**;PESSOA UM;Efetivos;"1 - A ""B""";1,00;01/01/2020;000000000000001;202601'
NEWLINE = 'Cidade Beta;000202;"UNIDADE\nBETA";***.111.222-**;PESSOA DOIS;Efetivos;1 - A;;01/01/2020;000000000000002;NA'
SHORT = "Cidade;000101;U;***.111.222-**;P;E;1 - A;1,00;01/01/2020;1"


def _files(spark, contents):
    when = datetime(2026, 1, 5, tzinfo=timezone.utc)
    rows = [(i + 1, f"extract {i + 1}.csv", when, bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, file_name string, received_at timestamp, content binary")


def test_only_whole_json_objects_are_reports(spark):
    from folhaflow.sources.reports import parse_documents

    # Made-up documents; only the first two are one valid JSON object.
    documents = ['{"row_count": 5}', ' {"row_count": 6}\n', '{"row_count": 5} x', '{"row_count": 5}{}', '{"row_count": 5},{}',
                 '{"row_count": 5}]', "{'row_count': 5}", "[1]", "5", "", None]
    rows = spark.createDataFrame([(d,) for d in documents], "document string")
    assert [r["parse_ok"] for r in parse_documents(rows).collect()] == [True, True] + [False] * 9
