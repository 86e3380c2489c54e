"""Chunked CSV files against Python's csv module and against whole files. The records are made up."""

from __future__ import annotations

import csv
import io
import os
import random
from collections import Counter

import pytest
from folhaflow.schema import SOURCE_COLUMNS
from folhaflow.sources.chunked_csv import chunked_string_scan, split_files


def _file(rng, n):
    """Bytes and values of a file whose fields hold quotes, delimiters, line ends and long characters."""
    values = [["".join(rng.choices(['"', ";", "\n", "\r\n", "a", "é", "漢", " "], k=rng.randint(0, 5))) for _ in SOURCE_COLUMNS] for _ in range(n)]
    out = io.StringIO()
    writer = csv.writer(out, delimiter=";", lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerows([SOURCE_COLUMNS, *values])
    return (rng.choice(["", "﻿"]) + out.getvalue()).encode(), values


@pytest.mark.parametrize("size", [1, 7, 64, 100_000])
def test_chunks_equal_python_csv(spark, size):
    rng = random.Random(size)
    files = [_file(rng, n) for n in ((1, 4) if size == 1 else (0, 1, 30, 60))]
    ragged = files[-1][0] + b"one;two\n"
    table = spark.createDataFrame([*enumerate(f for f, _ in files), (90, ragged), (91, b""), (92, b"a;b\n1;2\n"), (93, None)], "file_id long, content binary")
    found = Counter(tuple(r) for r in chunked_string_scan(split_files(table, size)).collect())
    assert found == Counter((i, *row) for i, (_, values) in enumerate(files) for row in values)
