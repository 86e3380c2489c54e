"""Merged dimension keys against a full build. All members are made up."""

from __future__ import annotations

import random

import pytest

from folhaflow.operators.member_merge import merge_members
from folhaflow.operators.ranking import dense_keys
from folhaflow.plans.dimensions import refresh_dimension, stored_dimension

COLS = ["a", "b"]
SCHEMA = "a string, b string"


@pytest.mark.parametrize("max_new", [1000, 3])
def test_keys_equal_a_full_build(spark, max_new):
    rng = random.Random(9)
    values = ["", "a", "Z", "é", "ab", "漢", "\U0001f600", "￿", None]
    tuples = [(rng.choice(values), rng.choice(values)) for _ in range(120)]
    merged = dense_keys(spark.createDataFrame([], SCHEMA), COLS, "k")
    for stop in (15, 40, 40, 120):
        seen = spark.createDataFrame(tuples[:stop], SCHEMA)
        merged = merge_members(merged, seen.repartition(3), "k", COLS, max_new=max_new)
        assert sorted(merged.collect(), key=lambda r: r["k"]) == sorted(dense_keys(seen, COLS, "k").collect(), key=lambda r: r["k"])


def test_stored_dimension_and_repeated_refresh(spark, scratch_dir):
    def people(*names):
        return spark.createDataFrame([(n,) for n in names], "matricula string")

    refresh_dimension(people("2", "4", None), scratch_dir, "dim_matricula")
    for _ in range(2):
        refresh_dimension(people("3", "4", "1"), scratch_dir, "dim_matricula")
    found = stored_dimension(spark, scratch_dir, "dim_matricula").collect()
    assert sorted(map(tuple, found)) == [(1, "1"), (2, "2"), (3, "3"), (4, "4"), (5, None)]
