"""Putting new members into a dimension whose keys follow its sorted order."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhaflow.operators.ranking import dense_keys
from folhaflow.runtime import stored

#: Most new members that are sent to all tasks. With more, sorting all members again costs no more.
MAX_NEW_MEMBERS = 100_000


def _place(values: Iterable[str | None]) -> tuple:
    """Sorts by code point (as UTF-8 does), NULL last."""
    return tuple((value is None, (value or "").encode()) for value in values)


def merge_members(
    dimension: DataFrame, candidates: DataFrame, key: str, cols: list[str], max_new: int = MAX_NEW_MEMBERS
) -> DataFrame:
    """The dimension with the candidates that it lacks, keyed as if it were built anew.

    ``dimension`` has a member for each distinct tuple of the text columns ``cols``,
    numbered 1..N in ascending order with NULL last; ``candidates`` may repeat. Only new
    members are sorted. Each stored one moves up by the number of new members before
    it, found by binary search where it lies, so stored members are neither sorted
    nor shuffled for their keys.
    """
    known = dimension.select(*[F.col(c).alias(f"_known_{c}") for c in cols])
    distinct = candidates.select(*cols).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in cols]
    new = stored(distinct.join(known, same, "left_anti"), "new-members")
    n = new.count()
    if not n:
        return dimension.select(key, *cols)
    if n > max_new:
        return dense_keys(dimension.select(*cols).union(new), cols, key)

    added = sorted(new.collect(), key=_place)
    places = [_place(member) for member in added]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)
            before = [bisect(places, _place(member)) for member in members]
            keys = [k + b for k, b in zip(batch.column(0).to_pylist(), before, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *batch.columns[1:], pa.array(before, pa.int64())], names=names)

    names = [key, *cols, "_before"]
    schema = ", ".join([f"`{key}` bigint", *[f"`{c}` string" for c in cols], "_before bigint"])
    moved = stored(dimension.select(F.col(key).cast("long"), *cols).mapInArrow(move, schema), "moved-members")
    # Stored members by how many new ones precede them, at most one row per new member and one more.
    between = {r["_before"]: r["n"] for r in moved.groupBy("_before").agg(F.count("*").alias("n")).collect()}
    earlier = accumulate(between.get(i, 0) for i in range(n))
    rows = [(stored_before + i, *member) for i, (stored_before, member) in enumerate(zip(earlier, added, strict=True), 1)]
    return moved.drop("_before").union(dimension.sparkSession.createDataFrame(rows, moved.drop("_before").schema))
