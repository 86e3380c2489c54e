"""Distributed running counts: dense surrogate keys and exact rank statistics.

Both problems need "how many rows sort before this one". A global window
would put every row in one task, so instead the rows are range-partitioned
on the sort order, checkpointed (range bounds are sampled, so the assignment
must be fixed once), counted per partition, and each partition adds the
counts of the partitions before it. No task ever holds more than one range
partition, even when one group holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow.runtime import reliable_checkpoint

_PART = "_range_part"


def running_count(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weight_col: str | None = None,
    cum_col: str = "_cum",
    total_col: str = "_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum of ``weight_col`` (1 per row by default).

    Rows are ordered by ``order_cols`` ascending with NULL last inside each
    group of ``group_cols`` (NULL being a group value). ``total_col`` is the
    group's total weight. The order columns must not tie within a group.
    The number of range partitions is ``num_partitions``, or the session's
    shuffle partition count, coalesced at run time when the input is small.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    sort_cols = list(group_cols) + list(order_cols)
    order = [F.col(c).asc_nulls_last() for c in sort_cols]
    weighted = df.withColumn("_w", weight.cast("long"))
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged partitions still cover contiguous ranges.
    ranged = (
        weighted.repartitionByRange(num_partitions, *order)
        if num_partitions
        else weighted.repartitionByRange(*order)
    ).withColumn(_PART, F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)

    # One row per (partition, group): at most partitions + groups rows.
    per_part = ranged.groupBy(_PART, *group_cols).agg(F.sum("_w").alias("_pw"))
    by_group = Window.partitionBy(*[F.col(c) for c in group_cols]) if group_cols else Window.partitionBy()
    # Renamed copies keep the self-join unambiguous.
    offsets = per_part.select(
        F.col(_PART).alias("_op"),
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
        F.coalesce(
            F.sum("_pw").over(by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_pw").over(by_group).alias(total_col),
    )
    cond = F.col(_PART) == F.col("_op")
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    joined = ranged.join(offsets, cond, "inner").drop(
        "_op", *[f"_g{i}" for i in range(len(group_cols))]
    )
    within = (
        Window.partitionBy(F.col(_PART), *[F.col(c) for c in group_cols])
        .orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.withColumn(cum_col, F.col("_offset") + F.sum("_w").over(within)).drop(
        "_w", "_offset", _PART
    )


def dense_keys(df: DataFrame, cols: list[str], key_name: str) -> DataFrame:
    """Distinct tuples of ``cols`` numbered 1..N in ascending order, NULL last.

    Strings compare by Unicode code point (UTF-8 byte order). The key comes
    first, then the tuple columns. The numbering is the same under any
    partitioning of the input.
    """
    members = df.select(*cols).distinct()
    keyed = running_count(members, [], cols, cum_col=key_name)
    return keyed.select(F.col(key_name).cast("long").alias(key_name), *cols)


def rank_values(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    ranks: dict[str, Column],
    count_col: str = "n",
    weight_col: str | None = None,
) -> DataFrame:
    """Exact order statistics per group.

    ``ranks`` maps an output name to a 1-based rank expression written in
    terms of ``F.col(count_col)``, the group's row count. Each output is the
    value at that rank in ascending order (repeated values count). NULL
    values are left out (a group with none has count 0 and NULL values).
    One row per group: the group columns, the count and the ranked values.
    With ``weight_col`` a row stands for that many equal values (0 for NULL).

    Values are first counted (map-side combined), so repeated amounts cost
    nothing; running counts then place each rank without a per-group sort.
    """
    # NULL values form a histogram row of weight 0 (count of the value), which
    # sorts last and is never hit; filtering them out instead would push the
    # value's whole derivation into the scan filter.
    weight = F.sum(weight_col) if weight_col else F.count(value_col)
    hist = df.groupBy(*group_cols, value_col).agg(weight.alias("_c"))
    cum = running_count(hist, group_cols, [value_col], weight_col="_c", total_col=count_col)
    aggs = []
    for name, rank in ranks.items():
        hit = (F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum"))
        aggs.append(F.min(F.when(hit, F.col(value_col))).alias(name))
    return cum.groupBy(*group_cols).agg(F.max(count_col).alias(count_col), *aggs)


#: Most distinct values that the middle of a table is narrowed down to.
MAX_MIDDLE_VALUES = 50_000

#: With fewer, the margin below may hold more values than allowed and narrowing would not end.
MIN_MIDDLE_VALUES = 5_000

#: How far around the wanted ranks a quantile sketch is asked, and its accuracy.
_MARGIN, _ACCURACY = 0.0005, 10_000


def middle_bounds(value_col: str, low_share: float = 0.5, high_share: float = 0.5) -> Column:
    """Two values that have the ranks at the given shares of all values between them."""
    shares = [max(low_share - _MARGIN, 0.0), min(high_share + _MARGIN, 1.0)]
    return F.percentile_approx(value_col, shares, _ACCURACY)


def middle_values(
    df: DataFrame, value_col: str, n: int, bounds: list[int], max_values: int = MAX_MIDDLE_VALUES
) -> tuple[int, int]:
    """The exact lower and upper middle of ``n`` whole numbers, without sorting them.

    ``bounds`` come from ``middle_bounds`` over the same rows. Values between them are
    counted one by one, all smaller ones together. Where too many different
    values lie between, new bounds are drawn inside the old ones. NULL values do not count.
    """
    value, max_values = F.col(value_col), max(max_values, MIN_MIDDLE_VALUES)
    ranks = (n + 1) // 2, n // 2 + 1
    while True:
        low, high = bounds
        inside = value.between(low, high)
        counted = df.where(value <= high).groupBy(F.when(inside, value).alias("v")).agg(F.count("*").alias("c"))
        rows = counted.limit(max_values + 2).collect()
        if len(rows) <= max_values + 1:
            break
        below, held = df.agg(F.count_if(value < low), F.count_if(inside)).first()
        shares = [(rank - below) / held for rank in ranks]
        bounds = df.where(inside).agg(middle_bounds(value_col, *shares)).first()[0]
    found, seen = [], 0
    # The row without a value has all smaller ones.
    for row in sorted(rows, key=lambda r: (r["v"] is not None, r["v"] or 0)):
        seen += row["c"]
        found += [row["v"]] * sum(seen - row["c"] < rank <= seen for rank in ranks)
    return found[0], found[1]


def nearest_rank(q: float, count_col: str = "n") -> Column:
    """Rank of the q-quantile by nearest rank: smallest r with r >= q * n."""
    # Decimal arithmetic: 0.9 * 30 must be exactly 27, not 27.000000000000004.
    exact = F.ceil(F.lit(str(q)).cast("decimal(12,8)") * F.col(count_col))
    return F.greatest(F.lit(1), exact).cast("long")


def median_ranks(count_col: str = "n") -> dict[str, Column]:
    """Ranks of the lower and upper middle values."""
    return {"_lo": F.expr(f"({count_col} + 1) div 2"), "_hi": F.expr(f"{count_col} div 2 + 1")}
