"""Differences between successive deliveries of a file, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow.functions.amounts import add_amount_columns
from folhaflow.functions.hashing import row_fingerprint
from folhaflow.runtime import broadcast_if_small
from folhaflow.schema import SOURCE_COLUMNS

CHANGE_COLUMNS = ["source_file", "received_at", "change", "old_row_hash", "new_row_hash", "old_cents", "new_cents"]


def delivery_changes(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that lead from one delivery of a file to the next.

    ``steps`` has ``source_file``, ``received_at`` and ``previous`` (NULL for the first
    delivery). Rows equal in all raw values cancel one for one. Of those left, old
    and new rows that differ only in the amount are paired in the order of their amounts.
    """
    news = F.struct(F.col("received_at").alias("step"), F.lit(1).alias("sign"))
    # A delivery is the new side of its own step and the old side of the next one.
    next_step = F.lead("received_at").over(Window.partitionBy("source_file").orderBy("received_at"))
    known = steps.select("source_file", "received_at").union(
        steps.where("previous IS NOT NULL").select("source_file", "previous")
    ).distinct().withColumn("next", next_step)
    known = known.join(steps.select("source_file", "received_at", F.lit(True).alias("own")), ["source_file", "received_at"], "left")
    sides = F.array(F.when(F.col("own"), news), F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("step"), F.lit(-1).alias("sign"))))
    # Fingerprints stand for the values, and rows that may cancel or pair are brought together once.
    others = [c for c in SOURCE_COLUMNS if c != "valor_vantagem"]
    row = ["valor_vantagem", "others", "row_hash"]
    marked = rows.select(
        "source_file",
        "received_at",
        "valor_vantagem",
        F.unhex(F.sha2(F.to_json(F.struct(*others)), 256)).alias("others"),
        F.unhex(row_fingerprint(SOURCE_COLUMNS)).alias("row_hash"),
    ).repartition("source_file", "others")
    counted = marked.groupBy("source_file", "received_at", *row).agg(F.count("*").alias("n"))
    net = (
        counted.join(broadcast_if_small(known), ["source_file", "received_at"])
        .select("source_file", *row, "n", F.inline(F.filter(sides, lambda s: s.isNotNull())))
        .groupBy("source_file", "step", *row)
        .agg(F.sum(F.col("n") * F.col("sign")).alias("n"))
        .where("n <> 0")
    )
    left_over = add_amount_columns(
        net.select("source_file", "step", (F.col("n") > 0).alias("is_new"), F.abs("n").alias("n"), *row), "valor_vantagem"
    )
    # Equal rows are one row here, so the window holds one for each different amount.
    order = Window.partitionBy("source_file", "step", "others", "is_new").orderBy("valor_vantagem")
    placed = left_over.withColumn("end", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    places = F.explode(F.sequence(F.col("end") - F.col("n") + 1, F.col("end"))).alias("place")
    single = placed.select("source_file", "step", "others", "is_new", "row_hash", F.col("valor_vantagem_cents").alias("cents"), places)

    def side(column: str, new: bool) -> Column:
        return F.max(F.when(F.col("is_new") == new, F.col(column)))

    pairs = single.groupBy("source_file", "step", "others", "place").agg(
        side("row_hash", False).alias("old_row_hash"),
        side("row_hash", True).alias("new_row_hash"),
        side("cents", False).alias("old_cents"),
        side("cents", True).alias("new_cents"),
    )
    change = F.when(F.col("old_row_hash").isNull(), "insert").when(F.col("new_row_hash").isNull(), "delete").otherwise("update")
    hashes = {c: F.lower(F.hex(c)) for c in ("old_row_hash", "new_row_hash")}
    return pairs.withColumn("change", change).withColumns(hashes).withColumn("received_at", F.col("step")).select(*CHANGE_COLUMNS)
