"""Finishing stopped or outdated loads from the stage where they must restart."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators.layers import bronze_frame, silver_frame
from folhaflow.operators.runs import STAGES, resume_pending_loads
from folhaflow.plans.layers import publish_semantic, write_gold
from folhaflow.runtime import COMPRESSION, as_timestamp, broadcast_if_small, path_exists, stored


def write_layer(rows: DataFrame, root: str, layer: str, load: int) -> None:
    """Write the rows that one load gives a layer, in the load's own folder."""
    rows.write.mode("overwrite").parquet(os.path.join(root, layer, f"load={load}"), compression=COMPRESSION)


def current_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """A layer's rows: for each file, those of the last load that wrote it."""
    path = os.path.join(root, layer)
    rows = spark.read.option("basePath", path).parquet(path)
    file = "source_file" if layer == "raw" else "_source_file"
    last = stored(rows.groupBy(file).agg(F.max("load").alias("load")), "last-loads")
    return rows.join(broadcast_if_small(last), [file, "load"], "left_semi").drop("load")


def latest_received(rows: DataFrame) -> DataFrame:
    """The rows of each file's latest delivery."""
    last = stored(rows.groupBy("source_file").agg(F.max("received_at").alias("received_at")), "latest-deliveries")
    return rows.join(broadcast_if_small(last), ["source_file", "received_at"], "left_semi").select(*rows.columns)


def finish_loads(spark: SparkSession, load_runs: DataFrame, rows: DataFrame, root: str, run_time: datetime) -> DataFrame:
    """Run every pending file's stages from its restart stage through semantic.

    The layers under ``root`` are kept by load: a file's rows in a new load stand
    for its earlier ones, which are not touched. Gold is built from the current
    Silver and published. The run log under ``root`` is written last, so a stopped
    run is repeated in its own folders, and a finished one leaves nothing pending.

    Returns one row per file and stage run: ``source_file``, ``stage``, ``status`` and
    ``rows_out`` (NULL for semantic).
    """
    log_path = os.path.join(root, "load_runs")
    log = load_runs
    load = 1
    if path_exists(spark, log_path):
        own = spark.read.option("basePath", log_path).parquet(log_path)
        load = own.agg(F.max("load").alias("n")).first()["n"] + 1
        # A stage that was finished later stands for its failed attempt in the same run.
        log = load_runs.join(own, ["run_id", "stage"], "left_anti").select(*load_runs.columns)
        log = log.unionByName(own.select(*load_runs.columns))
    pending = stored(
        resume_pending_loads(log, rows).withColumn("first", F.lit(len(STAGES) + 1) - F.col("stages_to_run")), "pending-loads"
    )

    def files_at(stage: str) -> DataFrame:
        return pending.where(F.col("first") <= STAGES.index(stage) + 1).select("source_file")

    reached = {stage: files_at(stage).limit(1).count() > 0 for stage in STAGES}
    if reached["raw"]:
        received = rows.join(broadcast_if_small(files_at("raw")), "source_file", "left_semi").select(*rows.columns)
        write_layer(latest_received(received), root, "raw", load)
    if reached["bronze"]:
        raw = current_layer(spark, root, "raw").join(broadcast_if_small(files_at("bronze")), "source_file", "left_semi")
        write_layer(bronze_frame(raw.select(*rows.columns), run_time), root, "bronze", load)
    if reached["silver"]:
        files = broadcast_if_small(files_at("silver").withColumnRenamed("source_file", "_source_file"))
        bronze = current_layer(spark, root, "bronze")
        bronze = bronze.join(files, "_source_file", "left_semi").select(*bronze.columns)
        write_layer(silver_frame(bronze), root, "silver", load)
    if reached["gold"]:
        write_gold(current_layer(spark, root, "silver"), os.path.join(root, "gold"))
    if reached["semantic"]:
        publish_semantic(spark, os.path.join(root, "gold"), None)

    counts = latest_received(rows).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_in"))
    stages = F.slice(F.array(*map(F.lit, STAGES)), F.col("first"), F.col("stages_to_run"))
    at = as_timestamp(run_time)
    # An outdated or unknown file starts a new run; others go on with theirs.
    new_run = F.abs(F.xxhash64("source_file", F.lit(load)))
    done = pending.join(counts, "source_file").select(
        F.when(F.col("resume_stage") == "raw", new_run).otherwise(F.col("last_run_id")).alias("run_id"),
        F.explode(stages).alias("stage"),
        "source_file",
        at.alias("started_at"),
        at.alias("finished_at"),
        F.lit("succeeded").alias("status"),
        "rows_in",
    )
    done = done.withColumn("rows_out", F.when(F.col("stage") != "semantic", F.col("rows_in"))).drop("rows_in")
    if not reached["semantic"]:
        return done.select("source_file", "stage", "status", "rows_out")
    write_layer(done, root, "load_runs", load)
    written = spark.read.parquet(os.path.join(log_path, f"load={load}"))
    return written.select("source_file", "stage", "status", "rows_out")
