"""The stage log of past loads: summaries and restart points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhaflow.operators.ranking import median_ranks, rank_values

# Load stages in the order a run executes them.
STAGES = ["raw", "bronze", "silver", "gold", "semantic"]


def _distinct_attempts(load_runs: DataFrame) -> DataFrame:
    # Rows equal in (run_id, stage) are copies of one attempt.
    return load_runs.dropDuplicates(["run_id", "stage"])


def stage_run_summary(load_runs: DataFrame) -> DataFrame:
    """Per stage: attempts, outcomes and exact median and max duration of successes."""
    runs = _distinct_attempts(load_runs).withColumn(
        "_secs",
        F.when(
            F.col("status") == "succeeded",
            F.unix_seconds("finished_at") - F.unix_seconds("started_at"),
        ),
    )
    counts = runs.groupBy("stage").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(F.col("status") == "succeeded").cast("long").alias("succeeded"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.count_if(F.col("status") == "running").cast("long").alias("running"),
        F.max("_secs").cast("long").alias("max_seconds"),
    )
    med = rank_values(runs, ["stage"], "_secs", median_ranks("_n"), count_col="_n").select(
        F.col("stage").alias("_stage"), ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median_seconds")
    )
    return counts.join(med, counts["stage"] == med["_stage"], "left").select(
        "stage", "attempts", "succeeded", "failed", "running", "median_seconds", "max_seconds"
    )


def resume_pending_loads(load_runs: DataFrame, payroll_rows: DataFrame) -> DataFrame:
    """Files whose load is unfinished or outdated, and the stage to restart from.

    A file's latest run has the greatest 'raw' start (ties to the greater
    run id). It restarts at 'raw' when it has no run or received data after
    that start; otherwise at the first stage its latest run did not finish.
    """
    runs = _distinct_attempts(load_runs)
    raw_starts = runs.where(F.col("stage") == "raw").select("run_id", "source_file", F.col("started_at").alias("raw_start"))
    latest = raw_starts.groupBy("source_file").agg(
        F.max_by(F.struct("run_id", "raw_start"), F.struct("raw_start", "run_id")).alias("r")
    ).select("source_file", F.col("r.run_id").alias("last_run_id"), F.col("r.raw_start").alias("raw_start"))
    done = runs.where(F.col("status") == "succeeded").groupBy("run_id").agg(
        F.collect_set("stage").alias("done")
    )
    files = payroll_rows.groupBy("source_file").agg(F.max("received_at").alias("last_received"))
    joined = files.join(latest, "source_file", "left").join(
        done, F.col("last_run_id") == done["run_id"], "left"
    )
    first_missing = F.lit(None).cast("string")
    for stage in reversed(STAGES):
        first_missing = F.when(
            ~F.array_contains(F.coalesce(F.col("done"), F.array().cast("array<string>")), stage), F.lit(stage)
        ).otherwise(first_missing)
    resume = F.when(
        F.col("last_run_id").isNull() | (F.col("last_received") > F.col("raw_start")), F.lit("raw")
    ).otherwise(first_missing)
    position = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("resume_stage"))
    return (
        joined.withColumn("resume_stage", resume)
        .where(F.col("resume_stage").isNotNull())
        .select(
            "source_file",
            "last_run_id",
            "resume_stage",
            (F.lit(len(STAGES) + 1) - position).cast("int").alias("stages_to_run"),
        )
    )
