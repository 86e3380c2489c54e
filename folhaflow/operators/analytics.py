"""Payroll analytics over Silver: growth, rankings, quantiles, cohorts, gaps and shares."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow.operators.components import connected_components
from folhaflow.operators.ranking import nearest_rank, rank_values, running_count
from folhaflow.runtime import as_date, broadcast_if_small, stored


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def _total_cents() -> Column:
    return F.coalesce(F.sum("valor_vantagem_cents"), F.lit(0)).cast("long")


def monthly_growth_municipio(silver: DataFrame) -> DataFrame:
    """Month-over-month change of each municipality's total against the previous calendar month.

    Silver is aggregated once to one row per municipality and month; the
    previous month comes from a window over a municipality's few months and
    counts only when it is the calendar month just before.
    """
    monthly = (
        _not_null(silver, "nome_municipio", "competencia_date")
        .groupBy("nome_municipio", "ano_mes", "competencia_date")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), _total_cents().alias("total_cents"))
    )
    by_month = Window.partitionBy("nome_municipio").orderBy("competencia_date")
    prev_month = F.lag("competencia_date").over(by_month)
    prev_total = F.when(
        prev_month == F.add_months("competencia_date", -1), F.lag("total_cents").over(by_month)
    )
    with_prev = monthly.withColumn("prev_total_cents", prev_total)
    change = F.col("total_cents") - F.col("prev_total_cents")
    return with_prev.select(
        "nome_municipio",
        "ano_mes",
        "rows",
        "total_cents",
        "prev_total_cents",
        change.alias("change_cents"),
        F.when(F.col("prev_total_cents") != 0, change.cast("double") / F.col("prev_total_cents")).alias("growth"),
    )


def top_unidades_per_municipio(silver: DataFrame, k: int = 3) -> DataFrame:
    """Within each municipality, the k units with the highest total amount."""
    units = (
        _not_null(silver, "nome_municipio", "codigo_unidade_gestora")
        .groupBy("nome_municipio", "codigo_unidade_gestora")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), _total_cents().alias("total_cents"))
    )
    # One row per unit remains, so each municipality's window is small.
    order = Window.partitionBy("nome_municipio").orderBy(
        F.col("total_cents").desc(), F.col("codigo_unidade_gestora").asc()
    )
    return (
        units.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("nome_municipio", "rank", "codigo_unidade_gestora", "rows", "total_cents")
    )


def rollup_municipio_unidade(silver: DataFrame) -> DataFrame:
    """Unit totals with municipality subtotals and one grand total (ROLLUP)."""
    rolled = silver.rollup("nome_municipio", "codigo_unidade_gestora").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        _total_cents().alias("total_cents"),
        F.countDistinct("matricula").cast("long").alias("matriculas"),
    )
    level = F.when(F.col("_gid") == 0, "unit").when(F.col("_gid") == 1, "municipality").otherwise("all")
    return rolled.select(
        level.alias("level"), "nome_municipio", "codigo_unidade_gestora", "rows", "total_cents", "matriculas"
    )


def cargo_pay_quantiles(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank quartiles and 90th percentile of cents per position type."""
    rows = _not_null(silver, "tipo_cargo")
    ranks = {f"p{int(q * 100)}": nearest_rank(q) for q in (0.25, 0.5, 0.75, 0.9)}
    out = rank_values(rows, ["tipo_cargo"], "valor_vantagem_cents", ranks).where(F.col("n") > 0)
    return out.select("tipo_cargo", F.col("n").cast("long"), *[F.col(c).cast("long") for c in ranks])


def completed_years(start: Column, as_of: Column) -> Column:
    """Whole years from ``start`` to ``as_of``; a 29 February anniversary falls on 28 February."""
    years = F.year(as_of) - F.year(start)
    anniversary = F.add_months(start, years * 12)
    return years - F.when(anniversary > as_of, 1).otherwise(0)


def tenure_bands(silver: DataFrame, as_of: date) -> DataFrame:
    """Rows and distinct registrations per position type and length-of-service band."""
    ref = as_date(as_of)
    d = F.col("data_admissao_date")
    years = completed_years(d, ref)
    band = (
        F.when(d.isNull(), "unknown")
        .when(d > ref, "future")
        .when(years < 1, "<1")
        .when(years < 5, "1-4")
        .when(years < 10, "5-9")
        .when(years < 20, "10-19")
        .otherwise("20+")
    )
    return (
        silver.withColumn("band", band)
        .groupBy("tipo_cargo", "band")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.countDistinct("matricula").cast("long").alias("matriculas"))
    )


def hire_cohorts(silver: DataFrame) -> DataFrame:
    """Registrations of each hire-year cohort seen in each reporting month."""
    return (
        _not_null(silver, "matricula", "data_admissao_date", "ano_mes")
        .groupBy(F.year("data_admissao_date").alias("hire_year"), "ano_mes")
        .agg(F.countDistinct("matricula").cast("long").alias("matriculas"))
    )


def joiners_leavers(silver: DataFrame) -> DataFrame:
    """Per municipality and month: registrations present, joining and leaving.

    Each (municipality, month, registration) presence is matched with the
    same registration one calendar month earlier in one full outer join.
    """
    present = (
        _not_null(silver, "nome_municipio", "matricula", "competencia_date")
        .select("nome_municipio", "competencia_date", "matricula")
        .distinct()
    )
    now = present.withColumn("_now", F.lit(True))
    before = present.select(
        "nome_municipio",
        F.add_months("competencia_date", 1).alias("competencia_date"),
        "matricula",
        F.lit(True).alias("_before"),
    )
    both = now.join(before, ["nome_municipio", "competencia_date", "matricula"], "full")
    return (
        both.groupBy("nome_municipio", "competencia_date")
        .agg(
            F.count_if(F.col("_now").isNotNull()).cast("long").alias("present"),
            F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).cast("long").alias("joiners"),
            F.count_if(F.col("_before").isNotNull() & F.col("_now").isNull()).cast("long").alias("leavers"),
        )
        .where(F.col("present") > 0)
        .select(
            "nome_municipio",
            F.date_format("competencia_date", "yyyyMM").alias("ano_mes"),
            "present",
            "joiners",
            "leavers",
        )
    )


def matricula_month_totals(silver: DataFrame) -> DataFrame:
    """Per registration and month: entries, their total (NULL if none parsed) and units."""
    return (
        _not_null(silver, "matricula", "ano_mes")
        .groupBy("matricula", "ano_mes")
        .agg(
            F.count(F.lit(1)).cast("long").alias("entries"),
            F.sum("valor_vantagem_cents").cast("long").alias("total_cents"),
            F.countDistinct("codigo_unidade_gestora").cast("long").alias("units"),
        )
    )


def unit_reporting_gaps(silver: DataFrame) -> DataFrame:
    """Calendar months with no row of a unit between its first and last reported month.

    The few different unit months are stored, so every received row is parsed once.
    """
    reported = stored(silver.select("codigo_unidade_gestora", "competencia_date").distinct(), "unit-months")
    # Filtered only here: before the write, the filter would have every row parsed a second time.
    months = _not_null(reported, "codigo_unidade_gestora", "competencia_date")
    spans = months.groupBy("codigo_unidade_gestora").agg(
        F.min("competencia_date").alias("_first"), F.max("competencia_date").alias("_last")
    )
    expected = spans.select(
        "codigo_unidade_gestora",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("missing_month"),
    )
    return expected.join(
        months.withColumnRenamed("competencia_date", "missing_month"),
        ["codigo_unidade_gestora", "missing_month"],
        "left_anti",
    )


def amount_outliers_by_cargo(silver: DataFrame, t: float = 10.0) -> DataFrame:
    """Rows whose cents exceed their position code's median by more than t MADs.

    Medians are exact order statistics (rank ceil(n/2)). The typed rows are
    stored once, and each step reads them there. Per-code statistics are one row
    per code; they are sent to the rows, so that a code with many rows stays spread.
    """
    typed = stored(silver.select("_row_hash", "codigo_cargo", "ano_mes", "valor_vantagem_cents"), "typed-rows")
    # Filtered only here: before the write, the filter would have every row parsed a second time.
    rows = _not_null(typed, "codigo_cargo")
    half = F.expr("CAST(ceil(n / 2) AS BIGINT)")
    med = rank_values(rows, ["codigo_cargo"], "valor_vantagem_cents", {"median_cents": half})
    med = broadcast_if_small(stored(med.select("codigo_cargo", "median_cents"), "code-medians"))
    dev = rows.join(med, "codigo_cargo").withColumn("_dev", F.abs(F.col("valor_vantagem_cents") - F.col("median_cents")))
    mad = rank_values(dev, ["codigo_cargo"], "_dev", {"mad_cents": half})
    mad = broadcast_if_small(stored(mad.where("mad_cents > 0").select("codigo_cargo", "mad_cents"), "code-deviations"))
    return (
        dev.join(mad, "codigo_cargo")
        .where(F.col("valor_vantagem_cents") > F.col("median_cents") + F.lit(Decimal(str(t))) * F.col("mad_cents"))
        .select(
            "_row_hash",
            "codigo_cargo",
            "ano_mes",
            "valor_vantagem_cents",
            F.col("median_cents").cast("long"),
            F.col("mad_cents").cast("long"),
        )
    )


def amount_concentration(silver: DataFrame) -> DataFrame:
    """Gini coefficient of per-registration monthly totals, per municipality and month.

    With totals sorted ascending, sum |xi - xj| over ordered pairs equals
    2 * sum (2i - n - 1) x_i, so one running rank per group suffices; the
    ranks come from range-partitioned running counts, never a per-group sort
    in one task.
    """
    totals = (
        _not_null(silver, "nome_municipio", "ano_mes", "matricula")
        .groupBy("nome_municipio", "ano_mes", "matricula")
        .agg(F.sum("valor_vantagem_cents").alias("x"))
        .where(F.col("x") > 0)
    )
    ranked = running_count(totals, ["nome_municipio", "ano_mes"], ["x", "matricula"], total_col="n")
    weight = (2 * F.col("_cum") - F.col("n") - 1).cast("double") * F.col("x").cast("double")
    return ranked.groupBy("nome_municipio", "ano_mes").agg(
        F.max("n").cast("long").alias("registrations"),
        (F.sum(weight) / (F.max("n").cast("double") * F.sum(F.col("x").cast("double")))).alias("gini"),
    )


def approx_distinct_matriculas(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registrations per month (mergeable, fixed memory)."""
    return silver.groupBy("ano_mes").agg(
        F.approx_count_distinct("matricula", rsd).cast("double").alias("approx_matriculas")
    )


def approx_median_by_municipio(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median cents per municipality from mergeable quantile summaries (rank error 1/accuracy)."""
    return (
        _not_null(silver, "nome_municipio")
        .groupBy("nome_municipio")
        .agg(
            F.count("valor_vantagem_cents").cast("long").alias("n"),
            F.percentile_approx("valor_vantagem_cents", 0.5, accuracy).cast("long").alias("approx_median_cents"),
        )
        .where(F.col("n") > 0)
    )


def approx_top_cargos(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Position codes holding at least ``share`` of all rows.

    One aggregation pass: counts are combined map-side per code (so a hot
    code costs one partial row per task), and the table total is summed from
    the same counts. The counts reported are exact, which the allowed error
    admits.
    """
    counts = silver.groupBy("codigo_cargo").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("_n")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("codigo_cargo").isNotNull() & (F.col("c") >= F.lit(share) * F.col("_n")))
        .select("codigo_cargo", F.col("c").cast("double").alias("approx_rows"))
    )


def audit_sample(silver: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """Reproducible uniform sample of min(n, c) rows from each (municipality, month) stratum.

    Every row draws a number from a hash of the seed, its values and its
    occurrence among equal rows; a stratum keeps its n smallest. The draw does
    not depend on how the rows are partitioned. Rows are first cut at a
    threshold that keeps about n + 10 sqrt(n) + 10 of a stratum, so no task sorts
    a large one; a stratum cut too short falls back to all of its rows.
    """
    strata = ["nome_municipio", "ano_mes"]
    output = [*strata, "_source_file", "_row_hash", "valor_vantagem_cents"]
    counted = stored(silver.groupBy(*output).agg(F.count(F.lit(1)).alias("_n")), "sample-rows")
    drawn = counted.withColumn("_tie", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *output, "_tie"), 11) / F.lit(float(1 << 53))
    drawn = drawn.withColumn("_u", draw)
    margin = n + 10 * math.sqrt(n) + 10
    sizes = counted.groupBy(*strata).agg(F.sum("_n").alias("_c"))
    sizes = stored(sizes.withColumn("_cut", F.least(F.lit(1.0), F.lit(margin) / F.col("_c"))), "sample-strata")
    joined = _join_strata(drawn, broadcast_if_small(sizes), strata)
    candidates = joined.where(F.col("_u") <= F.col("_cut"))
    got = candidates.groupBy(*strata).agg(F.count(F.lit(1)).alias("_got"))
    found = _join_strata(sizes, got, strata, "left")
    short = found.where(F.coalesce("_got", F.lit(0)) < F.least(F.col("_c"), F.lit(n))).select(*strata)
    refill = _join_strata(joined.where(F.col("_u") > F.col("_cut")), short, strata)
    pool = candidates.unionByName(refill.select(*candidates.columns))
    order = Window.partitionBy(*strata).orderBy("_u", "_row_hash", "_source_file", "_tie")
    return pool.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).select(*output)


def _join_strata(left: DataFrame, right: DataFrame, strata: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_s_{c}") for c in strata], *[c for c in right.columns if c not in strata])
    cond = None
    for c in strata:
        term = left[c].eqNullSafe(r[f"_s_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_s_{c}" for c in strata])


def unit_transfer_components(silver: DataFrame) -> DataFrame:
    """Connected groups of unit codes linked by shared registrations.

    Every registration links its units to the smallest of them. These links are
    made distinct first, so the search runs over pairs of units and not over
    registrations, until nothing changes.
    """
    pairs = stored(
        _not_null(silver, "codigo_unidade_gestora", "matricula")
        .select(F.col("codigo_unidade_gestora").alias("a"), "matricula")
        .distinct(),
        "unit-registrations",
    )
    smallest = pairs.groupBy("matricula").agg(F.min("a").alias("b"))
    links = stored(pairs.join(smallest, "matricula").select("a", "b").distinct(), "unit-links")
    # A link of each unit to itself keeps units that share nobody.
    found = stored(connected_components(links.union(links.select("a", F.col("a").alias("b")))), "unit-components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("codigo_unidade_gestora"), F.col("component").alias("component_id"), "component_size"
    )


HISTORY_PAIR = ["codigo_unidade_gestora", "competencia_date", "descricao_unidade_gestora", "nome_municipio"]


def unit_pair_counts(silver: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows per (unit code, month, description, municipality), codes and months set.

    The counts are stored before rows without a code or month are left out, so every row is parsed once.
    """
    counts = silver.groupBy(*HISTORY_PAIR, *(extra or [])).agg(F.count(F.lit(1)).alias("_c"))
    return _not_null(stored(counts, "unit-pairs"), "codigo_unidade_gestora", "competencia_date")


def history_from_counts(pairs: DataFrame) -> DataFrame:
    """Versions of each unit code from its (month, pair) row counts.

    A month's attributes are its most frequent pair (ties to the smallest
    description, then municipality, NULL last); a version starts whenever
    the pair differs from the previous month in which the code appears.
    Windows run per code over its months, which stay few.
    """
    pairs = pairs.groupBy(*HISTORY_PAIR).agg(F.sum("_c").alias("_c"))
    pick = Window.partitionBy("codigo_unidade_gestora", "competencia_date").orderBy(
        F.col("_c").desc(),
        F.col("descricao_unidade_gestora").asc_nulls_last(),
        F.col("nome_municipio").asc_nulls_last(),
    )
    monthly = pairs.withColumn("_r", F.row_number().over(pick)).where("_r = 1").drop("_r", "_c")
    by_month = Window.partitionBy("codigo_unidade_gestora").orderBy("competencia_date")
    prev_d = F.lag("descricao_unidade_gestora").over(by_month)
    prev_m = F.lag("nome_municipio").over(by_month)
    first = F.row_number().over(by_month) == 1
    changed = first | ~(
        F.col("descricao_unidade_gestora").eqNullSafe(prev_d) & F.col("nome_municipio").eqNullSafe(prev_m)
    )
    starts = monthly.withColumn("_start", changed).where("_start")
    next_start = F.lead("competencia_date").over(by_month)
    return starts.select(
        "codigo_unidade_gestora",
        F.col("competencia_date").alias("valid_from"),
        "descricao_unidade_gestora",
        "nome_municipio",
        next_start.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def dim_unidade_history(silver: DataFrame) -> DataFrame:
    """Type-2 history of each unit code's (description, municipality) across months."""
    return history_from_counts(unit_pair_counts(silver))


def merge_unit_history(batch_silver: DataFrame, state_dir: str, batch_id: str) -> None:
    """Add newly arrived Silver rows to a stored unit history.

    The row counts of each batch are kept in their own folder under
    ``state_dir/counts``, so running a batch again replaces its own counts and
    no others. The versions under ``state_dir/history`` follow from the counts of
    all batches, which hold one row per code, month and pair and no payroll rows.
    """
    spark = batch_silver.sparkSession
    unit_pair_counts(batch_silver).write.mode("overwrite").parquet(f"{state_dir}/counts/batch={batch_id}")
    counts = spark.read.option("basePath", f"{state_dir}/counts").parquet(f"{state_dir}/counts")
    history_from_counts(counts).write.mode("overwrite").parquet(f"{state_dir}/history")
