"""Registrations followed over the months: trailing years, joiners and leavers in money, and identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number() -> Column:
    return (F.year("competencia_date") * 12 + F.month("competencia_date")).alias("month")


def _registration_months(silver: DataFrame) -> DataFrame:
    """Cents of each registration of a municipality in each month, with its months before and after.

    Rows without a registration are added up too, as NULL.
    """
    monthly = (
        silver.where("nome_municipio IS NOT NULL AND competencia_date IS NOT NULL")
        .groupBy("nome_municipio", "matricula", "ano_mes", _month_number())
        .agg(F.coalesce(F.sum("valor_vantagem_cents"), F.lit(0)).alias("cents"))
    )
    own = Window.partitionBy("nome_municipio", "matricula").orderBy("month")
    return monthly.select(
        "*", F.lead("month").over(own).alias("next"), F.lag("month").over(own).alias("prev"), F.lag("cents").over(own).alias("prev_cents")
    )


def trailing_year_municipio(silver: DataFrame, months: int = 12) -> DataFrame:
    """Distinct registrations and total cents of each municipality over the months up to each one.

    A registration counts from each month it is seen in until the window has left
    that month, or until it is seen again. So each of its months adds one and takes
    one away, and running sums give the distinct count without comparing months.
    """
    seen = _registration_months(silver)
    known = F.col("matricula").isNotNull()
    last = F.least("next", F.col("month") + months)
    steps = F.array(
        F.struct("month", "ano_mes", "cents", known.cast("long").alias("seen")),
        F.struct(last.alias("month"), F.lit(None).cast("string").alias("ano_mes"), F.lit(0).cast("long").alias("cents"), (-known.cast("long")).alias("seen")),
    )
    monthly = (
        seen.select("nome_municipio", F.inline(steps))
        .groupBy("nome_municipio", "month")
        .agg(F.max("ano_mes").alias("ano_mes"), F.sum("cents").alias("cents"), F.sum("seen").alias("seen"))
    )
    # One row is left for each municipality and month.
    by_month = Window.partitionBy("nome_municipio").orderBy("month")
    window = by_month.rangeBetween(1 - months, 0)
    return monthly.select(
        "nome_municipio",
        "ano_mes",
        F.count("ano_mes").over(window).alias("months_reported"),
        F.sum("seen").over(by_month).alias("matriculas_distintas"),
        F.sum("cents").over(window).alias("total_cents"),
    ).where("ano_mes IS NOT NULL")


def payroll_change_bridge(silver: DataFrame) -> DataFrame:
    """Each municipality's monthly change in cents, split by the registrations that caused it.

    Those that joined, left or changed in amount since the month before, and rows
    without a registration. The four parts add up to the change.
    """
    rows = _registration_months(silver)
    unknown, month = F.col("matricula").isNull(), F.col("month")
    stayed = F.coalesce(F.col("prev") == month - 1, F.lit(False))
    part = F.when(unknown, "unidentified").when(stayed, "changed").otherwise("joined")
    change = F.col("cents") - F.when(stayed, F.col("prev_cents")).otherwise(0)
    gone = F.coalesce(F.col("next") != month + 1, F.lit(True))
    steps = F.array(
        F.struct(month.alias("month"), "ano_mes", "cents", part.alias("part"), change.alias("change")),
        F.struct(
            (month + 1).alias("month"),
            F.lit(None).cast("string").alias("ano_mes"),
            F.lit(0).cast("long").alias("cents"),
            F.when(unknown, "unidentified").otherwise("left").alias("part"),
            F.when(gone, -F.col("cents")).otherwise(0).alias("change"),
        ),
    )
    parts = ["joined", "left", "changed", "unidentified"]
    monthly = (
        rows.select("nome_municipio", F.inline(steps))
        .groupBy("nome_municipio", "month")
        .agg(
            F.max("ano_mes").alias("ano_mes"),
            F.sum("cents").alias("total_cents"),
            *[F.sum(F.when(F.col("part") == p, F.col("change")).otherwise(0)).alias(f"{p}_cents") for p in parts],
        )
        .where("ano_mes IS NOT NULL")
    )
    by_month = Window.partitionBy("nome_municipio").orderBy("month")
    before = monthly.withColumn("prev", F.lag("month").over(by_month)).withColumn("prev_total_cents", F.lag("total_cents").over(by_month))
    return before.where("prev = month - 1").select(
        "nome_municipio", "ano_mes", "prev_total_cents", *[f"{p}_cents" for p in parts], "total_cents"
    )


#: Finding, the column that should identify something, and the column that should then have one value.
IDENTITY_FINDINGS = [
    ("matricula_unidades", "matricula", "codigo_unidade_gestora"),
    ("matricula_nomes", "matricula", "nome_servidor"),
    ("nome_matriculas", "nome_servidor", "matricula"),
]


def matricula_identity_profile(silver: DataFrame) -> DataFrame:
    """How many registrations have several units or names, and how many names several registrations.

    All findings share one pass. No name or registration is returned.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("finding"), F.col(identifier).alias("identifier"), F.col(value).alias("value"))
            for name, identifier, value in IDENTITY_FINDINGS
        ]
    )
    found = silver.select(F.inline(pairs)).where("identifier IS NOT NULL AND value IS NOT NULL").distinct()
    sizes = found.groupBy("finding", "identifier").agg(F.count("*").alias("n"))
    totals = sizes.groupBy("finding").agg(
        F.count("*").alias("identifiers"), F.count_if(F.col("n") > 1).alias("with_several"), F.max("n").alias("max_values")
    )
    names = silver.sparkSession.createDataFrame([(name,) for name, _, _ in IDENTITY_FINDINGS], "finding string")
    return names.join(totals, "finding", "left").na.fill(0)
