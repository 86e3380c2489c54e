"""Semantic views and named metrics over the star.

Amounts are the decimal text rounded half away from zero to DECIMAL(18,2);
totals are exact DECIMAL(38,2) sums, means are the exact sum over the count
of amounts as a double, and medians are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhaflow.functions.amounts import amount_as_decimal
from folhaflow.operators.ranking import median_ranks, middle_bounds, middle_values, rank_values

AMOUNT = "_amount"


def with_amount(fact: DataFrame) -> DataFrame:
    return fact.withColumn(AMOUNT, amount_as_decimal("valor_vantagem_decimal"))


def total_amount() -> Column:
    return F.sum(AMOUNT).cast("decimal(38,2)")


def mean_amount() -> Column:
    # Sum and count are exact; one division rounds once to a double.
    return (F.sum(AMOUNT).cast("double") / F.count(AMOUNT)).cast("double")


def count_members(*cols: str) -> Column:
    """Distinct tuples of ``cols``, a tuple holding NULL counting as a member.

    Within one refresh a surrogate key stands for exactly one natural tuple,
    so this equals the distinct count of the dimension key.
    """
    return F.countDistinct(F.struct(*[F.col(c) for c in cols]))


# Named metrics of the semantic model: name -> aggregate over rows carrying
# the natural attributes and the rounded amount. The median is handled apart
# because it is not a combinable aggregate.
METRICS: dict[str, callable] = {
    "quantidade_registros": lambda: F.count(F.lit(1)),
    "matriculas_distintas": lambda: count_members("matricula"),
    "municipios_distintos": lambda: count_members("nome_municipio"),
    "unidades_gestoras_distintas": lambda: count_members(
        "codigo_unidade_gestora", "descricao_unidade_gestora", "nome_municipio"
    ),
    "valor_vantagem_total": total_amount,
    "valor_vantagem_medio": mean_amount,
}
MEDIAN_METRIC = "valor_vantagem_mediano"
ALL_METRICS = list(METRICS) + [MEDIAN_METRIC]


def _cents_as_amount(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def half_sum(lower: str, upper: str) -> Column:
    """Half the sum of two amounts, cut toward zero to cents."""
    return _cents_as_amount(F.expr(f"(CAST({lower} * 100 AS BIGINT) + CAST({upper} * 100 AS BIGINT)) div 2"))


def grouped_median(df: DataFrame, group_cols: list[str], out: str = MEDIAN_METRIC) -> DataFrame:
    """Exact median of the rounded amount per group, halved and cut toward zero."""
    ranked = rank_values(df, group_cols, AMOUNT, median_ranks("_n"), count_col="_n")
    return ranked.select(*group_cols, half_sum("_lo", "_hi").alias(out))


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Join on columns of the same names, NULL matching NULL; the left side's columns stay."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def pair_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row global aggregates side by side."""
    one = "_single_row"
    return left.withColumn(one, F.lit(1)).join(right.withColumn(one, F.lit(1)), one).drop(one)


def metric_query(rows: DataFrame, metrics: list[str], by: list[str]) -> DataFrame:
    """Evaluate named metrics grouped by attributes, NULL groups kept.

    ``rows`` carries one row per fact row with its natural attributes (Silver,
    or the fact joined to its dimensions).
    """
    unknown = [m for m in metrics if m not in ALL_METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}")
    df = with_amount(rows)
    plain = [METRICS[m]().alias(m) for m in metrics if m in METRICS]
    result = df.groupBy(*by).agg(*plain) if plain else df.select(*by).distinct()
    if MEDIAN_METRIC in metrics:
        med = grouped_median(df, by)
        result = join_null_safe(result, med, by) if by else pair_single_rows(result, med)
    return result.select(*by, *metrics)


VIEW_MEASURES = ["quantidade_registros", "matriculas_distintas", "valor_vantagem_total", "valor_vantagem_medio"]


def vw_municipios(rows: DataFrame) -> DataFrame:
    """Measures per municipality over all periods; the NULL name is a group."""
    return metric_query(rows, VIEW_MEASURES, ["nome_municipio"])


def vw_unidades_gestoras(rows: DataFrame) -> DataFrame:
    by = ["nome_municipio", "codigo_unidade_gestora", "descricao_unidade_gestora"]
    return metric_query(rows, VIEW_MEASURES, by)


def vw_cargos(rows: DataFrame) -> DataFrame:
    """Measures per position, uncoded positions included; the full label is ignored."""
    return metric_query(rows, VIEW_MEASURES, ["tipo_cargo", "codigo_cargo", "descricao_cargo_limpa"])


def vw_evolucao_mensal(rows: DataFrame) -> DataFrame:
    """Measures per reporting month, ascending by code point with NULL last."""
    return metric_query(rows, VIEW_MEASURES, ["ano_mes"]).orderBy(F.col("ano_mes").asc_nulls_last())


def vw_overview(rows: DataFrame) -> DataFrame:
    """One row of headline figures over the whole fact.

    The figures and the bounds of the median come from one pass, the median
    itself from a second one that counts the amounts between these bounds.
    """
    df = with_amount(rows).withColumn("_cents", (F.col(AMOUNT) * 100).cast("long"))
    figures = df.agg(
        *[METRICS[m]().alias(m) for m in METRICS],
        # Six-digit periods compare the same as numbers; an integer max keeps
        # the aggregate hash-based.
        F.lpad(F.max(F.col("ano_mes").cast("int")).cast("string"), 6, "0").alias("ultima_competencia"),
        F.count("_cents").alias("_n"),
        middle_bounds("_cents").alias("_bounds"),
    )
    head = figures.first()
    lower, upper = middle_values(df, "_cents", head["_n"], head["_bounds"]) if head["_n"] else (None, None)
    one = df.sparkSession.createDataFrame([(*head, lower, upper)], T.StructType([*figures.schema, *(T.StructField(c, T.LongType()) for c in ("_lo", "_hi"))]))
    return one.withColumn(MEDIAN_METRIC, _cents_as_amount(F.expr("(_lo + _hi) div 2"))).select(*METRICS, MEDIAN_METRIC, "ultima_competencia")


def conformed_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact joined to its dimensions, natural attributes in place of keys.

    This is how the published views read Gold; the dimension's tipo_cargo
    replaces the fact's own.
    """
    from folhaflow.schema import DIMENSIONS

    df = fact.drop("tipo_cargo") if "dim_cargo" in dims else fact
    for name, dim in dims.items():
        key, cols = DIMENSIONS[name]
        df = df.drop(*[c for c in cols if c in df.columns]).join(dim, key, "inner")
    return df
