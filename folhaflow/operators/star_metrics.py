"""Named metrics computed from the stored star, by any attributes of its dimensions.

The fact is grouped by surrogate keys first. Only the groups are joined to the
dimensions, and then grouped again by the attributes asked for, so no single fact
row meets a dimension.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhaflow.operators.ranking import median_ranks, rank_values
from folhaflow.operators.views import (
    ALL_METRICS,
    AMOUNT,
    MEDIAN_METRIC,
    half_sum,
    join_null_safe,
    pair_single_rows,
    with_amount,
)
from folhaflow.schema import DIMENSIONS

#: Distinct counts, by the surrogate key that they count.
MEMBER_METRICS = {
    "matriculas_distintas": "matricula_key",
    "municipios_distintos": "municipio_key",
    "unidades_gestoras_distintas": "unidade_gestora_key",
}

#: Attributes that the fact has itself.
FACT_ATTRIBUTES = ("ano_mes", "competencia_date", "data_admissao_date")

#: Where an attribute is taken from when several dimensions have it: the first of these.
_LOOKUP_ORDER = ("dim_municipio", "dim_cargo", "dim_unidade_gestora", "dim_matricula")


def attribute_sources(by: list[str]) -> dict[str, list[str]]:
    """The dimensions that the attributes come from, each with its share of ``by``."""
    sources: dict[str, list[str]] = {}
    for attribute in by:
        if attribute not in FACT_ATTRIBUTES:
            name = next((n for n in _LOOKUP_ORDER if attribute in DIMENSIONS[n][1]), None)
            if name is None:
                raise ValueError(f"unknown attribute: {attribute}")
            sources.setdefault(name, []).append(attribute)
    return sources


def star_metrics(fact: DataFrame, dimensions: Mapping[str, DataFrame], metrics: list[str], by: list[str]) -> DataFrame:
    """The named metrics by the given attributes, one row per group, NULL groups kept.

    ``fact`` and ``dimensions`` (by name) are the tables of one refresh. Records and
    amounts are summed, members are counted from distinct pairs of group and key, and
    the median comes from counts of equal amounts, so all results are exact. Without
    attributes there is one row.
    """
    unknown = [m for m in metrics if m not in ALL_METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}")
    sources = attribute_sources(by)
    keys = [a for a in by if a in FACT_ATTRIBUTES] + [DIMENSIONS[name][0] for name in sources]
    rows = with_amount(fact)

    def named(groups: DataFrame) -> DataFrame:
        """Put attributes in place of the surrogate keys that groups are made of."""
        for name, attributes in sources.items():
            key = DIMENSIONS[name][0]
            side = dimensions[name].select(F.col(key).alias("_member"), *attributes)
            groups = groups.join(side, groups[key] == side["_member"]).drop("_member")
        return groups

    sums = named(rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.count(AMOUNT).alias("_amounts"), F.sum(AMOUNT).alias("_sum")))
    total = F.sum("_sum").cast("decimal(38,2)")
    results = [
        sums.groupBy(*by).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("quantidade_registros"),
            total.alias("valor_vantagem_total"),
            F.try_divide(F.sum("_sum").cast("double"), F.sum("_amounts")).alias("valor_vantagem_medio"),
        )
    ]
    for metric in metrics:
        if metric in MEMBER_METRICS:
            member = F.col(MEMBER_METRICS[metric]).alias("_counted")
            pairs = named(rows.select(*keys, member).distinct())
            results.append(pairs.groupBy(*by).agg(F.countDistinct("_counted").alias(metric)))
        elif metric == MEDIAN_METRIC:
            equal = named(rows.groupBy(*keys, AMOUNT).agg(F.count(AMOUNT).alias("_equal")))
            ranked = rank_values(equal, by, AMOUNT, median_ranks("_n"), count_col="_n", weight_col="_equal")
            results.append(ranked.select(*by, half_sum("_lo", "_hi").alias(metric)))
    joined = reduce(lambda a, b: join_null_safe(a, b, by) if by else pair_single_rows(a, b), results)
    return joined.select(*by, *metrics)
