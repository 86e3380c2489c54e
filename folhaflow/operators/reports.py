"""Dashboard reports: ranked top-k lists, filter values and pt-BR display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow.functions.formatting import ptbr_integer, ptbr_money, round_half_away


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a full, tie-free order), numbered from 1.

    Spark plans orderBy + limit as a distributed top-k (each task keeps k
    rows), so only k rows per task ever move.
    """
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so a single ordered window is cheap here.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def top_municipios(vw_municipios: DataFrame, k: int = 30) -> DataFrame:
    order = [F.col("valor_vantagem_total").desc_nulls_last(), F.col("nome_municipio").asc_nulls_last()]
    return ranked_top(vw_municipios, order, k)


def top_unidades(vw_unidades: DataFrame, municipio: str | None = None, k: int = 50) -> DataFrame:
    df = vw_unidades if municipio is None else vw_unidades.where(F.col("nome_municipio") == F.lit(municipio))
    order = [
        F.col("valor_vantagem_total").desc_nulls_last(),
        F.col("nome_municipio").asc_nulls_last(),
        F.col("codigo_unidade_gestora").asc_nulls_last(),
        F.col("descricao_unidade_gestora").asc_nulls_last(),
    ]
    return ranked_top(df, order, k)


def top_cargos(vw_cargos: DataFrame, k: int = 50) -> DataFrame:
    order = [
        F.col("quantidade_registros").desc(),
        F.col("tipo_cargo").asc_nulls_last(),
        F.col("codigo_cargo").asc_nulls_last(),
        F.col("descricao_cargo_limpa").asc_nulls_last(),
    ]
    return ranked_top(vw_cargos, order, k)


def municipio_values(vw_unidades: DataFrame) -> DataFrame:
    """Distinct non-NULL municipality names of the unit view, sorted."""
    return (
        vw_unidades.select("nome_municipio")
        .where(F.col("nome_municipio").isNotNull())
        .distinct()
        .orderBy("nome_municipio")
    )


def totals_by_tipo_cargo(vw_cargos: DataFrame) -> DataFrame:
    """Records and total per position type; a NULL type is left out."""
    return (
        vw_cargos.where(F.col("tipo_cargo").isNotNull())
        .groupBy("tipo_cargo")
        .agg(
            F.sum("quantidade_registros").cast("long").alias("quantidade_registros"),
            F.coalesce(F.sum("valor_vantagem_total"), F.lit(0)).cast("decimal(38,2)").alias("valor_vantagem_total"),
        )
    )


def format_overview(overview: DataFrame) -> DataFrame:
    """The six headline figures as pt-BR display text."""
    return overview.select(
        ptbr_integer("quantidade_registros").alias("registros"),
        F.col("municipios_distintos").cast("string").alias("municipios"),
        F.col("unidades_gestoras_distintas").cast("string").alias("unidades"),
        F.col("matriculas_distintas").cast("string").alias("matriculas"),
        ptbr_money("valor_vantagem_total").alias("valor_total"),
        F.col("ultima_competencia"),
    )


def ptbr_municipios(vw_municipios: DataFrame) -> DataFrame:
    """The municipality view as pt-BR text, in export order."""
    return vw_municipios.orderBy(
        F.col("valor_vantagem_total").desc_nulls_last(), F.col("nome_municipio").asc_nulls_last()
    ).select(
        F.col("nome_municipio"),
        ptbr_integer("quantidade_registros").alias("quantidade_registros"),
        ptbr_integer("matriculas_distintas").alias("matriculas_distintas"),
        ptbr_money("valor_vantagem_total").alias("valor_vantagem_total"),
        ptbr_money(round_half_away("valor_vantagem_medio", 2)).alias("valor_vantagem_medio"),
    )


def write_semicolon_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one UTF-8, ';'-delimited CSV file with a header.

    One file is what spreadsheet readers expect; the input is a small report
    (one row per municipality), so a single writer task is bounded.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
