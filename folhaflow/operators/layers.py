"""Bronze and Silver as DataFrame transformations.

Bronze keeps the 11 source values untouched and adds lineage; Silver cleans
and types them. Both are narrow projections: no row is dropped, merged or
moved between partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhaflow.functions.amounts import add_amount_columns
from folhaflow.functions.dates import parse_hire_date, period_date, period_text
from folhaflow.functions.hashing import row_fingerprint
from folhaflow.functions.labels import split_coded_label
from folhaflow.functions.text import normalize_text
from folhaflow.runtime import as_timestamp, limit_code
from folhaflow.schema import DELIVERY_COLUMNS, SOURCE_COLUMNS


class HeaderContractError(ValueError):
    """The input's source columns differ from the 11-column contract."""


def check_source_columns(df: DataFrame, allowed_extra=tuple(DELIVERY_COLUMNS)) -> None:
    """Fail unless the source fields are exactly the 11 contract names in order.

    Delivery metadata columns (``allowed_extra``) may follow them.
    """
    cols = df.columns
    head, tail = cols[: len(SOURCE_COLUMNS)], cols[len(SOURCE_COLUMNS) :]
    if head != SOURCE_COLUMNS or any(c not in allowed_extra for c in tail):
        raise HeaderContractError(f"unexpected source columns: {cols}")


def bronze_frame(
    rows: DataFrame,
    run_time: datetime | Column,
    source_file: Column | str = "source_file",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Source rows as Bronze: the 11 raw values, run time, file name, fingerprint.

    Empty fields stay empty strings; nothing is trimmed or dropped. ``keep``
    carries extra input columns (such as received_at) after the lineage.
    """
    check_source_columns(rows, (*DELIVERY_COLUMNS, *keep))
    ts = run_time if isinstance(run_time, Column) else as_timestamp(run_time)
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    return rows.select(
        *[F.col(c) for c in SOURCE_COLUMNS],
        ts.alias("_ingested_at"),
        src.alias("_source_file"),
        row_fingerprint(SOURCE_COLUMNS).alias("_row_hash"),
        *[F.col(c) for c in keep],
    )


def silver_columns(keep: tuple[str, ...] = ()) -> list[Column]:
    """Projection to Silver's 22 columns (+ ``keep``) from cleaned Bronze columns
    that already carry the three amount columns."""
    cargo = split_coded_label("descricao_cargo", cleaned=True)
    return [
        *[F.col(c) for c in SOURCE_COLUMNS if c != "ano_mes"],
        period_text("ano_mes", cleaned=True).alias("ano_mes"),
        F.col("_ingested_at"),
        F.col("_source_file"),
        F.col("_row_hash"),
        F.col("valor_vantagem_decimal"),
        F.col("valor_vantagem_cents"),
        F.col("valor_vantagem_format"),
        parse_hire_date("data_admissao", cleaned=True).alias("data_admissao_date"),
        period_date("ano_mes", cleaned=True).alias("competencia_date"),
        cargo["codigo_cargo"].alias("codigo_cargo"),
        cargo["descricao_cargo_limpa"].alias("descricao_cargo_limpa"),
        cargo["cargo_pattern_valid"].alias("cargo_pattern_valid"),
        *[F.col(c) for c in keep],
    ]


def silver_frame(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze to Silver, one row per row.

    The 11 values are cleaned first (normalize_text); every parser then reads
    the cleaned value, which equals parsing the raw one since cleaning is
    idempotent. ``keep`` passes extra columns (such as received_at) through.
    """
    limit_code(bronze.sparkSession)
    cleaned = bronze.select(
        *[normalize_text(c).alias(c) for c in SOURCE_COLUMNS],
        *[F.col(c) for c in bronze.columns if c not in SOURCE_COLUMNS],
    )
    return add_amount_columns(cleaned, "valor_vantagem", cleaned=True).select(*silver_columns(keep))


def silver_from_rows(rows: DataFrame, run_time, keep: tuple[str, ...] = ()) -> DataFrame:
    """Received rows straight to Silver, Bronze lineage included."""
    return silver_frame(bronze_frame(rows, run_time, keep=keep), keep)

