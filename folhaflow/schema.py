"""Fixed column contracts of the payroll extract and the layers built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 columns of a received payroll extract, in file order.
SOURCE_COLUMNS = [
    "nome_municipio",
    "codigo_unidade_gestora",
    "descricao_unidade_gestora",
    "cpf_cnpj",
    "nome_servidor",
    "tipo_cargo",
    "descricao_cargo",
    "valor_vantagem",
    "data_admissao",
    "matricula",
    "ano_mes",
]

# Delivery metadata that may travel beside the source fields in a row table.
DELIVERY_COLUMNS = ["source_file", "received_at"]

LINEAGE_COLUMNS = ["_ingested_at", "_source_file", "_row_hash"]

BRONZE_COLUMNS = SOURCE_COLUMNS + LINEAGE_COLUMNS

SILVER_DERIVED_COLUMNS = [
    "valor_vantagem_decimal",
    "valor_vantagem_cents",
    "valor_vantagem_format",
    "data_admissao_date",
    "competencia_date",
    "codigo_cargo",
    "descricao_cargo_limpa",
    "cargo_pattern_valid",
]

SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_DERIVED_COLUMNS

# Gold fact: source-record grain, surrogate keys in place of natural keys,
# and no name, tax-ID or registration text.
FACT_COLUMNS = [
    "ano_mes",
    "competencia_date",
    "matricula_key",
    "municipio_key",
    "unidade_gestora_key",
    "cargo_key",
    "tipo_cargo",
    "data_admissao_date",
    "valor_vantagem_decimal",
    "valor_vantagem_cents",
    "_row_hash",
]

# Natural columns of each dimension, in sort order, and its key name.
DIMENSIONS = {
    "dim_municipio": ("municipio_key", ["nome_municipio"]),
    "dim_unidade_gestora": (
        "unidade_gestora_key",
        ["codigo_unidade_gestora", "descricao_unidade_gestora", "nome_municipio"],
    ),
    "dim_cargo": (
        "cargo_key",
        ["codigo_cargo", "descricao_cargo_limpa", "descricao_cargo", "tipo_cargo"],
    ),
    "dim_matricula": ("matricula_key", ["matricula"]),
}

PRIVATE_COLUMNS = ["nome_servidor", "cpf_cnpj"]

SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])

PAYROLL_ROWS_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

AMOUNT_FORMATS = [
    "empty",
    "ptbr_decimal_comma",
    "dot_thousand_integer",
    "integer",
    "decimal_dot",
    "invalid",
]

# Candidate natural keys profiled by the quality report, named by their
# columns joined with '+'.
CANDIDATE_KEYS = {
    "matricula+ano_mes": ["matricula", "ano_mes"],
    "cpf_cnpj+ano_mes": ["cpf_cnpj", "ano_mes"],
    "matricula+codigo_unidade_gestora+ano_mes": ["matricula", "codigo_unidade_gestora", "ano_mes"],
    "cpf_cnpj+codigo_unidade_gestora+ano_mes": ["cpf_cnpj", "codigo_unidade_gestora", "ano_mes"],
}

ERROR_CHECKS = [
    "required_columns_present",
    "row_count_greater_than_zero",
    "ano_mes_valid",
    "valor_vantagem_parse_success",
    "data_admissao_parse_success",
    "codigo_unidade_gestora_not_null",
    "nome_municipio_not_null",
]

WARNING_CHECKS = ["data_admissao_no_future_dates", "descricao_cargo_pattern_valid"]

KEY_STATS_TYPE = T.StructType(
    [
        T.StructField("distinct", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("max_rows_per_key", T.LongType()),
    ]
)

QUALITY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("bronze_path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("required_columns", T.ArrayType(T.StringType())),
        T.StructField("null_counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("duplicate_full_rows", T.LongType()),
        T.StructField("valor_vantagem_formats", T.MapType(T.StringType(), T.LongType())),
        T.StructField("valor_vantagem_parse_failures", T.LongType()),
        T.StructField("data_admissao_parse_failures", T.LongType()),
        T.StructField("future_data_admissao_count", T.LongType()),
        T.StructField(
            "cargo_pattern_counts",
            T.StructType(
                [T.StructField("valid", T.LongType()), T.StructField("invalid", T.LongType())]
            ),
        ),
        T.StructField("candidate_keys", T.MapType(T.StringType(), KEY_STATS_TYPE)),
        T.StructField("error_checks", T.MapType(T.StringType(), T.BooleanType())),
        T.StructField("warning_checks", T.MapType(T.StringType(), T.BooleanType())),
        T.StructField("checks", T.MapType(T.StringType(), T.BooleanType())),
        T.StructField("overall_status", T.StringType()),
    ]
)
