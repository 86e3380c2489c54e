"""Small payroll tables built in the tests. All names, units and tax IDs are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from folhaflow.schema import PAYROLL_ROWS_SCHEMA, SOURCE_COLUMNS

RECEIVED = datetime(2026, 3, 10, 12, 0, tzinfo=timezone.utc)


def row(**values):
    base = {c: "" for c in SOURCE_COLUMNS}
    base.update(values)
    return tuple(base[c] for c in SOURCE_COLUMNS) + (
        values.get("source_file", "extract_a.csv"),
        values.get("received_at", RECEIVED),
    )


def payroll_frame(spark, rows):
    return spark.createDataFrame(rows, PAYROLL_ROWS_SCHEMA)


# Three-row golden case: two units in two invented municipalities; the third
# position has no code.
GOLDEN_ROWS = [
    row(
        nome_municipio="Cidade Alpha", codigo_unidade_gestora="000101", descricao_unidade_gestora="UNIDADE ALPHA",
        cpf_cnpj="***.111.222-**", nome_servidor="PESSOA UM", tipo_cargo="Efetivos",
        descricao_cargo="00000023 - ANALISTA", valor_vantagem="3.490,31", data_admissao="02/01/2025",
        matricula="000000000000028", ano_mes="202601",
    ),
    row(
        nome_municipio="Cidade Alpha", codigo_unidade_gestora="000101", descricao_unidade_gestora="UNIDADE ALPHA",
        cpf_cnpj="***.333.444-**", nome_servidor="PESSOA DOIS", tipo_cargo="Cargo Comissionado",
        descricao_cargo="00000024 - ASSESSOR", valor_vantagem="1.700", data_admissao="15/03/2024",
        matricula="000000000000029", ano_mes="202601",
    ),
    row(
        nome_municipio="Cidade Beta", codigo_unidade_gestora="000202", descricao_unidade_gestora="UNIDADE BETA",
        cpf_cnpj="***.555.666-**", nome_servidor="PESSOA TRES", tipo_cargo="Eletivos",
        descricao_cargo="SEM CODIGO", valor_vantagem="2500", data_admissao="31/12/2023",
        matricula="000000000000030", ano_mes="202602",
    ),
]
