"""Layer jobs that write: quarantine split, catalog publication, reruns."""

from __future__ import annotations

import os

from folhaflow.plans import layers, profiling


def test_quarantine_split_covers_silver(spark, sf_tiny, scratch_dir):
    quarantined = profiling.quarantine_bad_rows(spark, sf_tiny, output_dir=scratch_dir)
    accepted = spark.read.parquet(os.path.join(scratch_dir, "accepted"))
    total = spark.read.parquet(os.path.join(sf_tiny, "payroll_rows.parquet")).count()
    assert accepted.count() + quarantined.count() == total
    assert quarantined.where("size(reasons) = 0").count() == 0


def test_publish_readable_from_new_session_and_missing_report(spark, sf_tiny, scratch_dir):
    objects = {tuple(r) for r in layers.semantic_publish(spark, sf_tiny, output_dir=scratch_dir).collect()}
    assert ("semantic.data_quality_report", "table") in objects and len(objects) == 7
    other = spark.newSession()
    total = spark.read.parquet(os.path.join(sf_tiny, "payroll_rows.parquet")).count()
    assert other.table("semantic.vw_overview").first()["quantidade_registros"] == total
    assert other.table("gold.fct_vantagens").count() == total
    again = layers.publish_semantic(spark, os.path.join(scratch_dir, "gold"), None)
    assert {r["object_name"] for r in again.collect()} == {
        "semantic.vw_overview", "semantic.vw_municipios", "semantic.vw_unidades_gestoras",
        "semantic.vw_cargos", "semantic.vw_evolucao_mensal", "semantic.vw_data_quality",
    }
    missing = spark.table("semantic.vw_data_quality").collect()
    assert [tuple(r) for r in missing] == [("missing",)]


def test_bronze_rerun_replaces(spark, sf_tiny, scratch_dir):
    first = layers.bronze_load(spark, sf_tiny, output_dir=scratch_dir).count()
    second = layers.bronze_load(spark, sf_tiny, output_dir=scratch_dir).count()
    assert first == second == spark.read.parquet(os.path.join(sf_tiny, "payroll_rows.parquet")).count()


def test_layer_audit_is_stored_and_replaced_by_layer(spark, sf_tiny, scratch_dir):
    written = {r["table_name"]: r for r in layers.layer_metadata(spark, sf_tiny, output_dir=scratch_dir).collect()}
    layers.bronze_load(spark, sf_tiny, output_dir=scratch_dir)
    stored = {r["table_name"]: r for r in layers.read_audit(spark.newSession(), scratch_dir).collect()}
    assert len(written) == len(stored) == 10
    silver = spark.read.parquet(os.path.join(scratch_dir, "silver"))
    row = stored["silver_servidores"]
    assert (row["layer"], row["row_count"], row["column_count"]) == ("silver", silver.count(), 22)
    assert row["valor_parse_success"] == silver.where("valor_vantagem_decimal IS NOT NULL").count()
    assert row["data_admissao_parse_success"] == silver.where("data_admissao_date IS NOT NULL").count()
    assert stored["bronze_servidores"]["valor_parse_success"] is None
    assert stored["dim_cargo"]["column_count"] == 5


def test_star_join_gives_each_row_its_own_attributes(spark, sf_tiny, scratch_dir):
    joined = layers.star_join(spark, sf_tiny, output_dir=scratch_dir)
    columns = [c for c in joined.columns if c not in ("matricula_key", "valor_vantagem_decimal")]
    silver = spark.read.parquet(os.path.join(scratch_dir, "silver"))
    assert joined.select(columns).exceptAll(silver.select(columns)).count() == 0
    assert joined.count() == silver.count()


def test_published_overview_matches_job(spark, sf_small, scratch_dir):
    from folhaflow.plans import semantic

    layers.semantic_publish(spark, sf_small, output_dir=scratch_dir)
    published = spark.table("semantic.vw_overview").first().asDict()
    job = semantic.vw_overview(spark, sf_small).first().asDict()
    assert published["valor_vantagem_mediano"] == job["valor_vantagem_mediano"]
    assert published["valor_vantagem_total"] == job["valor_vantagem_total"]
    assert published["quantidade_registros"] == job["quantidade_registros"]
