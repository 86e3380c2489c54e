"""A feed of row changes from the received deliveries, for copies that follow without reloading.

Under one folder lie ``changes`` and ``deliveries`` (those compared so far). Each run
adds a part to both, the deliveries last; a run that stopped before that is done anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.operators.changes import delivery_changes
from folhaflow.plans.common import payroll_rows, with_silver
from folhaflow.runtime import parts_written, read_parts, scratch_path, stored

_CHANGES = (
    "source_file string, received_at timestamp, change string, old_row_hash string, new_row_hash string, "
    "old_cents bigint, new_cents bigint"
)


def extend_feed(rows: DataFrame, root: str) -> None:
    """Add the changes of every delivery that the feed has not compared yet.

    ``rows`` must still hold the last compared delivery of each file. A delivery
    that turns up after a newer one of its file was compared is left out.
    """
    spark = rows.sparkSession
    deliveries = os.path.join(root, "deliveries")
    part = parts_written(spark, deliveries)
    known = read_parts(spark, deliveries, "source_file string, received_at timestamp")
    last = known.groupBy("source_file").agg(F.max("received_at").alias("last"))
    own = Window.partitionBy("source_file").orderBy("received_at")
    arrived = rows.select("source_file", "received_at").distinct().join(last, "source_file", "left")
    arrived = arrived.where("last IS NULL OR received_at >= last").withColumn("previous", F.lag("received_at").over(own))
    steps = stored(arrived.where("last IS NULL OR received_at > last").drop("last"), "new-deliveries")
    if steps.isEmpty():
        return
    # Sorted by delivery, so that readers of one open few row groups.
    order = ["source_file", "received_at", "new_row_hash", "old_row_hash"]
    changes = delivery_changes(rows, steps).repartitionByRange(*order).sortWithinPartitions(*order)
    changes.write.mode("overwrite").parquet(os.path.join(root, "changes", f"part={part}"))
    steps.drop("previous").coalesce(1).write.mode("overwrite").parquet(os.path.join(deliveries, f"part={part}"))


def changes_since(spark: SparkSession, root: str) -> DataFrame:
    """All changes of the feed. A filter on ``source_file`` and ``received_at`` reads one delivery's."""
    parts = parts_written(spark, os.path.join(root, "deliveries"))
    if not parts:
        return spark.createDataFrame([], _CHANGES)
    return spark.read.schema(_CHANGES).parquet(*[os.path.join(root, "changes", f"part={i}") for i in range(parts)])


def delivery_change_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare each received delivery with the one before it and return all changes."""
    root = output_dir or scratch_path(spark, "change-feed")
    extend_feed(payroll_rows(spark, data_dir), root)
    return changes_since(spark, root)


DELIVERY_CHANGE_FEED_SQL = with_silver("""
, steps AS (SELECT source_file, received_at, LAG(received_at) OVER (PARTITION BY source_file ORDER BY received_at) AS previous
            FROM (SELECT DISTINCT source_file, received_at FROM payroll_rows)),
-- Silver's fingerprint and cents of each different raw row.
cents AS (SELECT DISTINCT _row_hash, valor_vantagem_cents AS cents FROM silver),
raw AS (SELECT *, ROW(nome_municipio, codigo_unidade_gestora, descricao_unidade_gestora, cpf_cnpj, nome_servidor, tipo_cargo,
                      descricao_cargo, data_admissao, matricula, ano_mes) AS others,
               sha256(concat_ws('|', coalesce(nome_municipio, ''), coalesce(codigo_unidade_gestora, ''),
                 coalesce(descricao_unidade_gestora, ''), coalesce(cpf_cnpj, ''), coalesce(nome_servidor, ''),
                 coalesce(tipo_cargo, ''), coalesce(descricao_cargo, ''), coalesce(valor_vantagem, ''),
                 coalesce(data_admissao, ''), coalesce(matricula, ''), coalesce(ano_mes, ''))) AS h
        FROM payroll_rows),
copies AS (SELECT source_file, received_at, others, valor_vantagem, h,
                  ROW_NUMBER() OVER (PARTITION BY source_file, received_at, others, valor_vantagem) AS copy FROM raw),
old AS (SELECT s.source_file, s.received_at, others, valor_vantagem, h, copy
        FROM steps s JOIN copies c ON c.source_file = s.source_file AND c.received_at = s.previous),
left_new AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, received_at, others ORDER BY valor_vantagem, copy) AS place
             FROM copies ANTI JOIN old USING (source_file, received_at, others, valor_vantagem, copy)),
left_old AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, received_at, others ORDER BY valor_vantagem, copy) AS place
             FROM old ANTI JOIN copies USING (source_file, received_at, others, valor_vantagem, copy))
SELECT source_file, received_at,
       CASE WHEN o.h IS NULL THEN 'insert' WHEN n.h IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.h AS old_row_hash, n.h AS new_row_hash, a.cents AS old_cents, b.cents AS new_cents
FROM left_old o FULL JOIN left_new n USING (source_file, received_at, others, place)
LEFT JOIN cents a ON a._row_hash = o.h LEFT JOIN cents b ON b._row_hash = n.h""")
