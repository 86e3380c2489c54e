"""Row release without personal fields, coarsened until every group is large enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhaflow.runtime import broadcast_if_small, stored

RELEASE_KEYS = ["ano_mes", "nome_municipio", "tipo_cargo", "codigo_cargo"]
#: Columns left out at each level of detail.
_COARSENED = [(), ("codigo_cargo",), ("codigo_cargo", "nome_municipio")]


def public_rows(silver: DataFrame, k: int = 5) -> DataFrame:
    """Rows whose combination of RELEASE_KEYS covers at least ``k`` registrations, and their detail.

    Rows in smaller groups lose their position code, then their municipality,
    and are grouped anew each time. What is still too rare, and any row
    without a registration, is withheld.
    """
    rows = silver.where(F.col("matricula").isNotNull()).select(*RELEASE_KEYS, "matricula", "valor_vantagem_cents")
    left, released = stored(rows, "release-rows"), None
    for detail, hidden in enumerate(_COARSENED, 1):
        keys = [F.lit(None).cast("string").alias(c) if c in hidden else F.col(c) for c in RELEASE_KEYS]
        # A struct compares NULL as equal to NULL.
        grouped = left.select(*keys, "matricula", "valor_vantagem_cents").withColumn("_group", F.struct(*RELEASE_KEYS))
        large = grouped.groupBy("_group").agg(F.countDistinct("matricula").alias("n")).where(F.col("n") >= k).select("_group")
        large = broadcast_if_small(stored(large, "release-groups"))
        found = grouped.join(large, "_group", "left_semi").select(
            *RELEASE_KEYS, "valor_vantagem_cents", F.lit(detail).alias("detail")
        )
        released = found if released is None else released.unionByName(found)
        left = grouped.join(large, "_group", "left_anti").drop("_group")
    return released
