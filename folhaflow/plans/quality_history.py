"""The quality report kept current: every delivery is profiled once, and each month of loading gets its report.

Everything is stored under one folder:

- ``groups``: for every delivery, how often it has each different row and registration month.
- ``counts``: for every delivery, its rows and the rows that fail each check.
- ``reports``: one report for each month of receipt.

Each refresh adds one part to all three, the reports last. One that stopped before that is done anew.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.functions.hashing import group_id
from folhaflow.operators.layers import silver_from_rows
from folhaflow.operators.quality import error_reasons
from folhaflow.operators.stewardship import utc_date
from folhaflow.plans.common import payroll_rows, with_silver
from folhaflow.runtime import as_date, as_timestamp, broadcast_if_small, parts_written, read_parts, scratch_path, stored
from folhaflow.schema import CANDIDATE_KEYS, SOURCE_COLUMNS

REGISTRATION_KEY = "matricula+ano_mes"

_GROUPS = "delivery string, row_group binary, key_group binary, n bigint"
_CHECKS = ["no_amount", "no_date", "bad", "odd"]
_COUNTS = (
    "delivery string, source_file string, received_at timestamp, load_month date, hire_month date, "
    "rows bigint, no_amount bigint, no_date bigint, bad bigint, odd bigint"
)
_REPORTS = (
    "load_month date, row_count bigint, duplicate_full_rows bigint, valor_vantagem_parse_failures bigint, "
    "data_admissao_parse_failures bigint, future_data_admissao_count bigint, registration_keys bigint, "
    "duplicate_registration_keys bigint, overall_status string"
)


def _profile(rows: DataFrame) -> DataFrame:
    """The different rows of each delivery, with their number and the checks they fail.

    ``hire_month`` is the month of a hire date after the month of receipt.
    """
    tz = rows.sparkSession.conf.get("spark.sql.session.timeZone")
    silver = silver_from_rows(rows, F.current_timestamp(), keep=("received_at",))
    hired = F.col("data_admissao_date")
    marked = silver.select(
        F.col("_source_file").alias("source_file"),
        "received_at",
        group_id(SOURCE_COLUMNS).alias("row_group"),
        group_id(CANDIDATE_KEYS[REGISTRATION_KEY]).alias("key_group"),
        F.trunc(hired, "month").alias("hire_month"),
        F.col("valor_vantagem_decimal").isNull().alias("no_amount"),
        hired.isNull().alias("no_date"),
        (F.size(error_reasons()) > 0).alias("bad"),
        (~F.col("cargo_pattern_valid")).alias("odd"),
    )
    # Equal rows fail the same checks, so one of them speaks for all.
    same = [F.max(c).alias(c) for c in ["hire_month", *_CHECKS]]
    groups = marked.groupBy("source_file", "received_at", "row_group", "key_group").agg(F.count("*").alias("n"), *same)
    groups = groups.withColumns(
        {
            "delivery": F.md5(F.concat_ws(":", F.unix_micros("received_at").cast("string"), "source_file")),
            "load_month": F.trunc(utc_date(F.col("received_at"), tz), "month"),
        }
    )
    return groups.withColumn("hire_month", F.when(F.col("hire_month") > F.col("load_month"), F.col("hire_month")))


def _add(df: DataFrame, root: str, name: str, part: int) -> None:
    """Write a table's part, over the remains of a refresh that stopped."""
    df.write.mode("overwrite").parquet(os.path.join(root, name, f"part={part}"))


def _until() -> Column:
    """Month in which a newer delivery of the same file arrived; NULL for the last one."""
    later = Window.partitionBy("source_file").orderBy(F.unix_micros("received_at")).rangeBetween(1, Window.unboundedFollowing)
    return F.min("load_month").over(later)


def _ends(start: Column, end: Column) -> Column:
    """A row for the month in which something begins to count (sign 1) and one for its end (sign -1)."""
    return F.inline(F.array(*[F.struct(m.alias("month"), F.lit(s).alias("sign")) for m, s in ((start, 1), (end, -1))]))


def _running(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Sums of the changes up to each month. There is one row a month, so one task holds them."""
    monthly = changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in columns])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", *[F.sum(c).over(so_far).alias(c) for c in columns])


def _row_totals(counts: DataFrame) -> DataFrame:
    """Rows, failed checks and hire dates in the future among the current rows of each month."""
    live = counts.withColumn("until", _until()).where("until IS NULL OR until > load_month")
    sums = ["rows", *_CHECKS]
    held = live.select(_ends(F.col("load_month"), F.col("until")), *sums).select(
        "month", *[(F.col("sign") * F.col(c)).alias(c) for c in sums], F.lit(0).alias("future")
    )
    # A hire date stops being in the future when its month has come.
    ahead = live.where("hire_month IS NOT NULL").select(_ends(F.col("load_month"), F.least("until", "hire_month")), "rows")
    ahead = ahead.select("month", *[F.lit(0).alias(c) for c in sums], (F.col("sign") * F.col("rows")).alias("future"))
    return _running(held.unionByName(ahead).where("month IS NOT NULL"), [*sums, "future"])


def _by_group(groups: DataFrame) -> DataFrame:
    """Occurrences of whole rows and of registration months, one below the other: ``is_key, group, month, n``."""
    both = F.array(
        F.struct(F.lit(False).alias("is_key"), F.col("row_group").alias("group")),
        F.struct(F.lit(True).alias("is_key"), F.col("key_group").alias("group")),
    )
    return groups.select(F.inline(both), "month", "n").groupBy("is_key", "group", "month").agg(F.sum("n").alias("n"))


def _distinct_totals(
    new: DataFrame, old: DataFrame, lives: DataFrame, last: DataFrame, reported: date | None
) -> DataFrame:
    """Different rows, registration months and repeated ones among the current rows of each new month.

    Only groups of new and of replaced deliveries can change a count. ``last`` is
    the newest report, of the month ``reported``, from which the counts go on.
    """
    lives = broadcast_if_small(lives)
    begun = new.join(lives, "delivery").select("row_group", "key_group", _ends(F.col("load_month"), F.col("until")), "n")
    begun = begun.select("row_group", "key_group", "month", (F.col("sign") * F.col("n")).alias("n"))
    # Of the earlier deliveries, those that the last report counted.
    held = old.join(lives, "delivery").where(F.col("until").isNull() | (F.col("until") > as_date(reported or date.min)))
    ended = held.where("until IS NOT NULL").select("row_group", "key_group", F.col("until").alias("month"), (-F.col("n")).alias("n"))
    changes = stored(_by_group(begun.unionByName(ended).where("month IS NOT NULL")), "group-changes")
    touched = broadcast_if_small(changes.select("is_key", "group").distinct())
    before = _by_group(held.withColumn("month", F.lit(None).cast("date"))).join(touched, ["is_key", "group"], "left_semi")

    so_far = Window.partitionBy("is_key", "group").orderBy(F.asc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, 0)
    counted = changes.unionByName(before).withColumn("now", F.sum("n").over(so_far)).where("month IS NOT NULL")

    def crossed(limit: int) -> Column:
        return (F.col("now") > limit).cast("long") - (F.col("now") - F.col("n") > limit).cast("long")

    steps = counted.select(
        "month",
        F.when(~F.col("is_key"), crossed(0)).otherwise(0).alias("groups"),
        F.when(F.col("is_key"), crossed(0)).otherwise(0).alias("keys"),
        F.when(F.col("is_key"), crossed(1)).otherwise(0).alias("repeated"),
    )
    start = last.selectExpr(
        "load_month AS month", "row_count - duplicate_full_rows AS groups", "registration_keys AS keys",
        "duplicate_registration_keys AS repeated",
    )
    return _running(steps.unionByName(start), ["groups", "keys", "repeated"])


def quality_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all months so far."""
    return read_parts(spark, os.path.join(root, "reports"), _REPORTS)


def refresh_quality_reports(rows: DataFrame, root: str) -> None:
    """Report on every month of receipt (in UTC) after those reported before.

    A report covers the current rows at the end of its month: of each file, its
    latest delivery. Only rows received after the last reported month are read and
    parsed; all else comes from the stored profiles. Rows that turn up later for a
    reported month, and rows without a time of receipt, are left out.
    """
    spark = rows.sparkSession
    part = parts_written(spark, os.path.join(root, "reports"))
    done = quality_reports(spark, root)
    last: date | None = done.agg(F.max("load_month")).first()[0]
    if last:
        following = datetime(last.year + last.month // 12, last.month % 12 + 1, 1, tzinfo=timezone.utc)
        rows = rows.where(F.col("received_at") >= as_timestamp(following))
    profile = stored(_profile(rows.where("received_at IS NOT NULL")), "delivery-profiles")
    if profile.isEmpty():
        return
    _add(profile.select("delivery", "row_group", "key_group", "n"), root, "groups", part)
    failed = [F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in _CHECKS]
    delivery = ["delivery", "source_file", "received_at", "load_month", "hire_month"]
    _add(profile.groupBy(*delivery).agg(F.sum("n").alias("rows"), *failed), root, "counts", part)

    counts = read_parts(spark, os.path.join(root, "counts"), _COUNTS)
    lives = counts.withColumn("until", _until()).where("until IS NULL OR until > load_month")
    lives = stored(lives.select("delivery", "load_month", "until").distinct(), "delivery-lives")
    *earlier, latest = [os.path.join(root, "groups", f"part={i}") for i in range(part + 1)]
    new = spark.read.schema(_GROUPS).parquet(latest)
    old = spark.read.schema(_GROUPS).parquet(*earlier) if earlier else spark.createDataFrame([], _GROUPS)
    # Profiles stored before groups had short ids hold whole fingerprints, which begin with them.
    old = old.withColumns({c: F.substring(c, 1, 16) for c in ("row_group", "key_group")})
    newest = done.where(F.col("load_month") == as_date(last)) if last else done
    totals = _row_totals(counts).join(_distinct_totals(new, old, lives, newest, last), "month")
    months = profile.select(F.col("load_month").alias("month")).distinct()
    status = (
        F.when((F.col("rows") == 0) | (F.col("bad") > 0), "error")
        .when((F.col("future") > 0) | (F.col("odd") > 0), "warning")
        .otherwise("passed")
    )
    reports = totals.join(months, "month", "left_semi").select(
        F.col("month").alias("load_month"),
        F.col("rows").alias("row_count"),
        (F.col("rows") - F.col("groups")).alias("duplicate_full_rows"),
        F.col("no_amount").alias("valor_vantagem_parse_failures"),
        F.col("no_date").alias("data_admissao_parse_failures"),
        F.col("future").alias("future_data_admissao_count"),
        F.col("keys").alias("registration_keys"),
        F.col("repeated").alias("duplicate_registration_keys"),
        status.alias("overall_status"),
    )
    _add(reports.coalesce(1), root, "reports", part)


def quality_report_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the received rows month by month and return the quality report after each month."""
    root = output_dir or scratch_path(spark, "quality-history")
    refresh_quality_reports(payroll_rows(spark, data_dir), root)
    return quality_reports(spark, root)


QUALITY_REPORT_REFRESH_SQL = with_silver("""
, deliveries AS (SELECT DISTINCT source_file, received_at FROM payroll_rows),
months AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS m FROM deliveries),
newest AS (SELECT m, source_file, MAX(received_at) AS received_at
           FROM months JOIN deliveries ON received_at < m + INTERVAL 1 MONTH GROUP BY ALL),
live AS (SELECT m, s.* FROM newest n JOIN silver s ON s._source_file = n.source_file AND s.received_at = n.received_at),
row_groups AS (SELECT m, SUM(n - 1) AS extra
               FROM (SELECT m, COUNT(*) AS n FROM live
                     GROUP BY m, nome_municipio, codigo_unidade_gestora, descricao_unidade_gestora, cpf_cnpj, nome_servidor,
                              tipo_cargo, descricao_cargo, valor_vantagem, data_admissao, matricula, ano_mes)
               GROUP BY m),
keys AS (SELECT m, COUNT(*) AS k, COUNT(*) FILTER (n > 1) AS repeated
         FROM (SELECT m, COUNT(*) AS n FROM live GROUP BY m, matricula, ano_mes) GROUP BY m)
SELECT m AS load_month, COUNT(*) AS row_count, CAST(ANY_VALUE(extra) AS BIGINT) AS duplicate_full_rows,
       COUNT(*) - COUNT(valor_vantagem_decimal) AS valor_vantagem_parse_failures,
       COUNT(*) - COUNT(data_admissao_date) AS data_admissao_parse_failures,
       COUNT(*) FILTER (data_admissao_date > last_day(m)) AS future_data_admissao_count,
       ANY_VALUE(k) AS registration_keys, ANY_VALUE(repeated) AS duplicate_registration_keys,
       CASE WHEN COUNT(*) FILTER (competencia_date IS NULL OR valor_vantagem_decimal IS NULL OR data_admissao_date IS NULL
                                  OR codigo_unidade_gestora IS NULL OR nome_municipio IS NULL) > 0 THEN 'error'
            WHEN COUNT(*) FILTER (data_admissao_date > last_day(m) OR NOT cargo_pattern_valid) > 0 THEN 'warning'
            ELSE 'passed' END AS overall_status
FROM live JOIN row_groups USING (m) JOIN keys USING (m)
GROUP BY m""")
