"""Stored quality-report JSON documents read under a fixed schema.

Documents are parsed with from_json and an explicit schema (inference would
turn maps into structs). A document is usable only when it is one valid JSON
object; the others are quarantined by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOL_MAP = T.MapType(T.StringType(), T.BooleanType())
COUNT_MAP = T.MapType(T.StringType(), T.LongType())

# Fields read from a stored report; generated_at stays text until parsed.
STORED_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("generated_at", T.StringType()),
        T.StructField("bronze_path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("duplicate_full_rows", T.LongType()),
        T.StructField("valor_vantagem_parse_failures", T.LongType()),
        T.StructField("data_admissao_parse_failures", T.LongType()),
        T.StructField("future_data_admissao_count", T.LongType()),
        T.StructField("overall_status", T.StringType()),
        T.StructField("null_counts", COUNT_MAP),
        T.StructField("valor_vantagem_formats", COUNT_MAP),
        T.StructField("error_checks", BOOL_MAP),
        T.StructField("warning_checks", BOOL_MAP),
        T.StructField("checks", BOOL_MAP),
    ]
)

LOADED_COLUMNS = [
    "report_id",
    "parse_ok",
    "generated_at",
    "row_count",
    "duplicate_full_rows",
    "valor_vantagem_parse_failures",
    "data_admissao_parse_failures",
    "future_data_admissao_count",
    "overall_status",
    "null_counts",
    "valor_vantagem_formats",
    "error_checks",
    "warning_checks",
]

_OFFSET = r"(?i)(z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without an offset is read as UTC."""
    t = F.trim(text)
    with_zone = F.when(t.rlike(_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def is_json_object(doc: Column) -> Column:
    """True when the whole text is one valid JSON object and nothing else.

    The readers stop at the end of the first value, so the text is read as the
    first of two list items: anything after the object breaks the list or its length.
    """
    listed = F.concat(F.lit("["), doc, F.lit(",0]"))
    return F.json_object_keys(doc).isNotNull() & F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 2)


def parse_documents(reports: DataFrame, doc_col: str = "document") -> DataFrame:
    """Add ``parse_ok`` and a ``_doc`` struct of the fixed-schema fields."""
    ok = F.coalesce(is_json_object(F.col(doc_col)), F.lit(False))
    parsed = F.from_json(F.col(doc_col), STORED_REPORT_SCHEMA)
    return reports.withColumn("parse_ok", ok).withColumn("_doc", F.when(ok, parsed))


def report_json_load(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed report rows, quarantine of ids whose document does not parse).

    One typed row per input row, repeated rows kept; an unusable document
    gives a row of NULLs beside its report_id and parse_ok = false.
    """
    parsed = parse_documents(reports)
    d = F.col("_doc")
    typed = parsed.select(
        F.col("report_id"),
        F.col("parse_ok"),
        iso_instant(d["generated_at"]).alias("generated_at"),
        *[d[c].alias(c) for c in LOADED_COLUMNS[3:]],
    )
    quarantine = parsed.where(~F.col("parse_ok")).select("report_id", "report_path", "written_at")
    return typed, quarantine


def check_rows(reports: DataFrame) -> DataFrame:
    """One row per check of each usable report, with severity.

    error_checks give 'error', warning_checks 'warning'; when both are empty
    or absent the merged checks map gives 'unknown'.
    """
    parsed = parse_documents(reports).where("parse_ok")
    d = F.col("_doc")
    tagged = F.concat(
        F.transform(
            F.map_entries(F.coalesce(d["error_checks"], F.create_map().cast(BOOL_MAP))),
            lambda e: F.struct(e["key"].alias("check_name"), F.lit("error").alias("severity"), e["value"].alias("passed")),
        ),
        F.transform(
            F.map_entries(F.coalesce(d["warning_checks"], F.create_map().cast(BOOL_MAP))),
            lambda e: F.struct(e["key"].alias("check_name"), F.lit("warning").alias("severity"), e["value"].alias("passed")),
        ),
    )
    fallback = F.transform(
        F.map_entries(F.coalesce(d["checks"], F.create_map().cast(BOOL_MAP))),
        lambda e: F.struct(e["key"].alias("check_name"), F.lit("unknown").alias("severity"), e["value"].alias("passed")),
    )
    entries = F.when(F.size(tagged) > 0, tagged).otherwise(fallback)
    return parsed.select("report_id", F.explode(entries).alias("c")).select(
        "report_id", "c.check_name", "c.severity", "c.passed"
    )


def latest_report(reports: DataFrame) -> DataFrame:
    """The latest usable report as one row, or overall_status 'missing'.

    Latest means greatest written_at, ties to the greater report_id.
    """
    parsed = parse_documents(reports).where("parse_ok")
    d = F.col("_doc")
    payload = F.struct(
        F.col("report_id"),
        iso_instant(d["generated_at"]).alias("generated_at"),
        d["row_count"].alias("row_count"),
        d["duplicate_full_rows"].alias("duplicate_full_rows"),
        d["overall_status"].alias("overall_status"),
        d["error_checks"].alias("error_checks"),
        d["warning_checks"].alias("warning_checks"),
    )
    best = parsed.agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(payload, F.struct("written_at", "report_id")).alias("r"),
    )
    return best.select(
        F.col("r.report_id"),
        F.col("r.generated_at"),
        F.col("r.row_count"),
        F.col("r.duplicate_full_rows"),
        F.when(F.col("_n") == 0, F.lit("missing")).otherwise(F.col("r.overall_status")).alias("overall_status"),
        F.col("r.error_checks"),
        F.col("r.warning_checks"),
    )


def utc_month(ts: Column, session_tz: str) -> Column:
    """'YYYYMM' of a timestamp's UTC date, whatever the session time zone."""
    wall = ts if session_tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT") else F.to_utc_timestamp(ts, session_tz)
    return F.date_format(wall, "yyyyMM")


def quality_trend(reports: DataFrame) -> DataFrame:
    """Per month of written_at (UTC): report outcomes and failing checks.

    Rows equal in report_id are copies and count once.
    """
    tz = reports.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    parsed = parse_documents(reports.dropDuplicates(["report_id"])).where("parse_ok")
    d = F.col("_doc")
    status = d["overall_status"]

    def failing(m: Column) -> Column:
        return F.when(m.isNull(), F.lit(0)).otherwise(F.size(F.filter(F.map_values(m), lambda v: ~v)))

    return (
        parsed.withColumn("month", utc_month(F.col("written_at"), tz))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("reports"),
            F.count_if(status == "passed").cast("long").alias("passed"),
            F.count_if(status == "warning").cast("long").alias("warning"),
            F.count_if(status == "error").cast("long").alias("error"),
            F.count_if(status.isNull()).cast("long").alias("missing_status"),
            F.coalesce(F.sum(d["row_count"]), F.lit(0)).cast("long").alias("rows_checked"),
            F.sum(failing(d["error_checks"]) + failing(d["warning_checks"])).cast("long").alias("failing_checks"),
        )
    )
