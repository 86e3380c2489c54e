"""Session-level helpers: reliable checkpoints, scratch folders and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="folhaflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must see one fixed result twice, such as range bounds
    sampled by repartitionByRange.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for job outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


#: Session setting: split received tables into this many parts before the row work.
INPUT_PARTITIONS = "folhaflow.inputPartitions"

#: Compression of stored tables: fingerprints take half the space that Spark's default gives them.
COMPRESSION = "zstd"

#: Longest method of generated code, in bytes. The JVM only interprets longer ones, which takes several times as long.
CODE_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")
_SPARK_CODE_LIMIT = "65535"

#: Largest number of narrow rows (keys and a few numbers) sent to every executor.
BROADCAST_ROWS = 1_000_000


def limit_code(spark: SparkSession) -> None:
    """Have the session run steps with very long generated code, such as parsing Silver, in shorter parts.

    A limit that the session has set itself stays.
    """
    name, limit = CODE_LIMIT
    if spark.conf.get(name) == _SPARK_CODE_LIMIT:
        spark.conf.set(name, limit)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored table.

    Cuts the lineage, so a lost executor costs one reread, and lets several
    steps use one computation. The files stay until the folder is emptied.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_written(spark: SparkSession, path: str, known: int = 0) -> int:
    """How many numbered parts of a table were written to the end, counted from part 0.

    A write that stopped in the middle leaves no success marker and does not count.
    The first ``known`` parts are not looked up.
    """
    n = known
    while path_exists(spark, os.path.join(path, f"part={n}", "_SUCCESS")):
        n += 1
    return n


def add_part(df: DataFrame, path: str, known: int = 0) -> None:
    """Write ``df`` as the table's next part, over the remains of a stopped write."""
    n = parts_written(df.sparkSession, path, known)
    df.write.mode("overwrite").parquet(os.path.join(path, f"part={n}"))


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All written parts of a table together; no rows before the first."""
    n = parts_written(spark, path)
    if not n:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, f"part={i}") for i in range(n)])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, stored table for broadcast when its row count allows it.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


_RESPLIT: dict[tuple[str, str, int], DataFrame] = {}


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path, for file-system calls outside Spark."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def resplit(df: DataFrame, source_path: str) -> DataFrame:
    """Split a table into the parts that the session setting ``folhaflow.inputPartitions`` asks for.

    A table stored as one row group arrives in one task, which would then do all
    the row work. With the setting, such a table is copied once per application
    to the shared checkpoint folder in that many files. Without it nothing is
    copied, which is right for tables stored in many row groups.
    """
    parts = int(df.sparkSession.conf.get(INPUT_PARTITIONS, "0"))
    if not parts:
        return df
    key = (df.sparkSession.sparkContext.applicationId, source_path, parts)
    if key not in _RESPLIT:
        _RESPLIT[key] = stored(df.repartition(parts), "resplit")
    return _RESPLIT[key]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def as_timestamp(value: datetime | None) -> F.Column:
    """A timestamp literal in UTC, independent of the session time zone."""
    if value is None:
        value = utc_now()
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    text = value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def as_date(value: date) -> F.Column:
    return F.lit(value.isoformat()).cast("date")


def latest_receipt(received: DataFrame) -> datetime:
    """Latest received_at of a table of rows or files.

    Jobs use it as the default run time so that a rerun over the same input
    gives the same rows.
    """
    # Epoch microseconds avoid any time-zone conversion on the way to Python.
    row = received.agg(F.unix_micros(F.max("received_at")).alias("t")).first()
    micros = row["t"] if row is not None else None
    if micros is None:
        return utc_now()
    return datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)
