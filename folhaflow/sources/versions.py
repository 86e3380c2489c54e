"""Stored tables of received rows that keep their versions.

A version says which deliveries it consists of: for every received file, the
latest one. A load writes the rows of new deliveries and then the list of the
next version, so readers see a load whole or not at all. Stored rows are never
changed or written again, and earlier versions stay readable.

Folders of a table:

- ``rows/load=<id>``: the rows that one load stored, with their delivery in a column.
  The number of files follows the size of the load and not the number of deliveries.
- ``versions/part=<n>``: the deliveries of version n, with the load that stored
  each, and one row per batch taken so far.

One load may run at a time. Folders of a load that stopped belong to no version.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folhaflow.runtime import COMPRESSION, add_part, broadcast_if_small, parts_written, read_parts, stored

#: Deliveries have no batch; the rows of batches taken have nothing but it and their version.
_ENTRIES = "batch string, version bigint, load string, delivery string, source_file string, received_at timestamp"


def _delivery(batch: Column) -> Column:
    """Key of the part of a row's delivery that a batch brings."""
    return F.md5(F.concat_ws(":", F.unix_micros("received_at").cast("string"), batch, "source_file"))


class VersionedTable:
    """A table of rows with ``source_file`` and ``received_at`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = spark.createDataFrame([], schema).schema
        self._rows = os.path.join(path, "rows")
        self._versions = os.path.join(path, "versions")
        self._seen = 0

    def versions(self) -> int:
        """How many versions there are; they are numbered from 0."""
        self._seen = parts_written(self.spark, self._versions, self._seen)
        return self._seen

    def entries(self, version: int | None = None) -> DataFrame:
        """What a version (by default the last) consists of; nothing before the first load."""
        last = self.versions() - 1
        if last < 0:
            return self.spark.createDataFrame([], _ENTRIES)
        path = os.path.join(self._versions, f"part={last if version is None else version}")
        return self.spark.read.schema(_ENTRIES).parquet(path)

    def all_entries(self) -> DataFrame:
        """The entries of every version, with its number in ``part``."""
        paths = [os.path.join(self._versions, f"part={n}") for n in range(self.versions())]
        return self.spark.read.schema(_ENTRIES + ", part int").option("basePath", self._versions).parquet(*paths)

    def batches(self) -> set[str]:
        """Names of the batches that the last version has taken."""
        return {r["batch"] for r in self.entries().where("batch IS NOT NULL").select("batch").collect()}

    def stored_rows(self, loads: list[str] | None = None) -> DataFrame:
        """All rows ever stored, or those of some loads, with ``load`` and ``delivery``; a version picks from them."""
        keys = StructType.fromDDL("load string, delivery string")
        paths = [self._rows] if loads is None else [os.path.join(self._rows, f"load={load}") for load in loads]
        return self.spark.read.schema(StructType([*self.schema, *keys])).option("basePath", self._rows).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the last."""
        return self.read_entries(self.entries(version))

    def read_entries(self, entries: DataFrame) -> DataFrame:
        """The rows of the given entries. Loads that none of them names are not opened."""
        return self._rows_of(entries).select(*self.schema.names)

    def _rows_of(self, entries: DataFrame) -> DataFrame:
        keys = ["load", "delivery"]
        wanted = stored(entries.where("batch IS NULL").select(*keys), "wanted-deliveries")
        loads = [r["load"] for r in wanted.select("load").distinct().collect()]
        if not loads:
            return self.spark.createDataFrame([], StructType([*self.schema, *wanted.schema]))
        return self.stored_rows(loads).join(broadcast_if_small(wanted), keys, "left_semi")

    def store(self, rows: DataFrame, batch: Column, received: DataFrame | None = None) -> DataFrame:
        """Store the rows of new batches, in one pass, and return their deliveries.

        ``batch`` gives the name of each row's batch; batches are taken in the order
        of their names. Rows of a delivery that a newer one of its file has replaced
        by then are not stored. No version has the stored rows yet. ``received`` may
        name the same deliveries in a table that is cheaper to read than ``rows``.
        """
        load, name = uuid.uuid4().hex, F.col("batch")
        taken = [*self.batches(), ""]

        def named(df: DataFrame) -> DataFrame:
            return df.withColumn("batch", batch).where(~name.isin(*taken)).withColumn("delivery", _delivery(name))

        deliveries = named(rows if received is None else received).select("batch", "delivery", "source_file", "received_at")
        new = stored(deliveries.distinct().select("batch", F.lit(load).alias("load"), *deliveries.columns[1:]), "new-deliveries")
        known = self.entries().where("batch IS NULL").withColumn("batch", F.lit("")).select(*new.columns)
        so_far = F.max("received_at").over(Window.partitionBy("source_file").orderBy("batch"))
        ranked = stored(known.unionByName(new).withColumn("newest", so_far).where("batch <> ''"), "ranked-deliveries")
        kept = named(rows)
        replaced = ranked.where("received_at < newest").select("delivery")
        if not replaced.isEmpty():
            kept = kept.join(broadcast_if_small(replaced), "delivery", "left_anti")
        self._write(kept, load)
        return new

    def _write(self, rows: DataFrame, load: str) -> None:
        path = os.path.join(self._rows, f"load={load}")
        rows.select(*self.schema.names, "delivery").write.parquet(path, compression=COMPRESSION)

    def with_batch(self, new: DataFrame, batch: str) -> DataFrame:
        """The entries that the next version has when it takes a batch that was stored."""
        before = self.entries()
        own = new.where(F.col("batch") == batch).drop("batch")
        deliveries = before.where("batch IS NULL").unionByName(own, allowMissingColumns=True)
        newest = F.max("received_at").over(Window.partitionBy("source_file"))
        live = deliveries.withColumn("newest", newest).where("received_at = newest").drop("newest")
        taken = self.spark.createDataFrame([(batch, self.versions(), None, None, None, None)], _ENTRIES)
        return live.unionByName(before.where("batch IS NOT NULL")).unionByName(taken)

    def commit(self, entries: DataFrame) -> int:
        """Make the entries the next version and return its number."""
        add_part(entries.coalesce(1), self._versions, self._seen)
        return self.versions() - 1

    def merge(self, rows: DataFrame, batch: Column) -> None:
        """Take in batches of rows, each as a version; batches taken before change nothing.

        A delivery replaces all earlier ones of its file and may arrive in several batches.
        """
        new = self.store(rows, batch)
        for row in new.select("batch").distinct().orderBy("batch").collect():
            self.commit(self.with_batch(new, row["batch"]))

    def restore(self, version: int) -> int:
        """Make an earlier version the current one; batches taken after it may come again."""
        return self.commit(self.entries(version))

    def compact(self, small_bytes: int = 16 << 20) -> int:
        """Merge the loads that consist of small files, as a version with the same rows.

        Their files are read one after the other into larger ones, so no row is shuffled.
        """
        entries = self.entries()
        loads = [r["load"] for r in entries.where("batch IS NULL").select("load").distinct().collect()]
        if not loads:
            return self.versions() - 1
        # Only the files' names and sizes are read.
        file = F.struct("_metadata.file_path", "_metadata.file_size").alias("file")
        files = self.stored_rows(loads).select("load", file).distinct()
        sizes = files.groupBy("load").agg(F.count("*").alias("n"), F.sum("file.file_size").alias("size")).collect()
        small = [r for r in sizes if r["size"] < r["n"] * small_bytes]
        if sum(r["n"] for r in small) < 2:
            return self.versions() - 1
        load, moves = uuid.uuid4().hex, F.col("load").isin([r["load"] for r in small])
        rows = self._rows_of(entries.where(moves))
        self._write(rows.coalesce(max(1, sum(r["size"] for r in small) // (4 * small_bytes))), load)
        return self.commit(entries.withColumn("load", F.when(moves, F.lit(load)).otherwise(F.col("load"))))
