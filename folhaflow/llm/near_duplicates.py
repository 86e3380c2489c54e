"""Similarity join of documents on word shingles, with Bayesian candidate pruning."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.operators.components import connected_components
from folhaflow.llm.words import shingle_set, word_hashes
from folhaflow.runtime import broadcast_if_small, read_table, stored

#: MinHash values per document, in bands of BAND_VALUES that must agree to make a candidate.
#: Two texts of similarity 0.8 share no band with a probability of 3e-6.
HASHES, BAND_VALUES = 160, 5
BANDS = HASHES // BAND_VALUES
#: Values compared between two pruning decisions.
STEP = 32

#: Documents of a group that one slot holds; tasks compare two slots at a time.
SLOT_DOCS = 1024
#: Shingles of a group that one slot holds.
SLOT_SHINGLES = 2 << 20
#: Pairs compared at once, and shared shingles multiplied at once.
_PAIR_BLOCK, _COLUMN_BLOCK = 1 << 16, 4096


def _hash_factors() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 63, size=(HASHES, 1), dtype=np.uint64) | np.uint64(1)


def minhash(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest upper half of each factor's products with the shingles."""
    low = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(shingles), _COLUMN_BLOCK):
        products = factors * shingles[start : start + _COLUMN_BLOCK]
        np.minimum(low, (products.min(axis=1) >> np.uint64(32)).astype(np.uint32), out=low)
    return low


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each step, the fewest agreeing values with which a pair goes on.

    With a uniform prior and m of k values agreeing, the similarity has a beta
    distribution; it reaches the threshold with the probability that a binomial
    count of k + 1 trials is at most m.
    """
    out = []
    for k in range(STEP, HASHES + 1, STEP):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += comb(k + 1, m) * threshold**m * (1 - threshold) ** (k + 1 - m)
        out.append(m)
    return tuple(out)


def _describe(docs: DataFrame, id_col: str, text_col: str, size: int, sketch: bool) -> DataFrame:
    """Per row: the id, a digest of the shingle set, its size, and its MinHash values or shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _hash_factors()
        for batch in batches:
            keys, counts, values = [], [], []
            for words in word_hashes(batch.column(1)):
                shingles = shingle_set(words, size)
                counts.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    values.append(None)
                    continue
                keys.append(hashlib.blake2b(shingles, digest_size=16).digest())
                values.append((minhash(shingles, factors) if sketch else shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(values, pa.binary())],
                names=["id", "key", "n", "values"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).mapInArrow(
        describe, f"id {id_type}, key binary, n long, values binary"
    )


def _in_slots(members: DataFrame, group: str, slots) -> DataFrame:
    """Repeat each member of a group for every pair of slots that its own slot is in.

    A group in one slot is one unit of work. A larger one becomes a unit for
    each pair of slots, so that no task holds more than two slots of it.
    """
    return (
        members.withColumn("slots", slots)
        .withColumn("slot", F.pmod(F.xxhash64("key"), F.col("slots")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots").cast("int") - 1)))
        .withColumn("unit", F.xxhash64(F.lit(7), group, F.least("slot", "other"), F.greatest("slot", "other")))
        .withColumn("within", F.col("slot") == F.col("other"))
        .drop("slots", "other")
    )


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that each holds whole units (first column)."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        units = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(units, units[-1])) if len(units) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _pairs(starts: np.ndarray, slot: np.ndarray, within: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of each unit, in blocks: all pairs of one slot, or those between two."""
    lefts, rights, waiting = [], [], 0
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        for i in range(begin, end - 1):
            right = np.arange(i + 1, end)
            if not within[i]:
                right = right[slot[right] != slot[i]]
            lefts.append(np.full(len(right), i))
            rights.append(right)
            waiting += len(right)
            if waiting >= _PAIR_BLOCK:
                yield np.concatenate(lefts), np.concatenate(rights)
                lefts, rights, waiting = [], [], 0
    if waiting:
        yield np.concatenate(lefts), np.concatenate(rights)


def _lowest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows is linked to, directly or not."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _likely_links(sketches: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Edges that connect all documents which pruning leaves as likely pairs.

    ``sketches`` has one row per distinct shingle set. A bucket holds the sets
    that agree on a band; of buckets with the same members one is compared.
    """
    bands = sketches.select("key", "values", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "key",
        F.xxhash64("band", F.substring("values", F.col("band") * BAND_VALUES * 4 + 1, F.lit(BAND_VALUES * 4))).alias("bucket"),
    )
    buckets = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("members"), F.min("key").alias("first"))
        .where("size > 1")
        .groupBy("size", "members", "first")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    slots = F.ceil(F.col("size") / SLOT_DOCS)
    members = _in_slots(bands.join(buckets, "bucket").select("bucket", "size", "key"), "bucket", slots)
    units = (
        members.join(sketches.select("key", "values"), "key")
        .select("unit", "slot", "within", "key", "values")
        .repartition("unit")
        .sortWithinPartitions("unit", "key")
    )
    least = fewest_matches(threshold, tolerance)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _units(batches):
            unit, slot, within = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            keys = batch.column(3)
            values = np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1], True])
            kept = []
            for left, right in _pairs(starts, slot, within):
                matches = np.zeros(len(left), dtype=np.int64)
                for step, needed in enumerate(least):
                    part = slice(step * STEP, (step + 1) * STEP)
                    matches += (values[left, part] == values[right, part]).sum(axis=1)
                    going = matches >= needed
                    left, right, matches = left[going], right[going], matches[going]
                kept.append((left, right))
            if kept:
                low = _lowest(len(unit), *(np.concatenate(side) for side in zip(*kept, strict=True)))
                linked = np.flatnonzero(low != np.arange(len(low)))
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(low[linked]))], names=["a", "b"])

    return units.mapInArrow(prune, "a binary, b binary")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Exact number of shingles that each two sets share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    rows, values = rows[order], values[order]
    new = np.r_[True, values[1:] != values[:-1]]
    often = np.diff(np.r_[np.flatnonzero(new), len(values)]) > 1
    column = np.cumsum(new) - 1
    keep = often[column]
    rows, column = rows[keep], (np.cumsum(often) - 1)[column[keep]]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(often.sum()), _COLUMN_BLOCK):
        begin, end = np.searchsorted(column, (start, start + _COLUMN_BLOCK))
        there = np.zeros((len(sets), _COLUMN_BLOCK), dtype=np.float32)
        there[rows[begin:end], column[begin:end] - start] = 1
        shared += there @ there.T
    return shared


def _exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Per set and unit: documents linked to it, and the smallest set it is linked to.

    ``members`` has the columns ``component``, ``key``, ``copies``, ``n`` and
    ``values`` (the shingles). All pairs of a component are verified.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
    slots = F.ceil(F.greatest(F.col("size") / SLOT_DOCS, F.col("shingles") / SLOT_SHINGLES))
    units = (
        _in_slots(members.join(sizes, "component"), "component", slots)
        .select("unit", "slot", "within", "key", "copies", "values")
        .repartition("unit")
        .sortWithinPartitions("unit", "key")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _units(batches):
            unit, slot, within = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            copies = batch.column(4).to_numpy(zero_copy_only=False)
            links, low = np.zeros(len(unit), dtype=np.int64), np.arange(len(unit))
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1], True])
            for begin, end in zip(starts[:-1], starts[1:], strict=True):
                sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in batch.column(5)[begin:end]]
                shared, sizes = _shared_counts(sets), np.array([len(s) for s in sets])
                similar = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9
                np.fill_diagonal(similar, False)
                if not within[begin]:
                    similar &= slot[begin:end, None] != slot[begin:end]
                links[begin:end] = similar @ copies[begin:end]
                low[begin:end] = begin + _lowest(end - begin, *np.nonzero(similar))
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), pa.array(links), batch.column(3).take(pa.array(low))], names=["a", "links", "b"]
            )

    return units.mapInArrow(verify, "a binary, links long, b binary")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find all documents whose word shingles have a Jaccard similarity of ``threshold`` or more.

    Texts with equal shingle sets are copies and take part once. Sets that
    agree on a MinHash band are candidates. Their values are compared step by
    step, and a pair is dropped as soon as the posterior probability that it
    reaches the threshold is below ``tolerance``. Everything that the remaining
    pairs connect is then compared exactly, shingle by shingle. Large groups
    are compared in blocks by many tasks, and no pair becomes a row.

    Returns one row per input row: the id, ``class_id`` (the smallest id among
    all documents it is linked to, directly or through others) and ``n_links``
    (the number of other rows that are similar to it, copies included).

    A text of fewer words than a shingle is one shingle. A text without words
    (NULL, empty, punctuation) is similar to nothing and is its own class. Rows
    that repeat an id are separate documents; a NULL id never names a class,
    unless the class has no other. Other columns are ignored.
    """
    rows = stored(_describe(docs, id_col, text_col, shingle_words, sketch=True), "sketches")
    sketches = stored(
        rows.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("values").alias("values")),
        "shingle-sets",
    )
    likely = stored(connected_components(_likely_links(sketches, threshold, tolerance)), "likely-groups")
    members = stored(
        likely.withColumnRenamed("node", "key").join(sketches.select("key", "first_id", "copies"), "key"), "group-members"
    )

    # Shingles are read again from one text per set, and only for sets in a group.
    ids = broadcast_if_small(members.select(F.col("first_id").alias("_first")).distinct())
    chosen = docs.select(F.col(id_col), F.col(text_col)).join(ids, F.col(id_col).eqNullSafe(F.col("_first")), "left_semi")
    texts = _describe(chosen, id_col, text_col, shingle_words, sketch=False)
    shingles = texts.where("key IS NOT NULL").groupBy("key").agg(F.first("n").alias("n"), F.first("values").alias("values"))
    exact = stored(_exact_links(members.drop("first_id").join(shingles, "key"), threshold), "exact-links")

    groups = connected_components(exact.select("a", "b")).withColumnRenamed("node", "key")
    links = exact.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    # Sets of one class are counted together to find its smallest document.
    named = groups.join(members.select("key", "first_id"), "key").join(links, "key")
    named = named.withColumn("class_id", F.min("first_id").over(Window.partitionBy("component")))
    sets = sketches.select("key", "first_id", "copies").join(named.select("key", "class_id", "links"), "key", "left")
    return (
        rows.select("id", "key")
        .join(sets, "key", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("class_id", "first_id", "id").alias("class_id"),
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        )
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
