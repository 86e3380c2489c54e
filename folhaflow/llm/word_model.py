"""A language model of words whose counts and weights stay spread over the cluster.

A text is a row of tokens: runs of characters without white space, each digit
read as 0, and single characters from U+3000 on, where scripts write no spaces.
One more token stands for both ends of a text. The log probability of a text is a
fixed share for each token plus one weight for each known token and each known
pair of neighbours. So a text is scored by joining its different tokens and pairs,
counted beforehand, with a table of weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhaflow.llm.words import mix
from folhaflow.runtime import stored

#: Most weights that every worker gets; the other ones are joined by a shuffle.
COMMON_WEIGHTS = 1 << 21
#: Bits of the filter that tells which tokens and pairs have a weight among the others.
FILTER_BITS = 1 << 27

#: Bytes of a text handled at once, and where a longer text may be parted.
_BLOCK_BYTES = 1 << 20
_PART = re.compile(rb"[\x00-\x20\xe3-\xff]")
#: Hash of the token at both ends of each text.
_EDGE = np.uint64(0x5851F42D4C)
#: In place of a pair's lowest bits: counts of a token, and of all tokens.
_TOKEN, _ALL = -1, -2

_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES[:0x21] = 0
_VALUES[ord("0") : ord("9") + 1] = _VALUES[ord("0")]
#: Factors of a token's bytes by place; they start again in tokens of more than 4096 bytes.
_FACTORS = np.multiply.accumulate(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _token_hashes(data: np.ndarray) -> np.ndarray:
    """40 bits for each token."""
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    first_bytes = data[characters]
    space, alone = first_bytes <= 0x20, first_bytes >= 0xE3
    starts = ~space
    starts[1:] &= alone[1:] | alone[:-1] | space[:-1]
    cuts = starts | space
    places = characters[cuts]
    within = np.arange(len(data)) - np.repeat(places, np.diff(places, append=len(data)))
    return mix(np.add.reduceat(_VALUES[data] * _FACTORS[within & 4095], places)[starts[cuts]]) >> np.uint64(24)


def _neighbours(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each token and the one before it, a block of the text at a time; nothing for a blank text."""
    before, start = None, 0
    while start < len(text):
        cut = _PART.search(text, start + _BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        tokens = _token_hashes(np.frombuffer(text, dtype=np.uint8, count=end - start, offset=start))
        if end == len(text) and (len(tokens) or before is not None):
            tokens = np.append(tokens, _EDGE)
        if len(tokens):
            yield np.concatenate([[_EDGE if before is None else before], tokens[:-1]]), tokens
            before = tokens[-1]
        start = end


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in column.cast(pa.large_binary()))


def _packed(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both tokens of a pair in 64 and 16 bits, which is what a shuffle moves."""
    return before << np.uint64(24) | after >> np.uint64(16), after & np.uint64(0xFFFF)


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    high, low = _packed(before, after)
    return high ^ low << np.uint64(40)


def count_pairs(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokens and neighbouring tokens that occur more than once: ``high, low, n``.

    ``low`` is ``_TOKEN`` for single tokens; one row with ``_ALL`` counts all of them.
    Tasks add up blocks of texts first.
    """

    def counted(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        before, after = (np.concatenate(side) for side in zip(*waiting, strict=True))
        tokens, n_tokens = np.unique(after, return_counts=True)
        _, first, n_pairs = np.unique(_pair_keys(before, after), return_index=True, return_counts=True)
        high, low = _packed(before[first], after[first])
        columns = [
            np.concatenate([high, tokens, np.zeros(1, np.uint64)]).view(np.int64),
            np.concatenate([low.astype(np.int32), np.full(len(tokens), _TOKEN, np.int32), np.full(1, _ALL, np.int32)]),
            np.concatenate([n_pairs, n_tokens, [len(after)]]),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["high", "low", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text in _texts(batch.column(0)):
                for pair in _neighbours(text):
                    waiting.append(pair)
                    size += len(pair[0])
                    if size >= 2 * _BLOCK_BYTES:
                        yield counted(waiting)
                        waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    found = texts.select(text_col).mapInArrow(count, "high long, low int, n long")
    return found.groupBy("high", "low").agg(F.sum("n").alias("n")).where("n > 1")


def _discounts(counts: DataFrame, once: int) -> Column:
    """What modified Kneser-Ney smoothing takes from a count ``n``; ``once`` more rows have a count of 1."""
    seen = {r["n"]: r["c"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("c")).collect()}
    once, twice, thrice, four = (seen.get(i, 0) + once * (i == 1) for i in range(1, 5))
    ratio = once / (once + 2 * twice) if once else 0.5
    following = [(once, twice), (twice, thrice), (thrice, four)]
    found = [i - (i + 1) * ratio * b / a if a and b else 0.5 * i for i, (a, b) in enumerate(following, 1)]
    one, two, more = (min(max(d, 0.05), i) for i, d in enumerate(found, 1))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


class Common(NamedTuple):
    """The most frequent keys with their weights, and a filter of all other keys."""

    keys: np.ndarray
    weights: np.ndarray
    others: np.ndarray


class WordModel(NamedTuple):
    """``unknown`` is the log share of a token never seen; ``rare`` has the weights outside ``common``."""

    unknown: float
    common: Broadcast
    rare: DataFrame


def _weights(texts: DataFrame, text_col: str) -> tuple[float, DataFrame]:
    """Log share of an unknown token, and ``key, weight, n`` of all tokens and pairs seen more than once."""
    counts = stored(count_pairs(texts, text_col), "word-counts")
    singles = counts.where(F.col("low") == _TOKEN).select(F.col("high").alias("token"), "n")
    pairs = counts.where("low >= 0").select(
        F.shiftrightunsigned("high", 24).alias("before"),
        F.expr("shiftleft(high & 16777215L, 16) | low").alias("after"),
        F.expr("high ^ shiftleft(cast(low AS long), 40)").alias("key"),
        "n",
    )
    sums = counts.groupBy(F.least("low", F.lit(0)).alias("low")).agg(F.sum("n").alias("n")).collect()
    total, in_singles, in_pairs = (next((r["n"] for r in sums if r["low"] == low), 0) for low in (_ALL, _TOKEN, 0))
    discount = _discounts(pairs, total - in_pairs)
    # A token's own share counts the different tokens before it: all its occurrences but the repeated pairs.
    # What it leaves to followers that it has no weight with is all but the discounted counts of its pairs.
    none = F.lit(0.0)
    parts = (
        singles.select("token", "n", F.col("n").alias("places"), none.alias("taken"))
        .union(pairs.select("before", F.lit(0), F.lit(0), F.col("n") - discount))
        .union(pairs.select("after", F.lit(0), 1 - F.col("n"), none))
    )
    tokens = stored(
        parts.groupBy("token").agg(F.sum("n").alias("total"), F.sum("places").alias("n"), F.sum("taken").alias("taken")),
        "word-tokens",
    )
    once = total - in_singles
    own = _discounts(tokens, once)
    seen = tokens.agg(F.sum("n").alias("n"), F.sum(own).alias("discounts"), F.count("*").alias("tokens")).first()
    places = (seen["n"] or 0) + once or 1
    unknown = ((seen["discounts"] or 0) + once or 1) / places / (seen["tokens"] + once + 1)
    share = (F.col("n") - own) / places + unknown
    held = F.col("total") - F.col("taken")
    weight = F.log(share / unknown * held / F.col("total"))
    joined = pairs.join(tokens.select(F.col("token").alias("before"), held.alias("held")), "before").join(
        tokens.select(F.col("token").alias("after"), share.alias("share")), "after"
    )
    more = F.log1p((F.col("n") - discount) / (F.col("held") * F.col("share")))
    weights = tokens.select(F.col("token").alias("key"), weight.cast("float").alias("weight"), F.col("total").alias("n"))
    return log(unknown), stored(weights.union(joined.select("key", more.cast("float"), "n")), "word-weights")


def train_word_model(texts: DataFrame, text_col: str = "text", common_weights: int = COMMON_WEIGHTS) -> WordModel:
    """Interpolated modified Kneser-Ney model of the tokens and pairs of all ``texts``.

    All are counted. A token or pair seen once gets no weight of its own: its share
    goes to the unknown ones. The tables of counts and weights grow with the texts and
    stay in Spark. Workers get the ``common_weights`` most frequent weights at most, and
    a filter of fixed size.
    """
    unknown, weights = _weights(texts, text_col)
    level = F.floor(8 * F.log2("n"))
    fewest, size = None, 0
    for row in sorted(weights.groupBy(level.alias("level")).count().collect(), reverse=True):
        size += row["count"]
        if size > common_weights:
            break
        fewest = row["level"]
    often = level >= fewest if fewest is not None else F.lit(False)
    keys, values = weights.where(often).select("key", "weight").toArrow().columns
    keys, values = keys.to_numpy().view(np.uint64), values.to_numpy()
    order = np.argsort(keys)
    rare = weights.where(~often).select("key", "weight")
    bits = rare.groupBy(F.expr(f"((key ^ shiftrightunsigned(key, 30)) & {FILTER_BITS - 1}L) div 64").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, cast((key ^ shiftrightunsigned(key, 30)) & 63L AS int)))").alias("bits")
    )
    places, found = bits.toArrow().columns
    others = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    others[places.to_numpy()] = found.to_numpy().view(np.uint64)
    common = Common(keys[order], values[order], others)
    return WordModel(unknown, texts.sparkSession.sparkContext.broadcast(common), rare)


def _look_up(text: bytes, common: Common) -> tuple[int, float, list[np.ndarray], list[np.ndarray]]:
    """Tokens in a text, the sum of its common weights, and its other keys with their counts."""
    length, total, rare, times = 0, 0.0, [], []
    for before, after in _neighbours(text):
        keys, n = np.unique(np.concatenate([after, _pair_keys(before, after)]), return_counts=True)
        length += len(after)
        places = np.searchsorted(common.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = places < len(common.keys)
        known[inside] = common.keys[places[inside]] == keys[inside]
        total += float(common.weights[places[known]].astype(np.float64) @ n[known])
        places = (keys ^ keys >> np.uint64(30)) & np.uint64(FILTER_BITS - 1)
        bits = common.others[places >> np.uint64(6)] >> (places & np.uint64(63))
        other = ~known & (bits & np.uint64(1)).astype(bool)
        rare.append(keys[other])
        times.append(n[other])
    return length, total, rare, times


def score_texts(docs: DataFrame, model: WordModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with ``length`` (tokens and the end) and ``log_chance`` (of the whole text).

    Both are 0 for a NULL or blank text. The result is a stored table.
    """
    columns = [c for c in docs.columns if c != text_col]
    common, unknown = model.common, model.unknown

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sums, sizes, rare, times = [], [], [0], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in _texts(batch.column(len(columns))):
                length, total, keys, n = _look_up(text, common.value)
                lengths.append(length)
                sums.append(total + length * unknown)
                sizes.append(sum(map(len, keys)))
                rare += keys
                times += n
            ends = pa.array(np.cumsum(sizes), pa.int32())
            lists = [np.concatenate(rare).view(np.int64), np.concatenate(times).astype(np.int32)]
            new = [pa.array(lengths, pa.int64()), pa.array(sums, pa.float64())]
            new += [pa.ListArray.from_arrays(ends, pa.array(values)) for values in lists]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], *new], names=[*columns, "length", "common", "rare", "times"]
            )

    added = T.StructType.fromDDL("length long, common double, rare array<long>, times array<int>")
    schema = T.StructType([*docs.select(*columns).schema.fields, *added.fields])
    looked_up = docs.select(*columns, text_col).mapInArrow(score, schema)
    # The number of a row holds from here on, since the rows are stored with it.
    looked_up = stored(looked_up.withColumn("number", F.monotonically_increasing_id()), "word-lookups")
    open_keys = looked_up.select("number", F.explode(F.arrays_zip("rare", "times")).alias("open"))
    found = (
        open_keys.select("number", F.col("open.rare").alias("key"), F.col("open.times").alias("times"))
        .join(model.rare, "key")
        .groupBy("number")
        .agg(F.sum(F.col("weight") * F.col("times")).alias("more"))
    )
    chance = F.col("common") + F.coalesce("more", F.lit(0.0))
    return stored(
        looked_up.drop("rare", "times").join(found, "number", "left").select(*columns, "length", chance.alias("log_chance")),
        "word-scores",
    )
