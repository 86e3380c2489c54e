"""Benchmark passages in training texts, found through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.runtime import broadcast_if_small, read_table, stored

#: What stands between words; a word has ASCII letters, digits and non-ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A text's key: two 64-bit hashes. Equal texts share their postings.
_KEY = ["k1", "k2"]
#: Terms of a window that must lie at the right distances before the rest is looked at.
_RAREST = 2


def _pieces(text: Column) -> Column:
    """Words in their own case, with an empty string at an end that has a separator."""
    return F.split(F.coalesce(text, F.lit("")), _SEPARATORS)


def _folded(word: Column) -> Column:
    """The word with A-Z in lower case; other capitals stay."""
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _keys(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def positional_index(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """Postings ``k1, k2, pos, term`` of the words in ``terms`` (``word``, ``term``).

    Positions count words. Each task writes the postings of its own texts, so
    the index is split by document and building it moves no text.
    """
    words = docs.select(*_keys(F.col(text_col)), F.posexplode(_pieces(F.col(text_col))).alias("pos", "raw"))
    words = words.select(*_KEY, "pos", _folded(F.col("raw")).alias("word"))
    return stored(words.join(broadcast_if_small(terms), "word").select(*_KEY, "pos", "term"), "postings")


def _anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest terms of every window: ``item, window, at, term``, each term's bit and all bits."""
    known = items.join(counts, "term", "left")
    windows = known.select(
        "item",
        "at",
        "term",
        "n",
        F.least("words", F.lit(window)).alias("length"),
        F.explode(
            F.sequence(
                F.greatest(F.lit(0), F.col("at") - window + 1),
                F.least(F.col("at"), F.greatest(F.lit(0), F.col("words") - window)),
            )
        ).alias("window"),
    )
    by_count = Window.partitionBy("item", "window").orderBy("n", "at")
    return (
        windows.withColumn("rank", F.row_number().over(by_count) - 1)
        # A term without postings sorts first, and such a window occurs nowhere.
        .where((F.col("rank") < _RAREST) & F.col("n").isNotNull())
        .withColumn("ranks", F.least("length", F.lit(_RAREST)))
        .selectExpr("item", "window", "at", "term", "shiftleft(1, rank) AS bit", "shiftleft(1, ranks) - 1 AS bits")
    )


def find_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text", window: int = 10, slack: int = 20
) -> DataFrame:
    """Occurrences of benchmark windows in texts, exact and near.

    Returns ``k1, k2`` (key of the text), the columns of ``items`` under ``source``,
    ``first`` and ``last`` (word positions) and ``exact``. An exact match is a
    run of words that holds at least one whole window. A near match has the
    rarest terms of half the item's windows within ``slack`` words of their
    places, and covers no stated words.
    """
    items = stored(
        items.select(
            F.monotonically_increasing_id().alias("item"),
            F.struct(*items.columns).alias("source"),
            F.transform(F.array_remove(_pieces(F.col(item_text_col)), ""), _folded).alias("words"),
        ).where(F.size("words") > 0),
        "benchmark-items",
    )
    placed = items.select("item", F.size("words").alias("words"), F.posexplode("words").alias("at", "word"))
    terms = stored(
        placed.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")), "benchmark-terms"
    )
    placed = stored(placed.join(terms, "word").select("item", "words", "at", "term"), "benchmark-postings")
    postings = positional_index(docs, terms, text_col)
    anchors = stored(_anchors(placed, postings.groupBy("term").agg(F.count("*").alias("n")), window), "rarest-terms")

    # The diagonal is the text position at which the item would begin.
    diagonal = (F.col("pos") - F.col("at")).alias("diagonal")
    rare = stored(
        postings.join(broadcast_if_small(anchors), "term")
        .groupBy(*_KEY, "item", "window", diagonal, "bits")
        .agg(F.bit_or("bit").alias("found"))
        .where(F.col("found").bitwiseAND(1) == 1),
        "rarest-matches",
    )
    candidates = stored(rare.where("found = bits").select(*_KEY, "item", "diagonal").distinct(), "candidates")

    texts = broadcast_if_small(stored(candidates.select(*_KEY).distinct(), "candidate-texts"))
    there = postings.join(texts, _KEY, "left_semi").distinct()
    wanted = candidates.join(placed, "item").withColumn("pos", F.col("diagonal") + F.col("at"))
    matched = wanted.join(there, [*_KEY, "pos", "term"])
    by_place = Window.partitionBy(*_KEY, "item", "diagonal").orderBy("pos")
    exact = (
        matched.withColumn("run", F.col("pos") - F.row_number().over(by_place))
        .groupBy(*_KEY, "item", "diagonal", "run")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.first("words").alias("words"))
        .where(F.col("last") - F.col("first") + 1 >= F.least("words", F.lit(window)))
        .select(*_KEY, "item", "first", "last", F.lit(True).alias("exact"))
    )
    # Two overlapping rows of bins put any two places within half a bin into one.
    bins = F.explode(F.array(F.floor(F.col("diagonal") / (2 * slack)) * 2, F.floor((F.col("diagonal") + slack) / (2 * slack)) * 2 + 1))
    windows = anchors.groupBy("item").agg(F.countDistinct("window").alias("windows"))
    near = (
        rare.select(*_KEY, "item", "window", bins.alias("bin"))
        .groupBy(*_KEY, "item", "bin")
        .agg(F.countDistinct("window").alias("seen"))
        .join(windows, "item")
        .where(F.col("seen") * 2 >= F.col("windows"))
        .select(*_KEY, "item")
        .distinct()
        .select(*_KEY, "item", F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"), F.lit(False).alias("exact"))
    )
    return exact.unionByName(near).join(items.select("item", "source"), "item").drop("item")


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_text_col: str = "text",
    item_id_col: str = "item_id",
    window: int = 10,
) -> DataFrame:
    """Add to each row how much of its text occurs in a benchmark.

    New columns: ``n_words``, ``n_hit`` (words inside an occurrence of
    ``window`` consecutive item words; a shorter item counts as a whole),
    ``items`` (sorted ids of these items, as text), ``near_items`` (items whose
    rare terms lie close to their places) and ``contaminated`` (``n_hit`` > 0).
    Columns of those names in ``docs`` are replaced.

    A NULL text has no words, an item without words is left out, and repeated
    texts and items give each row the same result. A NULL item id marks words
    but is not listed.
    """
    found = find_passages(docs, items, text_col, item_text_col, window)
    item_id = F.col("source")[item_id_col].cast("string")
    listed = found.groupBy(*_KEY).agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), item_id))).alias("items"),
        F.sort_array(F.collect_set(item_id)).alias("near_items"),
    )
    covered = (
        found.where("exact")
        .select(*_KEY, F.explode(F.sequence("first", "last")).alias("pos"))
        .distinct()
        .groupBy(*_KEY)
        .agg(F.count("*").alias("n_hit"))
    )
    new = ["n_words", "n_hit", "items", "near_items", "contaminated"]
    rows = docs.drop(*new, *_KEY).select(
        "*", *_keys(F.col(text_col)), F.size(F.array_remove(_pieces(F.col(text_col)), "")).cast("long").alias("n_words")
    )
    none = F.array().cast("array<string>")
    return (
        rows.join(listed.join(covered, _KEY, "left"), _KEY, "left")
        .drop(*_KEY)
        .withColumns(
            {
                "n_hit": F.coalesce("n_hit", F.lit(0)),
                "items": F.coalesce("items", none),
                "near_items": F.coalesce("near_items", none),
            }
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )
