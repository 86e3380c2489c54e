"""Line-first text cleaning and the document rules that follow it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.runtime import read_table

#: Runs between words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
#: Words of a repeated passage.
_WINDOW = 8

#: Phrases of site furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "skip to content",
    "accept all cookies",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = _WINDOW) -> Column:
    """Words that lie in a passage of ``window`` words found twice or more in the array."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, i: F.struct(
                (seen["n"] + i + window - F.greatest(i, seen["end"])).alias("n"), (i + window).alias("end")
            ),
            lambda seen: seen["n"],
        )

    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))
    # Most texts repeat nothing, and a distinct count shows that without a sort.
    repeated = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= window, repeated).otherwise(0).cast("long")


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    A blank line passes. A line fails when it has more symbols or doubled
    exclamation marks than one for every three words, when bars or arrows cut it
    into items, or when it holds a phrase of :data:`BOILERPLATE` and at most 30
    words.
    """
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    noise = F.regexp_count(line, F.lit(r"[#*$%&<>]+|!!+"))
    items = F.regexp_count(line, F.lit(r"[\x20\x09][|»›>•·][\x20\x09]"))
    furniture = F.lower(line).rlike("|".join(BOILERPLATE)) & (words <= 30)
    return ~((noise * 3 > words) | (items >= 3) | furniture)


def clean_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_lost: float = 0.5,
) -> DataFrame:
    """Remove bad lines from each text, then judge what is left.

    Returns one row per input row: the id, the document's measures,
    ``clean_text`` (its good lines), ``lost`` (the share of its word characters
    on bad lines), ``base_failed`` (fewer than 20 words, or more than 30 % of
    them in repeated passages) and ``kept`` (not failed, and ``lost`` at most
    ``max_lost``). A NULL text is empty and so not kept; NULL and repeated ids
    stay as they are; other columns are ignored. Every row is judged alone, and
    nothing is shuffled.
    """
    text = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = text.select(
        id_col,
        "text",
        F.array_remove(F.split("text", _SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    measured = parts.select(
        id_col,
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array_join(F.filter(F.split("text", "\n"), good_line), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.char_length(F.regexp_replace("clean_text", _SPACES, ""))
    judged = measured.withColumn("base_failed", failed).withColumn(
        "lost", F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(0.0)
    )
    return judged.drop("text").withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return clean_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("lost", 4).alias("lost"),
    )
