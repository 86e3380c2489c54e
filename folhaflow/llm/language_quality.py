"""Document quality from a language model of words trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.llm.word_model import score_texts, train_word_model
from folhaflow.runtime import broadcast_if_small, read_table, stored

#: One in so many trusted texts is kept out of the model and sets the limits.
HELD_OUT = 10


def _words(texts: DataFrame, text_col: str, *others: Column) -> DataFrame:
    """A row for each different word of each text, in small letters: ``word`` and the other columns."""
    words = F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}\p{M}\p{N}]+"))
    return texts.select(*others, F.explode(words).alias("word")).where("word != ''")


def toxic_words(toxic: DataFrame, clean: DataFrame, text_col: str = "text", least: float = 1.0) -> DataFrame:
    """Words that mark toxic texts: ``word, weight``.

    The weight is the log of how much more often a toxic text has the word than a
    clean one, taken at the cautious end of both shares' confidence intervals (two
    standard errors). Words below ``least`` mark nothing.
    """
    n_toxic, n_clean = toxic.count(), clean.count()
    n, m = F.col("n"), F.coalesce("m", F.lit(0))
    # Score intervals of a count: n + z*z/2 -+ z*sqrt(n + z*z/4), with z = 2.
    share = F.log((n + 2 - 2 * F.sqrt(n + 1)) / max(n_toxic, 1))
    weight = share - F.log((m + 2 + 2 * F.sqrt(m + 1)) / max(n_clean, 1))
    counts = _words(toxic, text_col).groupBy("word").agg(F.count("*").alias("n"))
    # Only words that pass with no clean text at all are looked up in the clean texts.
    likely = stored(counts.where(share - F.log(F.lit(4 / max(n_clean, 1))) >= least), "toxic-words")
    found = _words(clean, text_col).join(broadcast_if_small(likely.select("word")), "word")
    both = likely.join(found.groupBy("word").agg(F.count("*").alias("m")), "word", "left")
    return both.select("word", weight.alias("weight")).where(F.col("weight") >= least)


def toxic_texts(
    docs: DataFrame, toxic: DataFrame, clean: DataFrame, text_col: str = "text", evidence: float = 3.0
) -> DataFrame:
    """Hashes (``text_key``) of the texts whose toxic words add up to more than ``evidence``."""
    marks = broadcast_if_small(stored(toxic_words(toxic, clean, text_col), "toxic-weights"))
    # Copies of a text are one text: each of its words counts once.
    scored = _words(docs, text_col, F.xxhash64(text_col).alias("text_key")).join(marks, "word")
    weights = scored.groupBy("text_key", "word").agg(F.max("weight").alias("weight"))
    return weights.groupBy("text_key").agg(F.sum("weight").alias("weight")).where(F.col("weight") > evidence).select("text_key")


def _limits(scored: DataFrame, quantile: float) -> DataFrame:
    """``lang, limit``: the log perplexity below which that share of each language's tokens lies.

    Texts count by their length, because short ones vary most. Values are rounded
    to 0.01 first, so a language has few of them.
    """
    level = F.round(-F.col("log_chance") / F.col("length"), 2)
    levels = scored.where("length > 0").groupBy("lang", level.alias("limit")).agg(F.sum("length").alias("n"))
    every = Window.partitionBy("lang")
    reached = F.sum("n").over(every.orderBy("limit")) / F.sum("n").over(every)
    return levels.withColumn("reached", reached).where(F.col("reached") >= quantile).groupBy("lang").agg(F.min("limit").alias("limit"))


def judge_documents(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    columns: list[str] | None = None,
    quantile: float = 0.99,
    evidence: float = 70.0,
    toxic_ids: DataFrame | None = None,
) -> DataFrame:
    """Tell whether each text reads like the trusted ones of its language.

    The texts of all rows whose id is in ``trusted_ids`` (one column) train a model of
    words, but for a tenth of them, chosen by their hash. That tenth gives each
    language's limit, the ``quantile`` of its perplexities. A text is rejected when its
    perplexity is over the limit and the whole text is less likely than the limit
    allows by more than ``evidence`` (natural log), so that a few odd words reject nothing.

    With ``toxic_ids`` (one column), texts of those rows are rejected too, and so is
    every text with enough words that mark them against the trusted ones.

    Returns ``columns`` of ``docs`` (by default all; own columns of the names below
    are replaced) with ``perplexity`` (per word), ``max_perplexity`` and ``kept``. A NULL,
    empty or blank text has no perplexity and is not kept. A language without held-out
    text, also NULL, has the limit of all held-out text; without any, every text is
    kept. Repeated and NULL ids are judged like others. Long texts are read in blocks.
    """
    columns = [c for c in (columns or docs.columns) if c not in ("perplexity", "max_perplexity", "kept")]
    # The caller's columns travel as one, so that none can clash with those added here.
    rows = docs.select(
        F.struct(*columns).alias("own"),
        F.col(id_col).alias("id"),
        F.col(lang_col).alias("lang"),
        F.xxhash64(text_col).alias("text_key"),
        F.col(text_col).alias("text"),
    )
    held_out = F.pmod("text_key", F.lit(HELD_OUT)) == 0

    def chosen(ids: DataFrame, name: str) -> DataFrame:
        known = ids.toDF("id").where("id IS NOT NULL").distinct()
        return broadcast_if_small(stored(known, name))

    trusted_keys = chosen(trusted_ids, "trusted-ids")
    trusted = rows.join(trusted_keys, "id", "left_semi")
    scored = score_texts(rows, train_word_model(trusted.where(~held_out)))
    measured = scored.where(held_out).join(trusted_keys, "id", "left_semi")
    limits = stored(_limits(measured, quantile), "perplexity-limits")
    overall = _limits(measured.withColumn("lang", F.lit("")), quantile).agg(F.max("limit")).first()[0]

    toxic = F.lit(False)
    if toxic_ids is not None:
        labelled = rows.join(chosen(toxic_ids, "toxic-ids"), "id", "left_semi")
        keys = labelled.select("text_key").union(toxic_texts(rows, labelled, trusted))
        keys = stored(keys.distinct().withColumn("toxic", F.lit(True)), "toxic-texts")
        scored = scored.join(broadcast_if_small(keys), "text_key", "left")
        toxic = F.coalesce("toxic", F.lit(False))
    limit = F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf")))
    excess = -F.col("log_chance") - F.col("length") * limit
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "own.*",
        F.when(F.col("length") > 0, F.exp(-F.col("log_chance") / F.col("length"))).alias("perplexity"),
        F.exp(limit).alias("max_perplexity"),
        ((F.col("length") > 0) & (excess <= evidence) & ~toxic).alias("kept"),
    )


def trusted_labels(labels: DataFrame) -> DataFrame:
    """Ids of the documents that a reviewer marked as good and not as toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def toxic_labels(labels: DataFrame) -> DataFrame:
    """Ids of the documents that a reviewer marked as toxic."""
    return labels.where("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, from the documents labelled good and those labelled toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return judge_documents(docs, trusted_labels(labels), columns=["doc_id", "lang"], toxic_ids=toxic_labels(labels))
