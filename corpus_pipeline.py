"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask, pack.

Each stage takes the session, the rows its predecessor kept (with the columns of
``documents``) and the folder of the other tables. Stages are written and read
again one after the other, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.decontamination import mark_contaminated
from folhaflow.llm.language_quality import judge_documents, toxic_labels, trusted_labels
from folhaflow.llm.near_duplicates import near_duplicates
from folhaflow.llm.packing import pack_documents
from folhaflow.llm.personal_data import example_sentences, mask_personal_data
from folhaflow.llm.tokenizer import rank_file
from folhaflow.runtime import broadcast_if_small, read_table, stored


def _with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, the id and a hash of the text: ids may repeat."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text", "lang").alias("text")))


def keep_good_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that do not read like the documents labelled good, and toxic ones."""
    rows, labels = _with_row(docs), read_table(spark, data_dir, "labels")
    judged = judge_documents(rows, trusted_labels(labels), columns=["_row"], toxic_ids=toxic_labels(labels))
    # Only the rejected rows' keys come back from the model, and no text.
    rejected = broadcast_if_small(stored(judged.where("NOT kept").select("_row").distinct(), "rejected-rows"))
    return rows.join(rejected, "_row", "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    rows = _with_row(docs)
    classes = near_duplicates(rows, id_col="_row")
    counted = stored(
        classes.groupBy("_row", (F.col("_row") != F.col("class_id")).alias("dropped")).agg(F.count("*").alias("n")), "classes"
    )
    dropped = broadcast_if_small(stored(counted.where("dropped").select("_row"), "dropped-rows"))
    repeated = broadcast_if_small(stored(counted.where("NOT dropped AND n > 1").select("_row"), "repeated-rows"))
    kept = rows.join(dropped, "_row", "left_anti")
    once = kept.join(repeated, "_row", "left_anti")
    first = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(first).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    marked = mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where("NOT contaminated").select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place, and count the characters again.

    Names and addresses stay: the tagger takes too many harmless words for them.
    """
    masked = mask_personal_data(docs, example_sentences(), leave=("person", "address"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 1024 tokens."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("good language", keep_good_language),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
