"""The language model's laws and verdicts, and the corpus pipeline end to end."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from folhaflow.llm.language_quality import judge_documents, toxic_labels, trusted_labels
from folhaflow.llm.word_model import _BLOCK_BYTES, _neighbours, score_texts, train_word_model


def _sentences(rng, n):
    words = ["river", "stone", "walks", "over", "the", "old", "bridge", "and", "sees", "water", "light"]
    return " ".join(" ".join(rng.choices(words, k=8)).capitalize() + "." for _ in range(n))


def _tokens(text):
    return re.findall(r"[\u3000-\U0010ffff]|[^\x00-\x20\u3000-\U0010ffff]+", re.sub("[0-9]", "0", text or ""))


def _plain_log_chance(trusted, text):
    """Interpolated modified Kneser-Ney with a dictionary, one token after the other."""
    rows = [["<edge>", *_tokens(t), "<edge>"] for t in trusted if _tokens(t)]
    tokens = Counter(token for row in rows for token in row[1:])
    pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
    followers = Counter(after for _, after in pairs)

    def discounts(counts):
        n = [sum(c == i for c in counts.values()) for i in range(1, 5)]
        ratio = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        found = [i - (i + 1) * ratio * n[i] / n[i - 1] if n[i - 1] and n[i] else 0.5 * i for i in (1, 2, 3)]
        return [min(max(d, 0.05), i) for i, d in enumerate(found, 1)]

    def kept(n, seen, taken):
        """What is left of a count; nothing for what was seen once."""
        return n - taken[min(n, 3) - 1] if seen > 1 else 0

    one, two = discounts(followers), discounts(pairs)
    own = {token: kept(n, tokens[token], one) / len(pairs) for token, n in followers.items()}
    unknown = (1 - sum(own.values())) / (len(own) + 1)

    def chance(before, after):
        share = own.get(after, 0) + unknown
        seen = {a: n for (b, a), n in pairs.items() if b == before}
        if not seen:
            return share
        direct = {a: kept(n, n, two) / sum(seen.values()) for a, n in seen.items()}
        return direct.get(after, 0) + (1 - sum(direct.values())) * share

    row = ["<edge>", *_tokens(text), "<edge>"]
    return sum(math.log(chance(b, a)) for b, a in zip(row, row[1:])) if len(row) > 2 else 0


@pytest.mark.parametrize("common_weights", [0, 40, 1 << 20])
def test_log_chances_equal_a_plain_model(spark, common_weights):
    rng = random.Random(1)
    # Made-up texts of few words, so that pairs come back.
    words = ["river", "stone,", "walks", "12", "over", *map(chr, range(0x4E00, 0x4E20)), "the", "the", "the", "old.\n", "水の", "é", "%%%", "x" * 5000]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)] + [None, "", " \n "]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, text string").repartition(3)
    model = train_word_model(table.where("id % 2 = 0"), common_weights=common_weights)
    assert (model.rare.count() == 0) == (common_weights > 40)
    for row in score_texts(table, model).collect():
        text = texts[row["id"]]
        assert row["length"] == (len(_tokens(text)) + 1 if _tokens(text) else 0)
        assert math.isclose(row["log_chance"], _plain_log_chance(texts[::2], text), rel_tol=1e-5, abs_tol=1e-4)


def test_long_texts_are_read_in_blocks():
    rng = random.Random(4)
    words = rng.choices(["stone", "river,", "漢字", "é"], k=_BLOCK_BYTES // 2)
    text = " ".join(words)
    blocks = list(_neighbours(text.encode()))
    before, after = (np.concatenate(side) for side in zip(*blocks, strict=True))
    assert len(blocks) > 1 and len(after) == len(_tokens(text)) + 1 and np.array_equal(before[1:], after[:-1])
    assert len(np.unique(after)) == 6
    # A single word longer than a block stays whole.
    assert [len(after) for _, after in _neighbours(b"x" * (2 * _BLOCK_BYTES))] == [2]


def test_own_columns_may_have_any_name(spark):
    table = spark.createDataFrame([(i, "a b c", "en", i, i) for i in range(40)], "doc_id int, text string, lang string, limit int, toxic int")
    judged = judge_documents(table, spark.range(40), toxic_ids=spark.range(0))
    assert judged.columns == [*table.columns, "perplexity", "max_perplexity", "kept"]
    assert judged.where("kept AND limit = doc_id AND toxic = doc_id").count() == 40


def test_noise_is_rejected_and_unseen_clean_text_kept(spark):
    rng = random.Random(2)
    rows = [(i, _sentences(rng, rng.randint(1, 30)), rng.choice(["en", None, "xx"]), 0) for i in range(200)]
    noise = ["THE!! RIVER!! WALKS!! OVER!! " * 9, "zq$$$ xk### vj*** " * 12, None, ""]
    rows += [(1000 + i, text, "en", 0) for i, text in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    trusted = spark.range(100).toDF("doc_id")
    judged = {r["doc_id"]: r for r in judge_documents(docs, trusted).collect()}
    assert all(judged[i]["kept"] for i in range(200)) and not any(judged[1000 + i]["kept"] for i in range(4))
    # Without trusted text nothing can be told apart.
    free = judge_documents(docs, trusted.limit(0), columns=["doc_id"]).collect()
    assert sum(r["kept"] for r in free) == 202
    assert judge_documents(docs.limit(0), trusted).count() == 0


def test_toxic_texts_are_rejected(spark):
    rng = random.Random(3)
    # Made-up texts; every third one has an insult, and only half of them are labelled.
    texts = [_sentences(rng, 12) + (f" You {rng.choice(['moron', 'scum'])}!" if i % 3 == 0 else "") for i in range(300)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame(
        [(i, 1, 1 if i % 3 == 0 else rng.choice([0, None])) for i in range(150)], "doc_id long, quality int, toxic int"
    )
    assert trusted_labels(labels).where("doc_id % 3 = 0").count() == 0 and trusted_labels(labels).count() == 100
    judged = judge_documents(docs, trusted_labels(labels), toxic_ids=toxic_labels(labels)).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(0, 300, 3))


def test_pipeline_stages(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir).cache()
        assert kept.columns == columns and 0 < kept.count() <= docs.count(), name
        if name == "near duplicates":
            assert kept.groupBy("text").count().where("count > 1 AND text rlike '[a-z]'").count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == docs.where("doc_id IS NOT NULL").select("doc_id").distinct().count()
