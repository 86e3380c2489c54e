"""Packing and section counts against direct encodings of small made-up texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from folhaflow.llm.packing import pack_documents
from folhaflow.llm.token_counts import section_tokens
from folhaflow.llm.tokenizer import load_encoding, rank_file, token_ids

SCHEMA = "doc_id long, text string, start string, length string"


@pytest.fixture(scope="module")
def library_ids():
    """Ids by the tokenizers library, from the file beside the ranks."""
    tokenizer = Tokenizer.from_file(rank_file().replace(".tiktoken", ".json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["river", "stone", " the", "\n\n\n", "é", "漢字", "12", "<|endoftext|>", "..."]
    made = ["".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    return [(i, t, "x", "y") for i, t in enumerate(made)] + [(60, None, "x", "y"), (61, "", None, None), (None, "a", "x", "y"), (3, made[3], "x", "y")]


@pytest.mark.parametrize("capacity,windows", [(64, 4), (256, 16)])
def test_every_token_is_packed_once(spark, texts, library_ids, capacity, windows):
    pieces = pack_documents(spark.createDataFrame(texts, SCHEMA).coalesce(2), rank_file(), capacity=capacity, open_windows=windows, min_piece=8).collect()
    expected = sorted([*library_ids(t), 0] for _, t, _, _ in texts if t != texts[3][1])
    whole = {}
    for p in pieces:
        assert len(p["token_ids"]) == 4 * p["length"]
        whole.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["token_ids"], "<u4").tolist()))
    # Document 3 stands twice in the table, so its pieces come twice.
    twice = whole.pop(3)
    assert sum(len(ids) for _, ids in twice) == 2 * (len(library_ids(texts[3][1])) + 1)
    assert sorted(sum((ids for _, ids in sorted(parts)), []) for parts in whole.values()) == expected

    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    used = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        used.append(end)
    assert max(used) <= capacity
    # One short sequence for each of the two partitions, and less than a piece of padding elsewhere.
    assert sorted(used)[2:] and min(sorted(used)[2:]) > capacity - 8


@pytest.mark.parametrize("run", [" ", "\n", "<|endoftext|>"])
def test_very_long_runs(spark, library_ids, run):
    text = "a" + run * (2_000_000 // len(run)) + "b"
    assert token_ids(text, rank_file()).tolist() == library_ids(text)
    rows = spark.createDataFrame([(1, text, "x", "y")], SCHEMA)
    assert pack_documents(rows, rank_file()).selectExpr("sum(length)").first()[0] == len(library_ids(text)) + 1


def test_packing_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), rank_file()).count() == 0


def test_section_counts_add_up(spark, texts, library_ids):
    rows = section_tokens(spark.createDataFrame(texts, SCHEMA), rank_file(), fields=("text", "start")).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["doc_id"], []).append(r)
    for doc_id, text, other, _ in texts:
        if doc_id == 3:
            continue
        joined = f"{text or ''}\n{other or ''}"
        found = by_id[doc_id]
        assert sum(r["n_tokens"] for r in found) == len(library_ids(joined))
        assert len(found) == joined.count("\n") + 1
        assert [r["start"] for r in found][1:] == [r["end"] for r in found][:-1] and found[-1]["end"] == len(joined)
    assert any(r["n_crossing"] for r in rows)


def test_crossing_token_goes_to_the_line_with_most_of_it(spark):
    encoding = load_encoding(rank_file())
    text = "a\n\n\n\nb"
    assert [encoding.decode([t]) for t in encoding.encode_ordinary(text)] == ["a", "\n\n", "\n", "\n", "b"]
    rows = section_tokens(spark.createDataFrame([(1, text)], "doc_id int, text string"), rank_file()).collect()
    # Two lines hold one byte each of the double line feed: the first of them gets it.
    assert [r["n_tokens"] for r in rows] == [2, 0, 1, 1, 1]
