"""Encoding and decoding against the tokenizers library, on small texts made up for the test."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from folhaflow.llm.word_bpe import decode_tokens, encode_texts, vocabulary_file
from folhaflow.llm.word_lexicon import Lexicon, compile_lexicon

SCHEMA = "doc_id long, text string, token_ids string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["river", "Rivers", "don't", "naïve", "ΑΣ", "漢字漢字", "1234", "<|endoftext|>", "a<|startoftext|>b", "é", " ", "...", "x" * 300]
    gaps = [" ", "  ", "\n", "\t\r\n", "\x0b", " "]
    made = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    odd = [None, "", " \n ", " lead", "no space" * 3, "\x00 \x1c", "\n" * 100_000 + "end", "y" * 200_000]
    return [*made, *odd, made[0]]


@pytest.mark.parametrize("share", [2, 0.05, 0])
def test_equals_the_library_for_any_lexicon(spark, texts, share):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "river", "x")], SCHEMA)
    decoded = decode_tokens(encode_texts(rows, vocabulary_file(), share=share), vocabulary_file()).collect()
    found = {r["doc_id"]: (np.frombuffer(r["token_ids"], "<u4").tolist(), r["decoded"]) for r in decoded}
    library = Tokenizer.from_file(vocabulary_file())
    assert len(decoded) == len(texts) + 1
    for i, text in [*enumerate(texts), (None, "river")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], SCHEMA), vocabulary_file()).count() == 0


def test_lexicon_finds_its_words_only():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))).encode() for _ in range(600)})
    inside, outside = words[::2], words[1::2]
    ids = [[i, i + 1][: i % 3] for i in range(len(inside))]
    lexicon = Lexicon(compile_lexicon(inside, ids))
    asked = [*inside, *outside, b"", b"a" * 50]
    lengths = np.array([len(w) for w in asked])
    found = lexicon.numbers(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert found.tolist() == [*range(len(inside)), *[-1] * (len(outside) + 2)]
    assert [lexicon.ids[a:b].tolist() for a, b in zip(lexicon.starts[:-1], lexicon.starts[1:])] == ids


def test_automaton_is_minimal():
    words = sorted(a + b for a in (b"form", b"inform", b"transl", b"x") for b in (b"ation", b"ations", b"er", b"ing"))
    prefixes = {word[:n] for word in words for n in range(len(word) + 1)}
    # States are equal exactly when the same endings can follow.
    endings = {frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes}
    assert len(Lexicon(compile_lexicon(words, [[0]] * len(words))).final) == len(endings)
