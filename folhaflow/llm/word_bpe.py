"""BPE encoding and decoding of whole texts with a lexicon of the corpus's frequent words."""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folhaflow.llm.word_lexicon import Lexicon, compile_lexicon
from folhaflow.runtime import read_table, scratch_path, stored

#: Vocabulary with word ends, looked up in a tokenizer folder.
VOCABULARY_FILE = "word_bpe_49k.json"

#: Text bytes split into words at once; bounds the temporary arrays.
_BLOCK_BYTES = 4 << 20

#: Longer words (in bytes) are never frequent enough to be worth a place.
_LONGEST_WORD = 64


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_ids(tokenizer: Tokenizer, word: str) -> list[int]:
    return tokenizer.encode(word, add_special_tokens=False).ids


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``_BLOCK_BYTES``, of one text at least; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _BLOCK_BYTES, side="right")))
        yield texts.slice(first, last - first)
        first = last


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words between ASCII white space, and how many words precede each text's end."""
    lists = pc.ascii_split_whitespace(texts)
    return np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)), lists.flatten()


def frequent_words(docs: DataFrame, text_col: str, share: float) -> list[str]:
    """Words that make up at least ``share`` of all words, so ``1 / share`` at most.

    Every task sends one count per distinct word of a block. A word met once in a
    block adds nothing there: most words are rare, and frequent ones come again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _blocks(batch.column(0)):
                _, words = _split(texts)
                counts = pc.value_counts(words)
                word, n = counts.field("values"), counts.field("counts")
                size = pc.binary_length(word)
                usable = pc.and_(pc.greater(n, 1), pc.and_(pc.greater(size, 0), pc.less_equal(size, _LONGEST_WORD)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([word.filter(usable).cast(pa.string()), pa.nulls(1, pa.string())]),
                        pa.concat_arrays([n.filter(usable), pa.array([len(words)])]),
                    ],
                    names=["word", "n"],
                )

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    counted = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # The row without a word has the number of all words.
    total = counted.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    return [row["word"] for row in counted.where(F.col("word").isNotNull() & (F.col("n") >= share * total)).collect()]


def _publish(spark: SparkSession, lexicon: np.ndarray) -> str:
    """Write the lexicon to the shared folder and have Spark give each executor its file."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    content = io.BytesIO()
    np.save(content, lexicon)
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "lexicon"), name)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(content.getvalue())
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


@lru_cache(maxsize=2)
def _mapped(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _encode_words(words: pa.Array, lexicon: Lexicon, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct words: where each word's ids begin, how many it has, and all ids."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
    number = lexicon.numbers(data, offsets[:-1], np.diff(offsets))
    known = number >= 0
    starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    starts[known] = lexicon.starts[number[known]]
    lengths[known] = lexicon.starts[number[known] + 1] - starts[known]
    unseen = np.flatnonzero(~known)
    merged = [_word_ids(tokenizer, word) for word in words.take(pa.array(unseen)).to_pylist()]
    sizes = np.array([len(ids) for ids in merged], dtype=np.int64)
    starts[unseen] = len(lexicon.ids) + np.cumsum(sizes) - sizes
    lengths[unseen] = sizes
    extra = np.array([i for ids in merged for i in ids], dtype=np.int64)
    return starts, lengths, np.concatenate([lexicon.ids, extra])


def encode_texts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", share: float = 1e-5
) -> DataFrame:
    """Encode whole texts with the word-end BPE vocabulary of the file ``vocabulary``.

    Words that make up at least ``share`` of all words are encoded once and compiled
    into an automaton, which every executor memory-maps. Words that it lacks are
    merged by the vocabulary's own rules, so the size of the lexicon changes the
    speed and never an id. White space separates words and leaves no token. A
    special token's string inside a text becomes that token.

    Returns the id and ``token_ids`` (little-endian unsigned 32-bit), one row per
    row. A NULL, empty or blank text has no ids. Repeated and NULL ids stay as they
    are, other columns are ignored, and a text of any length is encoded whole, a
    block of texts at a time. Nothing but word counts is shuffled.
    """
    spark = docs.sparkSession
    words = sorted((word.encode(), word) for word in frequent_words(docs, text_col, share))
    tokenizer = _tokenizer(vocabulary)
    name = _publish(spark, compile_lexicon([w for w, _ in words], [_word_ids(tokenizer, w) for _, w in words]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, tokenizer = _mapped(name), _tokenizer(vocabulary)
        for batch in batches:
            first = 0
            for texts in _blocks(batch.column(1)):
                ends, words = _split(texts)
                coded = words.dictionary_encode()
                starts, lengths, ids = _encode_words(coded.dictionary, lexicon, tokenizer)
                word = coded.indices.to_numpy(zero_copy_only=False)
                flat = ids[_ranges(starts[word], lengths[word])].astype("<u4")
                tokens = np.concatenate([[0], np.cumsum(lengths[word])])[np.concatenate([[0], ends])]
                token_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(tokens * 4), pa.py_buffer(flat)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), token_ids.cast(pa.binary())], names=[id_col, "token_ids"]
                )
                first += len(texts)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, f"`{id_col}` {id_type}, token_ids binary")


@lru_cache(maxsize=2)
def _token_texts(path: str) -> pa.Array:
    tokenizer = _tokenizer(path)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], pa.large_string())


def decode_tokens(tokens: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Turn ``token_ids`` back into text: the vocabulary's token strings with spaces between.

    The vocabulary names no decoder, so word ends and byte symbols stay visible.
    Returns the id, ``token_ids`` and ``decoded``, one row per row; NULL ids of a
    text count as none.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, space = _token_texts(vocabulary), pa.scalar(" ", pa.large_string())
        for batch in batches:
            data = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            for i in range(0, len(data), 256):
                part = data.slice(i, 256)
                sizes = pc.binary_length(part).to_numpy(zero_copy_only=False) // 4
                ids = np.frombuffer(b"".join(part.to_pylist()), dtype="<u4")
                lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), texts.take(pa.array(ids)))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i, 256) for c in batch.columns), pc.binary_join(lists, space).cast(pa.string())],
                    names=[id_col, "token_ids", "decoded"],
                )

    id_type = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, "token_ids").mapInArrow(
        decode, f"`{id_col}` {id_type}, token_ids binary, decoded string"
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary_file(tokenizer_dir)
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
