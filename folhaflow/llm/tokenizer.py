"""Byte-level BPE encoding from a rank file, for use inside tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Rank file of the 50k byte-level vocabulary, looked up in a tokenizer folder.
RANK_FILE = "byte_bpe_50k.tiktoken"

#: The string that ends a text; inside a text it is this one token, behind all ranks.
END_OF_TEXT = "<|endoftext|>"

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)
        }
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: len(ranks)},
    )


@lru_cache(maxsize=2)
def _patient_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary in the file beside the ranks; slower, but for texts of any shape."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of a whole text by the vocabulary of a rank file."""
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The split pattern runs out of stack on about a million white-space characters in a row.
        return np.array(_patient_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def token_byte_lengths(path: str) -> np.ndarray:
    """UTF-8 length of each token id."""
    encoding = load_encoding(path)
    sizes = np.zeros(encoding.n_vocab, dtype=np.int64)
    for token in encoding.token_byte_values():
        sizes[encoding.encode_single_token(token)] = len(token)
    sizes[encoding.encode_single_token(END_OF_TEXT)] = len(END_OF_TEXT)
    return sizes
