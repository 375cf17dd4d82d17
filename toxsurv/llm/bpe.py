"""Byte-level BPE with a local rank file: texts to token ids and back to the exact bytes."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pre-splitting pattern that the 50k byte-level vocabularies were built with.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A token never runs from a visible character into white space, so a text can be cut there.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")
PIECE_CHARS = 100_000


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file, or of a byte-level tokenizer's ``.json`` file."""
    with open(path, "rb") as file:
        if not path.endswith(".json"):
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    # Such files write bytes as printable characters: those that are printable as they are, the others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    vocabulary = described["model"]["vocab"]
    return {bytes(letters[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path),
                             special_tokens={})


def encode_text(tokens: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a whole text; a long one is encoded in pieces cut where the split pattern always cuts."""
    if len(text) <= PIECE_CHARS:
        return tokens.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    while start < len(text):
        cut = _SAFE_CUT.search(text, start + PIECE_CHARS)
        end = cut.start() if cut else len(text)
        ids += tokens.encode_ordinary(text[start:end])
        start = end
    return ids


def bpe_encode(path: str) -> Callable[[Column | str], Column]:
    """A column function from text to its token ids (``array<int>``); null counts as the empty text.

    ``path`` is a rank file that every executor can read. Special tokens in a text are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokens = encoding(path)
        rows = [np.asarray(encode_text(tokens, text.as_py() or ""), dtype=np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))

    return encode


def bpe_decode(path: str) -> Callable[[Column | str], Column]:
    """A column function from token ids to the bytes they stand for; null gives no bytes."""
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = encoding(path)
        return pa.array([tokens.decode_bytes(row.values.to_pylist()) if row.is_valid else b"" for row in ids], pa.binary())

    return decode
