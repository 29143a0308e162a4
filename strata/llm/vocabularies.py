"""Tokenizers read from public vocabulary files, with the bytes of every token.

Each process loads a file once. Paths are opened by the tasks, so they must exist on every executor.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

#: Where byte-level vocabularies of this kind split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest as characters from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level vocabulary in a ``tokenizers`` JSON file, whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte = _bytes_by_character()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {
            bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special
        }
        self.special = set(special)
        self.encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.tokens = [b""] * self.size
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``; the strings of special tokens become those tokens."""
        return self.encoding.encode(text, allowed_special=self.special)

    def encode_plain(self, text: str) -> list[int]:
        """Ids of ``text``; the strings of special tokens are text like any other."""
        return self.encoding.encode_ordinary(text)


class PieceTokenizer:
    """A sentencepiece model. ``tokens`` has the bytes of each id; control tokens have none."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.tokens = [self._bytes(i) for i in range(self.size)]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.model.is_control(i) or self.model.is_unknown(i):
            return b""
        return piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def id_type(size: int) -> np.dtype:
    """The smallest unsigned type that holds every id of a vocabulary."""
    return np.min_scalar_type(size - 1)


def portions(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: ``column`` holds about ``max_bytes`` in each, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, ends[stop - 1]
