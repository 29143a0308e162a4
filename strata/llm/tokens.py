"""Words and word n-grams of whole Arrow batches, as 64-bit hashes.

Texts are read as UTF-8 bytes straight from the Arrow buffers. A table of 256
entries says which bytes belong to words and which value each one counts as
(so that A-Z can be read as a-z). A word's hash depends on its bytes alone and
is the same in every process, so hashes can be compared across executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """Value of each byte inside a word, 0 for separators."""
    table = np.arange(1, 257, dtype=np.uint16)
    if fold_case:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but blanks and the control characters tab to carriage return.
BLANKS = b"\t\n\x0b\x0c\r "
SPACED = byte_table(BLANKS, fold_case=False)
SPACED_FOLDED = byte_table(BLANKS, fold_case=True)
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Values that are hashed at a time. Tables of powers are kept between batches up to this length only.
BLOCK = (1 << 17) - 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to ``n``, or up to BLOCK if that is more."""
    known = _powers.get(int(base))
    if known is None or n > BLOCK:
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        known = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n, BLOCK), b, np.uint64)]), dtype=np.uint64)
            for b in (base, inverse)
        )
        if n <= BLOCK:
            _powers[int(base)] = known
    return known


def _range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hash of values[start:end] for each pair, from running sums; starts and ends must be in order.

    A hash depends on the values in its range alone, so long inputs are cut into blocks.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK, side="right")))
        part = values[first : ends[j - 1]]
        up, down = _power_tables(base, len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        out[i:j] = mix((total[ends[i:j] - first] - total[starts[i:j] - first]) * down[starts[i:j] - first])
        i = j
    return out


@dataclass
class Words:
    """Words of several texts, one after the other."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offsets in ``data``
    ends: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i
    data: np.ndarray

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the n words from each position on; see ``whole`` for those that fit."""
        fit = max(0, len(self.hashes) - n + 1)
        at = np.arange(fit)
        out = np.zeros(len(self.hashes), np.uint64)
        out[:fit] = _range_hash(self.hashes, at, at + n, STEP)
        return out

    def whole(self, n: int) -> np.ndarray:
        """Whether the n words from each position on lie in one text."""
        end = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self.hashes)) + n <= end

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    data, offsets = text_buffers(texts)
    values = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values != 0
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text that ends inside a word ends the word, even when the next text starts with one.
    joint = offsets[1:-1]
    joint = joint[inside[joint] & inside[joint + 1]]
    begins[joint] = stops[joint] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(_range_hash(values, starts, ends, BASE), starts, ends, np.searchsorted(starts, offsets), data)


def slices(texts: pa.Array, max_bytes: int):
    """Cut a batch into runs of whole texts of about ``max_bytes``; yields (start, texts)."""
    _, offsets = text_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop
