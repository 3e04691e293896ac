"""Words and shingles of whole Arrow text columns as 64-bit hashes, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
# ASCII capitals in lower case; other bytes as they are. One is added so that no byte counts as nothing.
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += U64(32)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(1 << max(20, (n - 1).bit_length()), base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers[0][:n], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all others."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def slices(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, UTF-8 bytes and row offsets.

    Nulls are empty texts. A text longer than ``size`` comes alone.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True bytes, broken at every text's start."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span, ASCII letters in either case alike."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * power[:len(data)])))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, and where each text's words begin."""
    starts, ends = runs(~_WHITE[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``width``-word shingle hashes of every text, and where each text's begin.

    A text of fewer words has its whole word sequence as the only shingle; one without
    words has none.
    """
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    shingle = np.zeros(max(0, len(words) - width + 1), np.uint64)
    power, _ = _power_tables(len(words) + width + 1)
    for i in range(width):
        shingle += words[i:i + len(shingle)] * power[i + 1]
    shingle = mix(shingle)
    sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(bounds[-1], np.uint64)
    for row, (a, n, b) in enumerate(zip(first.tolist(), count.tolist(), bounds.tolist())):
        if n >= width:
            part = out[b:b + n - width + 1]
            part[:] = shingle[a:a + n - width + 1]
            part.sort()
        elif n:
            out[b] = mix(np.array([(words[a:a + n] * power[1:n + 1]).sum() + U64(n)]))[0]
    owner = np.repeat(np.arange(len(count)), sizes)
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[fresh], np.concatenate(([0], np.cumsum(np.bincount(owner[fresh], minlength=len(count)))))


def pieces(text: bytes, table: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text translated by ``table``, split at blanks, about ``size`` bytes at a time."""
    text = text.translate(table)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers Spark stores."""
    return pa.array(values.view(np.int64))


_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters; any character beyond ASCII counts as one."""
    return runs(_LETTERS[data], offsets)
