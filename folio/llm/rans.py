"""Static range asymmetric numeral system over interleaved lanes, in numpy.

One frequency table is shared by many independent blocks. Inside a block, token ``i``
belongs to lane ``i % lanes``; every lane keeps its own 64-bit state and all lanes move in
step, so both directions are array operations. Checkpoints keep the states every
``CHECKPOINT`` steps, from where decoding can start without what comes before.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE = 20  # frequencies add up to 2 ** SCALE
LANES, CHECKPOINT = 2048, 256
_LOW = np.uint64(1 << 31)
_U = np.uint64


def frequencies(tokens: np.ndarray) -> np.ndarray:
    """Counts of the token ids scaled to a total of ``2 ** SCALE``; ids that occur get at least 1."""
    counts = np.bincount(tokens)
    if not len(tokens):
        return counts
    scaled = np.where(counts > 0, np.maximum(1, counts * (1 << SCALE) // len(tokens)), 0)
    extra = int(scaled.sum()) - (1 << SCALE)
    if extra <= 0:
        scaled[np.argmax(scaled)] -= extra
        return scaled
    spare = np.maximum(scaled - 1, 0)
    taken = np.ceil(np.cumsum(spare) * (extra / spare.sum())).astype(np.int64)
    taken[-1] = extra
    return scaled - np.diff(np.minimum(taken, extra), prepend=0)


class Table:
    """Look-up arrays of one frequency table."""

    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)


def pack_table(frequency: np.ndarray) -> bytes:
    return zlib.compress(frequency.astype("<u4").tobytes(), 6)


def unpack_table(packed: bytes) -> Table:
    return Table(np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64))


def encode(tokens: np.ndarray, table: Table) -> dict:
    """A block: its size, lanes, 32-bit words, checkpoints (word position, then states) and checksum."""
    lanes = max(1, min(LANES, len(tokens) // 64))
    state = np.full(lanes, _LOW)
    frequency, start = table.frequency[tokens], table.start[tokens]
    limit = frequency << _U(63 - SCALE)
    words: list[np.ndarray] = []
    saved: list[tuple[int, np.ndarray]] = []
    size = 0
    for step in range((len(tokens) + lanes - 1) // lanes - 1, -1, -1):
        at = slice(step * lanes, min((step + 1) * lanes, len(tokens)))
        f = frequency[at]
        x = state[:len(f)]
        full = x >= limit[at]
        out = x[full]
        words.append(out.astype(np.uint32))
        size += len(out)
        x[full] = out >> _U(32)
        q = x // f
        x[:] = (q << _U(SCALE)) + (x - q * f) + start[at]
        if step % CHECKPOINT == 0:
            saved.append((size, state.copy()))
    if not saved:
        saved.append((0, state.copy()))
    points = np.array([size - n for n, _ in reversed(saved)], "<u8").tobytes()
    return {"tokens": len(tokens), "lanes": lanes, "points": points,
            "states": np.concatenate([s for _, s in reversed(saved)]).astype("<u8").tobytes(),
            "words": np.concatenate([*reversed(words), np.zeros(0, np.uint32)]).astype("<u4").tobytes(),
            "checksum": zlib.crc32(tokens.astype("<u4").tobytes())}


def decode(block: dict, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Tokens of a block, or only those of its checkpoint intervals ``first`` to ``last`` (exclusive).

    A whole block is held against its checksum; a damaged one is a ``ValueError``.
    """
    lanes, n = block["lanes"], block["tokens"]
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    at = int(np.frombuffer(block["points"], "<u8")[first])
    state = np.frombuffer(block["states"], "<u8")[first * lanes:(first + 1) * lanes].copy()
    begin = first * CHECKPOINT * lanes
    end = n if last is None else min(n, last * CHECKPOINT * lanes)
    out = np.empty(end - begin, np.uint32)
    mask = _U((1 << SCALE) - 1)
    for i in range(0, len(out), lanes):
        part = out[i:i + lanes]
        x = state[:len(part)]
        slot = x & mask
        part[:] = symbol = table.symbol[slot]
        x[:] = table.frequency[symbol] * (x >> _U(SCALE)) + slot - table.start[symbol]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _U(32)) | words[at:at + len(low)]
        at += len(low)
    if first == 0 and last is None and zlib.crc32(out.astype("<u4").tobytes()) != block["checksum"]:
        raise ValueError("a token block does not match its checksum")
    return out
