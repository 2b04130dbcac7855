"""Vectorized work on batches of UTF-8 texts: word positions and hashes of byte spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on together up to this many bytes; a longer text is alone.
BATCH_BYTES = 1 << 18
# The same for shingles, which take many times the memory of their text.
SHINGLE_BATCH_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_000_003_579
_powers: dict[tuple[int, bool], np.ndarray] = {}


def _power_table(base: int, size: int, prime: bool = False) -> np.ndarray:
    """base ** i modulo 2**64, or modulo the prime, for i below `size`; grows by doubling.

    A table for one batch is kept; longer ones, for single long texts, are not.
    """
    table = _powers.get((base, prime))
    if table is None:
        table = np.ones(1, dtype=np.uint64)
    while len(table) < size:
        step = np.uint64(pow(base, len(table), _PRIME if prime else 1 << 64))
        more = table * step
        table = np.concatenate([table, more % np.uint64(_PRIME) if prime else more])
        if len(table) <= 2 * BATCH_BYTES:
            _powers[base, prime] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_SIGNS = mix(np.arange(1, 257, dtype=np.uint64))


class SpanHasher:
    """64-bit hashes of any spans of a byte array, equal for equal bytes anywhere.

    Two polynomials go into a hash.  One modulo 2**64 alone would take some different
    strings of two letters for equal, whatever its base; the one modulo a prime parts them.
    """

    def __init__(self, data: np.ndarray):
        n = len(data)
        signs = _SIGNS[data]
        self.sums, self.prime_sums = np.zeros(n + 1, dtype=np.uint64), np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(signs * _power_table(_BASE, n)[:n], out=self.sums[1:])
        signs >>= np.uint64(34)
        signs *= _power_table(_PRIME_BASE, n, prime=True)[:n]
        signs %= np.uint64(_PRIME)
        np.cumsum(signs, out=self.prime_sums[1:])
        self.shift = _power_table(pow(_BASE, -1, 1 << 64), n + 1)
        self.prime_shift = _power_table(pow(_PRIME_BASE, -1, _PRIME), n + 1, prime=True)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        second = (self.prime_sums[ends] - self.prime_sums[starts]) % np.uint64(_PRIME)
        second *= self.prime_shift[starts]
        second %= np.uint64(_PRIME)
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts]
                   + mix(second + (ends - starts).astype(np.uint64) * np.uint64(_BASE)))


class TextBatch:
    """Some texts as one byte array, a newline after each; NULLs are empty."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def __len__(self) -> int:
        return len(self.ends)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, text number) of each run of bytes other than ASCII white space."""
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[1:] = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        turns = np.diff(inside)
        starts = np.flatnonzero(turns == 1)
        ends = np.flatnonzero(turns == -1)
        return starts, ends, np.searchsorted(self.ends, starts)

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes of each text are chosen by a mask over the whole array."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(chosen, out=sums[1:])
        return sums[self.ends] - sums[self.starts]


def text_batches(texts: pa.Array, lower: bool = False, most: int = BATCH_BYTES) -> Iterator[TextBatch]:
    """Cut an Arrow column of texts into batches of at most `most` bytes or one text, in order.

    `lower` turns A-Z into a-z and leaves all other characters.
    """
    held, size = [], 0
    for value in texts:
        text = (value.as_py() or "").encode()
        if held and size + len(text) > most:
            yield TextBatch(held)
            held, size = [], 0
        held.append(text.lower() if lower else text)
        size += len(text)
    if held:
        yield TextBatch(held)
