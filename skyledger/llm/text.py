"""Words of a text as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as every operator of this package understands it.
WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _byte_values(separators: bytes) -> np.ndarray:
    """A value for each byte: 0 for separators, A-Z as a-z."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values[list(separators)] = 0
    return values


#: Words are runs of anything but white space.
SPACED = _byte_values(WHITE.encode())
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
LETTERS = _byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


@lru_cache(maxsize=2)
def _powers_of(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2**64."""
    return _powers_of(base, 1 << max(16, (n - 1).bit_length()))[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of values[start:end] for all spans at once: equal
    spans have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(sums))[starts])


def word_spans(data: np.ndarray, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start and end."""
    edges = np.flatnonzero(np.diff(table[data] != 0, prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(text: str | None, table: np.ndarray = SPACED) -> np.ndarray:
    """One hash per word, in order, A-Z taken as a-z; none for an empty text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return span_hashes(table[data], *word_spans(data, table))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of size consecutive words."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, starts, starts + size)


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all else kept.  ``lower`` does just that, and faster,
    for a text without other characters."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
