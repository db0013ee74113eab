"""Word hashing over whole Arrow text columns, without a Python loop over words.

A word is a maximal run of bytes other than space and the control characters 9 to 13, with
A-Z lower-cased.  UTF-8 keeps those byte values for ASCII alone, so working on bytes gives
the same words as working on characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays, not the length of a text.
BLOCK_BYTES = 2_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least `size` of each."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, BLOCK_BYTES)
        steps = np.full(size, _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_MULTIPLIER, -1, _MASK + 1)
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    starts = starts[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(starts) or starts[-1] == starts[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    content = np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]]
    return content, starts - starts[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and for each text the index of its first word.

    The second array has one entry more than there are texts.
    """
    content, text_starts = text_bytes(texts)
    if not len(content):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(text_starts), dtype=np.int64)
    inside = ~_SPACE[content]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = text_starts[(text_starts > 0) & (text_starts < len(content))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(first), dtype=np.uint64)
    done = 0
    while done < len(first):
        start = first[done]
        stop = max(done + 1, int(np.searchsorted(last, start + BLOCK_BYTES, side="right")))
        block = content[start:last[stop - 1]]
        powers, inverses = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * powers[:len(block)], out=sums[1:])
        a, b = first[done:stop] - start, last[done:stop] - start
        hashes[done:stop] = (sums[b] - sums[a]) * inverses[a]
        done = stop
    return mix(hashes), np.searchsorted(first, text_starts)


def shingle_hashes(
    words: np.ndarray, text_words: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and for each text the index of its first run.

    A text with fewer words gives its whole sequence as one run; a text without words none.
    """
    counts = np.diff(text_words)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text_runs = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(text_runs[-1]) - text_runs[owner] + text_words[owner]
    end = text_words[owner + 1]
    total = np.zeros(len(at), dtype=np.uint64)
    for place in range(size):
        factor = np.uint64(pow(_MULTIPLIER, 2 * place + 3, _MASK + 1))
        there = at + place < end
        total[there] += words[at[there] + place] * factor
    return mix(total), text_runs


def slices(texts: pa.Array, most_bytes: int = 2_000_000):
    """(start, stop) of consecutive texts that hold about `most_bytes` together."""
    _, starts = text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + most_bytes, side="right")) - 1)
        yield at, min(stop, len(texts))
        at = stop
