"""Word shingles of whole texts as 64-bit hashes, computed with numpy over Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13, with A-Z in lower case. The set of
a text is its distinct runs of five words; a text of one to four words is one shingle, an empty text has none.
Two different shingles share a hash with a probability of about 1 in 10^19 a pair.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]
_PLACE = mix(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, by position."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, nulls as empty texts, and the offsets where each begins and ends."""
    texts = pa.array(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, edges: np.ndarray,
                separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of ``data``; a word also ends at each position in ``edges`` (sorted).

    ``separator`` marks the bytes that are in no word.
    """
    hashes, begins, ends = [], [], []
    pos, n = 0, len(data)
    while pos < n:
        size = _CHUNK
        end = min(pos + size, n)
        while end < n:  # end after white space, so that no word is cut
            last = np.flatnonzero(separator[data[pos:end]])
            if len(last):
                end = pos + int(last[-1]) + 1
                break
            size *= 2
            end = min(pos + size, n)
        part = data[pos:end]
        up, down = _powers(max(_CHUNK, 1 << (len(part) - 1).bit_length()))
        gap = separator[part]
        inner = edges[np.searchsorted(edges, pos, "right"):np.searchsorted(edges, end, "left")] - pos
        opens, closes = np.empty_like(gap), np.empty_like(gap)
        opens[0], opens[1:] = True, gap[:-1]
        closes[-1], closes[:-1] = True, gap[1:]
        opens[inner], closes[inner - 1] = True, True
        first, last = np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap)
        summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * up[:len(part)], dtype=np.uint64)])
        hashes.append(mix((summed[last + 1] - summed[first]) * down[first]))
        begins.append(first + pos)
        ends.append(last + 1 + pos)
        pos = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(begins), np.concatenate(ends)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; nulls and texts without words give empty sets."""
    data, offsets = text_bytes(texts)
    words, begins, _ = word_hashes(data, np.unique(offsets))
    bounds = np.searchsorted(begins, offsets)
    runs = max(0, len(words) - WORDS + 1)
    joined = np.zeros(runs, np.uint64)
    for k in range(WORDS):
        joined += words[k:k + runs] * _PLACE[k]
    joined = mix(joined)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= WORDS:
            out.append(np.unique(joined[a:b - WORDS + 1]))
        elif b > a:
            out.append(mix(np.array([int(sum(int(w) * int(p) for w, p in zip(words[a:b], _PLACE[1:], strict=False))
                                         + int(b - a)) & _MASK], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
