"""Hashed character n-grams of whole texts, found with numpy for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLOT_BITS = 20


def char_grams(texts: Sequence[str | None], sizes: Sequence[int],
               wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size the (text number, slot) of its n-grams in lower case, repeats included.

    ``wanted`` marks the slots to report; without it all are reported. N-grams never cross from one text to the next.
    """
    lower = [(text or "").lower() for text in texts]
    ends = np.cumsum([len(text) for text in lower], dtype=np.int64)
    chars = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    state = np.zeros(len(chars), np.uint32)
    for n in range(1, max(sizes) + 1):
        if len(chars) < n:
            return
        state = (state[:len(chars) - n + 1] + chars[n - 1:]) * np.uint32(0x9E3779B1)
        state ^= state >> np.uint32(15)
        if n not in sizes:
            continue
        slots = (state * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)
        places = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
        owner = np.searchsorted(ends, places, side="right")
        inside = places + n <= ends[owner]
        yield owner[inside], slots[places[inside]].astype(np.int64)
