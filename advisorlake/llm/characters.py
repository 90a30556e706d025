"""Texts as arrays of character codes, many documents at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# Characters handled at a time; one longer text is handled alone.
CHUNK = 1 << 18
CODE_POINTS = 0x110000


def chunks(texts: Iterable[str | None], gap: str, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-case code points of several texts, each after a ``gap``.

    Yields the number of texts, where each of them starts, and the codes.
    """
    waiting, length = [], 0
    for text in texts:
        waiting.append(gap + (text or "").lower())
        length += len(waiting[-1])
        if length >= size:
            yield _codes(waiting)
            waiting, length = [], 0
    if waiting:
        yield _codes(waiting)


def _codes(texts: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    return len(texts), starts, np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)
