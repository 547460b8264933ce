"""Word shingles of whole texts as 64-bit hashes, computed on byte arrays.

A word is a longest run of characters other than space and U+0009 to U+000D;
unless case counts, ``A`` to ``Z`` are taken as lower case.  Texts are hashed in blocks of about
``BLOCK_BYTES``, so memory does not follow the length of the column (a single
longer text is one block).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One random 64-bit value for each byte; capitals share the value of their small letter.
_BYTE_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close inputs give unrelated outputs (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), BLOCK_BYTES + 4096)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def blocks(texts: Iterable[str | bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in runs of about ``limit`` bytes, each with the index of its first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def word_hashes(raws: list[bytes], fold_case: bool = True,
                gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the number of words of each text.

    ``gaps`` tells for every byte value whether it parts words.
    """
    data = np.frombuffer(b"\n".join([*raws, b""]), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(raws), dtype=np.int64)
    space = gaps[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * up[:len(data)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    words = mix((sums[ends - 1] - before) * down[starts])
    text_ends = np.cumsum([len(r) + 1 for r in raws])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return words, counts


def shingle_sets(raws: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width``-word shingles, sorted within each text, and their number per text.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words, counts = word_hashes(raws)
    if not len(words):
        return words, counts
    text = np.repeat(np.arange(len(raws)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the text's end
    hashes = np.full(len(words), width, dtype=np.uint64)
    for k in range(width):
        nxt = np.zeros(len(words), dtype=np.uint64)
        nxt[:max(len(words) - k, 0)] = words[k:]
        hashes = mix(hashes + np.where(left > k, nxt, np.uint64(0x5851F42D4C957F2D)))
    whole = (counts[text] < width) & (left == counts[text])
    keep = (left >= width) | whole
    text, hashes = text[keep], hashes[keep]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(raws))
