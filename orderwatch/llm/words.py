"""Hashes of the words of whole texts, a block of text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
#: Bytes of text that are hashed together; the arrays in use take about 50 bytes for each.
BLOCK = 1 << 18
#: A random number for every byte, so that words of the same letters differ.
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _block_hashes(block: bytes, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a block that ends with a space.

    A word is a polynomial of its bytes' values. Differences of one running sum over the block give
    all of them, once they are divided by the power that the word starts at.
    """
    codes = np.frombuffer(block, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[codes], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values[codes] * np.cumprod(np.full(len(codes), ODD)), out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * np.cumprod(np.full(len(codes), INVERSE))[starts])


def word_hashes(texts: list[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """One array of 64-bit hashes per text; words end at spaces and the controls 9 to 13.

    ``lower`` takes A-Z as a-z. Null and empty texts have no words.
    """
    values = LOWER_VALUES if lower else BYTE_VALUES
    part: list[bytes] = []
    size = 0
    for i, text in enumerate(texts, 1):
        part.append((text or "").encode("utf-8", "replace") + b" ")
        size += len(part[-1])
        if size < BLOCK and i < len(texts):
            continue
        joined, begin = b"".join(part), 0
        starts, hashes = [], []
        while begin < size:
            # Blocks end at a space, so that no word is cut.
            end = joined.rfind(b" ", begin, begin + BLOCK) + 1 or joined.find(b" ", begin) + 1
            found = _block_hashes(joined[begin:end], values)
            starts.append(found[0] + begin)
            hashes.append(found[1])
            begin = end
        ends = np.searchsorted(np.concatenate(starts), np.cumsum([len(t) for t in part]))
        yield from np.split(np.concatenate(hashes), ends[:-1])
        part, size = [], 0


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * ODD + words[i:i + n]
    return mixed(out)
