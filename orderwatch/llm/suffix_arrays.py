"""Suffix order of many short byte strings at once, built column by column.

Each round puts one more symbol in front of every string's last suffix. What is known between
rounds is the Burrows-Wheeler transform of all suffixes so far and the length of the prefix that
each shares with the one before it. Both lie in scratch files that a round reads once from start
to end and writes anew, so memory holds one block of them and one position per string. The files
have no name and vanish with the task that opened them.
"""

from __future__ import annotations

import tempfile

import numpy as np

BLOCK = 1 << 18
#: Symbol before the first byte of a string; bytes count from 1. UTF-8 has no byte above 0xF4.
END = 0


class Column:
    """One byte per suffix, in suffix order, in a scratch file."""

    def __init__(self, values: np.ndarray) -> None:
        self.file, self.size = tempfile.TemporaryFile(), len(values)
        self.file.write(values.tobytes())

    def __iter__(self):
        self.file.seek(0)
        while part := self.file.read(BLOCK):
            yield np.frombuffer(part, np.uint8)

    def all(self) -> np.ndarray:
        self.file.seek(0)
        return np.frombuffer(self.file.read(), np.uint8)

    def insert(self, at: np.ndarray, values: np.ndarray, added: np.ndarray) -> None:
        """Set what stands at ``at`` (ascending) in the new column.

        Where ``added`` the entry is new, elsewhere it takes the place of one that was there.
        """
        new, size, start = tempfile.TemporaryFile(), self.size + int(added.sum()), 0
        self.file.seek(0)
        while start < size:
            end = min(start + BLOCK, size)
            low, high = np.searchsorted(at, (start, end))
            places, old = at[low:high] - start, np.ones(end - start, bool)
            old[places[added[low:high]]] = False
            part = np.empty(end - start, np.uint8)
            part[old] = np.frombuffer(self.file.read(int(old.sum())), np.uint8)
            part[places] = values[low:high]
            new.write(part.tobytes())
            start = end
        self.file.close()
        self.file, self.size = new, size


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least value in each range from ``low`` to ``high``, both included."""
    size = len(values)
    table = np.empty((size.bit_length(), size), np.uint8)
    table[0] = values
    for k in range(1, len(table)):
        step = 1 << (k - 1)
        np.minimum(table[k - 1, :size - step], table[k - 1, step:], out=table[k, :size - step])
    level = np.frexp((high - low + 1).astype(np.float32))[1].astype(np.int64) - 1
    flat, row = table.ravel(), level * size
    return np.minimum(flat[row + low], flat[row + high + 1 - (1 << level)])


def _extended(symbols: Column, common: Column, new: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where suffixes stand after one more symbol: (entry, place, shared prefix), by entry.

    Covers the entries ``new`` (ascending) and those that follow one of them under their symbol.
    ``start``: first place of each symbol's suffixes.
    """
    seen, follows = np.zeros(256, np.int64), np.zeros(256, bool)
    least = np.full(256, 255, np.uint8)  # shared prefix since the symbol's last entry
    found, offset = [], 0
    for part, shared in zip(symbols, common):
        order = np.argsort(part, kind="stable")
        sizes = np.bincount(part, minlength=256)
        first = np.cumsum(sizes) - sizes
        low, high = np.searchsorted(new, (offset, offset + len(part)))
        fresh = np.zeros(len(part), bool)
        fresh[new[low:high] - offset] = True
        by_symbol = fresh[order]
        present = np.flatnonzero(sizes)
        before = np.empty(len(part), bool)
        before[1:] = by_symbol[:-1]
        before[first[present]] = follows[present]
        take = np.flatnonzero(by_symbol | before)
        entry = order[take]
        symbol = part[entry]
        opens = take == first[symbol]
        low_end = np.where(opens, 0, order[take - 1] + 1)
        prefix = _least(shared, low_end, entry) if len(take) else np.zeros(0, np.uint8)
        prefix = np.where(opens, np.minimum(prefix, least[symbol]), prefix)
        prefix = np.where(opens & (seen[symbol] == 0), 0, prefix.astype(np.int64) + 1)
        keep = symbol != END
        found.append((entry[keep] + offset, (start[symbol] + seen[symbol] + take - first[symbol])[keep], prefix[keep]))

        last = order[first[present] + sizes[present] - 1]
        follows[present] = by_symbol[first[present] + sizes[present] - 1]
        least = np.minimum(least, shared.min())
        after = last < len(part) - 1
        least[present] = 255
        least[present[after]] = _least(shared, last[after] + 1, np.full(after.sum(), len(part) - 1))
        seen += sizes
        offset += len(part)
    entry, place, prefix = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(entry)
    return entry[order], place[order], np.minimum(prefix[order], 254).astype(np.uint8)


def suffix_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(string, start, place, common) of every suffix that isn't empty.

    ``place`` numbers all suffixes in byte order, with the empty ones first; ``common[place]`` is
    the length of the prefix shared with the suffix before (at most 254). Equal suffixes follow
    the order of their strings.
    """
    count = len(strings)
    sizes = np.array([len(s) for s in strings], np.int64)
    text = np.frombuffer(b"".join(strings), np.uint8) + np.uint8(1)
    ends = np.cumsum(sizes)

    def before(who: np.ndarray, length: int) -> np.ndarray:
        """Symbol in front of the suffixes of ``length`` bytes."""
        out = np.zeros(len(who), np.uint8)
        more = sizes[who] > length
        out[more] = text[ends[who[more]] - length - 1]
        return out

    who = np.arange(count)
    place = np.arange(count)
    symbols, common = Column(before(who, 0)), Column(np.zeros(count, np.uint8))
    held = np.bincount(before(who, 0), minlength=256)
    length = 0
    while len(who := who[sizes[who] > length]):
        who = who[np.argsort(place[who])]
        new = place[who]
        entry, at, prefix = _extended(symbols, common, new, count + np.cumsum(held) - held - held[END])
        added = np.isin(entry, new, assume_unique=True)
        length += 1
        place[who] = at[added]
        front = before(who, length)
        order = np.argsort(at)
        common.insert(at[order], prefix[order], added[order])
        order = np.argsort(at[added])
        symbols.insert(at[added][order], front[order], np.ones(len(order), bool))
        held += np.bincount(front, minlength=256)

    # The transform leads from each suffix to the one that is a symbol longer.
    final = symbols.all()
    longer = np.empty(len(final), np.int64)
    longer[np.argsort(final, kind="stable")] = np.arange(len(final)) - held[END] + count
    place, who, out, length = np.arange(count), np.arange(count), [], 0
    while (more := sizes[who] > length).any():
        who, place, length = who[more], longer[place[more]], length + 1
        out.append((who, sizes[who] - length, place))
    strings_of, starts, places = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
    return strings_of, starts, places, common.all()
