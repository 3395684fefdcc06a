"""Suffixes sorted by induction, with their queues on disk when they outgrow memory.

Only suffixes at local minima of the text are sorted directly.  All others
follow by induction: passing over sorted suffixes in order, the suffix one
character earlier goes to the queue of its first character, and queues empty in
the order in which suffixes sort.  The minima are sorted by naming the pieces
between them and sorting the shorter text of names in the same way.

The length that each suffix shares with its neighbour travels with it, so
repeated passages are known without comparing texts again.  Temporary files
belong to the running task alone and vanish with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np

# Suffixes held in memory, and names sorted there.
IN_MEMORY = 1 << 25


class SuffixQueue:
    """A priority queue of suffixes: by first character, then in order of arrival.

    Entries are arrays of positions and of shared lengths.  When more than
    ``room`` suffixes wait, all of them move to a temporary file.
    """

    def __init__(self, room: int) -> None:
        self._room = room
        self._held = 0
        self._parts: dict[int, list] = defaultdict(list)
        self._file = None

    def push(self, char: int, places: np.ndarray, shared: np.ndarray) -> None:
        self._parts[char].append((places, shared))
        self._held += len(places)
        if self._held > self._room:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or TemporaryFile()
        self._file.seek(0, 2)
        for parts in self._parts.values():
            for i, part in enumerate(parts):
                if isinstance(part[0], np.ndarray):
                    parts[i] = (self._file.tell(), len(part[0]))
                    part[0].astype(np.int64).tofile(self._file)
                    part[1].astype(np.int32).tofile(self._file)
        self._held = 0

    def waits(self, char: int) -> bool:
        return char in self._parts

    def pop(self, char: int, latest_first: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All waiting suffixes of a character in order of arrival, in large blocks.

        With ``latest_first`` the blocks come in reverse, each still in order.
        """
        parts = self._parts.pop(char, [])
        sizes = [len(p[0]) if isinstance(p[0], np.ndarray) else p[1] for p in parts]
        blocks = np.cumsum(sizes) // self._room
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(parts)]
        spans = list(zip(cuts[:-1], cuts[1:], strict=True)) if parts else []
        for begin, end in reversed(spans) if latest_first else spans:
            block = [self._loaded(part) for part in parts[begin:end]]
            yield tuple(np.concatenate(column) for column in zip(*block, strict=True))

    def _loaded(self, part: tuple) -> tuple[np.ndarray, np.ndarray]:
        if isinstance(part[0], np.ndarray):
            self._held -= len(part[0])
            return part
        self._file.seek(part[0])
        return (np.fromfile(self._file, np.int64, part[1]),
                np.fromfile(self._file, np.int32, part[1]))


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (the last counts as such)."""
    turns = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[turns] < text[turns + 1], True)
    return np.repeat(rises, np.diff(np.concatenate(([-1], turns, [len(text) - 1]))))


class _Scan:
    """One pass over the sorted suffixes that hands on their predecessors."""

    def __init__(self, text: np.ndarray, rising: np.ndarray, wanted: bool, limit: int,
                 room: int) -> None:
        self.text, self.rising, self.wanted, self.limit = text, rising, wanted, limit
        self.queue = SuffixQueue(room)
        # Least length shared since a character's last suffix; -1 before its first.
        self.since = np.full(256 if limit else 0, -1, dtype=np.int32)

    def visit(self, places: np.ndarray, shared: np.ndarray) -> None:
        earlier = places - 1
        sources = np.flatnonzero((earlier >= 0) & (self.rising[earlier] == self.wanted))
        chars = self.text[earlier[sources]]
        order = np.argsort(chars, kind="stable")
        sources, chars = sources[order], chars[order]
        cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        groups = np.split(sources, cuts) if len(sources) else []
        if not self.limit:
            for group in groups:
                self.queue.push(int(self.text[earlier[group[0]]]), earlier[group], group)
            return
        before = self.since
        self.since = np.minimum(before, shared.min())
        for group in groups:
            char, last = int(self.text[earlier[group[0]]]), group[-1] + 1
            starts = np.concatenate(([0], group[:-1] + 1))
            least = np.minimum.reduceat(shared[:last], starts)
            least[0] = min(least[0], before[char])
            self.since[char] = shared[last:].min() if last < len(shared) else self.limit
            self.queue.push(char, earlier[group], np.minimum(least + 1, self.limit))


def shared_lengths(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share, up to ``limit``.

    ``text`` must go on for ``limit`` + 8 bytes after each place.
    """
    eights = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    shared = np.zeros(len(a), dtype=np.int32)
    alive = np.arange(len(a))
    for step in range(0, limit, 8):
        differ = eights[a[alive] + step] ^ eights[b[alive] + step]
        ended = differ != 0
        bits = differ[ended]
        lowest = (bits & (~bits + np.uint64(1))).astype(np.float64)
        shared[alive[ended]] = step + np.log2(lowest).astype(np.int32) // 8
        alive = alive[~ended]
        if not len(alive):
            break
    shared[alive] = limit
    return np.minimum(shared, limit)


def _passes(text: np.ndarray, size: int, rising: np.ndarray, minima: np.ndarray,
            shared: np.ndarray, limit: int,
            room: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all suffixes from the last to the first, with the length shared with the one after.

    ``minima`` are the local minima in order; ``text`` may have padding after ``size``.
    """
    chars = np.unique(text[:size])
    begins = np.searchsorted(text[minima], chars).tolist()
    ups = _Scan(text, rising, False, limit, room)
    falling = SuffixQueue(room)
    for char, begin, end in zip(chars.tolist(), begins, [*begins[1:], len(minima)], strict=True):
        last = None
        while ups.queue.waits(char):
            for places, common in ups.queue.pop(char):
                falling.push(char, places, common)
                ups.visit(places, common)
                last = places[-1:]
        if begin < end:
            common = shared[begin:end].copy()
            if limit:
                common[0] = 0 if last is None else shared_lengths(text, last, minima[begin:begin + 1], limit)[0]
            ups.visit(minima[begin:end], common)
    downs = _Scan(text, rising, True, limit, room)
    for char in reversed(chars.tolist()):
        last = None
        while downs.queue.waits(char):
            for places, common in downs.queue.pop(char):
                yield places, common
                downs.visit(places, common)
                last = places[-1:]
        border = None
        for places, common in falling.pop(char, latest_first=True):
            if limit:
                if border is None:
                    border = 0 if last is None else shared_lengths(text, places[-1:], last, limit)[0]
                border, common = common[0], np.append(border, common[:0:-1]).astype(np.int32)
            places = places[::-1]
            yield places, common
            downs.visit(places, common)


def _names(text: np.ndarray, ordered: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Number the pieces from each minimum to the next; equal pieces get equal numbers.

    ``ordered`` has the minima sorted by their pieces, ``minima`` in text order.
    """
    lengths = np.diff(minima, append=minima[-1]) + 1
    rank = np.searchsorted(minima, ordered)
    size = lengths[rank]
    a, b = ordered[:-1], ordered[1:]
    alive = np.flatnonzero(size[1:] == size[:-1])
    equal = np.zeros(len(a), dtype=bool)
    step = 0
    while len(alive):
        done = size[alive] <= step
        equal[alive[done]] = True
        alive = alive[~done]
        alive = alive[text[a[alive] + step] == text[b[alive] + step]]
        step += 1
    names = np.empty(len(minima), dtype=np.int64)
    names[rank] = np.concatenate(([0], np.cumsum(~equal)))
    return names


def _by_doubling(names: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes of a text of names by their first ``depth`` names, in memory."""
    rank, reach = names, 1
    while True:
        onward = np.zeros_like(rank)
        onward[:-reach] = rank[reach:] + 1
        keys = rank * (len(rank) + 2) + onward
        order = np.argsort(keys)
        keys = keys[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
        reach *= 2
        if reach >= min(depth, len(rank)) or rank[order[-1]] == len(rank) - 1:
            return order


def sorted_minima(text: np.ndarray, size: int, rising: np.ndarray, depth: int,
                  room: int = IN_MEMORY) -> np.ndarray:
    """Local minima of a text in the order of their suffixes' first ``depth`` characters."""
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    rough = minima[np.argsort(text[minima], kind="stable")]
    chosen = [places[(places > 0) & ~rising[places - 1]] for places, _ in
              _passes(text, size, rising, rough, np.zeros(len(rough), np.int32), 0, room)
              if rising[places[0]]]
    # The end of the text is the smallest minimum, and no other suffix leads to it.
    ordered = np.concatenate([[size - 1], *(part[::-1] for part in reversed(chosen))]).astype(np.int64)
    names = _names(text, ordered, minima)
    if names.max() == len(names) - 1:
        return ordered
    # Each name covers at least two characters.
    if len(names) <= room:
        return minima[_by_doubling(names, depth // 2 + 2)]
    inner = _rising(names)
    seeds = sorted_minima(names, len(names), inner, depth // 2 + 2, room)
    parts = [places for places, _ in _passes(names, len(names), inner, seeds,
                                             np.zeros(len(seeds), np.int32), 0, room)]
    return minima[np.concatenate([[len(names) - 1], *(p[::-1] for p in reversed(parts))])]


def repeated_starts(text: np.ndarray, length: int, room: int = IN_MEMORY) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start somewhere else.

    ``text`` has bytes above 0.
    """
    size = len(text) + 1
    padded = np.zeros(size + length + 16, dtype=np.uint8)
    padded[:size - 1] = text
    rising = _rising(padded[:size])
    minima = sorted_minima(padded, size, rising, length, room)
    shared = np.zeros(len(minima), dtype=np.int32)
    shared[1:] = shared_lengths(padded, minima[:-1], minima[1:], length)
    found = np.zeros(size, dtype=bool)
    after = -1
    for places, common in _passes(padded, size, rising, minima, shared, length, room):
        same = np.flatnonzero(common >= length)
        found[places[same]] = True
        found[np.where(same > 0, places[same - 1], after)] = True
        after = places[-1]
    return found[:-1]
