"""Suffix sorting by induction, with queues that move to disk when they grow.

A suffix is *small* when it sorts before the one that starts a byte later, and
a small suffix after a large one is a *seed*.  Once the seeds are sorted, all
others follow: scanning the sorted suffixes upwards yields the large ones,
scanning downwards the small ones, since each suffix sorts by its first byte
and then like the suffix after it.  Suffixes wait in one queue per first byte,
and a queue is taken up as a whole, in numpy.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Positions a queue holds in memory before it writes them to a temporary file.
IN_MEMORY = 1 << 20


class Queue:
    """Positions in order of arrival; long queues lie in a temporary file."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.size, self.file = 0, None

    def add(self, positions: np.ndarray) -> None:
        self.parts.append(positions)
        self.size += len(positions)
        if self.size > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            for part in self.parts:
                part.astype(np.int64).tofile(self.file)
            self.parts, self.size = [], 0

    def chunks(self, backwards: bool = False):
        """All positions in pieces of bounded size, first to last or last to first."""
        waiting = np.concatenate(self.parts) if self.parts else np.zeros(0, np.int64)
        if backwards:
            yield waiting[::-1]
            yield from self._stored(True)
        else:
            yield from self._stored(False)
            yield waiting

    def _stored(self, backwards: bool):
        if self.file:
            count = self.file.seek(0, 2) // 8
            starts = range(0, count, IN_MEMORY)
            for start in reversed(starts) if backwards else starts:
                self.file.seek(8 * start)
                part = np.frombuffer(self.file.read(8 * IN_MEMORY), np.int64)
                yield part[::-1] if backwards else part


def _small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the next one; the last one does not."""
    change = np.flatnonzero(text[:-1] != text[1:])
    rises = np.append(text[change] < text[change + 1], False)
    return np.repeat(rises, np.diff(np.concatenate(([-1], change, [len(text) - 1]))))


def _deal(queues: list[Queue], text: np.ndarray, positions: np.ndarray) -> None:
    """Add positions to the queues of their first bytes, in order."""
    first = text[positions]
    order = np.argsort(first, kind="stable")
    positions = positions[order]
    edges = np.concatenate(([0], np.cumsum(np.bincount(first, minlength=256))))
    for byte in np.flatnonzero(np.diff(edges)).tolist():
        queues[byte].add(positions[edges[byte] : edges[byte + 1]])


def _scan(text: np.ndarray, wanted: np.ndarray, starts: list[Queue], down: bool) -> list[Queue]:
    """Induce the ``wanted`` suffixes from ``starts``, which hold sorted ones by first byte."""
    found = [Queue() for _ in range(256)]
    if not down and wanted[-1]:
        found[text[-1]].add(np.array([len(text) - 1]))

    def before(positions: np.ndarray) -> np.ndarray:
        positions = positions[positions > 0] - 1
        return positions[wanted[positions]]

    for byte in range(255, -1, -1) if down else range(256):
        front, found[byte] = found[byte], Queue()
        while front.size or front.file:  # suffixes that repeat the byte come in rounds
            again = Queue()
            for part in front.chunks():
                found[byte].add(part)
                new = before(part)
                same = text[new] == byte
                again.add(new[same])
                _deal(found, text, new[~same])
            front = again
        for part in starts[byte].chunks(backwards=down):
            _deal(found, text, before(part))
    return found


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the seeds in order."""
    by_byte = [Queue() for _ in range(256)]
    _deal(by_byte, text, seeds)
    large = _scan(text, ~small, by_byte, down=False)
    rest = _scan(text, small, large, down=True)
    pieces = [p for b in range(256) for q, back in ((large[b], False), (rest[b], True)) for p in q.chunks(back)]
    return np.concatenate(pieces)


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array, in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _small(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        # Induction from unsorted seeds sorts the stretches between seeds.
        order = _induce(text, small, seeds)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        seeds = seeds[_sort_names(_stretch_names(text, seeds, order))]
    return _induce(text, small, seeds)


def _stretch_names(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the stretches from each seed through the next; equal stretches share one."""
    ends = np.append(seeds[1:] + 1, len(text))
    place = np.searchsorted(seeds, order)
    start, size = order, ends[place] - order
    new = np.ones(len(order), bool)
    open_pairs = np.flatnonzero(size[1:] == size[:-1]) + 1
    depth = 0
    while len(open_pairs):
        same = text[start[open_pairs] + depth] == text[start[open_pairs - 1] + depth]
        open_pairs, depth = open_pairs[same], depth + 1
        done = size[open_pairs] == depth
        new[open_pairs[done]] = False
        open_pairs = open_pairs[~done]
    last = np.flatnonzero(order == seeds[-1])  # the last stretch ends with the text and equals no other
    new[last] = True
    new[last[last + 1 < len(new)] + 1] = True
    names = np.empty(len(seeds), np.int64)
    names[place] = np.cumsum(new)
    return names


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of ranks, doubling the compared length each round.

    A suffix's place is that of the first of its equals so far.  Only suffixes
    that still have equals are compared again.
    """
    opened = np.argsort(names, kind="stable")
    keys = names[opened], np.zeros(len(names), np.int64)
    place = np.zeros(len(names), np.int64)
    step = 1
    while len(opened):
        index = np.arange(len(opened))
        old = place[opened]
        outer = np.concatenate(([True], old[1:] != old[:-1]))
        inner = outer | np.concatenate(([True], (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])))
        place[opened] = old + np.maximum.accumulate(index * inner) - np.maximum.accumulate(index * outer)
        opened = opened[~(inner & np.append(inner[1:], True))]
        after = np.full(len(opened), -1)
        inside = opened + step < len(names)
        after[inside] = place[opened[inside] + step]
        order = np.lexsort((after, place[opened]))
        opened, keys = opened[order], (place[opened][order], after[order])
        step *= 2
    return np.argsort(place)


def repeated_starts(text: np.ndarray, order: np.ndarray, width: int, starts: np.ndarray) -> np.ndarray:
    """Whether the ``width`` bytes from each position also start at another one.

    Only positions marked in ``starts`` count; ``width`` bytes must follow each.
    Equal strings are neighbours in suffix order, so only neighbours are
    compared, eight bytes at a time, as long as they agree.
    """
    out = np.zeros(len(text), bool)
    order = order[starts[order]]
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    a, b = order[:-1], order[1:]
    for at in [*range(0, width - 8, 8), width - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    out[a] = out[b] = True
    return out
