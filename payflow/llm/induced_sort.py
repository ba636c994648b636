"""Sort the suffixes of a byte text by induction, with queues on disk for texts beyond memory.

Suffixes come in two types: L if the text falls or stays at their start, S if it rises. Suffixes at which
the text begins to rise after a fall ("turns") are sorted first. A pass from the smallest first byte to the
largest then induces the order of all L suffixes, and a pass back that of all S suffixes. In both, every
first byte has a queue; sorted suffixes send their left neighbours to the queue of the neighbour's first
byte. A queue's next entries are taken together, so a pass costs few numpy calls.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Queue entries kept in memory; further ones go to a temporary file.
IN_MEMORY = 40_000_000
#: Entries that are handled at once.
TOGETHER = 2_000_000


class Queues:
    """First-in, first-out queues of suffixes, one for each first byte."""

    def __init__(self, in_memory: int = IN_MEMORY) -> None:
        self.parts: list[list] = [[] for _ in range(256)]
        self.free, self.file = in_memory, None

    def send(self, text: np.ndarray, suffixes: np.ndarray) -> None:
        """Append suffixes, in order, to the queues of their first bytes."""
        if not len(suffixes):
            return
        first = text[suffixes]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        ordered = suffixes[order]
        if self.free < len(ordered):
            self.file = self.file or tempfile.TemporaryFile()
            start = self.file.seek(0, 2)
            self.file.write(ordered.tobytes())
            self.file.flush()
            ordered = np.memmap(self.file, suffixes.dtype, "r", start, ordered.shape)
        else:
            self.free -= len(ordered)
        for byte in np.flatnonzero(counts):
            self.parts[byte].append(ordered[ends[byte] - counts[byte] : ends[byte]])

    def take(self, byte: int) -> list[np.ndarray]:
        """All that waits in a queue now, in pieces of about `TOGETHER` entries."""
        parts, self.parts[byte] = self.parts[byte], []
        pieces = np.cumsum([0, *map(len, parts)]) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(pieces[:-1])) + 1), len(parts)]
        return [np.concatenate(parts[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def rising(text: np.ndarray) -> np.ndarray:
    """True for S suffixes: the next different byte is larger. The end of the text counts as smallest."""
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    up = np.append(text[change[:-1] + 1] > text[change[:-1]], False)
    return np.repeat(up, np.diff(change, prepend=-1))


def _name_turns(text: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Order of the pieces from each turn to the next, both turns included: equal pieces get equal numbers."""
    lengths = np.append(np.diff(turns) + 1, len(text) - turns[-1])
    rank, wide = np.zeros(len(turns), np.int64), np.append(text, np.uint8(0))
    beyond = np.full(len(turns), 255)
    beyond[-1] = 0  # the text's end is smaller than any byte
    open_, at = np.arange(len(turns)), 0
    while len(open_):
        key = np.zeros(len(open_), np.uint64)
        for k in range(8):
            # where one piece is the beginning of another, the longer one falls on and is the smaller
            inside = at + k < lengths[open_]
            key = (key << np.uint64(8)) | np.where(inside, wide[np.minimum(turns[open_] + at + k, len(text))], beyond[open_]).astype(np.uint64)
        order = np.lexsort((key, rank[open_])) if at else np.argsort(key)
        key, old, open_ = key[order], rank[open_][order], open_[order]
        fresh = np.append(True, (key[1:] != key[:-1]) | (old[1:] != old[:-1]))
        starts = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        base = np.flatnonzero(np.append(True, old[1:] != old[:-1]))  # ranks are positions, so they leave room for finer ones
        rank[open_] = old + starts[group] - np.repeat(base, np.diff(np.append(base, len(old))))
        at += 8
        longer = np.bitwise_or.reduceat(lengths[open_] > at, starts) if len(open_) else np.zeros(0, bool)
        open_ = open_[longer[group]]
    return rank


def sort_turns(text: np.ndarray, turns: np.ndarray, depth: int) -> np.ndarray:
    """The turns in the order of their suffixes, by at least `depth` bytes.

    The text of piece numbers is sorted by doubling: each round orders by twice as many pieces. Numpy gains
    nothing from further induction here, as that text has about as many symbols as pieces.
    """
    rank, pieces, n = _name_turns(text, turns), 1, len(turns)
    bits = np.uint64(max(1, int(n).bit_length()))
    while 2 * pieces < depth + 2:
        following = np.append(rank[pieces:] + 1, np.zeros(min(pieces, n), np.int64))[:n]
        if 3 * int(bits) <= 63:  # both numbers and the position fit in one sortable word
            key = np.sort((((rank.astype(np.uint64) << bits) | following.astype(np.uint64)) << bits) | np.arange(n, dtype=np.uint64))
            order, key = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), key >> bits
        else:
            key = (rank.astype(np.uint64) << np.uint64(32)) | following.astype(np.uint64)
            order = np.argsort(key, kind="stable")
            key = key[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
        pieces *= 2
        if len(starts) == n:
            break
    return turns[np.argsort(rank, kind="stable")]


def sort_suffixes(text: np.ndarray, depth: int, in_memory: int = IN_MEMORY) -> np.ndarray:
    """All suffixes in order of their first `depth` bytes at least. Byte 255 must not occur in the text."""
    if not len(text):
        return np.zeros(0, np.int64)
    is_s = rising(text)
    turns = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    turn_queue, l_queue, s_queue = Queues(in_memory), Queues(in_memory), Queues(in_memory)
    if len(turns):
        turn_queue.send(text, sort_turns(text, turns, depth))
    l_queue.send(text, np.array([len(text) - 1]))  # before the end, the smallest suffix of all

    def left(suffixes: np.ndarray, rising_ones: bool) -> np.ndarray:
        before = suffixes[suffixes > 0] - 1
        return before[is_s[before] == rising_ones]

    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(256):
        while parts := l_queue.take(byte):
            for part in parts:
                falling[byte].append(part)
                l_queue.send(text, left(part, False))
        for part in turn_queue.take(byte):
            l_queue.send(text, left(part, False))
    result: list[np.ndarray] = []
    for byte in range(255, -1, -1):
        while parts := s_queue.take(byte):
            for part in parts:
                result.append(part)
                s_queue.send(text, left(part, True))
        for part in reversed(falling[byte]):
            result.append(part[::-1])
            s_queue.send(text, left(part[::-1], True))
    return np.concatenate(result)[::-1]
