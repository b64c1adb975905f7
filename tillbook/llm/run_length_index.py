"""A run-length index of short texts, and the streaming of texts through it."""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the different ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


class RunLengthIndex:
    """The Burrows-Wheeler transform of many texts, kept as runs.

    ``texts`` are sorted in order of all their suffixes; equal suffixes keep
    the order of their texts.  In repetitive texts the characters before the
    sorted suffixes form few runs, and all rows of a run move by the same
    distance when a match is extended by one character to the left.  The
    index thus holds a distance per run, and the run of each row.  Where runs of equal
    prefixes of ``length`` characters (14 at least) end, it samples the smallest of the
    numbers in ``owners`` among the texts that hold the prefix."""

    def __init__(self, texts: list[bytes], owners: np.ndarray, length: int):
        sizes = np.array([len(t) for t in texts]) + 1
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(texts)), sizes)
        left = ends[text] - np.arange(len(data)) - 1  # characters up to the text's end
        code = np.where(left > 0, data.astype(np.int64) + 1, 0)

        def joined(rank: np.ndarray, other: np.ndarray, skip: int) -> np.ndarray:
            """Ranks of prefixes made of one at a place and one ``skip`` on."""
            ahead = np.zeros_like(other)
            ahead[:-skip] = other[skip:] + 1
            ahead[left < skip] = 0
            return _ranks(rank * (other.max() + 2) + ahead)

        # Seven characters of nine bits fit a number, which saves sorting.
        packed = np.zeros(len(data), np.int64)
        for i in range(7):
            packed <<= 9
            packed[: len(data) - i] |= np.where(left[: len(data) - i] > i, code[i:], 0)
        rank, depth = _ranks(packed), 7
        at_depth = {7: rank}
        while depth < sizes.max():
            rank = joined(rank, rank, depth)
            depth *= 2
            at_depth[depth] = rank
        order = np.argsort(rank * len(data) + np.arange(len(data)))  # equal suffixes keep their order

        half = min(d for d in at_depth if 2 * d >= length)  # two overlapping prefixes cover the length
        prefix = joined(at_depth[half], at_depth[half], length - half)
        prefix = np.where(left >= length, prefix, -1 - np.arange(len(data)))[order]
        new = np.append(True, prefix[1:] != prefix[:-1])
        self.smallest = np.minimum.reduceat(owners[text][order], np.flatnonzero(new))
        self.prefix_at = np.cumsum(new) - 1  # by row, which spares a search at every step

        before = np.where(order == np.append(0, ends[:-1])[text[order]], 0, code[order - 1])
        new = np.append(True, before[1:] != before[:-1])
        self.run_at = np.cumsum(new) - 1
        run_starts = np.flatnonzero(new)
        lengths = np.diff(np.append(run_starts, len(data)))
        heads = before[run_starts].astype(np.uint16)  # short numbers sort faster
        by_head = np.argsort(heads, kind="stable")
        target = np.empty_like(lengths)
        target[by_head] = np.cumsum(lengths[by_head]) - lengths[by_head]
        self.distance = target - run_starts
        # The suffixes that are empty come first, in the order of their texts.
        self.sizes, self.length = sizes - 1, length

    def owners_of(self) -> tuple[np.ndarray, np.ndarray]:
        """Stream every text through the index, from its end to its start.

        Returns, for each text and each place at which ``length`` characters
        are left, the smallest owner of these characters, and where each
        text's places begin."""
        places = np.maximum(self.sizes - self.length + 1, 0)
        begins = np.cumsum(places) - places
        found = np.empty(places.sum(), self.smallest.dtype)
        rows, text = np.arange(len(self.sizes)), np.arange(len(self.sizes))
        for matched in range(1, int(self.sizes.max(initial=0)) + 1):
            going = self.sizes[text] >= matched
            rows, text = rows[going], text[going]
            rows = rows + self.distance[self.run_at[rows]]
            if matched >= self.length:
                found[begins[text] + self.sizes[text] - matched] = self.smallest[self.prefix_at[rows]]
        return found, begins
