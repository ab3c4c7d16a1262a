"""Links between similar sets, found by walking a tree of signatures against itself.

The sets are laid out so that likely partners are neighbours, and cut into
leaves.  Every node above holds the OR of its sets' bitmaps, their range of
sizes and the most elements that any of them has beyond its distinct bits.  Two
nodes can only hold a link if their ranges of sizes are close enough and if
their common bits leave room for the overlap that the smallest sizes ask for.
Pairs of nodes that pass are opened; pairs of leaves are counted exactly.
"""

from __future__ import annotations

import numpy as np

LEAF = 64
COLUMNS = 8192


class SignatureTree:
    """``sets``: sorted arrays of distinct hashes, none of them empty.

    ``side`` is true for visitors: if there are any, only links between a
    visitor and another set are sought.  Sets with the same ``group`` count as linked already.
    """

    def __init__(self, sets: list[np.ndarray], side: np.ndarray | None = None, group: np.ndarray | None = None):
        first = np.array([s[0] for s in sets])
        sizes = np.array([len(s) for s in sets])
        side = np.zeros(len(sets), bool) if side is None else side
        self.order = np.lexsort((sizes, first, side))
        self.side = side[self.order] if side.any() else None
        self.group = np.arange(len(sets)) if group is None else np.unique(group, return_inverse=True)[1][self.order]
        self.sizes = sizes[self.order]
        self.sets = [sets[i] for i in self.order]
        width = int(np.clip(1 << int(np.ceil(np.log2(4 * self.sizes.mean()))), 256, 1 << 16))
        bits = np.zeros((len(sets), width), bool)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        bits[owner, (np.concatenate(self.sets) % np.uint64(width)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        cuts = np.arange(0, len(sets), LEAF)
        over = self.sizes - bits.sum(axis=1)
        self.levels = [
            (
                np.bitwise_or.reduceat(packed, cuts, axis=0),
                np.minimum.reduceat(self.sizes, cuts),
                np.maximum.reduceat(self.sizes, cuts),
                np.maximum.reduceat(over, cuts),
            )
        ]
        while len(self.levels[-1][0]) > 1:
            at = np.arange(0, len(self.levels[-1][0]), 2)
            joins = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            self.levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in zip(joins, self.levels[-1])))
        self._elements: dict[int, np.ndarray] = {}

    def _may_link(self, level: int, u: int, v: int, percent: int) -> bool:
        bitmap, low, high, over = self.levels[level]
        if 100 * high[u] < percent * low[v] or 100 * high[v] < percent * low[u]:
            return False
        common = int(np.bitwise_count(bitmap[u] & bitmap[v]).sum())
        most = min(high[u], high[v], common + min(over[u], over[v]))
        return (100 + percent) * most >= percent * (low[u] + low[v])

    def _range(self, level: int, u: int) -> slice:
        return slice((u << level) * LEAF, min(((u + 1) << level) * LEAF, len(self.sets)))

    def _leaf(self, u: int) -> np.ndarray:
        if u not in self._elements:
            self._elements[u] = np.unique(np.concatenate(self.sets[self._range(0, u)]))
        return self._elements[u]

    def _incidence(self, u: int, shared: np.ndarray) -> np.ndarray:
        sets = self.sets[self._range(0, u)]
        out = np.zeros((len(sets), len(shared)), np.float32)
        for row, s in enumerate(sets):
            part = s[np.searchsorted(s, shared[0]) : np.searchsorted(s, shared[-1], side="right")]
            at = np.searchsorted(shared, part)
            out[row, at[shared[at] == part]] = 1
        return out

    def _overlaps(self, u: int, v: int) -> np.ndarray:
        """How many elements each set of one leaf shares with each of the other."""
        shared = self._leaf(u) if u == v else np.intersect1d(self._leaf(u), self._leaf(v), assume_unique=True)
        total = np.zeros((len(self.sizes[self._range(0, u)]), len(self.sizes[self._range(0, v)])), np.int64)
        for k in range(0, len(shared), COLUMNS):
            part = shared[k : k + COLUMNS]
            left = self._incidence(u, part)
            total += (left @ (left if u == v else self._incidence(v, part)).T).astype(np.int64)
        return total

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Links that hold together all sets connected by a similarity of ``percent`` or more.

        Each link is a real one; of links within an already connected group
        only as many are given as connect it, so there are fewer than sets.
        """
        group = self.group.copy()
        found: list[tuple[int, int]] = []
        open_pairs = [(len(self.levels) - 1, 0, 0)]
        while open_pairs:
            level, u, v = open_pairs.pop()
            left, right = self._range(level, u), self._range(level, v)
            one = group[left.start]
            if (group[left] == one).all() and (group[right] == one).all():
                continue
            if self.side is not None and self.side[left.start] == self.side[right.stop - 1] == self.side[left.stop - 1] == self.side[right.start]:
                continue
            if not self._may_link(level, u, v, percent):
                continue
            if level:
                below = len(self.levels[level - 1][0])
                pairs = [(a, b) for a in (2 * u, 2 * u + 1) for b in (2 * v, 2 * v + 1) if max(a, b) < below and (u != v or a <= b)]
                # Near the diagonal last, so that it is opened first: likely partners settle most groups early.
                open_pairs += [(level - 1, a, b) for a, b in sorted(pairs, key=lambda p: -abs(p[0] - p[1]))]
                continue
            overlap = self._overlaps(u, v)
            union = self.sizes[left][:, None] + self.sizes[right][None, :] - overlap
            linked = (100 * overlap >= percent * union) & (group[left][:, None] != group[right][None, :])
            for i, j in np.argwhere(linked).tolist():
                a, b = left.start + i, right.start + j
                if group[a] != group[b]:
                    group[group == group[b]] = group[a]
                    found.append((int(self.order[a]), int(self.order[b])))
        return found
