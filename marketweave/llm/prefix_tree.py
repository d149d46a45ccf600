"""A prefix tree over shingle sets, kept as flat arrays.

Every set lists its shingles in one global order, so that sets which begin alike
share a branch. A search walks down the branches, counts for all children of a node
at once how many of their shingles the sought set has, and leaves a child as soon as
what remains of either set can't bring the overlap to what their similarity needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Children that a search looks at in one go.
PORTION = 1024
#: Shingles of each child that it reads before it drops those ruled out.
STEP = 16


class PrefixTree:
    """Sets of ascending shingles, each given whole or by its first shingles only.

    ``sizes`` are those of the whole sets. Where only first shingles are given, a
    search finds all sets that are similar as far as these can tell. Sets are
    numbered by their place in the tree; ``order`` has their places in ``sets``.
    """

    def __init__(self, sets: list[np.ndarray], sizes: list[int], percent: int) -> None:
        self.percent = percent
        values, ids = np.unique(np.concatenate(sets), return_inverse=True)
        ids = ids.astype(">u4")
        ends = np.cumsum([len(s) for s in sets])
        keys = [ids[end - len(s):end].tobytes() for s, end in zip(sets, ends)]
        self.order = np.array(sorted(range(len(sets)), key=keys.__getitem__))
        self.sets = [np.frombuffer(keys[i], ">u4").astype(np.int32) for i in self.order]
        self.sizes = np.array(sizes, np.int64)[self.order]
        self.whole = all(len(s) == size for s, size in zip(sets, sizes))
        self._held = np.zeros(len(values), bool)
        self._build()

    def _build(self) -> None:
        count = len(self.sets)
        shared = np.zeros(count, np.int64)
        for i in range(1, count):
            a, b = self.sets[i - 1], self.sets[i]
            width = min(len(a), len(b))
            differs = a[:width] != b[:width]
            at = int(differs.argmax()) if width else 0
            shared[i] = at if width and differs[at] else width
        # A node is a range of sets and the number of shingles that they share up to it.
        first, end, depth, children, labels = [0], [count], [], [], []
        above = [0]
        node = 0
        while node < len(first):
            lo, hi = first[node], end[node]
            if hi - lo == 1:
                depth.append(len(self.sets[lo]))
                children.append((0, 0))
            else:
                inner = shared[lo + 1:hi]
                depth.append(int(inner.min()))
                cuts = [lo, *(np.flatnonzero(inner == depth[-1]) + lo + 1).tolist(), hi]
                children.append((len(first), len(first) + len(cuts) - 1))
                first += cuts[:-1]
                end += cuts[1:]
                above += [depth[-1]] * (len(cuts) - 1)
            labels.append(self.sets[lo][above[node]:depth[-1]])
            node += 1
        self.first, self.end, self.depth, self.children = np.array(first), np.array(end), np.array(depth), children
        self.labels = np.concatenate(labels)
        self.label_ends = np.concatenate([[0], np.cumsum([len(label) for label in labels])]).astype(np.int32)
        self.last = np.array([self.sets[lo][d - 1] if d else -1 for lo, d in zip(first, depth)])
        self.least = np.array([self.sizes[lo:hi].min() for lo, hi in zip(first, end)])
        self.most = np.array([self.sizes[lo:hi].max() for lo, hi in zip(first, end)])

    def search(self, sought: int, after: int = 0, skip: Groups | None = None) -> Iterator[np.ndarray]:
        """The sets from number ``after`` on that are similar to the set ``sought``, in portions.

        Branches that lie wholly in the group of ``sought`` are left out.
        """
        own, size = self.sets[sought], int(self.sizes[sought])
        self._held[own] = True
        stack = [(0, 1, 0, 0)]
        try:
            while stack:
                lo, hi, shared, seen = stack.pop()
                if hi - lo > PORTION:
                    stack.append((lo + PORTION, hi, shared, seen))
                    hi = lo + PORTION
                nodes = lo + np.flatnonzero(self.end[lo:hi] > after)
                if skip is not None:
                    nodes = nodes[~skip.within(self.first[nodes], self.end[nodes], sought)]
                if not len(nodes):
                    continue
                nodes, both, known = self._follow(nodes, own, size, shared, seen)
                leaf = self.end[nodes] - self.first[nodes] == 1
                if leaf.any():
                    yield self.first[nodes[leaf]]
                for i in np.flatnonzero(~leaf).tolist():
                    stack.append((*self.children[nodes[i]], int(both[i]), int(known[i])))
        finally:
            self._held[own] = False

    def _follow(self, nodes: np.ndarray, own: np.ndarray, size: int, shared: int,
                seen: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of the sibling ``nodes`` that may hold a similar set, with the shingles shared and seen up to them.

        All labels are read in step, some shingles at a time, and the nodes ruled out by then are dropped.
        """
        at, end = self.label_ends[nodes], self.label_ends[nodes + 1]
        both, known = np.full(len(nodes), shared), np.full(len(nodes), seen)
        while True:
            width = max(1, min(int((end - at).max()), max(STEP, PORTION * STEP // len(nodes))))
            places = at[:, None] + np.arange(width, dtype=np.int32)
            inside = places < end[:, None]
            label = self.labels[np.minimum(places, np.int32(len(self.labels) - 1))]
            both = both + np.count_nonzero(self._held[label] & inside, axis=1)
            # Shingles after the last one given of either set may be among the other's further ones.
            known = known + np.count_nonzero(inside if self.whole else inside & (label <= own[-1]), axis=1)
            at = np.minimum(at + np.int32(width), end)
            last = np.where(at == end, self.last[nodes], self.labels[at - 1])
            left = size - np.searchsorted(own, last, "right" if self.whole else "left")
            best = np.clip(known + left, self.least[nodes], self.most[nodes])
            overlap = both + np.minimum(best - known, left)
            good = (100 + self.percent) * overlap >= self.percent * (size + best)
            nodes, both, known, at, end = nodes[good], both[good], known[good], at[good], end[good]
            if (at == end).all():
                return nodes, both, known

    def similar(self) -> np.ndarray:
        """Places in ``sets`` of those that another one may be similar to."""
        found = np.zeros(len(self.sets), bool)
        for one in range(len(self.sets)):
            if found[one]:
                continue
            for portion in self.search(one):
                others = portion[portion != one]
                if len(others):
                    found[others] = found[one] = True
                    break
        return self.order[found]

    def links(self) -> list[tuple[int, int]]:
        """Pairs of places in ``sets``, all of them similar, that connect whatever similar pairs connect."""
        groups = Groups(len(self.sets))
        found: list[tuple[int, int]] = []
        for one in range(len(self.sets)):
            for portion in self.search(one, one + 1, groups):
                found += [(one, other) for other in groups.join(one, portion)]
        return [(int(self.order[a]), int(self.order[b])) for a, b in found]

    def every_link(self) -> list[tuple[int, int]]:
        """All similar pairs, as places in ``sets``."""
        return [(int(self.order[one]), int(self.order[other])) for one in range(len(self.sets))
                for portion in self.search(one, one + 1) for other in portion]


class Groups:
    """Which of the sets in a tree are connected so far."""

    def __init__(self, count: int) -> None:
        self.group = np.arange(count)
        self._run_end = np.arange(1, count + 1)
        self._changed = False

    def within(self, first: np.ndarray, end: np.ndarray, one: int) -> np.ndarray:
        """Whether each range of sets lies wholly in the group of ``one``."""
        if self._changed:
            cuts = np.append(np.flatnonzero(self.group[1:] != self.group[:-1]) + 1, len(self.group))
            self._run_end = np.repeat(cuts, np.diff(cuts, prepend=0))
            self._changed = False
        return (self.group[first] == self.group[one]) & (self._run_end[first] >= end)

    def join(self, one: int, others: np.ndarray) -> list[int]:
        """Connect ``one`` with ``others``; returns one of them for each group that was apart."""
        groups, at = np.unique(self.group[others], return_index=True)
        apart = groups != self.group[one]
        if not apart.any():
            return []
        self.group[np.isin(self.group, groups[apart])] = self.group[one]
        self._changed = True
        return others[at[apart]].tolist()
