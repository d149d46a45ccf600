"""Searches of the prefix tree against comparing every two sets."""

from itertools import combinations

import numpy as np
import pytest

from marketweave.llm.prefix_tree import PrefixTree


def alike(x, y):
    shared = len(np.intersect1d(x, y))
    return 100 * shared >= 80 * (len(x) + len(y) - shared)


def drawn_sets(seed):
    """Variants of three base sets, among them equal ones and sets of one shingle."""
    rng = np.random.default_rng(seed)
    bases = [np.unique(rng.integers(0, 10**6, rng.integers(1, 60))) for _ in range(3)]
    sets = [np.array([7]), np.array([7])]
    for _ in range(rng.integers(1, 14)):
        base = bases[rng.integers(3)]
        kept = base[rng.random(len(base)) > rng.choice([0, .05, .1, .2])]
        sets.append(np.unique(np.append(kept, rng.integers(0, 10**6, rng.integers(1, 4)))))
    return [s.astype(np.uint64) for s in sets]


def connected(pairs, count):
    group = list(range(count))
    for a, b in pairs:
        both = {group[a], group[b]}
        group = [min(both) if g in both else g for g in group]
    return group


@pytest.mark.parametrize("seed", range(60))
def test_finds_what_comparing_all_finds(seed):
    sets = drawn_sets(seed)
    sizes = [len(s) for s in sets]
    want = {(a, b) for a, b in combinations(range(len(sets)), 2) if alike(sets[a], sets[b])}
    tree = PrefixTree(sets, sizes, 80)
    assert sorted(tuple(sorted(pair)) for pair in tree.every_link()) == sorted(want)
    links = {tuple(sorted(pair)) for pair in tree.links()}
    assert links <= want and connected(links, len(sets)) == connected(want, len(sets))
    beginnings = [s[:len(s) // 5 + 1] for s in sets]
    assert {i for pair in want for i in pair} <= set(PrefixTree(beginnings, sizes, 80).similar().tolist())


def test_many_siblings_are_searched_in_portions():
    rng = np.random.default_rng(3)
    start = np.arange(5)
    sets = [np.append(start, np.unique(rng.integers(10, 1 << 60, 30))).astype(np.uint64) for _ in range(1500)]
    sets += [np.append(s, np.uint64(1 << 61)) for s in (sets[0], sets[700], sets[1499])]
    found = PrefixTree(sets, [len(s) for s in sets], 80).links()
    assert sorted(tuple(sorted(pair)) for pair in found) == [(0, 1500), (700, 1501), (1499, 1502)]
