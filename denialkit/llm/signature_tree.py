"""Similar pairs among sets, found by a dual traversal of a tree of bitmaps."""

from __future__ import annotations

import numpy as np

BITS = 1024
FAN = 64


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(sets), BITS), dtype=bool)
    for row, values in zip(bits, sets):
        row[(values % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def link_sets(sets: list[np.ndarray], num: int, den: int, labels: np.ndarray,
              blocks: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets with ``den * common >= num * union``.

    Sets are sorted arrays of distinct values.  Only sets of equal ``blocks`` are
    compared; equal ``labels`` mark sets known to be connected.  A tree node holds the
    OR of its members' bitmaps, their smallest and largest size, and the most values that
    any member hides behind shared bits.  Two members have at most as many values in
    common as the nodes have common bits, plus the hidden ones; a pair of nodes below the
    needed overlap is dropped, and so is one whose members are all connected already.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets], dtype=np.int64)
    order = np.lexsort(([s[0] if len(s) else 0 for s in sets], size, blocks))
    block = blocks[order]
    bits = _bitmaps([sets[i] for i in order])
    size = size[order]
    hidden = size - np.bitwise_count(bits).sum(1)
    levels = [(bits, size, size, hidden)]
    while len(levels[-1][0]) > 1:
        low = levels[-1]
        cut = np.arange(0, len(low[0]), FAN)
        levels.append((np.bitwise_or.reduceat(low[0], cut), np.minimum.reduceat(low[1], cut),
                       np.maximum.reduceat(low[2], cut), np.maximum.reduceat(low[3], cut)))

    parent = np.unique(labels[order], return_index=True, return_inverse=True)
    group = parent[1][parent[2]]
    members = {int(g): [] for g in np.unique(group)}
    for i, g in enumerate(group):
        members[int(g)].append(i)
    found: list[tuple[int, int]] = []

    def join(i: int, j: int) -> None:
        a, b = int(group[i]), int(group[j])
        if len(members[a]) < len(members[b]):
            a, b = b, a
        group[members[b]] = a
        members[a] += members.pop(b)
        found.append((int(order[i]), int(order[j])))

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits, least, most, hidden = levels[level]
        common = np.bitwise_count(bits[a] & bits[b]).sum(1).astype(np.int64) + np.minimum(hidden[a], hidden[b])
        small, large = np.minimum(most[a], most[b]), np.maximum(least[a], least[b])
        common = np.minimum(common, small)
        return ((num + den) * common >= num * (least[a] + least[b])) & (den * small >= num * large) & (common > 0)

    todo = [(len(levels) - 1, 0, 0)]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            if group[a] != group[b]:
                x, y = sets[order[a]], sets[order[b]]
                common = len(np.intersect1d(x, y, assume_unique=True))
                if den * common >= num * (len(x) + len(y) - common):
                    join(a, b)
            continue
        span = FAN ** level
        known = group[a * span:(a + 1) * span]
        if (known == known[0]).all() and (group[b * span:(b + 1) * span] == known[0]).all():
            continue
        below = len(levels[level - 1][0])
        i, j = np.meshgrid(np.arange(a * FAN, min((a + 1) * FAN, below)),
                           np.arange(b * FAN, min((b + 1) * FAN, below)), indexing="ij")
        i, j = i.ravel(), j.ravel()
        use = i <= j if level > 1 else (i < j) & (block[i] == block[j])
        i, j = i[use], j[use]
        use = possible(level - 1, i, j)
        todo += [(level - 1, int(x), int(y)) for x, y in zip(i[use][::-1], j[use][::-1])]
    return found if n else []
