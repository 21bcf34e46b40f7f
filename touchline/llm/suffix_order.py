"""Order of suffixes by two-stage sorting.

A suffix that is smaller than its successor, judged by their first bytes, is sorted
directly.  All others follow from those in one scan: in ascending order of suffixes, the
suffix one byte earlier goes to the next free place of its own first byte's bucket.
Neighbours in the resulting order have the longest common prefixes.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """For every place, its next eight bytes as one big-endian number."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out


def _sorted_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by their first ``depth`` bytes; only places that still tie are looked at again."""
    order = places[np.argsort(words[places], kind="stable")]
    first = words[order]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    for offset in range(8, depth, 8):
        group = np.cumsum(new)
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(tied):
            break
        keys, groups = words[order[tied] + offset], group[tied]
        by = np.lexsort((keys, groups))
        order[tied] = order[tied][by]
        keys = keys[by]
        new[tied[1:]] |= (keys[1:] != keys[:-1]) & ~new[tied[1:]]
    return order


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``wanted`` (a mask over ``data``) by their suffixes, and which equal their predecessor.

    Suffixes are compared over ``depth`` bytes at least; the second array tells where a
    suffix and the one before it in the order have a common prefix of ``depth`` bytes or
    more.  ``data`` must go on for ``depth`` + 8 bytes after every wanted place.
    """
    falling = np.zeros(len(data), dtype=bool)
    falling[:-1] = data[:-1] > data[1:]
    needed = wanted.copy()
    frontier = np.flatnonzero(wanted & falling) + 1
    while len(frontier):
        frontier = frontier[~needed[frontier]]
        needed[frontier] = True
        frontier = frontier[falling[frontier]] + 1
    words = _words(np.concatenate([data, np.zeros(depth + 16, dtype=np.uint8)]))
    direct = _sorted_directly(words, np.flatnonzero(needed & ~falling), depth)
    edges = np.searchsorted(data[direct], np.arange(257))
    induced = needed & falling
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        # Suffixes larger than their successors go on with a smaller byte, so they come first.
        here = np.concatenate([*buckets[byte], direct[edges[byte] : edges[byte + 1]]]).astype(np.int64)
        if not len(here):
            continue
        order.append(here)
        earlier = here[here > 0] - 1
        earlier = earlier[induced[earlier]]
        firsts = data[earlier]
        by = np.argsort(firsts, kind="stable")
        bytes_found, at = np.unique(firsts[by], return_index=True)
        for found, part in zip(bytes_found, np.split(earlier[by], at[1:])):
            buckets[found].append(part)
    places = np.concatenate(order) if order else np.zeros(0, dtype=np.int64)
    places = places[wanted[places]]
    equal = np.zeros(len(places), dtype=bool)
    near = np.arange(1, len(places))
    for offset in [*range(0, depth - 7, 8), max(depth - 8, 0)]:
        near = near[words[places[near] + offset] == words[places[near - 1] + offset]]
    equal[near] = True
    return places, equal
