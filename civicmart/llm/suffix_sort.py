"""Deep-shallow sorting of suffixes, on numpy arrays.

Suffixes are first ordered by a multikey quicksort, eight bytes a character, down to a
shallow depth. Groups that still agree there have long common prefixes, so each becomes a
blind trie: a node keeps how many bytes its suffixes share and branches on the next eight,
and bytes in between are never compared between all of them.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


def words_at_every_byte(buffer: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a big-endian number; zeros follow the end."""
    padded = np.append(buffer, np.zeros(8, np.uint8))
    out = np.zeros(len(buffer), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k:k + len(buffer)]
    return out


def sorted_within(group: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The order by ``group``, a number below 2**32, and then by ``key``."""
    by = np.argsort(key)
    new = np.zeros(len(key), np.uint64)
    new[1:] = key[by[1:]] != key[by[:-1]]
    rank = np.empty(len(key), np.uint64)
    rank[by] = np.cumsum(new)
    return np.argsort(group.astype(np.uint64) << np.uint64(32) | rank)


def _split(order: np.ndarray, group: np.ndarray, key: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the ``active`` places by ``key`` within their groups; a group starts where it or the key changes."""
    by = sorted_within(group[active], key)
    order, group = order.copy(), group.copy()
    order[active] = order[active][by]
    key, old = key[by], group[active]
    new = np.ones(len(active), bool)
    new[1:] = (key[1:] != key[:-1]) | (old[1:] != old[:-1])
    group[active] = active[np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))]
    return order, group


def _tied(group: np.ndarray) -> np.ndarray:
    """Places whose group has further members. A group is named by its first place."""
    return np.flatnonzero(np.bincount(group, minlength=len(group))[group] > 1)


def sort_suffixes(buffer: np.ndarray, starts: np.ndarray, length: int, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings ``buffer[s:s + length]`` for each ``s`` of ``starts``.

    Returns ``order`` (indices into ``starts``) and ``group``: places in the order have the
    same number exactly if their strings are equal.
    """
    words = words_at_every_byte(buffer)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))

    def word(at: np.ndarray, depth: int) -> np.ndarray:
        rest = length - depth
        found = words[np.minimum(starts[at] + depth, len(words) - 1)]
        return found if rest >= 8 else found >> np.uint64(8 * (8 - rest))

    for depth in range(0, min(shallow, length), 8):
        if not len(active):
            return order, group
        order, group = _split(order, group, word(order[active], depth), active)
        active = _tied(group)
    while len(active):
        members, leaders = order[active], order[group[active]]
        common = np.full(len(active), min(shallow, length))
        same = np.ones(len(active), bool)
        for depth in range(shallow, length, 8):
            differ = word(members, depth) ^ word(leaders, depth)
            equal = differ == 0
            width = min(8, length - depth)
            bits = np.frexp(differ.astype(np.float64))[1]  # of a number below 2**k it is k at most, or one more by rounding
            bits -= (differ >> np.uint64(1) < np.uint64(1) << np.maximum(bits - 2, 0).astype(np.uint64)) & (bits > 1)
            common += np.where(same, np.where(equal, width, width - (bits + 7) // 8), 0)
            same &= equal
            if not same.any():
                break
        place = np.searchsorted(active, group[active])  # of each one's leader among the active
        first = np.flatnonzero(place == np.arange(len(active)))
        skip = np.minimum.reduceat(common, first)[np.searchsorted(first, place)]
        open_ = skip < length
        active, members, skip = active[open_], members[open_], skip[open_]
        if not len(active):
            break
        beyond = np.maximum(8 - (length - skip), 0).astype(np.uint64)  # bytes of the next eight that are no longer in the string
        order, group = _split(order, group, words[starts[members] + skip] >> (np.uint64(8) * beyond), active)
        active = active[np.bincount(group, minlength=len(group))[group[active]] > 1]
    return order, group
