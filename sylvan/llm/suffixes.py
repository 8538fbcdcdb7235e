"""Sort suffixes of a byte buffer by deep-shallow sorting.

Most suffixes differ early, and some agree for long.  A multikey quicksort with
characters of eight bytes orders all of them to a shallow depth, every group of
equal ones by its next character.  Suffixes that still agree go into a blind trie
for each group: it tests single bits only, and every suffix is compared whole
with just one other.
"""

from __future__ import annotations

import numpy as np

CHARACTER = 8
SHALLOW = 32


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``data`` at ``starts`` by their first ``length``
    bytes; a suffix that is shorter counts as if zero bytes followed.

    Returns the order (indices of ``starts``) and, for each place in it, whether
    the suffix there differs from the one before in those bytes.
    """
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    padded = np.concatenate([data, np.zeros(length + CHARACTER, np.uint8)])
    characters = np.lib.stride_tricks.sliding_window_view(padded, CHARACTER)
    for depth in range(0, min(SHALLOW, length) // CHARACTER * CHARACTER, CHARACTER):
        tied = np.flatnonzero(_tied(new))
        group, suffixes = np.cumsum(new)[tied], order[tied]
        key = characters[starts[suffixes] + depth].view(">u8")[:, 0].astype(np.uint64)
        by_key = np.lexsort((key, group))
        order[tied], key = suffixes[by_key], key[by_key]
        new[tied[1:]] |= key[1:] != key[:-1]
    depth = min(SHALLOW, length) // CHARACTER * CHARACTER
    tied = np.flatnonzero(_tied(new))
    if depth < length and len(tied):
        raw, firsts = padded.tobytes(), tied[new[tied]]
        for first, n in zip(firsts.tolist(), np.diff(np.searchsorted(tied, firsts), append=len(tied)).tolist(), strict=True):
            members = order[first:first + n].tolist()
            place = first
            for equal in _trie_order({i: raw[starts[i] + depth:starts[i] + length] for i in members}):
                order[place:place + len(equal)] = equal
                new[place] = True
                place += len(equal)
    return order, new


def _tied(new: np.ndarray) -> np.ndarray:
    """Places in groups of two or more."""
    return ~(new & np.append(new[1:], True))


def _trie_order(suffixes: dict[int, bytes]) -> list[list[int]]:
    """The keys of ``suffixes``, in order, with those of equal suffixes together.

    An inner node is ``[bit, zero, one]`` and a leaf ``[-1, value, keys]``; bits
    are numbered from the last one of a suffix.
    """
    root = None
    for key, suffix in suffixes.items():
        value = int.from_bytes(suffix, "big")
        if root is None:
            root = [-1, value, [key]]
            continue
        node = root
        while node[0] >= 0:
            node = node[1 + (value >> node[0] & 1)]
        bit = (node[1] ^ value).bit_length() - 1
        if bit < 0:
            node[2].append(key)
            continue
        above, node = None, root
        while node[0] > bit:
            above, side = node, 1 + (value >> node[0] & 1)
            node = node[side]
        leaf = [-1, value, [key]]
        inner = [bit, node, leaf] if value >> bit & 1 else [bit, leaf, node]
        if above is None:
            root = inner
        else:
            above[side] = inner
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node[0] < 0:
            ordered.append(node[2])
        else:
            waiting += (node[2], node[1])
    return ordered
