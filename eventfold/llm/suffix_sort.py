"""Suffix sorting by grouping: linear, without recursion or renaming of the text.

A suffix's group is its longest Lyndon prefix. First all suffixes are grouped by their first symbol. Then groups are
taken from the largest to the smallest. The nearest earlier suffix of a smaller group, found over pointers that skip what
is larger, is one whose prefix is extended by the group's; how often that happens splits its own group. Afterwards groups
are final and in order. Within a group, suffixes rank as the suffixes behind their prefixes, so one pass in ascending
order writes the result.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order. A suffix that begins another one comes before it."""
    n = len(text)
    by_group = np.argsort(text, kind="stable")
    ordered = text[by_group]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if n else np.zeros(0, np.int64)
    group_of = np.empty(n, np.int64)
    group_of[by_group] = np.repeat(first, np.diff(np.append(first, n)))
    at = np.empty(n, np.int64)
    at[by_group] = np.arange(n)
    # Plain lists: the loops below read single numbers. A group is named by its first place in `order`.
    order, group, place = by_group.tolist(), group_of.tolist(), at.tolist()
    smaller, length = list(range(-1, n - 1)), [1] * n
    size = dict(zip(first.tolist(), np.diff(np.append(first, n)).tolist(), strict=True))

    end = n
    while end:
        g = group[order[end - 1]]
        members = order[g:end]
        end = g
        extended: dict[int, int] = {}
        for i in members:
            p = smaller[i]
            while p >= 0 and group[p] >= g:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        if not extended:
            continue
        more = length[members[0]]
        parts: dict[tuple[int, int], list[int]] = {}
        for p, times in extended.items():
            length[p] += times * more
            parts.setdefault((group[p], -times), []).append(p)
        # Suffixes extended most often are the largest of their group: they move to its end first.
        for h, times in sorted(parts):
            moved = parts[h, times]
            left = size[h] - len(moved)
            if not left:
                continue
            size[h] = left
            start = h + left
            size[start] = len(moved)
            to = start + len(moved)
            for p in moved:
                to -= 1
                was, other = place[p], order[to]
                order[was], order[to] = other, p
                place[other], place[p] = was, to
                group[p] = start

    behind: list[list[int] | None] = [None] * (n + 1)
    for i in range(n):
        j = i + length[i]
        if behind[j] is None:
            behind[j] = [i]
        else:
            behind[j].append(i)
    result, free = [0] * n, {}
    for rank in range(-1, n):
        for i in behind[n if rank < 0 else result[rank]] or ():
            g = group[i]
            to = free.get(g, g)
            result[to] = i
            free[g] = to + 1
    return np.array(result, np.int64)
