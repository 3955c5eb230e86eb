"""Suffix arrays by grouping, in linear time and without recursion.

First every suffix is put into the group of its longest Lyndon prefix (one
that is smaller than all its own suffixes).  Groups are worked off in
descending order: each suffix in one lengthens the prefix of the nearest
earlier suffix from a smaller group, which moves that one up into a new group.
Then the suffixes are written out in order: each one found settles the places
of the suffix before it and of those that its pointers lead to.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order.  The last symbol must be smaller than all others."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group = [0] * n, [0] * n  # of each suffix: where it stands in order, where its group starts
    end = [0] * (n + 1)  # of each group, by its start
    start, last = 0, None
    for at, suffix in enumerate(order):
        if text[suffix] != last:
            start, last = at, text[suffix]
        place[suffix], group[suffix], end[start] = at, start, at + 1

    smaller = [-1] * n  # the nearest earlier suffix from a smaller group
    high = n
    while high:
        low = group[order[high - 1]]
        lengthened: dict[int, int] = {}
        for suffix in sorted(order[low:high]) if high - low > 1 else (order[low],):
            before = suffix - 1
            while before >= 0 and group[before] >= low:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                lengthened[before] = lengthened.get(before, 0) + 1
        # Those lengthened most often come last, right after what is left of their old groups.
        for times in sorted(set(lengthened.values()), reverse=True):
            moved: dict[int, int] = {}
            for suffix, count in lengthened.items():
                if count == times:
                    old = group[suffix]
                    moved[old] = to = moved.get(old, end[old]) - 1
                    other, at = order[to], place[suffix]
                    order[to], order[at], place[suffix], place[other] = suffix, other, to, at
            for old, new in moved.items():
                if new > old:
                    end[new], end[old] = end[old], new
                    for suffix in order[new:end[new]]:
                        group[suffix] = new
        high = low

    free = list(range(n))  # of each group, by its start: the next place in the result
    result, done = [-1] * n, [False] * n
    if n:
        result[0], done[n - 1] = n - 1, True
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not done[suffix]:
            start = group[suffix]
            result[free[start]] = suffix
            free[start] += 1
            done[suffix] = True
            suffix = smaller[suffix]
    return result
