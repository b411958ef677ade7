"""Suffix arrays by grouping suffixes with a common Lyndon prefix.

The first phase takes groups from the highest to the lowest. Each suffix of a
group points to the nearest suffix before it that lies in a lower group; suffixes
that are pointed to move behind the rest of their own group, the more pointers the
further. In the end every group shares its longest Lyndon prefix. The second phase
walks through the order from its beginning and places, for each suffix, those
suffixes that continue with it, so groups are ordered without sorting again.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in lexicographic order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * (n + 1)
    start = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[start]]:
            start = at
        place[suffix], group[suffix] = at, start
        size[start] += 1

    before = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        most = 1
        members = order[start:end]
        if end - start > 1:
            members.sort()
        for suffix in members:
            lower = suffix - 1
            while lower >= 0 and group[lower] >= start:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                if lower in pointed:
                    most = max(most, pointed[lower] + 1)
                    pointed[lower] += 1
                else:
                    pointed[lower] = 1
        for count in range(most, 0, -1):
            # Behind the rest of its group goes each suffix, into a new group for each old one.
            moved: dict[int, int] = {}
            for suffix in pointed if most == 1 else [s for s, c in pointed.items() if c == count]:
                old = group[suffix]
                size[old] -= 1
                last, at = old + size[old], place[suffix]
                other = order[last]
                order[at], order[last], place[other], place[suffix] = other, suffix, at, last
                moved[old] = moved.get(old, 0) + 1
            for old, many in moved.items():
                new = old + size[old]
                size[new] = many
                for suffix in order[new : new + many]:
                    group[suffix] = new
        end = start

    result, placed = [-1] * n, [False] * n
    next_free = list(range(n + 1))  # by the start of a group
    for at in range(-1, n):
        suffix = (n if at < 0 else result[at]) - 1  # the empty suffix comes first
        while suffix >= 0 and not placed[suffix]:
            home = group[suffix]
            result[next_free[home]] = suffix
            next_free[home] += 1
            placed[suffix] = True
            suffix = before[suffix]
    return result
