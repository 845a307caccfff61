"""Suffix order of short texts by grouping on Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """(group, length of the longest Lyndon prefix) of every suffix of ``text``, in linear time.

    Suffixes with the same longest Lyndon prefix have the same group, and groups are
    numbered in the order of these prefixes.  Suffixes are grouped by a common prefix,
    at first one symbol.  Groups are taken from the highest down.  Every member points to the
    nearest earlier suffix of a lower group; that suffix's prefix is continued by the
    member's, so it moves up within its own group, and further up the more members
    point to it.
    """
    n = len(text)
    # A group is a range of places in the result, known by its first place.  Its list
    # of members may name some that have moved on; ``size`` counts the others.
    members: list[list[int]] = [[]] * n
    size = [0] * n
    first_of = [0] * n  # last place -> first place
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(i)
    group = [0] * n
    place = 0
    for symbol in sorted(by_symbol):
        members[place] = by_symbol[symbol]
        for i in by_symbol[symbol]:
            group[i] = place
        size[place] = len(by_symbol[symbol])
        first_of[place + size[place] - 1] = place
        place += size[place]

    lower = [-1] * n
    length = [1] * n
    end = n - 1
    while end >= 0:
        first = first_of[end]
        end = first - 1
        own = members[first]
        if size[first] == 1:
            # The usual case: a single member moves at most one suffix up.
            i = own[0] if len(own) == 1 else next(i for i in own if group[i] == first)
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                length[j] += length[i]
                if size[group[j]] > 1:
                    old = group[j]
                    size[old] -= 1
                    place = old + size[old]
                    first_of[place - 1] = old
                    first_of[place] = group[j] = place
                    members[place], size[place] = [j], 1
            continue
        pointed: dict[int, int] = {}
        for i in sorted([i for i in own if group[i] == first]):
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                length[j] += length[i]
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[int, dict[int, list[int]]] = {}
        for j, times in pointed.items():
            moves.setdefault(group[j], {}).setdefault(times, []).append(j)
        for old, parts in moves.items():
            place = old + size[old]
            for times in sorted(parts, reverse=True):
                part = parts[times]
                first_of[place - 1] = place - len(part)
                place -= len(part)
                members[place], size[place] = part, len(part)
                for j in part:
                    group[j] = place
            if place > old:
                size[old] = place - old
                first_of[place - 1] = old

    return group, length


def suffix_order(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order, in linear time.

    Within a group, the order is that of the suffixes that follow the common Lyndon
    prefix, which are smaller and thus known by then.
    """
    n = len(text)
    group, _ = lyndon_groups(text)
    # The suffix after a Lyndon prefix is the next one of no higher group.  Those that
    # are followed by the same suffix form a chain; they are all of different groups.
    chain = [-1] * (n + 1)
    beside = [-1] * n
    stack: list[int] = []
    for i, own_group in enumerate(group):
        while stack and group[stack[-1]] >= own_group:
            j = stack.pop()
            beside[j], chain[i] = chain[i], j
        stack.append(i)
    for j in stack:
        beside[j], chain[n] = chain[n], j
    order = [-1] * n
    free = list(range(n))
    at = n
    for step in range(n + 1):
        i = chain[at]
        while i >= 0:
            place = free[group[i]]
            free[group[i]] = place + 1
            order[place] = i
            i = beside[i]
        if step < n:
            at = order[step]
    return order
