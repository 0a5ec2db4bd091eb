"""Suffix sorting in linear time, by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """The starts of the suffixes of ``text`` in ascending order.

    The last symbol must be smaller than all others. A suffix's Lyndon prefix
    runs up to the next smaller suffix. Groups of suffixes with equal prefixes
    are taken from the highest down. Each member is found again behind its
    previous smaller suffix, whose own prefix it extends, so that suffix moves
    to a new group right above its old one. Once all prefixes are known, one
    pass from the smallest suffix up places every suffix behind those of its
    group that are already there: what follows its prefix has been placed.
    """
    n = len(text)
    group = text.copy()
    members: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        members.setdefault(symbol, []).append(i)
    names = sorted(members)
    below = dict(zip(names[1:], names))
    above = dict(zip(names, names[1:]))
    length = dict.fromkeys(names, 1)
    previous = list(range(-1, n - 1))
    done = bytearray(n)
    following = [0] * n
    finished: list[tuple[int, int]] = []
    current, fresh = names[-1], names[-1]
    while current is not None:
        own = [i for i in members.pop(current) if group[i] == current]
        size = length[current]
        for i in own:
            done[i] = 1
            following[i] = i + size
        finished.append((current, len(own)))
        reached: dict[int, int] = {}
        for i in own:
            p = previous[i]
            while p >= 0 and done[p]:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                reached[p] = reached.get(p, 0) + 1
        # A prefix may be followed by this one several times; more often is higher.
        moved: dict[tuple[int, int], int] = {}
        several = len(reached) < len(own)
        for p, times in sorted(reached.items(), key=lambda x: -x[1]) if several else reached.items():
            old = group[p]
            new = moved.get((old, times))
            if new is None:
                fresh += 1
                new = moved[old, times] = fresh
                members[new] = []
                length[new] = length[old] + times * size
                higher = above.get(old)
                above[old], below[new] = new, old
                if higher is not None:
                    above[new], below[higher] = higher, new
            group[p] = new
            members[new].append(p)
        current = below.get(current)
    slot, at = {}, 0
    for name, count in reversed(finished):
        slot[name] = at
        at += count
    # Suffixes by the one that follows their prefix, as linked lists.
    first, link = [-1] * (n + 1), [-1] * n
    for i in range(n - 1):
        link[i], first[following[i]] = first[following[i]], i
    result = [n - 1] * n
    for place in range(n):
        i = first[result[place]]
        while i >= 0:
            name = group[i]
            result[slot[name]] = i
            slot[name] += 1
            i = link[i]
    return result
