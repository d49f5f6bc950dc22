"""Similarity search over sets by counting occurrences in inverted lists.

A set that is similar enough to a query occurs in at least T of the lists of the query's elements.
The longest lists are set aside: the others are merged through a heap, which finds the sets that
occur often enough to reach T at all, and only these are looked up in the long lists by bisection.
"""

from __future__ import annotations

from bisect import bisect_left
from heapq import merge
from itertools import groupby
from math import log2

#: Weight of a step of the merge against one of a bisection, for choosing how many lists are long.
MERGE_WEIGHT = 0.01


def occurring(lists: list[list[int]], least: int) -> list[int]:
    """Numbers that occur in at least ``least`` of the ascending ``lists``."""
    if len(lists) < least:
        return []
    lists = sorted(lists, key=len)
    long = min(int(least / (MERGE_WEIGHT * log2(len(lists[-1]) + 1) + 1)), least - 1)
    short, long_lists = lists[:len(lists) - long], lists[len(lists) - long:]
    found = []
    for number, same in groupby(merge(*short)):
        count = sum(1 for _ in same)
        if count < least - long:
            continue
        for left, numbers in zip(range(long, 0, -1), long_lists):
            if count >= least or count + left < least:
                break
            place = bisect_left(numbers, number)
            count += place < len(numbers) and numbers[place] == number
        if count >= least:
            found.append(number)
    return found


class SimilarSets:
    """Sets joined into classes of sets that similar ones connect.

    Two sets are similar if ``100 * |a & b| >= percent * |a | b|``. Sets of one class share an entry
    in the inverted lists, so a large group of near copies has short lists. The entry holds the
    elements of all its sets: it occurs at least as often as any of them, and its sets are compared
    one by one until one is similar. Sets of a class that are already connected are not compared.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.lists: dict[int, list[int]] = {}
        self.entries: list[tuple[object, list[set[int]]]] = []
        self.above: dict[object, object] = {}

    def class_of(self, label):
        """The smallest label connected with ``label``."""
        while (above := self.above.setdefault(label, label)) != label:
            self.above[label] = label = self.above[above]
        return label

    def similar(self, a: set[int], b: set[int]) -> bool:
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        shared = len(a & b)
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)

    def add(self, label, elements: set[int]) -> None:
        """Add a set that belongs to the class of ``label``, and connect what is similar to it."""
        lists = [numbers for e in elements if (numbers := self.lists.get(e))]
        home = None
        for entry in occurring(lists, -(-self.percent * len(elements) // 100)):
            other, sets = self.entries[entry]
            mine, theirs = self.class_of(label), self.class_of(other)
            if mine != theirs:
                if not any(self.similar(elements, s) for s in sets):
                    continue
                self.above[max(mine, theirs)] = min(mine, theirs)
            home = entry if home is None else home
        if home is None:
            home = len(self.entries)
            self.entries.append((label, []))
        self.entries[home][1].append(elements)
        for e in elements:
            numbers = self.lists.setdefault(e, [])
            place = bisect_left(numbers, home)
            if place == len(numbers) or numbers[place] != home:
                numbers.insert(place, home)
