"""A minimal acyclic transducer: a sorted set of keys, with the rank of each as its output.

Keys that end alike share their last states, so large vocabularies stay small.
Every arc carries the number of keys that sort before those behind it. The sum
along a key's path is its ordinal, and the path can be found from the ordinal too.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate


@dataclass
class Transducer:
    """States are numbers; the arcs of state s are numbered from ``first[s]`` to ``first[s + 1]``."""

    labels: bytes
    targets: array
    ranks: array
    first: array
    final: bytes
    root: int

    @property
    def size(self) -> int:
        """The number of bytes that the tables take."""
        return len(self.labels) + len(self.final) + 4 * (len(self.targets) + len(self.ranks) + len(self.first))

    def ordinal(self, key: bytes) -> int | None:
        """The key's place among all keys in byte order, from 0; None for an unknown key."""
        state, rank = self.root, 0
        for label in key:
            arc = self.labels.find(label, self.first[state], self.first[state + 1])
            if arc < 0:
                return None
            rank += self.ranks[arc]
            state = self.targets[arc]
        return rank if self.final[state] else None

    def key(self, ordinal: int) -> bytes:
        """The key at a place."""
        state, key = self.root, bytearray()
        while ordinal or not self.final[state]:
            arc = bisect_right(self.ranks, ordinal, self.first[state], self.first[state + 1]) - 1
            key.append(self.labels[arc])
            ordinal -= self.ranks[arc]
            state = self.targets[arc]
        return bytes(key)


def compile_keys(keys: Iterable[bytes]) -> Transducer:
    """The transducer of distinct keys that arrive in byte order."""
    labels, targets, ranks = bytearray(), array("i"), array("i")
    first, final, sizes = array("i", [0]), bytearray(), []
    known: dict[tuple, int] = {}

    def frozen(ends: bool, arcs: list[tuple[int, int]]) -> int:
        # States with the same arcs and ending are one state.
        signature = (ends, *arcs)
        if signature not in known:
            known[signature] = len(final)
            counts = list(accumulate((sizes[target] for _, target in arcs), initial=int(ends)))
            labels.extend(label for label, _ in arcs)
            targets.extend(target for _, target in arcs)
            ranks.extend(counts[:-1])
            first.append(len(labels))
            final.append(ends)
            sizes.append(counts[-1])
        return known[signature]

    # The states along the last key can still get arcs: [whether a key ends here, arcs so far].
    path: list[list] = [[False, []]]
    last = b""
    for key in keys:
        shared = next((i for i, (a, b) in enumerate(zip(last, key)) if a != b), min(len(last), len(key)))
        for depth in range(len(last), shared, -1):
            path[depth - 1][1].append((last[depth - 1], frozen(*path.pop())))
        path.extend([False, []] for _ in key[shared:])
        path[-1][0] = True
        last = key
    for depth in range(len(last), 0, -1):
        path[depth - 1][1].append((last[depth - 1], frozen(*path.pop())))
    root = frozen(*path[0])
    return Transducer(bytes(labels), targets, ranks, first, bytes(final), root)
