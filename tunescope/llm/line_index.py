"""A minimal perfect hash function with the arrays it indexes.

Keys are 64-bit hashes. Level by level, keys are thrown at twice as many slots as there are keys;
those alone in a slot stay there, the others go on to the next level. The rank of a key's slot
among all taken slots is its place, so n keys have the places 0 to n - 1 and the function takes
about four bits a key. An unknown key also gets a place, or none; the stored fingerprint tells it
apart.
"""

from __future__ import annotations

import numpy as np

from tunescope.llm.tokens import mix

_STEP = 0xD1B54A32D192ED03


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * _STEP % (1 << 64))) % np.uint64(size)).astype(np.int64)


class LineIndex:
    """Places of distinct keys, with a fingerprint, a count and a keeper for each."""

    def __init__(self, sizes: np.ndarray, taken: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.fingerprints, self.counts, self.keepers = fingerprints, counts, keepers
        self.ranks = np.cumsum(taken, dtype=np.int32) - 1

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        """Index distinct keys."""
        levels, rest = [np.zeros(0, dtype=bool)], keys
        while len(rest):
            size = max(8, 2 * len(rest))
            slots = _slots(rest, len(levels) - 1, size)
            levels.append(np.bincount(slots, minlength=size) == 1)
            rest = rest[~levels[-1][slots]]
        sizes = np.array([len(x) for x in levels[1:]], dtype=np.int64)
        index = cls(sizes, np.concatenate(levels), keys, counts, keepers)
        order = np.argsort(index.places(keys))
        index.fingerprints, index.counts, index.keepers = keys[order], counts[order], keepers[order]
        return index

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 for some of the keys that the index does not hold."""
        out, todo, start = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = start + _slots(keys[todo], level, size)
            here = self.taken[slots]
            out[todo[here]] = self.ranks[slots[here]]
            todo, start = todo[~here], start + size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key that the index holds, else -1."""
        places = self.places(keys)
        known = places >= 0
        known[known] = self.fingerprints[places[known]] == keys[known]
        return np.where(known, places, -1)

    def pack(self) -> tuple[bytes, ...]:
        """The index as five byte strings, the slots as single bits."""
        return tuple(x.tobytes() for x in (self.sizes, np.packbits(self.taken), self.fingerprints, self.counts, self.keepers))

    @classmethod
    def unpack(cls, sizes: bytes, taken: bytes, fingerprints: bytes, counts: bytes, keepers: bytes) -> LineIndex:
        """The index that ``pack`` gave."""
        levels = np.frombuffer(sizes, dtype=np.int64)
        bits = np.unpackbits(np.frombuffer(taken, dtype=np.uint8), count=int(levels.sum())).astype(bool)
        return cls(levels, bits, np.frombuffer(fingerprints, dtype=np.uint64), np.frombuffer(counts, dtype=np.int64), np.frombuffer(keepers, dtype=np.int64))
