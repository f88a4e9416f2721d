"""A double-array trie over byte strings (Aoe, "An efficient digital search algorithm")."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
NO_KEY = -1

_ALPHABET = 256


class DoubleArrayTrie(NamedTuple):
    """A trie in which a node transitions on a byte to `child = base[node] + byte` if `check[child] == node`.

    `value[node]` holds the value of the key ending at that node. The arrays are padded to keep every index in bounds.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie breadth-first, assigning each node the first base with free slots for all its children."""
        bases, checks, terminal_values = {}, {}, {}
        occupied = bytearray(b"\x01" * _ALPHABET + bytes(_ALPHABET))
        # Start of the free-slot search, indexed by child count. Nodes with few children fill gaps left by wider nodes.
        search_start = [0] * (_ALPHABET + 1)
        queue = deque([(ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte, slot = min(children), occupied.find(
                0, search_start[len(children)]
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            bases[node], search_start[len(children)] = slot - min_byte, slot
            occupied.extend(bytes(max(slot + 2 * _ALPHABET - len(occupied), 0)))
            for byte, group in children.items():
                child = bases[node] + byte
                occupied[child], checks[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default)
            array[list(entries)] = list(entries.values())
            return array

        return cls(
            to_dense(bases, 0),
            to_dense(checks, NO_KEY),
            to_dense(terminal_values, NO_KEY),
        )

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by one byte. Return the indices with a valid transition and their child nodes."""
        children = self.base[nodes] + next_bytes
        valid_indices = np.flatnonzero(self.check[children] == nodes)
        return valid_indices, children[valid_indices]

    def prefixes(self, text: bytes, start: int) -> list[tuple[int, int]]:
        """Return (end offset, value) for each key that is a prefix of `text[start:]`, shortest first."""
        base = self.base.data
        check = self.check.data
        value = self.value.data
        matches, node = [], ROOT
        for position in range(start, len(text)):
            parent, node = node, base[node] + text[position]
            if check[node] != parent:
                break
            if value[node] != NO_KEY:
                matches.append((position + 1, value[node]))
        return matches
