"""Shortcuts through one region of a road network, worked out once for all searches.

The nodes of a region are cut into cells of neighbouring nodes.  Of a road between
two cells one end, the gate, belongs to both, so that every road lies inside a cell.
For every cell the best ways between all its nodes are stored, and for the region
those between all gates.  From any start the best ways to all nodes then follow
from three small table look-ups, without a search along the edges.

A way's key is its cost times ``ONE_COST`` plus its number of edges, so one addition
and one comparison settle both.
"""

from __future__ import annotations

import pickle
import sys

import numpy as np
from pyspark import cloudpickle

# The shortcuts travel by value, so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = 128  # nodes in a cell, besides the gates of its neighbours
ONE_COST = 2**18  # a unit of cost outweighs any number of edges within a region
NO_WAY = 2**62 - 1  # twice this still fits 64 bits


def all_pairs(keys: np.ndarray) -> None:
    """Turn a square table of the keys of single steps into those of best ways, in place."""
    offers = np.empty_like(keys)
    for k in range(len(keys)):
        np.add(keys[:, k, None], keys[k], out=offers)
        np.minimum(keys, offers, out=keys)


class Shortcuts:
    """The best ways inside one region.  ``arcs`` are its (tail, head, cost) with both ends inside, ``order`` its nodes with neighbours close together."""

    def __init__(self, order: list[int], arcs: list[tuple[int, int, int]]):
        self.nodes = order
        self.number = number = {node: i for i, node in enumerate(order)}
        self.arcs = [(number[u], number[v], w * ONE_COST + 1) for u, v, w in arcs]
        if float(max((a[2] for a in self.arcs), default=0)) * len(order) >= NO_WAY:
            raise OverflowError("edge weights are too large to add up along a route")
        # An arc belongs to the later of its cells; an end in an earlier one is a gate.
        own: list[list] = [[] for _ in range(0, len(order), CELL)]
        guests: list[set] = [set() for _ in own]
        for arc in self.arcs:
            cell = max(arc[0], arc[1]) // CELL
            own[cell].append(arc)
            guests[cell].update(node for node in arc[:2] if node // CELL < cell)
        gates = sorted(set().union(*guests))
        gate = {node: g for g, node in enumerate(gates)}
        self.between = np.full((len(gates),) * 2, NO_WAY, np.int64)
        self.cells = []  # per cell its table, its gates by number, and where they stand in the table
        for c, steps in enumerate(own):
            members = [*range(c * CELL, min(len(order), (c + 1) * CELL)), *sorted(guests[c])]
            at = {node: i for i, node in enumerate(members)}
            table = np.full((len(members),) * 2, NO_WAY, np.int64)
            np.fill_diagonal(table, 0)
            for u, v, key in steps:
                table[at[u], at[v]] = min(table[at[u], at[v]], key)
            all_pairs(table)
            named = np.array([gate[n] for n in members if n in gate], np.int64)
            stand = np.array([at[n] for n in members if n in gate], np.int64)
            block = np.ix_(named, named)
            self.between[block] = np.minimum(self.between[block], table[np.ix_(stand, stand)])
            self.cells.append((table, named, stand))
        all_pairs(self.between)

    def before(self) -> list[list[tuple[int, int]]]:
        """For each node, by number, the steps that lead to it."""
        steps: list[list[tuple[int, int]]] = [[] for _ in self.nodes]
        for u, v, key in self.arcs:
            steps[v].append((u, key))
        return steps

    def spread(self, entries: list[tuple[int, int]]) -> list[int]:
        """The least key of every node, by number, from entries (node number, key); NO_WAY or more where no way leads."""
        keys: list = [None] * len(self.cells)
        for node, key in entries:
            c = node // CELL
            offers = self.cells[c][0][node % CELL] + key
            keys[c] = offers if keys[c] is None else np.minimum(keys[c], offers)
        reached = np.full(len(self.between), NO_WAY, np.int64)
        for (_, gates, stand), known in zip(self.cells, keys):
            if known is not None:
                reached[gates] = np.minimum(reached[gates], known[stand])
        start = np.flatnonzero(reached < NO_WAY)
        if len(start):
            reached = np.minimum((reached[start, None] + self.between[start]).min(0), NO_WAY)
        out: list[int] = []
        for c, (table, gates, stand) in enumerate(self.cells):
            size = min(CELL, len(self.nodes) - c * CELL)
            best = np.full(size, NO_WAY) if keys[c] is None else keys[c][:size]
            if len(start) and len(gates):
                best = np.minimum(best, (reached[gates, None] + table[stand, :size]).min(0))
            out.extend(best.tolist())
        return out

    def packed(self) -> bytes:
        return pickle.dumps(self.__dict__, protocol=pickle.HIGHEST_PROTOCOL)

    @classmethod
    def unpacked(cls, data: bytes) -> Shortcuts:
        found = cls.__new__(cls)
        found.__dict__ = pickle.loads(data)
        return found
