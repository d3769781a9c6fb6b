"""Cheapest repair of a sequence of roles, by a two-sided search over the edit lattice.

A conversation is well formed if its roles are an optional system turn, then
user and assistant in turn, ending with the assistant; or if it is empty. The
lattice has a node for each number of turns read and each state of the repaired
side: nothing written yet, or last a system, user or assistant turn. Edits are
its edges.

Two searches settle nodes by distance, one from the start and one from the end.
Where they meet, a path is complete. They go on until no open pair of nodes can
beat or equal the best path, so that every cheapest path has been crossed; of
these, the one whose edits read least is taken.

A sequence may be cut into parts: ``cheapest`` then searches one part between
given states, and parts are joined by adding costs and edits.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

# States: nothing written, or the role written last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# A turn is one character: its role's initial (or ``OTHER``), in upper case if it was cut short, or ``FAULTY`` if it must go.
FAULTY, OTHER = "x", "o"

# The state after writing a user or assistant turn, by the state before.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


def _edits(turn: str) -> list[tuple[int, int, str, int]]:
    """(state before, state after, edit, cost) of every way to handle one turn."""
    found = [(state, state, DELETE, COSTS[DELETE]) for state in _NEXT]
    if turn == FAULTY:
        return found
    extra = TRUNCATED_COST if turn.isupper() else 0
    found += [(state, after, REROLE, COSTS[REROLE] + extra) for state, after in _NEXT.items()]
    return found + [(state, after, KEEP, extra) for (state, role), after in _KEPT.items() if role == turn.lower()]


_INSERTS = [(state, after, INSERT, COSTS[INSERT]) for state, after in _NEXT.items()]


@lru_cache(4096)
def _steps(turn: str, forward: bool) -> list[list[tuple[int, str, int]]]:
    """By state: (other state, edit, cost) of the edges out of it, or into it; ``""`` stands for an inserted turn."""
    edges = _edits(turn) if turn else _INSERTS
    return [[(b if forward else a, edit, cost) for a, b, edit, cost in edges if (a if forward else b) == state] for state in range(4)]


class _Search:
    """Dijkstra's search from one side. Each node keeps its least cheapest edits as a linked list.

    Nodes of equal distance are settled in the order in which turns are read, so
    a node knows all its cheapest paths before it passes one on.
    """

    def __init__(self, turns: str, sources: list[tuple[int, int]], forward: bool):
        self.turns, self.forward, self.way = turns, forward, 1 if forward else -1
        self.known: dict[tuple[int, int], tuple] = {node: (0, None) for node in sources}
        self.heap = [(0, self.way * at, state) for at, state in sources]
        self.heap.sort()

    def distance(self) -> float:
        """Cost of the nearest open node."""
        while self.heap and self.heap[0][0] > self.known[self.way * self.heap[0][1], self.heap[0][2]][0]:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> list[tuple[int, int]]:
        """Settle the nearest open node; returns the nodes reached from it."""
        cost, at, state = heappop(self.heap)
        at *= self.way
        path = self.known[at, state][1]
        moves = [(at, "")]
        if self.forward and at < len(self.turns):
            moves.append((at + 1, self.turns[at]))
        elif not self.forward and at:
            moves.append((at - 1, self.turns[at - 1]))
        reached = []
        for to, turn in moves:
            for other, edit, price in _steps(turn, self.forward)[state]:
                self._reach((to, other), cost + price, (edit, path, 1 + (path[2] if path else 0)))
                reached.append((to, other))
        return reached

    def _reach(self, node: tuple[int, int], cost: int, path: tuple) -> None:
        known = self.known.get(node)
        if known is None or cost < known[0]:
            heappush(self.heap, (cost, self.way * node[0], node[1]))
            self.known[node] = (cost, path)
        elif cost == known[0] and self._less(path, known[1]):
            self.known[node] = (cost, path)

    def _less(self, a: tuple, b: tuple) -> bool:
        """Whether edits ``a`` read before ``b``, which lead to the same node at the same cost.

        Neither begins with all of the other, as edits behind it would cost more. From
        where they part on, both lists share their links, so few are compared.
        """
        if not self.forward:
            while a is not b and a[0] == b[0]:
                a, b = a[1], b[1]
            return a is not b and a[0] < b[0]
        while a[2] > b[2]:
            a = a[1]
        while b[2] > a[2]:
            b = b[1]
        less = False
        while a is not b:
            if a[0] != b[0]:
                less = a[0] < b[0]
            a, b = a[1], b[1]
        return less

    def edits(self, node: tuple[int, int]) -> str:
        found, path = [], self.known[node][1]
        while path:
            found.append(path[0])
            path = path[1]
        return "".join(reversed(found) if self.forward else found)


@lru_cache(100_000)
def cheapest(turns: str, start: int = START, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """Cost and edits of the best repair of ``turns`` from state ``start`` to one of ``ends``; None if there is no way."""
    sides = _Search(turns, [(0, start)], True), _Search(turns, [(len(turns), end) for end in ends], False)
    known = sides[0].known, sides[1].known
    crossings = {node for node in known[0] if node in known[1]}
    best = 0 if crossings else float("inf")
    while True:
        near = sides[0].distance(), sides[1].distance()
        if max(near) == float("inf") or sum(near) > best:
            break
        for node in sides[near[0] > near[1]].settle():
            if node in known[0] and node in known[1]:
                crossings.add(node)
                best = min(best, known[0][node][0] + known[1][node][0])
    equal = [node for node in crossings if known[0][node][0] + known[1][node][0] == best]
    return (best, min(sides[0].edits(node) + sides[1].edits(node) for node in equal)) if equal else None


def join_parts(first: dict[int, tuple[int, str]], part: dict[tuple[int, int], tuple[int, str]]) -> dict[int, tuple[int, str]]:
    """Extend the best repairs so far, by state, with those of the next part, by (state before, state after)."""
    found: dict[int, tuple[int, str]] = {}
    for (before, after), (cost, edits) in part.items():
        if before in first:
            whole = (first[before][0] + cost, first[before][1] + edits)
            found[after] = min(whole, found.get(after, whole))
    return found
