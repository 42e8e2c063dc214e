"""Min-cost flow solver that allocates words from membership patterns to source quotas while minimizing repetition.

Words flow from a supply node to the patterns, through their *cells* to the sources, and on up to each source's
quota. Only the supply arcs have a cost, and it is convex: a word costs more the more often the pattern's distinct
text has already been used. Since no augmenting path takes words back from a pattern, the min-cost flow is found by
raising the supply one cost step at a time and augmenting as far as possible. All data here scales with the model,
not the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

# Cost step size, as a fraction of one epoch or, after the first epoch, of the epochs so far.
COST_STEP = 0.125


class Cell(NamedTuple):
    """The documents of one pattern in one source, with the maximum words they can supply and their distinct words."""

    pattern: Hashable
    source_no: int
    capacity: int
    distinct_words: float


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the targets that still have capacity."""
    targets = [0.0] * len(weights)
    remaining_weight = math.fsum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def cost_steps() -> Iterator[float]:
    """Yield the epoch counts at which the per-word cost increases. A word's cost is the upper bound of its step."""
    epochs = 0.0
    while True:
        epochs += COST_STEP * max(epochs, 1.0)
        yield epochs


def solve_min_cost_flow(cells: Sequence[Cell], quotas: Sequence[int]) -> list[int]:
    """Return the number of words each cell supplies in the min-cost flow that fills the quotas as far as possible."""
    network = _FlowNetwork(cells, quotas)
    distinct_words = {
        pattern: sum(cells[i].distinct_words for i in indices)
        for pattern, indices in network.of_pattern.items()
    }
    allocated = {pattern: 0 for pattern, n_words in distinct_words.items() if n_words}
    for epochs in cost_steps():
        if not allocated:
            return network.flows
        for pattern in list(allocated):
            supply = math.floor(epochs * distinct_words[pattern]) - allocated[pattern]
            if network.send(pattern, supply):
                allocated[pattern] += supply
            else:
                del allocated[pattern]


class _FlowNetwork:
    def __init__(self, cells: Sequence[Cell], quotas: Sequence[int]) -> None:
        self.cells = cells
        self.unfilled = list(quotas)
        self.flows = [0] * len(cells)
        self.of_pattern: dict[Hashable, list[int]] = defaultdict(list)
        self.of_source: dict[int, deque[int]] = defaultdict(deque)
        for i, cell in enumerate(cells):
            self.of_pattern[cell.pattern].append(i)
            self.of_source[cell.source_no].append(i)
        # Sources with no path to an unfilled quota. A closed source never reopens.
        self.closed: set[int] = set()

    def send(self, pattern: Hashable, n_words: int) -> bool:
        """Push up to ``n_words`` of additional flow from ``pattern`` and return whether all of it was routed."""
        while n_words and (path := self._path(pattern)):
            forward_cells, backward_cells, last_source = (
                path[::2],
                path[1::2],
                self.cells[path[-1]].source_no,
            )
            residuals = (self.cells[i].capacity - self.flows[i] for i in forward_cells)
            bottleneck = min(
                n_words,
                self.unfilled[last_source],
                *residuals,
                *(self.flows[i] for i in backward_cells),
            )
            for position, i in enumerate(path):
                self.flows[i] += -bottleneck if position % 2 else bottleneck
            self.unfilled[last_source] -= bottleneck
            n_words -= bottleneck
        return not n_words

    def _path(self, pattern: Hashable) -> list[int] | None:
        """Find the shortest augmenting path to an unfilled quota, as alternating forward and backward cells."""
        queue, visited = deque([[(pattern, [])]]), set()
        while queue:
            for pattern, path in queue.popleft():
                for i in self.of_pattern[pattern]:
                    source_no = self.cells[i].source_no
                    if (
                        source_no in visited
                        or source_no in self.closed
                        or self.flows[i] == self.cells[i].capacity
                    ):
                        continue
                    if self.unfilled[source_no]:
                        return [*path, i]
                    visited.add(source_no)
                    queue.append(self._detours([*path, i]))
        self.closed |= visited
        return None

    def _detours(self, path: list[int]) -> Iterator[tuple[Hashable, list[int]]]:
        """Yield each pattern that could free capacity in the path's last source, along with the path to that pattern.

        A source may have many cells, so they are scanned lazily, resuming where the previous search stopped.
        """
        source_cells = self.of_source[self.cells[path[-1]].source_no]
        for _ in range(len(source_cells)):
            if self.flows[i := source_cells[0]] and i != path[-1]:
                yield self.cells[i].pattern, [*path, i]
            source_cells.rotate(-1)
