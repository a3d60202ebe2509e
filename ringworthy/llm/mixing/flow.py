"""Allocate words from membership patterns to sources using min-cost max-flow.

A pattern is the tuple of sources that a group of documents belongs to. Words flow from patterns,
through their sources, to the source quotas. Cost per word increases stepwise with the fraction of
the pattern already used, so the cost is convex and a second epoch costs more than any part of the
first. The network has one node per pattern and per source, regardless of the number of documents.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping, Sequence

STEPS_PER_EPOCH = 32

SourcePattern = tuple[int, ...]

_QUOTA_STEPS = 100


def allocate_capped_shares(
    amount: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Split ``amount`` by weight, redistributing any excess over a cap among the other sources."""
    shares = [0.0] * len(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        uncapped_share = (
            amount * weights[source] / max(remaining_weight, weights[source])
        )
        shares[source] = float(min(uncapped_share, caps[source]))
        amount -= shares[source]
        remaining_weight -= weights[source]
    return shares


class _FlowNetwork:
    def __init__(self, num_sources: int) -> None:
        self.inflows: list[Counter[SourcePattern]] = [
            Counter() for _ in range(num_sources)
        ]
        self.filled = [0] * num_sources
        self._sent: Counter[SourcePattern] = Counter()

    def saturate(
        self, supplies: Mapping[SourcePattern, int], quotas: Sequence[int]
    ) -> None:
        """Augment to a maximum flow without reducing the total of any pattern or source."""
        blocked: set[int] = set()
        for pattern, supply in supplies.items():
            while self._sent[pattern] < supply and (
                path := self._path(pattern, quotas, blocked)
            ):
                last_source = path[-1][2]
                bottleneck = min(
                    supply - self._sent[pattern],
                    quotas[last_source] - self.filled[last_source],
                    *(
                        self.inflows[from_source][via_pattern]
                        for from_source, via_pattern, _ in path[1:]
                    ),
                )
                for from_source, via_pattern, to_source in path:
                    self.inflows[to_source][via_pattern] += bottleneck
                    if from_source is not None:
                        self.inflows[from_source][via_pattern] -= bottleneck
                self._sent[pattern] += bottleneck
                self.filled[last_source] += bottleneck

    def _path(
        self, start: SourcePattern, quotas: Sequence[int], blocked: set[int]
    ) -> list[tuple]:
        """Find an augmenting path from ``start`` as (from_source, pattern, to_source) steps.

        If no spare capacity is reachable, add the visited sources to ``blocked`` and return ``[]``.
        """
        paths = {
            source: [(None, start, source)] for source in start if source not in blocked
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.filled[source] < quotas[source]:
                return paths[source]
            for pattern in +self.inflows[source]:
                for next_source in pattern:
                    if next_source not in paths and next_source not in blocked:
                        paths[next_source] = [
                            *paths[source],
                            (source, pattern, next_source),
                        ]
                        queue.append(next_source)
        blocked.update(paths)
        return []


def _compute_feasible_quotas(
    capacities: Mapping[SourcePattern, int], quotas: Sequence[int]
) -> list[int]:
    """Scale up all quotas together so that competing sources share any shortfall proportionally."""
    network = _FlowNetwork(len(quotas))
    for step in range(1, _QUOTA_STEPS + 1):
        network.saturate(capacities, [quota * step // _QUOTA_STEPS for quota in quotas])
    return network.filled


def min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Sequence[int], max_epochs: int
) -> dict[SourcePattern, dict[int, int]]:
    """Return the min-cost max-flow as word counts from each pattern to each of its sources.

    Only the patterns' capacity steps have a cost, so any augmenting path from the cheapest step
    that still has one is optimal. Capacity is therefore added step by step in order of cost.
    """
    sizes = dict(sorted(sizes.items()))
    quotas = _compute_feasible_quotas(
        {pattern: size * max_epochs for pattern, size in sizes.items()}, quotas
    )
    network = _FlowNetwork(len(quotas))
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        supplies = {
            pattern: size * step // STEPS_PER_EPOCH for pattern, size in sizes.items()
        }
        network.saturate(supplies, quotas)
    return {
        pattern: {source: network.inflows[source][pattern] for source in pattern}
        for pattern in sizes
    }
