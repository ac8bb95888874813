"""Allocate a token budget across sources and fill the quotas from documents that may belong to multiple sources."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
# The sources that a document belongs to.
Pattern = tuple[Source, ...]


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's cap to the other sources."""
    remaining = Fraction(budget)
    targets = dict.fromkeys(caps, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    total_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(caps[source], remaining * active_weights[source] / total_weight)
        targets[source], remaining, total_weight = (
            float(target),
            remaining - target,
            total_weight - active_weights[source],
        )
    return targets


def route_tokens(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int,
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of tokens each pattern supplies to each of its sources, using min-cost max-flow.

    Tokens flow from a supply node through the patterns to the source quotas. Each pattern has one incoming edge per
    step of each epoch. The n-th edge costs n per token, which increasingly penalizes repetition, and all other edges
    have zero cost. The shortest augmenting path therefore always starts with the cheapest edge that can reach an
    unfilled quota, so the successive shortest path algorithm processes the edges in cost order.
    """
    flows = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    patterns_by_source = defaultdict(list)
    demand = dict(quotas)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    saturated: set[Source] = set()
    for step in range(max_epochs * steps_per_epoch):
        for pattern, size in sizes.items():
            supply = (
                size * (step + 1) // steps_per_epoch - size * step // steps_per_epoch
            )
            while supply and (
                path := _find_augmenting_path(
                    pattern, flows, patterns_by_source, demand, saturated
                )
            ):
                target = path[0][2]
                bottleneck = min(
                    supply,
                    demand[target],
                    *(
                        flows[supplier][from_source]
                        for supplier, from_source, _ in path[:-1]
                    ),
                )
                for supplier, from_source, to_source in path[:-1]:
                    flows[supplier][from_source] -= bottleneck
                    flows[supplier][to_source] += bottleneck
                flows[pattern][path[-1][2]] += bottleneck
                supply, demand[target] = (
                    supply - bottleneck,
                    demand[target] - bottleneck,
                )
    return flows


def _find_augmenting_path(
    start: Pattern, flows: dict, patterns_by_source: dict, demand: dict, saturated: set
) -> list[tuple]:
    """Find an augmenting path from `start` to an unfilled quota by breadth-first search.

    Returns `(pattern, from_source, to_source)` edges, ordered from the quota back to `start`. If there is no path,
    returns an empty list and adds the visited sources to `saturated`, since they can never reach an unfilled quota.
    """
    parent_edges = {
        source: (start, None, source) for source in start if source not in saturated
    }
    queue = deque(parent_edges)
    while queue:
        source = queue.popleft()
        if demand[source]:
            path = [parent_edges[source]]
            while path[-1][0] != start:
                path.append(parent_edges[path[-1][1]])
            return path
        for supplier in patterns_by_source[source]:
            for neighbor in supplier if flows[supplier][source] else ():
                if neighbor not in parent_edges and neighbor not in saturated:
                    parent_edges[neighbor] = (supplier, source, neighbor)
                    queue.append(neighbor)
    saturated.update(parent_edges)
    return []
