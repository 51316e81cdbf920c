"""Naive reference implementations of algorithms that cannot be expressed in plain SQL."""

from collections import Counter
from collections.abc import Iterable, Mapping
from statistics import fmean


def jaccard(left: Iterable, right: Iterable) -> float:
    """Return the Jaccard similarity: intersection size divided by union size."""
    left, right = set(left), set(right)
    return len(left & right) / len(left | right)


def reference_pagerank(
    edge_weights: Mapping[tuple[int, int], float], iterations: int
) -> dict[int, float]:
    """Compute weighted PageRank with a damping factor of 0.85."""
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in edge_weights.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if node not in out_weights)
        new_ranks = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in edge_weights.items():
            new_ranks[target] += 0.85 * ranks[source] * weight / out_weights[source]
        ranks = new_ranks
    return ranks


def reference_ratings(
    scores: Mapping[tuple[int, int], int],
) -> list[tuple[int, int, float]]:
    """Return (manager, gameweeks played, rating) tuples after ten iterations.

    ``scores`` is keyed by (gameweek, manager).
    """
    managers_by_gw = {
        gw: [m for g, m in scores if g == gw] for gw in {gw for gw, _ in scores}
    }
    gws_by_manager = {
        m: [gw for gw in managers_by_gw if (gw, m) in scores] for _, m in scores
    }
    skill = dict.fromkeys(gws_by_manager, 0.0)
    for _ in range(10):
        baseline = {
            gw: fmean(scores[gw, m] - skill[m] for m in managers_by_gw[gw])
            for gw in managers_by_gw
        }
        skill = {
            m: sum(scores[gw, m] - baseline[gw] for gw in gws_by_manager[m])
            / (len(gws_by_manager[m]) + 3)
            for m in gws_by_manager
        }
    return [
        (m, len(gws_by_manager[m]), skill[m] + fmean(baseline.values()))
        for m in gws_by_manager
    ]
