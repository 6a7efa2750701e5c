"""Brute-force reference implementations used to validate the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np
import pandas as pd


def merge_overlapping_groups(groups: Iterable[set]) -> list[set]:
    """Merge groups that overlap, directly or transitively, into connected components."""
    merged: list[set] = []
    for group in groups:
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged


def page_rank(
    edge_weights: dict[tuple, int], sources: set, steps: int, damping: float
) -> dict:
    adjacency: dict[Hashable, dict] = defaultdict(dict)
    for (a, b), weight in edge_weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    weighted_degree = {
        node: sum(neighbors.values()) for node, neighbors in adjacency.items()
    }
    scores = personalization = {
        node: 1 / len(sources) if node in sources else 0.0 for node in adjacency
    }
    for _ in range(steps):
        scores = {
            node: (1 - damping) * personalization[node]
            + damping
            * sum(
                scores[n] * weight / weighted_degree[n]
                for n, weight in neighbors.items()
            )
            for node, neighbors in adjacency.items()
        }
    return scores


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
