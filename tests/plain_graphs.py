"""Simple reference implementations for validating the distributed graph algorithms."""

import numpy as np


def compute_reference_components(edges) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def compute_reference_pagerank(weights: dict, damping: float = 0.85) -> dict:
    """Compute PageRank from edge weights keyed by (src, dst) by solving the linear system."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in weights.items():
        adjacency[node_index[dst], node_index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    damped_transitions = damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def compute_reference_shortest_paths(weights: dict, start) -> dict:
    """Return the minimum (cost, hop count) from `start` to each reachable node."""
    distances = {start: (0, 0)}
    previous_distances = None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for (src, dst), weight in weights.items():
            if src in distances:
                candidate = (distances[src][0] + weight, distances[src][1] + 1)
                distances[dst] = min(distances.get(dst, candidate), candidate)
    return distances
