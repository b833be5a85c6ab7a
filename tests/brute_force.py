"""Naive reference implementations of the numerical methods, following their definitions."""

import math

import numpy as np


def build_adjacency_matrix(edges: list[tuple]) -> tuple[list[str], np.ndarray]:
    """Return the sorted nodes and symmetric weight matrix for (src, dst, weight) edges."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    return nodes, weights + weights.T


def shortest_paths(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute hop distances and shortest-path counts from powers of the adjacency matrix."""
    walks = np.eye(len(weights))
    distance = np.where(walks, 0, np.inf)
    path_counts = walks.copy()
    for length in range(1, len(weights)):
        walks = (walks @ (weights > 0)) * np.isinf(distance)
        distance[walks > 0] = length
        path_counts += walks
    return distance, path_counts


def connected_components(edges: list[tuple]) -> dict[str, str]:
    nodes, weights = build_adjacency_matrix(edges)
    reachable = np.isfinite(shortest_paths(weights)[0])
    return {node: nodes[row.argmax()] for node, row in zip(nodes, reachable)}


def pagerank(weights: np.ndarray) -> np.ndarray:
    n_nodes = len(weights)
    transition = weights / weights.sum(axis=0)
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition, np.full(n_nodes, 0.15 / n_nodes)
    )


def betweenness(weights: np.ndarray) -> np.ndarray:
    n_nodes, (distance, path_counts) = len(weights), shortest_paths(weights)
    centrality = np.zeros(n_nodes)
    for v in range(n_nodes):
        path_fractions = (
            np.outer(path_counts[v], path_counts[v])
            / path_counts
            * (distance[v, :, None] + distance[v] == distance)
        )
        path_fractions[v, :] = path_fractions[:, v] = 0
        centrality[v] = path_fractions.sum() / max((n_nodes - 1) * (n_nodes - 2), 1)
    return centrality


def laplacian_eigenvalues(weights: np.ndarray) -> np.ndarray:
    scale = weights.sum(axis=0) ** -0.5
    return np.linalg.eigvalsh(np.eye(len(weights)) - weights * np.outer(scale, scale))


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    strength = weights.sum(axis=0)
    total_weight = weights.sum()
    modularity_matrix = weights - np.outer(strength, strength) / total_weight
    return modularity_matrix[labels[:, None] == labels].sum() / total_weight


def louvain_modularity(weights: np.ndarray, seed: int = 0) -> float:
    """Run the sequential Louvain method and return the final modularity."""
    strength = weights.sum(axis=0)
    labels = np.arange(len(weights))
    moved = True
    modularity_matrix = weights - np.outer(strength, strength) / weights.sum()
    np.fill_diagonal(modularity_matrix, 0)
    node_order = np.random.default_rng(seed).permutation(len(weights))
    while moved:
        moved = False
        for node in node_order:
            gains = np.bincount(labels, modularity_matrix[node])
            if gains.max() > gains[labels[node]] + 1e-9:
                labels[node], moved = gains.argmax(), True
    membership = (labels[:, None] == np.unique(labels)).astype(float)
    if membership.shape[1] == len(weights):
        return modularity(weights, labels)
    return louvain_modularity(membership.T @ weights @ membership, seed)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a[:, None] - np.asarray(b), axis=2)


def best_kmeans_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest inertia across `n_init` k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            sq_distances = distances(points, centroids).min(axis=1) ** 2
            centroids.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        for _ in range(60):
            labels = distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        inertias.append((distances(points, centroids).min(axis=1) ** 2).sum())
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    for i, point in enumerate(points):
        dists, in_cluster = np.linalg.norm(points - point, axis=1), labels == labels[i]
        if in_cluster.sum() > 1:
            intra_dist = dists[in_cluster].sum() / (in_cluster.sum() - 1)
            inter_dist = min(
                dists[labels == c].mean() for c in np.unique(labels[~in_cluster])
            )
            scores[i] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    return scores


def sarima_residuals_and_forecasts(
    counts: list[int], coefficients: list[float], horizon: int = 0
) -> tuple:
    """Compute the residuals after day 14 and recursive forecasts for the next `horizon` days."""
    intercept, ar1, ar2, ma1, sar, sma = coefficients
    ar = np.convolve([1, -ar1, -ar2], [1, *[0] * 6, -sar]).tolist()
    ma = np.convolve([1, ma1, 0], [1, *[0] * 6, sma]).tolist()
    y, w, e = np.log1p(counts).tolist(), {}, {}
    for t in range(7, len(counts) + horizon):
        lag_sum = sum(
            ma[k] * e.get(t - k, 0) - ar[k] * w.get(t - k, 0) for k in (1, 2, 7, 8, 9)
        )
        if t >= len(counts):
            y.append(y[t - 7] + intercept + lag_sum)
        w[t] = y[t] - y[t - 7]
        e[t] = w[t] - intercept - lag_sum if t < len(counts) else 0
    return np.array([e[t] for t in range(14, len(counts))]), np.expm1(
        y[len(counts) :]
    ).clip(min=0)


def ljung_box(residuals: np.ndarray, lag: int) -> float:
    n = len(residuals)
    centred = residuals - residuals.mean()
    terms = (
        (centred[k:] @ centred[:-k] / (centred @ centred)) ** 2 / (n - k)
        for k in range(1, lag + 1)
    )
    return n * (n + 2) * sum(terms)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square survival function as a finite sum (integer degrees of freedom)."""
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    tail = sum(
        half**power * math.exp(-half) / math.gamma(power + 1) for power in powers
    )
    return tail + dof % 2 * math.erfc(math.sqrt(half))
