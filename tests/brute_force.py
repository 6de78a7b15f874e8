"""Single-node reference implementations of the library's Spark algorithms, written for clarity rather than speed."""

import hashlib
import heapq
import math
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``row_id``."""
    return [
        row[1]
        for row in sorted(
            df.select("row_id", f"`{name}`").collect(), key=lambda row: row[0]
        )
    ]


def read(data_dir: str, name: str, finite_cols=()) -> pd.DataFrame:
    """Read a table indexed and sorted by its first column, dropping rows with non-finite values in ``finite_cols``."""
    pdf = pd.read_parquet(Path(data_dir) / f"{name}.parquet")
    pdf = pdf[np.isfinite(pdf[list(finite_cols)].astype(float)).all(axis=1)]
    return pdf.set_index(pdf.columns[0]).sort_index()


def split(
    pdf: pd.DataFrame, train_ratio: float = 0.8, seed: int = 42
) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_train = np.array(
        [
            int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
            < train_ratio * 2**32
            for key in pdf.index
        ]
    )
    return pdf[is_train], pdf[~is_train]


def standardise(x: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = x if reference is None else reference
    return (x - reference.mean(axis=0)) / reference.std(axis=0)


def distances(a: np.ndarray, b: np.ndarray, metric: str = "euclidean") -> np.ndarray:
    norm_order = {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}[metric]
    return np.array([np.linalg.norm(b - point, norm_order, axis=1) for point in a])


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int, metric: str = "euclidean"
) -> tuple[np.ndarray, np.ndarray]:
    dist_matrix = distances(queries, points, metric)
    indices = np.argsort(dist_matrix.round(9), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(dist_matrix, indices, axis=1)


def roc_auc(y_true, scores) -> float:
    y_true = np.asarray(y_true)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[y_true == 1, None] - scores[y_true == 0]).mean() + 1) / 2
    )


def log_loss(y_true, scores) -> float:
    return float(
        -np.log(
            np.where(np.asarray(y_true) == 1, scores, 1 - np.asarray(scores))
        ).mean()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients that minimise total log loss plus an L2 penalty of ||coef||^2 / 2."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ weights)
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (p - y) + penalty @ weights,
        )
    return weights


def fit_softmax(
    x: np.ndarray, y: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularised softmax regression on zero-based labels using gradient descent with Nesterov momentum."""
    mean = x.mean(axis=0)
    targets = np.eye(y.max() + 1)[y]
    design = np.column_stack([x - mean, np.ones(len(x))])
    lr = 1 / (np.linalg.norm(design, 2) ** 2 / 2 + 1)
    is_penalised = np.append(np.ones(x.shape[1]), 0)[:, None]
    weights = prev_weights = np.zeros((design.shape[1], targets.shape[1]))
    for _ in range(n_steps):
        lookahead = weights + (1 - 2 * math.sqrt(lr)) * (weights - prev_weights)
        prev_weights = weights
        weights = lookahead - lr * (
            design.T @ (softmax(design @ lookahead) - targets)
            + is_penalised * lookahead
        )
    return weights[-1] - mean @ weights[:-1], weights[:-1]


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    centred = x - x.mean(axis=0)
    residual = y - y.mean()
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        for j, values in enumerate(centred.T):
            residual = residual + values * weights[j]
            rho = values @ residual / len(y)
            weights[j] = (
                np.sign(rho)
                * max(abs(rho) - alpha * l1_ratio, 0)
                / (values.var() + alpha * (1 - l1_ratio))
            )
            residual = residual - values * weights[j]
    return y.mean() - x.mean(axis=0) @ weights, weights


def yeo_johnson(x: np.ndarray, power: float) -> np.ndarray:
    return np.where(
        x >= 0,
        ((1 + abs(x)) ** power - 1) / power,
        -((1 + abs(x)) ** (2 - power) - 1) / (2 - power),
    )


def yeo_johnson_log_likelihood(x: np.ndarray, power: float) -> float:
    return (
        -np.log(yeo_johnson(x, power).var()) / 2
        + (power - 1) * (np.sign(x) * np.log1p(abs(x))).mean()
    )


def _mean_digamma(counts: np.ndarray) -> float:
    """Return the mean of the digamma function over positive integers."""
    counts = np.atleast_1d(counts)
    return float(
        np.append(0, np.cumsum(1 / np.arange(1, counts.max())))[counts - 1].mean()
        - np.euler_gamma
    )


def _scale_with_jitter(x: np.ndarray, seed: int) -> np.ndarray:
    return x / x.std() + 1e-10 * max(
        1, abs(x / x.std()).mean()
    ) * np.random.default_rng(seed).normal(size=len(x))


def _count_within_radius(x: np.ndarray, radii: np.ndarray) -> np.ndarray:
    return np.array(
        [(abs(x - value) < radius).sum() for value, radius in zip(x, radii)]
    )


def mutual_info_classif(x: np.ndarray, labels: np.ndarray) -> float:
    """Estimate mutual information with a discrete target using the k-NN method of Ross (2014), with k=3."""
    x, class_masks = _scale_with_jitter(x, 0), {
        label: labels == label for label in np.unique(labels)
    }
    groups = {label: x[mask] for label, mask in class_masks.items()}
    radii = np.array(
        [
            np.partition(abs(groups[label] - value), 3)[3]
            for value, label in zip(x, labels)
        ]
    )
    sizes = np.array([len(groups[label]) for label in labels])
    return max(
        _mean_digamma(len(x))
        + _mean_digamma(3)
        - _mean_digamma(sizes)
        - _mean_digamma(np.maximum(_count_within_radius(x, radii), 1)),
        0,
    )


def mutual_info_regression(x: np.ndarray, y: np.ndarray) -> float:
    """Estimate mutual information using the first k-NN estimator of Kraskov et al. (2004), with k=3."""
    x, y = _scale_with_jitter(x, 0), _scale_with_jitter(y, 1)
    radii = np.array(
        [np.partition(np.maximum(abs(x - a), abs(y - b)), 3)[3] for a, b in zip(x, y)]
    )
    return max(
        _mean_digamma(len(x))
        + _mean_digamma(3)
        - _mean_digamma(_count_within_radius(x, radii))
        - _mean_digamma(_count_within_radius(y, radii)),
        0,
    )


def kmeans_error(x: np.ndarray, k: int, n_restarts: int = 8) -> float:
    errors = []
    for seed in range(n_restarts):
        centroids = np.random.default_rng(seed).choice(x, k, replace=False)
        for _ in range(40):
            labels = distances(centroids, x).argmin(axis=0)
            centroids = np.array(
                [x[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        errors.append((distances(centroids, x).min(axis=0) ** 2).sum())
    return min(errors)


def dbscan(
    x: np.ndarray, radius: float, min_neighbours: int
) -> tuple[list[int], list[bool]]:
    neighbours = [
        np.flatnonzero(((x - point) ** 2).sum(axis=1) <= radius * radius) for point in x
    ]
    is_core = np.array([len(indices) >= min_neighbours for indices in neighbours])
    labels = np.full(len(x), -1)
    for start in np.flatnonzero(is_core):
        stack = [start] if labels[start] < 0 else []
        label = labels.max() + 1
        while stack:
            reachable = neighbours[stack.pop()]
            reachable = reachable[labels[reachable] < 0]
            labels[reachable] = label
            stack += reachable[is_core[reachable]].tolist()
    return labels.tolist(), is_core.tolist()


def ward_labels(
    x: np.ndarray, threshold: float = math.inf, n_clusters: int = 1
) -> list[int]:
    """Run agglomerative clustering with Ward linkage, numbering clusters in order of first appearance."""
    centroids = x.astype(float)
    sizes = np.ones(len(x))
    labels = np.arange(len(x))
    nn_indices = np.zeros(len(x), int)
    nn_dists = np.zeros(len(x))

    def update_nearest_neighbour(i: int) -> None:
        dists = np.sqrt(2 * sizes * sizes[i] / (sizes + sizes[i])) * np.linalg.norm(
            centroids - centroids[i], axis=1
        )
        dists[(sizes == 0) | (np.arange(len(x)) == i)] = np.inf
        nn_indices[i], nn_dists[i] = dists.argmin(), dists.min()

    for i in range(len(x)):
        update_nearest_neighbour(i)
    while (sizes > 0).sum() > n_clusters and nn_dists.min() < threshold:
        dst, src = sorted([nn_dists.argmin(), nn_indices[nn_dists.argmin()]])
        centroids[dst] = np.average(
            centroids[[dst, src]], axis=0, weights=sizes[[dst, src]]
        )
        sizes[dst], sizes[src], nn_dists[src], labels[labels == src] = (
            sizes[dst] + sizes[src],
            0,
            np.inf,
            dst,
        )
        for i in {dst, *np.flatnonzero(np.isin(nn_indices, [dst, src]) & (sizes > 0))}:
            update_nearest_neighbour(i)
    return np.unique(labels, return_inverse=True)[1].tolist()


def assert_good_ward_clusters(x: np.ndarray, labels, threshold: float) -> None:
    """Assert that clusters are at least ``threshold`` apart and cost at most 15% more than exact Ward clustering."""

    def compute_cost(ids: np.ndarray) -> float:
        return sum(
            x[ids == label].var(axis=0).sum() * (ids == label).sum() + threshold**2 / 2
            for label in set(ids)
        )

    labels = np.array(labels)
    assert list(dict.fromkeys(labels)) == list(range(labels.max() + 1))
    sizes = np.bincount(labels)
    centroids = np.array(
        [x[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    ward_dists = np.sqrt(
        2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    ) * distances(centroids, centroids)
    assert (ward_dists[np.triu_indices(len(sizes), 1)] >= threshold).all()
    assert compute_cost(labels) <= 1.15 * compute_cost(
        np.array(ward_labels(x, threshold))
    )


def lstm_forward(
    sequence: np.ndarray, kernel, recurrent_kernel, bias, hidden, cell
) -> tuple[list, np.ndarray]:
    """Run an LSTM layer over one sequence and return its outputs and final cell state."""
    outputs = []
    for x_t in sequence:
        i, f, g, o = np.split(x_t @ kernel + hidden @ recurrent_kernel + bias[0], 4)
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        hidden = sigmoid(o) * np.tanh(cell)
        outputs.append(hidden)
    return outputs, cell


def convolve_and_pool(
    image: np.ndarray, filters: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    offsets = range(len(image) - 2)
    conv = np.maximum(
        [
            [image[r : r + 3, c : c + 3].ravel() @ filters + bias[0] for c in offsets]
            for r in offsets
        ],
        0,
    )
    pool_offsets = range(0, len(conv) - 1, 2)
    return np.array(
        [
            [conv[r : r + 2, c : c + 2].max(axis=(0, 1)) for c in pool_offsets]
            for r in pool_offsets
        ]
    )


def best_first_tree_score(
    x, gradients, weights, l2: float, max_leaves: float, max_depth: float, min_leaf: int
) -> float:
    """Return the sum of G^2 / (W + l2) over the leaves of a tree grown best-first with exhaustive split search."""
    splits = np.array(
        [values <= threshold for values in x.T for threshold in np.unique(values)[:-1]]
    )

    def score_leaf(mask: np.ndarray):
        return (mask @ gradients) ** 2 / np.maximum(mask @ weights + l2, 1e-12)

    def find_best_split(mask: np.ndarray, depth: int) -> tuple:
        left, right = splits & mask, ~splits & mask
        is_valid = (np.minimum(left.sum(axis=1), right.sum(axis=1)) >= min_leaf) & (
            depth < max_depth
        )
        gains = np.where(
            is_valid, score_leaf(left) + score_leaf(right) - score_leaf(mask), 0
        )
        return gains.max(), mask, left[gains.argmax()], depth

    leaves = [find_best_split(np.ones(len(x), bool), 0)]
    while len(leaves) < max_leaves and leaves[-1][0] > 1e-9:
        _, mask, left, depth = leaves.pop()
        leaves += [
            find_best_split(left, depth + 1),
            find_best_split(mask & ~left, depth + 1),
        ]
        leaves.sort(key=lambda leaf: leaf[0])
    return sum(score_leaf(mask) for _, mask, *_ in leaves)


def least_absolute_error(
    x: np.ndarray, y: np.ndarray, max_depth: int, min_leaf: int
) -> float:
    """Return the total absolute error of a tree that predicts leaf medians, grown with exhaustive split search."""

    def compute_prefix_errors(values: list[float]) -> np.ndarray:
        lower = []
        upper = []
        sum_diff = 0.0
        prefix_errors = []
        for value in values:
            lower_max = -heapq.heappushpop(lower, -value)
            heapq.heappush(upper, lower_max)
            sum_diff += 2 * lower_max - value
            if len(upper) > len(lower):
                sum_diff -= 2 * upper[0]
                heapq.heappush(lower, -heapq.heappop(upper))
            prefix_errors.append(sum_diff - lower[0] * (len(lower) - len(upper)))
        return np.array(prefix_errors)

    best_error, left_mask = abs(y - np.median(y)).sum(), None
    for values in x.T if max_depth else []:
        order = np.argsort(values)
        errors = (
            compute_prefix_errors(y[order].tolist())[:-1]
            + compute_prefix_errors(y[order[::-1]].tolist())[-2::-1]
        )
        n_left = np.arange(1, len(y))
        errors[
            (np.diff(values[order]) == 0)
            | (np.minimum(n_left, len(y) - n_left) < min_leaf)
        ] = np.inf
        if errors.min() < best_error:
            best_error, left_mask = (
                errors.min(),
                values <= values[order[errors.argmin()]],
            )
    if left_mask is None:
        return best_error
    return sum(
        least_absolute_error(x[mask], y[mask], max_depth - 1, min_leaf)
        for mask in (left_mask, ~left_mask)
    )


def best_first_rules(
    x: np.ndarray, y: np.ndarray, max_leaves: int, max_depth: int
) -> dict[str, tuple[int, float]]:
    """Return each split's feature and threshold in a best-first squared-error tree, evaluating every midpoint."""

    def find_candidate_splits(node: str, rows: np.ndarray) -> list[tuple]:
        splits = []
        for feature in range(x.shape[1] if len(node) <= max_depth else 0):
            order = rows[x[rows, feature].argsort()]
            values, n_left = x[order, feature], np.arange(1, len(rows))
            gains = (
                (y[order] - y[rows].mean()).cumsum()[:-1] ** 2
                * len(rows)
                / n_left
                / (len(rows) - n_left)
            )
            gains[values[1:] == values[:-1]] = 0
            near_best = np.flatnonzero(
                (gains > 0) & (gains >= 0.999 * gains.max(initial=0))
            )
            splits += [
                (gains[i], node, feature, (values[i] + values[i + 1]) / 2, rows)
                for i in near_best
            ]
        return splits

    rules, candidates = {}, find_candidate_splits("T", np.arange(len(y)))
    while candidates and len(rules) + 1 < max_leaves:
        best_gain = max(candidate[0] for candidate in candidates)
        _, node, feature, threshold, rows = min(
            (c for c in candidates if c[0] >= best_gain * (1 - 1e-9)),
            key=lambda c: c[1:4],
        )
        rules[node], right_mask = (feature, threshold), x[rows, feature] > threshold
        candidates = [candidate for candidate in candidates if candidate[1] != node]
        candidates += find_candidate_splits(
            f"{node}L", rows[~right_mask]
        ) + find_candidate_splits(f"{node}R", rows[right_mask])
    return rules


def knn_mutual_information(
    pdf: pd.DataFrame, feature: str, target: str, k: int = 3
) -> dict[str, float]:
    """Estimate continuous- and discrete-target mutual information over all row pairs, seeding jitter by column name and index."""

    def compute_pairwise_distances(name: str) -> np.ndarray:
        x = pdf[name].to_numpy(float)
        hashes = np.array(
            [
                int(hashlib.md5(f"{name}:{key}".encode()).hexdigest()[:8], 16)
                for key in pdf.index
            ]
        )
        x = ((x - x.mean()) / x.std() if np.ptp(x) else 0) + 1e-6 * hashes / 2**32
        return abs(x[:, None] - x)

    dist_x = compute_pairwise_distances(feature)
    dist_y = compute_pairwise_distances(target)
    labels = pdf[target].to_numpy()
    radii = np.partition(np.maximum(dist_x, dist_y), k)[:, [k]]
    continuous_mi = (
        _mean_digamma(len(pdf))
        + _mean_digamma(k)
        - _mean_digamma((dist_x < radii).sum(1))
        - _mean_digamma((dist_y < radii).sum(1))
    )
    same_class = labels[:, None] == labels
    class_sizes = same_class.sum(axis=1)
    is_valid = class_sizes > 1
    ks = np.minimum(k, class_sizes - 1)
    radii = np.take_along_axis(
        np.partition(np.where(same_class, dist_x, np.inf), range(k + 1)),
        ks[:, None],
        axis=1,
    )
    n_neighbours = ((dist_x < radii) & is_valid).sum(axis=1)
    discrete_mi = (
        _mean_digamma(is_valid.sum())
        + _mean_digamma(ks[is_valid])
        - _mean_digamma(class_sizes[is_valid])
        - _mean_digamma(n_neighbours[is_valid])
    )
    return {"value": max(continuous_mi, 0), "class": max(discrete_mi, 0)}
