"""Isolation trees and their Shapley explanations, as small NumPy helpers.

These functions run inside Spark tasks (``applyInPandas`` to grow one tree from
its 256-row sample, ``mapInPandas`` to score or explain an Arrow batch against
the broadcast forest).  Trees follow Liu, Ting and Zhou (ICDM 2008): a random
feature among those not constant in the node, a uniform split between its
minimum and maximum, growth until one row is left or the depth limit
ceil(log2(sample size)) is reached.  A point's path length is the depth of its
leaf plus c(leaf size), the average path length of an unsuccessful search in a
binary search tree of that size.

Each split node also records the range of its split feature over the node's
training sample (``lo``, ``hi``), which the saved node table keeps for inspection.

Explanations are path-dependent TreeSHAP (Lundberg, Erion and Lee 2018,
Algorithm 2) of the path length, evaluated for a whole batch at once: the tree
walk is shared by all rows and only the one-fractions differ per row.
"""

from __future__ import annotations

import math

import numpy as np

EULER_GAMMA = 0.5772156649015329
NODE_FIELDS = ["node", "feature", "threshold", "left", "right", "size", "depth", "lo", "hi"]
FLOAT_FIELDS = {"threshold", "lo", "hi"}


def c_factor(n) -> np.ndarray:
    """Average path length of an unsuccessful search among n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one isolation tree on the rows of X; nodes are numbered in pre-order."""
    cols: dict[str, list] = {k: [] for k in NODE_FIELDS}

    def grow(idx: np.ndarray, depth: int) -> int:
        nid = len(cols["node"])
        for k, v in zip(NODE_FIELDS, (nid, -1, 0.0, -1, -1, len(idx), depth, 0.0, 0.0)):
            cols[k].append(v)
        if depth >= max_depth or len(idx) <= 1:
            return nid
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            return nid
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= t
        cols["feature"][nid], cols["threshold"][nid] = f, t
        cols["lo"][nid], cols["hi"][nid] = float(lo[f]), float(hi[f])
        cols["left"][nid] = grow(idx[go_left], depth + 1)
        cols["right"][nid] = grow(idx[~go_left], depth + 1)
        return nid

    grow(np.arange(len(X)), 0)
    return {k: np.asarray(v) for k, v in cols.items()}


def leaf_values(tree: dict[str, np.ndarray]) -> np.ndarray:
    return tree["depth"].astype(float) + c_factor(tree["size"])


def path_lengths(tree: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    """Path length of every row of X in one tree."""
    rows = np.arange(len(X))
    node = np.zeros(len(X), dtype=np.int64)
    feature, threshold, left, right = tree["feature"], tree["threshold"], tree["left"], tree["right"]
    for _ in range(len(feature)):
        f = feature[node]
        internal = f >= 0
        if not internal.any():
            break
        go_left = X[rows, np.where(internal, f, 0)] <= threshold[node]
        node = np.where(internal, np.where(go_left, left[node], right[node]), node)
    return leaf_values(tree)[node]


def mean_path_length(forest: list[dict[str, np.ndarray]], X: np.ndarray) -> np.ndarray:
    return np.mean([path_lengths(t, X) for t in forest], axis=0)


def anomaly_score(mean_path: np.ndarray, sample_size: int) -> np.ndarray:
    """s = 2 ** (-E[h] / c(sample size)); near 1 for anomalies, below 0.5 for normal rows."""
    return np.power(2.0, -mean_path / float(c_factor([sample_size])[0]))


def expected_value(tree: dict[str, np.ndarray]) -> float:
    """Cover-weighted mean leaf value: the tree's output with no feature known."""
    leaves = tree["feature"] < 0
    return float(np.sum(tree["size"][leaves] * leaf_values(tree)[leaves]) / tree["size"][0])


def tree_shap(tree: dict[str, np.ndarray], X: np.ndarray, n_features: int) -> np.ndarray:
    """Path-dependent TreeSHAP values (rows x features) of one tree's path length."""
    R = len(X)
    phi = np.zeros((R, n_features))
    feature, threshold, left, right, size = (tree["feature"], tree["threshold"], tree["left"], tree["right"],
                                             tree["size"].astype(float))
    values = leaf_values(tree)

    # A path element is [feature, zero_fraction (scalar), one_fraction (R,), weight (R,)].
    def extend(m, pz, po, pi):
        l_ = len(m)
        m = [[e[0], e[1], e[2], e[3].copy()] for e in m]
        m.append([pi, pz, po, np.ones(R) if l_ == 0 else np.zeros(R)])
        for i in range(l_ - 1, -1, -1):
            m[i + 1][3] = m[i + 1][3] + po * m[i][3] * ((i + 1) / (l_ + 1))
            m[i][3] = pz * m[i][3] * ((l_ - i) / (l_ + 1))
        return m

    def unwind(m, i):
        n_el = len(m)
        o_i, z_i = m[i][2], m[i][1]
        nz = o_i != 0
        safe_o = np.where(nz, o_i, 1.0)
        carry = m[n_el - 1][3].copy()
        out = [[e[0], e[1], e[2], e[3].copy()] for e in m[:n_el - 1]]
        for j in range(n_el - 2, -1, -1):
            t = out[j][3]
            w_one = carry * n_el / ((j + 1) * safe_o)
            w_zero = (t * n_el) / (z_i * (n_el - (j + 1))) if z_i != 0 else np.zeros(R)
            carry = np.where(nz, t - w_one * z_i * ((n_el - (j + 1)) / n_el), carry)
            out[j][3] = np.where(nz, w_one, w_zero)
        for j in range(i, n_el - 1):
            out[j][0], out[j][1], out[j][2] = m[j + 1][0], m[j + 1][1], m[j + 1][2]
        return out

    def recurse(j, m, pz, po, pi):
        m = extend(m, pz, po, pi)
        if feature[j] < 0:
            for i in range(1, len(m)):
                w = sum(e[3] for e in unwind(m, i))
                phi[:, m[i][0]] += w * (m[i][2] - m[i][1]) * values[j]
            return
        f = int(feature[j])
        goes_left = (X[:, f] <= threshold[j]).astype(float)
        iz, io = 1.0, np.ones(R)
        k = next((idx for idx in range(1, len(m)) if m[idx][0] == f), None)
        if k is not None:
            iz, io = m[k][1], m[k][2]
            m = unwind(m, k)
        lft, rgt = int(left[j]), int(right[j])
        recurse(lft, m, iz * size[lft] / size[j], io * goes_left, f)
        recurse(rgt, m, iz * size[rgt] / size[j], io * (1.0 - goes_left), f)

    recurse(0, [], 1.0, np.ones(R), -1)
    return phi


def forest_shap(forest: list[dict[str, np.ndarray]], X: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Shapley values of the forest's mean path length and its base value."""
    phi = np.mean([tree_shap(t, X, n_features) for t in forest], axis=0)
    base = float(np.mean([expected_value(t) for t in forest]))
    return phi, base


def brute_force_shap(tree: dict[str, np.ndarray], x: np.ndarray, n_features: int) -> np.ndarray:
    """Exact Shapley values of the path-dependent conditional expectation (for checking)."""
    values = leaf_values(tree)

    def cond(S: frozenset) -> float:
        def rec(j):
            f = tree["feature"][j]
            if f < 0:
                return values[j]
            lft, rgt = tree["left"][j], tree["right"][j]
            if f in S:
                return rec(lft if x[f] <= tree["threshold"][j] else rgt)
            return (tree["size"][lft] * rec(lft) + tree["size"][rgt] * rec(rgt)) / tree["size"][j]
        return rec(0)

    from itertools import combinations
    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [f for f in feats if f != i]
        for r in range(len(others) + 1):
            weight = math.factorial(r) * math.factorial(n_features - r - 1) / math.factorial(n_features)
            for S in combinations(others, r):
                s = frozenset(S)
                phi[i] += weight * (cond(s | {i}) - cond(s))
    return phi
