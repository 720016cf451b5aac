"""Brute-force Shapley values: enumerate all coalitions of a tree ensemble."""

import math

import numpy as np


def coalition_values(trees, X, nfeat):
    """v(S) for every coalition mask: cover-weighted tree expectations."""
    V = np.zeros((X.shape[0], 1 << nfeat))
    for w, root, arr in trees:
        left, right, feat, thr, val, cnt = (arr[:, 0].astype(int), arr[:, 1].astype(int), arr[:, 2].astype(int),
                                            arr[:, 3], arr[:, 4], arr[:, 5])

        def ev(node, mask):
            if left[node] < 0:
                return np.full(X.shape[0], val[node])
            lo, hi = ev(left[node], mask), ev(right[node], mask)
            f = feat[node]
            if (mask >> f) & 1:
                return np.where(X[:, f] <= thr[node], lo, hi)
            cl, cr = cnt[left[node]], cnt[right[node]]
            return (cl * lo + cr * hi) / (cl + cr)

        for mask in range(1 << nfeat):
            V[:, mask] += w * ev(root, mask)
    return V


def shapley(trees, X, nfeat):
    V = coalition_values(trees, X, nfeat)
    phi = np.zeros((X.shape[0], nfeat))
    for i in range(nfeat):
        for mask in range(1 << nfeat):
            if mask & (1 << i):
                continue
            s = bin(mask).count("1")
            w = math.factorial(s) * math.factorial(nfeat - s - 1) / math.factorial(nfeat)
            phi[:, i] += w * (V[:, mask | (1 << i)] - V[:, mask])
    return phi, V[0, 0]
