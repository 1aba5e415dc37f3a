"""Straightforward single-machine versions of the algorithms, used only to check the Spark jobs."""

from __future__ import annotations

import math
import re

import numpy as np

TOKEN = re.compile(r"[^\W]+", re.UNICODE)


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """Textbook MurmurHash3 x86 32-bit, written byte by byte."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    rounded = n - (n % 4)
    for i in range(0, rounded, 4):
        k = data[i] | (data[i + 1] << 8) | (data[i + 2] << 16) | (data[i + 3] << 24)
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = n & 3
    if tail == 3:
        k ^= data[rounded + 2] << 16
    if tail >= 2:
        k ^= data[rounded + 1] << 8
    if tail >= 1:
        k ^= data[rounded]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def tokens(text):
    if text is None:
        return []
    return TOKEN.findall(text)


def hashed_vector(terms, n=256):
    v = np.zeros(n)
    for t in terms:
        if len(t) < 2:
            continue
        h = murmur3_32(t.encode("utf-8"))
        v[abs(h) % n] += 1 if h >= 0 else -1
    norm = math.sqrt(float(v @ v))
    return v / norm if norm > 0 else v


def nb_scores(train_x, train_y, test_x, alpha=1.0, fit_prior=True):
    """Bernoulli Naive Bayes log-odds (spam minus ham) with features on when x > 0."""
    on = (np.asarray(train_x) > 0).astype(float)
    y = np.asarray(train_y)
    out = []
    logp = {}
    for c in (0, 1):
        n_c = (y == c).sum()
        p = (on[y == c].sum(axis=0) + alpha) / (n_c + 2 * alpha)
        prior = n_c / len(y) if fit_prior else 0.5
        logp[c] = (np.log(prior), np.log(p), np.log(1 - p))
    for x in np.asarray(test_x):
        s = x > 0
        sc = {c: lp[0] + lp[2].sum() + (lp[1][s] - lp[2][s]).sum() for c, lp in logp.items()}
        out.append(sc[1] - sc[0])
    return np.array(out)


def sgd_hinge(xs, ys, alpha=1e-4, t0=1000.0, loss="hinge", eta0=None, pa=False, c=1.0):
    """Row-by-row linear learner: hinge/perceptron SGD with L2, or PA-I; intercept steps damped by 0.01."""
    w = np.zeros(len(xs[0]))
    b = 0.0
    t = 0
    for x, lab in zip(xs, ys):
        y = 1.0 if lab == 1 else -1.0
        m = y * (w @ x + b)
        if pa:
            sq = x @ x
            if sq > 0:
                tau = min(c, max(0.0, 1 - m) / sq)
                w = w + tau * y * x
                b += 0.01 * tau * y
            continue
        t += 1
        eta = eta0 if eta0 is not None else 1.0 / (alpha * (t0 + t - 1))
        w = w * (1 - eta * alpha)
        if m <= (1.0 if loss == "hinge" else 0.0):
            w = w + eta * y * x
            b += 0.01 * eta * y
    return w, b


def lloyd(x, ids, k, max_rounds=50):
    x = np.asarray(x, dtype=float)
    order = np.argsort(ids, kind="stable")
    x, ids = x[order], np.asarray(ids)[order]
    seeds = [x[0]]
    while len(seeds) < k:
        d = ((x[:, None, :] - np.array(seeds)[None]) ** 2).sum(2).min(1)
        best = max(range(len(x)), key=lambda i: (d[i], -ids[i]))
        seeds.append(x[best])
    c = np.array(seeds)
    prev = None
    for _ in range(max_rounds):
        a = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        if prev is not None and (a == prev).all():
            break
        for j in range(k):
            if (a == j).any():
                c[j] = x[a == j].mean(0)
        prev = a
    a = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
    return dict(zip(ids.tolist(), a.tolist()))


def minibatch_kmeans(x, batch_ids, seeds):
    """One pass in order: after each batch, the centres and the clusters of all rows so far."""
    centers, n, assigned, out = np.array(seeds, dtype=float), np.zeros(len(seeds)), np.zeros(0, int), {}
    for b in sorted(set(batch_ids.tolist())):
        part = x[batch_ids == b]
        d = ((part[:, None] - centers) ** 2).sum(axis=2)
        mine = np.argmax(d <= d.min(axis=1, keepdims=True) + 1e-9, axis=1)
        for j in range(len(centers)):
            m = (mine == j).sum()
            if m:
                centers[j] = (n[j] * centers[j] + part[mine == j].sum(axis=0)) / (n[j] + m)
                n[j] += m
        assigned = np.concatenate([assigned, mine])
        out[b] = centers.copy(), assigned
    return out
