"""Exact capacitated transportation for a handful of open hubs, and its Lagrangian bound.

These are per-task numeric kernels: Spark distributes candidate hub sets
across tasks (``mapInPandas``) and each call solves one small problem of
``h <= k`` hubs by ``m`` destinations, where ``m`` is bounded by the number
of regions.
"""

from __future__ import annotations

import numpy as np

_INF = float("inf")


def solve_transport(cost: np.ndarray, demand: np.ndarray, capacity: float, tol: float = 1e-9):
    """Cheapest flows ``x`` (hubs x destinations) meeting ``demand`` with at most ``capacity`` per hub.

    Successive shortest augmenting paths: each path starts at a hub with spare
    capacity and may re-route earlier flow through other hubs (reverse edges),
    so the result is optimal for the linear program. A pair of infinite cost is never used. Returns ``(cost, flows)``
    or ``(None, None)`` when the hubs cannot meet all demand.
    """
    cost = np.asarray(cost, dtype=float)
    demand = np.asarray(demand, dtype=float)
    h, m = cost.shape
    total = float(demand.sum())
    scale = max(total, 1.0)
    eps = tol * scale
    if h * capacity < total - eps:
        return None, None
    x = np.zeros((h, m))
    used = np.zeros(h)
    rem = demand.copy()
    rem[rem < 0] = 0.0
    for _ in range(4 * (m + h) * (h + 1) + 10):
        if rem.max(initial=0.0) <= eps:
            break
        # Bellman-Ford over the bipartite residual graph. Labels change only on a
        # strict improvement, so predecessor links never form a zero-cost cycle.
        dist_h = np.where(used < capacity - eps, 0.0, _INF)
        pred_h = np.full(h, -1)
        dist_d = np.full(m, _INF)
        pred_d = np.full(m, -1)
        for _round in range(2 * h + 2):
            cand = dist_h[:, None] + cost
            i_best = np.argmin(cand, axis=0)
            v = cand[i_best, np.arange(m)]
            imp_d = v < dist_d - 1e-12
            dist_d = np.where(imp_d, v, dist_d)
            pred_d = np.where(imp_d, i_best, pred_d)
            back = np.where(x > eps, dist_d[None, :] - np.where(x > eps, cost, 0.0), _INF)
            j_best = np.argmin(back, axis=1)
            b = back[np.arange(h), j_best]
            imp_h = b < dist_h - 1e-12
            dist_h = np.where(imp_h, b, dist_h)
            pred_h = np.where(imp_h, j_best, pred_h)
            if not imp_d.any() and not imp_h.any():
                break
        open_d = np.where(rem > eps, dist_d, _INF)
        j = int(np.argmin(open_d))
        if not np.isfinite(open_d[j]):
            return None, None
        # Trace the path back to the hub whose spare capacity feeds it.
        path = []
        dest, hub = j, int(pred_d[j])
        delta = rem[j]
        for _hop in range(h + 1):
            path.append((hub, dest, +1))
            if pred_h[hub] < 0:
                break
            prev_dest = int(pred_h[hub])
            delta = min(delta, x[hub, prev_dest])
            path.append((hub, prev_dest, -1))
            hub, dest = int(pred_d[prev_dest]), prev_dest
        else:
            raise RuntimeError("augmenting path did not reach a hub with spare capacity")
        delta = min(delta, capacity - used[hub])
        if delta <= 0:
            raise RuntimeError("augmenting path carries no flow")
        for (i, jj, sgn) in path:
            x[i, jj] += sgn * delta
        used[hub] += delta
        rem[j] -= delta
    if rem.max(initial=0.0) > eps:
        raise RuntimeError("transport did not converge")
    x[np.abs(x) < eps] = 0.0
    return float((np.where(x > 0, cost, 0.0) * x).sum()), x


def can_serve(cost: np.ndarray, demand: np.ndarray, capacity: float, tol: float = 1e-9) -> bool:
    """Whether hubs (rows of ``cost``) can meet ``demand`` if a pair of infinite cost may not be used.

    They can unless some of them must serve more than they hold: the destinations that no other hub reaches.
    """
    h = len(cost)
    reach = np.isfinite(cost).T @ (1 << np.arange(h))  # by destination: the hubs that reach it, as bits
    load = np.bincount(reach, weights=demand, minlength=1 << h)
    some = np.arange(1 << h)
    return all(load[some & ~s == 0].sum() <= s.bit_count() * capacity + tol * max(demand.sum(), 1.0) for s in range(1 << h))


def lagrangian_bound(cost: np.ndarray, demand: np.ndarray, capacity: float, w: np.ndarray) -> float:
    """``sum_j d_j min_i (C_ij + w_i) - S sum_i w_i``: a lower bound on the transport cost for any ``w >= 0``."""
    return float((demand * (cost + w[:, None]).min(axis=0)).sum() - capacity * w.sum())


def improve_bound(cost: np.ndarray, demand: np.ndarray, capacity: float, target: float | None = None,
                  iterations: int = 60) -> float:
    """Best Lagrangian bound found by projected subgradient steps on the hub prices ``w``.

    With a ``target`` (a known feasible cost) steps follow Polyak's rule; the
    value never exceeds the set's optimal transport cost.
    """
    h, m = cost.shape
    w = np.zeros(h)
    best = lagrangian_bound(cost, demand, capacity, w)
    step0 = float(np.abs(cost).max(initial=1.0))
    for it in range(iterations):
        assign = np.argmin(cost + w[:, None], axis=0)
        load = np.bincount(assign, weights=demand, minlength=h)
        g = load - capacity
        g = np.where((w <= 0) & (g < 0), 0.0, g)
        norm = float((g * g).sum())
        if norm <= 1e-18:
            break
        val = lagrangian_bound(cost, demand, capacity, w)
        best = max(best, val)
        if target is not None and target > val:
            step = (target - val) / norm
        else:
            step = step0 / (1 + it) / np.sqrt(norm)
        w = np.maximum(0.0, w + step * g)
    return max(best, lagrangian_bound(cost, demand, capacity, w))


def improve_bounds_batch(cost: np.ndarray, demand: np.ndarray, capacity: np.ndarray, target: np.ndarray | None = None,
                         iterations: int = 60) -> np.ndarray:
    """``improve_bound`` for a batch of sets at once: ``cost`` is (sets, hubs, destinations).

    ``demand`` is (sets, destinations), ``capacity`` and ``target`` are per set.
    All sets take their subgradient steps together as array operations.
    """
    b, h, m = cost.shape
    w = np.zeros((b, h))

    def value(w):
        return (demand * (cost + w[:, :, None]).min(axis=1)).sum(axis=1) - capacity * w.sum(axis=1)

    best = value(w)
    step0 = np.abs(cost).reshape(b, -1).max(axis=1)
    step0 = np.where(step0 > 0, step0, 1.0)
    for it in range(iterations):
        assign = np.argmin(cost + w[:, :, None], axis=1)
        slot = assign + h * np.arange(b)[:, None]
        load = np.bincount(slot.ravel(), weights=demand.ravel(), minlength=b * h).reshape(b, h)
        g = load - capacity[:, None]
        g = np.where((w <= 0) & (g < 0), 0.0, g)
        norm = (g * g).sum(axis=1)
        val = value(w)
        best = np.maximum(best, val)
        active = norm > 1e-18
        if not active.any():
            break
        if target is not None:
            step = np.where(target > val, (target - val) / np.where(active, norm, 1.0), step0 / (1 + it) / np.sqrt(np.where(active, norm, 1.0)))
        else:
            step = step0 / (1 + it) / np.sqrt(np.where(active, norm, 1.0))
        step = np.where(active, step, 0.0)
        w = np.maximum(0.0, w + step[:, None] * g)
    return np.maximum(best, value(w))
