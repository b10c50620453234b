"""Hub plans when some hubs may not serve some destinations."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from demandflow.operators import network as N
from demandflow.operators.transport import can_serve, solve_transport

INF = float("inf")


def cheapest(costs: dict, demand: dict, capacity: int, hubs: tuple) -> float | None:
    """Whole units of demand tried on every hub that may serve them."""
    units = [d for d, n in demand.items() for _ in range(n)]
    plans = [sum(costs[h, d] for h, d in zip(choice, units, strict=True)) for choice in itertools.product(hubs, repeat=len(units))
             if all(choice.count(h) <= capacity for h in hubs) and all(costs[h, d] < INF for h, d in zip(choice, units, strict=True))]
    return min(plans, default=None)


def random_case(rng):
    costs = {(h, d): INF if rng.random() < 0.5 else float(rng.randint(1, 400)) for h in "ABCDE" for d in "xyz"}
    return costs, {d: rng.randint(0, 2) for d in "xyz"}, rng.randint(1, 3)


def test_feasibility_and_cost_equal_trying_every_assignment():
    rng = random.Random(5)
    for _ in range(300):
        costs, demand, capacity = random_case(rng)
        hubs = tuple(rng.sample("ABCDE", rng.randint(1, 3)))
        best = cheapest(costs, demand, capacity, hubs)
        matrix, d = np.array([[costs[h, x] for x in "xyz"] for h in hubs]), np.array([demand[x] for x in "xyz"], float)
        assert can_serve(matrix, d, capacity) == (best is not None)
        cost, _ = solve_transport(matrix, d, capacity)
        assert cost == (None if best is None else pytest.approx(best))


@pytest.mark.parametrize("seed", [16, 39])
def test_plans_equal_trying_every_set(spark, seed):
    """Months of random cases; some have no plan although all hubs together hold enough."""
    rng, rows, needs, caps, want = random.Random(seed), [], [], [], {}
    costs, _, _ = random_case(rng)
    rows = [(h, d, c) for (h, d), c in costs.items()]
    for month in range(1, 25):
        _, demand, capacity = random_case(rng)
        demand["x"] = max(demand["x"], 1)
        needs += [(month, d, float(n)) for d, n in demand.items() if n]
        caps.append((month, float(sum(demand.values())), float(capacity)))
        plans = []
        for n in range(1, 3):
            for hubs in itertools.combinations("ABCDE", n):
                cost = cheapest(costs, demand, capacity, hubs)
                plans += [] if cost is None else [(round(cost + 100.0 * n, 6), n, list(hubs))]
        want[month] = min(plans, default=None)
    assert any(p is None and t <= 2 * c for p, (_, t, c) in zip(want.values(), caps, strict=True))
    assert any(want.values())
    got = N.locate_facilities(
        spark.createDataFrame(needs, "month_idx int, destination string, demand double"),
        spark.createDataFrame(rows, "facility string, destination string, unit_cost double"),
        spark.createDataFrame(caps, "month_idx int, total_demand double, capacity double"), k=2, fixed_cost=100.0)[0].collect()
    assert len(got) == len(want)
    for r in got:
        plan = None if r.status == "Infeasible" else (round(r.total_cost, 6), r.n_hubs, r.opened_hubs)
        assert plan == want[r.month_idx]


def test_pairs_served_in_time(spark):
    costs = spark.createDataFrame([(h, "x", 2.0) for h in "ABCD"], "facility string, destination string, unit_cost double")
    lines = [("A", "x", 3.0, 9.0), ("A", "x", 40.0, 1.0), ("B", "x", 25.0, 8.9), ("B", "x", 25.1, 1.1), ("C", "x", 25.0, 1.0)]
    lines = spark.createDataFrame(lines, "origin string, destination string, lead_days double, volume double")
    out = {r.facility: r.unit_cost for r in N.within_service(costs, lines, 25.0).collect()}
    assert out == {"A": 2.0, "B": INF, "C": 2.0, "D": INF}
