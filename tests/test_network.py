"""Capacity-limited facility location on the hand-worked case and on random small cases."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandflow.operators import network as N
from demandflow.operators.transport import improve_bound, solve_transport

COSTS = {"A": [1.0, 2.0, 6.0], "B": [5.0, 1.0, 4.0], "C": [7.0, 6.0, 1.0]}
DEMAND = [4.0, 3.0, 2.0]
DESTS = ["d1", "d2", "d3"]


def inputs(spark, capacity, costs=COSTS, demand=DEMAND, dests=DESTS, months=(1,)):
    c = spark.createDataFrame([(f, d, float(v)) for f, vs in costs.items() for d, v in zip(dests, vs)],
                              "facility string, destination string, unit_cost double")
    dm = spark.createDataFrame([(m, d, float(v)) for m in months for d, v in zip(dests, demand)],
                               "month_idx int, destination string, demand double")
    cap = spark.createDataFrame([(m, float(sum(demand)), float(capacity)) for m in months],
                                "month_idx int, total_demand double, capacity double")
    return dm, c, cap


@pytest.mark.parametrize("capacity,hubs,total", [(100.0, ["A"], 32.0), (5.0, ["A", "B"], 35.0)])
def test_hand_case(spark, capacity, hubs, total):
    dm, c, cap = inputs(spark, capacity)
    plans, flows, history = N.locate_facilities(dm, c, cap, k=2, fixed_cost=10.0)
    p = plans.first()
    assert p.status == "Optimal" and p.opened_hubs == hubs and abs(p.total_cost - total) < 1e-9
    fl = flows.collect()
    assert all(r.hub in hubs for r in fl)
    for j, d in enumerate(DESTS):
        assert abs(sum(r.flow for r in fl if r.destination == d) - DEMAND[j]) < 1e-9
    for h in hubs:
        assert sum(r.flow for r in fl if r.hub == h) <= capacity + 1e-9
    assert abs(sum(r.flow * COSTS[r.hub][DESTS.index(r.destination)] for r in fl) - p.transport_cost) < 1e-9
    rounds = sorted((r["round"], r.lower_bound, r.upper_bound) for r in history.collect())
    assert rounds[-1][1] == rounds[-1][2] == p.total_cost and all(lo <= up + 1e-9 for _, lo, up in rounds)


def test_two_hub_split_matches_transport(spark):
    dm, c, cap = inputs(spark, 5.0)
    got = {(r.hub_a, r.hub_b): r for r in N.two_hub_allocation(c, dm, cap, fixed_cost=10.0).collect()}
    assert abs(got[("A", "C")].transport_cost - 20.0) < 1e-9 and abs(got[("A", "B")].total_cost - 35.0) < 1e-9
    for (a, b), r in got.items():
        want, _ = solve_transport(np.array([COSTS[a], COSTS[b]]), np.array(DEMAND), 5.0)
        assert abs(r.transport_cost - want) < 1e-9


def test_bounds_never_exceed_plan_cost(spark):
    dm, c, cap = inputs(spark, 5.0)
    months = N.month_vectors(dm, c, cap)
    b = N.set_bounds(N.candidate_sets(N.facility_vectors(c), 2), months, 10.0).collect()
    for r in b:
        cost, _ = solve_transport(np.array([COSTS[h] for h in r.hubs]), np.array(DEMAND), 5.0)
        assert r.bound <= cost + 10.0 * len(r.hubs) + 1e-9
    assert {tuple(r.hubs) for r in b} == {("A", "B"), ("A", "C"), ("B", "C")}


def test_capacity_sizing(spark):
    d = spark.createDataFrame([(1, "x", 10.0), (2, "x", 0.0), (3, "x", 40.0)], "month_idx int, destination string, demand double")
    got = {r.month_idx: r.capacity for r in N.hub_capacity(d).collect()}
    assert got == {1: 5.0, 3: 11.0}


def brute_force(costs, demand, capacity, k, fixed):
    best = None
    names = sorted(costs)
    for n in range(1, k + 1):
        for hs in itertools.combinations(names, n):
            cost, _ = solve_transport(np.array([costs[h] for h in hs]), np.array(demand), capacity)
            if cost is None:
                continue
            key = (round(cost + fixed * n, 6), n, list(hs))
            if best is None or key < best:
                best = key
    return best


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_random_cases_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    names = [f"h{i}" for i in range(6)]
    dests = [f"d{j}" for j in range(7)]
    costs = {h: list(rng.uniform(0, 50, len(dests))) for h in names}
    demand = list(rng.uniform(0.5, 5, len(dests)))
    capacity = sum(demand) / 3 * 1.1
    dm, c, cap = inputs(spark, capacity, costs, demand, dests)
    p = N.locate_facilities(dm, c, cap, k=3, fixed_cost=20.0)[0].first()
    want = brute_force(costs, demand, capacity, 3, 20.0)
    assert (round(p.total_cost, 6), p.n_hubs, p.opened_hubs) == want


def test_uncapacitated_plan_is_nearest_hub(spark):
    dm, c, cap = inputs(spark, 5.0)
    base = N.uncapacitated_plans(dm, c, cap, k=2, fixed_cost=10.0).first()
    assert base.hubs == ["A"] and abs(base.total_cost - 32.0) < 1e-9


def test_lagrangian_bound_is_valid():
    rng = np.random.default_rng(5)
    for _ in range(50):
        cm = rng.uniform(0, 10, (3, 8))
        d = rng.uniform(0, 3, 8)
        s = d.sum() / 3 * 1.05
        opt, _ = solve_transport(cm, d, s)
        assert improve_bound(cm, d, s) <= opt + 1e-7
        assert improve_bound(cm, d, s, target=opt) <= opt + 1e-7



def test_search_keeps_every_set_within_the_bound(spark):
    rng = np.random.default_rng(5)
    names, dests = [f"h{i:02d}" for i in range(9)], [f"d{j}" for j in range(6)]
    costs = {h: list(rng.uniform(0, 50, len(dests))) for h in names}
    demand = list(rng.uniform(0.5, 5, len(dests)))
    dm, c, cap = inputs(spark, sum(demand) / 2, costs, demand, dests)
    fvec, months = N.facility_vectors(c), N.month_vectors(dm, c, cap)
    every = N.set_bounds(N.candidate_sets(fvec, 4), months, 20.0).collect()
    limit = sorted(r.bound for r in every)[40]
    ub = months.select("month_idx").withColumn("ub", F.lit(float(limit)))
    got = N.promising_sets(fvec, months, ub, 4, 20.0).collect()
    assert sorted(r.hubs for r in got) == sorted(r.hubs for r in every if r.bound <= limit + 1e-9)


def test_compare_plans_reports_the_gap(spark):
    dm, c, cap = inputs(spark, 5.0)
    plans = N.locate_facilities(dm, c, cap, k=2, fixed_cost=10.0)[0]
    r = N.compare_plans(plans, N.uncapacitated_plans(dm, c, cap, k=2, fixed_cost=10.0)).first()
    assert r.plan_hubs == ["A", "B"] and r.plan_cost == 35.0 and r.plan_cost >= r.baseline_cost
    assert abs(r.gap_pct - 100 * (r.plan_cost - r.baseline_cost) / r.baseline_cost) < 1e-9
