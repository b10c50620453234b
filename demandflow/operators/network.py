"""Warehouse planning: freight rate, costs, capacity and capacity-limited facility location.

Candidates are the forecast's origin regions and customers its destination
regions, so both sides have at most 100 members (two-digit regions) whatever
the data size: the cost matrix, demand vectors and hub-set enumeration are
bounded, and only the line table behind the freight rate grows with the data.

Per month the problem is: minimise ``sum C_ij x_ij + f |H|`` over hub sets
``H`` of at most ``k`` candidates and flows ``x >= 0`` meeting every demand
with at most ``S`` out of each open hub. The search runs as Spark jobs:
price greedily grown sets for an upper bound, grow every set whose ``w = 0``
bound can still beat it, tighten the bounds of the survivors with Lagrangian
hub prices, and price exactly (a per-set transportation solve in
``mapInPandas``) only those whose bound does not exceed the upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.geo import haversine_km
from demandflow.functions.text import route_part
from demandflow.operators.transport import can_serve, improve_bounds_batch, solve_transport
from demandflow.sources.tables import materialize

FIXED_OPEN_COST = 500.0
MAX_HUBS = 4
UNKNOWN_DISTANCE_FACTOR = 1e9
DEFAULT_RATE = 6.0


def period_demand(future: DataFrame) -> DataFrame:
    """Forecast volume per planning month and destination, summed over origins."""
    return future.groupBy("month_idx", route_part(F.col("unique_id"), "destination").alias("destination")).agg(
        F.sum("yhat").alias("demand")).select(F.col("month_idx").cast("int"), "destination", "demand")


def hub_capacity(demand: DataFrame, k: int = MAX_HUBS, headroom: float = 1.1, floor: float = 5.0) -> DataFrame:
    """Per month with positive demand: ``max(floor, ceil(T / k * headroom * 1000) / 1000)``."""
    t = demand.groupBy("month_idx").agg(F.sum("demand").alias("total_demand")).filter(F.col("total_demand") > 0)
    cap = F.greatest(F.lit(float(floor)), F.ceil(F.col("total_demand") / k * headroom * 1000) / 1000.0)
    return t.select("month_idx", "total_demand", cap.cast("double").alias("capacity"))


def cost_matrix(future: DataFrame, regions: DataFrame, rate: DataFrame) -> DataFrame:
    """``rate * km`` from every candidate hub (forecast origin) to every forecast destination.

    Unknown centroids cost ``rate * 1e9``. Both sides are region sets (at most
    100 each), so their product is bounded and the region table is broadcast.
    """
    fac = future.select(route_part(F.col("unique_id"), "origin").alias("facility")).distinct()
    dst = future.select(route_part(F.col("unique_id"), "destination").alias("destination")).distinct()
    cen = F.broadcast(regions.select("region_id", "lat", "lng"))
    f = fac.join(cen.select(F.col("region_id").alias("facility"), F.col("lat").alias("f_lat"), F.col("lng").alias("f_lng")),
                 "facility", "left")
    d = dst.join(cen.select(F.col("region_id").alias("destination"), F.col("lat").alias("d_lat"),
                            F.col("lng").alias("d_lng")), "destination", "left")
    pairs = f.crossJoin(F.broadcast(d)).crossJoin(F.broadcast(rate.select("rate")))
    km = haversine_km(F.col("f_lat"), F.col("f_lng"), F.col("d_lat"), F.col("d_lng"))
    known = F.col("f_lat").isNotNull() & F.col("d_lat").isNotNull()
    cost = F.when(known, F.col("rate") * km).otherwise(F.col("rate") * UNKNOWN_DISTANCE_FACTOR)
    return pairs.select("facility", "destination", cost.alias("unit_cost"))


def within_service(costs: DataFrame, lines: DataFrame, days: float, share: float = 0.9) -> DataFrame:
    """The cost matrix with an infinite cost for pairs whose deliveries take too long.

    ``lines`` holds one row per delivered line: ``origin, destination, lead_days, volume``. A pair is served well if at
    least ``share`` of its volume arrived within ``days``, which is to say that the volume-weighted ``share`` percentile of its lead
    times is at most ``days``. A pair without deliveries is not served.
    """
    in_time = F.sum(F.when(F.col("lead_days") <= days, F.col("volume")).otherwise(0.0))
    served = lines.groupBy(F.col("origin").alias("facility"), "destination").agg((in_time >= (share - 1e-9) * F.sum("volume")).alias("served"))
    cost = F.when(F.col("served"), F.col("unit_cost")).otherwise(float("inf"))
    return costs.join(served, ["facility", "destination"], "left").select("facility", "destination", cost.alias("unit_cost"))


# ----------------------------------------------------------------------------------------------
# Dense per-month problem data (all bounded by the number of regions).


def _destinations(costs: DataFrame) -> DataFrame:
    return costs.select("destination").distinct()


def facility_vectors(costs: DataFrame) -> DataFrame:
    """``(facility, cvec)``: unit costs to all destinations in ascending destination order."""
    srt = F.array_sort(F.collect_list(F.struct("destination", "unit_cost")))
    return costs.groupBy("facility").agg(F.transform(srt, lambda s: s["unit_cost"]).alias("cvec"))


def month_vectors(demand: DataFrame, costs: DataFrame, capacity: DataFrame) -> DataFrame:
    """``(month_idx, dvec, total_demand, capacity)`` with demand aligned to the cost vectors (0 if absent)."""
    months = capacity.select("month_idx", "total_demand", "capacity")
    grid = months.select("month_idx").crossJoin(F.broadcast(_destinations(costs)))
    d = grid.join(demand, ["month_idx", "destination"], "left").withColumn("demand", F.coalesce("demand", F.lit(0.0)))
    srt = F.array_sort(F.collect_list(F.struct("destination", "demand")))
    vec = d.groupBy("month_idx").agg(F.transform(srt, lambda s: s["demand"]).alias("dvec"))
    return vec.join(months, "month_idx")


def candidate_sets(fvec: DataFrame, max_hubs: int = MAX_HUBS) -> DataFrame:
    """All non-empty hub sets of at most ``max_hubs`` candidates: ``(hubs, n_hubs, mins)``.

    ``hubs`` is ascending; ``mins`` is the element-wise minimum of the members'
    cost vectors. Sets grow by ordered joins with the (at most 100-row,
    broadcast) candidate table, one level per hub. The pairs are dealt to all
    cores before they grow further.
    """
    cores = fvec.sparkSession.sparkContext.defaultParallelism
    cand = F.broadcast(fvec.select(F.col("facility").alias("__f"), F.col("cvec").alias("__c")))
    level = fvec.select(F.array("facility").alias("hubs"), F.col("facility").alias("__last"), F.col("cvec").alias("mins"))
    levels = [level]
    for size in range(2, max_hubs + 1):
        level = level.join(cand, F.col("__f") > F.col("__last")).select(
            F.concat("hubs", F.array("__f")).alias("hubs"), F.col("__f").alias("__last"),
            F.zip_with("mins", "__c", lambda a, b: F.least(a, b)).alias("mins"))
        level = level.repartition(cores, "hubs") if size == 2 else level
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("hubs", F.size("hubs").alias("n_hubs"), "mins")


def _dot(costs, demand):
    """Cost of the whole demand; where there is none, even an infinite cost counts nothing."""
    return F.aggregate(F.zip_with(costs, demand, lambda x, y: F.when(y == 0, 0.0).otherwise(x * y)), F.lit(0.0), lambda s, v: s + v)


def set_bounds(sets: DataFrame, months: DataFrame, fixed_cost: float = FIXED_OPEN_COST,
               require_capacity: bool = True) -> DataFrame:
    """Per month and set: ``bound = f |H| + sum_j d_j min_(i in H) C_ij``.

    With ``require_capacity`` sets with ``|H| S < total demand`` are dropped.
    The bound is exact when capacity does not bind (no capacity limit).
    """
    j = sets.crossJoin(F.broadcast(months))
    if require_capacity:
        j = j.filter(F.col("n_hubs") * F.col("capacity") >= F.col("total_demand"))
    return j.withColumn("transport_lb", _dot(F.col("mins"), F.col("dvec"))).withColumn(
        "bound", F.col("n_hubs") * fixed_cost + F.col("transport_lb"))


def plan_order_key(total: str = "total_cost"):
    """Ordering for plans: cost (to 1e-6), then fewer hubs, then the smaller ascending hub list."""
    return F.struct(F.round(F.col(total), 6).alias("c"), F.col("n_hubs").alias("n"), F.col("hubs").alias("h"))


# ----------------------------------------------------------------------------------------------
# Two open hubs: exact by a fractional knapsack per pair.


def two_hub_allocation(fvec_costs: DataFrame, demand: DataFrame, capacity: DataFrame,
                       fixed_cost: float = FIXED_OPEN_COST) -> DataFrame:
    """Cheapest split of each month's demand between every pair of hubs ``a < b``.

    Hub ``a`` takes the destinations where it is relatively cheapest first
    (ascending ``C_a - C_b``) up to its load, which is the demand it is cheaper
    for, clamped to ``[T - S, S]``; ``b`` takes the rest. Runs as windows over
    (month, pair) with at most one row per destination.
    """
    c = fvec_costs
    a = c.select(F.col("facility").alias("hub_a"), "destination", F.col("unit_cost").alias("ca"))
    b = c.select(F.col("facility").alias("hub_b"), "destination", F.col("unit_cost").alias("cb"))
    pairs = a.join(b, "destination").filter(F.col("hub_a") < F.col("hub_b"))
    j = pairs.join(demand.filter(F.col("demand") > 0), "destination").join(F.broadcast(capacity), "month_idx")
    key = ["month_idx", "hub_a", "hub_b"]
    j = j.withColumn("__diff", F.col("ca") - F.col("cb"))
    wk = Window.partitionBy(*key)
    T, S = F.col("total_demand"), F.col("capacity")
    cheaper_a = F.sum(F.when(F.col("__diff") < 0, F.col("demand")).otherwise(0.0)).over(wk)
    load_a = F.least(S, F.greatest(T - S, cheaper_a))
    before = F.sum("demand").over(wk.orderBy("__diff", "destination").rowsBetween(Window.unboundedPreceding, -1))
    take = F.least(F.col("demand"), F.greatest(F.lit(0.0), F.col("__load") - F.coalesce(before, F.lit(0.0))))
    j = j.withColumn("__load", load_a).withColumn("x_a", take)
    per = j.groupBy(*key, "total_demand", "capacity").agg(
        F.sum(F.col("cb") * F.col("demand") + F.col("__diff") * F.col("x_a")).alias("__cost"))
    feasible = 2 * F.col("capacity") >= F.col("total_demand")
    transport = F.when(feasible, F.col("__cost"))
    return per.select(
        F.col("month_idx").cast("int"), "hub_a", "hub_b",
        F.when(feasible, "Optimal").otherwise("Infeasible").alias("status"),
        transport.alias("transport_cost"),
        F.lit(2 * fixed_cost).alias("fixed_cost"),
        (transport + 2 * fixed_cost).alias("total_cost"),
    )


# ----------------------------------------------------------------------------------------------
# Exact search over hub sets.

_PRICE_SCHEMA = ("month_idx int, hubs array<string>, n_hubs int, bound double, improved_bound double, "
                 "transport_cost double, flows array<array<double>>")


def _price_sets(with_budget: bool, solve: bool):
    """Per Arrow batch of sets: Lagrangian bounds for all sets at once, exact pricing of those that can win."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            lbs = np.empty(len(pdf))
            for n_hubs, idx in pdf.groupby("n_hubs").indices.items():
                sub = pdf.iloc[idx]
                cm = np.stack([np.stack([np.asarray(v, dtype=float) for v in mat]) for mat in sub["cmat"]])
                # A bound stays valid if pairs that may not be used only cost more than all others.
                cm = np.where(np.isfinite(cm), cm, 10 * np.abs(cm, where=np.isfinite(cm), out=np.ones_like(cm)).max())
                d = np.stack([np.asarray(v, dtype=float) for v in sub["dvec"]])
                cap = sub["capacity"].to_numpy(dtype=float)
                tgt = sub["budget"].to_numpy(dtype=float) if with_budget else None
                lbs[idx] = improve_bounds_batch(cm, d, cap, tgt) + sub["n_hubs"].to_numpy() * sub["fixed"].to_numpy()
            rows = []
            for i, r in enumerate(pdf.itertuples(index=False)):
                lb = max(float(lbs[i]), float(r.bound))
                cost, flows = (None, None)
                if solve and (not with_budget or lb <= r.budget + r.n_hubs * r.fixed + 1e-9 * max(1.0, abs(r.budget))):
                    cm = np.array([np.asarray(v, dtype=float) for v in r.cmat])
                    cost, x = solve_transport(cm, np.asarray(r.dvec, dtype=float), float(r.capacity))
                    flows = None if x is None else [list(map(float, row)) for row in x]
                rows.append((int(r.month_idx), list(r.hubs), int(r.n_hubs), float(r.bound), lb, cost, flows))
            yield pd.DataFrame(rows, columns=["month_idx", "hubs", "n_hubs", "bound", "improved_bound",
                                              "transport_cost", "flows"])
    return run


def _with_matrices(sets_bounds: DataFrame, fvec: DataFrame) -> DataFrame:
    cmap = fvec.agg(F.map_from_entries(F.collect_list(F.struct("facility", "cvec"))).alias("__cmap"))
    j = sets_bounds.crossJoin(F.broadcast(cmap))
    return j.withColumn("cmat", F.transform("hubs", lambda h: F.element_at(F.col("__cmap"), h))).drop("__cmap")


def _with_later(fvec: DataFrame) -> DataFrame:
    """Add ``later``: per destination the cheapest cost among candidates after this one (infinite for the last)."""
    cells = fvec.select("facility", "cvec", F.posexplode("cvec").alias("j", "c"))
    after = Window.partitionBy("j").orderBy(F.desc("facility")).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("c", F.coalesce(F.min("c").over(after), F.lit(float("inf"))))
    later = F.transform(F.array_sort(F.collect_list(F.struct("j", "c"))), lambda x: x["c"])
    return cells.groupBy("facility", "cvec").agg(later.alias("later"))


def _greedy_sets(fvec: DataFrame, months: DataFrame, k: int) -> DataFrame:
    """One set per month and size up to ``k``, each grown from the last by the hub that saves most transport.

    Destinations that a set does not reach count as very dear here, so the next hub is one that reaches them.
    """
    dear = F.transform("cvec", lambda c: F.when(c == float("inf"), 1e12).otherwise(c))
    cand = F.broadcast(fvec.select(F.col("facility").alias("__f"), F.col("cvec").alias("__c"), dear.alias("__d")))
    vectors = F.broadcast(months.select("month_idx", "dvec"))
    none = F.lit(None).cast("array<double>")
    level = months.select("month_idx", F.array().cast("array<string>").alias("hubs"), none.alias("mins"), none.alias("near"),
                          F.array().cast("array<struct<hubs: array<string>, mins: array<double>>>").alias("found"))
    least = lambda a, b: F.coalesce(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.col(b))
    for _ in range(k):
        grown = level.crossJoin(cand).where(~F.array_contains("hubs", F.col("__f"))).select(
            "month_idx", "found", F.array_sort(F.concat("hubs", F.array("__f"))).alias("hubs"), least("mins", "__c").alias("mins"), least("near", "__d").alias("near"))
        priced = grown.join(vectors, "month_idx").withColumn("cost", _dot(F.col("near"), F.col("dvec")))
        level = priced.groupBy("month_idx").agg(F.min_by(F.struct("hubs", "mins", "near", "found"), F.struct("cost", "hubs")).alias("s"))
        level = level.select("month_idx", "s.hubs", "s.mins", "s.near", F.array_append("s.found", F.struct("s.hubs", "s.mins")).alias("found"))
    return level.select("month_idx", F.explode("found").alias("s")).select("month_idx", "s.hubs", F.size("s.hubs").alias("n_hubs"), "s.mins")


def promising_sets(fvec: DataFrame, months: DataFrame, ub: DataFrame, k: int, fixed_cost: float, tolerance: float = 1e-9,
                   require_capacity: bool = True) -> DataFrame:
    """Every hub set whose bound does not exceed the month's best known cost ``ub``: ``(month_idx, hubs, n_hubs, bound)``.

    Sets grow level by level in hub order. A set is grown only while its fixed costs with one more hub, and every
    destination at the cheapest of its own and all later hubs, can still beat ``ub``; no set within the bound is lost.
    From the second level on the sets are spread over all tasks.
    """
    cand = F.broadcast(_with_later(fvec).select(F.col("facility").alias("__f"), F.col("cvec").alias("__c"), F.col("later").alias("__l")))
    known = F.broadcast(months.join(ub, "month_idx").select("month_idx", "dvec", "capacity", "total_demand", "ub"))
    grown = ub.select("month_idx").crossJoin(cand).select(
        "month_idx", F.array("__f").alias("hubs"), F.col("__f").alias("__last"), F.col("__c").alias("mins"), F.col("__l").alias("later"))
    levels = []
    for size in range(1, k + 1):
        if size > 1:
            grown = levels[-1].where("grows").join(cand, F.col("__f") > F.col("__last")).select(
                "month_idx", F.concat("hubs", F.array("__f")).alias("hubs"), F.col("__f").alias("__last"),
                F.zip_with("mins", "__c", lambda a, b: F.least(a, b)).alias("mins"), F.col("__l").alias("later"))
            grown = grown.repartition("month_idx", "hubs")
        limit = F.col("ub") + tolerance * F.greatest(F.lit(1.0), F.abs("ub"))
        best = F.zip_with("mins", "later", lambda a, b: F.least(a, b))
        level = grown.join(known, "month_idx").withColumns({
            "bound": fixed_cost * size + _dot(F.col("mins"), F.col("dvec")),
            "grows": fixed_cost * (size + 1) + _dot(best, F.col("dvec")) <= limit,
            "fits": (F.lit(not require_capacity) | (size * F.col("capacity") >= F.col("total_demand")))})
        level = level.withColumn("fits", F.col("fits") & (F.col("bound") <= limit)).where(F.col("fits") | F.col("grows"))
        level = level.select("month_idx", "hubs", "__last", "mins", "bound", "grows", "fits")
        levels.append(materialize(level) if size == k - 1 else level)  # the shorter ones are few and quickly made again
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.where("fits").select("month_idx", "hubs", F.size("hubs").alias("n_hubs"), "bound")


def _first_plans(fvec: DataFrame, months: DataFrame, k: int, fixed_cost: float, priceable) -> DataFrame:
    """The cost of some plan, as ``ub``, for each of ``months`` that has any: that of the least bound among all sets that can serve it."""
    def feasible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fits = [can_serve(np.array([*map(np.asarray, r.cmat)], float), np.asarray(r.dvec, float), r.capacity) for r in pdf.itertuples()]
            yield pdf.loc[np.array(fits, bool), ["month_idx", "hubs", "n_hubs", "bound"]]

    every = promising_sets(fvec, months, months.select("month_idx", F.lit(1e300).alias("ub")), k, fixed_cost)
    able = _with_matrices(priceable(every), fvec).mapInPandas(feasible, "month_idx int, hubs array<string>, n_hubs int, bound double")
    able = able.groupBy("month_idx").agg(F.min_by(F.struct("hubs", "n_hubs", "bound"), F.struct("bound", "hubs")).alias("s"))
    priced = _with_matrices(priceable(able.select("month_idx", "s.*")), fvec).withColumn("budget", F.lit(None).cast("double"))
    priced = priced.mapInPandas(_price_sets(False, True), _PRICE_SCHEMA)
    return priced.select("month_idx", (F.col("transport_cost") + F.col("n_hubs") * fixed_cost).alias("ub")).where("ub is not null")


def locate_facilities(demand: DataFrame, costs: DataFrame, capacity: DataFrame, k: int = MAX_HUBS,
                      fixed_cost: float = FIXED_OPEN_COST, tolerance: float = 1e-9):
    """Cheapest set of at most ``k`` capacity-limited hubs per month, with optimal flows.

    Greedily grown sets are priced first; their cheapest plan prunes the search over all other sets, which
    stays exact whatever the number of candidates. An infinite unit cost means that the hub may not serve the destination
    (see ``within_service``); a month is then ``Infeasible`` if no set can meet all demand, even with enough capacity.

    Returns ``(plans, flows, history)``:

    * ``plans``: ``month_idx, status, opened_hubs, n_hubs, transport_cost,
      fixed_cost, total_cost, s_cap``; ``Infeasible`` with null plan when no
      set of at most ``k`` candidates has enough capacity.
    * ``flows``: ``month_idx, hub, destination, flow`` of each chosen plan (``flow > 0``).
    * ``history``: ``month_idx, round, lower_bound, upper_bound, open_sets`` after
      each round of bounding and pricing.
    """
    # Both are small (candidates and months, each with one vector over destinations)
    # and feed every round, so they are computed once.
    fvec = materialize(facility_vectors(costs))
    months = materialize(month_vectors(demand, costs, capacity))

    def priceable(sets: DataFrame) -> DataFrame:
        """Add the month's demand and capacity to the few sets that are priced."""
        return sets.join(F.broadcast(months.select("month_idx", "dvec", "capacity")), "month_idx").withColumn("fixed", F.lit(float(fixed_cost)))

    # Round 1: price greedy sets for an upper bound, then find every set that can still beat it.
    greedy = set_bounds(_greedy_sets(fvec, months, k).drop("month_idx").distinct(), months, fixed_cost)
    greedy = priceable(greedy.select("month_idx", "hubs", "n_hubs", "bound"))
    priced1 = _with_matrices(greedy, fvec).withColumn("budget", F.lit(None).cast("double")).mapInPandas(
        _price_sets(False, True), _PRICE_SCHEMA)
    priced1 = priced1.withColumn("total_cost", F.col("transport_cost") + F.col("n_hubs") * fixed_cost)
    ub = materialize(priced1.groupBy("month_idx").agg(F.min("total_cost").alias("ub")).where("ub is not null"))
    open_months = months.where(F.col("total_demand") <= k * F.col("capacity")).join(ub, "month_idx", "left_anti")
    if not open_months.isEmpty():
        ub = materialize(ub.unionByName(_first_plans(fvec, materialize(open_months), k, fixed_cost, priceable)))
    bounds = promising_sets(fvec, months, ub, k, fixed_cost, tolerance)
    lb1 = bounds.groupBy("month_idx").agg(F.min("bound").alias("lower_bound"), F.count(F.lit(1)).alias("open_sets"))
    hist1 = lb1.join(ub, "month_idx").select("month_idx", F.lit(1).alias("round"), "lower_bound",
                                             F.col("ub").alias("upper_bound"), "open_sets")

    # Round 2: tighten bounds of sets not already beaten, then price the survivors.
    slack = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs("ub"))
    alive = priceable(bounds).join(F.broadcast(ub), "month_idx")
    alive = alive.withColumn("budget", F.col("ub") - F.col("n_hubs") * fixed_cost)
    priced = _with_matrices(alive, fvec).mapInPandas(_price_sets(True, True), _PRICE_SCHEMA)
    priced = materialize(priced).join(F.broadcast(ub), "month_idx")
    survivors = priced.filter(F.col("improved_bound") <= F.col("ub") + slack)
    lb2 = survivors.groupBy("month_idx").agg(F.min("improved_bound").alias("lower_bound"),
                                             F.count(F.lit(1)).alias("open_sets"))
    hist2 = lb2.join(ub, "month_idx").select("month_idx", F.lit(2).alias("round"), "lower_bound",
                                             F.col("ub").alias("upper_bound"), "open_sets")
    solved = survivors.filter(F.col("transport_cost").isNotNull()).withColumn(
        "total_cost", F.col("transport_cost") + F.col("n_hubs") * fixed_cost)
    best = solved.groupBy("month_idx").agg(F.min_by(F.struct(*solved.columns), plan_order_key()).alias("p")).select("p.*")
    hist3 = best.select("month_idx", F.lit(3).alias("round"), F.col("total_cost").alias("lower_bound"),
                        F.col("total_cost").alias("upper_bound"), F.lit(0).cast("bigint").alias("open_sets"))
    history = hist1.unionByName(hist2).unionByName(hist3)

    plans, flows = _plans_and_flows(best, costs, capacity, fixed_cost)
    return plans, flows, history


def transport_costs(sets: DataFrame, demand: DataFrame, costs: DataFrame, capacity: DataFrame) -> DataFrame:
    """Cheapest transport of each month's demand from given ``hubs``: ``month_idx, transport_cost``, null if they fall short."""
    months = month_vectors(demand, costs, capacity).select("month_idx", "dvec", "capacity")
    j = sets.select("month_idx", "hubs", F.size("hubs").alias("n_hubs"), F.lit(0.0).alias("bound"), F.lit(0.0).alias("fixed"),
                    F.lit(None).cast("double").alias("budget")).join(F.broadcast(months), "month_idx")
    return _with_matrices(j, facility_vectors(costs)).mapInPandas(_price_sets(False, True), _PRICE_SCHEMA).select("month_idx", "transport_cost")


def _plans_and_flows(best: DataFrame, costs: DataFrame, capacity: DataFrame, fixed_cost: float):
    plans_ok = best.join(F.broadcast(capacity.select("month_idx", "capacity")), "month_idx").select(
        "month_idx", F.lit("Optimal").alias("status"), F.col("hubs").alias("opened_hubs"), "n_hubs",
        "transport_cost", (F.col("n_hubs") * fixed_cost).alias("fixed_cost"), "total_cost",
        F.col("capacity").alias("s_cap"))
    infeasible = capacity.join(best.select("month_idx"), "month_idx", "left_anti").select(
        "month_idx", F.lit("Infeasible").alias("status"), F.lit(None).cast("array<string>").alias("opened_hubs"),
        F.lit(None).cast("int").alias("n_hubs"), F.lit(None).cast("double").alias("transport_cost"),
        F.lit(None).cast("double").alias("fixed_cost"), F.lit(None).cast("double").alias("total_cost"),
        F.col("capacity").alias("s_cap"))
    plans = plans_ok.unionByName(infeasible).select(
        F.col("month_idx").cast("int"), "status", "opened_hubs", F.col("n_hubs").cast("int"), "transport_cost",
        "fixed_cost", "total_cost", "s_cap")
    dests = F.broadcast(_destinations(costs).agg(F.array_sort(F.collect_list("destination")).alias("__d")))
    fl = best.crossJoin(dests).select(
        "month_idx", F.posexplode(F.arrays_zip(F.col("hubs").alias("hub"), F.col("flows").alias("row"))).alias("__i", "__h"), "__d")
    fl = fl.select("month_idx", F.col("__h.hub").alias("hub"),
                   F.explode(F.arrays_zip(F.col("__d").alias("destination"), F.col("__h.row").alias("flow"))).alias("__f"))
    flows = fl.select(F.col("month_idx").cast("int"), "hub", F.col("__f.destination").alias("destination"),
                      F.col("__f.flow").alias("flow")).filter(F.col("flow") > 0)
    return plans, flows


def uncapacitated_plans(demand: DataFrame, costs: DataFrame, capacity: DataFrame, k: int = MAX_HUBS,
                        fixed_cost: float = FIXED_OPEN_COST) -> DataFrame:
    """Cheapest set of at most ``k`` hubs per month when capacity is ignored (each destination to its nearest hub)."""
    fvec = facility_vectors(costs)
    months = month_vectors(demand, costs, capacity)
    fvec, months = materialize(fvec), materialize(months)
    greedy = set_bounds(_greedy_sets(fvec, months, k).drop("month_idx").distinct(), months, fixed_cost, require_capacity=False)
    ub = materialize(greedy.groupBy("month_idx").agg(F.min("bound").alias("ub")))
    b = promising_sets(fvec, months, ub, k, fixed_cost, require_capacity=False).withColumn("total_cost", F.col("bound"))
    b = b.withColumn("transport_lb", F.col("bound") - F.col("n_hubs") * fixed_cost)
    best = b.groupBy("month_idx").agg(F.min_by(F.struct("hubs", "n_hubs", "total_cost", "transport_lb"),
                                               plan_order_key()).alias("p"))
    return best.select("month_idx", F.col("p.hubs").alias("hubs"), F.col("p.n_hubs").alias("n_hubs"),
                       F.col("p.transport_lb").alias("transport_cost"), F.col("p.total_cost").alias("total_cost"))


def compare_plans(plans: DataFrame, baseline: DataFrame) -> DataFrame:
    """Hubs and total cost of two plans per month with ``gap_pct = 100 (plan - baseline) / baseline``."""
    p = plans.filter(F.col("status") != "Infeasible").select(
        "month_idx", F.col("opened_hubs").alias("plan_hubs"), F.col("total_cost").alias("plan_cost"))
    b = baseline.select("month_idx", F.col("hubs").alias("baseline_hubs"), F.col("total_cost").alias("baseline_cost"))
    diff = F.col("plan_cost") - F.col("baseline_cost")
    # The capacity-limited optimum can never be cheaper; differences within float noise are zero.
    diff = F.when(F.abs(diff) <= 1e-9 * F.greatest(F.lit(1.0), F.abs("baseline_cost")), F.lit(0.0)).otherwise(diff)
    gap = F.when(F.col("baseline_cost") != 0, 100.0 * diff / F.col("baseline_cost"))
    return p.join(b, "month_idx").select(F.col("month_idx").cast("int"), "plan_hubs", "baseline_hubs", "plan_cost",
                                         "baseline_cost", gap.alias("gap_pct"))
